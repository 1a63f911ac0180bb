"""Merging batches into stored tables, on small rows made up for the tests."""

import tempfile

import pytest

from cleanledger.operators.conform import conform
from cleanledger.operators.fact import FACT_COLUMNS, build_fact
from cleanledger.operators.keys import number_within
from cleanledger.plans.retail_tables import SPECS

SOURCES = ("ventas_pos", "lineas_pedido", "pedidos", "devoluciones_online", "devoluciones_tienda", "crm", "productos")


def raw(spark, name, records):
    cols = list(dict.fromkeys(f.raw for f in SPECS[name].fields))
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in records], ", ".join(f"{c} string" for c in cols))


def rebuilt(spark, batches):
    """The fact built at once from all batches."""
    tables = [conform(raw(spark, n, [r for b in batches for r in b.get(n, [])]), SPECS[n]) for n in SOURCES]
    return build_fact(*tables).select(*FACT_COLUMNS)


LINE = {"order_line_id": "L1", "order_id": "O9", "product_id": "P1", "cantidad": "2", "importe_linea": "20,00"}
RETURN = {"return_id": "R1", "order_line_id": "L1", "cantidad_devuelta": "1", "importe_reembolsado": "10,00"}
TICKETS = [
    {"ticket_line_id": "T1-1", "ticket_id": "T1", "customer_id": "C1", "product_id": "P1", "importe_linea": "5"},
    {"ticket_line_id": "T1-1", "ticket_id": "T1", "customer_id": "C1", "product_id": "P1", "importe_linea": "5"},
    {"ticket_line_id": "T2-1", "ticket_id": None, "customer_id": "C2", "product_id": "P2", "importe_linea": "7"},
]
STORE_RETURN = {"return_id": None, "ticket_line_id_original": "T2-1", "importe_reembolsado": "7"}


def test_numbers_within_groups(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 1), (None, 1), (None, 1), ("b", None)], "k string, v int")
    got = sorted(tuple(r) for r in number_within(df.repartition(3), ["k", "v"], "n").select("k", "n").fillna("-").collect())
    assert got == [("-", 1), ("-", 2), ("-", 3), ("a", 1), ("a", 2), ("b", 1)]
