"""Jobs over a landing folder of a few rows, made up for the tests and worked
out by hand."""

import tempfile

import pandas as pd
import pytest
from cleanledger.plans import queries as Q
from cleanledger.plans.retail_tables import SPECS

TABLES = {
    "crm": [
        {"customer_id": "C1", "email": "a@x.es", "tier_fidelizacion": "Oro"},
        {"customer_id": " c1", "email": "a@x.es", "tier_fidelizacion": "VIP"},
        {"customer_id": "C2", "email": "none"},
    ],
    "productos": [
        {"product_id": "P1", "nombre_producto": "Mesa", "categoria": "Muebles", "coste_unitario": "10"},
        {"product_id": "p1", "nombre_producto": "Mesa", "categoria": "Muebles", "coste_unitario": "10"},
        {"product_id": "P2", "nombre_producto": "Luz", "categoria": "Iluminacion", "coste_unitario": "5"},
    ],
    "tiendas": [{"store_id": "S1", "region": "Norte"}, {"store_id": "S2", "region": "Sur"}, {"store_id": "s2 ", "region": "Sur"}],
    "ventas_pos": [
        {"ticket_line_id": "T1-1", "ticket_id": "T1", "fecha_hora": "2025-01-10 10:00:00", "store_id": "S1", "customer_id": "C1",
         "product_id": "P1", "cantidad": "1", "importe_linea": "100"},
        {"ticket_line_id": "T2-1", "ticket_id": "T2", "fecha_hora": "2025-02-10 10:00:00", "store_id": "S2", "customer_id": "C2",
         "product_id": "P2", "cantidad": "1", "importe_linea": "60000"},
        {"ticket_line_id": "T3-1", "ticket_id": "T3", "fecha_hora": "soon", "store_id": "S2", "product_id": "P9", "importe_linea": "1"},
    ],
    "pedidos": [{"order_id": "O1", "fecha_pedido": "2025-01-05", "customer_id": "C1"}],
    "lineas_pedido": [{"order_line_id": "O1-1", "order_id": "O1", "product_id": "P2", "cantidad": "2", "importe_linea": "20"}],
    "devoluciones_online": [{"return_id": "RO", "order_id": "O1", "order_line_id": "O1-1", "fecha_devolucion": "2025-01-20",
                             "importe_reembolsado": "20", "motivo_devolucion": "sin palabras"}],
    "devoluciones_tienda": [{"return_id": "RT", "ticket_line_id_original": "T1-1", "fecha_devolucion": "2025-01-12",
                             "store_id": "S1", "importe_reembolsado": "40", "motivo_devolucion": "pieza rota"}],
    "stock_diario": [
        {"fecha": "2025-01-01", "store_id": "S1", "product_id": "P1", "stock_cierre": "2", "stock_minimo": "5"},
        {"fecha": "2025-01-02", "store_id": "S1", "product_id": "P1", "stock_cierre": "8", "stock_minimo": "5"},
    ],
}


@pytest.fixture(scope="module")
def landing(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, records in TABLES.items():
        columns = list(dict.fromkeys(f.raw for f in SPECS[name].fields))
        rows = [tuple(r.get(c) for c in columns) for r in records]
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_masters_keep_one_row_per_key(spark, landing):
    assert {tuple(r) for r in Q.dedupe_summary(spark, landing).collect()} == {("crm", 3, 2), ("productos", 3, 2), ("tiendas", 3, 2)}


def test_product_features_carry_stock_figures(spark, landing):
    got = {r.product_id: (r.riesgo_rotura_stock, r.stock_medio) for r in Q.stock_features(spark, landing).collect()}
    assert got["P1"] == (0.5, 5.0) and set(got) >= {"P1", "P2"} and got["P2"][1] is None


def test_preview_shows_the_first_rows_in_movement_order(spark, landing):
    rows = Q.preview_fact(spark, landing, n=4).collect()
    assert [(r.source_file, r.return_id or r.line_id) for r in rows] == [
        ("devoluciones_online.csv", "RO"), ("devoluciones_tienda.csv", "RT"),
        ("lineas_pedido.csv", "O1-1"), ("ventas_pos.csv", "T1-1"),
    ]


def judged(report):
    return {(r.suite, r.rule, r.column_name): (r.element_count, r.unexpected_count, r.success) for r in report.collect()}


def test_amounts_outside_the_range_are_counted(spark, landing):
    # Amounts 100, 60000, 1, 20, 20 and 40; one of six is too large.
    assert list(judged(Q.amounts_in_range(spark, landing)).values()) == [(6, 1, False)]


def test_fact_contract(spark, landing):
    fact = judged(Q.contract_fact(spark, landing))
    assert fact == {
        ("gold_fact_contract", "in_set", "tipo_movimiento"): (6, 0, True),
        ("gold_fact_contract", "not_null", "fecha_movimiento"): (6, 1, False),
        ("gold_fact_contract", "not_null", "importe_abs"): (6, 0, True),
        ("gold_fact_contract", "between", "importe_abs"): (6, 1, False),
        ("gold_fact_contract", "in_set", "categoria"): (5, 0, True),
    }
    every = judged(Q.all_contracts(spark, landing))
    assert every.items() >= fact.items() and len(every) == 11
    assert every["crm_bronze_contract", "regex", "email"] == (3, 1, False)
    assert every["crm_bronze_contract", "in_set", "tier_fidelizacion"] == (2, 1, False)
    assert every["tiendas_bronze_contract", "unique", "store_id"] == (3, 0, True)
