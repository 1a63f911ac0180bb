from decimal import Decimal

from pyspark.sql import functions as F

from cleanledger.operators.conform import conform
from cleanledger.operators.fact import FACT_COLUMNS, MOVEMENT_COLUMNS, build_fact, online_returns, store_returns
from cleanledger.operators.keys import join_repeated, number_rows, range_count
from cleanledger.plans.retail_tables import SPECS


def raw(spark, spec_name, records):
    """A raw all-string table with the spec's source columns; unspecified ones are null."""
    cols = list(dict.fromkeys(f.raw for f in SPECS[spec_name].fields))
    data = [tuple(r.get(c) for c in cols) for r in records]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols))


def silver(spark, name, records):
    return conform(raw(spark, name, records), SPECS[name])


def test_customers_latest_export_wins_and_ids_merge(spark):
    crm = silver(spark, "crm", [
        {"customer_id": "C1", "tier_fidelizacion": "Plata", "ultima_actualizacion": "2024-01-01 00:00:00"},
        {"customer_id": " c1", "tier_fidelizacion": "Oro", "ultima_actualizacion": "2024-06-01 00:00:00"},
        {"customer_id": "C1 ", "tier_fidelizacion": "Bronce", "ultima_actualizacion": None},
        {"customer_id": "C2", "nombre": "b", "ultima_actualizacion": "2024-01-01 00:00:00"},
        {"customer_id": "C2", "nombre": "a", "ultima_actualizacion": "2024-01-01 00:00:00"},
        {"customer_id": "N/A", "nombre": "x"},
        {"customer_id": None, "nombre": "y"},
    ])
    got = {r["customer_id"]: r for r in crm.collect()}
    assert set(got) == {"C1", "C2", None}
    assert got["C1"]["tier_fidelizacion_raw"] == "Oro"
    assert got["C2"]["nombre"] == "a"
    assert got[None]["nombre"] == "x"


def test_products_tie_rule_nulls_last(spark):
    products = silver(spark, "productos", [
        {"product_id": "P1", "nombre_producto": None, "precio_venta": "5"},
        {"product_id": "p1", "nombre_producto": "Zeta", "precio_venta": "9"},
        {"product_id": "P1", "nombre_producto": "Alfa", "precio_venta": "7"},
    ])
    (row,) = products.collect()
    assert row["nombre_producto"] == "Alfa" and row["precio_venta"] == Decimal("7")


def _tables(spark):
    products = silver(spark, "productos", [
        {"product_id": "P1", "nombre_producto": "Lampara", "categoria": "Iluminación", "subcategoria": "Mesa",
         "coste_unitario": "4,00", "estado_producto": "Activo"},
        {"product_id": "P2", "nombre_producto": "Silla", "categoria": "muebles", "coste_unitario": None},
    ])
    crm = silver(spark, "crm", [{"customer_id": "C1"}, {"customer_id": "C2"}])
    pos = silver(spark, "ventas_pos", [
        {"ticket_line_id": "TL1-1", "ticket_id": "T1", "fecha_hora": "2024-01-02 10:00:00", "store_id": "S1",
         "customer_id": "C1", "product_id": "P1", "cantidad": "2", "importe_linea": "20.00"},
        {"ticket_line_id": "TL1-1", "ticket_id": "T1", "fecha_hora": "2024-01-02 10:00:00", "store_id": "S1",
         "customer_id": "C1", "product_id": "P1", "cantidad": "2", "importe_linea": "20.00"},
        {"ticket_line_id": "TL2-1", "ticket_id": "T2", "fecha_hora": "bad", "store_id": "S2",
         "customer_id": "GUEST", "product_id": "P9", "descripcion_producto": "Raro", "cantidad": "1",
         "importe_linea": "nan"},
    ])
    orders = silver(spark, "pedidos", [
        {"order_id": "O1", "fecha_pedido": "2024-02-01 09:00:00", "customer_id": "C2", "moneda": "EUR"},
        {"order_id": "O1", "fecha_pedido": "2024-02-01 09:00:00", "customer_id": "C2", "moneda": "EUR"},
    ])
    lines = silver(spark, "lineas_pedido", [
        {"order_line_id": "OL1-1", "order_id": "O1", "product_id": "P2", "cantidad": "1", "importe_linea": "50"},
        {"order_line_id": "OL2-1", "order_id": "O2", "product_id": "P1", "cantidad": "3", "importe_linea": "30",
         "categoria": "Decoracion"},
    ])
    online_ret = silver(spark, "devoluciones_online", [
        {"return_id": "R1", "order_line_id": "OL1-1", "fecha_devolucion": "2024-02-10 00:00:00",
         "cantidad_devuelta": "1", "importe_reembolsado": "50", "motivo_devolucion": "No encaja"},
        {"return_id": "R2", "order_line_id": "OLX", "order_id": "O1", "importe_reembolsado": "-5"},
    ])
    store_ret = silver(spark, "devoluciones_tienda", [
        {"return_id": "RS1", "ticket_line_id_original": "TL1-1", "fecha_devolucion": "2031-01-01",
         "importe_reembolsado": "10", "canal_origen_venta": "online"},
        {"return_id": "RS2", "order_id_original": "O1", "importe_reembolsado": "7", "customer_id": "C9"},
    ])
    return pos, lines, orders, online_ret, store_ret, crm, products


def test_fact_rows_flags_signs_and_margin(spark):
    pos, lines, orders, online_ret, store_ret, crm, products = _tables(spark)
    fact = build_fact(pos, lines, orders, online_ret, store_ret, crm, products)
    assert fact.columns == FACT_COLUMNS
    rows = fact.collect()
    # 3 till lines; 1 order line doubled by the repeated header + 1 without header; online returns R1
    # and R2 each meet both copies of order O1's header; store return RS1 meets the repeated till line twice.
    assert len(rows) == 3 + (2 + 1) + (2 + 2) + (2 + 1)
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append(r)
    pos_rows = by_file["ventas_pos.csv"]
    sale = next(r for r in pos_rows if r["line_id"] == "TL1-1")
    assert sale["coste_total"] == Decimal("8.0000") and sale["margen_bruto"] == Decimal("12.0000")
    assert sale["categoria"] == "Iluminacion" and sale["flag_customer_in_crm"] and sale["flag_product_in_master"]
    guest = next(r for r in pos_rows if r["line_id"] == "TL2-1")
    assert not guest["flag_customer_in_crm"] and not guest["flag_product_in_master"]
    assert guest["importe_abs"] is None and guest["margen_bruto"] is None
    assert not guest["flag_fecha_parseada"] and not guest["flag_importe_parseado"]
    online = [r for r in by_file["lineas_pedido.csv"] if r["line_id"] == "OL1-1"]
    assert len(online) == 2 and all(r["customer_id"] == "C2" for r in online)
    assert all(r["margen_bruto"] is None for r in online)  # unknown cost
    r2 = [r for r in by_file["devoluciones_online.csv"] if r["return_id"] == "R2"][0]
    assert r2["importe_signed"] == Decimal("5.0000") and r2["margen_bruto"] == Decimal("0")
    assert r2["doc_id"] == "O1" and r2["customer_id"] == "C2"
    r1 = [r for r in by_file["devoluciones_online.csv"] if r["return_id"] == "R1"]
    assert all(r["motivo_devolucion_norm"] == "Talla o medidas" and r["importe_signed"] == Decimal("-50.0000")
               for r in r1)
    rs1 = [r for r in by_file["devoluciones_tienda.csv"] if r["return_id"] == "RS1"]
    assert len(rs1) == 2 and all(r["canal_origen"] == "online" and r["customer_id"] == "C1" for r in rs1)
    rs2 = next(r for r in by_file["devoluciones_tienda.csv"] if r["return_id"] == "RS2")
    assert rs2["doc_id"] == "O1" and rs2["canal_origen"] == "POS" and rs2["canal_movimiento"] == "POS"


def test_returns_without_prefilter_match(spark):
    pos, lines, orders, online_ret, store_ret, crm, products = _tables(spark)
    a = online_returns(online_ret, lines, orders, products).select(*MOVEMENT_COLUMNS)
    b = online_returns(online_ret, lines, orders, products, prefilter=False).select(*MOVEMENT_COLUMNS)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    c = store_returns(store_ret, pos, products).select(*MOVEMENT_COLUMNS)
    d = store_returns(store_ret, pos, products, prefilter=False).select(*MOVEMENT_COLUMNS)
    assert sorted(map(str, c.collect())) == sorted(map(str, d.collect()))


def test_fact_row_count_law_with_unique_parents(spark, sf0001):
    from cleanledger.plans.retail_tables import Silver

    s = Silver(spark, sf0001)
    lines = s.lineas_pedido.where(F.col("order_line_id").isNotNull()).dropDuplicates(["order_line_id"])
    orders = s.pedidos.where(F.col("order_id").isNotNull()).dropDuplicates(["order_id"])
    pos = s.ventas_pos.where(F.col("ticket_line_id").isNotNull()).dropDuplicates(["ticket_line_id"])
    fact = build_fact(pos, lines, orders, s.devoluciones_online, s.devoluciones_tienda, s.crm, s.productos)
    expected = pos.count() + lines.count() + s.devoluciones_online.count() + s.devoluciones_tienda.count()
    assert fact.count() == expected


def test_surrogate_ids_gapless_and_partition_independent(spark):
    data = [("b", None), ("a", "2"), (None, "1"), ("a", None), ("a", "2"), ("c", "0")] * 7
    df = spark.createDataFrame(data, "k1 string, k2 string")
    expected = sorted(data, key=lambda t: (t[0] is not None, t[0] or "", t[1] is not None, t[1] or ""))
    for parts in (1, 3, 8):
        numbered = number_rows(df.repartition(parts), ["k1", "k2"], partitions=parts).collect()
        ids = sorted(numbered, key=lambda r: r["fact_id"])
        assert [r["fact_id"] for r in ids] == [f"F{i:06d}" for i in range(1, len(data) + 1)]
        assert [(r["k1"], r["k2"]) for r in ids] == expected


def test_surrogate_id_width_grows(spark):
    df = spark.range(12).select(F.col("id").cast("string").alias("k"))
    out = number_rows(df, ["k"], width=1).collect()
    assert {r["fact_id"] for r in out} == {f"F{i}" for i in range(1, 13)}


def test_numbering_a_larger_table_takes_more_tasks_not_larger_ones(spark):
    stored = spark.range(20_000).select((F.col("id") % 7).cast("string").alias("k"))
    parts = range_count(stored, rows_per_range=500)
    assert parts == 40
    numbered = number_rows(stored, ["k"], partitions=parts)
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 1500


def test_rows_meet_all_parents_of_a_shared_key_in_several_tasks(spark):
    # "NAN" stands for ids that were never filled in.
    rows = spark.createDataFrame([("NAN", i) for i in range(40)] + [("A", 1), ("B", 2), (None, 3)], "k string, row int")
    parents = spark.createDataFrame([("NAN", i) for i in range(30)] + [("A", 1), ("A", 1), (None, 4)], "p string, parent int")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = join_repeated(rows, parents.hint("merge"), "k", "p", parents, "p", at_once=4)
        tasks = found.where("k = 'NAN'").groupBy(F.spark_partition_id()).count().count()
    finally:
        spark.conf.set(setting, before)
    plain = rows.join(parents, F.col("k") == F.col("p"), "left")
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))
    assert tasks > 1
