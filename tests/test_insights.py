"""Business questions on small tables made up for the tests, with results worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from cleanledger.operators import dashboard, insights
from cleanledger.operators.fact import FACT_SCHEMA

SCHEMA = ", ".join(f"{name} {kind}" for name, kind in FACT_SCHEMA)


def fact(spark, *movements):
    """Fact rows from the columns given; the rest is null."""

    def value(kind, v):
        return Decimal(str(v)) if v is not None and kind.lower().startswith("decimal") else v

    rows = [tuple(value(kind, m.get(name)) for name, kind in FACT_SCHEMA) for m in movements]
    return spark.createDataFrame(rows, SCHEMA)


def sale(**columns):
    return {"tipo_movimiento": "VENTA", "canal_movimiento": "POS", **columns}


def refund(**columns):
    return {"tipo_movimiento": "DEVOLUCION", "canal_movimiento": "POS", **columns}


def test_store_month_returns_compares_with_the_usual_rate(spark):
    may, june = datetime(2025, 5, 31, 23), datetime(2025, 6, 1)
    df = fact(spark, sale(store_id="S1", fecha_movimiento=may, importe_abs=100), refund(store_id="S1", fecha_movimiento=may, importe_abs=30),
              sale(store_id="S1", fecha_movimiento=june, importe_abs=100), refund(store_id="S1", importe_abs=10),
              sale(store_id="S2", canal_movimiento="ONLINE", importe_abs=9))
    got = {(r.store_id, r.mes): tuple(r)[2:] for r in insights.store_month_returns(df).collect()}
    assert got == {
        ("S1", date(2025, 5, 1)): (100.0, 30.0, 1, 0.3, 0.2, 0.3 / 0.2),
        ("S1", date(2025, 6, 1)): (100.0, 0.0, 0, 0.0, 0.2, 0.0),
        ("S1", None): (0.0, 10.0, 1, None, 0.2, None),
    }


def test_returns_take_back_their_margin(spark):
    df = fact(spark, sale(categoria="Muebles", importe_abs=100, margen_bruto=40), refund(categoria="Muebles", importe_abs=50, coste_total=30),
              refund(categoria="Muebles", importe_abs=7), refund(importe_abs=5, coste_total=1))
    got = {r.categoria: tuple(r)[1:] for r in insights.return_adjusted_margin(df).collect()}
    assert got == {"Muebles": (100.0, 57.0, 0.57, 40.0, 20.0, 20.0), None: (0.0, 5.0, None, 0.0, 4.0, -4.0)}


def test_refund_audit_counts_repeated_exports_once(spark):
    day, before = datetime(2025, 5, 2, 9), datetime(2025, 5, 1, 9)
    twice = refund(doc_id="fine", importe_abs=6, cantidad_abs=1, return_id="R1")
    df = fact(spark, sale(doc_id="fine", importe_abs=10, cantidad_abs=1), twice, twice,
              sale(doc_id="over", importe_abs=10, cantidad_abs=1), refund(doc_id="over", importe_abs=11, cantidad_abs=1),
              sale(doc_id="unknown", cantidad_abs=1), refund(doc_id="unknown", importe_abs=11, cantidad_abs=2),
              sale(doc_id="early", importe_abs=10, cantidad_abs=1, fecha_movimiento=day), refund(doc_id="early", fecha_movimiento=before),
              refund(importe_abs=5), sale(doc_id="sold", importe_abs=1))
    got = {r.doc_id: tuple(r)[1:] for r in insights.refund_audit(df).collect()}
    assert got == {
        "over": (10.0, 11.0, 1.0, 1.0, True, False, False),
        "unknown": (None, 11.0, 1.0, 2.0, False, True, False),
        "early": (10.0, 0.0, 1.0, 0.0, False, False, True),
    }


def test_rows_of_a_shared_document_are_compared_in_several_tasks(spark):
    # "NAN" stands for documents whose id was never filled in.
    df = fact(spark, *(sale(doc_id="NAN", importe_abs=i % 50) for i in range(100)))
    rows = insights.distinct_rows(df)
    assert rows.count() == 50
    assert rows.select(F.spark_partition_id()).distinct().count() > 1


def test_products_bought_together(spark):
    lines = [("1", "A"), ("1", "B"), ("1", "B"), ("2", "A"), ("2", "B"), ("3", "A"), ("4", "C"), (None, "B"), ("4", None)]
    df = fact(spark, *(sale(doc_id=d, product_id=p) for d, p in lines), refund(doc_id="3", product_id="B"))
    assert [tuple(r) for r in insights.products_bought_together(df).collect()] == [("A", "B", 2, 0.5, 2 / 3, 1.0, 2 / 3 / 0.5)]


def test_stock_cover_days_uses_the_last_window(spark):
    days = [date(2025, 6, 1), date(2025, 6, 30)]
    stock = spark.createDataFrame(
        [(days[0], "S", "P", Decimal(9), Decimal(1)), (days[1], "S", "P", Decimal(4), Decimal(5)), (days[1], "S", "P", Decimal(2), Decimal(1)),
         (days[1], "S", "Q", Decimal(3), None), (days[1], "S", "R", None, None)],
        "fecha date, store_id string, product_id string, stock_cierre decimal(18,4), stock_minimo decimal(18,4)")
    sold = spark.createDataFrame(
        [(datetime(2025, 6, 30, 23), "S", "P", Decimal(2)), (datetime(2025, 6, 21), "S", "P", Decimal(2)), (datetime(2025, 6, 20, 23), "S", "P", Decimal(50))],
        "fecha_hora timestamp, store_id string, product_id string, cantidad decimal(18,4)")
    got = {r.product_id: tuple(r)[2:] for r in insights.stock_cover_days(stock, sold, window=10).collect()}
    assert got == {"P": (days[1], Decimal(2), 4.0, 5.0, 1 / 3), "Q": (days[1], Decimal(3), 0.0, None, 0.0)}


def test_tier_changes_ignore_unknown_labels(spark):
    rows = [("c1", "GOLD", "2025-01-01"), (" C1 ", "oro", "2025-02-01"), ("C1", "???", "2025-03-01"), ("C1", "silver", "2025-04-01"),
            ("C1", "plata", "2025-04-01"), ("C1", "oro", "2025-05-01"), ("C2", "oro", "2025-01-01"), (None, "plata", "2025-02-01")]
    df = spark.createDataFrame(rows, "customer_id string, tier_fidelizacion string, ultima_actualizacion string")
    assert {(r.customer_id, r.tier_anterior, r.fecha_anterior.month, r.tier_nuevo, r.fecha_nueva.month) for r in insights.tier_changes(df).collect()} == {
        ("C1", "Oro", 2, "Plata", 4), ("C1", "Plata", 4, "Oro", 5)}


def test_campaign_results_count_from_the_first_enrolment(spark):
    enrolled = spark.createDataFrame(
        [("1", "C1", "pack", datetime(2025, 5, 1, 12)), ("2", "C1", "vip", datetime(2025, 5, 9)), ("3", "C2", "pack", datetime(2025, 5, 1))],
        "id string, customer_id string, oferta_sugerida string, creado_el timestamp")
    df = fact(spark, *(sale(customer_id="C1", importe_abs=5, fecha_movimiento=t) for t in (datetime(2025, 5, 1, 11), datetime(2025, 5, 4), datetime(2025, 5, 6), None)),
              refund(customer_id="C2", importe_abs=5, fecha_movimiento=datetime(2025, 5, 4)))
    assert [tuple(r) for r in insights.campaign_results(enrolled, df).collect()] == [("pack", 2, 1, 0.5, 10.0, 3.0)]


def test_dashboard_choices(spark):
    df = fact(spark, sale(customer_id="C1", categoria="Muebles", importe_abs=10, margen_bruto=4), sale(customer_id="C1", importe_abs=30, margen_bruto=1),
              refund(customer_id="C2", canal_movimiento="ONLINE", categoria="Muebles", importe_abs=5), sale(customer_id="C3", categoria="Muebles", importe_abs=1))
    score = spark.createDataFrame([("C1", 10, 200, 40.0, 0.0, True), ("C2", 5, 300, 0.0, 0.0, True), ("C3", 90, 1, 1.0, 0.0, False)],
                                  "customer_id string, score int, recencia_dias int, gasto_total double, tasa_devolucion_cliente double, riesgo_fuga boolean")
    kpis = {tuple(r)[:2]: tuple(r)[2:] for r in dashboard.kpis_by_choice(df, score).collect()}
    assert len(kpis) == 15
    assert kpis["TODOS", "TODAS"] == (41.0, 5.0, 5 / 41, 2) and kpis["POS", "Muebles"] == (11.0, 4.0, None, 2)
    assert kpis["ONLINE", "Muebles"] == (None, None, None, 2) == kpis["ONLINE", "Decoracion"]
    lists = {tuple(r)[:4]: r.categoria_preferida for r in dashboard.risk_lists_by_choice(df, score, k=1).collect()}
    assert lists == {
        ("TODOS", "TODAS", "C2", "ONLINE"): "Muebles", ("TODOS", "Muebles", "C2", "ONLINE"): "Muebles", ("POS", "TODAS", "C1", "POS"): None,
        ("POS", "Muebles", "C1", "POS"): "Muebles", ("ONLINE", "TODAS", "C2", "ONLINE"): "Muebles", ("ONLINE", "Muebles", "C2", "ONLINE"): "Muebles"}
