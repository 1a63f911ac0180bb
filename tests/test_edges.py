"""Boundary rows: thresholds, all-zero maxima, tolerance limits, empty slices."""

from decimal import Decimal

from pyspark.sql import functions as F

from cleanledger.operators import contracts, features, scoring

FEATURES_DDL = ("customer_id string, gasto_total double, frecuencia bigint, ultima_compra timestamp, "
                "importe_devoluciones double, num_devoluciones bigint, ticket_medio double, "
                "tasa_devolucion_cliente double, recencia_dias int")


def test_churn_flag_boundaries(spark):
    df = spark.createDataFrame([(120, 39), (121, 39), (121, 40), (None, 10), (200, None)], "r int, s int")
    out = [r[0] for r in df.select(scoring.churn_flag(F.col("r"), F.col("s"))).collect()]
    assert out == [False, True, False, None, None]


def test_all_zero_maxima(spark):
    feats = spark.createDataFrame([("A", 0.0, 0, None, 0.0, 0, None, 0.0, 0),
                                   ("B", 0.0, 0, None, 0.0, 0, None, 0.0, 0)], FEATURES_DDL)
    rows = scoring.customer_score(feats).collect()
    for r in rows:
        assert (r["gasto_norm"], r["frecuencia_norm"], r["recencia_norm"], r["dev_norm"]) == (0.0, 0.0, 1.0, 1.0)
        assert r["score"] == 30 and r["riesgo_fuga"] is False


def test_negative_refunds_push_score_past_100(spark):
    feats = spark.createDataFrame([("A", 10.0, 1, None, -50.0, 1, 10.0, -5.0, 0)], FEATURES_DDL)
    (r,) = scoring.customer_score(feats).collect()
    assert r["dev_norm"] == 6.0 and r["score"] == 150


def test_rule_exactly_at_tolerance(spark):
    df = spark.createDataFrame([("a@b.c",)] * 9 + [("bad",)], "email string")
    suite = contracts.Suite("s", (contracts.matches("email", contracts.EMAIL_PATTERN, 0.9),))
    (r,) = contracts.validate(df, suite).collect()
    assert (r["element_count"], r["unexpected_count"], r["success"]) == (10, 1, True)
    suite = contracts.Suite("s", (contracts.matches("email", contracts.EMAIL_PATTERN, 0.91),))
    assert not contracts.validate(df, suite).collect()[0]["success"]


def test_null_stock_minimum_is_not_below(spark):
    stock = spark.createDataFrame([("P1", Decimal("1"), None), ("P1", Decimal("1"), Decimal("5")),
                                   ("P1", None, Decimal("5"))], "product_id string, stock_cierre decimal(18,4), "
                                                               "stock_minimo decimal(18,4)")
    (r,) = features.stock_risk(stock).collect()
    assert abs(r["riesgo_rotura_stock"] - 1 / 3) < 1e-12 and r["stock_medio"] == 1.0
