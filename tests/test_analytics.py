"""Features, scores, measures, rankings and reports on small fact tables."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cleanledger.operators import contracts, features, scoring
from cleanledger.operators.fact import FACT_SCHEMA

FACT_DDL = ", ".join(f"{c} {t}" for c, t in FACT_SCHEMA)


def fact_of(spark, records):
    """A fact table from partial records; other columns are null."""
    cols = [c for c, _ in FACT_SCHEMA]
    data = []
    for r in records:
        r = dict(r)
        r.setdefault("es_devolucion", r.get("tipo_movimiento") == "DEVOLUCION")
        for money in ("importe_abs", "cantidad_abs", "margen_bruto"):
            if r.get(money) is not None:
                r[money] = Decimal(str(r[money]))
        data.append(tuple(r.get(c) for c in cols))
    return spark.createDataFrame(data, FACT_DDL)


def sale(cust, doc, amount, when, **kw):
    return {"tipo_movimiento": "VENTA", "customer_id": cust, "doc_id": doc, "importe_abs": amount,
            "fecha_movimiento": when, "canal_movimiento": kw.pop("canal", "POS"), **kw}


def ret(cust, amount, when, **kw):
    return {"tipo_movimiento": "DEVOLUCION", "customer_id": cust, "importe_abs": amount,
            "fecha_movimiento": when, "canal_movimiento": kw.pop("canal", "POS"), **kw}


@pytest.fixture()
def small_fact(spark):
    return fact_of(spark, [
        sale("A", "T1", 100, datetime(2024, 1, 1), categoria="Muebles", margen_bruto=40, cantidad_abs=1),
        sale("A", "T1", 50, datetime(2024, 1, 1), categoria="Muebles", margen_bruto=None, cantidad_abs=2),
        sale("A", "T2", None, datetime(2024, 3, 1), categoria="Textil hogar", cantidad_abs=1, canal="ONLINE"),
        ret("A", 30, datetime(2024, 3, 5), categoria="Muebles"),
        sale("B", None, 10, datetime(2023, 1, 1), categoria=None),
        ret("B", 5, datetime(2031, 1, 1), categoria="Iluminacion", canal="ONLINE"),
        ret("C", 7, None),
        sale(None, "T9", 1000, datetime(2024, 2, 1)),
    ])


def test_customer_features(spark, small_fact):
    out = {r["customer_id"]: r for r in features.customer_features(small_fact).collect()}
    assert set(out) == {"A", "B", "C"}
    a = out["A"]
    assert a["gasto_total"] == 150.0 and a["frecuencia"] == 2 and a["num_devoluciones"] == 1
    assert a["ticket_medio"] == 75.0 and a["tasa_devolucion_cliente"] == pytest.approx(0.2)
    assert a["ultima_compra"] == datetime(2024, 3, 1)
    # The anchor is the latest movement of any kind, the 2031 return included.
    assert a["recencia_dias"] == (datetime(2031, 1, 1) - datetime(2024, 3, 1)).days
    assert out["B"]["frecuencia"] == 0 and out["B"]["ticket_medio"] is None
    c = out["C"]
    assert c["gasto_total"] == 0.0 and c["tasa_devolucion_cliente"] == 0.0 and c["recencia_dias"] is None


def test_score_and_risk(spark, small_fact):
    score = {r["customer_id"]: r for r in scoring.customer_score(features.customer_features(small_fact)).collect()}
    a = score["A"]
    assert a["gasto_norm"] == 1.0 and a["frecuencia_norm"] == 1.0
    expected = round(100 * (0.4 + 0.3 + 0.2 * a["recencia_norm"] + 0.1 * 0.8))
    assert a["score"] == expected
    assert score["C"]["score"] is None and score["C"]["riesgo_fuga"] is None
    assert score["B"]["riesgo_fuga"] is True


def test_churn_tuning_matches_brute_force(spark):
    feats = spark.createDataFrame(
        [(f"C{i}", float(i), i % 5, None, 0.0, 0, None, 0.0, (i * 37) % 400) for i in range(60)]
        + [("CX", 1.0, 1, None, 0.0, 0, None, 0.0, None)],
        "customer_id string, gasto_total double, frecuencia bigint, ultima_compra timestamp, "
        "importe_devoluciones double, num_devoluciones bigint, ticket_medio double, "
        "tasa_devolucion_cliente double, recencia_dias int",
    )
    score = scoring.customer_score(feats)
    left = {f"C{i}" for i in range(0, 60, 3)} | {"CX"}
    crm = spark.createDataFrame([(c, datetime(2024, 1, 1) if c in left else None) for c in
                                 [f"C{i}" for i in range(60)] + ["CX", "ZZ"]], "customer_id string, fecha_baja timestamp")
    got = {(r["recency_threshold"], r["score_threshold"]): r for r in scoring.tune_churn_thresholds(score, crm).collect()}
    assert len(got) == 56 and sum(r["best"] for r in got.values()) == 1
    pop = [(r["customer_id"], r["recencia_dias"], r["score"]) for r in score.collect()]
    best = None
    for R in scoring.RECENCY_GRID:
        for S in scoring.SCORE_GRID:
            tp = fp = fn = tn = 0
            for cid, rec, sc in pop:
                pred = rec is not None and sc is not None and rec > R and sc < S
                lab = cid in left
                tp += pred and lab
                fp += pred and not lab
                fn += (not pred) and lab
                tn += (not pred) and not lab
            row = got[(R, S)]
            assert (row["tp"], row["fp"], row["fn"], row["tn"]) == (tp, fp, fn, tn)
            f1 = 2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else 0.0
            assert row["f1"] == pytest.approx(f1)
            if best is None or f1 > best[0]:
                best = (f1, R, S)
    assert got[(best[1], best[2])]["best"]


def test_contract_report(spark):
    df = spark.createDataFrame([("S1",), ("S1",), ("S2",), (None,), ("S003 ",), ("S003",)], "store_id string")
    rep = {r["rule"]: r for r in contracts.validate(df, contracts.STORES_BRONZE).collect()}
    assert rep["not_null"]["element_count"] == 6 and rep["not_null"]["unexpected_count"] == 1
    assert rep["unique"]["element_count"] == 5 and rep["unique"]["unexpected_count"] == 2
    assert not rep["unique"]["success"] and not rep["unique"]["suite_success"]
    empty = contracts.validate(df.where(F.lit(False)), contracts.STORES_BRONZE).collect()
    assert all(r["success"] for r in empty)
