"""Customers over time: shared identities, probable sales, churn and period
summaries. All rows are made up for the tests."""

import random
import tempfile
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from cleanledger.operators import churn, identity, summaries
from test_insights import fact, sale


def test_people_are_found_through_chains_and_a_very_common_phone(spark):
    rows = [(f"K{i:03}", f"k{i}@x.es", f"+34 {600000000 + i // 2}") for i in range(200)]  # pairs by phone
    rows += [(f"L{i:03}", f"k{i}@x.es" if i % 2 else f"k{i + 2}@x.es", None) for i in range(0, 199)]
    rows += [(f"shop{i}", None, f"0034-91.555 12 {34 if i else '34 '}") for i in range(3000)]
    rows += [("alone", "no-at-sign", "12345678"), ("alone2", "no-at-sign", "12345678"), (None, "k1@x.es", None), ("Z", None, None)]
    customers = spark.createDataFrame(rows, "customer_id string, email string, telefono string")
    got = {r.customer_id: (r.persona_id, r.n_clientes) for r in identity.duplicate_customers(customers).collect()}

    leader = {r[0]: r[0] for r in rows if r[0]}

    def lead(x):
        while leader[x] != x:
            x = leader[x]
        return x

    seen = {}
    for customer, email, phone in rows:
        digits = "".join(c for c in phone or "" if c.isdigit())
        for contact in (email if "@" in (email or "") else None, digits[-9:] if len(digits) >= 9 else None):
            if customer and contact:
                a, b = sorted((lead(seen.setdefault(contact, customer)), lead(customer)))
                leader[b] = a
    groups = {}
    for customer in leader:
        groups.setdefault(lead(customer), []).append(customer)
    assert got == {c: (p, len(cs)) for p, cs in groups.items() if len(cs) > 1 for c in cs}
    assert max(map(len, groups.values())) == 3000 and identity.duplicate_customers(customers.limit(0)).count() == 0


def test_summaries_answer_any_period_and_change_by_day(spark):
    rng = np.random.default_rng(0)
    day = date(2025, 1, 1)
    rows = [
        sale(fecha_movimiento=datetime(2025, 1 + i % 3, 1 + i % 20), doc_id=f"D{i // 2}" if i % 50 else None,
             customer_id=f"C{rng.integers(700)}", importe_abs=int(rng.integers(1, 1000)))
        for i in range(4000)
    ]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/summaries"
    summaries.refresh_summaries(fact(spark, *rows), path)
    extra = sale(fecha_movimiento=datetime(2025, 1, 1, 9), doc_id="new", customer_id="new", importe_abs=5000)
    # Only the first of January is told to have changed, so the second stays as it was.
    later = fact(spark, *rows, extra, {**extra, "fecha_movimiento": datetime(2025, 1, 2)})
    summaries.refresh_summaries(later, path, spark.createDataFrame([(day,)], "dia date"))
    stored = summaries.stored_summaries(spark, path)
    assert stored.count() == stored.select("dia", "canal_movimiento").distinct().count()

    for first, last in ((day, day), (date(2025, 1, 2), date(2025, 2, 10)), (day, date(2025, 12, 31))):
        within = [r for r in [*rows, extra] if first <= r["fecha_movimiento"].date() <= last]
        (got,) = summaries.merged(stored.where(f"dia BETWEEN '{first}' AND '{last}'"), "canal_movimiento").collect()
        baskets = {}
        for r in within:
            if r["doc_id"]:
                key = r["doc_id"], r["fecha_movimiento"].date()
                baskets[key] = baskets.get(key, 0) + r["importe_abs"]
        values = np.array(list(baskets.values()))
        assert got.ventas == sum(r["importe_abs"] for r in within) and got.n_cestas == len(values)
        assert got.clientes_aprox == pytest.approx(len({r["customer_id"] for r in within}), rel=0.05)
        for share, value in ((0.5, got.cesta_p50), (0.9, got.cesta_p90)):
            assert (values < value).mean() <= share + 0.02 and (values <= value).mean() >= share - 0.02
    assert {r.mes.month for r in summaries.rolling_years(stored).collect()} == {1, 2, 3}


def test_churn_is_learned_and_a_saved_model_is_used_again(spark):
    rng = random.Random(1)
    end = datetime(2025, 12, 31)
    rows = []
    for i in range(1500):
        # Weekly to half-yearly buyers, some of whom left long ago.
        pace, gone = rng.choice([7, 30, 60, 170]), rng.choice([0, 0, 200, 400])
        day = end - timedelta(days=gone + rng.randint(0, pace))
        for n in range(rng.randint(1, 8)):
            rows.append(sale(customer_id=f"C{i}", doc_id=f"D{i}-{n}", fecha_movimiento=day, importe_abs=10))
            day -= timedelta(days=pace)
    rows += [sale(customer_id="today", doc_id="T", fecha_movimiento=end), sale(customer_id=None, fecha_movimiento=end)]
    df = fact(spark, *rows)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    got = {r.customer_id: r for r in churn.churn_model(df, path).collect()}
    cut = end - timedelta(days=churn.HORIZON_DAYS)
    last, before = {}, {}
    for r in rows[:-1]:
        c, day = r["customer_id"], r["fecha_movimiento"]
        last[c] = max(last.get(c, day), day)
        before[c] = before.get(c, 0) + (day <= cut)
    assert {c: r.compras_previas for c, r in got.items()} == before
    assert {c: r.se_fue for c, r in got.items()} == {c: last[c] <= cut if before[c] else None for c in last}
    assert got["today"].prob_fuga is None and all(0 <= r.prob_hoy <= 1 for r in got.values())

    tested = [r for r in got.values() if r.en_prueba]
    left, stayed = ([r.prob_fuga for r in tested if r.se_fue is gone] for gone in (True, False))
    assert np.mean([a > b for a in left for b in stayed]) > 0.85 and 0.1 < len(tested) / len(got) < 0.3

    # Someone new is scored by the saved model; everybody else as before.
    again = churn.churn_model(df.union(fact(spark, sale(customer_id="new", doc_id="N", fecha_movimiento=end))), path)
    again = {r.customer_id: r.prob_hoy for r in again.collect()}
    assert again.pop("new") == pytest.approx(got["today"].prob_hoy, abs=0.2)
    assert again == {c: r.prob_hoy for c, r in got.items()}
    assert churn.churn_model(df.limit(0), path + "-none").count() == 0
    with pytest.raises(ValueError, match="nobody to learn from"):
        churn.churn_model(df.where("customer_id = 'today'"), path + "-none")
