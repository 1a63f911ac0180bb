"""Physical plan properties that matter at scale."""

import pytest

from cleanledger.operators import features, scoring
from cleanledger.operators.keys import number_rows
from cleanledger.plans import queries as Q


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_global_window(spark, sf0001):
    plan = _plan(scoring.customer_score(features.customer_features(Q.fact_rows(spark, sf0001))))
    assert "Window" not in plan
    assert "Subquery" in plan


def test_numbering_has_no_global_window_over_rows(spark, sf0001):
    fact = Q.fact_rows(spark, sf0001).select("source_file", "doc_id", "line_id", "return_id")
    plan = _plan(number_rows(fact, ["source_file", "doc_id", "line_id", "return_id"]))
    # The only window runs over the per-partition count table, which is broadcast.
    assert "row_number" not in plan
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", [ "stock_risk"])
def test_grouped_jobs_aggregate_partially(spark, sf0001, name):
    plan = _plan(getattr(Q, name)(spark, sf0001))
    assert "partial_" in plan


def test_customer_features_aggregate_partially(spark, sf0001):
    plan = _plan(features.customer_features(Q.fact_rows(spark, sf0001)))
    assert "partial_sum" in plan and "partial_count" in plan


def test_scans_are_pruned(spark, sf0001):
    df = Q.conform_stock(spark, sf0001).select("product_id", "stock_cierre")
    plan = _plan(df)
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "stock_reservado" not in scan and "fuente" not in scan
