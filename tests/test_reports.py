"""Reports, tuning, parsing and the landing audit against values worked out by hand."""

import tempfile

from cleanledger.functions import cleaning
from cleanledger.operators import scoring


def test_tuning_without_common_customers_keeps_the_grid(spark):
    score = spark.createDataFrame([("C1", 10, 50)], "customer_id string, recencia_dias int, score int")
    left = spark.createDataFrame([("C2", None)], "customer_id string, fecha_baja date")
    rows = scoring.tune_churn_thresholds(score, left).collect()
    assert len(rows) == len(scoring.RECENCY_GRID) * len(scoring.SCORE_GRID)
    assert sum(r.best for r in rows) == 1 and not any(r.tp + r.fp + r.fn + r.tn for r in rows)


def test_amounts_end_where_the_text_ends(spark):
    shape = cleaning.lit(cleaning.AMOUNT_SHAPE)
    found = spark.sql(f"SELECT '12.50' RLIKE {shape}, '12.50\\n' RLIKE {shape}, '12\\r\\n' RLIKE {shape}").first()
    assert tuple(found) == (True, False, False)
