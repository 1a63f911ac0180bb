"""Customer score, churn flag and threshold tuning.

The table-wide maxima used for scaling are one scalar subquery (a single
aggregate row), not a window over the whole table, so scoring stays fully
parallel however many customers there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Score weights for spend, frequency, recency and low returns.
WEIGHTS = (0.40, 0.30, 0.20, 0.10)
RECENCY_THRESHOLD = 120
SCORE_THRESHOLD = 40

FEATURE_COLUMNS = (
    "customer_id", "gasto_total", "frecuencia", "ultima_compra", "importe_devoluciones", "num_devoluciones",
    "ticket_medio", "tasa_devolucion_cliente", "recencia_dias",
)


def churn_flag(recency, score, recency_threshold: int = RECENCY_THRESHOLD, score_threshold: int = SCORE_THRESHOLD):
    """Recency above and score below their thresholds, with SQL null logic."""
    return (recency > F.lit(recency_threshold)) & (score < F.lit(score_threshold))


def customer_score(
    features: DataFrame,
    recency_threshold: int = RECENCY_THRESHOLD,
    score_threshold: int = SCORE_THRESHOLD,
    weights: Sequence[float] = WEIGHTS,
) -> DataFrame:
    """Features plus normalised terms, a 0-100 score (not clamped) and risk flag."""
    maxima = features.agg(
        F.struct(
            F.max("gasto_total").alias("g"),
            F.max("frecuencia").alias("f"),
            F.max("recencia_dias").alias("r"),
        ).alias("m")
    ).scalar()
    max_g, max_f, max_r = maxima.getField("g"), maxima.getField("f"), maxima.getField("r")
    g = F.when(max_g > 0, F.col("gasto_total") / max_g).otherwise(F.lit(0.0))
    f = F.when(max_f > 0, F.col("frecuencia") / max_f).otherwise(F.lit(0.0))
    r = F.when(max_r > 0, F.lit(1.0) - F.col("recencia_dias") / max_r).otherwise(F.lit(1.0))
    d = F.greatest(F.lit(0.0), F.lit(1.0) - F.col("tasa_devolucion_cliente"))
    wg, wf, wr, wd = weights
    scored = features.select(
        *FEATURE_COLUMNS,
        g.alias("gasto_norm"),
        f.alias("frecuencia_norm"),
        r.alias("recencia_norm"),
        d.alias("dev_norm"),
    )
    raw = F.lit(100.0) * (
        F.lit(wg) * F.col("gasto_norm") + F.lit(wf) * F.col("frecuencia_norm")
        + F.lit(wr) * F.col("recencia_norm") + F.lit(wd) * F.col("dev_norm")
    )
    scored = scored.withColumn("score", F.round(raw, 0).cast("int"))
    return scored.withColumn(
        "riesgo_fuga", churn_flag(F.col("recencia_dias"), F.col("score"), recency_threshold, score_threshold)
    )


RECENCY_GRID = (60, 90, 120, 150, 180, 240, 365)
SCORE_GRID = (20, 25, 30, 35, 40, 45, 50, 60)


def _bucket_index(value, thresholds, predicate) -> F.Column:
    """Number of thresholds t for which predicate(value, t) holds."""
    total = F.lit(0)
    for t in thresholds:
        total = total + F.when(predicate(value, F.lit(t)), 1).otherwise(0)
    return total


def tune_churn_thresholds(
    score: DataFrame,
    customers: DataFrame,
    recency_grid: Sequence[int] = RECENCY_GRID,
    score_grid: Sequence[int] = SCORE_GRID,
) -> DataFrame:
    """Confusion counts and F1 for every (recency, score) threshold pair against
    customers who left the programme (a non-null fecha_baja).

    Customers are first counted per cell of (how many recency thresholds they
    exceed, how many score thresholds they are under, label): at most
    (|R|+2) x (|S|+2) x 2 rows whatever the customer count. Only that small
    table meets the grid.
    """
    pop = score.select("customer_id", "recencia_dias", "score").join(
        customers.select("customer_id", F.col("fecha_baja").isNotNull().alias("_left")), "customer_id"
    )
    rec_sorted, score_sorted = sorted(recency_grid), sorted(score_grid)
    known = F.col("recencia_dias").isNotNull() & F.col("score").isNotNull()
    cells = pop.groupBy(
        F.when(known, _bucket_index(F.col("recencia_dias"), rec_sorted, lambda v, t: v > t)).alias("ri"),
        F.when(known, _bucket_index(F.col("score"), score_sorted, lambda v, t: v < t)).alias("si"),
        F.col("_left"),
    ).agg(F.count(F.lit(1)).alias("n"))
    # An empty cell keeps the whole grid when no customer is in both tables.
    cells = cells.unionByName(
        score.sparkSession.range(1).selectExpr("CAST(NULL AS INT) AS ri", "CAST(NULL AS INT) AS si", "false AS _left", "0L AS n")
    )
    # Recency threshold R is exceeded by index ri when R is among the first ri
    # sorted thresholds; score threshold S when S is among the last si.
    grid_rows = []
    for i, rt in enumerate(rec_sorted):
        for j, st in enumerate(score_sorted):
            grid_rows.append(F.struct(F.lit(rt).alias("R"), F.lit(st).alias("S"), F.lit(i).alias("i"), F.lit(j).alias("j")))
    grid = cells.select("*", F.explode(F.array(*grid_rows)).alias("g"))
    pred = (F.col("ri") > F.col("g.i")) & (F.col("si") >= F.lit(len(score_sorted)) - F.col("g.j"))
    pred = F.coalesce(pred, F.lit(False))
    label = F.col("_left")
    counts = grid.groupBy(F.col("g.R").alias("recency_threshold"), F.col("g.S").alias("score_threshold")).agg(
        F.sum(F.when(pred & label, F.col("n")).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(pred & ~label, F.col("n")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~pred & label, F.col("n")).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when(~pred & ~label, F.col("n")).otherwise(0)).cast("long").alias("tn"),
    )
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    counts = counts.withColumn("f1", F.when(denom > 0, (2 * F.col("tp")) / denom).otherwise(F.lit(0.0)))
    # The grid has |R| x |S| rows, so this ordering window is bounded.
    best = Window.orderBy(F.col("f1").desc(), F.col("recency_threshold").asc(), F.col("score_threshold").asc())
    return counts.withColumn("best", F.row_number().over(best) == 1).select(
        F.col("recency_threshold").cast("int"), F.col("score_threshold").cast("int"),
        "tp", "fp", "fn", "tn", "f1", "best",
    )
