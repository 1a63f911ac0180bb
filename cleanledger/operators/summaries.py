"""Small daily summaries of sales that add up to any period.

Distinct customers and the spread of basket values can't be added up from daily
figures. Sketches can: each day and channel keeps one of its customers (HLL) and
one of its basket values (KLL), a few kilobytes each, and those of any days merge
into the answer for the whole period. The fact is read only for days whose sales
have changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CUSTOMER_BITS = 12  # error of about 1.6%
VALUE_SIZE = 800  # error of about 0.4% of the baskets
SPAN_MONTHS = 12


def daily_summaries(fact: DataFrame) -> DataFrame:
    """One row per day and channel with sales: amount, baskets and both sketches.

    A basket is one document on one day. Sales without a date are left out;
    those without a document or customer count for the amount."""
    sales = fact.where("tipo_movimiento = 'VENTA' AND fecha_movimiento IS NOT NULL")
    dia = F.to_date("fecha_movimiento").alias("dia")
    baskets = sales.groupBy(dia, "canal_movimiento", "doc_id").agg(F.sum("importe_abs").alias("valor"))
    value = F.when(F.col("doc_id").isNotNull(), F.coalesce("valor", F.lit(0)).cast("double"))
    amounts = baskets.groupBy("dia", "canal_movimiento").agg(
        F.coalesce(F.sum("valor"), F.lit(0)).cast("decimal(38,4)").alias("ventas"),
        F.count("doc_id").alias("n_cestas"),
        F.kll_sketch_agg_double(value, VALUE_SIZE).alias("cestas"),
    )
    customers = sales.groupBy(dia, "canal_movimiento").agg(
        F.hll_sketch_agg("customer_id", CUSTOMER_BITS).alias("clientes")
    )
    return amounts.join(customers, ["dia", "canal_movimiento"])


def refresh_summaries(fact: DataFrame, path: str, changed: DataFrame | None = None) -> None:
    """Store the summaries of all days, or only of the days in the column `dia`
    of `changed`. They are appended, and a day's newest ones count: other days
    are neither read nor written, and readers see the old or the new summaries."""
    if changed is not None:
        dia = F.to_date("fecha_movimiento")
        fact = fact.withColumn("dia", dia).join(changed.select("dia").distinct(), "dia", "left_semi").drop("dia")
    daily_summaries(fact).withColumn("escrito", F.current_timestamp()).write.mode("append").parquet(path)


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The newest stored summaries of each day. A day that lost all its sales
    keeps the last ones it had."""
    newest = F.max("escrito").over(Window.partitionBy("dia"))
    return spark.read.parquet(path).withColumn("newest", newest).where("escrito = newest").drop("escrito", "newest")


def merged(summaries: DataFrame, *period: str | Column) -> DataFrame:
    """The measures of each period, from the summaries of its days alone."""

    def value(share: float) -> Column:
        return F.when(F.col("n_cestas") > 0, F.kll_sketch_get_quantile_double("cestas", F.lit(share)))

    together = summaries.groupBy(*period).agg(
        F.sum("ventas").cast("double").alias("ventas"),
        F.hll_sketch_estimate(F.hll_union_agg("clientes")).alias("clientes_aprox"),
        F.sum("n_cestas").alias("n_cestas"),
        F.kll_merge_agg_double("cestas", VALUE_SIZE).alias("cestas"),
    )
    return together.withColumn("cesta_p50", value(0.5)).withColumn("cesta_p90", value(0.9)).drop("cestas")


def rolling_years(summaries: DataFrame, months: int = SPAN_MONTHS) -> DataFrame:
    """Each channel's measures over the `months` calendar months that end with
    each month in which it sold something."""
    month = F.trunc("dia", "month")
    sold = summaries.select(month.alias("mes"), "canal_movimiento").distinct()
    last = F.add_months(month, months - 1)
    spans = summaries.withColumn("mes", F.explode(F.sequence(month, last, F.expr("INTERVAL 1 MONTH"))))
    spans = spans.join(sold, ["mes", "canal_movimiento"], "left_semi")
    return merged(spans, "mes", "canal_movimiento").select(
        "mes", "canal_movimiento", "ventas", "clientes_aprox", "n_cestas", "cesta_p50", "cesta_p90"
    )
