"""Approximate aggregates for large facts: sketches merge across partitions,
so their cost is one pass with map-side combine and a fixed-size state per
group, however many distinct values there are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanledger.operators.fact import SALE

# HyperLogLog++ relative standard deviation for distinct customers.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_customers_by_month(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct buying customers per month and movement channel."""
    sales = fact.where(
        (F.col("tipo_movimiento") == SALE) & F.col("customer_id").isNotNull() & F.col("fecha_movimiento").isNotNull()
    )
    return sales.groupBy(
        F.trunc(F.to_date(F.col("fecha_movimiento")), "month").alias("mes"), "canal_movimiento"
    ).agg(F.approx_count_distinct("customer_id", rsd).alias("clientes_aprox"))


def ticket_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Ticket count and approximate p50/p90/p99 of ticket value per channel.

    A ticket is one (channel, doc_id) of sale rows; its value is the sum of its
    amounts (0 when all are null).
    """
    tickets = (
        fact.where((F.col("tipo_movimiento") == SALE) & F.col("doc_id").isNotNull())
        .groupBy("canal_movimiento", "doc_id")
        .agg(F.coalesce(F.sum("importe_abs"), F.lit(0)).cast("double").alias("v"))
    )
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return tickets.groupBy("canal_movimiento").agg(F.count(F.lit(1)).alias("n_tickets"), q.alias("q")).select(
        "canal_movimiento", "n_tickets", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )
