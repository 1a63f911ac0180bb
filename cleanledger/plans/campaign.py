"""Reactivation campaign enrolment: append-only and safe to rerun.

Customers already in the campaign table are skipped with a left-anti join on
its distinct customer IDs; each new row's ID is derived from the campaign and
the customer (a name-based, UUID-shaped hash), so a rerun produces the same
IDs and appends nothing. The new rows are checkpointed before the append, so
the returned frame is exactly what was written even though the table changes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanledger.functions.vocab import suggest_offer
from cleanledger.sources.tables import ensure_checkpoint_dir

CAMPAIGN_NAME = "reactivacion"
UNKNOWN_CATEGORY = "Sin categoria"
# Longest values the campaign store accepts.
MAX_LENGTHS = {"customer_id": 32, "categoria_preferida": 80, "oferta_sugerida": 200}

CAMPAIGN_COLUMNS = ("id", "customer_id", "score", "recencia_dias", "categoria_preferida", "oferta_sugerida",
                    "en_campania", "creado_el")


def enrolment_id(customer_id: Column, campaign: str = CAMPAIGN_NAME) -> Column:
    """UUID-shaped text (version 5 layout) from a SHA-1 of campaign and customer."""
    h = F.sha1(F.concat(F.lit(campaign + ":"), customer_id))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def enrolment_rows(actionable: DataFrame, run_time: datetime, campaign: str = CAMPAIGN_NAME) -> DataFrame:
    """Campaign rows for actionable risk-list rows."""
    return actionable.select(
        enrolment_id(F.col("customer_id"), campaign).alias("id"),
        "customer_id",
        F.col("score").cast("int").alias("score"),
        F.col("recencia_dias").cast("int").alias("recencia_dias"),
        F.coalesce(F.col("categoria_preferida"), F.lit(UNKNOWN_CATEGORY)).alias("categoria_preferida"),
        suggest_offer("categoria_preferida").alias("oferta_sugerida"),
        F.lit(True).alias("en_campania"),
        F.lit(run_time).cast("timestamp").alias("creado_el"),
    )


def check_lengths(rows: DataFrame) -> None:
    """Reject rows the campaign store cannot hold."""
    too_long = F.lit(False)
    for col, limit in MAX_LENGTHS.items():
        too_long = too_long | (F.length(col) > limit)
    bad = rows.where(too_long).select("customer_id").limit(5).collect()
    if bad:
        raise ValueError(f"campaign values too long for customers: {[r['customer_id'] for r in bad]}")


def enrol(spark: SparkSession, actionable: DataFrame, campaign_path: str, run_time: datetime,
          campaign: str = CAMPAIGN_NAME, fmt: str = "parquet") -> DataFrame:
    """Append actionable customers not yet enrolled; return the appended rows.

    Write errors propagate. Never rewrites existing rows.
    """
    ensure_checkpoint_dir(spark)
    enrolled = spark.read.format(fmt).load(campaign_path).select("customer_id").distinct()
    new = enrolment_rows(actionable.join(enrolled, "customer_id", "left_anti"), run_time, campaign)
    new = new.select(*CAMPAIGN_COLUMNS).checkpoint(eager=True)
    check_lengths(new)
    new.write.mode("append").format(fmt).save(campaign_path)
    return new
