"""Profiling of raw tables: sizes, value frequencies, repeated keys and
label-mapping audits. Each is a grouped count (map-side combined), so the
result size follows the number of distinct values, not the row count."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanledger.functions import cleaning as C


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count per table, one row each."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.lower()).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each raw value, null included, ordered by value (null first)."""
    return (
        df.groupBy(F.col(column).alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("raw_value").asc_nulls_first())
    )


def duplicate_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values (null included) occurring in more than one row of a table."""
    parts = []
    for name, (df, key) in tables.items():
        parts.append(
            df.groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(name).alias("table_name"), "key_value", "n")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def label_mapping(df: DataFrame, column: str, mapper: Callable[[str], Column], label: str) -> DataFrame:
    """Rows per raw value with the label it maps to. The mapping runs once per
    distinct value, after the count."""
    counts = df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("raw_value", mapper("raw_value").alias(label), "n")


def thousands_loss(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Per amount column, how many values are read, how many more would be with
    thousands marks allowed, how many never are, and the money so recovered."""

    def figures(column: str) -> Column:
        name = C.quote(column)
        given, plain, marked = (f"({x})" for x in (
            C.clean_nulls_sql(name), C.parse_amount_sql(name), C.parse_amount_sql(name, thousands=True)))
        return F.struct(
            F.lit(table).alias("tabla"), F.lit(column).alias("columna"),
            F.expr(f"count({given})").alias("n_valores"), F.expr(f"count({plain})").alias("n_leidos"),
            F.expr(f"count_if({plain} IS NULL AND {marked} IS NOT NULL)").alias("n_recuperados"),
            F.expr(f"count_if({given} IS NOT NULL AND {marked} IS NULL)").alias("n_ilegibles"),
            F.expr(f"CAST(coalesce(sum(CASE WHEN {plain} IS NULL THEN {marked} END), 0) AS DOUBLE)").alias("importe_recuperado"),
        )

    return df.agg(F.array(*[figures(c) for c in columns]).alias("f")).select(F.inline("f"))
