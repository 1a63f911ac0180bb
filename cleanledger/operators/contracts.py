"""Data-quality contracts: named rule suites evaluated as Spark aggregates.

All row-level rules of a suite are counted in one aggregation over the table;
each uniqueness rule is one grouped count. The report has one row per rule:
rows judged, rows breaking it, whether the share of good rows reaches
`mostly`, and whether the whole suite passes. Values are judged as stored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One expectation. kind: not_null, unique, regex, in_set or between."""

    kind: str
    column: str
    mostly: float = 1.0
    pattern: str | None = None
    values: tuple | None = None
    low: float | None = None
    high: float | None = None

    def judged(self) -> Column:
        c = F.col(self.column)
        return F.lit(True) if self.kind == "not_null" else c.isNotNull()

    def broken(self) -> Column:
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "regex":
            return c.isNotNull() & ~c.rlike(self.pattern)
        if self.kind == "in_set":
            return c.isNotNull() & ~c.isin(*self.values)
        if self.kind == "between":
            return c.isNotNull() & ~c.between(F.lit(self.low), F.lit(self.high))
        raise ValueError(f"not a row rule: {self.kind}")


def not_null(column: str, mostly: float = 1.0) -> Rule:
    return Rule("not_null", column, mostly)


def unique(column: str, mostly: float = 1.0) -> Rule:
    return Rule("unique", column, mostly)


def matches(column: str, pattern: str, mostly: float = 1.0) -> Rule:
    return Rule("regex", column, mostly, pattern=pattern)


def in_set(column: str, values: Sequence, mostly: float = 1.0) -> Rule:
    return Rule("in_set", column, mostly, values=tuple(values))


def between(column: str, low: float, high: float, mostly: float = 1.0) -> Rule:
    return Rule("between", column, mostly, low=low, high=high)


@dataclass(frozen=True)
class Suite:
    name: str
    rules: tuple[Rule, ...]


def _row(rule: Rule, judged: Column, broken: Column) -> Column:
    return F.struct(
        F.lit(rule.kind).alias("rule"),
        F.lit(rule.column).alias("column_name"),
        F.lit(float(rule.mostly)).alias("mostly"),
        judged.cast("long").alias("element_count"),
        broken.cast("long").alias("unexpected_count"),
    )


def _counts(rules: Sequence[Rule]) -> list[Column]:
    """How many rows each row rule judges and how many break it."""
    return [
        *[F.count_if(r.judged()).alias(f"j{i}") for i, r in enumerate(rules)],
        *[F.count_if(r.broken()).alias(f"b{i}") for i, r in enumerate(rules)],
    ]


def _counted(rules: Sequence[Rule], counts: DataFrame) -> DataFrame:
    """Report rows from the one row of `_counts`."""
    return counts.select(F.inline(F.array(*[_row(r, F.col(f"j{i}"), F.col(f"b{i}")) for i, r in enumerate(rules)])))


def _repeats(df: DataFrame, rule: Rule) -> DataFrame:
    """The report row of a uniqueness rule."""
    values = df.select(F.col(rule.column).alias("value")).dropna()
    per_value = values.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    totals = per_value.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("j"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("b"),
    )
    return totals.select(F.inline(F.array(_row(rule, F.col("j"), F.col("b")))))


def _report(suite: Suite, parts: Sequence[DataFrame]) -> DataFrame:
    report = reduce(DataFrame.unionByName, parts)
    good_share = (F.col("element_count") - F.col("unexpected_count")) / F.col("element_count")
    success = (F.col("element_count") == 0) | (good_share >= F.col("mostly"))
    report = report.withColumn("success", success)
    # The report has one row per rule, so this window is bounded by the suite size.
    whole = Window.partitionBy()
    return report.select(
        F.lit(suite.name).alias("suite"), "rule", "column_name", "mostly", "element_count", "unexpected_count",
        "success", F.min(F.col("success").cast("int")).over(whole).cast("boolean").alias("suite_success"),
    )


def validate(df: DataFrame, suite: Suite) -> DataFrame:
    """Evaluate a suite over the whole table; one report row per rule."""
    row_rules = [r for r in suite.rules if r.kind != "unique"]
    parts = [_counted(row_rules, df.agg(*_counts(row_rules)))] if row_rules else []
    return _report(suite, parts + [_repeats(df, r) for r in suite.rules if r.kind == "unique"])


def validate_while_saving(df: DataFrame, suite: Suite, save: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The saved table and the report of `validate` on it.

    `save` writes the table it is given, once, and returns it read back. Row
    rules are counted as the rows pass on their way to the files, which saves a
    scan of the table; only uniqueness rules read it again. Spark adds a writing
    task's counts once, also after the task was repeated.
    """
    row_rules = [r for r in suite.rules if r.kind != "unique"]
    if not row_rules:
        saved = save(df)
        return saved, validate(saved, suite)
    seen = Observation()
    saved = save(df.observe(seen, *_counts(row_rules)))
    counts = df.sparkSession.createDataFrame([tuple(seen.get.values())], ", ".join(f"{c} long" for c in seen.get))
    parts = [_counted(row_rules, counts)]
    return saved, _report(suite, parts + [_repeats(saved, r) for r in suite.rules if r.kind == "unique"])


def enforce(report: DataFrame) -> None:
    """Raise when a suite failed (the report is one row per rule)."""
    failed = [r["rule"] + ":" + r["column_name"] for r in report.where(~F.col("success")).collect()]
    if failed:
        raise ValueError(f"data contract failed: {', '.join(failed)}")


# Suites of the retail model.
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+$"

CRM_BRONZE = Suite(
    "crm_bronze_contract",
    (
        not_null("customer_id"),
        unique("customer_id"),
        matches("email", EMAIL_PATTERN, 0.90),
        in_set("tier_fidelizacion", ("Bronce", "Plata", "Oro", "Platino")),
    ),
)

STORES_BRONZE = Suite("tiendas_bronze_contract", (not_null("store_id"), unique("store_id")))

FACT_GOLD = Suite(
    "gold_fact_contract",
    (
        in_set("tipo_movimiento", ("VENTA", "DEVOLUCION")),
        not_null("fecha_movimiento", 0.995),
        not_null("importe_abs", 0.995),
        between("importe_abs", 0, 50000, 0.995),
        in_set("categoria", ("Decoracion", "Iluminacion", "Muebles", "Textil hogar"), 0.95),
    ),
)
