"""Typed, cleaned projections of raw tables.

A `TableSpec` lists output columns with the rule that produces each from a raw
string column. `conform` turns a spec into one `select` (one projection, no
per-row Python), and, for master tables, keeps one row per cleaned key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanledger.functions import cleaning as C
from cleanledger.functions import vocab as V

# Session setting: "true" makes every job also read amounts with thousands marks.
THOUSANDS_SETTING = "cleanledger.amounts.thousandsMarks"

# Rule name -> SQL text over a SQL expression.
RULES_SQL: dict[str, Callable[[str], str]] = {
    "id": C.clean_id_sql,
    "text": C.clean_text_sql,
    "bool": C.parse_bool_sql,
    "date": lambda x: f"CAST({C.parse_timestamp_sql(x, cleaned=True)} AS DATE)",
    "timestamp": lambda x: C.parse_timestamp_sql(x, cleaned=True),
    "email": C.clean_email_sql,
    "category": lambda x: V.lookup_sql(x, V.CATEGORIES),
    "payment": lambda x: V.lookup_sql(x, V.PAYMENTS),
    "tier": lambda x: V.lookup_sql(x, V.TIERS),
    "raw": lambda x: x,
}


# Rules that read their input many times, and what is done to it once before.
PREPARED: dict[str, tuple[str, Callable[[str], str]]] = {
    "date": ("_ct_", C.clean_text_sql),
    "timestamp": ("_ct_", C.clean_text_sql),
    "category": ("_mk_", C.match_key_sql),
    "payment": ("_mk_", C.match_key_sql),
    "tier": ("_mk_", C.match_key_sql),
}


def reads_thousands(spark: SparkSession) -> bool:
    return spark.conf.get(THOUSANDS_SETTING, "false").lower() == "true"


def _amount_rules(thousands: bool) -> dict[str, Callable[[str], str]]:
    return {
        "money": lambda x: C.parse_amount_sql(x, thousands),
        "number": lambda x: f"CAST({C.parse_amount_sql(x, thousands)} AS DOUBLE)",
        "int": lambda x: f"try_cast({C.parse_amount_sql(x, thousands)} AS INT)",
    }


@dataclass(frozen=True)
class Field:
    """One output column: its name, its rule and the raw column it reads."""

    name: str
    rule: str
    source: str | None = None

    @property
    def raw(self) -> str:
        return self.source or self.name


@dataclass(frozen=True)
class TableSpec:
    """How one raw table becomes a typed table.

    key: when set, one row is kept per cleaned key (null keys form one group).
    latest: a timestamp output column; the latest value wins among rows of a key
    (null loses). Remaining ties go to the row that is smallest comparing the
    output columns in order, nulls last.
    """

    name: str
    fields: Sequence[Field]
    key: str | None = None
    latest: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]


def project(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply each field's rule, without deduplication.

    Date and time text and labels are cleaned in a first projection and read in
    a second; those rules read their input many times, and Catalyst keeps the
    two projections apart rather than repeat the cleaning inside each read. Each
    projection is sent to Spark as one list of SQL expressions.
    """
    prepared = {PREPARED[f.rule][0] + f.raw: PREPARED[f.rule][1](C.quote(f.raw)) for f in spec.fields if f.rule in PREPARED}
    staged = df.selectExpr(
        *[C.quote(c) for c in df.columns],
        *[f"{cleaned} AS {C.quote(name)}" for name, cleaned in sorted(prepared.items())],
    )
    rules = RULES_SQL | _amount_rules(reads_thousands(df.sparkSession))
    exprs = []
    for f in spec.fields:
        source = C.quote(PREPARED[f.rule][0] + f.raw if f.rule in PREPARED else f.raw)
        exprs.append(f"{rules[f.rule](source)} AS {C.quote(f.name)}")
    return staged.selectExpr(*exprs)


def _preference_sql(columns: list[str], latest: str | None) -> str:
    """Sort key whose minimum is the preferred row of a group."""
    parts: list[str] = []
    if latest:
        parts += [f"{C.quote(latest)} IS NULL", f"-unix_micros({C.quote(latest)})"]
    for c in columns:
        parts += [f"{C.quote(c)} IS NULL", C.quote(c)]
    return "named_struct(" + ", ".join(f"'k{i}', {p}" for i, p in enumerate(parts)) + ")"


def keep_one_per_key(df: DataFrame, key: str, latest: str | None = None) -> DataFrame:
    """One row per key value, null being one value.

    Expressed as a grouped `min_by`, so partial aggregation runs before the
    shuffle and a hot key is reduced map-side instead of landing whole on one
    task (which a row_number window would do).
    """
    cols = df.columns
    others = [c for c in cols if c != key]
    payload = "named_struct(" + ", ".join(f"{C.lit(c)}, {C.quote(c)}" for c in others) + ")"
    best = F.expr(f"min_by({payload}, {_preference_sql(cols, latest)})")
    # The key comes from the grouping column: a caller that needs only the keys
    # lets Catalyst prune the row choice away, leaving a one-column distinct.
    picked = [C.quote(key) if c == key else f"_best.{C.quote(c)} AS {C.quote(c)}" for c in cols]
    return df.groupBy(key).agg(best.alias("_best")).selectExpr(*picked)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed, cleaned table; one row per key for master tables."""
    out = project(df, spec)
    if spec.key:
        out = keep_one_per_key(out, spec.key, spec.latest)
    return out
