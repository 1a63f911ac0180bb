"""Gapless surrogate IDs in a global sort order, without a single-task window.

`row_number()` over an unpartitioned window moves every row through one task.
Instead, rows are range-partitioned on the sort key (Spark samples the
boundaries), sorted within each partition, and numbered locally from
`monotonically_increasing_id`, whose low 33 bits are the position inside the
partition (AQE may merge adjacent ranges, which keeps the order). The
numbered rows are checkpointed, so the partition assignment is frozen; then a
per-partition count (one row per partition) gives each partition its offset,
which is broadcast back. A table that is already stored needs no checkpoint:
`number_stored_rows` counts fixed ranges of it instead. A random salt is the last sort
column, so even a huge group of rows tied on the whole key is spread over many
partitions; tied rows are interchangeable, so any order among them is correct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanledger.sources.tables import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1

ROWS_PER_RANGE = 1_000_000
MOST_RANGES = 10_000
SAMPLED_PER_RANGE = 20
_SAMPLE_STEPS = 1_000_003
PARENTS_AT_ONCE = 500


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    *,
    id_col: str = "fact_id",
    prefix: str = "F",
    width: int = 6,
    partitions: int | None = None,
    seed: int = 17,
    start: int = 0,
) -> DataFrame:
    """Add `id_col` = prefix + (start + 1-based position), zero-padded to `width` digits.

    Order: each `order_by` column ascending with nulls first (strings compare by
    code point). The numbering is gapless and unique from 1 to the row count.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [F.col(c).asc_nulls_first() for c in order_by] + [F.col("_salt").asc()]
    salted = df.withColumn("_salt", F.rand(seed))
    # Without an explicit count the range exchange starts from the session's
    # shuffle partitions and AQE merges adjacent small ranges, which keeps the
    # global order; a given count is used as is.
    ranged = salted.repartitionByRange(partitions, *keys) if partitions else salted.repartitionByRange(*keys)
    local = (
        ranged
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
        .drop("_salt")
        .checkpoint(eager=True)
    )
    # One row per partition: a bounded table, so broadcasting it is safe.
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    position = F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + 1 + F.lit(start)
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, F.format_string(f"{prefix}%0{width}d", position))
        .drop("_pid", "_pos", "_off")
    )


def range_count(stored: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> int:
    """How many partitions `number_rows` needs for a stored table, so that a task
    sorts about `rows_per_range` rows however large the table is."""
    return max(stored.sparkSession.sparkContext.defaultParallelism, -(-stored.count() // rows_per_range))


def number_stored_rows(
    stored: DataFrame,
    order_by: Sequence[str],
    *,
    id_col: str = "fact_id",
    prefix: str = "F",
    width: int = 6,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """The IDs of `number_rows` for a Parquet table as it was read, without a
    checkpoint: whoever saves the result writes each row once.

    The sort order is cut into fixed ranges first. Counting the rows of each
    reads the `order_by` columns alone, and a row's ID is its place in its range
    after the rows of all ranges before. A row's file and place in it break
    ties, so a large group of tied rows is spread over several ranges and a
    repeated task finds the same rows in the same range.
    """
    spark = stored.sparkSession
    tie = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    rows = stored.select("*", tie.alias("_tie"))
    key = F.struct(*order_by, "_tie")
    total = stored.count()
    most = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // rows_per_range))
    bounds = _range_bounds(rows, key, total, min(most, MOST_RANGES))
    placed = rows.withColumn("_range", _range_of(key, bounds))

    # At most MOST_RANGES rows, so one task can add them up and every task can hold them.
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    in_range = Window.partitionBy("_range").orderBy(*[F.col(c).asc_nulls_first() for c in order_by], "_tie")
    return (
        placed.withColumn("_place", F.row_number().over(in_range))
        .join(F.broadcast(offsets), "_range")
        .select(*stored.columns, F.format_string(f"{prefix}%0{width}d", F.col("_before") + F.col("_place")).alias(id_col))
    )


def _range_bounds(rows: DataFrame, key: Column, total: int, ranges: int) -> tuple[Column, Column]:
    """The last keys of the ranges in order, in groups of about the square root of
    their number, and the last key of each group.

    They go into the plan as constants. Any keys would do, so long as they stay the same.
    """
    share = min(1.0, ranges * SAMPLED_PER_RANGE / max(total, 1))
    sample = rows.where(F.pmod("_tie", F.lit(_SAMPLE_STEPS)) < int(share * _SAMPLE_STEPS) + 1)
    keys = sample.agg(F.sort_array(F.collect_list(key)).alias("keys"))
    step = F.greatest(F.lit(1), (F.size("keys") / ranges).cast("int"))
    keys = keys.select(F.filter("keys", lambda _, i: i % step == 0).alias("keys"))
    group = int(ranges**0.5) + 1
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("keys")), F.lit(group))
    found = keys.select(F.transform(starts, lambda i: F.slice("keys", i, group)).alias("groups"))
    found = found.withColumn("ends", F.transform("groups", lambda g: F.get(g, F.size(g) - 1)))
    groups, ends = found.select(F.to_json("groups"), F.to_json("ends")).first()
    return (F.from_json(F.lit(groups), found.schema["groups"].dataType), F.from_json(F.lit(ends), found.schema["ends"].dataType))


def _range_of(key: Column, bounds: tuple[Column, Column]) -> Column:
    """The number of the range that holds the key: first its group, then its place there."""
    groups, ends = bounds

    def smaller(keys: Column) -> Column:
        # Sorting the key in among them is compiled code; a lambda that compares each is several times slower.
        return F.array_position(F.sort_array(F.array_append(keys, key)), key) - 1

    group = smaller(ends)
    return group * F.lit(MOST_RANGES) + F.coalesce(smaller(F.get(groups, group.cast("int"))), F.lit(0))


def number_within(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add `name`, the row's number from 1 among the rows that share its keys
    (nulls are equal), in any order.

    Rows are numbered over all groups, less the first number of their own, so
    that a group of any size is spread over many tasks.
    """
    placed = number_rows(df, keys, id_col="_place", prefix="", width=1).withColumn("_place", F.col("_place").cast("long"))
    first = placed.groupBy(*[F.col(c).alias(f"_of_{c}") for c in keys]).agg(F.min("_place").alias("_first"))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in keys]
    return placed.join(first, same).select(*df.columns, (F.col("_place") - F.col("_first") + 1).alias(name))


def join_repeated(rows: DataFrame, parents: DataFrame, key: str, parent_key: str, counted: DataFrame, counted_key: str,
                  at_once: int = PARENTS_AT_ONCE) -> DataFrame:
    """`rows` left-joined to every parent with their key, also when thousands of
    rows and parents share one key, as ids that were never filled in do.

    Such a key's parents are dealt into parts of about `at_once`, and its rows
    meet each part in another task, so that no task makes all of their pairs.
    `counted` is a table with all parents, cheaper to count by its `counted_key`.
    """
    many = counted.groupBy(F.col(counted_key).alias("_many")).agg(F.count("*").alias("_n"))
    # At most one key for every `at_once` parents.
    many = F.broadcast(many.where((F.col("_n") > at_once) & F.col("_many").isNotNull()).select(
        "_many", F.ceil(F.col("_n") / at_once).cast("int").alias("_parts")))
    dealt = parents.join(many, F.col(parent_key) == F.col("_many"), "left").withColumn(
        "_dealt", F.coalesce(F.pmod(F.xxhash64(*parents.columns), "_parts").cast("int"), F.lit(0)))
    dealt = dealt.select(*parents.columns, "_dealt")
    asking = rows.join(many, F.col(key) == F.col("_many"), "left").select(
        *rows.columns, "_parts", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_parts") - 1, F.lit(0)))).alias("_part"))
    found = asking.join(dealt, (F.col(key) == F.col(parent_key)) & (F.col("_part") == F.col("_dealt")), "left")
    # A part that got no parent says nothing about the others.
    return found.where(f"_parts IS NULL OR {parent_key} IS NOT NULL").drop("_parts", "_part", "_dealt")
