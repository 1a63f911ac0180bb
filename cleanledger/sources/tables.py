"""Named tables in a shared folder, and the session's checkpoint folder.

Tables are written with an explicit path, so a rerun in a new session with
an existing location overwrites it instead of failing, and overwrite replaces
both rows and schema. The format is a parameter (Parquet by default). Parquet
overwrites are not atomic: a failed write leaves the table to be rewritten by
the next run of the job.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    The cluster names it in spark.checkpoint.dir; when that is unset, a folder
    under the session's table warehouse (spark.sql.warehouse.dir) is used.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_cleanledger"
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Give reliable checkpoints a home when the session has none set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark).rstrip("/") + "/checkpoints")
    return sc.getCheckpointDir()


_listening: list[list[str]] = []


def scratch_root(spark: SparkSession, label: str = "run") -> str:
    """A new, unique folder under the shared folder for one job run."""
    path = f"{checkpoint_root(spark).rstrip('/')}/cleanledger/{label}-{uuid.uuid4().hex[:12]}"
    for made in _listening:
        made.append(path)
    return path


@contextmanager
def scratch_made() -> Iterator[list[str]]:
    """Lists the scratch folders made inside the block, for whoever made them to
    remove when no DataFrame reads them any more."""
    made: list[str] = []
    _listening.append(made)
    try:
        yield made
    finally:
        _listening.pop()


def remove_scratch(spark: SparkSession, made: list[str]) -> None:
    """Remove folders that `scratch_made` listed, and empty the list."""
    sc = spark.sparkContext
    while made:
        path = sc._jvm.org.apache.hadoop.fs.Path(made.pop())
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(
    df: DataFrame,
    name: str,
    root: str,
    *,
    mode: str = "overwrite",
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Save `df` as table `name` stored at `<root>/<name>` and return it read back."""
    writer = df.write.mode(mode).format(fmt).option("path", table_path(root, name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def read_table(spark: SparkSession, name: str, root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """A saved table, by catalog name or, given a root, by its folder."""
    if root is None:
        return spark.table(name)
    return spark.read.format(fmt).load(table_path(root, name))
