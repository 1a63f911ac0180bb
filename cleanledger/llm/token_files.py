"""Counting tokens per document in flat token files without an index.

A token file holds nothing but token ids of a fixed width; an end-of-document id
closes each document. All files of a folder, in order of their names, are one
stream, so a document may go on in the next file. Every file is searched on its
own, block by block, for end ids. What a file says about its borders (where its
last document ended) is one row; a running maximum over these rows, in stream
order, stitches the documents that cross from one file into another.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanledger.sources.tables import scratch_root

BLOCK_TOKENS = 1 << 20


def document_ends(tokens: np.ndarray, end_id: int) -> np.ndarray:
    """Positions just after each end id."""
    blocks = range(0, len(tokens), BLOCK_TOKENS)
    found = [np.flatnonzero(tokens[b : b + BLOCK_TOKENS] == end_id) + b + 1 for b in blocks]
    return np.concatenate([np.empty(0, np.int64), *found])


def count_tokens(spark: SparkSession, folder: str, *, end_id: int, width: int = 2) -> DataFrame:
    """One row per document: the file in which it ends, `start`, its first
    token's place in the whole stream, and `n_tokens` without the end id.

    `width` is the bytes of an id, unsigned and little-endian. Tokens after the
    last end id are a last document. Empty files and documents are fine; a
    folder without tokens gives no rows. Files may have any name; hidden ones,
    whose names start with a dot or an underscore, are passed over. Files are
    read whole, up to Spark's limit of 2 GB for one binary file.
    """
    files = spark.read.format("binaryFile").load(folder)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                tokens = np.frombuffer(content.as_buffer(), f"<u{width}")
                ends = np.append(document_ends(tokens, end_id), len(tokens))  # the last is the file's own end
                starts = np.append(0, ends[:-1])
                closed = np.arange(len(ends)) < len(ends) - 1
                yield pa.RecordBatch.from_pydict({"file": [path] * len(ends), "from": starts, "to": ends, "closed": closed})

    path = scratch_root(spark, "token-counts")
    parts = files.select("path", "content").mapInArrow(search, "file string, `from` long, `to` long, closed boolean")
    parts.write.parquet(path)
    parts = spark.read.parquet(path)

    # One row per file: where it starts in the stream, and where the document
    # open at its start began, which is the latest end in any file before.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = parts.where("NOT closed").select("file", F.col("to").alias("size"), F.col("from").alias("last_end"))
    files = files.withColumn("base", F.coalesce(F.sum("size").over(before), F.lit(0)))
    ended = F.when(F.col("last_end") > 0, F.col("base") + F.col("last_end"))
    files = files.withColumn("ended", ended).withColumn("open_since", F.coalesce(F.max("ended").over(before), F.lit(0)))
    is_last = F.lead("file").over(Window.orderBy("file")).isNull()
    files = files.select("file", "base", "open_since", is_last.alias("is_last"))

    start = F.when(F.col("from") == 0, F.col("open_since")).otherwise(F.col("base") + F.col("from"))
    counted = parts.join(F.broadcast(files), "file").select(
        "file", start.alias("start"), (F.col("base") + F.col("to") - start - F.col("closed").cast("int")).alias("n_tokens"),
        "closed", "is_last",
    )
    return counted.where("closed OR (is_last AND n_tokens > 0)").drop("closed", "is_last")
