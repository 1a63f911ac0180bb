"""Near-duplicate documents by a chosen-path join on word shingles.

A document is the set of its runs of five words; two are alike from a Jaccard
similarity of 0.8. Equal sets are joined into one first. The chosen-path search
then splits all sets again and again: a path picks places of the sets' min-hash
signatures, and sets that hold the same shingle there stay together. Buckets
that are small enough are compared by brute force, larger ones are split by
further places, and independent runs repeat this until a pair at the threshold
is missed less than once in ten thousand times.

What these comparisons tie together is checked exactly, in tiles of bounded
size, so large groups of near copies are spread over many tasks. Results are one
row per document, never a row per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanledger.llm.repeats import split_words, window_codes
from cleanledger.llm.texts import map_texts
from cleanledger.operators.components import connected_components
from cleanledger.sources.tables import scratch_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
PLACES = 64
RUNS = 10
BUCKET = 200
DEEPEST = 8
UNLIKE_BITS = 14
TILE = 1000
COLUMNS = 4096

_random = np.random.default_rng(5)
FACTORS = _random.integers(1, 1 << 63, PLACES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(1, 1 << 63, PLACES).astype(np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 32-bit codes of the text's runs of five words; a shorter
    text is one run, and a text without words has none."""
    words = split_words(text)
    codes = window_codes(words, min(SHINGLE_WORDS, len(words))) if words else np.empty(0, np.uint64)
    return np.unique((codes >> np.uint64(32)).astype(np.uint32))


def signature(codes: np.ndarray) -> np.ndarray:
    """The smallest of the set's shingles under each of PLACES random orders."""
    least = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(codes), COLUMNS):
        part = codes[start : start + COLUMNS, None].astype(np.uint64)
        np.minimum(least, (part * FACTORS + OFFSETS).min(axis=0), out=least)
    return (least >> np.uint64(33)).astype(np.int32)


def described(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Each document's set, its signature and a number for equal sets, saved
    once in the shared folder, with a number for each row."""

    def prepare():
        def describe(texts):
            sets = [shingles(t) for t in texts]
            keys = [int.from_bytes(blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) for s in sets]
            return {
                "_node": [k if len(s) else None for k, s in zip(keys, sets)],
                "_signature": [signature(s) if len(s) else None for s in sets],
                "_shingles": [s.tobytes() for s in sets],
            }

        return describe

    path = scratch_root(docs.sparkSession, "shingles")
    added = "_node long, _signature array<int>, _shingles binary"
    rows = map_texts(docs, prepare, added, text=text, keep=keep)
    rows.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def children(path: Column, places: Column) -> Column:
    """The paths on which a set goes on: one, and every fourth time a second,
    which makes up for pairs at the threshold that part on the way."""

    def child(n: int) -> Column:
        place = F.pmod(F.xxhash64(path, F.lit(n)), F.lit(PLACES)).cast("int")
        return F.xxhash64(path, place, F.get(places, place))

    second = F.pmod(F.xxhash64(path, F.lit("second")), F.lit(4)) == 0
    return F.when(second, F.array(child(1), child(2))).otherwise(F.array(child(1)))


def sketch(places: Column) -> Column:
    """One bit of each place of a signature. Sets at the threshold differ in about
    six of the 64, unrelated ones in half."""
    return F.aggregate(places, F.lit(0).cast("long"), lambda bits, x: F.shiftleft(bits, 1).bitwiseOR(x.bitwiseAND(1).cast("long")))


def likely_pairs(sets: DataFrame) -> DataFrame:
    """Edges (a, b) that tie together all sets that the search finds alike.
    `sets` has a `node` and its `signature`.

    In a bucket that is too large to compare, each set is laid beside the head,
    the one with the smallest node. If all look like it, the bucket is done: they
    are tied together, and the exact check compares whatever is. So a large group
    of near copies is split once in each run and not at every depth.
    """
    spark = sets.sparkSession
    root = scratch_root(spark, "paths")
    starts = sets.select("node", "signature", F.explode(F.array(*map(F.lit, range(RUNS)))).alias("path"))
    found = []
    for depth in range(1, DEEPEST + 1):
        paths = starts.select(
            "node", sketch(F.col("signature")).alias("bits"), F.explode(children(F.col("path"), F.col("signature"))).alias("path")
        )
        sizes = paths.groupBy("path").agg(F.count("*").alias("n"), F.min(F.struct("node", "bits")).alias("head")).where("n > 1")
        alike = (F.bit_count(F.col("bits").bitwiseXOR(F.col("head.bits"))) <= UNLIKE_BITS).alias("alike")
        paths.join(sizes, "path").select("path", "node", "n", F.col("head.node").alias("head"), alike).write.parquet(f"{root}/{depth}")
        shared = spark.read.parquet(f"{root}/{depth}")
        small = shared.where(F.col("n") <= BUCKET).select("path", "node").join(sets, "node")
        found.append(by_group(small, ["path"], compare_bucket, "a long, b long"))
        large = shared.where(F.col("n") > BUCKET)
        mixed = large.where("NOT alike").select("path").distinct()
        # Sets that stayed together all the way are near copies; the exact check decides.
        tied = large if depth == DEEPEST else large.where("alike")
        found.append(tied.where("node <> head").select(F.col("node").alias("a"), F.col("head").alias("b")))
        if mixed.isEmpty():
            break
        starts = large.join(mixed, "path", "left_semi").select("path", "node").join(sets, "node")
    return reduce(DataFrame.union, found)


def by_group(rows: DataFrame, key: list[str], work: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply a function to the rows of each key. Many small groups share a
    batch; only the group at its end is held back until it is complete."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def finish(parts):
            if parts and (made := work(pa.Table.from_batches(parts).combine_chunks())) is not None:
                yield from made.to_batches()

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.column_stack([batch.column(k).to_numpy() for k in key])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
            if held and any(held[-1].column(k)[-1].as_py() != batch.column(k)[0].as_py() for k in key):
                yield from finish(held)
                held = []
            for start, end in zip(cuts, cuts[1:]):
                held.append(batch.slice(start, end - start))
                if end < batch.num_rows:
                    yield from finish(held)
                    held = []
        yield from finish(held)

    return rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, schema)


def compare_bucket(bucket: pa.Table) -> pa.Table | None:
    """Brute force over signatures. Of the pairs that look alike, those are
    returned that tie together what isn't yet."""
    nodes = bucket.column("node").to_numpy()
    places = bucket.column("signature").combine_chunks().flatten().to_numpy().reshape(len(nodes), PLACES)
    label, a, b = np.arange(len(nodes)), [], []
    for lag in range(1, len(nodes)):
        alike = (places[lag:] == places[:-lag]).sum(axis=1) >= (SIMILARITY - 0.2) * PLACES
        later = np.flatnonzero(alike & (label[lag:] != label[:-lag])) + lag
        a.append(nodes[later])
        b.append(nodes[later - lag])
        label[later] = label[later - lag]
    a, b = np.concatenate(a), np.concatenate(b)
    return pa.table({"a": a, "b": b}) if len(a) else None


def compare_tile(tile: pa.Table) -> pa.Table:
    """Exact similarities between the sets of a tile: for each set the number of
    documents like it, and a set to which it is tied."""
    sets = [np.frombuffer(s, np.uint32) for s in tile.column("shingles").to_pylist()]
    nodes, copies = tile.column("node").to_numpy(), tile.column("copies").to_numpy()
    block, n = tile.column("block").to_numpy(), len(sets)
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), size)
    _, shingle, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.full((n, n), (uses == n).sum(), np.float32)
    some = (uses > 1) & (uses < n)  # the others say nothing about pairs, or the same about all
    column = np.cumsum(some) - 1
    kept = some[shingle]
    owner, column = owner[kept], column[shingle[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(some.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        has = np.zeros((n, COLUMNS), np.float32)
        has[owner[part], column[part] - start] = 1
        common += has @ has.T
    alike = common >= SIMILARITY * (size[:, None] + size - common) - 1e-3
    np.fill_diagonal(alike, False)
    label = np.arange(n)
    while True:
        new = np.minimum(label, np.where(alike, label, n).min(axis=1))
        if (new == label).all():
            break
        label = new
    first, second = tile.column("i")[0].as_py(), tile.column("j")[0].as_py()
    counted = alike if first == second else alike & (block[:, None] != block)
    return pa.table({"node": nodes, "links": counted @ copies, "tied": nodes[label]})


def similar_documents(
    docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", keep: list[str] | None = None
) -> DataFrame:
    """Add `class_id`, `n_links` and `is_first` to documents.

    A class holds all documents tied by similarity, directly or through others;
    its id is its smallest doc_id. `n_links` counts the other documents that are
    alike. `is_first` is true for one row of each class, that of the smallest
    doc_id. Texts without words are alike to none. `keep` names the columns
    carried along, all by default.
    """
    kept = [c for c in keep or docs.columns if c.lower() not in ("class_id", "n_links", "is_first")]
    rows = described(docs, text, list(dict.fromkeys([*kept, doc_id])))
    sets = rows.where("_node IS NOT NULL").groupBy(F.col("_node").alias("node")).agg(
        F.count("*").alias("copies"), F.min("_row").alias("row"), F.min(F.struct(doc_id, "_row")).alias("first"),
    )
    one = sets.select("node", "copies", F.col("row").alias("_row"))
    signatures = rows.select("_row", F.col("_signature").alias("signature")).join(one, "_row").select("node", "signature")
    path = scratch_root(docs.sparkSession, "signatures")
    signatures.write.parquet(path)
    groups = connected_components(likely_pairs(docs.sparkSession.read.parquet(path)))

    # Groups are dealt into blocks, and each pair of blocks is a tile.
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("blocks"))
    members = groups.join(blocks, "component").join(one, "node").join(
        rows.select("_row", F.col("_shingles").alias("shingles")), "_row"
    )
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = members.withColumn("other", other).select(
        "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "node", "copies", "block", "shingles",
    )
    path = scratch_root(docs.sparkSession, "links")
    by_group(tiles, ["component", "i", "j"], compare_tile, "node long, links long, tied long").write.parquet(path)
    checked = docs.sparkSession.read.parquet(path)
    classes = connected_components(checked.where("node != tied").select(F.col("node").alias("a"), F.col("tied").alias("b")))
    links = checked.groupBy("node").agg(F.sum("links").alias("links"))

    named = sets.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = named.groupBy("component").agg(F.min("first").alias("first_of_all"))
    facts = named.join(firsts, "component").join(links, "node", "left").select(
        F.col("node").alias("_node"), "first_of_all",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return rows.join(facts, "_node", "left").select(
        *kept,
        F.coalesce(F.col("first_of_all")[doc_id], F.col(doc_id)).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col("first_of_all")["_row"] == F.col("_row"), F.lit(True)).alias("is_first"),
    )
