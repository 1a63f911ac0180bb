"""Nearest neighbours by largest inner product, with a hierarchical k-means tree.

The tree is grown on a bounded sample and every vector is then filed under one
of its leaves. A query walks the tree best bin first: a priority queue holds the
branches seen so far and the closest is opened next. How many leaves it visits
is widened until the sample's own neighbours are found with the wanted recall.

Vectors get one more coordinate that gives all of them the same length, which
turns the largest inner product into the smallest distance.

The k-th best score among the sample's rows in the visited leaves is a lower
bound for the k-th best of all their rows. A leaf returns only what reaches it,
so few rows are merged in the end.

Equal vectors tie with each other for every query, and ties go to the smaller id.
So only the k + 1 smallest ids of each distinct vector are indexed, and equal
queries are searched once: any number of copies changes no result and costs little.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cleanledger.sources.tables import scratch_root

SAMPLE = 20_000
BRANCHES = 12
LEAF_SAMPLE = 200
TEST_QUERIES = 300
BLOCK_ROWS = 20_000
BLOCK_QUERIES = 5_000


class Tree:
    """Nested k-means clusters. `leaves` counts the leaves; each inner node has
    the centres of its branches and their numbers (a leaf is ~number)."""

    def __init__(self, vectors: np.ndarray, branches: int = BRANCHES, leaf_sample: int = LEAF_SAMPLE):
        self.nodes: list[tuple[np.ndarray, list[int]]] = []
        self.leaves = 0
        self.root = self._grow(vectors, branches, leaf_sample, np.random.default_rng(0))

    def _grow(self, vectors: np.ndarray, branches: int, leaf_sample: int, rng) -> int:
        if len(vectors) > leaf_sample:
            centres = vectors[rng.choice(len(vectors), branches, replace=False)]
            for _ in range(12):
                near = closest(vectors, centres)
                filled = np.unique(near)
                centres = np.stack([vectors[near == i].mean(axis=0) for i in filled])
            near = closest(vectors, centres)
            parts = [vectors[near == i] for i in range(len(centres))]
            if max(map(len, parts)) < len(vectors):
                node = len(self.nodes)
                self.nodes.append((centres, []))
                self.nodes[node][1].extend(self._grow(p, branches, leaf_sample, rng) for p in parts)
                return node
        self.leaves += 1
        return ~(self.leaves - 1)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf under which each vector is filed."""
        leaf = np.zeros(len(vectors), np.int64)
        todo = [(self.root, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                leaf[rows] = ~node
            elif len(rows):
                centres, below = self.nodes[node]
                near = closest(vectors[rows], centres)
                todo += [(child, rows[near == i]) for i, child in enumerate(below)]
        return leaf

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield ~node
            else:
                centres, below = self.nodes[node]
                for distance, child in zip(((centres - query) ** 2).sum(axis=1).tolist(), below):
                    heapq.heappush(queue, (distance, child))


def closest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """With one more coordinate, which brings every vector to length `longest`."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def needed_visits(tree: Tree, sample: np.ndarray, longest: float, k: int, recall: float) -> int:
    """Leaves to visit so that test queries from the sample find the share
    `recall` of their k neighbours in the sample, known by brute force."""
    leaf = tree.leaf_of(lengthened(sample, longest))
    positions = []
    for row in range(0, len(sample), max(1, len(sample) // TEST_QUERIES)):
        scores = sample @ sample[row]
        scores[row] = -np.inf
        order = {n: i for i, n in enumerate(tree.visit(np.append(sample[row], 0)))}
        positions += [order[n] for n in leaf[np.argsort(-scores)[: min(k, len(sample) - 1)]]]
    return int(np.quantile(positions, recall, method="higher")) + 1 if positions else 1


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """(vec_id, v) of vectors that are finite, not all zero and of the usual size."""
    v = F.col("v")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"))
    rows = rows.where(v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0) & F.col("vec_id").isNotNull())
    size = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("v") == (size["size"] if size else 0))


def nearest(
    vectors: DataFrame, is_query, *, k: int = 20, recall: float = 0.98,
    vec_id: str = "vec_id", embedding: str = "embedding", sample_rows: int = SAMPLE,
) -> DataFrame:
    """The k nearest rows found for each query row: query_id, rank (from 1),
    vec_id and score, their inner product in double precision.

    `is_query` is a condition on `vec_id`. A query's own row is no candidate;
    ties go to the smaller vec_id. Vectors that are null, zero, not finite or of
    an unusual size take no part. The tree is fitted on about `sample_rows` rows
    chosen by a hash; all distinct vectors are indexed.
    """
    spark = vectors.sparkSession
    root = scratch_root(spark, "neighbours")
    everyone = usable(vectors, vec_id, embedding)
    # Spark applies this limit before the shuffle too, so copies don't gather in one task.
    copy = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    rows = saved(everyone.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), f"{root}/distinct")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    total, longest = rows.agg(F.count("*"), F.max(length)).first()
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) < 1_000_003 * min(1.0, sample_rows / max(total, 1))
    sample = np.array([r["v"] for r in rows.where(chosen).select("v").collect()], float)
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = Tree(lengthened(sample, longest))
    visits = needed_visits(tree, sample, longest, k, recall)
    shared = spark.sparkContext.broadcast(tree)
    leaf = tree.leaf_of(lengthened(sample, longest))
    sampled = spark.sparkContext.broadcast([sample[leaf == i] for i in range(tree.leaves)])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                leaf = shared.value.leaf_of(lengthened(matrix(b.column("v")), longest))
                yield b.append_column("leaf", pa.array(leaf))

    filed = saved(rows.mapInArrow(file, "vec_id long, v array<double>, leaf long"), f"{root}/filed")
    sizes = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                leaves, least = [], []
                for q in matrix(b.column("v")):
                    own, rows_seen = [], 0
                    for leaf in shared.value.visit(np.append(q, 0)):
                        if len(own) >= visits and rows_seen > k:
                            break
                        own.append(leaf)
                        rows_seen += sizes.get(leaf, 0)
                    leaves.append(own)
                    least.append(least_score(q, np.concatenate([sampled.value[i] for i in own]), k))
                b = b.append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))
                yield b.append_column("least", pa.array(least))

    # The smallest id among equal queries stands for all of them.
    asking = everyone.where(is_query)
    first = asking.groupBy("v").agg(F.min("vec_id").alias("vec_id"))
    walked = first.select("vec_id", "v").mapInArrow(walk, "vec_id long, v array<double>, leaves array<long>, least double")
    walked = saved(walked, f"{root}/queries")
    queries = walked.select("vec_id", "v", "least", F.explode("leaves").alias("leaf"))
    # A leaf's rows and its queries are dealt into blocks, and each pair of blocks is one group.
    asked = {r["leaf"]: r["count"] for r in queries.groupBy("leaf").count().collect()}
    row_blocks = blocks(sizes, BLOCK_ROWS)
    query_blocks = blocks(asked, BLOCK_QUERIES)
    candidates = dealt(filed, row_blocks, query_blocks).toDF("vec_id", "v", "leaf", "row_block", "query_block")
    queries = dealt(queries, query_blocks, row_blocks, "least").toDF(
        "vec_id", "v", "leaf", "least", "query_block", "row_block"
    )
    key = ["leaf", "row_block", "query_block"]

    def best(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        return best_of(asking, there.sort_values("vec_id"), k + 1)

    schema = "first_id long, vec_id long, score double"
    found = queries.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInPandas(best, schema)
    of_first = Window.partitionBy("first_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(of_first)).where(F.col("rank") <= k + 1).drop("rank")
    # Each query takes what its vector found, without its own row.
    same = walked.select(F.col("vec_id").alias("first_id"), "v")
    found = asking.select(F.col("vec_id").alias("query_id"), "v").join(same, "v").drop("v").join(found, "first_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.where("vec_id <> query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def saved(table: DataFrame, path: str) -> DataFrame:
    """The table, computed once."""
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def least_score(query: np.ndarray, sample: np.ndarray, k: int) -> float:
    """A score that a query's k nearest rows reach at least: the k-th best in a
    part of them, not counting one that may be the query itself."""
    if len(sample) <= k:
        return -np.inf
    best = np.partition(sample @ query, -k - 1)[-k - 1]
    return float(best - 1e-9 * max(1.0, abs(best)))


def blocks(sizes: dict[int, int], most: int):
    """How many blocks of `most` rows each leaf needs, as a function of its column."""
    several = {leaf: -(-n // most) for leaf, n in sizes.items() if n > most}
    if not several:
        return lambda leaf: F.lit(1)
    counts = F.create_map(*(F.lit(x).cast("long") for pair in several.items() for x in pair))
    return lambda leaf: F.coalesce(counts[leaf], F.lit(1)).cast("int")


def dealt(rows: DataFrame, own, other, *more: str) -> DataFrame:
    """Each row with its own block, once for every block of the other side."""
    leaf = F.col("leaf")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), own(leaf)).cast("int")
    return rows.select("vec_id", "v", "leaf", *more, block, F.explode(F.sequence(F.lit(0), other(leaf) - 1)))


def best_of(asking: pd.DataFrame, there: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best of `there`, which is sorted by vec_id, for each row of `asking`.
    They may hold the row that asks."""
    out = []
    if len(asking) and len(there):
        ids, vectors = there["vec_id"].to_numpy(), np.stack(there["v"])
        for start in range(0, len(asking), 256):
            part = asking.iloc[start : start + 256]
            scores = np.stack(part["v"]) @ vectors.T
            for own, query, least, row in zip(part["vec_id"], part["v"], part["least"], scores):
                # Equal vectors must tie, so those close to the k-th are added up again one by one.
                at = len(row) - min(k, len(row))
                near = np.flatnonzero(row >= np.partition(row, at)[at] - 1e-9 * max(1.0, np.abs(row).max()))
                near = near[row[near] >= least]
                exact = (vectors[near] * query).sum(axis=1)
                top = np.lexsort((ids[near], -exact))[:k]
                out.append((np.full(len(top), own), ids[near][top], exact[top]))
    columns = [np.concatenate(x) for x in zip(*out)] if out else [[], [], []]
    return pd.DataFrame(dict(zip(("first_id", "vec_id", "score"), columns)))
