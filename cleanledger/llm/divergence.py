"""How the sources of each language differ in the words they use.

Every source of a language is compared with every other one and with the
language as a whole: a chi-square-like distance between smoothed term shares, in
whole billionths, summed over the language's vocabulary. A source that stands
apart from all others, or single terms that only it overuses, point to boilerplate,
machine output or wrongly labelled text.

A term's share in a source depends only on how often it occurs there. So for two
sources it is enough to know how many terms occur i times in one and j times in
the other. Terms are rows of a matrix whose columns say "occurs i times in source
s"; the product of the transposed matrix and the matrix itself holds these joint
tables of all sources at once. It is added up over blocks of terms with similar
counts, which have few columns, and each cell is priced once.

Pairs of sources are part of the result, so a language's list of sources is taken
to be short. Its terms and documents may be any number.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanledger.llm.texts import text_slices
from cleanledger.sources.tables import scratch_root

LEAST_DOCS = 3
TOP_TERMS = 200
HELD_TERMS = 500_000  # terms a task counts before it passes them on
BLOCK_TERMS, BLOCK_COLUMNS = 4096, 512
# Letters stay, A to Z in lower case, and so does all beyond ASCII; the rest parts terms.
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)).lower()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, docs): occurrences and documents, added up
    within each task; a term may come in several rows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (found, holding) in counts.items():
                n = len(found)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * n, pa.string()),
                    "source": pa.array([source] * n, pa.string()),
                    "term": pa.array(list(found), pa.binary()).cast(pa.string()),
                    "count": pa.array(found.values(), pa.int64()),
                    "docs": pa.array([holding[t] for t in found], pa.int64()),
                })
            counts.clear()

        for part in text_slices(batches, "text"):
            for lang, source, text in zip(*(part.column(c).to_pylist() for c in ("lang", "source", "text"))):
                terms = text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()
                found, holding = counts[lang, source]
                found.update(terms)
                holding.update(set(terms))
            if sum(len(found) for found, _ in counts.values()) > HELD_TERMS:
                yield from rows()
        yield from rows()

    return docs.mapInArrow(run, "lang string, source string, term string, count long, docs long")


def joint_distances(prices: np.ndarray) -> np.ndarray:
    """Distances between all columns of a table of terms by sources, summed over
    the terms: that of share p to share q is (p - q)^2 / q, rounded down.

    The sums fit 64 bits, since a column's shares add up to about a billion."""
    terms, sources = prices.shape
    levels, place = np.unique(prices + (np.arange(sources) << 32), return_inverse=True)
    if len(levels) > BLOCK_COLUMNS and terms > 1:
        half = terms // 2
        return joint_distances(prices[:half]) + joint_distances(prices[half:])
    has = np.zeros((terms, len(levels)), np.float32)  # sums of ones are exact up to 2**24
    has[np.arange(terms)[:, None], place.reshape(prices.shape)] = 1
    joint = has.T @ has
    i, j = np.nonzero(joint)
    source, price = levels >> 32, levels & 0xFFFFFFFF
    p, q = price[i], price[j]
    total = np.zeros((sources, sources), np.int64)
    np.add.at(total, (source[i], source[j]), joint[i, j].astype(np.int64) * ((p - q) ** 2 // q))
    return total


def source_distances(priced: DataFrame) -> DataFrame:
    """(lang, a, b, value) for all pairs of places in the arrays `prices`."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(langs[1:] != langs[:-1]) + 1).tolist(), len(langs)]
            for start, end in zip(cuts, cuts[1:]):
                for at in range(start, end, BLOCK_TERMS):
                    block = batch.column("prices").slice(at, min(BLOCK_TERMS, end - at))
                    part = joint_distances(block.flatten().to_numpy().reshape(len(block), -1))
                    totals[langs[at]] = totals.get(langs[at], 0) + part
        for lang, total in totals.items():
            a, b = np.indices(total.shape)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * total.size, pa.string()),
                "a": pa.array(a.ravel(), pa.int32()), "b": pa.array(b.ravel(), pa.int32()),
                "value": pa.array(total.ravel(), pa.int64()),
            })

    return priced.select("lang", "prices").mapInArrow(run, "lang string, a int, b int, value long")


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, from 1 up."""
    return 1 + F.call_function("div", (count + 1).cast("decimal(19)") * F.lit(10**9).cast("decimal(10)"), total + terms)


def audit_sources(docs: DataFrame, *, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part `pair` has the distance to each other source of the language, part
    `term` the `top` terms that the source uses more than the language does, by
    their distance; rank 1 is the farthest. Terms are runs of letters, only A to
    Z being lower-cased, found in `least_docs` documents of the language or more.

    A null language, source or text is an empty one. A source without such terms
    has pairs; a language with one source has none. Repeated rows count as often
    as they occur. The tables of terms and languages are
    saved in the session's shared folder.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    spark, root = docs.sparkSession, scratch_root(docs.sparkSession, "terms")
    by_source = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source")
    by_source = by_source.agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"),
        F.sum("count").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("source", "count"))).alias("counts"),
    )
    terms.where(F.col("docs") >= least_docs).sortWithinPartitions("lang", "total").write.parquet(f"{root}/terms")
    terms = spark.read.parquet(f"{root}/terms")

    used = terms.select("lang", F.explode("counts").alias("source", "count"))
    sizes = used.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").fillna(0, ["size"])
    sources = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "size"))).alias("sources"))
    whole = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("size"))
    # Saved, so that Spark knows how small it is and leaves the terms where they are.
    sources.join(whole, "lang", "left").write.parquet(f"{root}/languages")
    languages = spark.read.parquet(f"{root}/languages")

    priced = terms.join(languages, "lang").withColumn(
        "prices",
        F.transform(
            "sources",
            lambda s: share(F.coalesce(F.try_element_at("counts", s["source"]), F.lit(0)), s["size"], F.col("terms")),
        ),
    )
    sums = source_distances(priced).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ones = languages.select("lang", "sources", F.posexplode("sources").alias("a", "one"))
    pairs = ones.select("lang", "a", "one", F.posexplode("sources").alias("b", "other")).where("a <> b")
    pairs = pairs.join(sums, ["lang", "a", "b"], "left").select(
        "lang", "one.source", F.lit("pair").alias("part"), F.col("other.source").alias("item"),
        F.coalesce("value", F.lit(0)).alias("value"),
    )

    usual = share(F.col("total"), F.col("size"), F.col("terms")).alias("q")
    each = priced.select("lang", "term", "counts", usual, F.inline(F.arrays_zip("sources", "prices")))
    over = each.where((F.col("prices") > F.col("q")) & F.map_contains_key("counts", F.col("sources.source"))).select(
        "lang", "sources.source", F.lit("term").alias("part"), F.col("term").alias("item"),
        F.expr("(prices - q) * (prices - q) div q").alias("value"),
    )
    farthest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = F.row_number().over(farthest)
    return pairs.withColumn("rank", ranked).union(over.withColumn("rank", ranked).where(F.col("rank") <= top))
