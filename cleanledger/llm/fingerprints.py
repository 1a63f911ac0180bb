"""I-Match document fingerprints over randomised lexicon subsets.

A lexicon keeps the terms whose frequency among distinct texts lies in a band:
common enough to be no typing error, rare enough to say something. A text's
distinct lexicon terms are sorted and hashed once for each of many random subsets
of the lexicon. Texts that share most terms agree on the subsets that miss the
edit. A text that the lexicon hardly covers, such as one of a large group of near
copies, also uses its other terms, in subsets where it has no lexicon term.
Subsets come at four densities, so that short and long texts both have subsets
which hold one or a few of their terms.
"""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cleanledger.llm.texts import text_slices
from cleanledger.sources.tables import scratch_root

LEAST_SHARE, MOST_SHARE = 0.0005, 0.2  # the band, as shares of all distinct texts
LEAST_COVER = 0.5  # share of a text's terms in the lexicon from which it needs no others
DENSITIES, SUBSETS = 4, 16  # subsets of density 1/4, 1/16, 1/64 and 1/256
TASK_TERMS = 1_000_000
KNOWN_TERMS = 500_000
TERM = re.compile(r"\w+")
EMPTY = bytes(4)


def terms(text: str) -> set[str]:
    return set(TERM.findall(text.lower()))


def lexicon(docs: DataFrame, *, text: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE) -> set[int]:
    """Codes of the terms that occur in a share of `least` to `most` of all distinct texts.

    Each of n copies of a text counts as 1/n, so that a text's terms don't become
    common by its copies. Every task adds up its own documents first and sends
    codes, which are shorter than terms. The result has at most (mean distinct
    terms per text) / `least` terms, however many documents there are.
    """

    def run(batches):
        counts: defaultdict[str, float] = defaultdict(float)
        for part in text_slices(batches, "text"):
            for t, copies in zip(part.column("text").to_pylist(), part.column("copies").to_pylist()):
                share = 1 / copies
                for term in terms(t):
                    counts[term] += share
            if len(counts) > TASK_TERMS:
                yield coded(counts)
                counts.clear()
        yield coded(counts)

    def coded(counts):
        return _columns(term=pa.array(map(code, counts), pa.int64()), n=pa.array(counts.values(), pa.float64()))

    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("digest", F.xxhash64("text"))
    # Saved, so that Spark knows how small the table is and need not shuffle texts for the join.
    path = scratch_root(spark, "text-copies")
    texts.groupBy("digest").agg(F.count("*").alias("copies")).where("copies > 1").write.parquet(path)
    copied = spark.read.parquet(path)
    total = docs.count() - (copied.agg(F.sum(F.col("copies") - 1)).first()[0] or 0)
    weighed = texts.join(copied, "digest", "left").select("text", F.coalesce("copies", F.lit(1)).alias("copies"))
    found = weighed.mapInArrow(run, "term long, n double").groupBy("term").agg(F.round(F.sum("n"), 6).alias("n"))
    return {r["term"] for r in found.where(F.col("n").between(least * total, most * total)).collect()}


def _columns(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def code(term: str) -> int:
    return int.from_bytes(blake2b(term.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


class TermCodes(dict):
    """Codes of terms, learned when first asked for."""

    def __missing__(self, term: str) -> int:
        if len(self) > KNOWN_TERMS:
            self.clear()
        self[term] = value = code(term)
        return value


class Fingerprints:
    """Fingerprints texts with a lexicon of term codes."""

    def __init__(self, words: set[int]):
        self.words, self.codes = words, TermCodes()
        factors = np.random.default_rng(7).integers(1 << 62, 1 << 63, DENSITIES * SUBSETS).astype(np.uint64)
        self.factors = factors * np.uint64(2) + np.uint64(1)
        self.shifts = np.repeat(64 - 2 * np.arange(1, DENSITIES + 1), SUBSETS).astype(np.uint64)

    def of(self, text: str) -> bytes:
        """One hash of four bytes per subset, zeros where the text has no term
        in it. Where less than LEAST_COVER of a text's terms are in the lexicon,
        a subset without lexicon terms is hashed with the other terms in it, so
        that a new lexicon term changes only the subsets which hold it. A text
        without terms is hashed with its characters."""
        every = [self.codes[t] for t in terms(text)] or [code(text)]
        known = [c for c in every if c in self.words]
        hashes = self.hashes(known)
        if len(known) < LEAST_COVER * len(every):
            others = self.hashes([c for c in every if c not in self.words])
            hashes = [h if h != EMPTY else o for h, o in zip(hashes, others)]
        return b"".join(hashes)

    def hashes(self, codes: list[int]) -> list[bytes]:
        """The hash of the codes in each subset."""
        ordered = np.sort(np.array(codes, np.int64).view(np.uint64))
        member = (ordered[:, None] * self.factors >> self.shifts) == 0
        return [
            blake2b(ordered[m].tobytes(), digest_size=4).digest() if some else EMPTY
            for m, some in zip(member.T, member.any(axis=0).tolist())
        ]


def likeness(a: bytes, b: bytes) -> float:
    """Share of equal hashes, 0 to 1, at the density where they agree most.
    Subsets that are empty for both don't count, nor do densities at which
    fewer than half of the subsets do."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(s, "<u4").reshape(DENSITIES, SUBSETS) for s in (a, b))
    used = (x != 0) | (y != 0)
    same, count = (used & (x == y)).sum(axis=1), used.sum(axis=1)
    enough = count * 2 >= SUBSETS
    if not enough.any():
        return float(same.sum() / max(1, count.sum()))
    return float((same[enough] / count[enough]).max())


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by the start of another."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


ADDED = (
    "n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
    "near_edited double, near_next double"
)


def compare(own: Fingerprints, text: str, mark: bytes, following: str, next_mark: bytes) -> tuple:
    changed = edited(text, following)
    changed_mark = own.of(changed)
    digest = sha256(changed.encode()).digest()
    return len(text), digest, mark, changed_mark, likeness(mark, changed_mark), likeness(mark, next_mark)


def edit_resistance(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Each document's fingerprint beside that of an edited text and of the next document.

    The last quarter of a text is replaced by the start of the next document's,
    by ascending doc_id (then text); the first follows the last. Null texts
    count as empty. A single document follows itself.

    Documents are sorted over all partitions. A partition compares neighbours as
    they stream by and hands on its first and last document, with their texts,
    for a second small step that ties partitions together.
    """
    spark = docs.sparkSession
    own = spark.sparkContext.broadcast(lexicon(docs, text=text))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    names = [x.split()[0] for x in ADDED.split(", ")]
    schema = f"doc_id long, {ADDED}, edge string, is_last boolean"

    def neighbours(batches):
        marks = Fingerprints(own.value)
        before = None
        for part in text_slices(batches, "text"):
            out = []
            for key, t in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                mark = marks.of(t)
                if before:
                    out.append((before[0], *compare(marks, *before[1:], t, mark), None, None))
                else:
                    out.append((key, *[None] * len(names), t, False))
                before = key, t, mark
            yield _rows(out)
        if before:
            yield _rows([(before[0], *[None] * len(names), before[1], True)])

    def _rows(out):
        return pa.RecordBatch.from_pylist([dict(zip(("doc_id", *names, "edge", "is_last"), r)) for r in out], kinds)

    kinds = to_arrow_schema(StructType.fromDDL(schema))
    path = scratch_root(spark, "fingerprints")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(neighbours, schema).write.parquet(path, compression="zstd")
    saved = spark.read.parquet(path)

    # Two rows per partition: the first document and the last, which may be the same.
    order = Window.orderBy("doc_id", "edge", "is_last")
    following = F.coalesce(F.lead("edge").over(order), F.first("edge").over(order))
    edges = saved.where("edge IS NOT NULL").select("doc_id", "edge", "is_last", following.alias("following"))

    def ends(batches):
        marks = Fingerprints(own.value)
        for b in batches:
            yield _rows([
                (r["doc_id"], *compare(marks, r["edge"], marks.of(r["edge"]), r["following"], marks.of(r["following"])), None, None)
                for r in b.to_pylist()
            ])

    closed = edges.where("is_last").mapInArrow(ends, schema)
    found = saved.where("edge IS NULL").union(closed).drop("edge", "is_last")
    # Stored as bytes, which take half the room of the digits that are returned.
    return found.withColumns({c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")})
