"""Removing passages that an earlier document already has.

A window is a fixed number of consecutive words. Every window that also occurs
in a document with a smaller id goes, with all words it covers.

Documents are dealt into shards. A shard sends one entry per distinct window,
with the smallest id it has seen, to the place where all shards' entries for
that window meet; it gets back the windows that start in another shard, and then
judges its own documents. A passage that a third of all documents share thus
travels once per shard and not once per document. Entries are packed into
arrays, so that the exchange costs little more than eight bytes per window.

Windows are compared by 64-bit hashes of their words in order.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cleanledger.llm.worker_memory import remembered

WINDOW = 13
KNOWN_WORDS = 1 << 18
FACTOR = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.iinfo(np.int64).max
WORD = re.compile(r"[^\x20\x09-\x0D]+")


class WordCodes(dict):
    """64-bit codes of words, learned when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value



def split_words(text: str | None) -> list[bytes]:
    """Words between spaces and the control characters 9 to 13, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def window_codes(words: list[bytes], size: int = WINDOW) -> np.ndarray:
    """The code of each run of `size` words; none for a shorter text."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    codes = remembered("word codes", WordCodes)
    single = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * FACTOR + single[k : k + len(total)]
    return total ^ (total >> np.uint64(29))


def covered(early: np.ndarray, n_words: int, size: int = WINDOW) -> np.ndarray:
    """Which words lie in a window that is marked as early."""
    change = np.zeros(n_words + 1, np.int64)
    at = np.flatnonzero(early)
    change[at] += 1
    np.subtract.at(change, at + size, 1)
    return np.cumsum(change[:-1]) > 0


def judge_repeats(
    docs: DataFrame, report: Callable[[str | None, list[bytes], np.ndarray], tuple], added: str, *,
    size: int = WINDOW, text: str = "text", doc_id: str = "doc_id", keep: list[str] | None = None,
) -> DataFrame:
    """Add the columns that `report` makes of each text, its words and which of
    them to remove.

    Rows without an id count as coming after all others and are never the
    earlier document. Rows that share an id are judged alike and don't remove
    each other's passages. Columns with the names of added ones are replaced.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    new = StructType.fromDDL(added)
    kept = [c for c in keep or docs.columns if c not in new.names]
    own_text, own_id = F.col(text).alias("_text"), F.coalesce(F.col(doc_id), F.lit(NEVER)).alias("_id")
    shard = F.pmod(F.xxhash64(doc_id, text), F.lit(shards)).cast("int").alias("_shard")
    dealt = docs.select(*kept, own_text, own_id, shard)

    def first_seen(table: pa.Table) -> pa.Table:
        """A shard's distinct windows and the smallest id of each, packed by meeting place."""
        codes = [window_codes(split_words(t), size) for t in table.column("_text").to_pylist()]
        ids = np.repeat(table.column("_id").to_numpy(), [len(c) for c in codes])
        codes, ids = distinct(np.concatenate(codes), ids)
        place = (codes % np.uint64(shards)).astype(np.int64)
        order = np.lexsort((ids, place))  # equal ids side by side compress well
        codes, ids, place = codes[order], ids[order], place[order]
        cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)] if len(place) else [0]
        parts = list(zip(cuts, cuts[1:]))
        return pa.table({
            "shard": pa.array([table.column("_shard")[0].as_py()] * len(parts), pa.int32()),
            "place": pa.array([int(place[a]) for a, _ in parts], pa.int32()),
            "codes": pa.array([codes[a:b].tobytes() for a, b in parts], pa.binary()),
            "ids": pa.array([ids[a:b].tobytes() for a, b in parts], pa.binary()),
        })

    def meet(table: pa.Table) -> pa.Table:
        """For each shard, its windows that an earlier document elsewhere has."""
        codes = [np.frombuffer(c, np.uint64) for c in table.column("codes").to_pylist()]
        ids = np.concatenate([np.frombuffer(i, np.int64) for i in table.column("ids").to_pylist()])
        sizes = [len(c) for c in codes]
        codes = np.concatenate(codes)
        unique, first = distinct(codes, ids)
        first = first[np.searchsorted(unique, codes)]
        # The shard itself knows its own smallest id, so only a smaller one is news.
        news = first < ids
        out_codes, out_first = [], []
        for start, n in zip(np.cumsum([0, *sizes]).tolist(), sizes):
            own = slice(start, start + n)
            out_codes.append(codes[own][news[own]].tobytes())
            out_first.append(first[own][news[own]].tobytes())
        return pa.table({
            "shard": table.column("shard").combine_chunks().cast(pa.int32()),
            "codes": pa.array(out_codes, pa.binary()), "ids": pa.array(out_first, pa.binary()),
        })

    out = StructType([*(dealt.schema[c] for c in kept), *new])
    types = to_arrow_schema(out)

    def settle(table: pa.Table, news: pa.Table) -> pa.Table:
        texts = table.column("_text").to_pylist()
        codes = [window_codes(split_words(t), size) for t in texts]
        ids = table.column("_id").to_numpy()
        every, owners = np.concatenate([*codes, np.empty(0, np.uint64)]), np.repeat(ids, [len(c) for c in codes])
        packed = [np.frombuffer(c, np.uint64) for c in news.column("codes").to_pylist()]
        firsts = [np.frombuffer(i, np.int64) for i in news.column("ids").to_pylist()]
        unique, first = distinct(np.concatenate([every, *packed]), np.concatenate([owners, *firsts]))
        early = first[np.searchsorted(unique, every)] < owners if len(every) else np.empty(0, bool)
        values, at = [], 0
        for t, c in zip(texts, codes):
            w = split_words(t)
            values.append(report(t, w, covered(early[at : at + len(c)], len(w), size)))
            at += len(c)
        made = [pa.array(v, types.field(n).type) for n, v in zip(new.names, zip(*values))] if values else []
        if not values:
            return types.empty_table()
        return pa.table([*(table.column(c) for c in kept), *made], schema=types)

    seen = dealt.groupBy("_shard").applyInArrow(first_seen, "shard int, place int, codes binary, ids binary")
    news = seen.groupBy("place").applyInArrow(meet, "shard int, codes binary, ids binary").where("length(codes) > 0")
    return dealt.groupBy("_shard").cogroup(news.groupBy("shard")).applyInArrow(settle, out)


def distinct(codes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, each with its smallest id."""
    order = np.argsort(codes, kind="stable")
    codes, ids = codes[order], ids[order]
    heads = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.empty(0, np.int64)
    return codes[heads], np.minimum.reduceat(ids, heads) if len(heads) else ids


def repeat_digests(docs: DataFrame, *, size: int = WINDOW, doc_id: str = "doc_id") -> DataFrame:
    """Per document the number of words, how many go, and the SHA-256 of the
    words left, joined by one space."""

    def report(_, words, gone):
        left = b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words)
        return len(words), int(gone.sum()), sha256(left).hexdigest()

    return judge_repeats(docs, report, "n_words long, n_removed long, kept_sha256 string", size=size, keep=[doc_id])


def without_repeats(docs: DataFrame, *, size: int = WINDOW, text: str = "text") -> DataFrame:
    """The same columns with repeated passages cut from the text. White space
    between the words left stays. A document of which nothing is left goes."""

    def report(whole, words, gone):
        if not gone.any():
            return whole, False
        spans = (m.span() for m in WORD.finditer(whole))
        out, at = [], 0
        for (start, end), g in zip(spans, gone.tolist()):
            if g:
                out.append(whole[at:start])
                at = end
        return "".join([*out, whole[at:]]), bool(gone.all())

    cut = judge_repeats(docs, report, f"`{text}` string, _nothing_left boolean", size=size, text=text)
    return cut.where("NOT _nothing_left").select(*docs.columns)
