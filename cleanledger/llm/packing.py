"""Packing documents into training sequences of bounded length.

Each document is tokenized and closed with an end id; only a document longer
than a sequence is cut. The pieces are then packed by best-two-fit: a sequence
is filled greedily with the longest pieces that fit, after which its shortest
piece gives way to two waiting pieces if they fill the larger gap more tightly.

Packing needs lengths only, so it runs on a small table of pieces. That table
is dealt into blocks of a few hundred thousand pieces which are packed side by
side; a block wastes at most its last sequences.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanledger.llm.texts import map_texts
from cleanledger.llm.worker_memory import remembered
from cleanledger.sources.tables import scratch_root

SEQUENCE_TOKENS = 4096
END_ID = 1
BLOCK_PIECES = 250_000
KNOWN_WORDS = 1 << 20
LATIN_END = "\u0250"  # below it, letters change case one by one
# Letters, then signs; an apostrophe may belong to the letters after it.
WORD = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]*)")


class WordTokenizer(dict):
    """Token ids of words, as little-endian 32-bit bytes, learned when first asked for.

    The vocabulary drops white space, ignores case and splits letters from
    signs. So a text's ids are those of its space-separated words in order, and
    a word's are those of its lower-case letters and of the signs after them.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        ids = None
        if (m := WORD.fullmatch(word)) and max(word) < LATIN_END:
            stem, signs = m[1].lower(), m[2]
            if stem.isalpha() and (signs or stem != word):
                ids = self[stem] + self[signs]
            elif stem == word and word.isascii():  # one unit, without anything to normalise
                ids = array("I", [token.id for token in self.model.tokenize(word)]).tobytes()
        if ids is None:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text. At most KNOWN_WORDS words stay known after it."""
        ids = b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))
        if len(self) > KNOWN_WORDS:
            self.clear()
        return ids


def word_tokenizer(spec: str) -> WordTokenizer:
    """One tokenizer per worker process and vocabulary."""
    return remembered(("tokens", spec), lambda: WordTokenizer(spec))


def tokenized_pieces(
    docs: DataFrame, tokenizer_file: str, *, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, doc_id: str = "doc_id"
) -> DataFrame:
    """One row per piece of a document: piece number, start, length and the
    CRC-32 of its ids. A null or empty text is a single end id."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    end, step = array("I", [end_id]).tobytes(), 4 * size

    def prepare():
        encode = word_tokenizer(spec.value).encode

        def pieces(texts):
            ids = [encode(t) + end for t in texts]
            return {
                "pieces": [
                    [
                        {"piece": i, "start": i * size, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                        for i, part in enumerate(x[at : at + step] for at in range(0, len(x), step))
                    ]
                    for x in ids
                ]
            }

        return pieces

    added = "pieces array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
    return map_texts(docs, prepare, added, keep=[doc_id]).select(F.col(doc_id), F.inline("pieces"))


def best_two_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and offset of every piece, all at most `size` long."""
    order = np.argsort(lengths, kind="stable")
    ends = np.searchsorted(lengths[order], np.arange(size + 1), side="right").tolist()
    left = np.bincount(lengths, minlength=size + 1).tolist()
    waiting = sum(1 << n for n in range(1, size + 1) if left[n])  # bit n: a piece of length n waits

    def longest(most: int) -> int:
        return (waiting & ((2 << most) - 1)).bit_length() - 1 if most > 0 else -1

    def two(room: int, above: int) -> tuple[int, int]:
        """Two waiting lengths with the largest sum over `above` and up to `room`."""
        best, a = (0, 0), longest(room - 1)
        while a > 0 and 2 * a > above:
            b = longest(min(a if left[a] > 1 else a - 1, room - a))
            if b > 0 and a + b > above:
                best, above = (a, b), a + b
                if above == room:
                    break
            a = longest(a - 1)
        return best

    def take(n: int) -> int:
        nonlocal waiting
        left[n] -= 1
        if not left[n]:
            waiting ^= 1 << n
        return n

    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while waiting:
        chosen, gap = [], size
        while (n := longest(gap)) > 0:
            chosen.append(take(n))
            gap -= n
        if gap and len(chosen) > 1:
            shortest = chosen[-1]
            a, b = two(gap + shortest, shortest)
            if a:
                chosen[-1:] = [take(a), take(b)]
                left[shortest] += 1
                waiting |= 1 << shortest
        at = 0
        for n in chosen:
            ends[n] -= 1
            piece = order[ends[n]]
            sequence[piece], offset[piece] = number, at
            at += n
        number += 1
    return sequence, offset


def pack(pieces: DataFrame, *, size: int = SEQUENCE_TOKENS, block: int = BLOCK_PIECES) -> DataFrame:
    """Add `sequence_id` and `offset` to a table of pieces with a `length` of 1 to `size`.

    Offsets in a sequence start at 0 without gaps. Equal rows are packed as
    separate pieces. An empty table gives an empty result.
    """
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    pieces = pieces.select(*kept)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        table = table.sort_by([(c, "ascending") for c in kept]).combine_chunks()
        sequence, offset = best_two_fit(table.column("length").to_numpy(), size)
        first = TaskContext.get().partitionId() << 32
        table = table.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))
        yield from table.to_batches()

    blocks = max(1, -(-pieces.count() // block))
    return pieces.repartition(blocks).mapInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, *, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize and pack documents; one row per piece with its place.

    The table of pieces is saved in the session's shared folder first, so a
    lost executor does not repeat the tokenizing.
    """
    path = scratch_root(docs.sparkSession, "pieces")
    tokenized_pieces(docs, tokenizer_file, size=size).write.parquet(path)
    return pack(docs.sparkSession.read.parquet(path), size=size)
