"""Packing documents into training windows of several lengths.

Windows are powers of two long, 256 to 4096 tokens by default. Most documents
are far shorter than the longest window, so each piece is routed to the shortest
window that holds it, where it shares its context with few others. Windows are
packed from the longest tier down: one starts with the longest piece waiting,
and pieces of shorter tiers fill its gap, first by one or two that close it
exactly. Only where none fits is a piece cut to the gap. What remains of a block
in the end fills one window of each smaller power of two that it needs, so no
token is padding.

Cuts close every gap, so a block of a few million tokens packs as tightly as the
whole corpus would. Each task packs what it reads, block after block, and
nothing is shuffled. The windows of a block are dealt into steps of equally many
tokens, each with a like share of long and short windows.
"""

from __future__ import annotations

import heapq
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cleanledger.llm.packing import word_tokenizer
from cleanledger.llm.texts import text_slices

LONGEST, SHORTEST = 4096, 256
END_ID = 2
BLOCK_TOKENS = 4 << 20
STEP_TOKENS = 64 << 10
PLACED = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "window_tokens int, step_id long"
)


class Waiting:
    """Pieces (document, start) by length, with the lengths in use as bits of a
    number, so that finding a fitting length is a few machine words of work."""

    def __init__(self, longest: int):
        self.longest = longest
        self.pieces: list[list[tuple[int, int]]] = [[] for _ in range(longest + 1)]
        self.lengths = 0  # bit n: a piece of n tokens waits
        self.mirrored = 0  # bit longest - n: likewise
        self.tokens = 0

    def add(self, doc: int, start: int, length: int) -> None:
        if not self.pieces[length]:
            self.lengths |= 1 << length
            self.mirrored |= 1 << (self.longest - length)
        self.pieces[length].append((doc, start))
        self.tokens += length

    def take(self, length: int) -> tuple[int, int, int]:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            self.lengths ^= 1 << length
            self.mirrored ^= 1 << (self.longest - length)
        self.tokens -= length
        return *piece, length

    def most(self, room: int) -> int:
        """The longest waiting length up to `room`; 0 if there is none."""
        return max((self.lengths & ((2 << room) - 1)).bit_length() - 1, 0)

    def fill(self, gap: int) -> list[tuple[int, int, int]]:
        """Take pieces of `gap` tokens together; at least as many must wait."""
        taken = []
        while gap:
            pairs = self.lengths & (self.mirrored >> (self.longest - gap))  # n and gap - n both wait
            if not pairs & (pairs - 1) and gap % 2 == 0 and len(self.pieces[gap // 2]) < 2:
                pairs &= ~(1 << (gap // 2))
            if self.pieces[gap]:
                length = gap
            elif pairs:
                length = pairs.bit_length() - 1
            else:
                length = self.most(gap)
            if not length:  # every piece is longer than the gap
                doc, start, whole = self.take(self.most(self.longest))
                self.add(doc, start + gap, whole - gap)
                taken.append((doc, start, gap))
                break
            taken.append(self.take(length))
            gap -= length
        return taken


def pack_windows(
    lengths: Iterable[int], longest: int = LONGEST, shortest: int = SHORTEST
) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Windows as (size, [(document, start, length), ...]), filled to the last
    token. `lengths` are those of the documents; both bounds are powers of two."""
    waiting, windows = Waiting(longest), []
    for doc, length in enumerate(lengths):
        tail = length % longest
        windows += [(longest, [(doc, at, longest)]) for at in range(0, length - tail, longest)]
        if tail:
            waiting.add(doc, length - tail, tail)
    size = longest
    while waiting.tokens:
        own = waiting.most(longest) > size // 2 or size <= shortest
        if own and waiting.tokens >= size:
            windows.append((size, waiting.fill(size)))
        else:
            size //= 2
    return windows


def deal_steps(sizes: Iterable[int], step: int = STEP_TOKENS) -> list[int]:
    """A step for each window, given from the longest to the shortest; each goes
    to the step with the fewest tokens so far."""
    sizes = list(sizes)
    steps = [(0, i) for i in range(-(-sum(sizes) // step))]
    dealt = []
    for size in sizes:
        tokens, number = steps[0]
        heapq.heapreplace(steps, (tokens + size, number))
        dealt.append(number)
    return dealt


def pack_in_tiers(
    docs: DataFrame, tokenizer_file: str, *, longest: int = LONGEST, shortest: int = SHORTEST, end_id: int = END_ID,
    text: str = "text", doc_id: str = "doc_id",
) -> DataFrame:
    """One row per piece of a document: its place in the document and in a
    window, the window's length and step, and the CRC-32 of its ids as
    little-endian 32-bit numbers.

    A null or empty text is a single end id. Rows with equal or null ids are
    packed as documents of their own. An empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    key = docs.schema[doc_id]
    out = StructType([key, *StructType.fromDDL(PLACED)])
    schema, end = to_arrow_schema(out), array("I", [end_id]).tobytes()

    def placed(ids: list[bytes], keys: pa.Array, first: int) -> pa.RecordBatch:
        """A block's pieces; its windows and steps are numbered from `first`."""
        windows = pack_windows([len(x) // 4 for x in ids], longest, shortest)
        windows.sort(key=lambda w: -w[0])
        rows = []
        for number, ((size, pieces), step) in enumerate(zip(windows, deal_steps(w[0] for w in windows))):
            offset = 0
            for doc, start, length in pieces:
                part = memoryview(ids[doc])[4 * start : 4 * (start + length)]
                row = start, length, zlib.crc32(part), len(ids[doc]) // 4, first + number, offset, size, first + step
                rows.append((doc, *row))
                offset += length
        doc, *columns = np.array(rows, np.int64).T
        made = [pa.array(c).cast(t.type) for c, t in zip(columns, list(schema)[1:])]
        return pa.RecordBatch.from_arrays([keys.take(pa.array(doc)), *made], schema=schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(spec.value).encode
        number = TaskContext.get().partitionId() << 40
        ids, keys, size = [], [], 0
        for part in text_slices(batches, text):
            new = [encode(t) + end for t in part.column(text).to_pylist()]
            ids += new
            keys.append(part.column(doc_id))
            size += sum(map(len, new)) // 4
            if size >= BLOCK_TOKENS:
                yield placed(ids, pa.concat_arrays(keys), number)
                number += size  # more than the block's windows
                ids, keys, size = [], [], 0
        if ids:
            yield placed(ids, pa.concat_arrays(keys), number)

    return docs.select(*dict.fromkeys([doc_id, text])).mapInArrow(run, out)
