"""Encoding texts as SentencePiece ids, and decoding them, with numpy arrays.

All new words of a slice are merged together. Their symbols lie in one flat
array; each round looks up every neighbouring pair, finds the best-ranked pair
of each word with a segmented minimum, merges all its places from the left and
drops words without pairs from the arrays, until none is left.

The model puts a space mark before each word and none of its pieces crosses
from a letter into a space mark, so a text's ids are those of its words in
order. Pieces made of space marks alone rank below all others and tie with one
another; runs of spaces are therefore merged after their word, from the left.
"""

from __future__ import annotations


import numpy as np
from pyspark.sql import DataFrame

from cleanledger.llm.texts import map_texts
from cleanledger.llm.worker_memory import remembered

MARK = "▁"  # how the model writes a space
KNOWN_WORDS = 1 << 20
SHIFT = 22  # a symbol is a piece id, or the vocabulary size plus a code point
NONE = np.iinfo(np.int64).max


class PieceCodec:
    """Encodes and decodes with the pieces and scores of a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        p = SentencePieceProcessor(model_proto=model)
        self.size, self.end_id = p.vocab_size(), p.eos_id()
        self.pieces = [p.id_to_piece(i) for i in range(self.size)]
        special = {i for i in range(self.size) if p.is_control(i) or p.is_unknown(i) or p.is_byte(i)}
        self.bytes = {i: int(self.pieces[i][3:5], 16) for i in special if p.is_byte(i)}
        self.byte_id = {b: i for i, b in self.bytes.items()}
        self.control = special - self.bytes.keys()
        self.ids = {s: i for i, s in enumerate(self.pieces) if i not in special}
        by_score = sorted(self.ids.items(), key=lambda x: (-p.get_score(x[1]), x[1]))
        splits = [
            (self.ids[s[:k]] << SHIFT | self.ids[s[k:]], rank, i)
            for rank, (s, i) in enumerate(by_score)
            if set(s) != {MARK}
            for k in range(1, len(s))
            if s[:k] in self.ids and s[k:] in self.ids
        ]
        self.pair, self.rank, self.merged = np.array(sorted(splits), np.int64).T
        letters = sorted((ord(s), i) for s, i in self.ids.items() if len(s) == 1)
        self.letter, self.letter_id = np.array(letters, np.int64).T
        self.widest = max(len(s) for s in self.ids if set(s) == {MARK})
        self.decimal = np.array([str(i) for i in range(self.size)], object)
        self.text_of = {str(i): s for s, i in self.ids.items()}
        self.known: dict[str, str] = {}

    def merge(self, words: list[str]) -> list[list[str]]:
        """The ids, in decimal, of words that hold no space mark but a leading one."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        at = np.minimum(np.searchsorted(self.letter, codes), len(self.letter) - 1)
        symbol = np.where(self.letter[at] == codes, self.letter_id[at], self.size + codes)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done = []
        while len(symbol):
            pair = symbol[:-1] << SHIFT | symbol[1:]
            at = np.minimum(np.searchsorted(self.pair, pair), len(self.pair) - 1)
            found = (self.pair[at] == pair) & (word[:-1] == word[1:])
            rank = np.append(np.where(found, self.rank[at], NONE), NONE)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            place = np.flatnonzero((rank == best) & (rank < NONE))
            # Of overlapping places in a row, every second one merges, from the left.
            first = np.append(True, np.diff(place) != 1)[: len(place)]
            run = place[np.flatnonzero(first)][np.cumsum(first) - 1] if len(place) else place
            place = place[(place - run) % 2 == 0]
            symbol[place] = self.merged[at[place]]
            keep = np.ones(len(symbol), bool)
            keep[place + 1] = False
            ended = best == NONE
            done.append((word[ended], symbol[ended]))
            keep &= ~ended
            symbol, word = symbol[keep], word[keep]
        ended, symbol = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(ended, kind="stable")
        ended, symbol = ended[order], symbol[order]
        ids = self.decimal[np.minimum(symbol, self.size - 1)]
        for i in np.flatnonzero(symbol >= self.size):  # a character outside the vocabulary: its bytes
            ids[i] = " ".join(str(self.byte_id[b]) for b in chr(symbol[i] - self.size).encode())
        ids = ids.tolist()
        cuts = [0, *np.searchsorted(ended, np.arange(1, len(words) + 1)).tolist()]
        return [ids[start:end] for start, end in zip(cuts, cuts[1:])]

    def spaces(self, n: int) -> list[int]:
        """The ids of n space marks in a row: pairs that are pieces merge from
        the left. No piece is wider than `widest`, so full ones repeat."""
        full, rest = divmod(n, self.widest)
        runs = [1] * rest
        at = 0
        while at + 1 < len(runs):
            if MARK * (runs[at] + runs[at + 1]) in self.ids:
                runs[at : at + 2] = [runs[at] + runs[at + 1]]
                at = 0
            else:
                at += 1
        return [self.ids[MARK * k] for k in [self.widest] * full + runs]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of words, which may have further space marks before them."""
        bare = [w.lstrip(MARK) for w in words]
        mark = str(self.ids[MARK])
        for w, b, ids in zip(words, bare, self.merge([MARK + b for b in bare])):
            if further := len(w) - len(b):
                alone = ids[0] == mark  # the word's own mark is then part of the run before it
                ids = [*map(str, self.spaces(further + alone)), *ids[alone:]]
            self.known[w] = " ".join(ids)

    def encode(self, texts: list[str | None]) -> list[str]:
        """The ids of each text in decimal, joined by spaces, with the end id last."""
        split = [self.words(t) for t in texts]
        words = set().union(*split)
        fresh = list(words - self.known.keys())
        if len(self.known) + len(fresh) > KNOWN_WORDS:
            self.known, fresh = {}, list(words)
        if fresh:
            self.learn(fresh)
        return [" ".join([*map(self.known.__getitem__, s), str(self.end_id)]) for s in split]

    @staticmethod
    def words(text: str | None) -> list[str]:
        """The words of a text. Each has one space mark before it, at the start
        too, which isn't written; further ones are."""
        if not text:
            return []
        parts = text.replace(MARK, " ").split(" ")
        if "" not in parts:
            return parts
        words, further = [], ""
        for p in parts[:-1]:
            if p:
                words.append(further + p)
                further = ""
            else:
                further += MARK
        return [*words, further + parts[-1]]

    def decode_written(self, ids: str) -> str:
        """The text of ids in decimal, joined by spaces, with the end id last."""
        parts = ids.split(" ")
        try:
            return "".join(map(self.text_of.__getitem__, parts[:-1])).removeprefix(MARK).replace(MARK, " ")
        except KeyError:  # bytes or control ids
            return self.decode(list(map(int, parts)))

    def decode(self, ids: list[int]) -> str:
        """The text of ids: control ids are silent, byte ids join up as UTF-8,
        and the space mark that encoding put in front goes."""
        out, held = [], bytearray()
        for i in ids:
            if i in self.bytes:
                held.append(self.bytes[i])
                continue
            if held:
                out.append(held.decode("utf-8", "replace"))
                held = bytearray()
            if i not in self.control:
                out.append(self.pieces[i])
        text = "".join(out) + held.decode("utf-8", "replace")
        return text.removeprefix(MARK).replace(MARK, " ")


def codec(model: bytes) -> PieceCodec:
    """One codec per worker process and model."""
    return remembered(("pieces", model), lambda: PieceCodec(model))


def encode_pieces(docs: DataFrame, model_file: str, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add `ids` (array of int) to doc_id: the text's piece ids and an end id.
    A null or empty text has the end id alone."""
    return _with_codec(
        docs, model_file, "ids array<int>", text, doc_id,
        lambda c, texts: {"ids": [list(map(int, x.split(" "))) for x in c.encode(texts)]},
    )


def round_trip(docs: DataFrame, model_file: str, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document the number of ids, the SHA-256 of the ids in decimal and
    the SHA-256 of the text decoded from them."""
    from hashlib import sha256

    def digest(c: PieceCodec, texts: list[str | None]) -> dict:
        ids = c.encode(texts)
        return {
            "n_tokens": [x.count(" ") + 1 for x in ids],
            "ids_sha256": [sha256(x.encode()).hexdigest() for x in ids],
            "decoded_sha256": [sha256(c.decode_written(x).encode()).hexdigest() for x in ids],
        }

    added = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _with_codec(docs, model_file, added, text, doc_id, digest)


def _with_codec(docs: DataFrame, model_file: str, added: str, text: str, doc_id: str, compute) -> DataFrame:
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def prepare():
        own = codec(model.value)
        return lambda texts: compute(own, texts)

    return map_texts(docs, prepare, added, text=text, keep=[doc_id])
