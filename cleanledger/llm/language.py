"""Language identification by segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to spell it with pieces, which a
forward pass adds up without listing them; a text's is the product over its
words. The probabilities are learned by expectation maximisation from the words
of labelled documents, all of them or a number of each language.

The likeliest language may still be a wrong one, if the right one was not learned.
Such a text is far less probable per letter than labelled texts of that language.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanledger.llm.texts import map_texts
from cleanledger.llm.worker_memory import remembered

MARK = "▁"  # how the vocabulary writes the start of a word
LONGEST = 32  # longer runs of letters are scored in stretches of this length
RARE = 1e-7  # probability of a letter that no piece covers
DOCUMENTS_PER_LANGUAGE = 3000
ROUNDS = 3
KNOWN_WORDS = 1 << 19
LEARNED_WORDS = 1 << 13  # words whose spellings are laid out at a time
LETTERS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
FIT_LETTERS = 10_000  # from this length on, a text's fit doesn't get any steadier


def vocabulary_pieces(model_file: str) -> list[str]:
    """The lower-case pieces made of letters in a SentencePiece vocabulary."""
    from sentencepiece import SentencePieceProcessor

    p = SentencePieceProcessor(model_file=model_file)
    pieces = {p.id_to_piece(i) for i in range(p.vocab_size())}
    return sorted(s for s in pieces if s.removeprefix(MARK).isalpha() and s == s.lower() or s == MARK)


def letter_runs(text: str) -> list[str]:
    """The runs of letters in a text in lower case, none over LONGEST."""
    runs = (r if r.isalpha() else "".join(filter(str.isalpha, r)) for r in LETTERS.findall(text.lower()))
    return [r[i : i + LONGEST] for r in runs for i in range(0, len(r), LONGEST)]


class Spellings:
    """All ways to spell words with pieces: edges between letter positions."""

    def __init__(self, words: Sequence[str], automaton, widths: np.ndarray):
        text = "".join(MARK + w for w in words)
        sizes = np.array([len(w) + 1 for w in words])
        self.last = np.cumsum(sizes + 1) - 1  # each word has one position more than letters
        self.first = self.last - sizes
        word = np.repeat(np.arange(len(words)), sizes)
        found = np.fromiter(chain.from_iterable(automaton.iter(text)), np.int64).reshape(-1, 2)
        single = np.column_stack([np.arange(len(text)), np.full(len(text), len(widths) - 1)])
        found = np.concatenate([found, single])  # any letter may also stand alone
        letter, self.piece = found.T
        self.word = word[letter]
        self.end = letter + self.word + 1
        self.start = self.end - widths[self.piece]
        self.positions = len(text) + len(words)

    def sums(self, chance: np.ndarray, source: np.ndarray, target: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Probability of all paths from `at` to each position, step by step."""
        total = np.zeros((self.positions, chance.shape[1]))
        total[at] = 1
        step = np.abs(target - at[self.word])
        order = np.lexsort((target, step))
        source, target, chance = source[order], target[order], chance[self.piece[order]]
        cuts = np.searchsorted(step[order], np.arange(1, step.max() + 2))
        for a, b in zip(cuts, cuts[1:]):
            heads = np.flatnonzero(np.append(True, np.diff(target[a:b]) != 0))
            total[target[a:b][heads]] = np.add.reduceat(total[source[a:b]] * chance[a:b], heads)
        return total

    def forward(self, chance: np.ndarray) -> np.ndarray:
        return self.sums(chance, self.start, self.end, self.first)

    def expected(self, chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, over words that occur `counts` times."""
        before = self.forward(chance)
        after = self.sums(chance, self.end, self.start, self.last)
        weight = (counts / before[self.last])[self.word]
        used = before[self.start] * chance[self.piece] * after[self.end] * weight
        return np.column_stack([np.bincount(self.piece, u, len(chance)) for u in used.T])


@dataclass
class LanguageModel:
    """Piece probabilities per language; the last row is for uncovered letters."""

    languages: list[str]
    pieces: list[str]
    chance: np.ndarray

    def __post_init__(self):
        self.widths = np.array([*map(len, self.pieces), 1])
        self.forget()

    def forget(self) -> None:
        """Let go of what was learned about words: a row of scores for each."""
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.languages) + 1))

    def __getstate__(self):
        return self.languages, self.pieces, self.chance

    def __setstate__(self, state):
        self.__init__(*state)

    @property
    def automaton(self):
        """Finds every piece in a text; made once per process."""
        if "_automaton" not in self.__dict__:
            import ahocorasick

            self._automaton = ahocorasick.Automaton()
            for i, piece in enumerate(self.pieces):
                self._automaton.add_word(piece, i)
            self._automaton.make_automaton()
        return self._automaton

    def spellings(self, words: Sequence[str]) -> Spellings:
        return Spellings(words, self.automaton, self.widths)

    def score(self, words: Sequence[str]) -> np.ndarray:
        """Log-probability of each word in each language, over all its spellings."""
        spelled = self.spellings(words)
        return np.log(spelled.forward(self.chance)[spelled.last])

    def learn(self, words: list[str]) -> None:
        """Score runs of word characters and remember the scores."""
        runs = [letter_runs(w) for w in words]
        unique = {r: i for i, r in enumerate(dict.fromkeys(r for own in runs for r in own))}
        scores = np.zeros((len(words), len(self.languages) + 1))  # the last column counts letters
        if unique:
            log = np.concatenate([self.score(part) for part in batched(unique, LEARNED_WORDS)])
            owner = np.repeat(np.arange(len(words)), [len(own) for own in runs])
            which = [unique[r] for own in runs for r in own]
            for k in range(len(self.languages)):
                scores[:, k] = np.bincount(owner, log[which, k], len(words))
            scores[:, -1] = np.bincount(owner, [len(r) for own in runs for r in own], len(words))
        start = len(self.known)
        self.known.update(zip(words, range(start, start + len(words))))
        self.scores = np.concatenate([self.scores, scores])

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its posterior probability."""
        return self.measure(texts)[:2]

    def measure(self, texts: list[str | None]) -> tuple[list[str], list[float], list[float | None], list[int]]:
        """What `predict` returns, the mean log-likelihood per letter in that
        language (None without letters) and the number of letters."""
        # Forms that differ in case or in the signs around them are scored once.
        split = [LETTERS.findall((t or "").lower()) for t in texts]
        words = set().union(*split)
        fresh = list(words - self.known.keys())
        if len(self.known) + len(fresh) > KNOWN_WORDS:
            self.forget()
            fresh = list(words)
        if fresh:
            self.learn(fresh)
        names, shares, fits, letters = [], [], [], []
        for own in split:
            total = self.scores[list(map(self.known.__getitem__, own))].sum(axis=0)
            letters.append(int(total[-1]))
            if not total[-1] or not self.languages:
                names.append(UNDETERMINED)
                shares.append(0.0)
                fits.append(None)
                continue
            best = int(np.argmax(total[:-1]))
            names.append(self.languages[best])
            shares.append(float(1 / np.exp(total[:-1] - total[best]).sum()))
            fits.append(float(total[best] / total[-1]))
        return names, shares, fits, letters


def sample(labelled: DataFrame, size: int | None, *, text: str = "text", lang: str = "lang") -> tuple[list[str], DataFrame]:
    """The languages, and the `text` and `lang` of about `size` different documents
    of each, chosen by a hash of their text, or of all with None. However often a
    text is repeated, it counts once, so copies neither fill the sample nor empty it."""
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    if size is None:
        return sorted(r.lang for r in labelled.select("lang").distinct().collect()), labelled.distinct()
    sizes = dict(labelled.groupBy("lang").agg(F.approx_count_distinct("text")).collect())
    if not sizes:
        return [], labelled
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, size / n))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    return sorted(sizes), labelled.where(draw < share[F.col("lang")]).distinct()


def train(
    labelled: DataFrame, model_file: str, *, text: str = "text", lang: str = "lang",
    documents_per_language: int | None = DOCUMENTS_PER_LANGUAGE, rounds: int = ROUNDS,
) -> LanguageModel:
    """Learn piece probabilities from documents with a text and a language.

    About `documents_per_language` documents of each language are used, chosen
    by a hash of their text; all of them where there are fewer, or with None. Documents
    without text or language are passed over. Without any document the model
    knows no language and finds every text undetermined.
    """
    languages, chosen = sample(labelled, documents_per_language, text=text, lang=lang)
    pieces = vocabulary_pieces(model_file)
    model = LanguageModel(languages, pieces, np.full((len(pieces) + 1, len(languages)), 1 / len(pieces)))
    model.chance[-1] = RARE
    if not languages:
        return model
    words = (
        chosen.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
        .where(F.length("word").between(1, LONGEST))
        .groupBy("word").pivot("lang", languages).count().na.fill(0)
    ).persist()
    for _ in range(rounds):
        used = expected_uses(words, model)
        used[:-1] += 0.1
        model = LanguageModel(languages, pieces, used / used[:-1].sum(axis=0))
        model.chance[-1] = RARE
    words.unpersist()
    return model


def in_worker(shared: Broadcast) -> LanguageModel:
    """The shared model as this process holds it, with what it learned about words."""
    return remembered(("language", id(shared.value)), lambda: shared.value)


def expected_uses(words: DataFrame, model: LanguageModel) -> np.ndarray:
    """Expected uses of each piece per language, added up over all tasks."""
    own = words.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        known = in_worker(own)
        total = np.zeros_like(known.chance)
        for batch in batches:
            counts = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]])
            total += known.spellings(batch.column(0).to_pylist()).expected(known.chance, counts)
        piece = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(total[piece].tolist())], ["piece", "used"])

    total = np.zeros_like(model.chance)
    sums = [F.sum(F.col("used")[k]) for k in range(len(model.languages))]
    for row in words.mapInArrow(run, "piece long, used array<double>").groupBy("piece").agg(*sums).collect():
        total[row[0]] = row[1:]
    return total


def predict(
    docs: DataFrame, model: LanguageModel | Broadcast, *, text: str = "text", keep: list[str] | None = None,
) -> DataFrame:
    """Add `lang_pred` and `score`, its probability among the model's languages;
    `fit`, the text's mean log-likelihood per letter in it, and `n_letters`.

    A text that is null or has no letter is `und` with score 0 and a null fit.
    Of equally likely languages the first by name is taken. With a model that is
    already broadcast, workers keep what they learned about words in earlier calls.
    """
    own = model if isinstance(model, Broadcast) else docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        known = in_worker(own)
        return lambda texts: dict(zip(("lang_pred", "score", "fit", "n_letters"), known.measure(texts)))

    return map_texts(docs, prepare, "lang_pred string, score double, fit double, n_letters long", text=text, keep=keep)


def fits_language(found: DataFrame, *, text: str = "text", lang: str = "lang") -> Column:
    """Whether a predicted document reads like the labelled ones of its language.

    `found` is what `predict` made of all documents, labelled ones among them. It
    is read twice, so store it first. A text's fit varies less the more letters it
    has, so how far it falls short of the language's median is weighed by the root
    of its length. A text may fall short by half as much again as all but a
    thousandth of the labelled ones do. Copies of a text count once.
    """
    labelled = found.where((F.col("lang_pred") == F.col(lang)) & F.col("fit").isNotNull())
    labelled = labelled.select("lang_pred", "fit", "n_letters", F.xxhash64(text)).distinct()
    # Percentiles count rounded values, of which there are few however many documents there are.
    middle = F.percentile(F.round("fit", 3), F.lit(0.5))
    usual = [x for row in labelled.groupBy("lang_pred").agg(middle).collect() for x in row]
    if not usual:
        return F.lit(True)
    median = F.create_map(*map(F.lit, usual))[F.col("lang_pred")]
    shortfall = (median - F.col("fit")) * F.sqrt(F.least("n_letters", F.lit(FIT_LETTERS)))
    most = 1.5 * labelled.agg(F.percentile(F.round(shortfall, 3), F.lit(0.999))).first()[0]
    return F.coalesce(shortfall <= most, F.lit(True))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that training never sees.
    Documents without an id do."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))
