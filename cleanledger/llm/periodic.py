"""Finding passages that repeat themselves back to back, such as looping
machine output, stuttering captions or tables of one value.

A run is a stretch of words with smallest period q, at least six words and four
periods long, that no neighbouring word extends. Runs of period m to 2m, m being
a power of two, are sought together. The words, as numbers, are cut into blocks
of m. A run covers two neighbouring blocks or more that return q words later, so
each block is laid over the words that follow: the sum of squared differences at
every distance comes from one exact convolution (a number-theoretic transform),
and a zero marks a return. Blocks in a row that return at one distance seed a
run, which is then extended word by word at both ends.

Two shortcuts leave the result as it is. A block with a word that doesn't return
within 2m words can't return either, which rules out nearly all prose. Returns
inside a run of a shorter period would find that run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanledger.llm.repeats import split_words
from cleanledger.llm.texts import map_texts

LEAST_WORDS, LEAST_PERIODS = 6, 4
PRIME, ROOT = 998244353, 3  # 2**23 divides PRIME - 1
CHUNK = 1 << 20  # numbers transformed at a time


def twiddles(n: int, inverse: bool) -> np.ndarray:
    """The first n / 2 powers of an n-th root of one."""
    root = pow(ROOT, (PRIME - 1) // n * (PRIME - 2 if inverse else 1), PRIME)
    powers = np.ones(n // 2, np.uint64)
    done = 1
    while done < n // 2:
        powers[done : 2 * done] = powers[:done] * np.uint64(pow(root, done, PRIME)) % PRIME
        done *= 2
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, in bit-reversed order."""
    shape, n = rows.shape, rows.shape[1]
    while n > 1:
        halves = rows.reshape(-1, 2, n // 2)
        a, b = halves[:, 0], halves[:, 1]
        rows = np.stack([(a + b) % PRIME, (a + PRIME - b) * twiddles(n, False) % PRIME], 1)
        n //= 2
    return rows.reshape(shape)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """Undo `transform`."""
    shape, n = rows.shape, 2
    while n <= shape[1]:
        halves = rows.reshape(-1, 2, n // 2)
        a, b = halves[:, 0], halves[:, 1] * twiddles(n, True) % PRIME
        rows = np.stack([(a + b) % PRIME, (a + PRIME - b) % PRIME], 1)
        n *= 2
    return rows.reshape(shape) * np.uint64(pow(shape[1], PRIME - 2, PRIME)) % PRIME


def returns(words: np.ndarray, blocks: np.ndarray, m: int) -> np.ndarray:
    """For blocks of m words, by number, whether the sum of squared differences
    to the words d further on is zero (modulo PRIME), for d from m to 2m - 1."""
    at = blocks[:, None] * m + np.arange(3 * m - 1)
    near = words[at].astype(np.uint64)
    block, after = near[:, :m], near[:, m:]
    padded = np.zeros((2, len(blocks), 2 * m), np.uint64)
    padded[0, :, -np.arange(m)] = block.T  # reversed, so that the product correlates
    padded[1, :, : 2 * m - 1] = after
    both = transform(padded.reshape(-1, 2 * m)).reshape(padded.shape)
    cross = transform_back(both[0] * both[1] % PRIME)[:, :m]
    sums = np.cumsum(np.pad(after * after % PRIME, ((0, 0), (1, 0))), 1)
    squares = (block * block % PRIME).sum(1)[:, None] + sums[:, m:] - sums[:, :m]
    return squares % PRIME == 2 * cross % PRIME


def in_a_row(block: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first and the last of two or more neighbouring blocks
    with one distance. The pairs come in order of distance, then block."""
    joined = (np.diff(block) == 1) & (np.diff(distance) == 0)
    before, after = np.append(False, joined), np.append(joined, False)
    return np.flatnonzero(~before & after), np.flatnonzero(before & ~after)


def runs_of_scale(words: np.ndarray, blocks: np.ndarray, m: int, reach: np.ndarray) -> Iterator[np.ndarray]:
    """Stretches (start, end, period) with periods of m to 2m - 1, from blocks
    that may return. `reach` says how far known runs go that began by a word."""
    pairs = []
    for part in np.array_split(blocks, -(-len(blocks) * 4 * m // CHUNK)):
        distance, row = np.nonzero(returns(words, part, m).T)
        distance, block = distance + m, part[row]
        new = reach[block * m] < (block + 1) * m + distance
        pairs.append((distance[new], block[new]))
    distance, block = map(np.concatenate, zip(*pairs))
    order = np.lexsort((block, distance))
    distance, block = distance[order], block[order]
    first, last = in_a_row(block, distance)
    # A sum can be a multiple of PRIME by chance, so what is left is compared.
    kept = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)] or [np.empty(0, int)])
    distance, block = distance[kept], block[kept]
    true = np.ones(len(kept), bool)
    step = max(1, CHUNK // m)
    for i in range(0, len(kept), step):
        at = block[i : i + step, None] * m + np.arange(m)
        true[i : i + step] = (words[at] == words[at + distance[i : i + step, None]]).all(1)
    distance, block = distance[true], block[true]
    first, last = in_a_row(block, distance)
    for i in range(0, len(first), step):
        f, e = first[i : i + step], last[i : i + step]
        d = distance[f][:, None]
        left = (block[f] * m)[:, None] - np.arange(1, m + 1)
        right = ((block[e] + 1) * m)[:, None] + np.arange(m)
        # The blocks on either side don't return, so each holds a difference.
        start = left[:, 0] + 1 - (words[left] != words[left + d]).argmax(1)
        end = right[:, 0] + (words[right] != words[right + d]).argmax(1) + d[:, 0]
        yield np.stack([start, end, d[:, 0]], 1)


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """All runs (start, length, period) of each list of words, by start and period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    longest = int(sizes.max(initial=0))
    if longest < LEAST_WORDS:
        return [[] for _ in texts]
    # One array for all texts. Numbers that occur once close each text and pad
    # the ends, so no stretch reaches over them.
    numbers: dict[bytes, int] = {}
    scale = 1 << longest.bit_length()
    total = int(sizes.sum()) + len(texts)
    words = np.arange(total + 5 * scale, dtype=np.int64) + total
    starts = scale + np.cumsum(sizes + 1) - sizes - 1
    for start, text in zip(starts.tolist(), texts):
        words[start : start + len(text)] = [numbers.setdefault(w, len(numbers)) for w in text]
    order = np.argsort(words, kind="stable")
    ahead = np.full(len(words), len(words))
    same = words[order[1:]] == words[order[:-1]]
    ahead[order[:-1][same]] = (order[1:] - order[:-1])[same]

    found = np.empty((0, 3), np.int64)
    reach = np.zeros(len(words), np.int64)
    m = 1
    while LEAST_PERIODS * m <= longest:
        blocks = np.flatnonzero((ahead < 2 * m) & (reach[: len(ahead) * m : m] < (np.arange(len(ahead)) + 3) * m))
        if len(blocks):
            new = np.concatenate(list(runs_of_scale(words, blocks, m, reach)) or [found[:0]])
            length, period = new[:, 1] - new[:, 0], new[:, 2]
            new = new[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)]
            found = np.concatenate([found, new])
            np.maximum.at(reach, new[:, 0], new[:, 1])
            reach = np.maximum.accumulate(reach)
        ahead = ahead[: len(ahead) // 2 * 2].reshape(-1, 2).max(1)
        m *= 2
    # A stretch found again with a multiple of its period is no run of its own.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    again = (np.diff(found[:, :2], axis=0) == 0).all(1)
    found = found[np.append(True, ~again)[: len(found)]]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    owner = np.searchsorted(starts, found[:, 0], side="right") - 1
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for text, (start, end, period) in zip(owner.tolist(), found.tolist()):
        runs[text].append((start - int(starts[text]), end - start, period))
    return runs


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that repeat a run's first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [w for w, k in zip(words, keep.tolist()) if k]


def periodic_runs(docs: DataFrame, *, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `runs`, by start and period, and `collapsed`: the text's words with
    each run cut to its first period, joined by one space.

    Words are what spaces and the control characters 9 to 13 leave. A null or
    blank text has no runs and collapses to an empty one. Columns named as the
    added ones are replaced.
    """

    def prepare():
        def columns(texts):
            words = [split_words(t) for t in texts]
            runs = find_runs(words)
            return {
                "runs": [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in runs],
                "collapsed": [b" ".join(collapse(w, r)).decode("utf-8", "surrogatepass") for w, r in zip(words, runs)],
            }

        return columns

    added = "runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return map_texts(docs, prepare, added, text=text, keep=keep)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods; of equal ones the first, then that of the
    shortest period. Null without runs."""
    return F.reduce(
        runs,
        F.get(runs, F.lit(0)),
        # The runs come by start and period, so a later one must have more periods.
        lambda best, run: F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best),
    )


def run_digests(docs: DataFrame, *, doc_id: str = "doc_id") -> DataFrame:
    """Per document the number of runs, the strongest one, and the SHA-256 of
    all runs (a line `start,length,period` each) and of the collapsed text."""
    found = periodic_runs(docs, keep=[doc_id]).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        doc_id,
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
