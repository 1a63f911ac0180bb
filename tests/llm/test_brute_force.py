"""Operators against plain versions that try everything. All texts are made up
for the tests."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from cleanledger.llm import divergence, periodic, tiers

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words):
    """Runs as (start, length, period), comparing the words at every distance."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def looping_text(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        loop = [str(rng.randint(0, rng.choice([1, 3]))) for _ in range(rng.choice([1, 2, 3, 8, 30]))]
        words += (loop * rng.choice([1, 2, 4, 5, 20]))[rng.randint(0, len(loop)) :]
    return "\n ".join(words)


def test_runs_are_those_of_all_distances(spark):
    rng = random.Random(5)
    texts = [None, "", " \t", "na " * 5, "na " * 6, "ja ja " * 9, "x y " * 30000, *(looping_text(rng) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'clash' AS runs")
    rows = {r.doc_id: r for r in periodic.run_digests(docs).collect()}
    spans = {r.doc_id: r for r in periodic.periodic_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = WORDS.findall(text or "")
        runs = [(0, len(words), 2)] if len(words) == 60000 else all_runs(words)
        row = rows[i]
        assert [tuple(r) for r in spans[i].runs] == runs and row.n_runs == len(runs)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (row.start, row.length, row.period) == best
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert spans[i].collapsed == kept and row.collapsed_sha256 == sha256(kept.encode()).hexdigest()
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert row.runs_sha256 == sha256(lines.encode()).hexdigest()


def test_transform_multiplies_polynomials():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, periodic.PRIME, (2, 3, 8)).astype(np.uint64)
    got = periodic.transform_back(periodic.transform(a) * periodic.transform(b) % np.uint64(periodic.PRIME))
    for x, y, z in zip(a.tolist(), b.tolist(), got.tolist()):
        assert z == [sum(x[i] * y[(k - i) % 8] for i in range(8)) % periodic.PRIME for k in range(8)]


def audited(rows, least, top):
    """The audit from plain dictionaries."""
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    lower = {c: c + 32 for c in range(65, 91)}
    for lang, source, text in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        holding[lang or ""].update(set(terms))
    out = []
    for lang in holding:
        kept = [t for t, n in holding[lang].items() if n >= least]

        def shares(c):
            size = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (size + len(kept)) for t in kept}

        def distance(p, q):
            return (p - q) ** 2 // q

        own = {s: shares(c) for (g, s), c in counts.items() if g == lang}
        usual = shares(sum((c for (g, _), c in counts.items() if g == lang), Counter()))
        for source, p in own.items():
            others = {o: sum(distance(p[t], q[t]) for t in kept) for o, q in own.items() if o != source}
            terms = {t: distance(p[t], usual[t]) for t in kept if counts[lang, source][t] and p[t] > usual[t]}
            for part, values, most in (("pair", others, None), ("term", terms, top)):
                order = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(order)]
    return sorted(out)


def test_source_distances_are_those_of_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_COLUMNS", 8)
    rng = random.Random(2)
    vocabulary = ["Haus", "haus", "Été", "été", "don't", "x1y", "日本語", "of", "the", "A", "[b]", "ÀB"]
    rows = [
        (rng.choice(["de", "en", None]), rng.choice(["a", "b", "hot", "hot", "hot", None]),
         " ".join(rng.choices(vocabulary, range(1, 13), k=rng.randint(0, 30))))
        for _ in range(150)
    ]
    rows += [rows[0]] * 50 + [("en", "silent", None), ("en", "silent", "12 !"), ("rare", "a", "word"), ("rare", "b", "")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 AS term", "2 AS value")
    got = divergence.audit_sources(docs, top=4).collect()
    assert sorted(map(tuple, got)) == audited(rows, 3, 4)
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_windows_hold_every_token_once_and_no_padding(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tiers, "BLOCK_TOKENS", 3000)
    rng = random.Random(3)
    texts = [None, "", "same text", "same text", "long " * 5000, *("word " * rng.randint(1, 400) for _ in range(80))]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0 AS start").coalesce(2)
    rows = tiers.pack_in_tiers(docs, file, longest=512, shortest=64).collect()
    tokenizer = Tokenizer.from_file(file)
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in texts]
    ends, filled = Counter(), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == ends[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        ends[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    assert ends == {i: len(x) for i, x in enumerate(ids)}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id, r.window_tokens]
        filled[r.sequence_id, r.window_tokens] += r.length
    assert all(n == window and window in (1, 2, 4, 8, 16, 32, 64, 128, 256, 512) for (_, window), n in filled.items())
    assert tiers.pack_in_tiers(docs.limit(0), file).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_few_documents_are_cut(seed):
    rng = np.random.default_rng(seed)
    lengths = (rng.lognormal(5.5, 1.2, 5000).astype(int) + 1).tolist()
    pieces = [p for _, w in tiers.pack_windows(lengths) for p in w]
    assert len(pieces) - sum(-(-n // 4096) for n in lengths) < 250
    sizes = sorted((size for size, _ in tiers.pack_windows(lengths)), reverse=True)
    tokens = np.bincount(tiers.deal_steps(sizes), sizes)
    assert tokens.max() - tokens.min() <= 256
