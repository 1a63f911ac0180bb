"""Operators that compare rows with one another, against brute force on small
made-up tables with nulls, repeated rows and repeated ids."""

import random

import numpy as np
import pytest

from cleanledger.llm import fingerprints, neighbours, queries, repeats, similar, url_rules
from cleanledger.operators.components import connected_components

rng = random.Random(3)


def words(n):
    return [f"w{rng.randrange(10_000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base, passage = words(200), words(20)
    near = [*base[:100], "other", *base[101:]]
    rows = [
        (1, " ".join(base)), (2, " ".join(base)), (3, " ".join(near)), (4, " ".join(words(40) + passage + words(9))),
        (5, " ".join(words(30) + passage)), (6, None), (7, ""), (8, "only three words"), (8, "only three words"),
        (None, " ".join(words(30))), (10, " ".join(passage[:12])),
    ]
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, class_id string")


def test_near_copies_form_classes(docs):
    found = similar.similar_documents(docs).select("doc_id", "class_id", "n_links", "is_first").collect()
    by_id = {r.doc_id: (r.class_id, r.n_links) for r in found}
    assert [by_id[i] for i in (1, 2, 3)] == [(1, 2)] * 3 and by_id[8] == (8, 1)
    assert all(by_id[i] == (i, 0) for i in (4, 5, 6, 7, 10))
    assert len(found) == 11 and sum(r.is_first for r in found) == 8


def test_repeated_passages_go(docs):
    found = {r.doc_id: r for r in repeats.repeat_digests(docs).collect()}
    assert (found[2].n_removed, found[1].n_removed) == (200, 0)
    assert found[3].n_removed == 199 and found[5].n_removed == 20 and found[10].n_removed == 0
    left = {r.doc_id: r.text for r in repeats.without_repeats(docs).collect()}
    assert 2 not in left and left[3].split() == ["other"] and left[6] is None and left[7] == ""


def test_fingerprints_stand_an_edit(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = sorted(fingerprints.edit_resistance(table).collect(), key=lambda r: r.doc_id)
    texts = [r.text for r in table.orderBy("doc_id").collect()]
    assert [r.n_chars for r in rows] == [len(t) for t in texts]
    edited = [fingerprints.edited(t, n) for t, n in zip(texts, texts[1:] + texts[:1])]
    assert [r.edited_sha256 for r in rows] == [fingerprints.sha256(t.encode()).hexdigest() for t in edited]
    assert len({(t, r.fingerprint) for t, r in zip(texts, rows)}) == len(set(texts))
    assert np.mean([r.near_edited for r in rows]) > 0.3 > 0.05 > np.mean([r.near_next for r in rows])


def test_different_terms_have_different_hashes():
    own = fingerprints.Fingerprints(set())
    found = [set(own.hashes([fingerprints.code(f"w{i}")])) - {fingerprints.EMPTY} for i in range(5000)]
    assert len(set().union(*found)) == sum(map(len, found)) > 4000


@pytest.mark.parametrize("changed", [False, True])
def test_fingerprints_of_a_large_group_of_copies_stand_an_edit(spark, changed):
    # Made-up texts: a third are copies of one, or near copies with a word of another text.
    draw = random.Random(5)
    others = [" ".join(f"w{draw.randrange(400)}" for _ in range(60)) for _ in range(80)]
    text = " ".join(f"w{draw.randrange(400)}" for _ in range(60))
    group = [f"{text} {other.split()[0]}" if changed else text for other in others[:40]]
    table = spark.createDataFrame([(t,) for t in others + group], "text string")
    own = fingerprints.Fingerprints(fingerprints.lexicon(table))
    marks = [own.of(t) for t in group]
    edits = [own.of(fingerprints.edited(t, other)) for t, other in zip(group, others)]
    assert np.mean([fingerprints.likeness(a, b) for a, b in zip(marks, edits)]) > 0.25
    assert np.mean([fingerprints.likeness(marks[0], m) for m in marks[1:]]) > 0.6


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(40)]
    edges = spark.createDataFrame([*chain, *((100, i) for i in range(101, 160)), (7, 7), (200, 200), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert {found[i] for i in range(41)} == {0} and {found[i] for i in range(100, 160)} == {100} and found[200] == 200
    assert connected_components(edges.limit(0)).count() == 0


def test_aliases_share_a_verdict_and_allow_wins(spark):
    pages = spark.createDataFrame(
        [(1, "http://x.fr/a", "r"), (2, "HTTPS://B.Net/z?q", "r"), (3, "http://c.it/", "r"), (4, None, "r"), (5, "plain", "r")],
        "page_id long, url string, rule string",
    )
    links = spark.createDataFrame(
        [("http://x.fr/a", "http://b.net/"), ("http://c.it/", "http://b.net/2"), ("http://c.it/", "http://example.net/en/")],
        "a string, b string",
    )
    found = {r.page_id: r for r in url_rules.judge(pages, links, queries.URL_RULES).collect()}
    assert [found[i].verdict for i in range(1, 6)] == ["block", "block", "allow", "allow", "allow"]
    assert (found[2].host, found[2].path, found[2].rule) == ("b.net", "/z", "net/")
    assert found[1].rule is None and found[4].host == found[5].path == ""


def test_canonical_and_refresh_links_are_read(spark):
    html = "<LINK href='http://b.de/' rel=canonical><meta http-equiv=\"refresh\" content=\"0; url=http://c.de/x\">"
    pages = spark.createDataFrame([("http://a.de/", html), (None, html), ("http://d.de/", None)], "url string, html string")
    assert {tuple(r) for r in url_rules.page_links(pages).collect()} == {
        ("http://a.de/", "http://b.de/"), ("http://a.de/", "http://c.de/x")}


def test_relative_links_are_resolved(spark):
    meant = {
        "/new": "http://a.de/new", "//b.de/x": "http://b.de/x", "y?u=http://c.de": "http://a.de/p/y?u=http://c.de",
        "../z/./": "http://a.de/z/", "?k=1": "http://a.de/p/q?k=1", "HTTPS://d.de": "HTTPS://d.de", "#top": None, "mailto:x": None,
    }
    pages = spark.createDataFrame([("http://a.de/p/q?r", f'<link rel="canonical" href="{t}">') for t in meant], "url string, html string")
    assert sorted(r.b for r in url_rules.page_links(pages).collect()) == sorted(filter(None, meant.values()))


def test_nearest_vectors_reach_their_recall(spark):
    r = np.random.default_rng(1)
    vectors = r.normal(size=(3000, 8)) * r.uniform(0.5, 2, (3000, 1))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3001, None), (3002, [0.0] * 8), (3003, [float("nan")] * 8), (3004, [None] * 8), (3005, [1.0])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = {}
    for row in neighbours.nearest(table, "vec_id % 50 = 0", k=10).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    hits = 0
    for i in range(0, 3000, 50):
        scores = (vectors * vectors[i]).sum(axis=1)
        scores[i] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:10]) & set(found[i]))
    assert len(found) == 60 and hits / 600 >= 0.9


def test_nearest_with_a_third_of_all_vectors_equal(spark):
    r = np.random.default_rng(2)
    vectors = r.normal(size=(900, 6)).round(2)
    vectors[r.permutation(900)[:300]] = vectors[0] * 3  # equal, and far enough out to be near to many
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, "vec_id % 4 = 0", k=5).orderBy("query_id", "rank").collect()
    assert len(got) == 225 * 5 and [x.rank for x in got[:5]] == [1, 2, 3, 4, 5]
    exact = 0
    for i in range(0, 900, 4):
        scores = (vectors * vectors[i]).sum(axis=1)
        order = [j for j in np.lexsort((np.arange(900), -scores)) if j != i][:5]
        found = got[i // 4 * 5 : i // 4 * 5 + 5]
        assert all(x.query_id == i and abs(x.score - scores[x.vec_id]) < 1e-12 for x in found)
        exact += [x.vec_id for x in found] == order
    assert exact >= 0.9 * 225


def test_nearest_in_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert neighbours.nearest(table, "vec_id % 4 = 0").collect() == []
