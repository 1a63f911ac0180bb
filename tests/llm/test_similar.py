"""Near duplicates against all pairs. All texts are made up for the tests."""

import random

from cleanledger.llm import similar


def test_links_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar, "BUCKET", 20)
    rng = random.Random(8)

    def text(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    def edited(words, edits):
        words = list(words)
        for _ in range(edits):
            words[rng.randrange(len(words))] = "edit" + str(rng.random())
        return words

    common = text(12)
    base = text(150)
    texts = [edited(base, rng.randint(0, 3)) for _ in range(120)]  # one large group of near copies
    texts += [base] * 60
    for _ in range(60):
        own = text(100)
        texts += [own, edited(own, rng.randint(0, 4)), common + text(30)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in similar.similar_documents(docs).collect()}

    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    links, leader = [0] * len(sets), list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = sorted((leader[i], leader[j]), reverse=True)
                leader = [new if x == old else x for x in leader]
    found = sum(r.n_links for r in rows.values())
    assert all(r.n_links <= links[i] for i, r in rows.items()) and found >= 0.99 * sum(links)
    assert sum(r.class_id == leader[i] for i, r in rows.items()) >= 0.99 * len(rows)
    assert similar.similar_documents(docs.limit(0)).count() == 0
