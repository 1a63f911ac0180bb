"""Language identification on odd inputs, and its sums against a plain search of
all spellings. All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest

from cleanledger.llm import language

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string"
TEXTS = {"en": "the cat and the dog were there with them", "de": "der Hund und die Katze waren mit ihnen dort"}


def test_probability_sums_every_way_to_spell_a_word():
    rng = np.random.default_rng(3)
    pieces = ["a", "b", "ab", "ba", "aba", "bb", "▁", "▁a", "▁ab"]
    model = language.LanguageModel(["x", "y"], pieces, rng.random((len(pieces) + 1, 2)))

    def total(rest):
        if not rest:
            return np.ones(2)
        fits = [model.chance[i] * total(rest[len(p):]) for i, p in enumerate(pieces) if rest.startswith(p)]
        return sum(fits) + model.chance[-1] * total(rest[1:])

    words = ["".join(random.Random(i).choices("abc", k=1 + i % 9)) for i in range(60)]
    assert np.allclose(model.score(words), np.log([total("▁" + w) for w in words]))


@pytest.mark.parametrize("rows", [[], [(1, "some text", None), (2, None, "en")]])
def test_without_labels_every_text_is_undetermined(spark, rows):
    model = language.train(spark.createDataFrame(rows, SCHEMA), MODEL)
    docs = spark.createDataFrame([(1, "Hello, world", None), (2, None, None), (3, "12", None)], SCHEMA)
    got = [tuple(r) for r in language.predict(docs, model, keep=["doc_id"]).collect()]
    assert got == [(1, "und", 0.0, None, 10), (2, "und", 0.0, None, 0), (3, "und", 0.0, None, 0)]
    assert language.predict(docs.limit(0), model).count() == 0


def test_copies_neither_fill_nor_empty_the_sample(spark):
    rng = random.Random(0)
    rows = [(i, " ".join(rng.sample(t.split(), 6)), lang) for i in range(300) for lang, t in TEXTS.items()]
    rows += [(i, TEXTS["en"], "en") for i in range(600, 1200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    languages, chosen = language.sample(docs, 100)
    per_language = {r["lang"]: r["count"] for r in chosen.groupBy("lang").count().collect()}
    assert languages == ["de", "en"] and all(60 < n < 140 for n in per_language.values())
    model = language.train(docs, MODEL, documents_per_language=100)
    assert model.predict([*TEXTS.values(), "The DOG, the Cat!", "Die KATZE?"])[0] == ["en", "de", "en", "de"]


def test_every_labelled_document_counts_for_the_model_and_the_usual_fit(spark):
    rows = [(i, f"the cat number {'abcdefghij'[i % 10]} {i}", "en") for i in range(5000)]
    languages, chosen = language.sample(spark.createDataFrame(rows + rows[:100], SCHEMA), None)
    assert languages == ["en"] and chosen.count() == 5000

    # Six of 5000 labelled texts fall short by 10, more than a thousandth; 300 copies of a worse one count once.
    fits = [(str(i), "en", "en", -3.0 if i < 6 else -2.0, 100) for i in range(5000)]
    fits += [("copy", "en", "en", -9.0, 100)] * 300
    fits += [("near", None, "en", -3.4, 100), ("far", None, "en", -3.6, 100), ("new", None, "de", -9.0, 100)]
    found = spark.createDataFrame(fits, "text string, lang string, lang_pred string, fit double, n_letters long")
    judged = found.where("lang IS NULL").select("text", language.fits_language(found)).collect()
    assert {text: fit for text, fit in judged} == {"near": True, "far": False, "new": True}
