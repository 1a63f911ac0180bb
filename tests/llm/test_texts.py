"""Operators on single texts, against the tokenizer libraries, plain patterns
and hand-written expectations. All texts are made up for the tests."""

import os
import re
import tempfile
import zlib

import numpy as np
import pytest
from cleanledger.llm import language, packing, personal_data, pieces, token_files

ODD_TEXTS = [
    None, "", " ", "  two  spaces ", "▁", "Tabs\tand\n\nlines", "Ça va, l'Été? İ ΑΣ é́", "日本語 😀", "<|endoftext|> </s>",
    "aaaa" * 40, "don't DON'T", "the same", "the same", "word " * 9000,
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    # Columns that clash with results must not get in the way.
    rows = [(i, t, "x", 7) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length int")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing_places_every_piece_without_gaps(odd_docs):
    from tokenizers import Tokenizer

    rows = packing.pack_documents(odd_docs, vocabulary("word_bpe_49k.json"), size=512).collect()
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    expected = {}
    for i, t in enumerate(ODD_TEXTS):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        for k in range(0, len(ids), 512):
            expected[i, k // 512] = (k, len(ids[k : k + 512]), zlib.crc32(ids[k : k + 512].tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512


def test_two_pieces_replace_the_shortest():
    # Greedy takes 6 and 3 and leaves one place free; 2 + 2 fill it.
    sequence, offset = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert sequence.tolist() == [0, 1, 0, 0] and sorted(offset[[0, 2, 3]]) == [0, 6, 8]


def test_packing_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, vocabulary("word_bpe_49k.json")).count() == 0


def test_pieces_match_the_library(odd_docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    rows = pieces.encode_pieces(odd_docs, vocabulary("piece_bpe_32k.model")).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: [*library.encode(t or ""), 2] for i, t in enumerate(ODD_TEXTS)}
    with open(vocabulary("piece_bpe_32k.model"), "rb") as f:
        codec = pieces.PieceCodec(f.read())
    assert [codec.decode(r.ids) for r in rows] == [library.decode(r.ids) for r in rows]


def test_personal_data_spans_and_masks(spark):
    text = "Mail a.b@mail.example.com or a@b, call +1 (743) 555-3824; 10.0.0.256 10.0.0.7, 4111 1111 1111 1111, token = \"ab12cd34\""
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    assert [found[1][f"n_{k}"] for k in personal_data.BASE_KINDS] == [1, 1, 1, 1]
    assert found[2].spans == found[3].spans == ""
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[2] is None and masked[1] == (
        'Mail <email> or a@b, call <phone>; 10.0.0.256 <ip>, <card>, token = "<account>"'
    )


@pytest.mark.parametrize("text, masked", [
    ("IBAN DE89370400440532013000.", "IBAN <account>."),
    ("IBAN: DE89 3704 0044 0532 0130 00 please", "IBAN: <account> please"),
    ("pay to GB82 WEST 1234 5698 7654 32", "pay to <account>"),
    ("IBAN DE88370400440532013000", "IBAN DE88370400440532013000"),
    ("account number 12345678, or Account No. 1234 5678 90", "account number <account>, or Account No. <account>"),
    ("API Key: ab12cd34 and aPi_KeY=ab12cd34", "API Key: <account> and aPi_KeY=<account>"),
    ("Account #: 12-345678; ssn 123-45-6789", "Account #: <account>; ssn <account>"),
    ("account opened 2024, token 2024-01-15, Caliban 1234567", "account opened 2024, token 2024-01-15, Caliban 1234567"),
])
def test_accounts_in_their_usual_forms(text, masked):
    # The accounts and keys are made up for the test or come from public examples.
    assert personal_data.mask(text, personal_data.find_spans(text)) == masked


def test_emails_match_the_plain_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for text in ("a@b@c.de", "a@b.c@d.e", "x..y@z.com.", "@a.b", "é1@a.b-c.d e@f", "a@.b a@b..c"):
        assert [s[1:] for s in personal_data.find_spans(text) if s[0] == "email"] == [m.span() for m in pattern.finditer(text)]


def test_language_is_right_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("lang_pred", language.F.lit("clash"))
    model = language.train(docs.where(~language.held_out()), vocabulary("piece_bpe_32k.model"), rounds=1)
    found = language.predict(docs.where(language.held_out()), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98
    assert model.predict([None, "12 !?", ""]) == (["und"] * 3, [0.0] * 3)


def test_forward_pass_sums_all_spellings():
    model = language.LanguageModel(["x"], ["a", "b", "ab", "▁", "▁a"], np.array([[0.1], [0.2], [0.3], [0.4], [0.05], [0.0]]))
    spelled = model.spellings(["ab", "b"])
    sums = spelled.forward(model.chance)[spelled.last, 0]
    assert np.allclose(sums, [0.4 * 0.1 * 0.2 + 0.4 * 0.3 + 0.05 * 0.2, 0.4 * 0.2])


def test_token_counts_stitch_documents_across_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = np.array([5, 2, 2, 7, 7, 7, 7, 7, 7, 2, 9, 9], "<u2")
    for i, (a, b) in enumerate([(0, 0), (0, 4), (4, 6), (6, 8), (8, 12)]):
        stream[a:b].tofile(f"{folder}/part-{i}")
    rows = token_files.count_tokens(spark, folder, end_id=2).collect()
    assert sorted((r.start, r.n_tokens) for r in rows) == [(0, 1), (2, 0), (3, 6), (10, 2)]


def test_token_files_may_have_any_name(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, tokens in {"shard_0001.bin": [5, 2, 7], "tokens-2": [7, 2], "_SUCCESS": [], ".hidden": [9, 2]}.items():
        np.array(tokens, "<u2").tofile(f"{folder}/{name}")
    rows = token_files.count_tokens(spark, folder, end_id=2).collect()
    assert sorted((r.start, r.n_tokens) for r in rows) == [(0, 1), (2, 2)]
