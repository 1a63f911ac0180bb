"""The operators applied to a folder of tables.

Each function takes (spark, base_dir), reads whole tables from
`<base_dir>/<name>.parquet` and returns a DataFrame. Public vocabulary files
are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanledger.llm import (
    divergence,
    fingerprints,
    language,
    neighbours,
    packing,
    personal_data,
    pieces,
    repeats,
    similar,
    tiers,
    url_rules,
)


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of at most 4096 tokens."""
    return packing.pack_documents(read(spark, base_dir, "documents"), vocabulary("word_bpe_49k.json"))


def piece_round_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded as SentencePiece ids and decoded again, as digests."""
    return pieces.round_trip(read(spark, base_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    return personal_data.personal_data(read(spark, base_dir, "documents"))


def language_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read(spark, base_dir, "documents")
    model = language.train(docs.where(~language.held_out()), vocabulary("piece_bpe_32k.model"))
    found = language.predict(docs, model, keep=["doc_id"])
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest rows of `embeddings` for every twentieth one."""
    return neighbours.nearest(read(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


URL_RULES = [
    url_rules.Rule("block", "net"),
    url_rules.Rule("allow", "example.net", "/en/"),
    url_rules.Rule("block", "example.com", "/de/"),
    url_rules.Rule("allow", "org", "/fr/"),
]


def judged_pages(pages: DataFrame) -> DataFrame:
    """Host, path, rule and verdict of every page, by URL_RULES and by its aliases."""
    judged = url_rules.judge(pages.select("page_id", "url"), url_rules.page_links(pages), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without 13-word passages of earlier ones."""
    return repeats.repeat_digests(read(spark, base_dir, "documents"))


def fingerprint_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and how it stands an edit of the last quarter."""
    return fingerprints.edit_resistance(read(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near copies of every document, and how many others are like it."""
    return similar.similar_documents(read(spark, base_dir, "documents"), keep=["doc_id"])


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each source's words are from those of its language's other sources."""
    return divergence.audit_sources(read(spark, base_dir, "documents"))


def tiered_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces and their places in windows of 256 to 4096 tokens."""
    return tiers.pack_in_tiers(read(spark, base_dir, "documents"), vocabulary("word_bpe_49k.json"))
