"""The operators of this package applied to whole tables; each job takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlens.llm import (
    decontamination, encoding, jaccard_join, mixing, neighbours, passages, quality, suffix_tree, token_counts,
    token_files, toxicity, url_rules, whitening,
)
from contentlens.session import load_table

#: Host, path and verdict of the crawl's URL rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: Closes every document of the token files.
END_ID = 2


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the corpus holds at every context limit, in tokens of the byte-level vocabulary."""
    docs = load_table(spark, data_dir, "documents")
    ranks = os.path.join(encoding.default_folder(), "byte_bpe_50k.tiktoken")
    return token_counts.length_histogram(token_counts.encoded_lengths(docs, ranks))


def digest_token_files(docs: DataFrame) -> DataFrame:
    """Write the token files of ``docs`` and describe each document as read back from them."""
    tokenizer = os.path.join(encoding.default_folder(), "word_bpe_49k.json")
    path = token_files.write_token_files(docs, tokenizer, END_ID)
    read = token_files.read_token_files(docs.sparkSession, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def write_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of the whole corpus: position, length and checksum of every document."""
    return digest_token_files(load_table(spark, data_dir, "documents"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    judged = url_rules.judge_urls(pages, url_rules.rule_table(spark, URL_RULES))
    return judged.select("page_id", "judged.*")


def find_leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, load_table(spark, data_dir, "benchmark"))
    hit = decontamination.covered_words(F.col("spans"))
    return found.select(
        "doc.doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    planned = mixing.plan_mix(docs, mixing.word_count(F.col("text")), mixing.MixTargets())
    return planned.select("doc_id", "mixed.*")


def rate_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labels."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = load_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return toxicity.rate_toxicity(docs, labels).select("doc_id", "rated.*")


def quality_ratings(labels: DataFrame) -> DataFrame:
    """Labels as quality grades: 0 poor, 1 sound but toxic, 2 sound and clean."""
    return labels.select("doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade"))


def rate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document and whether it is worth keeping, learned from the labels."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = load_table(spark, data_dir, "labels")
    return quality.rate_quality(docs, quality_ratings(labels)).select("doc_id", "rated.*")


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth one, among all others."""
    table = load_table(spark, data_dir, "embeddings")
    return neighbours.nearest(table, "vec_id", "embedding", F.col("vec_id") % 50 == 0)


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.group_similar(load_table(spark, data_dir, "documents").select("doc_id", "text"))


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence of a long passage that several documents share."""
    return passages.find_repeats(load_table(spark, data_dir, "documents").select("doc_id", "text"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a suffix tree learned from six sevenths of them."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = suffix_tree.score_texts(docs, "doc_id", "text", held_out)
    doc_id = F.col("id").cast("long")
    return scored.select(
        doc_id.alias("doc_id"), F.coalesce(F.crc32(F.col("id").cast("binary")) % 7 == 2, F.lit(False)).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of every embedding, counted in steps of 1/64 above an offset."""
    vector = whitening.whole_numbers(F.col("embedding"), scale=64, offset=1_000_000)
    return whitening.whiten(load_table(spark, data_dir, "embeddings"), "vec_id", vector)
