"""From raw documents to token files: the corpus pipeline.

``STAGES`` names the stages in order.  Each takes (spark, docs, data_dir), where ``docs``
is what the stage before it kept, and returns a DataFrame; all but the last return the
columns of ``documents``.  ``run`` writes every stage's result to shared storage before
the next one reads it, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlens.llm import decontamination, jaccard_join, jobs, mixing, quality
from contentlens.llm.storage import written
from contentlens.session import load_table


def keep_sound_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text looks worthless, judged by a model of the quality labels."""
    ratings = jobs.quality_ratings(load_table(spark, data_dir, "labels"))
    return quality.rate_quality(docs, ratings).where("rated.keep").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of every group of near copies.

    Rows that repeat an id stay or go together, and rows without an id stay.
    """
    groups = jaccard_join.group_similar(docs.select("doc_id", "text"))
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of documents; drop those that consist mostly of them."""
    return decontamination.remove_leaks(docs, load_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source gets its share of the tokens."""
    return mixing.repeat_documents(docs, mixing.MixTargets())


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and describe every document in them."""
    return jobs.digest_token_files(docs)


STAGES = [
    ("quality classifier", keep_sound_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
