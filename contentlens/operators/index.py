"""The search index as term tables.

Documents are flattened catalog rows.  The index is three DataFrames:

* ``postings(field, term, id, tf, dl)``: one row per field, term and document;
* ``terms(field, term, df)``: document frequency per term;
* ``field_stats(field, n_docs, avgdl)``: per field, documents with a posting and the
  mean field length (sum of tf over postings / n_docs).

Raw counts are stored, never BM25 weights, so replacing a document only changes counts.
Text fields are lowercased runs of letters and digits; keyword fields (categories,
type, provider) are exact, case-sensitive terms with ``tf = dl = 1``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlens.config import AS_OF
from contentlens.functions.dates import ts_lit
from contentlens.functions.text import tokens
from contentlens.sources.catalog import read_catalog

DOCUMENT_COLUMNS = [
    "id", "title", "content_type", "source_provider", "score", "categories", "published_at", "indexed_at",
    "searchable_text", "views", "likes", "reactions", "comments", "reading_time_minutes", "duration_seconds",
]

TEXT_FIELDS = ("title", "searchable_text", "description")
#: Documents, and postings, that meet in one task when they are brought together by document.
TASK_DOCUMENTS, TASK_POSTINGS = 50_000, 2_000_000

KEYWORD_FIELDS = {"categories": "categories", "type": "content_type", "source_provider": "source_provider"}


def to_search_documents(catalog: DataFrame, indexed_at: dt.datetime | str = AS_OF) -> DataFrame:
    """One search document per catalog row; searchable text is the title and categories."""
    rows = read_catalog(catalog)
    return rows.select(
        "id", "title",
        F.col("type").alias("content_type"),
        "source_provider",
        F.col("score").cast("double").alias("score"),
        "categories", "published_at",
        ts_lit(indexed_at).alias("indexed_at"),
        F.concat_ws(" ", F.col("title"), F.coalesce(F.col("categories"), F.array().cast("array<string>"))).alias(
            "searchable_text"
        ),
        "views", "likes", "reactions", "comments", "reading_time_minutes", "duration_seconds",
    )


def _tasks(rows: DataFrame, size: int) -> int:
    """A number of tasks that grows with the table, so that the memory of each does not."""
    return max(1, -(-rows.count() // size))


def _text_postings(docs: DataFrame, field: str, tasks: int) -> DataFrame:
    # A document's words are counted where the document is; they needn't be shuffled.
    toks = docs.select("id", field).repartition(tasks, "id").select("id", tokens(F.col(field)).alias("t"))
    toks = toks.select("id", F.size("t").alias("dl"), F.explode("t").alias("term"))
    return toks.groupBy("term", "id").agg(F.count("*").cast("int").alias("tf"), F.first("dl").cast("int").alias("dl")).select(
        F.lit(field).alias("field"), "term", "id", "tf", "dl"
    )


def _keyword_postings(docs: DataFrame, field: str, column: str) -> DataFrame:
    if column == "categories":
        values = F.array_distinct(F.filter(F.col(column), lambda x: x.isNotNull() & (x != "")))
    else:
        values = F.when(F.col(column).isNotNull() & (F.col(column) != ""), F.array(F.col(column))).otherwise(
            F.array().cast("array<string>")
        )
    return docs.select("id", F.explode(values).alias("term")).select(
        F.lit(field).alias("field"), "term", "id", F.lit(1).alias("tf"), F.lit(1).alias("dl")
    )


def build_postings(docs: DataFrame, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Postings of every text and keyword field present in ``docs``."""
    tasks = _tasks(docs, TASK_DOCUMENTS)
    parts = []
    for f in TEXT_FIELDS:
        if f in docs.columns and (fields is None or f in fields):
            parts.append(_text_postings(docs, f, tasks))
    for f, col in KEYWORD_FIELDS.items():
        if col in docs.columns and (fields is None or f in fields):
            parts.append(_keyword_postings(docs, f, col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("field", "term", "id", F.col("tf").cast("int"), F.col("dl").cast("int"))


def term_table(postings: DataFrame) -> DataFrame:
    """Document frequency of every (field, term)."""
    return postings.groupBy("field", "term").agg(F.count("*").cast("bigint").alias("df"))


def field_stats(postings: DataFrame) -> DataFrame:
    """Per field: documents with a posting and mean field length."""
    return postings.groupBy("field").agg(
        F.count_distinct("id").cast("bigint").alias("n_docs"),
        (F.sum("tf") / F.count_distinct("id")).cast("double").alias("avgdl"),
    )


def stored_field_stats(postings: DataFrame) -> DataFrame:
    """:func:`field_stats` of postings read from files, where a task may meet any number of documents."""
    return field_stats(postings.select("field", "id", "tf").repartition(_tasks(postings, TASK_POSTINGS), "id"))


def index_stats(postings: DataFrame, documents: DataFrame, serving: DataFrame) -> DataFrame:
    """Index size: per field documents, distinct terms, postings and avgdl; plus the
    number of documents and of serving rows."""
    per_field = postings.groupBy("field").agg(
        F.count_distinct("id").cast("bigint").alias("n_docs"),
        F.count_distinct("term").cast("bigint").alias("n_terms"),
        F.count("*").cast("bigint").alias("n_postings"),
        (F.sum("tf") / F.count_distinct("id")).cast("double").alias("avgdl"),
    )
    extra = documents.agg(F.lit("_documents").alias("field"), F.count("*").cast("bigint").alias("n_docs")).unionByName(
        serving.agg(F.lit("_serving").alias("field"), F.count("*").cast("bigint").alias("n_docs"))
    )
    extra = extra.select(
        "field", "n_docs", F.lit(None).cast("bigint").alias("n_terms"), F.lit(None).cast("bigint").alias("n_postings"),
        F.lit(None).cast("double").alias("avgdl"),
    )
    return per_field.unionByName(extra)
