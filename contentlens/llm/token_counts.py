"""Exact token totals for every context limit, from one histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlens.llm.encoding import length_counter
from contentlens.llm.storage import running_totals


def encoded_lengths(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """One row per document: ``length``, its number of tokens.  Null and empty texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = length_counter(tokenizer)
        for batch in batches:
            yield pa.record_batch({"length": pa.array((length(x) if x else 0 for x in batch[0].to_pylist()), pa.int64())})

    return docs.select(text).mapInArrow(count, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """What a corpus holds at every context limit: one row per distinct document length, ascending.

    ``lengths`` has a column ``length``.  Returns, for the limit ``length``: ``documents``
    of exactly that length; ``documents_over``, longer ones; ``tokens_within``, tokens of
    the documents that fit whole; ``tokens_truncated``, tokens kept when every document is
    cut at the limit; ``quantile``, the share of documents that fit whole.  An empty table
    gives no rows.  A limit between two lengths reads the row of the next lower one:
    ``tokens_within + documents_over * limit`` tokens are kept.
    """
    counts = lengths.groupBy("length").agg(F.count("*").alias("documents"))
    tokens = F.col("length") * F.col("documents")
    counts = running_totals(
        counts, [F.col("length")], {"documents_below": F.col("documents"), "tokens_below": tokens}, "lengths"
    )
    total = counts.agg(F.sum("documents")).scalar()
    fit = F.col("documents_below") + F.col("documents")
    within = F.col("tokens_below") + tokens
    over = total - fit
    return counts.select(
        "length",
        "documents",
        over.alias("documents_over"),
        within.alias("tokens_within"),
        (within + over * F.col("length")).alias("tokens_truncated"),
        (fit / total).alias("quantile"),
    )
