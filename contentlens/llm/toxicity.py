"""Severity of toxic language in documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlens.llm.ordinal import grade_texts, learn_grades


def rate_toxicity(docs: DataFrame, ratings: DataFrame, least: float = 0.5) -> DataFrame:
    """Add ``severity``, ``chance`` and ``toxic`` to every row of ``docs`` as a struct column ``rated``.

    ``ratings`` gives a severity ``grade`` for some documents, the lowest meaning none.  A
    single insult makes a long text toxic, so features count by the distinct words that
    show them, not by their share of the text.  ``severity`` is the expected grade;
    ``toxic`` says that any grade above the lowest has a chance of at least ``least``.
    Null and empty texts follow the base rate; without ratings severity and chance are
    null and nothing is toxic.
    """
    graded = grade_texts(docs, learn_grades(docs, ratings, density=False))
    chance = F.get("tail", F.lit(0))
    rated = F.struct(
        F.col("expected_grade").alias("severity"), chance.alias("chance"),
        F.coalesce(chance >= least, F.lit(False)).alias("toxic"),
    )
    return graded.select("doc.*", rated.alias("rated"))
