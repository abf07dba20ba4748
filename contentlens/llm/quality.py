"""Selecting documents by the quality grade that their text suggests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlens.llm.ordinal import grade_texts, learn_grades


def rate_quality(docs: DataFrame, ratings: DataFrame, least: float = 0.5) -> DataFrame:
    """Add ``expected_grade``, ``chance`` and ``keep`` to every row of ``docs`` as a struct column ``rated``.

    ``ratings`` gives a quality ``grade`` for some documents, the lowest meaning useless.
    Features count by their share of the text.  ``chance`` is the tail probability of any
    grade above the lowest, and documents that reach ``least`` are kept.  Texts without
    words are not kept.  Without ratings, or with one grade only, every text with words is
    kept.
    """
    graded = grade_texts(docs, learn_grades(docs, ratings, density=True))
    chance = F.get("tail", F.lit(0))
    keep = F.coalesce(chance >= least, F.lit(True)) & F.coalesce(F.col("doc.text").rlike(r"\S"), F.lit(False))
    rated = F.struct("expected_grade", chance.alias("chance"), keep.alias("keep"))
    return graded.select("doc.*", rated.alias("rated"))
