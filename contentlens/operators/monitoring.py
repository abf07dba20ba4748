"""Monitoring reads: counts, stale rows, latest activity.

The "latest N" reads are top-k queries: Spark plans ``orderBy(...).limit(n)`` as a
``TakeOrderedAndProject`` that keeps only ``n`` rows per task, so no full sort happens.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlens.config import AS_OF
from contentlens.functions.dates import ts_lit


def catalog_counts(catalog: DataFrame) -> DataFrame:
    """Rows per stored type (null is its own group) plus a 'total' row."""
    per_type = catalog.groupBy("type").agg(F.count("*").alias("n"))
    total = per_type.agg(F.lit("total").alias("type"), F.sum("n").alias("n"))
    return per_type.unionByName(total).select("type", F.col("n").cast("bigint"))


def _top(df: DataFrame, order: list, n: int, cols: list[str]) -> DataFrame:
    """First ``n`` rows in ``order`` with a 1-based position (a bounded top-k)."""
    top = df.orderBy(*order).limit(n)
    # The window sees at most n rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *cols)


def find_stale_content(
    catalog: DataFrame, as_of: dt.datetime | str = AS_OF, age_hours: float = 6, limit: int = 1000
) -> DataFrame:
    """The oldest ``limit`` rows not updated for ``age_hours``, by updated_at then id."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    cutoff = as_of - dt.timedelta(hours=age_hours)
    stale = catalog.where(F.col("updated_at") < ts_lit(cutoff)).select("id", "updated_at", "score")
    return _top(stale, [F.col("updated_at").asc(), F.col("id").asc()], limit, ["id", "updated_at", "score"])


def recent_activity(change_log: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` latest change-log rows, newest first, ties by log id descending."""
    cols = ["id", "content_id", "change_type", "detected_at", "sync_batch_id"]
    return _top(change_log.select(*cols), [F.col("detected_at").desc(), F.col("id").desc()], n, cols)


def recent_catalog_updates(catalog: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recently updated catalog rows, ties by id descending."""
    cols = ["id", "type", "title", "version", "updated_at"]
    return _top(catalog.select(*cols), [F.col("updated_at").desc(), F.col("id").desc()], n, cols)
