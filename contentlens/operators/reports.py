"""Outcome reports of bulk writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_report(outcomes: DataFrame) -> DataFrame:
    """How each write went, with the ids that failed.

    ``outcomes`` has one row per attempted item (``write_outcomes``); a write is one batch and
    target.  Its status is Success without a failure, Partial Success if some items were written,
    else Failed.  Returns one row per write and failed id, so a long list of failures is never
    gathered in one place, and one row with a null ``failed_id`` for a write without failures.
    """
    write, ok = ["batch_id", "target"], F.coalesce("ok", F.lit(False))
    totals = outcomes.groupBy(write).agg(F.count("*").alias("processed"), F.count_if(ok).alias("succeeded"))
    failed = F.col("processed") - F.col("succeeded")
    status = F.when(failed == 0, "Success").when(F.col("succeeded") > 0, "Partial Success").otherwise("Failed")
    ids = outcomes.where(~ok).select(*write, F.col("content_id").alias("failed_id")).distinct()
    rate = F.round(F.col("succeeded") * 100.0 / F.col("processed"), 2)
    return totals.join(ids, write, "left").select(
        *write, "processed", "succeeded", failed.alias("failed"), rate.alias("success_rate"), status.alias("status"), "failed_id")


def build_retry_list(outcomes: DataFrame) -> DataFrame:
    """Content whose latest write to a target failed, with the failures since its last success.

    ``outcomes`` has one row per attempted item (``write_outcomes``); anything but a true
    ``ok`` is a failure.  Two aggregates find the last success and what failed after it, so
    the outcomes of one item are never sorted, however many there are.
    """
    key, order = ["target", "content_id"], F.struct("written_at", "outcome_id")
    last = outcomes.groupBy(key).agg(
        F.max(F.when(F.col("ok"), order)).alias("repaired"),
        F.max_by(F.struct(F.coalesce("ok", F.lit(False)).alias("ok"), "batch_id", "error"), order).alias("last"),
    ).where("not last.ok")
    failed = outcomes.join(last, key).where(F.col("repaired").isNull() | (order > F.col("repaired")))
    return failed.groupBy(key).agg(
        F.count("*").alias("failures"), F.min("written_at").alias("failed_since"),
        F.first("last.batch_id").alias("last_batch_id"), F.first("last.error").alias("last_error"),
    )
