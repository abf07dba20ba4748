"""Checks between the catalog and what consumers made of it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlens.config import AS_OF, SERVING_TTL_HOURS
from contentlens.operators.events import serving_projection
from contentlens.operators.ranking import live_serving_rows

COMPARED_FIELDS = ("title", "type", "score", "published_at", "categories", "source_provider")


def audit_read_models(
    catalog: DataFrame, serving: DataFrame, as_of: dt.datetime | str = AS_OF, ttl_hours: float = SERVING_TTL_HOURS,
    fields: Sequence[str] = COMPARED_FIELDS,
) -> DataFrame:
    """Ids on which the serving table and the catalog disagree.

    ``issue`` is 'missing' (no live serving row), 'orphaned' (not in the catalog) or 'outdated',
    with the ``fields`` that differ.  Expired serving rows count as absent.
    """
    stored = serving_projection(catalog).select("id", F.struct(*fields).alias("stored"), F.lit(True).alias("in_catalog"))
    served = live_serving_rows(serving, as_of, ttl_hours).select("id", F.struct(*fields).alias("served"), F.lit(True).alias("is_served"))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"stored.{f}").eqNullSafe(F.col(f"served.{f}")), F.lit(f)) for f in fields)))
    issue = F.when(F.col("is_served").isNull(), "missing").when(F.col("in_catalog").isNull(), "orphaned").when(F.size(differing) > 0, "outdated")
    both = stored.join(served, "id", "full_outer").select("id", issue.alias("issue"), differing.alias("fields"))
    return both.where("issue is not null").select("id", "issue", F.when(F.col("issue") == "outdated", F.col("fields")).alias("fields"))


def lost_changes(change_history: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Logged changes that no later event told consumers about, one row per content.

    Consumers read the current catalog for the ids an event names, so any event at or after
    a change makes up for a lost one.
    """
    named = batch_events.select("processed_at", F.explode(F.array_distinct("content_ids")).alias("content_id"))
    latest = named.groupBy("content_id").agg(F.max("processed_at").alias("last_event_at"))
    lost = change_history.join(latest, "content_id", "left").where("last_event_at is null or last_event_at < detected_at")
    return lost.groupBy("content_id").agg(
        F.when(F.bool_or(F.col("change_type") == "Created"), "Created").otherwise("Updated").alias("change_type"),
        F.count("*").alias("lost_changes"), F.min("detected_at").alias("lost_since"), F.max("last_event_at").alias("last_event_at"),
    )
