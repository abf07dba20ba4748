"""Change events: building, classifying and hydrating them.

Batch events carry only ids; consumers re-read the current catalog for them, so a late
or repeated event simply re-projects current state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlens.config import AS_OF
from contentlens.functions.dates import ts_lit

BATCH_EVENT_COLUMNS = ["batch_id", "change_type", "source_provider", "processed_at", "n_ids", "content_ids", "metadata"]


def build_batch_events(
    changes: DataFrame,
    batch_id: str,
    as_of: dt.datetime | str = AS_OF,
    change_types: tuple[str, ...] = ("Created", "Updated"),
    event_type: str | None = None,
    provider: str | None = None,
) -> DataFrame:
    """One event per run: created ids, then updated ids, typed Created, Updated or Mixed.

    Only Mixed carries ``created_count`` and ``updated_count``.  The provider is the
    smallest among changed rows.  No changed row means no event.  A rescoring run passes
    ``event_type='ScoreUpdated'`` and ``provider='TimeService'``.  A run is one
    event whatever its size, so the event's id list is as long as the run.
    """
    changed = changes.where(F.col("change_type").isin(*change_types)).select(
        "id", "change_type", F.col("new_source_provider").alias("provider")
    )
    totals = changed.agg(
        F.count_if(F.col("change_type") == "Created").alias("n_created"),
        F.count_if(F.col("change_type") != "Created").alias("n_updated"),
        F.min("provider").alias("min_provider"),
    ).first()
    total = totals["n_created"] + totals["n_updated"]
    spark = changes.sparkSession
    schema = "batch_id string, change_type string, source_provider string, processed_at timestamp, n_ids int, content_ids array<string>, metadata map<string,string>"
    if total == 0:
        return spark.createDataFrame([], schema)
    if event_type is None:
        event_type = "Mixed" if totals["n_created"] and totals["n_updated"] else (
            "Created" if totals["n_created"] else "Updated"
        )
    meta = {}
    if event_type == "Mixed":
        meta = {"created_count": str(totals["n_created"]), "updated_count": str(totals["n_updated"])}
    order = F.when(F.col("change_type") == "Created", F.lit(0)).otherwise(F.lit(1))
    grouped = changed.agg(
        F.sort_array(F.collect_list(F.struct(order.alias("k"), F.col("id").alias("id")))).alias("_ids")
    )
    meta_col = F.create_map(*[x for k, v in meta.items() for x in (F.lit(k), F.lit(v))]) if meta else F.create_map().cast("map<string,string>")
    return grouped.select(
        F.lit(batch_id).alias("batch_id"),
        F.lit(event_type).alias("change_type"),
        F.lit(provider or totals["min_provider"]).alias("source_provider"),
        ts_lit(as_of).alias("processed_at"),
        F.size("_ids").cast("int").alias("n_ids"),
        F.transform("_ids", lambda e: e["id"]).alias("content_ids"),
        meta_col.alias("metadata"),
    )


def build_item_events(changes: DataFrame, batch_id: str, as_of: dt.datetime | str = AS_OF) -> DataFrame:
    """One event per Created or Updated id with current and previous scores."""
    rows = changes.where(F.col("change_type").isin("Created", "Updated"))
    return rows.select(
        F.col("id").alias("content_id"),
        "change_type",
        F.col("new_type").alias("content_type"),
        F.col("new_title").alias("title"),
        F.col("new_score").alias("score"),
        F.when(F.col("change_type") == "Updated", F.col("old_score")).alias("previous_score"),
        F.col("new_published_at").alias("published_at"),
        F.col("new_categories").alias("categories"),
        F.col("new_source_provider").alias("source_provider"),
        ts_lit(as_of).alias("event_timestamp"),
        F.lit(1).cast("int").alias("event_version"),
        F.sha2(F.concat_ws("|", F.lit(batch_id), F.col("id"), F.lit("item")), 256).alias("event_id"),
    )


BATCH_TOPIC = "content-batch"
ITEM_TOPIC = "content-changed"


def route_events(batch_events: DataFrame, item_events: DataFrame | None = None) -> DataFrame:
    """Destination of each distinct event; batch events without a non-null id are refused.

    Columns: event_id, kind, destination, accepted, value (the event as JSON).
    """
    has_ids = F.exists(F.coalesce(F.col("content_ids"), F.array()), lambda x: x.isNotNull())
    batch = batch_events.dropDuplicates(["event_id"]).select(
        "event_id",
        F.lit("batch").alias("kind"),
        F.when(has_ids, F.lit(BATCH_TOPIC)).alias("destination"),
        has_ids.alias("accepted"),
        F.to_json(F.struct(*[c for c in batch_events.columns])).alias("value"),
    )
    if item_events is None:
        return batch
    items = item_events.dropDuplicates(["event_id"]).select(
        "event_id",
        F.lit("item").alias("kind"),
        F.lit(ITEM_TOPIC).alias("destination"),
        F.lit(True).alias("accepted"),
        F.to_json(F.struct(*[c for c in item_events.columns])).alias("value"),
    )
    return batch.unionByName(items)


def event_ids(batch_events: DataFrame) -> DataFrame:
    """(event_id, change_type, processed_at, id) for each distinct event and distinct non-null id."""
    return (
        batch_events.dropDuplicates(["event_id"])
        .select("event_id", "change_type", "processed_at", F.explode(F.array_distinct("content_ids")).alias("id"))
        .where(F.col("id").isNotNull())
    )


SERVING_COLUMNS = ["id", "title", "type", "score", "published_at", "categories", "source_provider"]


def serving_projection(catalog: DataFrame) -> DataFrame:
    """The seven serving fields of catalog rows (score as double)."""
    return catalog.select(
        "id", "title", "type", F.col("score").cast("double").alias("score"), "published_at", "categories",
        "source_provider",
    )


def hydrate_events(batch_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """One serving row per distinct event and known id, with values from the current catalog."""
    named = event_ids(batch_events)
    return named.join(serving_projection(catalog), "id", "inner").select(
        "event_id", "change_type", *SERVING_COLUMNS
    )


def refresh_serving(serving: DataFrame, catalog: DataFrame, named: DataFrame) -> DataFrame:
    """Re-project named ids into the serving table.

    ``named`` has (id, refreshed_at); each known id takes the catalog's fields and the
    latest refresh time naming it; other serving rows stay; unknown ids add nothing.
    """
    latest = named.groupBy("id").agg(F.max("refreshed_at").alias("refreshed_at"))
    fresh = serving_projection(catalog).join(latest, "id", "inner")
    kept = serving.select(*SERVING_COLUMNS, "refreshed_at").join(fresh.select("id"), "id", "left_anti")
    return kept.unionByName(fresh.select(*SERVING_COLUMNS, "refreshed_at"))


def refresh_by_ids(id_requests: DataFrame, catalog: DataFrame, serving: DataFrame) -> DataFrame:
    """Serving table after explicit refresh requests (refreshed_at = latest request time)."""
    named = (
        id_requests.where(F.col("action") == "refresh")
        .select(F.explode("ids").alias("id"), F.col("requested_at").alias("refreshed_at"))
        .where(F.col("id").isNotNull())
    )
    return refresh_serving(serving, catalog, named)


def lookup_by_ids(id_requests: DataFrame, serving: DataFrame) -> DataFrame:
    """Id-list lookups answered from the serving table, in request order with repeats.

    The requested list is exploded with positions and inner-joined to the serving rows;
    counts per request come from the request's own array and a grouped count.
    """
    req = id_requests.where(F.col("action") == "lookup").select(
        "request_id", F.size("ids").cast("int").alias("requested"), F.posexplode("ids").alias("position", "id")
    ).where(F.col("id").isNotNull())
    hits = req.join(serving.select("id", "title", "type", "score", "published_at"), "id", "inner")
    found = F.count("*").over(Window.partitionBy("request_id")).cast("int")
    return hits.select(
        "request_id", F.col("position").cast("int"), "id", "title", "type", "score", "published_at", "requested",
        found.alias("found"),
    )


def latest_item_state(item_events: DataFrame) -> DataFrame:
    """Latest state per content id from item events; a Deleted winner removes the id.

    Identical redeliveries count once.  The winner is the largest event_timestamp (ties:
    larger event_id), found with a ``max_by`` aggregate, which combines map-side, so an
    id holding a large share of events does not land whole in one task.
    """
    cols = ["content_type", "title", "change_type", "score", "published_at", "categories", "source_provider",
            "content_hash", "event_timestamp"]
    latest = (
        item_events.dropDuplicates(["event_id"])
        .groupBy("content_id")
        .agg(F.max_by(F.struct(*cols), F.struct("event_timestamp", "event_id")).alias("w"))
    )
    return latest.where(F.col("w.change_type") != "Deleted").select(
        "content_id", "w.content_type", "w.title", "w.change_type", "w.score", "w.published_at", "w.categories",
        "w.source_provider", "w.content_hash", "w.event_timestamp",
    )
