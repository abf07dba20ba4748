"""The incremental catalog sync job and its reports.

``run_sync`` is the whole job: ingest both feeds, quarantine rejects, detect changes,
score changed rows, write the new catalog to a new path, append the change log and the
run row, and emit one batch event.  The change set is written once and read back, so
every output is a projection of the same materialised rows (and a retry of the same
batch id rewrites the same partitions).
"""

from __future__ import annotations

import datetime as dt
import os
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlens.config import AS_OF, DEFAULT_BATCH_ID
from contentlens.functions.dates import ts_lit
from contentlens.operators import changes as C
from contentlens.operators import events as E
from contentlens.operators import ingest as I
from contentlens.operators import merge as M
from contentlens.sources import sinks
from contentlens.sources.catalog import CATALOG_COLUMNS, read_catalog

RUN_COLUMNS = [
    "fetched", "created", "updated", "unchanged", "failed", "rows_affected", "providers", "change_rate",
    "is_successful", "duration_ms",
]


class SyncConflict(RuntimeError):
    """One id arrived with two different contents in one batch; the run writes nothing."""


@dataclass
class SyncResult:
    catalog: DataFrame | None
    change_log: DataFrame | None
    run: DataFrame
    batch_events: DataFrame | None
    rejects: DataFrame | None
    succeeded: bool


def summarize(ingested: DataFrame, changes: DataFrame | None, succeeded, duration_ms) -> DataFrame:
    """One row of run counters from the ingest rows and the change set.

    ``succeeded`` and ``duration_ms`` are literals or columns; counts come from two
    aggregates over bounded inputs (no join of rows).
    """
    items = ingested.where(F.col("position").isNotNull())
    feed = items.agg(
        F.count("*").alias("fetched"),
        F.count_if(~F.col("accepted")).alias("failed"),
        F.count_if(F.col("accepted")).alias("accepted_rows"),
        F.sort_array(F.collect_set(F.when(F.col("accepted"), F.col("source_provider")))).alias("providers"),
    )
    if changes is None:
        feed = feed.select("*", F.lit(0).alias("created"), F.lit(0).alias("updated"), F.lit(0).alias("unchanged"))
        both = feed
    else:
        kinds = changes.agg(
            F.count_if(F.col("change_type") == "Created").alias("created"),
            F.count_if(F.col("change_type") == "Updated").alias("updated"),
            F.count_if(F.col("change_type") == "None").alias("unchanged"),
        )
        from contentlens.operators.ranking import with_scalar

        both = with_scalar(feed, kinds)
    changed = F.col("created") + F.col("updated")
    rate = F.when(F.col("accepted_rows") > 0, F.round(changed * 100.0 / F.col("accepted_rows"), 2)).otherwise(F.lit(0.0))
    return both.select(
        F.col("fetched").cast("bigint"),
        F.col("created").cast("bigint"),
        F.col("updated").cast("bigint"),
        F.col("unchanged").cast("bigint"),
        F.col("failed").cast("bigint"),
        changed.cast("bigint").alias("rows_affected"),
        "providers",
        rate.cast("double").alias("change_rate"),
        (succeeded if not isinstance(succeeded, bool) else F.lit(succeeded)).alias("is_successful"),
        (duration_ms if not isinstance(duration_ms, int) else F.lit(duration_ms)).cast("bigint").alias("duration_ms"),
    )


def plan_changes(ingested: DataFrame, catalog: DataFrame, as_of=AS_OF, on_conflict: str = "fail") -> DataFrame:
    """The change set of one sync batch (lazy)."""
    accepted = I.accepted_rows(ingested)
    incoming = C.dedupe_incoming(accepted, on_conflict=on_conflict)
    return C.change_set(incoming, catalog, as_of)


def write_batch_event(events: DataFrame, folder: str, batch_id: str) -> None:
    """Write a run's batch event to its destination; a repeated run replaces its own event only."""
    rows = events.select(F.sha2("batch_id", 256).alias("event_id"), *(c for c in E.BATCH_EVENT_COLUMNS if c != "n_ids"))
    sinks.write_events(E.route_events(rows), folder, batch_id)


def run_sync(
    spark: SparkSession,
    json_pages: DataFrame,
    xml_pages: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    batch_id: str = DEFAULT_BATCH_ID,
    as_of: dt.datetime | str = AS_OF,
    audit_dir: str | None = None,
) -> SyncResult:
    """Run one sync batch and write all its outputs under ``out_dir`` (keyed by batch id).

    Outputs: ``rejects`` (quarantine), ``changes`` (the materialised
    change set), ``catalog`` (the new catalog, decoded metrics), and, under
    ``audit_dir`` (default ``out_dir/audit``), ``change_log`` and ``sync_runs``
    partitioned by ``sync_batch_id`` plus ``events`` partitioned by destination.  Empty
    input records nothing.  A conflict writes only a failed run row and raises
    :class:`SyncConflict`.
    """
    ingested = I.ingest_both(json_pages, xml_pages, as_of)
    return sync_ingested(spark, ingested, catalog, out_dir, batch_id, as_of, audit_dir)


def sync_ingested(
    spark: SparkSession,
    ingested: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    batch_id: str = DEFAULT_BATCH_ID,
    as_of: dt.datetime | str = AS_OF,
    audit_dir: str | None = None,
    on_conflict: str = "fail",
    catalog_path: str | None = None,
) -> SyncResult:
    """The sync of already-ingested feed rows against ``catalog`` (see :func:`run_sync`).

    ``on_conflict='latest'`` resolves an id arriving with two contents by the latest
    fetched page instead of failing, as a stream does within one micro-batch.
    ``catalog_path`` overrides where the new catalog is written.
    """
    started = time.monotonic()
    audit_dir = audit_dir or os.path.join(out_dir, "audit")
    ingested = sinks.stored(ingested, "ingested")
    accepted = I.accepted_rows(ingested)

    def _run_row(changes, ok):
        row = summarize(ingested, changes, ok, int((time.monotonic() - started) * 1000))
        row = row.select(F.lit(batch_id).alias("sync_batch_id"), ts_lit(as_of).alias("completed_at"), *RUN_COLUMNS)
        sinks.write_table(row, os.path.join(audit_dir, "sync_runs"), ["sync_batch_id"])
        return spark.read.parquet(os.path.join(audit_dir, "sync_runs")).where(F.col("sync_batch_id") == batch_id)

    if on_conflict == "fail" and not C.conflicting_ids(accepted).isEmpty():
        _run_row(None, False)
        raise SyncConflict(f"sync batch {batch_id}: an id arrived with two different contents")

    rejects = I.split_rejects(ingested)
    sinks.write_table(rejects, os.path.join(out_dir, "rejects"))
    if accepted.isEmpty():
        return SyncResult(None, None, summarize(ingested, None, True, 0), None, rejects, True)

    changes = plan_changes(ingested, catalog, as_of, on_conflict=on_conflict)
    changes_path = sinks.write_table(changes, os.path.join(out_dir, "changes"))
    changes = spark.read.parquet(changes_path)

    new_catalog = M.upsert_catalog(catalog, changes, as_of).select(*CATALOG_COLUMNS)
    catalog_path = sinks.write_table(new_catalog, catalog_path or os.path.join(out_dir, "catalog"))

    log = C.build_change_log(changes, batch_id, as_of)
    sinks.write_table(log, os.path.join(audit_dir, "change_log"), ["sync_batch_id"])

    events = E.build_batch_events(changes, batch_id, as_of)
    write_batch_event(events, audit_dir, batch_id)

    run = _run_row(changes, True)
    return SyncResult(
        catalog=spark.read.parquet(catalog_path),
        change_log=spark.read.schema(log.schema).parquet(os.path.join(audit_dir, "change_log")).where(
            F.col("sync_batch_id") == batch_id),
        run=run,
        batch_events=events,
        rejects=rejects,
        succeeded=True,
    )
