"""The catalog sync as a stream of arriving feed pages.

Each micro-batch of new pages (both providers) is one sync run against the catalog as
the previous micro-batch left it.  All outputs of micro-batch ``n`` are keyed by ``n``:
the catalog snapshot ``catalog/batch=<n>``, the batch's working tables under
``batches/<n>``, and the audit partitions of run ``<prefix>-<n>``.  A replay of ``n``
therefore rewrites the same files and reads the same previous snapshot, so restarting
from the checkpoint gives the same catalog, change log and events as one run.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlens.config import AS_OF
from contentlens.operators import ingest as I
from contentlens.plans.sync import sync_ingested
from contentlens.sources.catalog import read_catalog
from contentlens.streaming.consumers import _run
from contentlens.streaming.snapshots import final_state, previous_state, snapshot_path

PAGE_COLUMNS = ["page_id", "fetched_at", "body"]


def sync_stream(
    spark: SparkSession,
    json_pages: DataFrame,
    xml_pages: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    as_of: dt.datetime | str = AS_OF,
    run_prefix: str = "stream",
) -> DataFrame:
    """Run the sync on every micro-batch of the two page streams; return the final catalog.

    Pages arrive in the order in which they were fetched.  An id takes the content of its latest
    page, and its version rises with every change on the way, so the catalog is the same however
    pages fall into micro-batches.
    """
    pages = json_pages.select(F.lit(I.JSON_PROVIDER).alias("provider"), *PAGE_COLUMNS).unionByName(
        xml_pages.select(F.lit(I.XML_PROVIDER).alias("provider"), *PAGE_COLUMNS)
    )
    root = posixpath.join(out_dir, "catalog")
    audit = posixpath.join(out_dir, "audit")
    initial = read_catalog(catalog)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ingested = I.ingest_both(
                batch.where(F.col("provider") == I.JSON_PROVIDER).select(*PAGE_COLUMNS),
                batch.where(F.col("provider") == I.XML_PROVIDER).select(*PAGE_COLUMNS),
                as_of,
            )
            before = previous_state(spark, root, batch_id, initial)
            sync_ingested(
                spark, ingested, before, posixpath.join(out_dir, "batches", str(batch_id)),
                f"{run_prefix}-{batch_id}", as_of, audit_dir=audit, on_conflict="latest",
                catalog_path=snapshot_path(root, batch_id),
            )
        finally:
            batch.unpersist()

    _run(pages.writeStream.foreachBatch(apply), posixpath.join(out_dir, "checkpoint"))
    return final_state(spark, root, initial)


def audit_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Change log, run rows and events written by a sync stream."""
    audit = posixpath.join(out_dir, "audit")
    return {name: spark.read.parquet(posixpath.join(audit, name)) for name in ("change_log", "sync_runs", "events")}
