"""Writers for job outputs.

Every writer is idempotent for a given run key: outputs keyed by a batch id are written
with dynamic partition overwrite, so a retried or replayed run replaces its own
partition instead of appending a second copy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlens.functions.durations import to_iso
from contentlens.functions.dates import iso_text
from contentlens.session import run_folder


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Write Parquet; with ``partition_by`` only the partitions present in ``df`` are replaced."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read a table this run wrote (cuts the lineage of what produced it)."""
    return df.sparkSession.read.parquet(path)


def canonical_item_json(rows: DataFrame) -> DataFrame:
    """Canonical rows -> one camelCase JSON object per item.

    Keys: type (lowercase), id, title, publishedAt, categories, sourceProvider,
    transformedAt and that type's metrics (videos: views, likes, ISO 8601 duration;
    articles: readingTime, reactions, comments).
    """
    kind = F.lower(F.col("type"))
    video = F.struct(F.col("views").alias("views"), F.col("likes").alias("likes"),
                     to_iso(F.col("duration_seconds")).alias("duration"))
    article = F.struct(F.col("reading_time_minutes").alias("readingTime"), F.col("reactions").alias("reactions"),
                       F.col("comments").alias("comments"))
    base = [
        kind.alias("type"),
        F.col("source_id").alias("id"),
        F.col("title").alias("title"),
        iso_text(F.col("published_at")).alias("publishedAt"),
        F.col("categories").alias("categories"),
        F.col("source_provider").alias("sourceProvider"),
        iso_text(F.col("fetched_at")).alias("transformedAt"),
    ]
    item = F.when(kind == "video", F.to_json(F.struct(*base, video.alias("metrics")))).otherwise(
        F.to_json(F.struct(*base, article.alias("metrics")))
    )
    return rows.select("source_provider", "page_id", "position", "id", item.alias("item_json"))


def write_canonical_envelopes(items: DataFrame, path: str, items_per_envelope: int = 50) -> str:
    """Write item JSON as canonical envelopes, ``items_per_envelope`` per line, to a text folder.

    Envelopes are grouped by (provider, page, position bucket), so each envelope is built
    from a bounded group of items inside one task.
    """
    bucket = F.floor(F.col("position") / items_per_envelope)
    env = items.groupBy("source_provider", "page_id", bucket.alias("b")).agg(
        F.sort_array(F.collect_list(F.struct("position", "item_json"))).alias("items"),
    )
    body = F.concat(
        F.lit('{"items":['),
        F.array_join(F.transform("items", lambda x: x["item_json"]), ","),
        F.lit('],"pagination":{"totalItems":'), F.size("items").cast("string"),
        F.lit(',"currentPage":1,"pageSize":'), F.lit(str(items_per_envelope)),
        F.lit('},"provider":{"providerId":"'), F.col("source_provider"), F.lit('"},"errors":[]}'),
    )
    env.select(body.alias("value")).write.mode("overwrite").text(path)
    return path


def write_events(routed: DataFrame, root: str, run_key: str = "all") -> str:
    """Accepted events as JSON values, one folder per destination and run.

    Each distinct event id is written once.  Folders are keyed by destination and by
    ``run_key`` (a sync batch id), and a rerun replaces only its own folders, so
    replaying a run never duplicates its events nor removes another run's.
    """
    routed.where(F.col("accepted")).dropDuplicates(["event_id"]).select(
        "destination", F.lit(run_key).alias("run"), "event_id", "value"
    ).write.mode("overwrite").partitionBy("destination", "run").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(os.path.join(root, "events"))
    return root


_BATCH_EVENT = (
    "event_id string, batch_id string, change_type string, source_provider string, processed_at timestamp, "
    "content_ids array<string>, metadata map<string,string>"
)


def read_batch_events(spark: SparkSession, root: str, run_key: str, destination: str = "content-batch") -> DataFrame:
    """The batch events that one run wrote to their destination (see :func:`write_events`)."""
    written = spark.read.parquet(os.path.join(root, "events")).where((F.col("destination") == destination) & (F.col("run") == run_key))
    return written.select(F.from_json("value", _BATCH_EVENT).alias("event")).select("event.*")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of ``job`` and read it back, which cuts the lineage of what produced it."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
