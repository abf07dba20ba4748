"""Change detection between incoming canonical rows and the stored catalog.

The central object is the *change set*: one row per incoming id, joined to its stored
row by ``id``, classified Created / Updated / None, scored and diffed.  Every later step
of a sync (change log, merge, events, summary) is a projection of it, so a sync job
materialises it once and reads it back.

Join strategy: the incoming batch is usually far smaller than the catalog.  When its id
count is below :data:`BROADCAST_ID_ROWS` (checked with a count), the catalog is first cut
down with a broadcast semi-join on those ids, so the catalog is scanned once and never
shuffled; otherwise both sides shuffle on ``id``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentlens.config import AS_OF
from contentlens.functions.dates import iso_text, ts_lit
from contentlens.operators.ingest import CONTENT_COLUMNS, METRIC_COLUMNS
from contentlens.sources.catalog import read_catalog

# The content fields without the metrics, which change most often.
DESCRIPTIVE_COLUMNS = tuple(c for c in CONTENT_COLUMNS if c not in METRIC_COLUMNS)

# Largest incoming id set broadcast to prune the catalog (ids only: ~100 bytes a row).
BROADCAST_ID_ROWS = 2_000_000

# Score moves: listed above this, significant above the second.
SCORE_LISTED = "0.01"
SCORE_SIGNIFICANT = "10"


def fingerprint(rows: DataFrame) -> Column:
    """SHA-256 (lowercase hex) over source id, type, title, epoch-microsecond date,
    ordered categories, provider and the six metrics.  Nulls are kept in the text, so a
    null and a zero differ; fetch time is not included."""
    doc = F.struct(
        F.col("source_id").alias("source_id"),
        F.col("type").alias("type"),
        F.col("title").alias("title"),
        F.unix_micros(F.col("published_at")).alias("published_at"),
        F.col("categories").alias("categories"),
        F.col("source_provider").alias("source_provider"),
        *[F.col(c).alias(c) for c in METRIC_COLUMNS],
    )
    return F.sha2(F.to_json(doc, {"ignoreNullFields": "false"}), 256)


def fingerprint_content(accepted: DataFrame) -> DataFrame:
    """Content hash of each accepted canonical row."""
    return accepted.select("id", "page_id", "position", "source_provider", fingerprint(accepted).alias("content_hash"))


def dedupe_incoming(accepted: DataFrame, on_conflict: str = "fail") -> DataFrame:
    """One row per id: exact repeats count once.

    An id arriving with two different contents is a conflict.  ``on_conflict='fail'``
    fails the job when the rows are computed (``raise_error`` inside the plan, so no
    driver round trip); ``'reject'`` drops every copy of such ids; ``'flag'`` keeps one
    copy per distinct content and adds ``conflict``; ``'latest'`` keeps the content of
    the latest fetched page and adds what :func:`change_set` needs to count every change.
    """
    if on_conflict == "latest":
        return _latest_incoming(accepted)
    distinct = accepted.select("id", "source_id", *CONTENT_COLUMNS).dropDuplicates(["id", *CONTENT_COLUMNS])
    n = F.count("*").over(Window.partitionBy("id"))
    counted = distinct.withColumn("_versions", n)
    if on_conflict == "flag":
        return counted.withColumn("conflict", F.col("_versions") > 1).drop("_versions")
    if on_conflict == "reject":
        return counted.where(F.col("_versions") == 1).drop("_versions")
    guard = F.when(
        F.col("_versions") > 1,
        F.raise_error(F.concat(F.lit("duplicate id with different contents in one sync batch: "), F.col("id"))),
    )
    return counted.withColumn("_guard", guard).where(F.col("_guard").isNull()).drop("_versions", "_guard")


def _latest_incoming(accepted: DataFrame) -> DataFrame:
    """The latest content of each id, its first content (with hash) and how often it changed in between.

    Items of an id are taken in the order in which their pages were fetched.  A sync holds
    about as many of them as it has pages, so they can be followed in one window.
    """
    order = ["fetched_at", "page_id", "position"]
    content = F.struct(*CONTENT_COLUMNS)
    items = accepted.select("id", "source_id", *order, content.alias("content"), fingerprint(accepted).alias("hash"))
    before = F.lag("hash").over(Window.partitionBy("id").orderBy(*order))
    at = F.struct(*order)
    return items.withColumn("changed", before != F.col("hash")).groupBy("id").agg(
        F.max_by(F.struct("source_id", "content.*"), at).alias("latest"),
        F.min_by(F.struct("content.*", "hash"), at).alias("first"),
        F.count_if("changed").alias("later_changes"),
    ).select("id", "latest.*", "first", "later_changes")


def conflicting_ids(accepted: DataFrame) -> DataFrame:
    """Ids arriving with more than one distinct content in a batch."""
    return (
        accepted.select("id", *CONTENT_COLUMNS)
        .dropDuplicates(["id", *CONTENT_COLUMNS])
        .groupBy("id")
        .agg(F.count("*").alias("versions"))
        .where(F.col("versions") > 1)
    )


def prune_catalog(catalog: DataFrame, ids: DataFrame, max_rows: int = BROADCAST_ID_ROWS) -> DataFrame:
    """Catalog rows whose id is in ``ids``; a broadcast semi-join when the id set is small."""
    from contentlens.operators.ranking import checked_broadcast

    return catalog.join(checked_broadcast(ids.select("id").distinct(), max_rows), "id", "left_semi")


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def _metrics_text(prefix: str) -> Column:
    return F.to_json(F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in METRIC_COLUMNS]), {"ignoreNullFields": "false"})


def _diff_array(significant_score: Column, listed_score: Column) -> Column:
    """Changed fields in order Title, PublishedAt, Categories, Metrics, Score, SourceProvider."""
    metrics_same = F.lit(True)
    for c in METRIC_COLUMNS:
        metrics_same = metrics_same & _same(f"new_{c}", f"old_{c}")

    def entry(name: str, changed: Column, old: Column, new: Column, significant: Column) -> Column:
        return F.when(
            changed,
            F.struct(F.lit(name).alias("field"), old.alias("old"), new.alias("new"), significant.alias("significant")),
        )

    return F.array_compact(
        F.array(
            entry("Title", ~_same("new_title", "old_title"), F.col("old_title"), F.col("new_title"), F.lit(True)),
            entry("PublishedAt", ~_same("new_published_at", "old_published_at"),
                  iso_text(F.col("old_published_at")), iso_text(F.col("new_published_at")), F.lit(False)),
            entry("Categories", ~_same("new_categories", "old_categories"),
                  F.to_json(F.col("old_categories")), F.to_json(F.col("new_categories")), F.lit(True)),
            entry("Metrics", ~metrics_same, _metrics_text("old_"), _metrics_text("new_"), F.lit(True)),
            entry("Score", listed_score, F.col("old_score").cast("string"), F.col("new_score").cast("string"),
                  significant_score),
            entry("SourceProvider", ~_same("new_source_provider", "old_source_provider"),
                  F.col("old_source_provider"), F.col("new_source_provider"), F.lit(False)),
        )
    )


CHANGE_SET_COLUMNS = (
    ["id", "change_type", "new_source_id"]
    + [f"new_{c}" for c in CONTENT_COLUMNS]
    + ["new_score", "new_hash", "new_version"]
    + [f"old_{c}" for c in CONTENT_COLUMNS]
    + ["old_score", "old_hash", "old_version", "old_created_at", "old_updated_at", "changed_fields"]
)


def change_set(
    incoming: DataFrame, catalog: DataFrame, as_of: dt.datetime | str = AS_OF, prune: bool = True
) -> DataFrame:
    """Classify deduplicated incoming rows against the catalog and attach scores and diffs.

    ``incoming`` has one row per id (see :func:`dedupe_incoming`); ``catalog`` is the
    stored table (metrics text or decoded).  Content equality compares type, title,
    publication time, ordered categories, provider and the six metrics; the stored hash
    is not trusted.  New scores are computed for Created and Updated rows only.

    Where an id comes with several contents in turn (``on_conflict='latest'``), the first is
    compared with the stored row and each later one with the one before it, and the version
    rises by every change.  The stored provider is kept on updates, so a row whose hash is that
    of the first item came from the same content even where the provider differs.
    """
    stored = read_catalog(catalog)
    if prune:
        stored = prune_catalog(stored, incoming)
    in_turn = "later_changes" in incoming.columns
    new = incoming.select(
        "id",
        F.col("source_id").alias("new_source_id"),
        *[F.col(c).alias(f"new_{c}") for c in CONTENT_COLUMNS],
        fingerprint(incoming).alias("new_hash"),
        *(["first", "later_changes"] if in_turn else []),
    )
    old = stored.select(
        "id",
        *[F.col(c).alias(f"old_{c}") for c in CONTENT_COLUMNS],
        F.col("score").alias("old_score"),
        F.col("content_hash").alias("old_hash"),
        F.col("version").alias("old_version"),
        F.col("created_at").alias("old_created_at"),
        F.col("updated_at").alias("old_updated_at"),
        F.lit(True).alias("_present"),
    )
    joined = new.join(old, "id", "left")
    same = F.lit(True)
    for c in CONTENT_COLUMNS:
        equal = _same(f"first.{c}" if in_turn else f"new_{c}", f"old_{c}")
        if in_turn and c == "source_provider":
            equal = equal | _same("first.hash", "old_hash")
        same = same & equal
    later = F.col("later_changes") if in_turn else F.lit(0)
    changes = F.when(same, 0).otherwise(1) + later
    change_type = F.when(F.col("_present").isNull(), F.lit("Created")).when(changes == 0, F.lit("None")).otherwise(
        F.lit("Updated")
    )
    version = F.when(F.col("_present").isNull(), later + 1).otherwise(F.col("old_version") + changes).cast("bigint")
    scored = joined.withColumns({"change_type": change_type, "new_version": version}).withColumn(
        "new_score", F.when(F.col("change_type") != "None", new_score_expr(as_of))
    )
    move = F.abs(F.col("new_score") - F.col("old_score"))
    diff = F.when(
        F.col("change_type") == "Updated",
        _diff_array(move > F.lit(SCORE_SIGNIFICANT).cast("decimal(4,0)"), move > F.lit(SCORE_LISTED).cast("decimal(3,2)")),
    )
    return scored.withColumn("changed_fields", diff).select(*CHANGE_SET_COLUMNS)


def new_score_expr(as_of: dt.datetime | str) -> Column:
    """Score of the incoming (``new_``) side of a change-set row."""
    from contentlens.functions.scoring import score

    return score(
        F.col("new_type"), F.col("new_published_at"), F.col("new_views"), F.col("new_likes"),
        F.col("new_reading_time_minutes"), F.col("new_reactions"), as_of,
    )


def detect_changes(changes: DataFrame) -> DataFrame:
    """id, change type, stored version and stored score of each incoming id."""
    return changes.select(
        "id", "change_type", F.col("old_version").alias("previous_version"), F.col("old_score").alias("previous_score")
    )


def diff_fields(changes: DataFrame) -> DataFrame:
    """One row per Updated id and changed field, numbered in field order."""
    return changes.where(F.col("change_type") == "Updated").select(
        "id", F.posexplode("changed_fields").alias("pos", "f")
    ).select(
        "id",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.col("f.field").alias("field"),
        F.col("f.old").alias("old"),
        F.col("f.new").alias("new"),
        F.col("f.significant").alias("significant"),
    )


def build_change_log(changes: DataFrame, batch_id: str, as_of: dt.datetime | str = AS_OF) -> DataFrame:
    """One audit row per Created or Updated id; log ids are stable across reruns of a batch."""
    fields = F.transform(
        F.col("changed_fields"),
        lambda f: F.struct(f["field"].alias("Field"), f["old"].alias("Old"), f["new"].alias("New")),
    )
    changed_json = F.when(F.size(F.col("changed_fields")) > 0, F.to_json(fields, {"ignoreNullFields": "false"}))
    return changes.where(F.col("change_type").isin("Created", "Updated")).select(
        F.sha2(F.concat_ws("|", F.lit(batch_id), F.col("id"), F.lit("log")), 256).alias("log_id"),
        F.col("id").alias("content_id"),
        "change_type",
        F.col("old_hash").alias("previous_hash"),
        F.col("new_hash").alias("new_hash"),
        changed_json.alias("changed_fields"),
        F.col("old_score").alias("previous_score"),
        F.col("new_score").alias("new_score"),
        F.col("new_source_provider").alias("source_provider"),
        ts_lit(as_of).alias("detected_at"),
        F.lit(batch_id).alias("sync_batch_id"),
    )


def compare_change_rules(changes: DataFrame, a: Collection[str] = CONTENT_COLUMNS, b: Collection[str] = DESCRIPTIVE_COLUMNS) -> DataFrame:
    """What a sync would do with each incoming id if it compared only the fields in ``a`` or in ``b``.

    ``changes`` is a change set that compares all fields.  Where the two rules disagree,
    ``score_lag`` is how far the stored score is behind the score of the incoming content.
    """

    def change(fields: Collection[str]) -> Column:
        differs = F.lit(False)
        for field in fields:
            differs = differs | ~_same(f"new_{field}", f"old_{field}")
        return F.when(F.col("change_type") == "Created", "Created").when(differs, "Updated").otherwise("None")

    both = changes.select("id", change(a).alias("change_a"), change(b).alias("change_b"), (F.col("new_score") - F.col("old_score")).alias("lag"))
    lag = F.when(F.col("change_a") != F.col("change_b"), F.col("lag")).cast("decimal(11,2)")
    return both.select("id", "change_a", "change_b", lag.alias("score_lag"))
