"""Normalising and validating provider items into canonical rows.

Each provider page becomes canonical rows with ``accepted``, ``error_count``, ``errors``
and ``stage``.  Nothing fails the batch: a field that cannot be parsed is a *mapping*
error (which pre-empts validation), a rule broken by a parsed row is a *validation*
error, and an unreadable page is a *feed* error.  All of it is per-row column logic, so
ingest is a narrow (shuffle-free) stage over the pages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlens.config import AS_OF
from contentlens.functions.dates import parse_iso, ts_lit
from contentlens.functions.durations import iso_seconds, minutes_seconds
from contentlens.functions.text import is_blank, is_json, utf16_length
from contentlens.sources.feeds import canonical_items, read_canonical_envelopes, read_json_pages, read_xml_pages

JSON_PROVIDER = "provider1"
XML_PROVIDER = "provider2"

METRIC_COLUMNS = ["views", "likes", "duration_seconds", "reading_time_minutes", "reactions", "comments"]
CANONICAL_COLUMNS = [
    "page_id", "position", "source_id", "source_provider", "type", "title", "published_at", "categories",
] + METRIC_COLUMNS
INGEST_COLUMNS = CANONICAL_COLUMNS + ["accepted", "error_count", "errors"]
# The fields that define an item's content (change detection and fingerprints).
CONTENT_COLUMNS = ["type", "title", "published_at", "categories", "source_provider"] + METRIC_COLUMNS

MAX_TITLE_UNITS = 500


def _count(raw: Column) -> Column:
    """A missing count reads 0; text that is not an integer is null (a mapping error)."""
    return F.when(raw.isNull(), F.lit(0).cast("bigint")).otherwise(F.trim(raw).try_cast("bigint"))


def _errors(rules: list[tuple[Column, str]]) -> Column:
    """Messages of the broken rules, in order; a null test counts as broken."""
    return F.array_compact(F.array(*[F.when(F.coalesce(~ok, F.lit(True)), F.lit(msg)) for ok, msg in rules]))


def _common_rules(as_of: dt.datetime | str) -> list[tuple[Column, str]]:
    return [
        (~is_blank(F.col("source_id")), "SourceId: must not be empty"),
        (~is_blank(F.col("title")), "Title: must not be empty"),
        (is_blank(F.col("title")) | (utf16_length(F.col("title")) <= MAX_TITLE_UNITS),
         f"Title: must not exceed {MAX_TITLE_UNITS} characters"),
        (F.col("published_at") <= ts_lit(as_of), "PublishedAt: must not be in the future"),
        (F.size(F.col("categories")) >= 1, "Categories: must contain at least one category"),
        (~is_blank(F.col("source_provider")), "SourceProvider: must not be empty"),
    ]


def _video_rules() -> list[tuple[Column, str]]:
    return [
        (F.col("views") >= 0, "Views: must not be negative"),
        (F.col("likes") >= 0, "Likes: must not be negative"),
        (F.col("duration_seconds") > 0, "Duration: must be greater than zero"),
    ]


def _article_rules() -> list[tuple[Column, str]]:
    return [
        (F.col("reading_time_minutes") > 0, "ReadingTime: must be greater than zero"),
        (F.col("reactions") >= 0, "Reactions: must not be negative"),
        (F.col("comments") >= 0, "Comments: must not be negative"),
    ]


def _finish(rows: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """rows carry ``page_ok`` and ``_mapping``; add errors, stage, accepted, error_count."""
    video_errors = _errors(_common_rules(as_of) + _video_rules())
    article_errors = _errors(_common_rules(as_of) + _article_rules())
    stage = (
        F.when(~F.col("page_ok"), F.lit("feed"))
        .when(F.col("_mapping").isNotNull(), F.lit("mapping"))
        .otherwise(F.lit("validation"))
    )
    errors = (
        F.when(~F.col("page_ok"), F.array(F.lit("Feed error: the page could not be read")))
        .when(F.col("_mapping").isNotNull(), F.array(F.col("_mapping")))
        .when(F.col("type") == "article", article_errors)
        .otherwise(video_errors)
    )
    out = rows.withColumn("_stage", stage).withColumn("errors", errors)
    parsed_ok = F.col("_stage") == "validation"
    for c in ["published_at"] + METRIC_COLUMNS:
        out = out.withColumn(c, F.when(parsed_ok, F.col(c)))
    out = out.withColumn("error_count", F.size("errors").cast("int")).withColumn(
        "accepted", F.col("error_count") == 0
    )
    out = out.withColumn("stage", F.when(~F.col("accepted"), F.col("_stage")))
    return out.select(*INGEST_COLUMNS, "stage", "fetched_at")


def _quoted(prefix: str, raw: Column) -> Column:
    return F.concat(F.lit(f"Mapping error: {prefix} '"), F.coalesce(raw, F.lit("null")), F.lit("'"))


def ingest_json_feed(pages: DataFrame, as_of: dt.datetime | str = AS_OF) -> DataFrame:
    """JSON provider pages -> canonical video rows with their validation outcome.

    Every item is a provider1 video whatever its own ``type`` says; tags become the ordered
    categories; ``M:S`` durations give seconds.  A readable page without items gives no
    row; an unreadable page gives one row with a null position (stage ``feed``).
    """
    raw = read_json_pages(pages).where(F.col("position").isNotNull() | ~F.col("page_ok"))
    published = parse_iso(F.col("raw_published_at"))
    seconds = minutes_seconds(F.col("raw_duration"))
    views, likes = _count(F.col("raw_views")), _count(F.col("raw_likes"))
    mapping = (
        F.when(~F.col("page_ok"), F.lit(None).cast("string"))
        .when(published.isNull(), _quoted("invalid published_at", F.col("raw_published_at")))
        .when(seconds.isNull(), _quoted("invalid duration", F.col("raw_duration")))
        .when(views.isNull() | likes.isNull(), F.lit("Mapping error: invalid metrics"))
    )
    rows = raw.select(
        "page_id", "fetched_at", "page_ok", "position",
        F.col("raw_id").alias("source_id"),
        F.lit(JSON_PROVIDER).alias("source_provider"),
        F.when(F.col("page_ok"), F.lit("video")).alias("type"),
        F.col("raw_title").alias("title"),
        published.alias("published_at"),
        F.when(
            F.col("page_ok"),
            F.coalesce(F.from_json(F.col("raw_tags"), "array<string>"), F.array().cast("array<string>")),
        ).alias("categories"),
        views.alias("views"),
        likes.alias("likes"),
        seconds.alias("duration_seconds"),
        F.lit(None).cast("bigint").alias("reading_time_minutes"),
        F.lit(None).cast("bigint").alias("reactions"),
        F.lit(None).cast("bigint").alias("comments"),
        mapping.alias("_mapping"),
    )
    return _finish(rows, as_of)


def ingest_xml_feed(pages: DataFrame, as_of: dt.datetime | str = AS_OF) -> DataFrame:
    """XML provider pages -> canonical video and article rows with their validation outcome.

    The lowercased ``type`` routes (``video`` / ``article``; anything else is a mapping
    error).  Missing counts read 0 and a missing duration ``00:00``; the other type's
    metrics are null.
    """
    raw = read_xml_pages(pages).where(F.col("position").isNotNull() | ~F.col("page_ok"))
    kind = F.lower(F.col("raw_type"))
    is_video, is_article = kind == "video", kind == "article"
    published = parse_iso(F.col("raw_published_at"))
    seconds = minutes_seconds(F.coalesce(F.col("raw_duration"), F.lit("00:00")))
    counts = {
        "views": _count(F.col("raw_views")),
        "likes": _count(F.col("raw_likes")),
        "reading_time_minutes": _count(F.col("raw_reading_time")),
        "reactions": _count(F.col("raw_reactions")),
        "comments": _count(F.col("raw_comments")),
    }
    video_counts_bad = counts["views"].isNull() | counts["likes"].isNull()
    article_counts_bad = (
        counts["reading_time_minutes"].isNull() | counts["reactions"].isNull() | counts["comments"].isNull()
    )
    mapping = (
        F.when(~F.col("page_ok"), F.lit(None).cast("string"))
        .when(~F.coalesce(is_video | is_article, F.lit(False)), _quoted("unknown content type", F.col("raw_type")))
        .when(published.isNull(), _quoted("invalid publication_date", F.col("raw_published_at")))
        .when(is_video & seconds.isNull(), _quoted("invalid duration", F.col("raw_duration")))
        .when((is_video & video_counts_bad) | (is_article & article_counts_bad), F.lit("Mapping error: invalid stats"))
    )
    rows = raw.select(
        "page_id", "fetched_at", "page_ok", "position",
        F.col("raw_id").alias("source_id"),
        F.lit(XML_PROVIDER).alias("source_provider"),
        kind.alias("type"),
        F.col("raw_title").alias("title"),
        published.alias("published_at"),
        F.when(F.col("page_ok"), F.col("raw_categories")).alias("categories"),
        F.when(is_video, counts["views"]).alias("views"),
        F.when(is_video, counts["likes"]).alias("likes"),
        F.when(is_video, seconds).alias("duration_seconds"),
        F.when(is_article, counts["reading_time_minutes"]).alias("reading_time_minutes"),
        F.when(is_article, counts["reactions"]).alias("reactions"),
        F.when(is_article, counts["comments"]).alias("comments"),
        mapping.alias("_mapping"),
    )
    return _finish(rows, as_of)


def ingest_both(json_pages: DataFrame, xml_pages: DataFrame, as_of: dt.datetime | str = AS_OF) -> DataFrame:
    """Both providers' ingest rows together (bag union, nothing deduplicated)."""
    return ingest_json_feed(json_pages, as_of).unionByName(ingest_xml_feed(xml_pages, as_of))


def split_rejects(ingested: DataFrame) -> DataFrame:
    """Rejected items and unreadable pages with their stage and errors."""
    return ingested.where(~F.col("accepted")).select(
        "source_provider", "page_id", "position", "source_id", "stage", "error_count", "errors"
    )


def accepted_rows(ingested: DataFrame) -> DataFrame:
    """Accepted canonical rows, each given its catalog id ``provider_sourceid``."""
    return ingested.where(F.col("accepted")).select(
        "page_id", "position",
        F.concat_ws("_", F.col("source_provider"), F.col("source_id")).alias("id"),
        *[c for c in CANONICAL_COLUMNS if c not in ("page_id", "position", "source_id")],
        "source_id", "fetched_at",
    )


def union_providers(*ingested: DataFrame) -> DataFrame:
    """Bag union of the accepted rows of every provider; identical rows from two providers stay.

    A provider whose pages are all unreadable simply has no accepted rows.
    """
    out = None
    for frame in ingested:
        acc = accepted_rows(frame)
        out = acc if out is None else out.unionByName(acc)
    return out


def ingest_report(ingested: DataFrame, provider_pages: dict[str, DataFrame]) -> DataFrame:
    """One row per page of each feed: item counts, errors and the page's declared paging."""
    from contentlens.sources.feeds import read_json_pages as _json_pages, read_xml_pages as _xml_pages

    readers = {JSON_PROVIDER: _json_pages, XML_PROVIDER: _xml_pages}
    paging = None
    for provider, pages in provider_pages.items():
        p = (
            readers[provider](pages)
            .select("page_id", "page_ok", "declared_total", "page", "page_size")
            .dropDuplicates(["page_id"])
            .withColumn("provider", F.lit(provider))
        )
        paging = p if paging is None else paging.unionByName(p)
    counts = (
        ingested.where(F.col("position").isNotNull())
        .groupBy(F.col("source_provider").alias("provider"), "page_id")
        .agg(
            F.count("*").alias("items"),
            F.count_if("accepted").alias("accepted"),
            F.sum("error_count").cast("bigint").alias("errors"),
        )
    )
    out = paging.join(counts, ["provider", "page_id"], "left")
    total_pages = F.when(
        F.col("page_size").isNull() | (F.col("page_size") <= 0) | F.col("declared_total").isNull(), F.lit(0)
    ).otherwise(F.ceil(F.col("declared_total") / F.col("page_size"))).cast("int")
    return out.select(
        "provider", "page_id",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        (F.coalesce("items", F.lit(0)) - F.coalesce("accepted", F.lit(0))).cast("bigint").alias("rejected"),
        F.when(~F.col("page_ok"), F.lit(1)).otherwise(F.coalesce("errors", F.lit(0))).cast("bigint").alias("errors"),
        "declared_total", "page", "page_size",
        total_pages.alias("total_pages"),
        (~F.col("page_ok")).alias("feed_error"),
    )


CANONICAL_FEED_COLUMNS = [
    "envelope_id", "position", "source_id", "source_provider", "type", "title", "published_at", "transformed_at",
    "categories",
] + METRIC_COLUMNS


def _canonical_item_columns(kind: Column) -> list[Column]:
    item = F.col("item")
    is_video, is_article = kind == "video", kind == "article"
    return [
        "envelope_id", "position",
        item["id"].alias("source_id"),
        item["sourceProvider"].alias("source_provider"),
        kind.alias("type"),
        item["title"].alias("title"),
        parse_iso(item["publishedAt"]).alias("published_at"),
        parse_iso(item["transformedAt"]).alias("transformed_at"),
        item["categories"].alias("categories"),
        F.when(is_video, item["metrics"]["views"]).alias("views"),
        F.when(is_video, item["metrics"]["likes"]).alias("likes"),
        F.when(is_video, iso_seconds(item["metrics"]["duration"])).alias("duration_seconds"),
        F.when(is_article, item["metrics"]["readingTime"]).alias("reading_time_minutes"),
        F.when(is_article, item["metrics"]["reactions"]).alias("reactions"),
        F.when(is_article, item["metrics"]["comments"]).alias("comments"),
    ]


def ingest_canonical_feed(envelopes: DataFrame) -> DataFrame:
    """Canonical envelopes -> one row per item typed exactly ``video`` or ``article``.

    Other items are skipped (positions still count them).  No validation is applied.
    """
    items = read_canonical_envelopes(envelopes).where(F.col("item").isNotNull())
    kind = F.col("item")["type"]
    return items.where(kind.isin("video", "article")).select(*_canonical_item_columns(kind))


def canonical_feed_rejects(envelopes: DataFrame, strict: bool = False) -> DataFrame:
    """Envelopes rejected whole: unreadable ones, and in strict mode any with an unknown type."""
    items = read_canonical_envelopes(envelopes)
    bad_type = ~F.coalesce(F.lower(F.col("item")["type"]).isin("video", "article"), F.lit(False))
    per_env = items.groupBy("envelope_id").agg(
        F.bool_or(~F.col("envelope_ok")).alias("unreadable"),
        F.count_if(F.col("item").isNotNull() & bad_type).alias("unknown_types"),
    )
    cond = F.col("unreadable") | (F.lit(strict) & (F.col("unknown_types") > 0))
    return per_env.where(cond).select(
        "envelope_id",
        F.lit("feed").alias("stage"),
        F.when(F.col("unreadable"), F.array(F.lit("Feed error: the envelope could not be read")))
        .otherwise(F.array(F.lit("Mapping error: unknown content type")))
        .alias("errors"),
    )


def ingest_canonical_feed_strict(envelopes: DataFrame) -> DataFrame:
    """Strict reading: types are lowercased, and one unknown type drops its whole envelope.

    The whole-envelope test is an array predicate on the parsed envelope, evaluated
    before its items are exploded, so it needs no grouping or shuffle.
    """
    parsed = envelopes.select(
        "envelope_id", is_json(F.col("body")).alias("envelope_ok"), canonical_items(F.col("body")).alias("items")
    )
    known = F.forall("items", lambda item: F.coalesce(F.lower(item["type"]).isin("video", "article"), F.lit(False)))
    items = parsed.where(F.col("envelope_ok") & known).select("envelope_id", F.posexplode("items").alias("position", "item"))
    items = items.withColumn("position", F.col("position").cast("int"))
    kind = F.lower(F.col("item")["type"])
    return items.select(*_canonical_item_columns(kind)).drop("transformed_at")
