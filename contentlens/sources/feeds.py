"""Parsing raw provider pages into one row per item.

Pages are rows of ``(page_id, fetched_at, body)``.  Parsing stays inside Spark's JSON and
XML readers, so a page never leaves its task; a page that cannot be read yields one row
with a null position, which the ingest jobs turn into a feed reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlens.functions.text import is_json

_STR_MAP = "map<string,string>"


def _get_ci(m: Column, key: str) -> Column:
    """Value of ``key`` in a string map, matching the key regardless of letter case."""
    hits = F.filter(F.map_entries(m), lambda e: F.lower(e["key"]) == key.lower())
    return F.try_element_at(hits, F.lit(1))["value"]


def read_json_pages(pages: DataFrame) -> DataFrame:
    """JSON provider pages -> item rows with raw text fields.

    Keys match case-insensitively at every level.  Columns: page_id, fetched_at, page_ok,
    declared_total, page, page_size, position, and raw_id, raw_title, raw_type,
    raw_published_at, raw_views, raw_likes, raw_duration, raw_tags (text).
    """
    doc = F.from_json(F.col("body"), _STR_MAP)
    parsed = pages.select(
        "page_id",
        "fetched_at",
        is_json(F.col("body")).alias("page_ok"),
        doc.alias("doc"),
    )
    # Elements are read one by one: one that is no object becomes an item without fields.
    contents = F.from_json(_get_ci(F.col("doc"), "contents"), "array<string>")
    contents = F.transform(
        contents, lambda e: F.coalesce(F.from_json(e, _STR_MAP), F.create_map().cast(_STR_MAP))
    )
    paging = F.from_json(_get_ci(F.col("doc"), "pagination"), _STR_MAP)
    with_items = parsed.select(
        "page_id",
        "fetched_at",
        "page_ok",
        _get_ci(paging, "total").try_cast("int").alias("declared_total"),
        _get_ci(paging, "page").try_cast("int").alias("page"),
        _get_ci(paging, "per_page").try_cast("int").alias("page_size"),
        F.when(F.col("page_ok"), F.coalesce(contents, F.array().cast(f"array<{_STR_MAP}>"))).alias("items"),
    )
    exploded = with_items.select(
        "page_id", "fetched_at", "page_ok", "declared_total", "page", "page_size",
        F.posexplode_outer("items").alias("position", "item"),
    )
    # A readable page with no items keeps only its page fields (position null, page_ok true).
    metrics = F.from_json(_get_ci(F.col("item"), "metrics"), _STR_MAP)
    return exploded.select(
        "page_id", "fetched_at", "page_ok", "declared_total", "page", "page_size",
        F.when(F.col("item").isNotNull(), F.col("position")).cast("int").alias("position"),
        _get_ci(F.col("item"), "id").alias("raw_id"),
        _get_ci(F.col("item"), "title").alias("raw_title"),
        _get_ci(F.col("item"), "type").alias("raw_type"),
        _get_ci(F.col("item"), "published_at").alias("raw_published_at"),
        _get_ci(metrics, "views").alias("raw_views"),
        _get_ci(metrics, "likes").alias("raw_likes"),
        _get_ci(metrics, "duration").alias("raw_duration"),
        _get_ci(F.col("item"), "tags").alias("raw_tags"),
    )


XML_SCHEMA = (
    "items struct<item: array<struct<id:string, headline:string, type:string, publication_date:string, "
    "stats: struct<views:string, likes:string, duration:string, reading_time:string, reactions:string, "
    "comments:string>, categories: struct<category: array<string>>>>>, "
    "meta struct<total_count:string, current_page:string, items_per_page:string>, _corrupt_record string"
)

# The document must be one <feed>; declarations, instructions and comments may stand around it.
_DOCTYPE = r"<!DOCTYPE[^>\[]*+(?:\[[^\]]*+\]\s*+)?>"
_MISC = rf"(?:\s|<\?[^>]*\?>|<!--(?:(?!-->)[\s\S])*+-->|{_DOCTYPE})*+"
_FEED_START = rf"\A\uFEFF?{_MISC}<feed[\s>/]"
_FEED_END = rf"(?:</feed\s*>|/>){_MISC}\z"
_SECOND_ROOT = rf"</feed\s*>{_MISC}<[^/!?]"


def _one_root(body: Column) -> Column:
    return body.rlike(_FEED_START) & body.rlike(_FEED_END) & ~body.rlike(_SECOND_ROOT)


def read_xml_pages(pages: DataFrame) -> DataFrame:
    """XML provider pages -> item rows with raw text fields (entities decoded, spaces kept)."""
    body = F.regexp_replace(F.regexp_replace("body", r"\A\uFEFF", ""), _DOCTYPE, "")
    doc = F.from_xml(
        body,
        XML_SCHEMA,
        {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"},
    )
    parsed = pages.select("page_id", "fetched_at", _one_root(F.col("body")).alias("root_ok"), doc.alias("doc"))
    ok = F.col("root_ok") & F.col("doc").isNotNull() & F.col("doc._corrupt_record").isNull()
    with_items = parsed.select(
        "page_id",
        "fetched_at",
        ok.alias("page_ok"),
        F.when(ok, F.trim(F.col("doc.meta.total_count")).try_cast("int")).alias("declared_total"),
        F.when(ok, F.trim(F.col("doc.meta.current_page")).try_cast("int")).alias("page"),
        F.when(ok, F.trim(F.col("doc.meta.items_per_page")).try_cast("int")).alias("page_size"),
        F.when(ok, F.coalesce(F.col("doc.items.item"), F.array())).alias("items"),
    )
    exploded = with_items.select(
        "page_id", "fetched_at", "page_ok", "declared_total", "page", "page_size",
        F.posexplode_outer("items").alias("position", "item"),
    )
    return exploded.select(
        "page_id", "fetched_at", "page_ok", "declared_total", "page", "page_size",
        F.when(F.col("item").isNotNull(), F.col("position")).cast("int").alias("position"),
        F.col("item.id").alias("raw_id"),
        F.col("item.headline").alias("raw_title"),
        F.col("item.type").alias("raw_type"),
        F.col("item.publication_date").alias("raw_published_at"),
        F.col("item.stats.views").alias("raw_views"),
        F.col("item.stats.likes").alias("raw_likes"),
        F.col("item.stats.duration").alias("raw_duration"),
        F.col("item.stats.reading_time").alias("raw_reading_time"),
        F.col("item.stats.reactions").alias("raw_reactions"),
        F.col("item.stats.comments").alias("raw_comments"),
        F.coalesce(F.col("item.categories.category"), F.array().cast("array<string>")).alias("raw_categories"),
    )


CANONICAL_ITEM = (
    "type string, id string, title string, publishedAt string, categories array<string>, sourceProvider string, "
    "transformedAt string, metrics struct<views:bigint, likes:bigint, duration:string, readingTime:bigint, "
    "reactions:bigint, comments:bigint>"
)


def canonical_items(body: Column) -> Column:
    """The items of an envelope, read one by one: an element that is no object is an item without fields."""
    elements = F.from_json(body, "items array<string>")["items"]
    return F.transform(elements, lambda e: F.coalesce(F.from_json(e, CANONICAL_ITEM), F.from_json(F.lit("{}"), CANONICAL_ITEM)))


def read_canonical_envelopes(envelopes: DataFrame) -> DataFrame:
    """Canonical envelopes -> item rows (camelCase fields), position over all items.

    Columns: envelope_id, received_at, envelope_ok, position, item (struct; null for an
    unreadable envelope or one with no items).
    """
    parsed = envelopes.select(
        "envelope_id", "received_at", is_json(F.col("body")).alias("envelope_ok"), canonical_items(F.col("body")).alias("items")
    )
    return parsed.select(
        "envelope_id",
        "received_at",
        "envelope_ok",
        F.posexplode_outer(F.when(F.col("envelope_ok"), F.col("items"))).alias("position", "item"),
    ).withColumn("position", F.col("position").cast("int"))
