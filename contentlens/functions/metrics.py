"""Decoding the catalog's stored metrics text into six typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlens.functions.durations import clock_seconds
from contentlens.functions.text import is_json

VIDEO_METRICS = ("views", "likes", "duration_seconds")
ARTICLE_METRICS = ("reading_time_minutes", "reactions", "comments")
METRIC_COLUMNS = VIDEO_METRICS + ARTICLE_METRICS

# Stored JSON keys (PascalCase, matched exactly) for each metric column.
STORED_KEYS = {
    "views": "Views",
    "likes": "Likes",
    "duration_seconds": "Duration",
    "reading_time_minutes": "ReadingTimeMinutes",
    "reactions": "Reactions",
    "comments": "Comments",
}

_INTEGRAL = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\(\d+,0\))$"


def _stored_number(doc: Column, key: str) -> Column:
    """A JSON integer under ``key``; anything else (missing, text, null, fraction) reads 0.

    The value's own type is checked because a variant cast would turn the text "5" into 5.
    """
    value = F.try_variant_get(doc, f"$.{key}", "variant")
    number = F.try_variant_get(doc, f"$.{key}", "bigint")
    return F.when(F.schema_of_variant(value).rlike(_INTEGRAL), F.coalesce(number, F.lit(0).cast("bigint"))).otherwise(
        F.lit(0).cast("bigint")
    )


def _stored_duration(doc: Column, key: str) -> Column:
    value = F.try_variant_get(doc, f"$.{key}", "variant")
    text = F.try_variant_get(doc, f"$.{key}", "string")
    return F.when(
        F.schema_of_variant(value) == "STRING", F.coalesce(clock_seconds(text), F.lit(0).cast("bigint"))
    ).otherwise(F.lit(0).cast("bigint"))


def _typed(metrics_text: Column) -> Column:
    """The values by their expected types; an object that repeats a key is no variant, but can be read so."""
    return F.from_json(metrics_text, ", ".join(f"{k} {'string' if k == 'Duration' else 'bigint'}" for k in STORED_KEYS.values()))


def parse_stored_metrics(rows: DataFrame, metrics: str = "metrics") -> tuple[DataFrame, tuple[Column, Column, Column]]:
    """``rows`` with the metrics text parsed into columns of their own, and these columns for :func:`decode_stored_metrics`.

    Every metric refers to the parsed text several times; as columns of an earlier step it is parsed once a row.
    """
    text, valid, doc, typed = (F.col(c) for c in (metrics, "_valid", "_doc", "_typed"))
    rows = rows.withColumn("_valid", is_json(text)).withColumn("_doc", F.when(valid, F.try_parse_json(text)))
    return rows.withColumn("_typed", F.when(valid & doc.isNull(), _typed(text))), (valid, doc, typed)


def decode_stored_metrics(
    metrics_text: Column, content_type: Column, parsed: tuple[Column, Column, Column] | None = None
) -> dict[str, Column]:
    """Six metric columns from stored metrics JSON.

    Each metric is read on its own; invalid JSON gives zeros.  Where a key is repeated, its last
    value counts.  Videos get null article metrics, articles null video metrics, any other type all six.
    """
    if parsed is None:
        valid = is_json(metrics_text)
        parsed = valid, F.when(valid, F.try_parse_json(metrics_text)), _typed(metrics_text)
    valid, doc, typed = parsed
    raw = {}
    for col, key in STORED_KEYS.items():
        duration = col == "duration_seconds"
        other = F.when(valid, clock_seconds(typed[key]) if duration else typed[key])
        value = _stored_duration(doc, key) if duration else _stored_number(doc, key)
        raw[col] = F.when(doc.isNull(), F.coalesce(other, F.lit(0).cast("bigint"))).otherwise(value)
    out = {}
    for col in METRIC_COLUMNS:
        if col in VIDEO_METRICS:
            out[col] = F.when(content_type == "article", F.lit(None).cast("bigint")).otherwise(raw[col])
        else:
            out[col] = F.when(content_type == "video", F.lit(None).cast("bigint")).otherwise(raw[col])
    return out
