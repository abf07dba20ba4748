"""Feed ingest and sync jobs, as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlens.config import AS_OF, DEFAULT_BATCH_ID
from contentlens.plans.catalog_jobs import (
    ARTICLE_CENTS_SQL, DECODED_CATALOG_SQL, FRESHNESS_SQL, VIDEO_CENTS_SQL,
)
from contentlens.operators import changes as C
from contentlens.operators import events as E
from contentlens.operators import ingest as I
from contentlens.operators import merge as M
from contentlens.operators import quality as Q
from contentlens.plans import sync as SY
from contentlens.session import load_table, run_folder
from contentlens.sources import sinks
from contentlens.sources.catalog import CATALOG_COLUMNS


def _pages(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "json_feed"), load_table(spark, data_dir, "xml_feed")


def _ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    json_pages, xml_pages = _pages(spark, data_dir)
    return I.ingest_both(json_pages, xml_pages, AS_OF)


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.accepted_rows(_ingested(spark, data_dir))


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return SY.plan_changes(_ingested(spark, data_dir), load_table(spark, data_dir, "content_catalog"), AS_OF)


def _stored(ingested: DataFrame, job: str) -> DataFrame:
    """Write a feed's rows, the accepted ones as canonical rows and the others as rejects, to a new folder."""
    out = run_folder(ingested.sparkSession, job)
    ingested = sinks.read_back(ingested, sinks.write_table(ingested, os.path.join(out, "ingested")))
    sinks.write_table(I.accepted_rows(ingested), os.path.join(out, "canonical"))
    sinks.write_table(I.split_rejects(ingested), os.path.join(out, "rejects"))
    return ingested.select(*I.INGEST_COLUMNS)


def ingest_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON provider pages -> validated video rows; writes canonical rows and rejects."""
    return _stored(I.ingest_json_feed(load_table(spark, data_dir, "json_feed"), AS_OF), "ingest_json_feed")


def ingest_xml_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """XML provider pages -> validated video and article rows; writes canonical rows and rejects."""
    return _stored(I.ingest_xml_feed(load_table(spark, data_dir, "xml_feed"), AS_OF), "ingest_xml_feed")


def ingest_canonical_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical envelopes -> canonical rows of known types; writes unreadable envelopes as rejects."""
    envelopes = load_table(spark, data_dir, "canonical_feed")
    rejects = I.canonical_feed_rejects(envelopes)
    sinks.write_table(rejects, os.path.join(run_folder(spark, "ingest_canonical_feed"), "rejects"))
    return I.ingest_canonical_feed(envelopes)


def ingest_canonical_feed_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical envelopes read strictly (unknown types reject the envelope); writes the rejects."""
    envelopes = load_table(spark, data_dir, "canonical_feed")
    rejects = I.canonical_feed_rejects(envelopes, strict=True)
    sinks.write_table(rejects, os.path.join(run_folder(spark, "ingest_canonical_feed_strict"), "rejects"))
    return I.ingest_canonical_feed_strict(envelopes)


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected items and unreadable pages of both feeds."""
    return I.split_rejects(_ingested(spark, data_dir))


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-page ingest counts and declared paging of both feeds."""
    json_pages, xml_pages = _pages(spark, data_dir)
    return I.ingest_report(
        I.ingest_both(json_pages, xml_pages, AS_OF), {I.JSON_PROVIDER: json_pages, I.XML_PROVIDER: xml_pages}
    )


def union_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows of both providers, with catalog ids."""
    json_pages, xml_pages = _pages(spark, data_dir)
    out = I.union_providers(I.ingest_json_feed(json_pages, AS_OF), I.ingest_xml_feed(xml_pages, AS_OF))
    return out.select("page_id", "position", "id", "source_provider", "type", "title", "published_at", "categories",
                      *I.METRIC_COLUMNS)


def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids occurring more than once among a batch's accepted rows."""
    return Q.find_duplicate_keys(_accepted(spark, data_dir))


def fingerprint_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content hash of every accepted row."""
    return C.fingerprint_content(_accepted(spark, data_dir))


def to_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows as first-version catalog rows (repeats stay)."""
    from contentlens.functions.dates import ts_lit

    acc = _accepted(spark, data_dir)
    t = ts_lit(AS_OF)
    return acc.select(
        "page_id", "position", "id", "type", "title", "published_at", "categories", "source_provider",
        *I.METRIC_COLUMNS,
        F.lit(0).cast("decimal(10,2)").alias("score"),
        C.fingerprint(acc).alias("content_hash"),
        F.lit(1).cast("bigint").alias("version"),
        t.alias("created_at"),
        t.alias("updated_at"),
    )


def write_canonical_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows exported as canonical item JSON; envelopes are also written to a folder."""
    items = sinks.canonical_item_json(_accepted(spark, data_dir))
    sinks.write_canonical_envelopes(items, os.path.join(run_folder(spark, "write_canonical_feed", "latest"), "envelopes"))
    return items


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Created / Updated / None of each incoming id against the catalog."""
    return C.detect_changes(_changes(spark, data_dir))


def compare_change_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which updates a sync would save by not comparing metrics, and how far scores would lag behind."""
    return C.compare_change_rules(_changes(spark, data_dir))


def diff_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed fields of Updated ids."""
    return C.diff_fields(_changes(spark, data_dir))


def build_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-log rows of one sync batch, written as a partition of a change log."""
    log = C.build_change_log(_changes(spark, data_dir), DEFAULT_BATCH_ID, AS_OF)
    path = os.path.join(run_folder(spark, "build_change_log"), "change_log")
    sinks.write_table(log, path, ["sync_batch_id"])
    return spark.read.schema(log.schema).parquet(path).select(log.columns)


def insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with only new ids inserted."""
    catalog = load_table(spark, data_dir, "content_catalog")
    return M.insert_new(catalog, SY.plan_changes(_ingested(spark, data_dir), catalog, AS_OF), AS_OF)


def update_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with only changed existing ids updated."""
    catalog = load_table(spark, data_dir, "content_catalog")
    return M.update_existing(catalog, SY.plan_changes(_ingested(spark, data_dir), catalog, AS_OF), AS_OF)


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after inserting new and updating changed ids."""
    catalog = load_table(spark, data_dir, "content_catalog")
    # The merge reads its changes several times; written, pages are parsed and rows scored once.
    ingested = sinks.stored(_ingested(spark, data_dir), "ingested")
    changes = sinks.stored(SY.plan_changes(ingested, catalog, AS_OF), "changes")
    return M.upsert_catalog(catalog, changes, AS_OF).select(*CATALOG_COLUMNS)


def build_batch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch change event of one sync run."""
    return E.build_batch_events(_changes(spark, data_dir), DEFAULT_BATCH_ID, AS_OF)


def build_item_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item change events of one sync run."""
    return E.build_item_events(_changes(spark, data_dir), DEFAULT_BATCH_ID, AS_OF)


def sync_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of one sync run, written as a run row (the catalog stays as it is; duration 0)."""
    ingested = _ingested(spark, data_dir)
    accepted = I.accepted_rows(ingested)
    changes = SY.plan_changes(ingested, load_table(spark, data_dir, "content_catalog"), AS_OF, on_conflict="reject")
    ok = C.conflicting_ids(accepted).isEmpty()
    run = SY.summarize(ingested, changes, ok, 0).withColumn("sync_batch_id", F.lit(DEFAULT_BATCH_ID))
    path = sinks.write_table(run, os.path.join(run_folder(spark, "sync_summary"), "sync_runs"), ["sync_batch_id"])
    return sinks.read_back(run, path).select(*SY.RUN_COLUMNS)


def sync_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole sync batch (writing its outputs) and return the new catalog."""
    json_pages, xml_pages = _pages(spark, data_dir)
    catalog = load_table(spark, data_dir, "content_catalog")
    out = run_folder(spark, "sync_catalog")
    result = SY.run_sync(spark, json_pages, xml_pages, catalog, out, DEFAULT_BATCH_ID, AS_OF)
    if result.catalog is None:
        from contentlens.sources.catalog import read_catalog as decode

        return decode(catalog)
    return result.catalog


def write_audit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sync batch and return the audit rows it appended (change log and run row)."""
    json_pages, xml_pages = _pages(spark, data_dir)
    catalog = load_table(spark, data_dir, "content_catalog")
    out = run_folder(spark, "write_audit_tables")
    result = SY.run_sync(spark, json_pages, xml_pages, catalog, out, DEFAULT_BATCH_ID, AS_OF)
    return result.change_log


# ---------------------------------------------------------------- expected-result SQL
# DuckDB SQL stating the results of the canonical-envelope jobs over the raw table, used by the tests.

_ISO_DATE_SQL = r"'^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?$'"
_ISO_DURATION_SQL = r"'^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?$'"


def _iso_ts(text: str) -> str:
    return f"CASE WHEN regexp_matches(trim({text}), {_ISO_DATE_SQL}) THEN TRY_CAST(trim({text}) AS TIMESTAMPTZ) END"


def _dur_part(text: str, i: int) -> str:
    return f"coalesce(TRY_CAST(nullif(regexp_extract({text}, {_ISO_DURATION_SQL}, {i}), '') AS BIGINT), 0)"


def _iso_duration(text: str) -> str:
    return (
        f"CASE WHEN trim({text}) = '' THEN 0 "
        f"WHEN regexp_matches({text}, {_ISO_DURATION_SQL}) AND {text} <> 'P' AND NOT ends_with({text}, 'T') "
        f"THEN {_dur_part(text, 1)} * 86400 + {_dur_part(text, 2)} * 3600 + {_dur_part(text, 3)} * 60 "
        f"+ {_dur_part(text, 4)} END"
    )


def _json_int(item: str, path: str) -> str:
    return (f"CASE WHEN json_type({item}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract({item}, '{path}') AS BIGINT) END")


# One row per item of each readable envelope, with its position and raw item JSON (a WITH clause).
_ENVELOPE_ITEMS_SQL = """envelopes AS (SELECT envelope_id, body FROM canonical_feed WHERE coalesce(json_valid(body), false)),
items AS (
  SELECT envelope_id, CAST(i AS INT) AS position, json_extract(body, '$.items[' || i || ']') AS item
  FROM envelopes, range(CAST(coalesce(json_array_length(body, '$.items'), 0) AS BIGINT)) t(i)
  WHERE json_type(body, '$.items') = 'ARRAY')"""


def _canonical_columns(kind: str) -> str:
    dur = "json_extract_string(item, '$.metrics.duration')"
    return f"""envelope_id, position, json_extract_string(item, '$.id') AS source_id,
  json_extract_string(item, '$.sourceProvider') AS source_provider, {kind} AS type,
  json_extract_string(item, '$.title') AS title,
  {_iso_ts("json_extract_string(item, '$.publishedAt')")} AS published_at,
  {{transformed}}
  CAST(json_extract(item, '$.categories') AS VARCHAR[]) AS categories,
  CASE WHEN {kind} = 'video' THEN {_json_int('item', '$.metrics.views')} END AS views,
  CASE WHEN {kind} = 'video' THEN {_json_int('item', '$.metrics.likes')} END AS likes,
  CASE WHEN {kind} = 'video' THEN {_iso_duration(dur)} END AS duration_seconds,
  CASE WHEN {kind} = 'article' THEN {_json_int('item', '$.metrics.readingTime')} END AS reading_time_minutes,
  CASE WHEN {kind} = 'article' THEN {_json_int('item', '$.metrics.reactions')} END AS reactions,
  CASE WHEN {kind} = 'article' THEN {_json_int('item', '$.metrics.comments')} END AS comments"""


INGEST_CANONICAL_FEED_SQL = f"""WITH {_ENVELOPE_ITEMS_SQL}
SELECT {_canonical_columns("json_extract_string(item, '$.type')").replace(
    "{transformed}", _iso_ts("json_extract_string(item, '$.transformedAt')") + " AS transformed_at,")}
FROM items WHERE json_extract_string(item, '$.type') IN ('video', 'article')"""

INGEST_CANONICAL_FEED_STRICT_SQL = f"""WITH {_ENVELOPE_ITEMS_SQL},
bad AS (SELECT DISTINCT envelope_id FROM items
        WHERE NOT coalesce(lower(json_extract_string(item, '$.type')) IN ('video', 'article'), false))
SELECT {_canonical_columns("lower(json_extract_string(item, '$.type'))").replace("{transformed}", "")}
FROM items WHERE envelope_id NOT IN (SELECT envelope_id FROM bad)"""


def _ci_path(obj: str, key: str) -> str:
    """JSON path of the first key of object ``obj`` equal to ``key`` regardless of case."""
    return f"""'$."' || list_filter(json_keys({obj}), lambda k: lower(k) = '{key}')[1] || '"'"""


def _ci_text(obj: str, key: str) -> str:
    return f"json_extract_string({obj}, {_ci_path(obj, key)})"


def _ci_json(obj: str, key: str) -> str:
    return f"json_extract({obj}, {_ci_path(obj, key)})"


_WS = r"'^[ \t\n\x0B\f\r]+'"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR length(regexp_replace({c}, {_WS}, '')) = 0)"


def _count_sql(raw: str) -> str:
    return (f"CASE WHEN {raw} IS NULL THEN 0 WHEN regexp_matches(trim({raw}), '^[+-]?[0-9]+$') "
            f"THEN TRY_CAST(trim({raw}) AS BIGINT) END")


_MS = r"'^(\d+):(\d+)$'"


def _ms_part(raw: str, i: int) -> str:
    return f"coalesce(TRY_CAST(nullif(regexp_extract({raw}, {_MS}, {i}), '') AS BIGINT), 0)"


def _utf16_len(c: str) -> str:
    return f"(length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


INGEST_JSON_FEED_SQL = f"""WITH pages AS (
  SELECT page_id, coalesce(json_valid(body), false) AS ok, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
  FROM json_feed),
arrays AS (
  SELECT page_id, CASE WHEN json_type(doc) = 'OBJECT' THEN {_ci_json('doc', 'contents')} END AS arr
  FROM pages WHERE ok),
items AS (
  SELECT page_id, CAST(i AS INT) AS position, json_extract(arr, '$[' || i || ']') AS item
  FROM arrays, range(CAST(CASE WHEN json_type(arr) = 'ARRAY' THEN json_array_length(arr) ELSE 0 END AS BIGINT)) t(i)),
raw AS (
  SELECT page_id, position, {_ci_text('item', 'id')} AS source_id, {_ci_text('item', 'title')} AS title,
         {_ci_text('item', 'published_at')} AS raw_published_at, {_ci_json('item', 'metrics')} AS metrics,
         {_ci_json('item', 'tags')} AS tags
  FROM items WHERE json_type(item) = 'OBJECT'),
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(raw_published_at), {_ISO_DATE_SQL}) THEN TRY_CAST(trim(raw_published_at) AS TIMESTAMPTZ)
    END AS published_at,
    CASE WHEN json_type(metrics) = 'OBJECT' THEN {_ci_text('metrics', 'views')} END AS raw_views,
    CASE WHEN json_type(metrics) = 'OBJECT' THEN {_ci_text('metrics', 'likes')} END AS raw_likes,
    CASE WHEN json_type(metrics) = 'OBJECT' THEN {_ci_text('metrics', 'duration')} END AS raw_duration,
    CASE WHEN json_type(tags) = 'ARRAY' THEN CAST(tags AS VARCHAR[]) ELSE [] END AS categories
  FROM raw),
mapped AS (
  SELECT *, {_count_sql('raw_views')} AS views, {_count_sql('raw_likes')} AS likes,
    CASE WHEN regexp_matches(raw_duration, {_MS}) THEN {_ms_part('raw_duration', 1)} * 60 + {_ms_part('raw_duration', 2)}
    END AS duration_seconds
  FROM parsed),
checked AS (
  SELECT *, CASE
      WHEN published_at IS NULL THEN 'Mapping error: invalid published_at ''' || coalesce(raw_published_at, 'null') || ''''
      WHEN duration_seconds IS NULL THEN 'Mapping error: invalid duration ''' || coalesce(raw_duration, 'null') || ''''
      WHEN views IS NULL OR likes IS NULL THEN 'Mapping error: invalid metrics' END AS mapping
  FROM mapped),
errors AS (
  SELECT *, CASE WHEN mapping IS NOT NULL THEN [mapping] ELSE list_filter([
      CASE WHEN {_blank('source_id')} THEN 'SourceId: must not be empty' END,
      CASE WHEN {_blank('title')} THEN 'Title: must not be empty' END,
      CASE WHEN NOT {_blank('title')} AND {_utf16_len('title')} > 500 THEN 'Title: must not exceed 500 characters' END,
      CASE WHEN NOT coalesce(published_at <= TIMESTAMPTZ '2024-03-31 02:00:00+00', false)
           THEN 'PublishedAt: must not be in the future' END,
      CASE WHEN NOT coalesce(len(categories) >= 1, false) THEN 'Categories: must contain at least one category' END,
      CASE WHEN NOT coalesce(views >= 0, false) THEN 'Views: must not be negative' END,
      CASE WHEN NOT coalesce(likes >= 0, false) THEN 'Likes: must not be negative' END,
      CASE WHEN NOT coalesce(duration_seconds > 0, false) THEN 'Duration: must be greater than zero' END
    ], lambda e: e IS NOT NULL) END AS errs
  FROM checked)
SELECT page_id, position, source_id, 'provider1' AS source_provider, 'video' AS type, title,
       CASE WHEN mapping IS NULL THEN published_at END AS published_at, categories,
       CASE WHEN mapping IS NULL THEN views END AS views, CASE WHEN mapping IS NULL THEN likes END AS likes,
       CASE WHEN mapping IS NULL THEN duration_seconds END AS duration_seconds,
       CAST(NULL AS BIGINT) AS reading_time_minutes, CAST(NULL AS BIGINT) AS reactions, CAST(NULL AS BIGINT) AS comments,
       len(errs) = 0 AS accepted, CAST(len(errs) AS INT) AS error_count, errs AS errors
FROM errors
UNION ALL
SELECT page_id, CAST(NULL AS INT), NULL, 'provider1', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       false, 1, ['Feed error: the page could not be read']
FROM pages WHERE NOT ok"""


def _xml_text(doc: str, tag: str) -> str:
    """Text of the first ``<tag>`` element in ``doc`` (entities decoded), null when absent."""
    inner = f"regexp_extract({doc}, '(?s)<{tag}>(.*?)</{tag}>', 1)"
    decoded = (f"replace(replace(replace(replace(replace({inner}, '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), "
               f"'&apos;', ''''), '&amp;', '&')")
    return f"CASE WHEN regexp_matches({doc}, '<{tag}>') THEN {decoded} END"


_XML_ROOT = r"'^\s*(<\?xml[^>]*\?>)?\s*<feed[\s>/]'"

INGEST_XML_FEED_SQL = f"""WITH pages AS (
  SELECT page_id, body, regexp_matches(body, {_XML_ROOT}) AND ends_with(rtrim(body), '</feed>') AS ok FROM xml_feed),
items AS (
  SELECT page_id, CAST(generate_subscripts(its, 1) - 1 AS INT) AS position, unnest(its) AS item
  FROM (SELECT page_id, regexp_extract_all(body, '(?s)<item>(.*?)</item>', 1) AS its FROM pages WHERE ok)),
raw AS (
  SELECT page_id, position, {_xml_text('item', 'id')} AS source_id, {_xml_text('item', 'headline')} AS title,
         lower({_xml_text('item', 'type')}) AS type, {_xml_text('item', 'publication_date')} AS raw_published_at,
         {_xml_text('item', 'stats')} AS stats,
         coalesce(list_transform(regexp_extract_all(regexp_extract(item, '(?s)<categories>(.*?)</categories>', 1),
                                 '(?s)<category>(.*?)</category>', 1),
                  lambda c: replace(replace(replace(replace(replace(c, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'),
                                            '&apos;', ''''), '&amp;', '&')), []) AS categories
  FROM items),
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(raw_published_at), {_ISO_DATE_SQL}) THEN TRY_CAST(trim(raw_published_at) AS TIMESTAMPTZ)
    END AS published_at,
    {_count_sql(_xml_text('stats', 'views'))} AS v, {_count_sql(_xml_text('stats', 'likes'))} AS l,
    {_count_sql(_xml_text('stats', 'reading_time'))} AS rt, {_count_sql(_xml_text('stats', 'reactions'))} AS re,
    {_count_sql(_xml_text('stats', 'comments'))} AS co,
    {_xml_text('stats', 'duration')} AS raw_duration
  FROM raw),
mapped AS (
  SELECT *, CASE WHEN regexp_matches(coalesce(raw_duration, '00:00'), {_MS})
                 THEN {_ms_part("coalesce(raw_duration, '00:00')", 1)} * 60 + {_ms_part("coalesce(raw_duration, '00:00')", 2)}
            END AS secs
  FROM parsed),
checked AS (
  SELECT *, CASE
      WHEN NOT coalesce(type IN ('video', 'article'), false)
        THEN 'Mapping error: unknown content type ''' || coalesce({_xml_text('item', 'type')}, 'null') || ''''
      WHEN published_at IS NULL
        THEN 'Mapping error: invalid publication_date ''' || coalesce(raw_published_at, 'null') || ''''
      WHEN type = 'video' AND secs IS NULL THEN 'Mapping error: invalid duration ''' || coalesce(raw_duration, 'null') || ''''
      WHEN (type = 'video' AND (v IS NULL OR l IS NULL)) OR (type = 'article' AND (rt IS NULL OR re IS NULL OR co IS NULL))
        THEN 'Mapping error: invalid stats' END AS mapping
  FROM mapped JOIN items USING (page_id, position)),
errors AS (
  SELECT *, CASE WHEN mapping IS NOT NULL THEN [mapping] ELSE list_filter([
      CASE WHEN {_blank('source_id')} THEN 'SourceId: must not be empty' END,
      CASE WHEN {_blank('title')} THEN 'Title: must not be empty' END,
      CASE WHEN NOT {_blank('title')} AND {_utf16_len('title')} > 500 THEN 'Title: must not exceed 500 characters' END,
      CASE WHEN NOT coalesce(published_at <= TIMESTAMPTZ '2024-03-31 02:00:00+00', false)
           THEN 'PublishedAt: must not be in the future' END,
      CASE WHEN NOT coalesce(len(categories) >= 1, false) THEN 'Categories: must contain at least one category' END,
      CASE WHEN type = 'video' AND NOT coalesce(v >= 0, false) THEN 'Views: must not be negative' END,
      CASE WHEN type = 'video' AND NOT coalesce(l >= 0, false) THEN 'Likes: must not be negative' END,
      CASE WHEN type = 'video' AND NOT coalesce(secs > 0, false) THEN 'Duration: must be greater than zero' END,
      CASE WHEN type = 'article' AND NOT coalesce(rt > 0, false) THEN 'ReadingTime: must be greater than zero' END,
      CASE WHEN type = 'article' AND NOT coalesce(re >= 0, false) THEN 'Reactions: must not be negative' END,
      CASE WHEN type = 'article' AND NOT coalesce(co >= 0, false) THEN 'Comments: must not be negative' END
    ], lambda e: e IS NOT NULL) END AS errs
  FROM checked)
SELECT page_id, position, source_id, 'provider2' AS source_provider, type, title,
       CASE WHEN mapping IS NULL THEN published_at END AS published_at, categories,
       CASE WHEN mapping IS NULL AND type = 'video' THEN v END AS views,
       CASE WHEN mapping IS NULL AND type = 'video' THEN l END AS likes,
       CASE WHEN mapping IS NULL AND type = 'video' THEN secs END AS duration_seconds,
       CASE WHEN mapping IS NULL AND type = 'article' THEN rt END AS reading_time_minutes,
       CASE WHEN mapping IS NULL AND type = 'article' THEN re END AS reactions,
       CASE WHEN mapping IS NULL AND type = 'article' THEN co END AS comments,
       len(errs) = 0 AS accepted, CAST(len(errs) AS INT) AS error_count, errs AS errors
FROM errors
UNION ALL
SELECT page_id, CAST(NULL AS INT), NULL, 'provider2', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       false, 1, ['Feed error: the page could not be read']
FROM pages WHERE NOT ok"""

# Both feeds' ingest rows (a WITH clause).
_BOTH_FEEDS_SQL = f"""json_rows AS ({INGEST_JSON_FEED_SQL}),
xml_rows AS ({INGEST_XML_FEED_SQL}),
ingested AS (SELECT * FROM json_rows UNION ALL SELECT * FROM xml_rows)"""

UNION_PROVIDERS_SQL = f"""WITH {_BOTH_FEEDS_SQL}
SELECT page_id, position, source_provider || '_' || source_id AS id, source_provider, type, title, published_at,
       categories, views, likes, duration_seconds, reading_time_minutes, reactions, comments
FROM ingested WHERE accepted"""

FIND_DUPLICATE_KEYS_SQL = f"""WITH {_BOTH_FEEDS_SQL}
SELECT source_provider || '_' || source_id AS id, count(*) AS occurrences
FROM ingested WHERE accepted GROUP BY 1 HAVING count(*) > 1"""

SPLIT_REJECTS_SQL = f"""WITH {_BOTH_FEEDS_SQL}
SELECT source_provider, page_id, position, source_id,
       CASE WHEN position IS NULL THEN 'feed' WHEN starts_with(errors[1], 'Mapping error:') THEN 'mapping'
            ELSE 'validation' END AS stage,
       error_count, errors
FROM ingested WHERE NOT accepted"""

# Content fingerprint of an accepted row: SHA-256 of its fields as compact JSON, nulls kept.
_FINGERPRINT_SQL = """sha256(to_json(struct_pack(
  source_id := source_id, type := type, title := title, published_at := epoch_us(published_at),
  categories := categories, source_provider := source_provider, views := views, likes := likes,
  duration_seconds := duration_seconds, reading_time_minutes := reading_time_minutes, reactions := reactions,
  comments := comments)))"""

FINGERPRINT_CONTENT_SQL = f"""WITH {_BOTH_FEEDS_SQL}
SELECT source_provider || '_' || source_id AS id, page_id, position, source_provider, {_FINGERPRINT_SQL} AS content_hash
FROM ingested WHERE accepted"""

TO_CATALOG_ROWS_SQL = f"""WITH {_BOTH_FEEDS_SQL}
SELECT page_id, position, source_provider || '_' || source_id AS id, type, title, published_at, categories,
       source_provider, views, likes, duration_seconds, reading_time_minutes, reactions, comments,
       CAST(0 AS DECIMAL(10, 2)) AS score, {_FINGERPRINT_SQL} AS content_hash, CAST(1 AS BIGINT) AS version,
       TIMESTAMPTZ '2024-03-31 02:00:00+00' AS created_at, TIMESTAMPTZ '2024-03-31 02:00:00+00' AS updated_at
FROM ingested WHERE accepted"""

# Incoming rows (exact repeats once) scored at the default as-of time, joined to the decoded
# catalog and classified (a WITH clause).
_CHANGES_SQL = f"""{_BOTH_FEEDS_SQL},
{DECODED_CATALOG_SQL},
incoming AS (SELECT DISTINCT source_provider || '_' || source_id AS id, source_id, type, title, published_at, categories,
                    source_provider, views, likes, duration_seconds, reading_time_minutes, reactions, comments
             FROM ingested WHERE accepted),
inc_fresh AS (SELECT *, {FRESHNESS_SQL} AS freshness FROM incoming),
inc_cents AS (SELECT *, CASE WHEN published_at IS NULL THEN NULL WHEN type = 'video' THEN {VIDEO_CENTS_SQL}
                             WHEN type = 'article' THEN {ARTICLE_CENTS_SQL} END AS cents FROM inc_fresh),
inc AS (SELECT *, CASE WHEN abs(cents) > 9999999999 THEN NULL
                       ELSE CAST(CAST(cents AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) END AS new_score,
               {_FINGERPRINT_SQL} AS new_hash FROM inc_cents),
changes AS (
  SELECT i.*, d.id IS NOT NULL AS present, d.version AS old_version, d.score AS old_score,
         d.source_provider AS old_source_provider, d.created_at AS old_created_at, d.content_hash AS old_hash,
         CASE WHEN d.id IS NULL THEN 'Created'
              WHEN i.type IS NOT DISTINCT FROM d.type AND i.title IS NOT DISTINCT FROM d.title
               AND i.published_at IS NOT DISTINCT FROM d.published_at AND i.categories IS NOT DISTINCT FROM d.categories
               AND i.source_provider IS NOT DISTINCT FROM d.source_provider AND i.views IS NOT DISTINCT FROM d.views
               AND i.likes IS NOT DISTINCT FROM d.likes AND i.duration_seconds IS NOT DISTINCT FROM d.duration_seconds
               AND i.reading_time_minutes IS NOT DISTINCT FROM d.reading_time_minutes
               AND i.reactions IS NOT DISTINCT FROM d.reactions AND i.comments IS NOT DISTINCT FROM d.comments
              THEN 'None' ELSE 'Updated' END AS change_type
  FROM inc i LEFT JOIN decoded d ON d.id = i.id)"""

DETECT_CHANGES_SQL = f"""WITH {_CHANGES_SQL}
SELECT id, change_type, old_version AS previous_version, old_score AS previous_score FROM changes"""

_CATALOG_COLS = ("id, type, title, published_at, categories, source_provider, views, likes, duration_seconds, "
                 "reading_time_minutes, reactions, comments, score, content_hash, version, created_at, updated_at")
_AS_OF_LIT = "TIMESTAMPTZ '2024-03-31 02:00:00+00'"
_CREATED_ROWS = f"""SELECT id, type, title, published_at, categories, source_provider, views, likes, duration_seconds,
       reading_time_minutes, reactions, comments, new_score AS score, new_hash AS content_hash, CAST(1 AS BIGINT) AS version,
       {_AS_OF_LIT} AS created_at, {_AS_OF_LIT} AS updated_at FROM changes WHERE change_type = 'Created'"""
_UPDATED_ROWS = f"""SELECT id, type, title, published_at, categories, old_source_provider AS source_provider, views, likes,
       duration_seconds, reading_time_minutes, reactions, comments, new_score AS score, new_hash AS content_hash,
       old_version + 1 AS version, old_created_at AS created_at, {_AS_OF_LIT} AS updated_at
       FROM changes WHERE change_type = 'Updated'"""
_KEPT_ROWS = f"""SELECT {_CATALOG_COLS} FROM decoded
       WHERE id NOT IN (SELECT id FROM changes WHERE change_type = 'Updated')"""

INSERT_NEW_SQL = f"WITH {_CHANGES_SQL} SELECT {_CATALOG_COLS} FROM decoded UNION ALL {_CREATED_ROWS}"
UPDATE_EXISTING_SQL = f"WITH {_CHANGES_SQL} {_KEPT_ROWS} UNION ALL {_UPDATED_ROWS}"
SYNC_CATALOG_SQL = f"WITH {_CHANGES_SQL} {_KEPT_ROWS} UNION ALL {_UPDATED_ROWS} UNION ALL {_CREATED_ROWS}"
UPSERT_CATALOG_SQL = SYNC_CATALOG_SQL

_BATCH_SQL = "'sync-2024-03-31T02:00:00Z'"

BUILD_ITEM_EVENTS_SQL = f"""WITH {_CHANGES_SQL}
SELECT id AS content_id, change_type, type AS content_type, title, new_score AS score,
       CASE WHEN change_type = 'Updated' THEN old_score END AS previous_score, published_at, categories,
       source_provider, {_AS_OF_LIT} AS event_timestamp, 1 AS event_version,
       sha256({_BATCH_SQL} || '|' || id || '|item') AS event_id
FROM changes WHERE change_type IN ('Created', 'Updated')"""

BUILD_BATCH_EVENTS_SQL = f"""WITH {_CHANGES_SQL},
changed AS (SELECT id, change_type, source_provider FROM changes WHERE change_type IN ('Created', 'Updated')),
run AS (SELECT count(*) FILTER (WHERE change_type = 'Created') AS n_created,
               count(*) FILTER (WHERE change_type = 'Updated') AS n_updated,
               min(source_provider) AS provider,
               list(id ORDER BY CASE WHEN change_type = 'Created' THEN 0 ELSE 1 END, id) AS ids
        FROM changed)
SELECT {_BATCH_SQL} AS batch_id,
       CASE WHEN n_created > 0 AND n_updated > 0 THEN 'Mixed' WHEN n_created > 0 THEN 'Created' ELSE 'Updated' END
         AS change_type,
       provider AS source_provider, {_AS_OF_LIT} AS processed_at, CAST(len(ids) AS INT) AS n_ids, ids AS content_ids,
       CASE WHEN n_created > 0 AND n_updated > 0
            THEN MAP {{'created_count': CAST(n_created AS VARCHAR), 'updated_count': CAST(n_updated AS VARCHAR)}}
            ELSE CAST(MAP {{}} AS MAP(VARCHAR, VARCHAR)) END AS metadata
FROM run WHERE n_created + n_updated > 0"""

SYNC_SUMMARY_SQL = f"""WITH {_CHANGES_SQL},
feed AS (SELECT count(*) FILTER (WHERE position IS NOT NULL) AS fetched,
                count(*) FILTER (WHERE position IS NOT NULL AND NOT accepted) AS failed,
                count(*) FILTER (WHERE position IS NOT NULL AND accepted) AS accepted_rows,
                list_sort(list_distinct(list(source_provider) FILTER (WHERE position IS NOT NULL AND accepted)))
                  AS providers
         FROM ingested),
kinds AS (SELECT count(*) FILTER (WHERE change_type = 'Created') AS created,
                 count(*) FILTER (WHERE change_type = 'Updated') AS updated,
                 count(*) FILTER (WHERE change_type = 'None') AS unchanged FROM changes)
SELECT fetched, created, updated, unchanged, failed, created + updated AS rows_affected, providers,
       CASE WHEN accepted_rows > 0 THEN round((created + updated) * 100.0 / accepted_rows, 2) ELSE 0.0 END
         :: DOUBLE AS change_rate,
       true AS is_successful, CAST(0 AS BIGINT) AS duration_ms
FROM feed, kinds"""

_ISO_MICROS = "strftime({0}, '%Y-%m-%dT%H:%M:%S.%fZ')"
_METRICS_JSON = ("to_json(struct_pack(views := {0}views, likes := {0}likes, duration_seconds := {0}duration_seconds, "
                 "reading_time_minutes := {0}reading_time_minutes, reactions := {0}reactions, comments := {0}comments))")

# Changed fields of Updated rows in order, with text renderings (a WITH clause).
_DIFFS_SQL = f"""{_CHANGES_SQL},
pairs AS (SELECT c.*, d.title AS o_title, d.published_at AS o_published_at, d.categories AS o_categories,
                 d.views AS o_views, d.likes AS o_likes, d.duration_seconds AS o_duration_seconds,
                 d.reading_time_minutes AS o_reading_time_minutes, d.reactions AS o_reactions, d.comments AS o_comments
          FROM changes c LEFT JOIN decoded d ON d.id = c.id WHERE c.change_type IN ('Created', 'Updated')),
listed AS (
  SELECT id, change_type, list_filter([
    CASE WHEN title IS DISTINCT FROM o_title
         THEN struct_pack(field := 'Title', old := o_title, new := title, significant := true) END,
    CASE WHEN published_at IS DISTINCT FROM o_published_at
         THEN struct_pack(field := 'PublishedAt', old := {_ISO_MICROS.format('o_published_at')},
                          new := {_ISO_MICROS.format('published_at')}, significant := false) END,
    CASE WHEN categories IS DISTINCT FROM o_categories
         THEN struct_pack(field := 'Categories', old := to_json(o_categories)::VARCHAR, new := to_json(categories)::VARCHAR,
                          significant := true) END,
    CASE WHEN {_METRICS_JSON.format('o_')} IS DISTINCT FROM {_METRICS_JSON.format('')}
         THEN struct_pack(field := 'Metrics', old := {_METRICS_JSON.format('o_')}::VARCHAR,
                          new := {_METRICS_JSON.format('')}::VARCHAR, significant := true) END,
    CASE WHEN abs(new_score - old_score) > 0.01
         THEN struct_pack(field := 'Score', old := CAST(old_score AS VARCHAR), new := CAST(new_score AS VARCHAR),
                          significant := abs(new_score - old_score) > 10) END,
    CASE WHEN source_provider IS DISTINCT FROM old_source_provider
         THEN struct_pack(field := 'SourceProvider', old := old_source_provider, new := source_provider,
                          significant := false) END
  ], lambda f: f IS NOT NULL) AS fields
  FROM pairs)"""

DIFF_FIELDS_SQL = f"""WITH {_DIFFS_SQL}
SELECT id, CAST(generate_subscripts(fields, 1) AS INT) AS ordinal, unnest(fields).field AS field,
       unnest(fields).old AS old, unnest(fields).new AS new, unnest(fields).significant AS significant
FROM listed WHERE change_type = 'Updated'"""

BUILD_CHANGE_LOG_SQL = f"""WITH {_DIFFS_SQL}
SELECT sha256({_BATCH_SQL} || '|' || c.id || '|log') AS log_id, c.id AS content_id, c.change_type,
       c.old_hash AS previous_hash, c.new_hash,
       CASE WHEN c.change_type = 'Updated' AND len(l.fields) > 0
            THEN to_json(list_transform(l.fields, lambda f: struct_pack(Field := f.field, Old := f.old, New := f.new)))::VARCHAR
       END AS changed_fields,
       c.old_score AS previous_score, c.new_score, c.source_provider, {_AS_OF_LIT} AS detected_at,
       {_BATCH_SQL} AS sync_batch_id
FROM changes c JOIN listed l ON l.id = c.id"""

_INT_TEXT = "CASE WHEN regexp_matches(trim({0}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({0}) AS INTEGER) END"

INGEST_REPORT_SQL = f"""WITH {_BOTH_FEEDS_SQL},
json_pages AS (
  SELECT page_id, ok, CASE WHEN ok AND json_type(doc) = 'OBJECT' THEN {_ci_json('doc', 'pagination')} END AS pag
  FROM (SELECT page_id, coalesce(json_valid(body), false) AS ok,
               CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM json_feed)),
json_paging AS (
  SELECT 'provider1' AS provider, page_id, ok,
         CASE WHEN json_type(pag) = 'OBJECT' THEN {_INT_TEXT.format(_ci_text('pag', 'total'))} END AS declared_total,
         CASE WHEN json_type(pag) = 'OBJECT' THEN {_INT_TEXT.format(_ci_text('pag', 'page'))} END AS page,
         CASE WHEN json_type(pag) = 'OBJECT' THEN {_INT_TEXT.format(_ci_text('pag', 'per_page'))} END AS page_size
  FROM json_pages),
xml_paging AS (
  SELECT 'provider2' AS provider, page_id, ok,
         CASE WHEN ok THEN {_INT_TEXT.format(_xml_text('meta', 'total_count'))} END AS declared_total,
         CASE WHEN ok THEN {_INT_TEXT.format(_xml_text('meta', 'current_page'))} END AS page,
         CASE WHEN ok THEN {_INT_TEXT.format(_xml_text('meta', 'items_per_page'))} END AS page_size
  FROM (SELECT page_id, regexp_matches(body, {_XML_ROOT}) AND ends_with(rtrim(body), '</feed>') AS ok,
               regexp_extract(body, '(?s)<meta>(.*?)</meta>', 1) AS meta FROM xml_feed)),
paging AS (SELECT * FROM json_paging UNION ALL SELECT * FROM xml_paging),
counts AS (SELECT source_provider AS provider, page_id, count(*) AS items, count(*) FILTER (WHERE accepted) AS accepted,
                  sum(error_count) AS errors
           FROM ingested WHERE position IS NOT NULL GROUP BY 1, 2)
SELECT p.provider, p.page_id, coalesce(c.items, 0) AS items, coalesce(c.accepted, 0) AS accepted,
       coalesce(c.items, 0) - coalesce(c.accepted, 0) AS rejected,
       CASE WHEN NOT p.ok THEN 1 ELSE coalesce(c.errors, 0) END :: BIGINT AS errors,
       p.declared_total, p.page, p.page_size,
       CAST(CASE WHEN p.page_size IS NULL OR p.page_size <= 0 OR p.declared_total IS NULL THEN 0
                 ELSE ceil(p.declared_total / p.page_size) END AS INTEGER) AS total_pages,
       NOT p.ok AS feed_error
FROM paging p LEFT JOIN counts c ON c.provider = p.provider AND c.page_id = p.page_id"""
