"""Jobs over the stored catalog and its audit log, as functions of (spark, data_dir).

Each loads its input tables from ``data_dir`` and returns the result DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlens.config import AS_OF
from contentlens.operators import events as E
from contentlens.operators import monitoring as MON
from contentlens.operators import quality as Q
from contentlens.operators import reports
from contentlens.operators import scoring as S
from contentlens.operators import merge as M
from contentlens.plans.sync import write_batch_event
from contentlens.session import load_table, run_folder
from contentlens.sources import catalog as CAT
from contentlens.sources import sinks


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "content_catalog")


def _write_scores(catalog: DataFrame, job: str, scores: DataFrame, selected: Column | None = None) -> str:
    """Write the catalog with new scores in the selected rows to a new folder; returns the folder.

    ``scores`` names the ids of those rows, which one ScoreUpdated event announces.
    """
    out = run_folder(catalog.sparkSession, job)
    sinks.write_table(S.rescored_catalog(catalog, AS_OF, selected), os.path.join(out, "catalog"))
    batch_id = f"{job}-{os.path.basename(out)}"
    changes = scores.select("id", F.lit("Updated").alias("change_type"), F.lit(None).cast("string").alias("new_source_provider"))
    event = E.build_batch_events(changes, batch_id, AS_OF, event_type="ScoreUpdated", provider="TimeService")
    write_batch_event(event, out, batch_id)
    return out


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with decoded metric columns."""
    return CAT.read_catalog(_catalog(spark, data_dir))


def score_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every catalog row at the default as-of time."""
    return S.score_content(_catalog(spark, data_dir), AS_OF)


def score_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness tier and fractional age of every catalog row."""
    return S.score_freshness(_catalog(spark, data_dir), AS_OF)


def rescore_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row rescored at the default as-of time; writes the new catalog and its event."""
    catalog = _catalog(spark, data_dir)
    scores = S.rescore_all(catalog, AS_OF).select("id", "type", "previous_score", "new_score", "is_error")
    _write_scores(catalog, "rescore_all", scores)
    return scores


def rescore_drifted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose score drifts by more than a cent; writes a catalog in which only these change, and its event."""
    catalog = _catalog(spark, data_dir)
    # The event and the result read the drifted scores from what is written here.
    scores = sinks.stored(S.rescore_drifted(catalog, AS_OF), "drifted_scores")
    _write_scores(catalog, "rescore_drifted", scores, S.has_drifted(AS_OF))
    return scores


def threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows crossing a freshness tier on the run day (calendar mode)."""
    return S.threshold_crossings(_catalog(spark, data_dir), AS_OF, mode="calendar")


def rescore_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily rescoring run (last run one day before the default as-of time).

    Writes the new catalog, its event and the run's summary.
    """
    catalog = _catalog(spark, data_dir)
    scores = S.rescore_daily(catalog, AS_OF).select(
        "id", "type", "published_at", "previous_score", "new_score", "version", "updated_at"
    )
    out = _write_scores(catalog, "rescore_daily", scores, S.crossed_since_last_run(AS_OF))
    sinks.write_table(S.rescore_summary(catalog, AS_OF), os.path.join(out, "summary"))
    return scores


def rescore_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch-up rescoring over the week before the default as-of time."""
    return S.rescore_since(_catalog(spark, data_dir), "2024-03-24T02:00:00Z", AS_OF)


def rescore_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of the daily rescoring run."""
    return S.rescore_summary(_catalog(spark, data_dir), AS_OF)


def apply_freshness_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores lowered for rows in a decay band."""
    return S.apply_freshness_decay(_catalog(spark, data_dir), AS_OF)


def update_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after writing back the full rescore."""
    catalog = _catalog(spark, data_dir)
    return M.update_scores(catalog, S.rescore_all(catalog, AS_OF), AS_OF)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows breaking a stored-table invariant."""
    return Q.check_constraints(_catalog(spark, data_dir), AS_OF)


def catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per type and in total."""
    return MON.catalog_counts(_catalog(spark, data_dir))


def find_stale_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1000 oldest rows not updated for six hours."""
    return MON.find_stale_content(_catalog(spark, data_dir), AS_OF, 6, 1000)


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 latest change-log rows."""
    return MON.recent_activity(load_table(spark, data_dir, "change_history"), 50)


def recent_catalog_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 latest catalog updates."""
    return MON.recent_catalog_updates(_catalog(spark, data_dir), 50)


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every write to the catalog, the index and the serving table, with the ids that failed."""
    return reports.write_report(load_table(spark, data_dir, "write_outcomes"))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB SQL stating the results of the jobs above over the raw tables, used by the tests.

_AS_OF_SQL = "TIMESTAMPTZ '2024-03-31 02:00:00+00'"
_DAY_US = "86400000000"


def _stored_int(key: str) -> str:
    return (
        f"CASE WHEN coalesce(json_valid(metrics), false) AND json_type(metrics, '$.{key}') IN ('BIGINT', 'UBIGINT') "
        f"THEN coalesce(TRY_CAST(json_extract(metrics, '$.{key}') AS BIGINT), 0) ELSE 0 END"
    )


_CLOCK = r"'^(?:(\d+)\.)?(\d+):(\d+):(\d+)$'"
_DUR = "json_extract_string(metrics, '$.Duration')"


def _clock_part(i: int) -> str:
    return f"coalesce(TRY_CAST(nullif(regexp_extract({_DUR}, {_CLOCK}, {i}), '') AS BIGINT), 0)"


_STORED_DURATION = (
    f"CASE WHEN coalesce(json_valid(metrics), false) AND json_type(metrics, '$.Duration') = 'VARCHAR' "
    f"AND regexp_matches({_DUR}, {_CLOCK}) AND {_clock_part(3)} < 60 AND {_clock_part(4)} < 60 "
    f"THEN {_clock_part(1)} * 86400 + {_clock_part(2)} * 3600 + {_clock_part(3)} * 60 + {_clock_part(4)} ELSE 0 END"
)

# The catalog with its stored metrics text decoded into six columns (a WITH clause).
DECODED_CATALOG_SQL = f"""decoded AS (
  SELECT id, type, title, published_at, categories, source_provider,
    CASE WHEN type = 'article' THEN NULL ELSE {_stored_int('Views')} END AS views,
    CASE WHEN type = 'article' THEN NULL ELSE {_stored_int('Likes')} END AS likes,
    CASE WHEN type = 'article' THEN NULL ELSE {_STORED_DURATION} END AS duration_seconds,
    CASE WHEN type = 'video' THEN NULL ELSE {_stored_int('ReadingTimeMinutes')} END AS reading_time_minutes,
    CASE WHEN type = 'video' THEN NULL ELSE {_stored_int('Reactions')} END AS reactions,
    CASE WHEN type = 'video' THEN NULL ELSE {_stored_int('Comments')} END AS comments,
    score, content_hash, version, created_at, updated_at
  FROM content_catalog)"""

READ_CATALOG_SQL = f"WITH {DECODED_CATALOG_SQL} SELECT * FROM decoded"

_AGE_US = f"(epoch_us({_AS_OF_SQL}) - epoch_us(published_at))"
_FRESHNESS = (
    f"CASE WHEN published_at IS NULL THEN NULL WHEN {_AGE_US} <= 7 * {_DAY_US} THEN 5 "
    f"WHEN {_AGE_US} <= 30 * {_DAY_US} THEN 3 WHEN {_AGE_US} <= 90 * {_DAY_US} THEN 1 ELSE 0 END"
)


def _half_up(num: str, den: str) -> str:
    return f"CASE WHEN ({num}) >= 0 THEN (2 * ({num}) + ({den})) // (2 * ({den})) ELSE -((-2 * ({num}) + ({den})) // (2 * ({den}))) END"


_V, _L = "coalesce(views, 0)::HUGEINT", "coalesce(likes, 0)::HUGEINT"
_RT, _RE = "coalesce(reading_time_minutes, 0)::HUGEINT", "coalesce(reactions, 0)::HUGEINT"
_F = "freshness::HUGEINT"
_VIDEO_CENTS = _half_up(
    f"(15 * {_V} + 150 * {_L} + 10000 * {_F}) * greatest({_V}, 1) + CASE WHEN {_V} > 0 THEN 100000 * {_L} ELSE 0 END",
    f"100 * greatest({_V}, 1)",
)
_ARTICLE_CENTS = _half_up(
    f"(100 * {_RT} + 2 * {_RE} + 100 * {_F}) * greatest({_RT}, 1) + CASE WHEN {_RT} > 0 THEN 500 * {_RE} ELSE 0 END",
    f"greatest({_RT}, 1)",
)
# Public names of the scoring fragments, for SQL of other jobs that score rows.
FRESHNESS_SQL, VIDEO_CENTS_SQL, ARTICLE_CENTS_SQL = _FRESHNESS, _VIDEO_CENTS, _ARTICLE_CENTS
# Decoded rows with freshness, exact score (cents, then decimal(10,2)) and ok (a WITH clause).
SCORED_CATALOG_SQL = f"""{DECODED_CATALOG_SQL},
fresh AS (SELECT *, {_FRESHNESS} AS freshness FROM decoded),
cents AS (SELECT *, CASE WHEN published_at IS NULL THEN NULL WHEN type = 'video' THEN {_VIDEO_CENTS}
                        WHEN type = 'article' THEN {_ARTICLE_CENTS} END AS cents FROM fresh),
scored AS (SELECT *, CASE WHEN abs(cents) > 9999999999 THEN NULL
                          ELSE CAST(CAST(cents AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) END AS new_score
           FROM cents)"""

SCORE_CONTENT_SQL = f"""WITH {SCORED_CATALOG_SQL}
SELECT id, type, freshness::INT AS freshness, new_score AS score, new_score IS NOT NULL AS ok FROM scored"""

SCORE_FRESHNESS_SQL = f"""SELECT id, {_AGE_US} / 86400000000.0 AS age_days, {_FRESHNESS}::INT AS freshness
FROM content_catalog"""

RESCORE_ALL_SQL = f"""WITH {SCORED_CATALOG_SQL}
SELECT id, type, score AS previous_score, coalesce(new_score, 0.00::DECIMAL(10, 2)) AS new_score,
       new_score IS NULL AS is_error FROM scored"""

RESCORE_DRIFTED_SQL = f"""WITH {SCORED_CATALOG_SQL}
SELECT id, score AS previous_score, new_score, CAST(new_score - score AS DECIMAL(11, 2)) AS delta
FROM scored WHERE new_score IS NOT NULL AND abs(new_score - score) > 0.01"""


def _since(last_run: str, as_of: str) -> str:
    return " OR ".join(
        f"(published_at >= {last_run} - INTERVAL {k} DAY AND published_at < {as_of} - INTERVAL {k} DAY)"
        for k in (7, 30, 90)
    )


_LAST_RUN_SQL = "TIMESTAMPTZ '2024-03-30 02:00:00+00'"
RESCORE_DAILY_SQL = f"""WITH {SCORED_CATALOG_SQL}
SELECT id, type, published_at, score AS previous_score, coalesce(new_score, 0.00::DECIMAL(10, 2)) AS new_score,
       version + 1 AS version, {_AS_OF_SQL} AS updated_at
FROM scored WHERE {_since(_LAST_RUN_SQL, _AS_OF_SQL)}"""

RESCORE_SINCE_SQL = f"""WITH {SCORED_CATALOG_SQL}
SELECT id, coalesce(new_score, 0.00::DECIMAL(10, 2)) AS new_score, 7 AS runs
FROM scored WHERE {_since("TIMESTAMPTZ '2024-03-24 02:00:00+00'", _AS_OF_SQL)}"""

RESCORE_SUMMARY_SQL = f"""WITH {SCORED_CATALOG_SQL},
sel AS (SELECT coalesce({_since(_LAST_RUN_SQL, _AS_OF_SQL)}, false) AS selected, new_score IS NULL AS unscored FROM scored)
SELECT count(*) FILTER (WHERE selected) AS processed,
       count(*) FILTER (WHERE selected AND NOT unscored) AS updated,
       count(*) FILTER (WHERE NOT selected) AS skipped,
       count(*) FILTER (WHERE selected AND unscored) AS errors,
       count(*) FILTER (WHERE selected AND unscored) = 0 AND count(*) FILTER (WHERE selected AND NOT unscored) >= 1
         AS is_successful
FROM sel"""

APPLY_FRESHNESS_DECAY_SQL = f"""WITH banded AS (
  SELECT id, score, CASE
    WHEN {_AGE_US} >= 7 * {_DAY_US} AND {_AGE_US} < 9 * {_DAY_US} THEN '7-9d'
    WHEN {_AGE_US} >= 30 * {_DAY_US} AND {_AGE_US} < 32 * {_DAY_US} THEN '30-32d'
    WHEN {_AGE_US} >= 90 * {_DAY_US} AND {_AGE_US} < 92 * {_DAY_US} THEN '90-92d' END AS age_band
  FROM content_catalog)
SELECT id, age_band, score AS previous_score,
       CAST(greatest(score + CASE age_band WHEN '90-92d' THEN -1 ELSE -2 END, 0) AS DECIMAL(10, 2)) AS new_score
FROM banded WHERE age_band IS NOT NULL"""

THRESHOLD_CROSSINGS_SQL = """SELECT id, k, published_at
FROM content_catalog, (VALUES (7), (30), (90)) ks(k)
WHERE CAST(published_at AS DATE) = DATE '2024-03-31' - k"""

UPDATE_SCORES_SQL = f"""WITH {SCORED_CATALOG_SQL}
SELECT id, coalesce(new_score, 0.00::DECIMAL(10, 2)) AS score, content_hash, version + 1 AS version,
       {_AS_OF_SQL} AS updated_at FROM scored"""

CHECK_CONSTRAINTS_SQL = f"""SELECT id, rule FROM (
  SELECT id, unnest([
    CASE WHEN id IS NULL OR regexp_matches(id, '^\\s*$') THEN 'blank_id' END,
    CASE WHEN title IS NULL OR regexp_matches(title, '^\\s*$') THEN 'blank_title' END,
    CASE WHEN source_provider IS NULL OR regexp_matches(source_provider, '^\\s*$') THEN 'blank_provider' END,
    CASE WHEN length(title) + length(regexp_replace(title, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) > 1000
         THEN 'title_too_long' END,
    CASE WHEN coalesce(published_at > {_AS_OF_SQL}, true) THEN 'future_date' END,
    CASE WHEN coalesce(len(categories) <= 0, true) THEN 'no_category' END,
    CASE WHEN NOT coalesce(source_provider IN ('provider1', 'provider2'), false) THEN 'bad_provider' END,
    CASE WHEN NOT coalesce(type IN ('video', 'article'), false) THEN 'bad_type' END,
    CASE WHEN coalesce(score < 0, true) THEN 'negative_score' END,
    CASE WHEN coalesce(version <= 0, true) THEN 'bad_version' END,
    CASE WHEN NOT coalesce(regexp_full_match(content_hash, '[0-9a-f]{{64}}'), false) THEN 'bad_hash' END
  ]) AS rule FROM content_catalog)
WHERE rule IS NOT NULL"""

CATALOG_COUNTS_SQL = """SELECT type, count(*) AS n FROM content_catalog GROUP BY type
UNION ALL SELECT 'total', count(*) FROM content_catalog"""

FIND_STALE_CONTENT_SQL = """SELECT CAST(row_number() OVER (ORDER BY updated_at, id) AS INT) AS position, id, updated_at, score
FROM content_catalog WHERE updated_at < TIMESTAMPTZ '2024-03-30 20:00:00+00'
ORDER BY updated_at, id LIMIT 1000"""

RECENT_ACTIVITY_SQL = """SELECT CAST(row_number() OVER (ORDER BY detected_at DESC, id DESC) AS INT) AS position,
       id, content_id, change_type, detected_at, sync_batch_id
FROM change_history ORDER BY detected_at DESC, id DESC LIMIT 50"""

RECENT_CATALOG_UPDATES_SQL = """SELECT CAST(row_number() OVER (ORDER BY updated_at DESC, id DESC) AS INT) AS position,
       id, type, title, version, updated_at
FROM content_catalog ORDER BY updated_at DESC, id DESC LIMIT 50"""
