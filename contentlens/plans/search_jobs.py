"""Search, serving-table and event jobs, as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlens.config import AS_OF
from contentlens.plans.catalog_jobs import DECODED_CATALOG_SQL
from contentlens.operators import events as E
from contentlens.operators import index as IX
from contentlens.operators import merge as M
from contentlens.operators import ranking as R
from contentlens.operators import search as S
from contentlens.operators import single_search as ONE
from contentlens.operators.fuzzy import expand_terms
from contentlens.functions.text import is_blank
from contentlens.session import load_table, run_folder
from contentlens.sources import sinks

# The flagship search's default request: a frequent title word, ranked by relevance.
FLAGSHIP_REQUEST = {"keyword": "vista", "type": None, "sort": "Relevance", "page": 1, "page_size": 20,
                    "min_score": None, "max_score": None}


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "content_catalog")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "search_requests")


def _keyed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _requests(spark, data_dir).select(F.col("request_id").alias("rk"), "keyword")


def to_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search documents of every catalog row."""
    return IX.to_search_documents(_catalog(spark, data_dir), AS_OF)


def build_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings of every indexed field; term and field tables are written beside them."""
    postings = IX.build_postings(IX.to_search_documents(_catalog(spark, data_dir), AS_OF))
    root = run_folder(spark, "text_index")
    path = sinks.write_table(postings, os.path.join(root, "postings"), ["field"])
    postings = spark.read.parquet(path)
    sinks.write_table(IX.term_table(postings), os.path.join(root, "terms"), ["field"])
    sinks.write_table(IX.stored_field_stats(postings), os.path.join(root, "field_stats"))
    return postings.select("field", "term", "id", "tf", "dl")


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and serving-table sizes."""
    catalog = _catalog(spark, data_dir)
    docs = IX.to_search_documents(catalog, AS_OF)
    return IX.index_stats(IX.build_postings(docs), catalog, load_table(spark, data_dir, "serving_rows"))


def match_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-term BM25 of every search request over titles."""
    index = S.Index.of_catalog(_catalog(spark, data_dir), ("title",))
    return S.match_bm25(_keyed_requests(spark, data_dir), index).withColumnRenamed("rk", "request_id")


def match_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix boosts of every search request."""
    index = S.Index.of_catalog(_catalog(spark, data_dir))
    return S.match_prefix(_keyed_requests(spark, data_dir), index).withColumnRenamed("rk", "request_id")


def match_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy expansions of every request's query terms over title terms."""
    index = S.Index.of_catalog(_catalog(spark, data_dir), ("title",))
    q = S.query_terms(_keyed_requests(spark, data_dir)).withColumnRenamed("rk", "qkey")
    exp = expand_terms(q, index.terms.where(F.col("field") == "title").select("term"))
    return exp.select(F.col("qkey").alias("request_id"), F.col("qterm").alias("query_term"), "term", "edits", "weight")


def filter_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos with a score between 10 and 100."""
    return R.filter_content(_catalog(spark, data_dir), "video", 10.0, 100.0)


def browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of all content by score."""
    return R.browse(_catalog(spark, data_dir), None, "Score", None, None, 1, 20)


def _single_request(spark: SparkSession, req: dict) -> DataFrame:
    return spark.createDataFrame(
        [(1, req["keyword"], req["type"], req["sort"], req["page"], req["page_size"], req["min_score"], req["max_score"])],
        "request_id bigint, keyword string, type string, sort string, page int, page_size int, "
        "min_score double, max_score double",
    )


def search(spark: SparkSession, data_dir: str, request: dict | None = None, index_folder: str | None = None) -> DataFrame:
    """The flagship search: one request over the catalog, a page of hits with relevance and total.

    ``index_folder`` names an index stored by :func:`single_search.write_index`; without it the
    index is built from the catalog.  An invalid request gives no rows.
    """
    catalog = _catalog(spark, data_dir)
    asked = _single_request(spark, request or FLAGSHIP_REQUEST)
    valid = S.validate_requests(asked).where("valid").withColumn("blank", is_blank(F.col("keyword"))).first()
    if valid is None or valid["blank"]:
        hits, _ = S.answer(asked, catalog, kinds=("blank",))
        return hits.select("position", *R.RESULT_COLUMNS, "relevance", "total")
    index = ONE.open_index(spark, index_folder) if index_folder else S.Index.of_catalog(catalog)
    fields = ("keyword", "type", "sort", "page", "page_size", "min_score", "max_score")
    return ONE.search_one(index, catalog, ONE.Request(*(valid[f] for f in fields)))


def search_weighted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every keyword request answered by the second profile: the best of title, searchable text, description and categories."""
    catalog = _catalog(spark, data_dir)
    fields = ("title", "searchable_text", "description", "categories")
    index = S.Index(IX.build_postings(IX.to_search_documents(catalog, AS_OF), fields))
    return S.answer_weighted(_requests(spark, data_dir), catalog, index)


def report_search_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """What users search for and do not find."""
    catalog = _catalog(spark, data_dir)
    return S.report_search_gaps(_requests(spark, data_dir), catalog, S.Index.of_catalog(catalog))


def build_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The completion table of the search box."""
    index = S.Index.of_catalog(_catalog(spark, data_dir), ("title",))
    return S.build_suggestions(_requests(spark, data_dir), index.terms.select("term"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search request checked, with defaults and error codes."""
    return S.validate_requests(_requests(spark, data_dir)).select(
        "request_id", "type", "sort", "page", "page_size", "valid", "errors"
    )


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical search requests."""
    return S.dedupe_requests(_requests(spark, data_dir))


def search_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search request answered in one job (identical requests evaluated once)."""
    hits, _ = S.answer(_requests(spark, data_dir), _catalog(spark, data_dir))
    return hits.select("request_id", "position", *R.RESULT_COLUMNS, "relevance", "total")


def page_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pagination metadata of every valid search request from its exact hit count."""
    _, info = S.answer(_requests(spark, data_dir), _catalog(spark, data_dir))
    meta = R.page_info(F.col("total"), F.col("page"), F.col("page_size"))
    return info.select("request_id", "page", "page_size", *[c.alias(n) for n, c in meta.items()])


def build_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All live serving rows ranked overall and per type."""
    return R.build_leaderboards(load_table(spark, data_dir, "serving_rows"), AS_OF)


def top_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of the overall leaderboard."""
    return R.top_by_score(load_table(spark, data_dir, "serving_rows"), "all", None, None, 1, 20, AS_OF)


def expire_serving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving rows still within their 24-hour lifetime."""
    return R.expire_serving_rows(load_table(spark, data_dir, "serving_rows"), AS_OF)


def hydrate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving rows of the known ids named by each batch event."""
    return E.hydrate_events(load_table(spark, data_dir, "batch_events"), _catalog(spark, data_dir))


def lookup_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id-list lookups answered from the serving table."""
    return E.lookup_by_ids(load_table(spark, data_dir, "id_requests"), load_table(spark, data_dir, "serving_rows"))


def delete_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog without the ids named by delete requests; serving rows and search
    documents lose the same ids (written beside it)."""
    ids = M.ids_to_delete(load_table(spark, data_dir, "id_requests"))
    catalog = _catalog(spark, data_dir)
    root = run_folder(spark, "delete_by_ids", "latest")
    sinks.write_table(M.delete_by_ids(load_table(spark, data_dir, "serving_rows"), ids), os.path.join(root, "serving"))
    sinks.write_table(M.delete_by_ids(IX.to_search_documents(catalog, AS_OF), ids), os.path.join(root, "documents"))
    return M.delete_by_ids(catalog, ids)


def refresh_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table after explicit refresh requests."""
    return E.refresh_by_ids(
        load_table(spark, data_dir, "id_requests"), _catalog(spark, data_dir), load_table(spark, data_dir, "serving_rows")
    )


def write_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route batch and item events to their destinations and write the accepted ones."""
    routed = E.route_events(load_table(spark, data_dir, "batch_events"), load_table(spark, data_dir, "item_events"))
    sinks.write_events(routed, run_folder(spark, "write_events", "latest"))
    return routed.select("event_id", "kind", "destination", "accepted")


# ---------------------------------------------------------------- expected-result SQL
# DuckDB SQL stating the results of the jobs above over the raw tables, used by the tests.


_AS_OF_SQL = "TIMESTAMPTZ '2024-03-31 02:00:00+00'"
_TTL_CUTOFF_SQL = "TIMESTAMPTZ '2024-03-30 02:00:00+00'"
_TOKEN_RE = r"'[\p{L}\p{N}]+'"
_BLANK = r"regexp_matches(coalesce({0}, ''), '^\s*$')"

FILTER_CONTENT_SQL = """SELECT id, type, title, score, published_at FROM content_catalog
WHERE type = 'video' AND score >= 10 AND score <= 100"""

BROWSE_SQL = """WITH ranked AS (
  SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, published_at DESC NULLS LAST, id) AS position,
         id, title, type, score, published_at, categories, source_provider FROM content_catalog)
SELECT *, (SELECT count(*) FROM content_catalog) AS total FROM ranked WHERE position <= 20"""

_LIVE_SQL = f"""live AS (SELECT * FROM serving_rows
  WHERE refreshed_at > {_TTL_CUTOFF_SQL} AND score IS NOT NULL AND CAST(score AS VARCHAR) <> 'nan')"""

BUILD_LEADERBOARDS_SQL = f"""WITH {_LIVE_SQL},
boards AS (SELECT 'all' AS board, id, score FROM live UNION ALL SELECT type, id, score FROM live)
SELECT board, row_number() OVER (PARTITION BY board ORDER BY score DESC, id DESC) AS rank, id, score FROM boards"""

TOP_BY_SCORE_SQL = f"""WITH {_LIVE_SQL},
ranked AS (SELECT row_number() OVER (ORDER BY score DESC, id DESC) AS position,
                  id, title, type, score, published_at, categories, source_provider FROM live)
SELECT *, (SELECT count(*) FROM live) AS total FROM ranked WHERE position <= 20"""

EXPIRE_SERVING_ROWS_SQL = f"""SELECT id, title, type, score, published_at, categories, source_provider, refreshed_at
FROM serving_rows WHERE refreshed_at > {_TTL_CUTOFF_SQL}"""

_UTF16_LEN = "(length({0}) + length(regexp_replace({0}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"
# Requests after defaults, with their ordered error codes (a WITH clause).
VALIDATED_REQUESTS_SQL = f"""validated AS (
  SELECT request_id, keyword, min_score, max_score,
    CASE lower(type) WHEN 'video' THEN 'video' WHEN 'article' THEN 'article' END AS type,
    CASE WHEN sort IS NULL THEN 'Score' WHEN lower(sort) = 'score' THEN 'Score'
         WHEN lower(sort) = 'relevance' THEN 'Relevance' WHEN lower(sort) = 'date' THEN 'Date' END AS sort,
    CAST(coalesce(page, 1) AS INT) AS page, CAST(coalesce(page_size, 20) AS INT) AS page_size,
    list_filter([
      CASE WHEN type IS NOT NULL AND lower(type) NOT IN ('video', 'article') THEN 'type' END,
      CASE WHEN sort IS NOT NULL AND lower(sort) NOT IN ('score', 'relevance', 'date') THEN 'sort' END,
      CASE WHEN NOT (coalesce(page, 1) BETWEEN 1 AND 10000) THEN 'page' END,
      CASE WHEN NOT (coalesce(page_size, 20) BETWEEN 1 AND 100) THEN 'page_size' END,
      CASE WHEN NOT {_BLANK.format('keyword')} AND {_UTF16_LEN.format('keyword')} > 200 THEN 'keyword' END,
      CASE WHEN min_score < 0 THEN 'min_score' END,
      CASE WHEN max_score < 0 THEN 'max_score' END,
      CASE WHEN min_score > max_score THEN 'score_range' END
    ], lambda x: x IS NOT NULL) AS errors
  FROM search_requests)"""

VALIDATE_REQUESTS_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}
SELECT request_id, type, sort, page, page_size, len(errors) = 0 AS valid, errors FROM validated"""

# A type or sort that is not known reads null after validation; its own text then tells requests apart.
_SAME_REQUEST_SQL = """(PARTITION BY keyword, v.type, v.sort, v.page, v.page_size, v.min_score, v.max_score,
  CASE WHEN v.type IS NULL THEN r.type END, CASE WHEN v.sort IS NULL THEN r.sort END)"""

DEDUPE_REQUESTS_SQL = f"""WITH {VALIDATED_REQUESTS_SQL}
SELECT v.request_id, min(v.request_id) OVER {_SAME_REQUEST_SQL} AS group_id, count(*) OVER {_SAME_REQUEST_SQL} AS group_size
FROM validated v JOIN (SELECT request_id, type, sort FROM search_requests) r ON v.request_id = r.request_id"""

# Search documents of the catalog (a WITH clause).
SEARCH_DOCUMENTS_SQL = f"""{DECODED_CATALOG_SQL},
docs AS (SELECT id, title, type AS content_type, source_provider, CAST(score AS DOUBLE) AS score, categories,
                published_at, {_AS_OF_SQL} AS indexed_at,
                array_to_string(list_filter(list_concat([title], categories), lambda x: x IS NOT NULL), ' ')
                  AS searchable_text,
                views, likes, reactions, comments, reading_time_minutes, duration_seconds
         FROM decoded)"""

TO_SEARCH_DOCUMENTS_SQL = f"WITH {SEARCH_DOCUMENTS_SQL} SELECT * FROM docs"


def _text_postings(field: str) -> str:
    return f"""SELECT '{field}' AS field, term, id, CAST(count(*) AS INT) AS tf, CAST(any_value(dl) AS INT) AS dl
  FROM (SELECT id, len(toks) AS dl, unnest(toks) AS term
        FROM (SELECT id, regexp_extract_all(lower({field}), {_TOKEN_RE}) AS toks FROM docs))
  GROUP BY term, id"""


# Postings of every indexed field (a WITH clause, after SEARCH_DOCUMENTS_SQL).
POSTINGS_SQL = f"""postings AS (
  {_text_postings('title')}
  UNION ALL {_text_postings('searchable_text')}
  UNION ALL SELECT DISTINCT 'categories', term, id, 1, 1
    FROM (SELECT id, unnest(categories) AS term FROM docs) WHERE term IS NOT NULL AND term <> ''
  UNION ALL SELECT 'type', content_type, id, 1, 1 FROM docs WHERE content_type IS NOT NULL AND content_type <> ''
  UNION ALL SELECT 'source_provider', source_provider, id, 1, 1 FROM docs
    WHERE source_provider IS NOT NULL AND source_provider <> '')"""

BUILD_TEXT_INDEX_SQL = f"WITH {SEARCH_DOCUMENTS_SQL}, {POSTINGS_SQL} SELECT field, term, id, tf, dl FROM postings"

INDEX_STATS_SQL = f"""WITH {SEARCH_DOCUMENTS_SQL}, {POSTINGS_SQL}
SELECT field, count(DISTINCT id) AS n_docs, count(DISTINCT term) AS n_terms, count(*) AS n_postings,
       sum(tf) / count(DISTINCT id) AS avgdl FROM postings GROUP BY field
UNION ALL SELECT '_documents', count(*), NULL, NULL, NULL FROM content_catalog
UNION ALL SELECT '_serving', count(*), NULL, NULL, NULL FROM serving_rows"""

MATCH_BM25_SQL = f"""WITH {SEARCH_DOCUMENTS_SQL}, {POSTINGS_SQL},
title AS (SELECT * FROM postings WHERE field = 'title'),
stats AS (SELECT count(DISTINCT id) AS n, sum(tf) / count(DISTINCT id) AS avgdl FROM title),
dfs AS (SELECT term, count(*) AS df FROM title GROUP BY term),
q AS (SELECT DISTINCT request_id, unnest(regexp_extract_all(lower(keyword), {_TOKEN_RE})) AS term
      FROM search_requests WHERE NOT {_BLANK.format('keyword')})
SELECT q.request_id, t.id,
  round(sum(ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * t.tf * 2.2
            / (t.tf + 1.2 * (0.25 + 0.75 * t.dl / s.avgdl))), 6) AS bm25
FROM q JOIN title t USING (term) JOIN dfs d USING (term) CROSS JOIN stats s
GROUP BY q.request_id, t.id"""

MATCH_PREFIX_SQL = f"""WITH {SEARCH_DOCUMENTS_SQL}, {POSTINGS_SQL},
q AS (SELECT request_id, lower(keyword) AS q FROM search_requests WHERE NOT {_BLANK.format('keyword')}),
tb AS (SELECT DISTINCT q.request_id, p.id FROM q JOIN postings p ON p.field = 'title' AND starts_with(p.term, q.q)),
cb AS (SELECT DISTINCT q.request_id, p.id FROM q JOIN postings p ON p.field = 'categories' AND starts_with(p.term, q.q))
SELECT coalesce(tb.request_id, cb.request_id) AS request_id, coalesce(tb.id, cb.id) AS id,
       CAST(CASE WHEN tb.id IS NULL THEN 0.0 ELSE 1.5 END AS DOUBLE) AS title_boost,
       CAST(CASE WHEN cb.id IS NULL THEN 0.0 ELSE 1.0 END AS DOUBLE) AS category_boost,
       CAST((CASE WHEN tb.id IS NULL THEN 0.0 ELSE 1.5 END) + (CASE WHEN cb.id IS NULL THEN 0.0 ELSE 1.0 END)
            AS DOUBLE) AS boost
FROM tb FULL OUTER JOIN cb ON tb.request_id = cb.request_id AND tb.id = cb.id"""

HYDRATE_EVENTS_SQL = """WITH named AS (
  SELECT DISTINCT event_id, change_type, id
  FROM (SELECT event_id, any_value(change_type) AS change_type, unnest(any_value(content_ids)) AS id
        FROM batch_events GROUP BY event_id))
SELECT n.event_id, n.change_type, c.id, c.title, c.type, CAST(c.score AS DOUBLE) AS score, c.published_at,
       c.categories, c.source_provider
FROM named n JOIN content_catalog c ON c.id = n.id"""

LOOKUP_BY_IDS_SQL = """WITH req AS (
  SELECT request_id, CAST(len(ids) AS INT) AS requested, unnest(ids) AS id,
         CAST(unnest(range(len(ids))) AS INT) AS position
  FROM id_requests WHERE action = 'lookup'),
hits AS (SELECT r.request_id, r.position, s.id, s.title, s.type, s.score, s.published_at, r.requested
         FROM req r JOIN serving_rows s ON s.id = r.id)
SELECT *, CAST(count(*) OVER (PARTITION BY request_id) AS INT) AS found FROM hits"""

_DELETED_IDS_SQL = """deleted AS (SELECT DISTINCT id FROM (SELECT unnest(ids) AS id FROM id_requests WHERE action = 'delete')
                   WHERE id IS NOT NULL)"""

DELETE_BY_IDS_SQL = f"""WITH {_DELETED_IDS_SQL}
SELECT * FROM content_catalog c WHERE NOT EXISTS (SELECT 1 FROM deleted d WHERE d.id = c.id)"""

REFRESH_BY_IDS_SQL = """WITH named AS (SELECT unnest(ids) AS id, requested_at FROM id_requests WHERE action = 'refresh'),
latest AS (SELECT id, max(requested_at) AS refreshed_at FROM named WHERE id IS NOT NULL GROUP BY id),
fresh AS (SELECT c.id, c.title, c.type, CAST(c.score AS DOUBLE) AS score, c.published_at, c.categories,
                 c.source_provider, l.refreshed_at FROM content_catalog c JOIN latest l ON l.id = c.id)
SELECT * FROM fresh
UNION ALL SELECT id, title, type, score, published_at, categories, source_provider, refreshed_at
FROM serving_rows s WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.id = s.id)"""

WRITE_EVENTS_SQL = """SELECT DISTINCT event_id, 'batch' AS kind,
       CASE WHEN len(list_filter(coalesce(content_ids, []), lambda x: x IS NOT NULL)) > 0 THEN 'content-batch' END
         AS destination,
       len(list_filter(coalesce(content_ids, []), lambda x: x IS NOT NULL)) > 0 AS accepted
FROM batch_events
UNION ALL SELECT DISTINCT event_id, 'item', 'content-changed', true FROM item_events"""
