"""Answering one search request from an index, stored or just built.

A single keyword reaches few terms.  They are found by one scan of the term table; what each
is worth then follows from its document frequency alone, so the postings are filtered by
term before anything is read or joined.  An index stored with :func:`write_index` keeps each
term's postings together, which lets Parquet skip nearly all of them.  Pages and relevance
are those of :func:`contentlens.operators.search.answer`.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlens.config import BM25_B, BM25_K1
from contentlens.functions.text import tokens
from contentlens.operators import search as S
from contentlens.operators.fuzzy import with_osa
from contentlens.operators.index import field_stats, term_table
from contentlens.operators.ranking import RESULT_COLUMNS, paginate, score_bounds, with_scalar
from contentlens.sources.sinks import write_table

#: Most similar terms that are named in a filter; beyond, their worth is joined to the postings.
NAMED_TERMS = 5_000


@dataclass(frozen=True)
class Request:
    """One valid request with its defaults; see :func:`contentlens.operators.search.validate_requests`."""

    keyword: str
    type: str | None = None
    sort: str = "Score"
    page: int = 1
    page_size: int = 20
    min_score: float | None = None
    max_score: float | None = None


def write_index(postings: DataFrame, folder: str) -> str:
    """Store postings, terms and field figures under ``folder``; each term's postings lie together."""
    postings = postings.repartitionByRange("field", "term").sortWithinPartitions("field", "term", "id")
    postings = postings.sparkSession.read.parquet(write_table(postings, os.path.join(folder, "postings")))
    write_table(term_table(postings), os.path.join(folder, "terms"))
    write_table(field_stats(postings), os.path.join(folder, "field_stats"))
    return folder


def open_index(spark: SparkSession, folder: str) -> S.Index:
    """The index stored under ``folder``, without counting anything again."""
    index = S.Index.__new__(S.Index)
    index.postings, index.terms, index.stats = (spark.read.parquet(os.path.join(folder, t)) for t in ("postings", "terms", "field_stats"))
    return index


def _budget(term: str) -> int:
    return 0 if len(term) <= 2 else 1 if len(term) <= 5 else 2


def _similar_terms(terms: DataFrame, queries: dict[str, list[str]]) -> DataFrame:
    """(field, qterm, term, df, weight) for each field's query terms and the index terms within their edit budget.

    A distance with swaps is at most half the plain edit distance apart from it, and Spark
    gives that up early, so only near terms get the exact one.
    """

    def near(field: str) -> Column:
        asked = F.array(*(F.struct(F.lit(q).alias("qterm"), F.lit(_budget(q)).alias("budget")) for q in queries[field]))
        return F.filter(asked, lambda q: F.levenshtein(q["qterm"], F.col("term"), 4).between(0, q["budget"] * 2))

    found = None
    for field in queries:
        if queries[field]:
            rows = terms.where(F.col("field") == field).select("field", "term", "df", F.inline(near(field)))
            found = rows if found is None else found.unionByName(rows)
    scored = with_osa(found, "qterm", "term").where("edits <= budget")
    weight = 1 - F.col("edits") / F.least(F.char_length("qterm"), F.char_length("term"))
    return scored.select("field", "qterm", "term", "df", weight.alias("weight")).where("weight > 0")


def _field_score(tf: Column, dl: Column, average: float) -> Column:
    return tf * (BM25_K1 + 1) / (tf + BM25_K1 * (1 - BM25_B + BM25_B * dl / average))


def relevance(index: S.Index, keyword: str) -> DataFrame:
    """(id, relevance) of every document that the keyword finds."""
    spark = index.postings.sparkSession
    words = spark.range(1).select(F.array_distinct(tokens(F.lit(keyword))).alias("words")).first()["words"]
    figures = {r["field"]: r for r in index.stats.where(F.col("field").isin("title", "categories")).collect()}
    similar = _similar_terms(index.terms, {"title": words, "categories": [keyword]})
    rows = similar.limit(NAMED_TERMS + 1).collect()
    prefix = keyword.lower()
    begins = F.startswith("term", F.lit(prefix))
    if len(rows) > NAMED_TERMS:  # so many terms are looked up by joins
        request = spark.createDataFrame([(1, keyword)], "rk bigint, keyword string")
        return S.relevance(request, index).select("id", "relevance")

    most: dict[tuple, int] = {}
    for r in rows:
        most[r["field"], r["qterm"]] = max(most.get((r["field"], r["qterm"]), 0), r["df"])
    worth: dict[str, dict[str, float]] = {"title": {}, "categories": {}}
    for r in rows:
        df, n = most[r["field"], r["qterm"]], figures[r["field"]]["n_docs"]
        terms = worth[r["field"]]
        terms[r["term"]] = terms.get(r["term"], 0.0) + r["weight"] * math.log(1 + (n - df + 0.5) / (df + 0.5))
    parts = []
    for field, boost in (("title", S.TITLE_PREFIX_BOOST), ("categories", S.CATEGORY_PREFIX_BOOST)):
        if field not in figures:
            continue
        named = F.col("term").isin(*worth[field]) if worth[field] else F.lit(False)
        weights = F.create_map(*(F.lit(x) for pair in worth[field].items() for x in pair)) if worth[field] else None
        value = F.coalesce(F.try_element_at(weights, F.col("term")), F.lit(0.0)) if worth[field] else F.lit(0.0)
        found = index.postings.where((F.col("field") == field) & (named | begins))
        parts.append(found.select(
            "id", "field", (value * _field_score(F.col("tf"), F.col("dl"), figures[field]["avgdl"])).alias("score"),
            F.when(begins, boost).otherwise(0.0).alias("boost")))
    if not parts:
        return spark.createDataFrame([], "id string, relevance double")
    hits = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def of(field: str, column: str, how) -> Column:
        return F.coalesce(how(F.when(F.col("field") == field, F.col(column))), F.lit(0.0))

    best = F.greatest(of("title", "score", F.sum), of("categories", "score", F.sum)) * 2
    boost = of("title", "boost", F.max) + of("categories", "boost", F.max)
    return hits.groupBy("id").agg(F.round(best + boost, 6).alias("relevance"))


def search_one(index: S.Index, catalog: DataFrame, request: Request) -> DataFrame:
    """The page of hits of one keyword request, with positions, relevance and the total."""
    hits = relevance(index, request.keyword).join(S.result_rows(catalog), "id")
    hits = hits.where(score_bounds(F.col("score"), request.min_score, request.max_score))
    if request.type is not None:
        hits = hits.where(F.col("type") == request.type)
    score, date = F.desc_nulls_last("score"), F.desc_nulls_last("published_at")
    order = {"Relevance": [F.desc("relevance"), score], "Date": [date, score]}.get(request.sort, [score, date])
    total = hits.agg(F.count("*").alias("total"))
    page = paginate(hits, [*order, F.asc("id")], request.page, request.page_size)
    return with_scalar(page, total).select("position", *RESULT_COLUMNS, "relevance", "total")
