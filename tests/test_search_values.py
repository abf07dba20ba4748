"""Relevance, pages and totals of searches on a small made-up catalog, against a plain version of the formula."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from contentlens.operators import index as index_tables
from contentlens.operators.index import build_postings, to_search_documents
from contentlens.operators.single_search import Request, open_index, search_one, write_index

WORDS = ["vista", "visa", "vistas", "garden", "gardens", "river", "rivers", "ox", "alpha", "alphabet", "été"]
CATEGORIES = ["travel", "travels", "Food", "garden tips", "news"]


def make_catalog():
    rng = random.Random(4)
    rows = []
    for i in range(60):
        title = " ".join(rng.choices(WORDS, k=rng.randint(1, 5))).capitalize()
        rows.append((f"p_{i:02}", "video" if i % 3 else "article", title, dt.datetime(2024, 1, 1 + i % 28),
                     rng.sample(CATEGORIES, rng.randint(0, 3)), "p", Decimal(rng.randint(0, 5000)) / 100))
    return rows


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def edits(a, b):
    """Optimal string alignment distance."""
    d = {(i, j): i or j for i in range(len(a) + 1) for j in range(len(b) + 1) if not i or not j}
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a), len(b)]


def field_scores(queries, field):
    """``field`` holds the terms of each document; BM25 over the terms similar to each query term."""
    lengths = {i: len(t) for i, t in field.items() if t}
    average = sum(lengths.values()) / len(lengths)
    frequency = {t: sum(t in ts for ts in field.values()) for ts in field.values() for t in ts}
    scores = {}
    for query in queries:
        budget = (0 if len(query) <= 2 else 1 if len(query) <= 5 else 2)
        similar = {t: 1 - edits(query, t) / min(len(query), len(t)) for t in frequency if edits(query, t) <= budget}
        similar = {t: w for t, w in similar.items() if w > 0}
        rarest = max((frequency[t] for t in similar), default=0)
        idf = math.log(1 + (len(lengths) - rarest + 0.5) / (rarest + 0.5))
        for i, terms in field.items():
            for t, weight in similar.items():
                if n := terms.count(t):
                    scores[i] = scores.get(i, 0) + weight * idf * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(terms) / average))
    return scores


def relevance(keyword, rows):
    titles, categories = {r[0]: words(r[2]) for r in rows}, {r[0]: r[4] for r in rows}
    # A category has length 1 whatever its document's other categories are.
    by_title = field_scores(dict.fromkeys(words(keyword)), titles)
    by_category = category_scores(keyword, categories)
    found = {}
    for i in titles:
        boost = 1.5 * any(t.startswith(keyword.lower()) for t in titles[i]) + any(c.startswith(keyword.lower()) for c in categories[i])
        if i in by_title or i in by_category or boost:
            found[i] = round(2 * max(by_title.get(i, 0), by_category.get(i, 0)) + boost, 6)
    return found


def category_scores(keyword, categories):
    held = {i: c for i, c in categories.items() if c}
    average = sum(map(len, held.values())) / len(held)
    budget = (0 if len(keyword) <= 2 else 1 if len(keyword) <= 5 else 2)
    frequency = {c: sum(c in cs for cs in held.values()) for cs in held.values() for c in cs}
    similar = {c: 1 - edits(keyword, c) / min(len(keyword), len(c)) for c in frequency if edits(keyword, c) <= budget}
    most = max((frequency[c] for c in similar), default=0)
    idf = math.log(1 + (len(held) - most + 0.5) / (most + 0.5))
    return {i: s for i, cs in held.items()
            if (s := sum(similar.get(c, 0) * idf * 2.2 / (1 + 1.2 * (0.25 + 0.75 / average)) for c in cs)) > 0}


REQUESTS = [  # keyword, type, sort, page, page size, lowest and highest score
    ("vista", None, "Relevance", 1, 5, None, None), ("vista", None, "Relevance", 2, 5, None, None), ("vitsa", "video", "Relevance", 1, 9, None, None),
    ("garden river", "Article", "Score", 1, 20, 10.0, 30.0), ("travel", None, "Date", 1, 7, None, 25.0), ("gar", None, "Relevance", 1, 50, None, None),
    ("Food", None, None, None, None, None, None), ("food", None, "Relevance", 1, 50, None, None), ("zebra", None, "Score", 1, 5, None, None),
    ("vista", None, "Score", 1, 5, 0.0, 0.001), ("été", None, "Relevance", 1, 5, None, None), ("alpha", None, "Score", 900, 20, None, None),
    ("ox!", "podcast", "Score", 1, 5, None, None), ("  ", None, "Score", 1, 5, None, None), (None, "video", "Score", 2, 4, None, None),
    ("Vista!", "video", "Score", 1, 5, 49.9, None),
]


@pytest.fixture(scope="module")
def tables(spark):
    rows = make_catalog()
    catalog = spark.createDataFrame(
        rows, "id string, type string, title string, published_at timestamp, categories array<string>, source_provider string, score decimal(10,2)")
    zero = F.lit(0).cast("bigint")
    catalog = catalog.select("*", *(zero.alias(c) for c in (
        "views", "likes", "duration_seconds", "reading_time_minutes", "reactions", "comments", "version")),
        F.lit("").alias("content_hash"), *(F.col("published_at").alias(c) for c in ("created_at", "updated_at")))
    requests = spark.createDataFrame(
        [(i, dt.datetime(2024, 2, 1, 0, i), *r) for i, r in enumerate(REQUESTS)],
        "request_id bigint, requested_at timestamp, keyword string, type string, sort string, page int, page_size int, min_score double, max_score double")
    return rows, catalog, requests


def expected(request, rows):
    """Filtered hits in order, with their relevance."""
    keyword, kind, sort, _, _, low, high = request
    found = relevance(keyword, rows) if (keyword or "").strip() else {r[0]: None for r in rows}
    hits = [r for r in rows if r[0] in found and (kind is None or r[1] == kind.lower())
            and (low is None or r[6] >= low) and (high is None or r[6] <= high)]
    keys = {"Relevance": lambda r: (-(found[r[0]] or 0), -r[6], r[0]), "Date": lambda r: (-r[3].timestamp(), -r[6], r[0])}
    hits.sort(key=keys.get(sort, lambda r: (-r[6], -r[3].timestamp(), r[0])))
    return [(r[0], found[r[0]]) for r in hits]


def test_a_stored_index_gives_the_same_pages(spark, tables, scratch):
    rows, catalog, _ = tables
    index = open_index(spark, write_index(build_postings(to_search_documents(catalog)), scratch))
    for request in REQUESTS:
        keyword, kind, sort, page, size, low, high = request
        if kind == "podcast" or not (keyword or "").strip() or page == 900:
            continue
        got = search_one(index, catalog, Request(keyword, kind and kind.lower(), sort or "Score", page or 1, size or 20, low, high)).collect()
        want, first = expected(request, rows), ((page or 1) - 1) * (size or 20)
        assert [(r.position, r.id, r.total) for r in sorted(got, key=lambda r: r.position)] == [
            (first + n + 1, d, len(want)) for n, (d, _) in enumerate(want[first : first + (size or 20)])]
        assert {r.id: r.relevance for r in got} == {r.id: pytest.approx(dict(want)[r.id], abs=2e-6) for r in got}


def test_postings_of_a_document_are_counted_in_one_of_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(index_tables, "TASK_DOCUMENTS", 10)
    docs = spark.createDataFrame([(f"d{i}", "river vista river garden") for i in range(60)], "id string, title string")
    rows = build_postings(docs, ("title",)).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.id, r.term, r.tf, r.dl) for r in rows) == sorted(
        (f"d{i}", term, tf, 4) for i in range(60) for term, tf in (("garden", 1), ("river", 2), ("vista", 1)))
    assert len({r.task for r in rows}) > 1 and len({(r.id, r.task) for r in rows}) == 60
