"""History, retries, audits, scorer comparison and lost changes against SQL and hand-worked rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from contentlens.operators import history, read_side, reports
from contentlens.operators.changes import compare_change_rules
from contentlens.session import load_table


def _at(minute):
    return dt.datetime(2024, 3, 1, minute // 60, minute % 60)


def test_history_of_a_busy_content_has_no_gaps_between_ranges(spark):
    events = [(f"e{i}", "busy", "Updated", _at(i)) for i in range(600)] + [("x", "busy", "Deleted", _at(700)), ("y", "calm", "Created", _at(3))]
    rows = spark.createDataFrame(events, "event_id string, content_id string, change_type string, event_timestamp timestamp")
    rows = rows.unionByName(rows.limit(50)).withColumns({
        c: F.lit(None).cast("string") for c in ("content_type", "title", "score", "published_at", "categories", "source_provider", "content_hash")})
    got = sorted((r.content_id, r.valid_from, r.valid_to) for r in history.build_content_history(rows).collect())
    assert got == [*(("busy", _at(i), _at(i + 1 if i < 599 else 700)) for i in range(600)), ("calm", _at(3), None)]


def test_retry_list_counts_failures_since_the_last_success(spark):
    def row(i, ok, item="a", target="index", error=None):
        return i, f"b{i}", target, item, ok, error, _at(i // 2)  # two writes share each minute

    rows = [row(0, False), row(1, True), row(2, None), row(3, False, error=" "), row(4, False, "b"), row(5, True, "b"), row(6, True, target="catalog")]
    outcomes = spark.createDataFrame(
        rows, "outcome_id long, batch_id string, target string, content_id string, ok boolean, error string, written_at timestamp")
    assert [tuple(r) for r in reports.build_retry_list(outcomes).collect()] == [("index", "a", 2, _at(1), "b3", " ")]


def test_a_repaired_serving_table_passes_the_audit(spark, sf0001):
    catalog, serving = load_table(spark, sf0001, "content_catalog"), load_table(spark, sf0001, "serving_rows")
    assert read_side.audit_read_models(catalog, serving).count()
    repaired = catalog.select(*[F.col(c).cast(serving.schema[c].dataType) for c in serving.columns if c != "refreshed_at"],
                              F.lit("2024-03-31 01:00:00").cast("timestamp").alias("refreshed_at"))
    assert read_side.audit_read_models(catalog, repaired).count() == 0


def test_change_rules_compare_the_callers_fields(spark):
    old = {"type": "video", "title": "A", "views": 1, "likes": None}
    rows = [("same", "None", {}), ("views", "Updated", {"views": 2}), ("title", "Updated", {"title": "a"}), ("new", "Created", {})]
    changes = spark.createDataFrame(
        [(i, kind, *{**old, **new}.values(), *(None if kind == "Created" else v for v in old.values()), 3.5, 1.0) for i, kind, new in rows],
        "id string, change_type string, new_type string, new_title string, new_views int, new_likes int, "
        "old_type string, old_title string, old_views int, old_likes int, new_score double, old_score double")
    got = {r.id: tuple(r)[1:] for r in compare_change_rules(changes, ("title", "views"), ("title",)).collect()}
    assert {i: v[:2] for i, v in got.items()} == {
        "same": ("None", "None"), "views": ("Updated", "None"), "title": ("Updated", "Updated"), "new": ("Created", "Created")}
    assert {i for i, v in got.items() if v[2] is not None} == {"views"} and float(got["views"][2]) == 2.5
    assert {r.change_a for r in compare_change_rules(changes, (), ()).collect()} == {"None", "Created"}
