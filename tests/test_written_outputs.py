"""Jobs leave the tables they promise: read back what each one wrote."""

from __future__ import annotations

import json
import os

import pytest

from contentlens.plans import catalog_jobs, feed_jobs
from contentlens.session import child_names, load_table, state_root


def run_and_find(spark, job, data_dir):
    """The job's result and the folder that this call wrote."""
    root = os.path.join(state_root(spark), job.__name__)
    before = set(child_names(spark, root))
    result = job(spark, data_dir)
    (new,) = set(child_names(spark, root)) - before
    return result, os.path.join(root, new)


@pytest.mark.parametrize("job", [catalog_jobs.rescore_all, catalog_jobs.rescore_drifted, catalog_jobs.rescore_daily])
def test_rescoring_takes_effect(spark, sf0001, job):
    result, out = run_and_find(spark, job, sf0001)
    scores = {r["id"]: r["new_score"] for r in result.collect()}
    old = {r["id"]: r for r in load_table(spark, sf0001, "content_catalog").collect()}
    new = {r["id"]: r for r in spark.read.parquet(os.path.join(out, "catalog")).collect()}
    assert scores and new.keys() == old.keys()
    for key, row in new.items():
        assert row["score"] == scores.get(key, old[key]["score"])
        assert row["version"] == old[key]["version"] + (key in scores)
    (event,) = spark.read.parquet(os.path.join(out, "events")).collect()
    event = json.loads(event["value"])
    assert (event["change_type"], event["source_provider"]) == ("ScoreUpdated", "TimeService")
    assert sorted(event["content_ids"]) == sorted(scores)


def test_daily_rescoring_writes_its_summary(spark, sf0001):
    result, out = run_and_find(spark, catalog_jobs.rescore_daily, sf0001)
    assert spark.read.parquet(os.path.join(out, "summary")).first()["processed"] == result.count()


@pytest.mark.parametrize("job", [feed_jobs.ingest_json_feed, feed_jobs.ingest_xml_feed])
def test_feeds_write_canonical_rows_and_rejects(spark, sf0001, job):
    result, out = run_and_find(spark, job, sf0001)
    assert spark.read.parquet(os.path.join(out, "canonical")).count() == result.where("accepted").count()
    assert spark.read.parquet(os.path.join(out, "rejects")).count() == result.where("not accepted").count()


@pytest.mark.parametrize("job, table", [(feed_jobs.build_change_log, "change_log"), (feed_jobs.sync_summary, "sync_runs")])
def test_audit_rows_are_written(spark, sf0001, job, table):
    result, out = run_and_find(spark, job, sf0001)
    assert result.count() and spark.read.parquet(os.path.join(out, table)).count() == result.count()
