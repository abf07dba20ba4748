"""Catalog, scoring and monitoring jobs against SQL stating their expected results."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from contentlens.plans import catalog_jobs as J

CASES = [
    ("read_catalog", J.read_catalog, J.READ_CATALOG_SQL),
    ("score_content", J.score_content, J.SCORE_CONTENT_SQL),
    ("score_freshness", J.score_freshness, J.SCORE_FRESHNESS_SQL),
    ("rescore_all", J.rescore_all, J.RESCORE_ALL_SQL),
    ("rescore_drifted", J.rescore_drifted, J.RESCORE_DRIFTED_SQL),
    ("rescore_daily", J.rescore_daily, J.RESCORE_DAILY_SQL),
    ("rescore_since", J.rescore_since, J.RESCORE_SINCE_SQL),
    ("rescore_summary", J.rescore_summary, J.RESCORE_SUMMARY_SQL),
    ("apply_freshness_decay", J.apply_freshness_decay, J.APPLY_FRESHNESS_DECAY_SQL),
    ("threshold_crossings", J.threshold_crossings, J.THRESHOLD_CROSSINGS_SQL),
    ("update_scores", J.update_scores, J.UPDATE_SCORES_SQL),
    ("check_constraints", J.check_constraints, J.CHECK_CONSTRAINTS_SQL),
    ("catalog_counts", J.catalog_counts, J.CATALOG_COUNTS_SQL),
    ("find_stale_content", J.find_stale_content, J.FIND_STALE_CONTENT_SQL),
    ("recent_activity", J.recent_activity, J.RECENT_ACTIVITY_SQL),
    ("recent_catalog_updates", J.recent_catalog_updates, J.RECENT_CATALOG_UPDATES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, folder, name, job, sql):
    import os

    from conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_drifted_scores_are_read_from_what_was_written(spark, sf0001):
    files = J.rescore_drifted(spark, sf0001).inputFiles()
    assert files and not any("content_catalog" in f for f in files)


def test_stored_metrics_are_parsed_once_a_row(spark, sf0001):
    plan = J.read_catalog(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(") == 1
