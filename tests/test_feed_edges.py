"""Odd but readable feed pages, caps that must not exist, and one event per run.  All rows are made up."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from contentlens.functions.metrics import decode_stored_metrics
from contentlens.functions.text import is_blank
from contentlens.operators.events import build_batch_events
from contentlens.operators.ingest import canonical_feed_rejects, ingest_canonical_feed, ingest_canonical_feed_strict
from contentlens.sources.feeds import read_json_pages, read_xml_pages

PAGES = "page_id long, fetched_at timestamp, body string"
ITEM = '{"id": "v1", "title": "A title"}'
FEED = "<feed><items><item><id>v1</id></item></items><meta><total_count>1</total_count></meta></feed>"


def _pages(spark, reader, bodies):
    rows = reader(spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], PAGES)).collect()
    return {i: [(r.page_ok, r.position, r.raw_id) for r in rows if r.page_id == i] for i in range(len(bodies))}


def test_json_pages_lose_no_element(spark):
    found = _pages(spark, read_json_pages, [
        f'{{"contents": [{ITEM}, 7, {ITEM}]}}', f'{{"contents": [{ITEM}], "x": 1, "x": 2}}', f'{{"contents": [{ITEM}',
        f'{{"contents": [{ITEM}]}} text', f'{{"contents": [{ITEM}]}} {{"contents": []}}',
    ])
    assert found[0] == [(True, 0, "v1"), (True, 1, None), (True, 2, "v1")]
    assert found[1] == [(True, 0, "v1")]
    assert found[2] == found[3] == found[4] == [(False, None, None)]


def test_xml_pages_are_judged_by_well_formedness(spark):
    found = _pages(spark, read_xml_pages, [
        FEED, "﻿" + FEED, f"<?xml version='1.0'?><!-- a > b --> {FEED} <!-- end -->\n", FEED + "text", FEED[:-9], FEED + FEED,
        f"<!DOCTYPE feed [<!ELEMENT feed ANY>]>\n{FEED}", f"<!DOCTYPE feed>{FEED}",
    ])
    assert [i for i in found if found[i][0][0]] == [0, 1, 2, 6, 7]
    assert all(found[i] == [(True, 0, "v1")] for i in (0, 1, 2, 6, 7))


def test_envelopes_lose_no_item(spark):
    item = '{"type": "video", "id": "v"}'
    bodies = [f'{{"items": [{item}, 7, {item}]}}', f'{{"items": [{item}, {{"id": "x"}}]}}', f'{{"items": [{item}]}}', "{", '{"items": 5}']
    envelopes = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], "envelope_id long, received_at timestamp, body string")

    def places(rows):
        return sorted((r.envelope_id, r.position) for r in rows.collect())

    assert places(ingest_canonical_feed(envelopes)) == [(0, 0), (0, 2), (1, 0), (2, 0)]
    assert places(ingest_canonical_feed_strict(envelopes)) == [(2, 0)]
    assert sorted(r.envelope_id for r in canonical_feed_rejects(envelopes, strict=True).collect()) == [0, 1, 3]


def test_repeated_metrics_keys_spoil_nothing(spark):
    texts = ['{"Views": 5, "Views": 6, "Likes": "5", "Duration": "01:02:03"}', '{"Views": 5, "Likes": 2} x', '{"Views": 5, "views": 1}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    metrics = decode_stored_metrics(F.col("t"), F.lit("video"))
    got = rows.select(*(metrics[c] for c in ("views", "likes", "duration_seconds"))).collect()
    assert [tuple(r) for r in got] == [(6, 0, 3723), (0, 0, 0), (5, 0, 0)]


def test_unicode_white_space_is_blank(spark):
    texts = {"　": True, " \t\n": True, "": True, None: True, "　x": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_blank(F.col("t")).alias("b")).collect()
    assert {r.t: r.b for r in rows} == texts


def test_one_event_per_run_whatever_its_size(spark):
    changes = spark.range(120_000).select(
        F.col("id").cast("string").alias("id"), F.lit("Created").alias("change_type"), F.lit("p").alias("new_source_provider")
    )
    assert [r.n_ids for r in build_batch_events(changes, "run").select("n_ids").collect()] == [120_000]
