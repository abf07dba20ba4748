"""Feed ingest, fingerprints, change detection and the sync job.

Feed pages here are made up for the tests: small JSON and XML bodies with the dirty
cases the providers send (odd key case, bad durations and dates, truncated pages).
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from contentlens.operators import changes as C
from contentlens.operators import ingest as I
from contentlens.plans import feed_jobs as FJ
from contentlens.sources import sinks

T0 = dt.datetime(2024, 3, 20, 12, 0, 0)


def _pages(spark, bodies):
    rows = [(i, T0 + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id bigint, fetched_at timestamp, body string")


def _item(**kw):
    base = {"id": "v1", "title": "Good title", "type": "video",
            "metrics": {"views": 1000, "likes": 10, "duration": "3:20"},
            "published_at": "2024-03-01T10:00:00Z", "tags": ["a", "b"]}
    base.update(kw)
    return base


def _json_page(items, ascii_only=True):
    return json.dumps({"contents": items, "pagination": {"total": 120, "page": 1, "per_page": 50}},
                      ensure_ascii=ascii_only)


def _by_position(df):
    return {r["position"]: r for r in df.collect()}


def test_json_items_map_and_validate(spark):
    items = [
        _item(),
        {"ID": "v2", "Title": "Caps keys", "Type": "article", "Metrics": {"Views": 5, "Likes": 1, "Duration": "0:75"},
         "Published_At": "2024-03-01", "Tags": ["x"]},
        _item(id="v3", metrics={"views": 1, "likes": 1, "duration": "1:02:03"}),
        _item(id="v4", metrics={"views": 1, "likes": 1, "duration": "ab:cd"}),
        _item(id="v5", published_at="not a date"),
        _item(id="v6", published_at="2030-01-01T00:00:00Z", metrics={"views": -5, "likes": 1, "duration": "1:00"}),
        _item(id=None, tags=[]),
        _item(id="v8", title="x" * 501),
        _item(id="v9", title="\U0001F600" * 250),
        _item(id="v10", published_at="2024-03-01T10:00:00.5+02:00", title="Cañón"),
    ]
    out = _by_position(I.ingest_json_feed(_pages(spark, [_json_page(items, ascii_only=False)])))
    assert out[0]["accepted"] and out[0]["duration_seconds"] == 200 and out[0]["categories"] == ["a", "b"]
    assert out[0]["type"] == "video" and out[0]["source_provider"] == "provider1"
    assert out[1]["accepted"] and out[1]["source_id"] == "v2" and out[1]["type"] == "video"
    assert out[1]["duration_seconds"] == 75 and out[1]["published_at"] == dt.datetime(2024, 3, 1)
    for pos in (2, 3, 4):
        assert out[pos]["error_count"] == 1 and out[pos]["errors"][0].startswith("Mapping error:")
        assert out[pos]["published_at"] is None and out[pos]["views"] is None
    assert out[5]["errors"] == ["PublishedAt: must not be in the future", "Views: must not be negative"]
    assert out[6]["errors"] == ["SourceId: must not be empty", "Categories: must contain at least one category"]
    assert out[7]["error_count"] == 1 and out[7]["errors"][0].startswith("Title")
    # 250 emoji are 500 UTF-16 units: exactly at the limit.
    assert out[8]["accepted"]
    assert out[9]["accepted"] and out[9]["published_at"] == dt.datetime(2024, 3, 1, 8, 0, 0, 500000)
    assert out[9]["title"] == "Cañón"


def test_unreadable_json_pages_are_feed_rejects(spark):
    bodies = [_json_page([_item()]), '{"contents": [{"id": "v1", "tit', "<html>502 Bad Gateway</html>"]
    out = I.ingest_json_feed(_pages(spark, bodies))
    bad = out.where(F.col("position").isNull()).collect()
    assert sorted(r["page_id"] for r in bad) == [1, 2]
    assert all((not r["accepted"]) and r["error_count"] == 1 and r["stage"] == "feed" for r in bad)
    rejects = I.split_rejects(out).collect()
    assert sorted(r["page_id"] for r in rejects) == [1, 2]


def _xml_page(items_xml, decl=True):
    head = '<?xml version="1.0" encoding="utf-8"?>' if decl else ""
    return (f"{head}<feed><items>{items_xml}</items>"
            "<meta><total_count>7</total_count><current_page>1</current_page><items_per_page>50</items_per_page></meta></feed>")


def test_xml_items_route_by_type(spark):
    items = (
        "<item><id>v1</id><headline>Tom &amp; Jerry &lt;3</headline><type>VIDEO</type>"
        "<publication_date>2024-03-01T00:00:00Z</publication_date><stats><views>10</views><likes>2</likes>"
        "<duration>12:30</duration></stats><categories><category>b</category><category>a</category></categories></item>"
        "<item><id>a1</id><headline>An article</headline><type>article</type>"
        "<publication_date>2024-02-01</publication_date><stats><reading_time>4</reading_time>"
        "<reactions>100</reactions></stats><categories><category>c</category></categories></item>"
        "<item><id>p1</id><headline>Pod</headline><type>podcast</type>"
        "<publication_date>2024-02-01</publication_date><stats/><categories><category>c</category></categories></item>"
        "<item><id>v2</id><headline>No duration</headline><type> video</type>"
        "<publication_date>2024-02-01</publication_date><stats><views>1</views></stats>"
        "<categories><category>c</category></categories></item>"
        "<item><id>v3</id><headline>Missing stats</headline><type>video</type>"
        "<publication_date>2024-02-01</publication_date><stats><views>1</views></stats>"
        "<categories><category>c</category></categories></item>"
    )
    out = _by_position(I.ingest_xml_feed(_pages(spark, [_xml_page(items), _xml_page(items, decl=False)[:60]])))
    assert out[0]["accepted"] and out[0]["title"] == "Tom & Jerry <3" and out[0]["categories"] == ["b", "a"]
    assert out[0]["type"] == "video" and out[0]["duration_seconds"] == 750 and out[0]["reading_time_minutes"] is None
    assert out[1]["accepted"] and out[1]["type"] == "article" and out[1]["comments"] == 0
    assert out[1]["views"] is None and out[1]["reading_time_minutes"] == 4
    assert out[2]["errors"][0].startswith("Mapping error:") and out[2]["error_count"] == 1
    assert out[3]["errors"][0].startswith("Mapping error:")
    # A missing duration reads 00:00, which validation then refuses.
    assert out[4]["errors"] == ["Duration: must be greater than zero"] and out[4]["likes"] == 0
    assert out[None]["stage"] == "feed" and out[None]["page_id"] == 1


def _envelope(items):
    return json.dumps({"items": items, "pagination": {"totalItems": len(items), "currentPage": 1, "pageSize": 50},
                       "provider": {"providerId": "provider1"}, "errors": []})


def test_canonical_envelopes_lenient_and_strict(spark):
    video = {"type": "video", "id": "v1", "title": "T", "publishedAt": "2024-03-01T00:00:00Z", "categories": ["a"],
             "sourceProvider": "provider1", "transformedAt": "2024-03-02T00:00:00Z",
             "metrics": {"views": 1, "likes": 1, "duration": "PT1H23M27S"}}
    env0 = _envelope([video, dict(video, id="v2", type="Video"),
                      dict(video, id="v3", metrics={"views": 1, "likes": 1, "duration": ""}),
                      dict(video, id="v4", metrics={"views": 1, "likes": 1, "duration": "P1DT2.5S"}),
                      dict(video, id="v5", metrics={"views": 1, "likes": 1, "duration": "soon"})])
    env1 = _envelope([dict(video, id="v6"), dict(video, id="x", type="podcast")])
    envs = spark.createDataFrame([(0, T0, env0), (1, T0, env1), (2, T0, '{"items": [')],
                                 "envelope_id bigint, received_at timestamp, body string")
    lenient = {(r["envelope_id"], r["position"]): r for r in I.ingest_canonical_feed(envs).collect()}
    assert sorted(lenient) == [(0, 0), (0, 2), (0, 3), (0, 4), (1, 0)]
    assert lenient[(0, 0)]["duration_seconds"] == 5007
    assert lenient[(0, 2)]["duration_seconds"] == 0
    assert lenient[(0, 3)]["duration_seconds"] == 86402
    assert lenient[(0, 4)]["duration_seconds"] is None
    strict = {(r["envelope_id"], r["position"]) for r in I.ingest_canonical_feed_strict(envs).collect()}
    assert strict == {(0, 0), (0, 1), (0, 2), (0, 3), (0, 4)}
    assert {r["envelope_id"] for r in I.canonical_feed_rejects(envs, strict=True).collect()} == {1, 2}
    assert {r["envelope_id"] for r in I.canonical_feed_rejects(envs).collect()} == {2}


def test_accepted_plus_rejects_cover_all_items(spark, sf001):
    ingested = FJ._ingested(spark, sf001)
    items = ingested.where(F.col("position").isNotNull()).count()
    accepted = ingested.where("accepted").count()
    rejected = FJ.split_rejects(spark, sf001).where(F.col("position").isNotNull()).count()
    assert accepted + rejected == items


def test_fingerprint_sees_content_only(spark):
    rows = spark.createDataFrame(
        [("v1", "video", "T", T0, ["a", "b"], "provider1", 1, 2, 3, None, None, None),
         ("v1", "video", "T", T0, ["b", "a"], "provider1", 1, 2, 3, None, None, None),
         ("v1", "video", "t", T0, ["a", "b"], "provider1", 1, 2, 3, None, None, None),
         ("v1", "video", "T ", T0, ["a", "b"], "provider1", 1, 2, 3, None, None, None),
         ("v1", "video", "T", T0, ["a", "b"], "provider1", 1, 2, 3, None, None, None)],
        "source_id string, type string, title string, published_at timestamp, categories array<string>, "
        "source_provider string, views bigint, likes bigint, duration_seconds bigint, reading_time_minutes bigint, "
        "reactions bigint, comments bigint",
    )
    hashes = [r[0] for r in rows.select(C.fingerprint(rows)).collect()]
    assert all(len(h) == 64 and h == h.lower() for h in hashes)
    assert hashes[0] == hashes[4]
    assert len(set(hashes[:4])) == 4


def test_write_canonical_feed_round_trips(spark, sf001, scratch):
    accepted = FJ._accepted(spark, sf001)
    items = sinks.canonical_item_json(accepted)
    path = sinks.write_canonical_envelopes(items, os.path.join(scratch, "envelopes"))
    envs = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("envelope_id"), F.lit(T0).cast("timestamp").alias("received_at"),
        F.col("value").alias("body"))
    back = I.ingest_canonical_feed(envs)
    cols = ["source_id", "source_provider", "type", "title", "published_at", "categories", *I.METRIC_COLUMNS]
    want = accepted.select(*cols)
    got = back.select(*cols)
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_sync_twice_changes_nothing(spark, sf0001, scratch):
    from contentlens.plans import sync as SY
    from contentlens.session import load_table

    json_pages = load_table(spark, sf0001, "json_feed")
    xml_pages = load_table(spark, sf0001, "xml_feed")
    catalog = load_table(spark, sf0001, "content_catalog")
    first = SY.run_sync(spark, json_pages, xml_pages, catalog, os.path.join(scratch, "one"), "b1")
    assert first.catalog.count() == first.catalog.select("id").distinct().count()
    second = SY.run_sync(spark, json_pages, xml_pages, first.catalog, os.path.join(scratch, "two"), "b2")
    kinds = {r["change_type"] for r in spark.read.parquet(os.path.join(scratch, "two", "changes")).collect()}
    assert kinds == {"None"}
    assert second.change_log.count() == 0
    cols = [c for c in first.catalog.columns]
    assert first.catalog.select(*cols).exceptAll(second.catalog.select(*cols)).count() == 0


def test_sync_conflict_fails_and_writes_no_catalog(spark, scratch):
    from contentlens.plans import sync as SY

    catalog = spark.createDataFrame([], "id string, type string, title string, published_at timestamp, "
                                        "categories array<string>, source_provider string, metrics string, "
                                        "score decimal(10,2), content_hash string, version bigint, "
                                        "created_at timestamp, updated_at timestamp")
    pages = _pages(spark, [_json_page([_item(), _item(title="Other title")])])
    xml = _pages(spark, [_xml_page("")])
    with pytest.raises(SY.SyncConflict):
        SY.run_sync(spark, pages, xml, catalog, os.path.join(scratch, "c"), "b1")
    assert not os.path.exists(os.path.join(scratch, "c", "catalog"))
    runs = spark.read.parquet(os.path.join(scratch, "c", "audit", "sync_runs")).collect()
    assert len(runs) == 1 and runs[0]["is_successful"] is False


def test_detect_changes_against_hand_built_catalog(spark, scratch):
    stored = spark.createDataFrame(
        [("provider1_v1", "video", "Good title", dt.datetime(2024, 3, 1, 10), ["a", "b"], "provider1",
          '{"Views":1000,"Likes":10,"Duration":"00:03:20"}', 1, "h", 3, T0, T0),
         ("provider1_v2", "video", "Good title", dt.datetime(2024, 3, 1, 10), ["b", "a"], "provider1",
          '{"Views":1000,"Likes":10,"Duration":"00:03:20"}', 1, "h", 1, T0, T0)],
        "id string, type string, title string, published_at timestamp, categories array<string>, "
        "source_provider string, metrics string, score int, content_hash string, version bigint, "
        "created_at timestamp, updated_at timestamp",
    ).withColumn("score", F.col("score").cast("decimal(10,2)"))
    pages = _pages(spark, [_json_page([_item(id="v1"), _item(id="v2"), _item(id="v3"), _item(id="v3")])])
    xml = _pages(spark, [_xml_page("")])
    ingested = I.ingest_both(pages, xml)
    from contentlens.plans.sync import plan_changes

    changes = plan_changes(ingested, stored)
    kinds = {r["id"]: (r["change_type"], r["previous_version"]) for r in C.detect_changes(changes).collect()}
    assert kinds == {"provider1_v1": ("None", 3), "provider1_v2": ("Updated", 1), "provider1_v3": ("Created", None)}
    fields = [(r["ordinal"], r["field"], r["significant"]) for r in C.diff_fields(changes).collect()]
    assert fields[0] == (1, "Categories", True)
    assert [f for _, f, _ in fields] == ["Categories", "Score"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("strict", [False, True])
def test_canonical_feed_matches_expected_sql(spark, folder, strict):
    from compare import assert_same, duck
    from conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    job = FJ.ingest_canonical_feed_strict if strict else FJ.ingest_canonical_feed
    sql = FJ.INGEST_CANONICAL_FEED_STRICT_SQL if strict else FJ.INGEST_CANONICAL_FEED_SQL
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_feed_matches_expected_sql(spark, folder):
    from compare import assert_same, duck
    from conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    assert_same(FJ.ingest_json_feed(spark, data_dir), duck(data_dir), FJ.INGEST_JSON_FEED_SQL)


FEED_SQL_CASES = [
    ("ingest_xml_feed", FJ.ingest_xml_feed, FJ.INGEST_XML_FEED_SQL),
    ("union_providers", FJ.union_providers, FJ.UNION_PROVIDERS_SQL),
    ("find_duplicate_keys", FJ.find_duplicate_keys, FJ.FIND_DUPLICATE_KEYS_SQL),
    ("split_rejects", FJ.split_rejects, FJ.SPLIT_REJECTS_SQL),
    ("fingerprint_content", FJ.fingerprint_content, FJ.FINGERPRINT_CONTENT_SQL),
    ("to_catalog_rows", FJ.to_catalog_rows, FJ.TO_CATALOG_ROWS_SQL),
    ("detect_changes", FJ.detect_changes, FJ.DETECT_CHANGES_SQL),
    ("insert_new", FJ.insert_new, FJ.INSERT_NEW_SQL),
    ("update_existing", FJ.update_existing, FJ.UPDATE_EXISTING_SQL),
    ("upsert_catalog", FJ.upsert_catalog, FJ.UPSERT_CATALOG_SQL),
    ("sync_catalog", FJ.sync_catalog, FJ.SYNC_CATALOG_SQL),
    ("build_item_events", FJ.build_item_events, FJ.BUILD_ITEM_EVENTS_SQL),
    ("build_batch_events", FJ.build_batch_events, FJ.BUILD_BATCH_EVENTS_SQL),
    ("sync_summary", FJ.sync_summary, FJ.SYNC_SUMMARY_SQL),
    ("diff_fields", FJ.diff_fields, FJ.DIFF_FIELDS_SQL),
    ("build_change_log", FJ.build_change_log, FJ.BUILD_CHANGE_LOG_SQL),
    ("ingest_report", FJ.ingest_report, FJ.INGEST_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", FEED_SQL_CASES, ids=[c[0] for c in FEED_SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_jobs_match_expected_sql(spark, folder, name, job, sql):
    from compare import assert_same, duck
    from conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_upsert_does_not_parse_pages_again(spark, sf0001):
    files = FJ.upsert_catalog(spark, sf0001).inputFiles()
    assert any("content_catalog" in f for f in files) and not any("_feed.parquet" in f for f in files)
