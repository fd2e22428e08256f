"""Reconciliation, field profile, run outcomes and the published table against plain Python and laws."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from chronotrack.operators.extract import run_report
from chronotrack.operators.flatten import flatten_tracks
from chronotrack.operators.profile import field_profile
from chronotrack.operators.reconciliation import landed_vs_staged
from chronotrack.plans import jobs, publishing, responses
from chronotrack.plans.tables import Tables
from chronotrack.spec import STAGING_SCHEMA
from tests.helpers import spark_rows


def test_field_profile_counts_documents(spark, sf0001):
    # Made-up documents: nested values, an odd key, and texts that are no document.
    rows = ['{"a": 1, "b": [{"c": null}, {"c": "x"}, 2.5]}', '{"a": "1", "É k": true}', '{"a": 1} junk', "[1]"]
    staging = spark.createDataFrame([(r, "f", None) for r in rows], STAGING_SCHEMA).withColumn(
        "loaded_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    got = {(r.path, r.json_type): (r.documents, r.share) for r in field_profile(staging).collect()}
    assert got == {("$.a", "number"): (1, 0.5), ("$.a", "string"): (1, 0.5), ("$.b", "array"): (1, 0.5),
                   ("$.b[*]", "object"): (1, 0.5), ("$.b[*]", "number"): (1, 0.5), ("$.b[*].c", "null"): (1, 0.5),
                   ("$.b[*].c", "string"): (1, 0.5), ("$.É k", "boolean"): (1, 0.5)}
    whole = field_profile(Tables(spark, sf0001).track_staging)
    assert whole.where("path = '$.id'").agg(F.sum("share")).first()[0] == pytest.approx(1.0)


def test_run_outcomes_add_up(spark, sf0001):
    outcomes = jobs.daily_run_outcomes(spark, sf0001)
    report = responses.run_report(spark, sf0001)
    assert spark_rows(outcomes, report.columns) == spark_rows(report)
    tracks = {r.page_id: r.n for r in responses.enrich_run_tracks(spark, sf0001).groupBy("page_id").agg(
        F.count_distinct("track_id").alias("n")).collect()}
    for r in outcomes.collect():
        counts = [r.new_tracks, r.changed_tracks, r.unchanged_tracks, r.stale_tracks]
        if r.status == "landed":
            assert sum(counts) == tracks[r.page_id] and r.absent_tracks >= 0
        else:
            assert counts == [None] * 4


def test_documents_are_parsed_once_to_check_their_lengths(spark, capsys):
    # A made-up document whose name is longer than the table allows.
    staged = spark.createDataFrame([(json.dumps({"id": "a", "name": "x" * 256}),)], "raw string")
    over = flatten_tracks(staged, keep=()).where(F.size(publishing.exceeded_limits()) > 0)
    assert over.count() == 1
    over.explain()
    assert capsys.readouterr().out.count("parseJson") == 1


def test_landed_files_hold_the_enriched_tracks(spark, sf0001):
    listing = jobs.land_run_files(spark, sf0001).collect()
    expected = defaultdict(list)
    for r in responses.enrich_run_tracks(spark, sf0001).orderBy("page_id", "album_pos", "track_pos").collect():
        expected[r.page_id].append((r.track_id, r.track_name, r.album_id, r.popularity))
    assert sum(len(v) for v in expected.values()) > 0 and len(listing) == len(expected)


def test_album_history_opens_versions_where_values_change(spark, sf001):
    seen = {}
    for r in Tables(spark, sf001).album_details.orderBy("capture_id").collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        seen[r.album_id, r.fetched_at] = (body.get("name"), body.get("release_date"), body.get("album_type"), body.get("popularity", 0))
    expected, last = [], {}
    for (album, at), values in sorted(seen.items()):
        if last.get(album) != values:
            expected.append((album, at, values[0], values[3]))
        last[album] = values
    rows = responses.album_dimension_history(spark, sf001).collect()
    assert sorted((r.album_id, r.effective_start_timestamp, r.album_name, r.popularity) for r in rows) == expected
    assert sum(r.is_current_flag for r in rows) == len(last)


def test_runs_whose_page_lists_no_array_fail(spark, sf0001):
    t = Tables(spark, sf0001)
    bodies = ['{"albums": {"items": []}}', '{"albums": {}}', "cut off", '{"albums": {"items": 3}}']
    pages = spark.createDataFrame(list(enumerate(bodies)), "page_id long, body string").withColumn(
        "batch_ts", F.lit("2024-03-01 07:00:00").cast("timestamp_ntz"))
    found = run_report(pages, t.album_details, t.album_track_pages).orderBy("page_id").collect()
    assert [r.status for r in found] == ["empty", "failed", "failed", "failed"]
