"""Details beside the row hash: refreshed rows, credits over time, and odd items of track pages."""

import json
from collections import defaultdict

from pyspark.sql import functions as F

from chronotrack.operators import extract, scd2
from chronotrack.operators.details import UNHASHED
from chronotrack.plans import jobs, responses
from chronotrack.plans.tables import Tables
from tests.helpers import spark_rows


def test_refresh_changes_only_the_details_of_unchanged_tracks(spark, sf001):
    t = Tables(spark, sf001)
    got = {r.track_sk: r for r in jobs.refresh_untracked_details(spark, sf001).collect()}
    merged = {r.track_sk: r for r in jobs.scd2_merge_staging(spark, sf001).collect()}
    incoming = scd2.incoming_latest(t.track_staging)
    newer = scd2.classify(t.track_dim, incoming).where("label = 'unchanged' and incoming_loaded_at > current_start")
    details = {r.current_sk: r for r in newer.join(incoming.select("track_id", *UNHASHED), "track_id").collect()}
    assert details and got.keys() == merged.keys()
    for sk, row in got.items():
        for column in set(row.asDict()) - {"created_at", "updated_at"}:
            source = details[sk] if sk in details and column in UNHASHED else merged[sk]
            assert row[column] == source[column]


def test_credits_equal_plain_python(spark, sf0001):
    loads = defaultdict(dict)
    for r in Tables(spark, sf0001).track_staging.collect():
        doc = json.loads(r.raw)
        if doc.get("id") is not None:
            loads[doc["id"]][r.loaded_at] = max(r.raw.encode(), loads[doc["id"]].get(r.loaded_at, b""))
    expected = []
    for track, by_time in loads.items():
        times, open_rows = sorted(by_time), {}
        for at in times:
            now = {}
            for place, artist in enumerate(json.loads(by_time[at]).get("artists") or []):
                if artist.get("id") is not None:
                    now.setdefault(artist["id"], ("featured" if place else "primary", artist.get("name")))
            for artist, (start, role, name) in list(open_rows.items()):
                if now.get(artist, (None,))[0] != role:
                    expected.append((track, artist, start, at, role, name, False))
                    del open_rows[artist]
            for artist, (role, name) in now.items():
                open_rows.setdefault(artist, (at, role, name))
        expected += [(track, artist, start, None, role, name, True) for artist, (start, role, name) in open_rows.items()]
    got = jobs.artist_credit_history(spark, sf0001).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_items_that_are_no_objects_are_passed_over(spark, sf0001):
    t = Tables(spark, sf0001)
    # Made up: a null, a number and a text before the tracks of every page.
    odd = t.album_track_pages.withColumn("body", F.regexp_replace("body", r'"items": ?\[\{', '"items": [null, 5, "x", {'))
    assert odd.where("contains(body, 'null, 5')").count() > 0
    pages = t.release_pages, t.album_details
    want = responses.enrich_run_tracks(spark, sf0001)
    got = extract.enriched_tracks(*pages, odd)
    assert spark_rows(got.withColumn("track_pos", F.col("track_pos") - 3)) == spark_rows(want)
    assert spark_rows(extract.run_report(*pages, odd)) == spark_rows(responses.run_report(spark, sf0001))
    assert spark_rows(extract.enriched_documents(*pages, odd).select("page_id", "raw")) == spark_rows(
        extract.enriched_documents(*pages, t.album_track_pages).select("page_id", "raw"))


def test_timeline_of_the_catalog_runs(spark, sf0001):
    """The one-pass history behind the timeline is what merging run by run leaves."""
    one_by_one = jobs.daily_catalog_run(spark, sf0001)
    columns = [c for c in one_by_one.columns if c not in ("created_at", "updated_at")]
    assert spark_rows(one_by_one, columns) == spark_rows(jobs.catalog_history(Tables(spark, sf0001)), columns)
    assert jobs.track_album_timeline(spark, sf0001).where("album_version is not null").count() > 0
