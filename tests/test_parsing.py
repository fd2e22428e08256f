"""Edge cases of parsing, flattening, dates, stamps and file verdicts.

All documents and lines here are made up for the test, including the broken ones.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from chronotrack.functions import release_date, release_date_form
from chronotrack.functions.json import json_state, parse_document
from chronotrack.operators import extract
from chronotrack.operators.flatten import flatten_tracks
from chronotrack.spec import STAGING_SCHEMA

T0 = dt.datetime(2024, 1, 1, 7)


def staged(spark, docs):
    return spark.createDataFrame([(json.dumps(d), "f", T0) for d in docs], STAGING_SCHEMA)


def test_single_object_rule(spark):
    lines = ['{"a": 1}', ' {"a": 1} ', '{"a":1} junk', '{"a":1}{"a":2}', '42', '[1]', '"s"',
             '{"a":1,"a":2}', '{"b":{"c":1,"c":2}}', '{"id":', '{"a":1}, {"b":2}']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.ok for r in df.select(parse_document(F.col("line")).isNotNull().alias("ok")).collect()]
    assert got == [True, True] + [False] * 9


def test_artist_caps_and_nulls(spark):
    five = [{"id": f"a{i}", "name": f"n{i}"} for i in range(5)]
    gap = [{"id": "a0", "name": "n0"}, {"id": None, "name": "n1"}, {"id": "a2", "name": "n2"}, {"id": "a3"}]
    flat = flatten_tracks(staged(spark, [{"id": "t1", "artists": five}, {"id": "t2", "artists": gap},
                                         {"id": "t3", "artists": []}, {"id": "t4"}])).orderBy("track_id").collect()
    assert [(r.all_artist_ids, r.all_artist_names, r.primary_artist_id) for r in flat] == [
        (["a0", "a1", "a2"], ["n0", "n1", "n2"], "a0"),
        (["a0", "a2"], ["n0", "n1", "n2"], "a0"),
        ([], [], None), ([], [], None)]


def test_types_text_and_hash_inputs(spark):
    name = "  Zoë  \U0001F3B5 " + "x" * 300
    flat = flatten_tracks(staged(spark, [
        {"id": "t1", "name": name, "duration_ms": "1200", "explicit": True, "preview_url": None, "extra": 1},
        {"id": "t2", "name": name, "duration_ms": 1200, "explicit": True, "preview_url": ""},
        {"id": None, "name": "dropped"}])).orderBy("track_id").collect()
    assert [r.track_id for r in flat] == ["t1", "t2"]
    assert flat[0].track_name == name and flat[0].duration_ms == 1200
    assert flat[0].row_hash == flat[1].row_hash  # NULL and '' hash alike; a quoted integer counts


def test_release_dates(spark):
    texts = ["2024-03-05", "2024-03", "2024", "0000", "junk", None, "2024-02-30"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.form, r.d) for r in df.select(release_date_form(F.col("t")).alias("form"),
                                            release_date(F.col("t")).alias("d")).collect()]
    assert got == [("day", dt.date(2024, 3, 5)), ("month", dt.date(2024, 3, 1)), ("year", dt.date(2024, 1, 1)),
                   ("zero", None), ("other", None), ("null", None), ("day", None)]


def test_three_kinds_of_missing_popularity(spark):
    bodies = ['{"id": "a", "popularity": 7}', '{"id": "a"}', '{"id": "a", "popularity": null}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    doc = parse_document(F.col("body"))
    pop, state = extract.popularity_value(doc)
    got = [(r.p, r.s) for r in df.select(pop.alias("p"), state.alias("s")).collect()]
    assert got == [(7, "value"), (0, "absent"), (None, "null")]
    assert [r.s for r in df.select(json_state(doc, "$.id").alias("s")).collect()] == ["value"] * 3
