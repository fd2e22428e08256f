"""A hand-worked type 2 scenario over four daily loads, plus the laws between merge modes.

The track documents below are made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chronotrack.operators import scd2
from chronotrack.spec import STAGING_SCHEMA

T = [dt.datetime(2024, 1, d, 7, 0) for d in (1, 2, 3, 4)]


def doc(key, popularity, album_name="First", extra=None):
    d = {"id": key, "name": "Alpha", "duration_ms": 1000, "explicit": False, "popularity": popularity,
         "preview_url": None, "album": {"id": "al1", "name": album_name, "release_date": "2023-06-15",
                                        "album_type": "album"}, "artists": [{"id": "ar1", "name": "One"}]}
    d.update(extra or {})
    return json.dumps(d)


LOADS = {
    0: [doc("t1", 50), doc("t2", 50), doc("t3", 50), doc("t4", 50), doc("t4", 60), doc("t5", 50), doc(None, 50)],
    1: [doc("t1", 60), doc("t2", 60), doc("t5", 50, album_name="Renamed")],
    2: [doc("t1", 60), doc("t2", 50), doc("t6", 50)],
    3: [doc("t1", 70)],
}
# The two t4 rows tie on load time; the greater raw text wins, which is the 60 one.
assert doc("t4", 60) > doc("t4", 50)

EXPECTED = [  # sk, key, version, popularity, start, end, current
    (1, "t1", 1, 50, T[0], T[1], False), (2, "t2", 1, 50, T[0], T[1], False),
    (3, "t3", 1, 50, T[0], None, True), (4, "t4", 1, 60, T[0], None, True),
    (5, "t5", 1, 50, T[0], None, True), (6, "t1", 2, 60, T[1], T[3], False),
    (7, "t2", 2, 60, T[1], T[2], False), (8, "t2", 3, 50, T[2], None, True),
    (9, "t6", 1, 50, T[2], None, True), (10, "t1", 3, 70, T[3], None, True),
]


def staging_of(spark, loads):
    rows = [(raw, f"raw/tracks/tracks_{T[i]:%Y%m%d_%H%M%S}.jsonl", T[i]) for i in loads for raw in LOADS[i]]
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def summary(dim):
    out = dim.select("track_sk", "track_id", "version_number", "popularity", "effective_start_timestamp",
                     "effective_end_timestamp", "is_current_flag").collect()
    return sorted(tuple(r) for r in out)


def test_merging_one_day_at_a_time(spark):
    dim = scd2.empty_dimension(spark)
    for i in range(4):
        # Each day's result is materialized, as the store does, so plans stay small.
        dim = scd2.merge_staging(dim, staging_of(spark, [i])).dimension.checkpoint()
    assert summary(dim) == EXPECTED
    album = dim.where("track_id = 't5'").select("album_name").collect()
    assert [r.album_name for r in album] == ["First"]


def test_backfill_equals_sequential(spark):
    assert summary(scd2.backfill_history(staging_of(spark, [0, 1, 2, 3])).dimension) == EXPECTED


def test_replay_from_a_seed_equals_sequential(spark):
    seed = scd2.merge_staging(scd2.empty_dimension(spark), staging_of(spark, [0])).dimension.checkpoint()
    assert summary(scd2.replay_batches(seed, staging_of(spark, [1, 2, 3])).dimension) == EXPECTED


@pytest.mark.parametrize("day", [0, 1, 2, 3])
def test_replaying_a_batch_changes_nothing(spark, day):
    dim = scd2.backfill_history(staging_of(spark, [0, 1, 2, 3])).dimension.checkpoint()
    again = scd2.merge_staging(dim, staging_of(spark, [day])).dimension
    assert summary(again) == EXPECTED


def test_stale_rows_leave_the_dimension_alone(spark):
    dim = scd2.backfill_history(staging_of(spark, [0, 1, 2, 3])).dimension.checkpoint()
    old = spark.createDataFrame([(doc("t1", 99), "f", T[0])], STAGING_SCHEMA)
    labels = scd2.classify(dim, scd2.incoming_latest(old)).where("track_id = 't1'").collect()
    assert labels[0].label == "stale"
    assert summary(scd2.merge_staging(dim, old).dimension) == EXPECTED


def test_every_current_row_of_a_changed_track_is_closed(spark):
    dim = scd2.backfill_history(staging_of(spark, [0])).dimension
    dup = dim.where("track_id = 't3'").withColumn("track_sk", F.lit(100).cast("long"))
    dim = dim.unionByName(dup)
    later = spark.createDataFrame([(doc("t3", 80), "f", T[1])], STAGING_SCHEMA)
    result = scd2.merge_staging(dim, later).dimension.where("track_id = 't3'")
    rows = sorted((r.track_sk, r.version_number, r.is_current_flag, r.effective_end_timestamp)
                  for r in result.collect())
    assert rows == [(3, 1, False, T[1]), (100, 1, False, T[1]), (101, 2, True, None)]


def test_known_hashes(spark):
    from chronotrack.operators.flatten import flatten_tracks
    staged = spark.createDataFrame([(doc("t1", p), "f", T[0]) for p in (50, 60, 70)], STAGING_SCHEMA)
    got = sorted(r.row_hash for r in flatten_tracks(staged).collect())
    assert got == sorted(["36e8d4ebe9c70b53635b0d18908add7f", "ce977845d66ae10b59563a3911548e99",
                          "60d4e97fa4a37f707d7b7c1ab8285046"])
    nothing = spark.createDataFrame([('{"id": "x"}', "f", T[0])], STAGING_SCHEMA)
    assert flatten_tracks(nothing).first().row_hash == "7a605c642adfcdc16c7445f67cacc9f5"
