"""Sketch-based reports stay inside their stated error bounds, and a hot key is handled."""

import json

from pyspark.sql import functions as F

from chronotrack.operators import approx, scd2
from chronotrack.plans.tables import Tables
from chronotrack.spec import STAGING_SCHEMA


def test_distinct_tracks_per_day_within_bounds(spark, sf001):
    staged = Tables(spark, sf001).track_staging
    got = {r.day: (r.rows, r.approx_tracks) for r in approx.distinct_tracks_per_day(staged).collect()}
    keyed = staged.select(F.to_date("loaded_at").alias("day"), F.get_json_object("raw", "$.id").alias("k"))
    exact = {r.day: (r.rows, r.tracks) for r in keyed.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("k").alias("tracks")).collect()}
    assert got.keys() == exact.keys()
    for day, (rows, tracks) in exact.items():
        assert got[day][0] == rows
        assert got[day][1] == tracks if tracks < 1000 else abs(got[day][1] - tracks) <= 0.05 * tracks


def test_hot_tracks_are_found_and_counted(spark, sf001):
    staged = Tables(spark, sf001).track_staging
    keyed = staged.select(F.get_json_object("raw", "$.id").alias("k")).where("k IS NOT NULL")
    n = keyed.count()
    exact = {r.k: r.c for r in keyed.groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.track_id: r.approx_rows for r in approx.hot_keys(staged).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_lifetime_quantiles_rank_error(spark, sf001):
    dim = Tables(spark, sf001).track_dim
    rows = {r.q: r for r in approx.lifetime_quantiles(dim).collect()}
    life = dim.where("effective_end_timestamp > effective_start_timestamp").select(
        (F.unix_micros(F.col("effective_end_timestamp").cast("timestamp"))
         - F.unix_micros(F.col("effective_start_timestamp").cast("timestamp"))).alias("m")).toPandas().m / 1e6
    values = sorted(life)
    for q, r in rows.items():
        assert r.closed_versions == len(values)
        rank = sum(1 for v in values if v <= r.lifetime_seconds)
        assert abs(rank - q * len(values)) <= 0.01 * len(values) + 1


def test_a_key_with_a_third_of_staging(spark):
    # Made-up documents: one hot track holds a third of all rows, across many loads.
    rows = []
    for day in range(1, 29):
        ts = f"2024-02-{day:02d} 07:00:00"
        for i in range(30):
            rows.append((json.dumps({"id": f"t{i}", "name": "x", "popularity": day // 7}), f"f{day}", ts))
        for j in range(15):
            rows.append((json.dumps({"id": "hot", "name": "h", "popularity": day % 3, "n": j}), f"f{day}", ts))
    staged = spark.createDataFrame(rows, "raw string, source_file string, loaded_at string") \
        .select("raw", "source_file", F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"))
    staged = spark.createDataFrame(staged.collect(), STAGING_SCHEMA)
    hist = scd2.backfill_history(staged).dimension
    hot = hist.where("track_id = 'hot'").orderBy("version_number").collect()
    assert [r.popularity for r in hot] == [d % 3 for d in range(1, 29)]
    assert hist.where("track_id = 't0'").count() == 5
    hot_rows = {r.track_id: r.approx_rows for r in approx.hot_keys(staged).collect()}
    assert hot_rows["hot"] == 28 * 15 and hot_rows["t0"] == 28
