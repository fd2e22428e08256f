"""Cheap monitoring estimates over large staging and dimension volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronotrack.functions.json import key_text
from chronotrack.operators.timeutil import fractional_seconds_between


def distinct_tracks_per_day(staging: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Per UTC day: exact rows and a theta-sketch estimate of distinct track ids.

    A theta sketch with 2**14 nominal entries is exact below that many distinct
    values and has about 0.8% relative standard error above, so a day's estimate
    stays well inside 5%. Sketches merge map-side; no id is shuffled.
    """
    keyed = staging.select(F.to_date("loaded_at").alias("day"), key_text(F.col("raw")).alias("track_id"))
    per_day = keyed.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.theta_sketch_agg(F.col("track_id"), lg_nom_entries).alias("_sketch"))
    return per_day.select("day", "rows", F.theta_sketch_estimate("_sketch").cast("long").alias("approx_tracks"))


def hot_keys(staging: DataFrame, threshold: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Tracks holding at least ``threshold`` of all keyed staging rows.

    One pass finds frequent-item candidates with Spark's bounded-memory
    frequent-items sketch (support ``threshold - slack``: at most 1/support
    counters per task, so every key above it is a candidate). A second pass
    counts only those candidates, joined as a broadcast of at most 1/support ids.
    """
    keyed = staging.select(key_text(F.col("raw")).alias("track_id")).where(F.col("track_id").isNotNull())
    support = threshold - slack
    candidates = keyed.stat.freqItems(["track_id"], support) \
        .select(F.explode("track_id_freqItems").alias("track_id"))
    total = keyed.agg(F.count(F.lit(1)).alias("n")).scalar()
    counted = keyed.join(F.broadcast(candidates), "track_id").groupBy("track_id") \
        .agg(F.count(F.lit(1)).alias("approx_rows"))
    return counted.select("track_id", "approx_rows", (F.col("approx_rows") / total).cast("double").alias("share")) \
        .where(F.col("approx_rows") >= F.lit(threshold) * total)


def lifetime_quantiles(dim: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                       accuracy: int = 10_000) -> DataFrame:
    """Quantiles of closed-version lifetime in seconds; rank error about 1/accuracy."""
    closed = dim.where(F.col("effective_end_timestamp").isNotNull()
                       & (F.col("effective_end_timestamp") > F.col("effective_start_timestamp")))
    life = fractional_seconds_between(F.col("effective_start_timestamp"), F.col("effective_end_timestamp"))
    agg = closed.agg(F.percentile_approx(life, list(quantiles), accuracy).alias("_v"),
                     F.count(F.lit(1)).alias("closed_versions"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    zipped = agg.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("v"))).alias("_z"), "closed_versions")
    return zipped.select(F.col("_z.q").cast("double").alias("q"), F.col("_z.v").cast("double").alias("lifetime_seconds"),
                         "closed_versions")
