"""Tracks shared by load days, from one stored summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronotrack.operators.latest import keyed_staging
from chronotrack.sources.fs import FileSystem

# A summary holds up to 2 to this power track ids' hashes (8 bytes each) and is exact below that. Beyond, a count is off by
# about 0.6% of both days' tracks (one standard deviation).
SUMMARY_SIZE_LOG2 = 15
SUMMARY_SCHEMA = "day date, tracks binary"


def day_summaries(staging: DataFrame) -> DataFrame:
    """One theta sketch of the distinct track ids of each load day."""
    return keyed_staging(staging).groupBy(F.to_date("loaded_at").alias("day")).agg(
        F.theta_sketch_agg("track_id", SUMMARY_SIZE_LOG2).alias("tracks"))


def add_days(staging: DataFrame, summaries_dir: str) -> DataFrame:
    """Store summaries of the days of ``staging`` that have none yet; returns all stored ones.

    Stored days are left out before any document is read, so a daily call can pass all of staging
    and pays for the new day only. A day should be complete when it is added.
    """
    spark = staging.sparkSession
    stored = spark.read.schema(SUMMARY_SCHEMA)
    # One date per day: a small list.
    known = FileSystem(spark, summaries_dir).exists(summaries_dir)
    days = [r.day for r in stored.parquet(summaries_dir).select("day").collect()] if known else []
    new = staging.where(~F.to_date("loaded_at").isin(days)) if days else staging
    day_summaries(new).write.mode("append").parquet(summaries_dir)
    return stored.parquet(summaries_dir)


def returning_tracks(summaries: DataFrame) -> DataFrame:
    """For every two days, the tracks on both and on only one of them. Each day's summary is one small row."""
    earlier = summaries.select(F.col("day").alias("earlier_day"), F.col("tracks").alias("_a"))
    later = summaries.select(F.col("day").alias("later_day"), F.col("tracks").alias("_b"))
    count = lambda sketch: F.theta_sketch_estimate(sketch)
    return earlier.join(later, F.col("earlier_day") < F.col("later_day")).select(
        "earlier_day", "later_day", count(F.theta_intersection("_a", "_b")).alias("both_days"),
        count(F.theta_difference("_a", "_b")).alias("only_earlier"), count(F.theta_difference("_b", "_a")).alias("only_later"))
