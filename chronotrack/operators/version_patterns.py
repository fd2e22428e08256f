"""How long versions last, and tracks that switch back and forth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronotrack.operators.dimension_reports import VERSION_ORDER
from chronotrack.operators.timeutil import micros_between

DAY_MICROS = 86_400_000_000


def version_survival(dim: DataFrame) -> DataFrame:
    """Share of versions that outlive each age in days (Kaplan-Meier); open versions count up to the newest time seen.

    Versions that ended no later than they started are left out. The windows run over one row per age.
    """
    start, end = F.col("effective_start_timestamp"), F.col("effective_end_timestamp")
    now = dim.agg(F.greatest(F.max(start), F.max(end))).scalar()
    used = dim.where(end.isNull() | (end > start))
    per_age = used.groupBy(F.floor(micros_between(start, F.coalesce(end, now)) / DAY_MICROS).cast("int").alias("age_days")).agg(
        F.count(end).alias("ended"), F.count_if(end.isNull()).alias("still_open"))
    older = Window.orderBy(F.desc("age_days"))
    younger = Window.orderBy("age_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_age.withColumn("at_risk", F.sum(F.col("ended") + F.col("still_open")).over(older)).select(
        "age_days", "at_risk", "ended", "still_open", F.product(1 - F.col("ended") / F.col("at_risk")).over(younger).alias("survival"))


def flapping_tracks(dim: DataFrame) -> DataFrame:
    """Stretches of at least three states in which a track alternates between two.

    Neighbouring versions with one hash are one state. A state that repeats the one two before it
    continues a stretch; any other state ends it.
    """
    rows = Window.partitionBy("track_id").orderBy(*VERSION_ORDER)
    states = dim.select("track_id", *VERSION_ORDER, "row_hash").withColumn("_before", F.lag("row_hash").over(rows)).where(
        "_before is null or row_hash <> _before")
    state = F.struct("track_sk", "row_hash", "effective_start_timestamp")
    repeats = F.coalesce(F.col("row_hash") == F.col("_first.row_hash"), F.lit(False))
    marked = (states.withColumn("_first", F.lag(state, 2).over(rows)).withColumn("_second", F.lag("row_hash").over(rows))
              .withColumn("_repeats", repeats).withColumn("_last", F.lead("track_sk").over(rows).isNull())
              .withColumn("_stretch", F.count_if(~F.col("_repeats")).over(rows)).withColumn("_place", F.row_number().over(rows)))
    flaps = marked.where("_repeats").groupBy("track_id", "_stretch").agg(
        F.min(F.struct("_place", "_first", "_second")).alias("_opened"), (F.count(F.lit(1)) + 2).cast("int").alias("states"),
        F.max(F.struct("_place", "effective_start_timestamp", "_last")).alias("_closed"))
    return flaps.select(
        F.col("_opened._first.track_sk").alias("first_sk"), "track_id", "states", F.col("_opened._first.row_hash").alias("first_hash"),
        F.col("_opened._second").alias("second_hash"), F.col("_opened._first.effective_start_timestamp").alias("started_at"),
        F.col("_closed.effective_start_timestamp").alias("last_switch_at"), F.col("_closed._last").alias("ongoing"))
