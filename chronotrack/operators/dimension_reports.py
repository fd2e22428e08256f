"""Reports over the dimension: snapshots, time travel, change logs and churn."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronotrack.operators.timeutil import ntz_literal, seconds_between

VERSION_ORDER = ["effective_start_timestamp", "version_number", "track_sk"]


def _pick_greatest(df: DataFrame, key: str, order: list[str], cols: list[str], count_name: str) -> DataFrame:
    """Per key the row with the greatest ``order`` values, plus the key's row count."""
    fields = order + [c for c in cols if c not in order]
    agg = df.groupBy(key).agg(F.max(F.struct(*fields)).alias("_p"), F.count(F.lit(1)).alias(count_name))
    return agg.select(key, *[F.col(f"_p.{c}").alias(c) for c in fields], count_name)


SNAPSHOT_COLUMNS = ("track_name", "popularity", "album_id", "album_name", "primary_artist_id",
                    "effective_start_timestamp", "row_hash", "all_artist_ids")


def current_snapshot(dim: DataFrame, columns: tuple[str, ...] = SNAPSHOT_COLUMNS) -> DataFrame:
    """One current row per track (greatest version, then sk) and how many it had."""
    return _pick_greatest(dim.where(F.col("is_current_flag")), "track_id",
                          ["version_number", "track_sk"], list(columns), "current_rows")


def as_of(dim: DataFrame, at: dt.datetime) -> DataFrame:
    """The version of every track valid at ``at``; intervals are half-open."""
    t = ntz_literal(at)
    valid = dim.where((F.col("effective_start_timestamp") <= t)
                      & (F.col("effective_end_timestamp").isNull() | (t < F.col("effective_end_timestamp"))))
    cols = ["track_name", "popularity", "album_id", "row_hash", "effective_start_timestamp"]
    return _pick_greatest(valid, "track_id", ["version_number", "track_sk"], cols, "valid_rows")


def versions_in_window(dim: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Versions valid at any time in [start, end), with the part of it they cover."""
    lo, hi = ntz_literal(start), ntz_literal(end)
    s, e = F.col("effective_start_timestamp"), F.col("effective_end_timestamp")
    overlapping = dim.where((s < hi) & (e.isNull() | (e > lo)))
    cov_from = F.greatest(s, lo)
    cov_to = F.when(e.isNull(), hi).otherwise(F.least(e, hi))
    return overlapping.select("track_sk", "track_id", "version_number", "popularity",
                              cov_from.alias("covered_from"), cov_to.alias("covered_to"),
                              seconds_between(cov_from, cov_to).alias("covered_seconds"))


def _changed(col: str, w: Window) -> Column:
    return ~F.col(col).eqNullSafe(F.lag(col).over(w))


def change_log(dim: DataFrame) -> DataFrame:
    """Each version after the first, with one flag per tracked field that changed."""
    w = Window.partitionBy("track_id").orderBy(*VERSION_ORDER)
    prev_preview = F.coalesce(F.lag("preview_url").over(w), F.lit(""))
    logged = dim.select(
        "track_sk", "track_id", "version_number", F.col("effective_start_timestamp").alias("changed_at"),
        F.row_number().over(w).alias("_n"),
        _changed("track_name", w).alias("name_changed"),
        _changed("duration_ms", w).alias("duration_changed"),
        _changed("is_explicit", w).alias("explicit_changed"),
        _changed("popularity", w).alias("popularity_changed"),
        (F.coalesce(F.col("preview_url"), F.lit("")) != prev_preview).alias("preview_changed"),
        _changed("album_id", w).alias("album_changed"),
        _changed("primary_artist_id", w).alias("artist_changed"),
    )
    return logged.where(F.col("_n") > 1).drop("_n")


def popularity_only_versions(dim: DataFrame) -> DataFrame:
    """Per album: versions that exist only because popularity moved."""
    w = Window.partitionBy("track_id").orderBy(*VERSION_ORDER)
    same = [F.col(c).eqNullSafe(F.lag(c).over(w))
            for c in ("track_name", "duration_ms", "is_explicit", "preview_url", "album_id", "primary_artist_id")]
    flagged = dim.select(
        "track_id", "album_id", (F.row_number().over(w) > 1).alias("_later"),
        (_changed("popularity", w) & same[0] & same[1] & same[2] & same[3] & same[4] & same[5]).alias("_pop"))
    later = flagged.where("_later")
    per_album = later.groupBy("album_id").agg(
        F.count_if("_pop").alias("popularity_only_versions"),
        F.count_distinct(F.when(F.col("_pop"), F.col("track_id"))).alias("tracks"),
        F.count(F.lit(1)).alias("all_later_versions"))
    return per_album.where(F.col("popularity_only_versions") > 0)


def most_changed(dim: DataFrame, k: int = 100) -> DataFrame:
    """The k tracks with the most versions; ties by track_id in binary order."""
    per_track = dim.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("effective_start_timestamp").alias("first_start"),
        F.max("effective_start_timestamp").alias("last_start"))
    top = per_track.orderBy(F.desc("versions"), F.asc("track_id")).limit(k)
    # Only k rows remain, so numbering them in one partition is cheap.
    rank = F.row_number().over(Window.orderBy(F.desc("versions"), F.asc("track_id")))
    return top.select(rank.cast("int").alias("rank"), "track_id", "versions", "first_start", "last_start")


def daily_activity(dim: DataFrame) -> DataFrame:
    """Per UTC day: versions opened, new tracks, versions closed and tracks touched."""
    opened = dim.select(F.to_date("effective_start_timestamp").alias("day"), "track_id",
                        F.lit(1).alias("o"), (F.col("version_number") == 1).cast("int").alias("n"),
                        F.lit(0).alias("c"))
    closed = dim.where(F.col("effective_end_timestamp").isNotNull()).select(
        F.to_date("effective_end_timestamp").alias("day"), "track_id",
        F.lit(0).alias("o"), F.lit(0).alias("n"), F.lit(1).alias("c"))
    events = opened.unionByName(closed).where(F.col("day").isNotNull())
    return events.groupBy("day").agg(
        F.sum("o").cast("long").alias("versions_opened"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("new_tracks"),
        F.sum("c").cast("long").alias("versions_closed"),
        F.count_distinct("track_id").alias("tracks_touched"))


def album_summary(dim: DataFrame) -> DataFrame:
    """Per album: tracks, current tracks, versions, latest start and its album name."""
    return dim.groupBy("album_id").agg(
        F.count_distinct("track_id").alias("tracks"),
        F.count_distinct(F.when(F.col("is_current_flag"), F.col("track_id"))).alias("current_tracks"),
        F.count(F.lit(1)).alias("versions"),
        F.max("effective_start_timestamp").alias("latest_start"),
        F.max(F.struct("effective_start_timestamp", "track_sk", "album_name")).getField("album_name")
        .alias("album_name"))


def artist_credits(dim: DataFrame) -> DataFrame:
    """Current tracks per credited artist, and how many credit it first."""
    snap = current_snapshot(dim)
    credits = snap.select("track_id", "primary_artist_id",
                          F.explode(F.array_distinct("all_artist_ids")).alias("artist_id"))
    return credits.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("current_tracks"),
        F.count_if(F.col("primary_artist_id") == F.col("artist_id")).alias("primary_tracks"))


def expired_history(dim: DataFrame) -> DataFrame:
    closed = dim.where(F.col("effective_end_timestamp").isNotNull())
    return closed.select("track_sk", "track_id", "version_number", "row_hash", "effective_start_timestamp",
                         "effective_end_timestamp",
                         seconds_between(F.col("effective_start_timestamp"),
                                         F.col("effective_end_timestamp")).alias("lifetime_seconds"))


def popularity_history(versions: DataFrame) -> DataFrame:
    """Popularity per version, the version before it, and the current popularity."""
    by_version = Window.partitionBy("track_id").orderBy("version_number")
    whole = Window.partitionBy("track_id")
    return versions.select(
        "track_id", "version_number", "popularity",
        F.col("effective_start_timestamp").alias("valid_from"),
        F.col("effective_end_timestamp").alias("valid_to"),
        F.col("is_current_flag").alias("is_current"),
        F.lag("popularity").over(by_version).alias("previous_popularity"),
        F.max_by("popularity", "version_number").over(whole).alias("current_popularity"))
