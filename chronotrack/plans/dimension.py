"""Jobs that read the track dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronotrack.operators import approx, artist_network, checks, dimension_reports as reports, relinking, version_patterns
from chronotrack.plans.tables import Tables
from chronotrack.session import checkpoint_root

AS_OF_INSTANT = dt.datetime(2023, 12, 1)
WINDOW_FROM = dt.datetime(2023, 11, 1)
WINDOW_TO = dt.datetime(2023, 12, 1)


def current_track_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = reports.current_snapshot(Tables(spark, tables_dir).track_dim)
    return snap.select("track_sk", "track_id", "track_name", "popularity", "album_id", "album_name",
                       "primary_artist_id", "version_number", "effective_start_timestamp", "current_rows")


def dimension_as_of(spark: SparkSession, tables_dir: str, at: dt.datetime = AS_OF_INSTANT) -> DataFrame:
    valid = reports.as_of(Tables(spark, tables_dir).track_dim, at)
    return valid.select("track_id", "track_sk", "version_number", "track_name", "popularity", "album_id",
                        "row_hash", "effective_start_timestamp", "valid_rows")


def versions_in_window(spark: SparkSession, tables_dir: str, start: dt.datetime = WINDOW_FROM,
                       end: dt.datetime = WINDOW_TO) -> DataFrame:
    return reports.versions_in_window(Tables(spark, tables_dir).track_dim, start, end)


def track_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.change_log(Tables(spark, tables_dir).track_dim)


def most_changed_tracks(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return reports.most_changed(Tables(spark, tables_dir).track_dim, k)


def daily_change_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_activity(Tables(spark, tables_dir).track_dim)


def album_track_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.album_summary(Tables(spark, tables_dir).track_dim)


def artist_current_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.artist_credits(Tables(spark, tables_dir).track_dim)


def album_popularity_reversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.popularity_only_versions(Tables(spark, tables_dir).track_dim)


def expired_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.expired_history(Tables(spark, tables_dir).track_dim)


def dimension_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.constraint_violations(Tables(spark, tables_dir).track_dim)


def dimension_invariant_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.invariant_violations(Tables(spark, tables_dir).track_dim)


def approx_version_lifetime_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.lifetime_quantiles(Tables(spark, tables_dir).track_dim)


def version_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_patterns.version_survival(Tables(spark, tables_dir).track_dim)


def flapping_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_patterns.flapping_tracks(Tables(spark, tables_dir).track_dim)


def relinked_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    return relinking.relinked_tracks(t.catalog_notices, t.track_dim)


def artist_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return artist_network.artist_influence(Tables(spark, tables_dir).track_dim)
