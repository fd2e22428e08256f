"""Jobs that read staging (and, for the merge previews, the dimension)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronotrack.operators import approx, profile, returning, scd2, staging_reports as sr, timeline
from chronotrack.functions.json import key_text
from chronotrack.operators.flatten import artist_arrays, flatten_tracks
from chronotrack.operators.latest import latest_per_key
from chronotrack.operators.timeutil import seconds_between
from chronotrack.plans.tables import Tables
from chronotrack.session import scratch_dir
from chronotrack.spec import DIM_ATTRIBUTE_COLUMNS


def flatten_staged_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = flatten_tracks(Tables(spark, tables_dir).track_staging)
    return flat.select("track_id", *DIM_ATTRIBUTE_COLUMNS, "row_hash", "source_file", "loaded_at")


def artist_arrays_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = Tables(spark, tables_dir).track_staging
    keyed = staged.select(key_text(F.col("raw")).alias("track_id"), "raw", "loaded_at") \
        .where(F.col("track_id").isNotNull())
    count, ids, names = artist_arrays(F.try_parse_json(F.col("raw")))
    return keyed.select("track_id", "loaded_at", count.cast("int").alias("artist_count"),
                        ids.alias("all_artist_ids"), names.alias("all_artist_names"))


def row_hash_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_tracks(Tables(spark, tables_dir).track_staging).select("track_id", "loaded_at", "row_hash")


def latest_staged_per_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = latest_per_key(Tables(spark, tables_dir).track_staging)
    hashed = flatten_tracks(latest, keep=("raw", "source_file", "loaded_at", "staged_rows"))
    return hashed.select("track_id", "raw", "source_file", "loaded_at", "row_hash", "staged_rows")


def null_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.null_key_rows(Tables(spark, tables_dir).track_staging)


def staging_lineage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.lineage_summary(Tables(spark, tables_dir).track_staging)


def staging_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.backlog_by_day(Tables(spark, tables_dir).track_staging)


def staging_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.duplicate_rows(Tables(spark, tables_dir).track_staging)


def same_time_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.same_time_conflicts(Tables(spark, tables_dir).track_staging)


def late_loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.late_files(Tables(spark, tables_dir).track_staging)


def release_date_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.release_date_forms(Tables(spark, tables_dir).track_staging)


def staged_length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.length_violations(Tables(spark, tables_dir).track_staging)


def approx_distinct_tracks_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_tracks_per_day(Tables(spark, tables_dir).track_staging)


def approx_hot_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.hot_keys(Tables(spark, tables_dir).track_staging)


# Merge previews: what a merge of staging into the dimension would do.

def classify_track_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    labels = scd2.classify(t.track_dim, scd2.incoming_latest(t.track_staging))
    return labels.select("track_id", "label", "current_sk", "current_version", "current_hash", "incoming_hash",
                         "incoming_loaded_at", "current_rows")


def merge_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = classify_track_changes(spark, tables_dir)
    counts = labels.groupBy("label").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.sum(F.when(F.col("label") == "changed", F.col("current_rows")).otherwise(0)).alias("_closed"))
    all_labels = spark.createDataFrame([(lb,) for lb in scd2.LABELS], "label string")
    j = all_labels.join(counts, "label", "left")
    tracks = F.coalesce(F.col("tracks"), F.lit(0)).cast("long")
    return j.select("label", tracks.alias("tracks"),
                    F.when(F.col("label").isin("new", "changed"), tracks).otherwise(F.lit(0)).cast("long")
                    .alias("rows_inserted"),
                    F.when(F.col("label") == "changed", F.coalesce(F.col("_closed"), F.lit(0))).otherwise(F.lit(0))
                    .cast("long").alias("rows_closed"))


def stale_staged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    labels = scd2.classify(t.track_dim, scd2.incoming_latest(t.track_staging))
    stale = labels.where(F.col("label") == "stale")
    return stale.select("track_id", "incoming_loaded_at", "incoming_hash",
                        F.col("current_start"), "current_hash",
                        seconds_between(F.col("incoming_loaded_at"), F.col("current_start")).alias("lag_seconds"))


def expire_changed_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    inc = scd2.incoming_latest(t.track_staging)
    labels = scd2.classify(t.track_dim, inc)
    changed = labels.where(F.col("label") == "changed").select("track_id", "incoming_loaded_at")
    cur = t.track_dim.where(F.col("is_current_flag"))
    closed = cur.join(changed, "track_id")
    return closed.select("track_sk", "track_id", "row_hash", "effective_start_timestamp",
                         F.col("incoming_loaded_at").alias("effective_end_timestamp"),
                         F.lit(False).alias("is_current_flag"), "version_number", "updated_at")


NEW_VERSION_COLUMNS = ["track_id", *DIM_ATTRIBUTE_COLUMNS, "row_hash", "effective_start_timestamp",
                       "effective_end_timestamp", "is_current_flag", "version_number"]


def _new_versions(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    inc = scd2.incoming_latest(t.track_staging)
    labels = scd2.classify(t.track_dim, inc).where(F.col("label") == label) \
        .select("track_id", "current_version")
    rows = inc.join(labels, "track_id")
    version = F.lit(1) if label == "new" else F.col("current_version") + 1
    return rows.select("track_id", *DIM_ATTRIBUTE_COLUMNS, "row_hash",
                       F.col("loaded_at").alias("effective_start_timestamp"),
                       F.lit(None).cast("timestamp_ntz").alias("effective_end_timestamp"),
                       F.lit(True).alias("is_current_flag"), version.cast("int").alias("version_number"))


def insert_new_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _new_versions(spark, tables_dir, "new")


def open_next_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _new_versions(spark, tables_dir, "changed")


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    result = scd2.merge_staging(t.track_dim, t.track_staging)
    return result.inserted.select("track_id", "version_number", "effective_start_timestamp", "track_sk")


def unhashed_attribute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    inc = scd2.incoming_latest(t.track_staging)
    unchanged = scd2.classify(t.track_dim, inc).where(F.col("label") == "unchanged") \
        .select("track_id", "current_sk")
    cols = ["album_name", "album_release_date", "album_type", "primary_artist_name", "all_artist_ids",
            "all_artist_names"]
    cur = t.track_dim.select(F.col("track_sk").alias("current_sk"), *[F.col(c).alias(f"_c_{c}") for c in cols])
    j = unchanged.join(inc.select("track_id", *cols), "track_id").join(cur, "current_sk")
    flags = [(~F.col(c).eqNullSafe(F.col(f"_c_{c}"))).alias(c) for c in cols]
    out = j.select("track_id", "current_sk", *flags)
    return out.where(" OR ".join(cols))


def staged_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.field_profile(Tables(spark, tables_dir).track_staging)


def record_at_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return timeline.record_at_load(t.track_staging, t.track_dim)


def returning_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one summary per load day, then compare the days by their summaries alone."""
    summaries = returning.add_days(Tables(spark, tables_dir).track_staging, f"{scratch_dir(spark, 'load-days')}/day_tracks")
    return returning.returning_tracks(summaries)
