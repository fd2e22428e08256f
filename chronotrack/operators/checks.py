"""Declared constraints and type 2 invariants of the dimension, and a repair.

Parquet accepts NULL in a NOT NULL column and has no primary keys, so the
table's declared rules are checked as one aggregation pass (plus one grouping
for key uniqueness), and the history invariants as one window pass per track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronotrack.operators.dimension_reports import VERSION_ORDER
from chronotrack.spec import TRACK_LENGTH_LIMITS

CONSTRAINT_RULES = ["track_sk_null", "track_id_null", "row_hash_null", "start_null", "flag_null",
                    "track_sk_repeated", "length_track_id", "length_names", "length_other"]


def _over(col: str) -> F.Column:
    return F.char_length(F.col(col)) > F.lit(TRACK_LENGTH_LIMITS[col])


def constraint_violations(dim: DataFrame) -> DataFrame:
    """One row per rule with the number of rows breaking it (0 when none)."""
    other = _over("preview_url") | _over("album_type") | _over("row_hash") | _over("album_id") \
        | _over("primary_artist_id")
    names = _over("track_name") | _over("album_name") | _over("primary_artist_name")
    counts = dim.agg(
        F.count_if(F.col("track_sk").isNull()).alias("track_sk_null"),
        F.count_if(F.col("track_id").isNull()).alias("track_id_null"),
        F.count_if(F.col("row_hash").isNull()).alias("row_hash_null"),
        F.count_if(F.col("effective_start_timestamp").isNull()).alias("start_null"),
        F.count_if(F.col("is_current_flag").isNull()).alias("flag_null"),
        F.count_if(_over("track_id")).alias("length_track_id"),
        F.count_if(F.coalesce(names, F.lit(False))).alias("length_names"),
        F.count_if(F.coalesce(other, F.lit(False))).alias("length_other"))
    repeated = (dim.where(F.col("track_sk").isNotNull()).groupBy("track_sk").count()
                .where(F.col("count") > 1).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("track_sk_repeated")))
    rules = counts.unpivot([], [c for c in CONSTRAINT_RULES if c != "track_sk_repeated"], "rule", "violations")
    rep = repeated.unpivot([], ["track_sk_repeated"], "rule", "violations")
    return rules.unionByName(rep).select("rule", F.col("violations").cast("long").alias("violations"))


def invariant_violations(dim: DataFrame) -> DataFrame:
    """Tracks whose version history breaks a type 2 invariant, one flag per rule."""
    w = Window.partitionBy("track_id").orderBy(*VERSION_ORDER)
    end, start, flag = F.col("effective_end_timestamp"), F.col("effective_start_timestamp"), F.col("is_current_flag")
    rows = dim.select(
        "track_id", "version_number", flag.alias("_flag"),
        (end.isNotNull() & (end != F.lead("effective_start_timestamp").over(w))).alias("_end_mismatch"),
        (end.isNotNull() & (end <= start)).alias("_bad_interval"),
        ((flag & end.isNotNull()) | (~flag & end.isNull())).alias("_flag_mismatch"),
        (F.col("row_hash") == F.lag("row_hash").over(w)).alias("_same_hash"))
    per_track = rows.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("_flag")).alias("_current"),
        F.count_distinct("version_number").alias("_distinct_versions"),
        F.count_if(F.col("version_number").isNull()).alias("_null_versions"),
        F.min("version_number").alias("_vmin"), F.max("version_number").alias("_vmax"),
        F.bool_or(F.coalesce("_end_mismatch", F.lit(False))).alias("end_mismatch"),
        F.bool_or(F.coalesce("_bad_interval", F.lit(False))).alias("bad_interval"),
        F.bool_or(F.coalesce("_flag_mismatch", F.lit(False))).alias("flag_mismatch"),
        F.bool_or(F.coalesce("_same_hash", F.lit(False))).alias("same_hash_adjacent"))
    n = F.col("versions")
    gap = ~((F.col("_null_versions") == 0) & (F.col("_distinct_versions") == n)
            & (F.col("_vmin") == 1) & (F.col("_vmax") == n))
    flagged = per_track.select(
        "track_id", "versions", (F.col("_current") > 1).alias("multiple_current"),
        (F.col("_current") == 0).alias("no_current"), F.coalesce(gap, F.lit(True)).alias("version_gap"),
        "end_mismatch", "bad_interval", "flag_mismatch", "same_hash_adjacent")
    any_rule = (F.col("multiple_current") | F.col("no_current") | F.col("version_gap") | F.col("end_mismatch")
                | F.col("bad_interval") | F.col("flag_mismatch") | F.col("same_hash_adjacent"))
    return flagged.where(any_rule)


def repair_current_rows(dim: DataFrame) -> DataFrame:
    """Leave at most one current row per track.

    The survivor is the current row with the greatest (version_number, sk). Other
    current rows equal to it in row_hash and version_number are removed; any
    other extra current row is closed at the survivor's start.
    """
    cur = dim.where(F.col("is_current_flag"))
    w = Window.partitionBy("track_id")
    survivor = F.max(F.struct("version_number", "track_sk", "row_hash", "effective_start_timestamp")).over(w)
    marked = cur.withColumn("_s", survivor)
    is_survivor = F.col("track_sk").eqNullSafe(F.col("_s.track_sk")) & \
        F.col("version_number").eqNullSafe(F.col("_s.version_number"))
    duplicate = ~is_survivor & F.col("row_hash").eqNullSafe(F.col("_s.row_hash")) & \
        F.col("version_number").eqNullSafe(F.col("_s.version_number"))
    kept = marked.where(~duplicate)
    repaired = kept.select(
        *[c for c in dim.columns if c not in ("effective_end_timestamp", "is_current_flag")],
        F.when(is_survivor, F.col("effective_end_timestamp"))
        .otherwise(F.col("_s.effective_start_timestamp")).alias("effective_end_timestamp"),
        is_survivor.alias("is_current_flag"))
    rest = dim.where(~F.col("is_current_flag") | F.col("is_current_flag").isNull())
    return rest.unionByName(repaired.select(*dim.columns))
