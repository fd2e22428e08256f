"""Type 2 slowly changing dimension maintenance without MERGE.

Everything is a join, a window, a union and (in the store) one write:

* ``current_summary``: per key the chosen current row (greatest
  ``(version_number, sk)``) and how many current rows the key has.
* ``classify``: full outer join of the incoming rows with the current summary,
  labelled new / changed / unchanged / absent / stale.
* ``apply_changes``: applies batches of incoming rows, one row per
  ``(key, loaded_at)``, as successive merges would, in one pass: rows not later
  than the current start are stale, a row opens a version when its hash differs
  from the row before it (the current row first), every current row of a key is
  closed at its first new version, versions continue from the current number and
  new surrogate keys continue the sequence in ``(start, key)`` order.

One merge of staging is ``apply_changes`` with the latest row per key; the
one-pass backfill is ``apply_changes`` on an empty dimension with every
``(key, loaded_at)`` batch; a sequential replay of batches in load order gives the
same rows, because each applied batch starts later than every version before it.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronotrack.operators.flatten import flatten_tracks
from chronotrack.operators.keys import assign_keys
from chronotrack.operators.timeutil import ntz_literal
from chronotrack.operators.latest import latest_per_key, latest_per_key_and_batch
from chronotrack.spec import DIM_ATTRIBUTE_COLUMNS, DIM_COLUMNS, DIM_SCHEMA

LABELS = ("new", "changed", "unchanged", "absent", "stale")
CHANGE_COLUMNS = ["track_id", "loaded_at", *DIM_ATTRIBUTE_COLUMNS, "row_hash"]


def empty_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DIM_SCHEMA)


def conform(dim: DataFrame) -> DataFrame:
    """Columns of the dimension in table order and declared types."""
    return dim.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DIM_SCHEMA.fields])


def current_summary(dim: DataFrame) -> DataFrame:
    """Per track with a current row: the chosen one and the number of current rows."""
    chosen = F.max(F.struct("version_number", "track_sk", "row_hash", "effective_start_timestamp")).alias("_c")
    return (dim.where(F.col("is_current_flag"))
            .groupBy("track_id")
            .agg(chosen, F.count(F.lit(1)).alias("current_rows"))
            .select("track_id",
                    F.col("_c.track_sk").alias("current_sk"),
                    F.col("_c.version_number").alias("current_version"),
                    F.col("_c.row_hash").alias("current_hash"),
                    F.col("_c.effective_start_timestamp").alias("current_start"),
                    "current_rows"))


def incoming_latest(staging: DataFrame) -> DataFrame:
    """Staging collapsed to one flattened row per track: what one merge applies."""
    return flatten_tracks(latest_per_key(staging), keep=("source_file", "loaded_at", "staged_rows"))


def incoming_batches(staging: DataFrame) -> DataFrame:
    """Staging as one flattened row per (track, loaded_at): each load time a batch."""
    return flatten_tracks(latest_per_key_and_batch(staging))


def label_column(has_current, has_incoming, same_hash, not_later):
    return (F.when(~has_current, F.lit("new"))
            .when(~has_incoming, F.lit("absent"))
            .when(same_hash, F.lit("unchanged"))
            .when(not_later, F.lit("stale"))
            .otherwise(F.lit("changed")))


def classify(dim: DataFrame, incoming: DataFrame) -> DataFrame:
    """Label every track present in the current dimension or in ``incoming``.

    ``incoming`` holds one row per track (track_id, row_hash, loaded_at, ...).
    """
    cur = current_summary(dim)
    inc = incoming.select("track_id", F.col("row_hash").alias("incoming_hash"),
                          F.col("loaded_at").alias("incoming_loaded_at"))
    j = cur.join(inc, "track_id", "full_outer")
    label = label_column(F.col("current_sk").isNotNull() | F.col("current_rows").isNotNull(),
                         F.col("incoming_loaded_at").isNotNull() | F.col("incoming_hash").isNotNull(),
                         F.col("current_hash") == F.col("incoming_hash"),
                         F.col("incoming_loaded_at") <= F.col("current_start"))
    return j.select("track_id", label.alias("label"), "current_sk", "current_version", "current_hash",
                    "incoming_hash", "incoming_loaded_at", "current_start", "current_rows")


class MergeResult(NamedTuple):
    dimension: DataFrame      # the whole resulting dimension
    closed: DataFrame         # rows that were current and are now closed
    inserted: DataFrame       # new version rows, with surrogate keys
    current: DataFrame        # every current row after the merge
    history: DataFrame        # every closed row after the merge


def judge_changes(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """What becomes of every row of ``changes`` (one row per track and loaded_at) when applied in time order.

    Adds ``label`` (new, changed, unchanged or stale, against the track's state at that time), ``opens`` (it opens a
    version), and for those ``version_number``, their end (the next opening row's start) and
    ``close_current_at`` on the first one of a track that had a current row.
    """
    by_time = Window.partitionBy("track_id").orderBy("loaded_at")
    live = F.col("current_start").isNull() | (F.col("loaded_at") > F.col("current_start"))
    joined = changes.join(current_summary(dim), "track_id", "left").withColumn("_live", live)
    before = F.lag("row_hash").over(Window.partitionBy("track_id", "_live").orderBy("loaded_at"))
    seen = joined.withColumn("_previous", F.coalesce(F.when(F.col("_live"), before), F.col("current_hash")))
    label = label_column(F.col("_previous").isNotNull() | F.col("current_rows").isNotNull(), F.lit(True),
                         F.col("row_hash") == F.col("_previous"), ~F.col("_live"))
    marked = seen.withColumn("label", label).withColumn("opens", F.col("label").isin("new", "changed"))
    k = F.count_if("opens").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later = by_time.rowsBetween(1, Window.unboundedFollowing)
    return (marked.withColumn("_k", k)
            .withColumn("effective_end_timestamp", F.min(F.when(F.col("opens"), F.col("loaded_at"))).over(later))
            .withColumn("version_number", (F.coalesce("current_version", F.when(F.col("current_rows").isNull(), F.lit(0))) + F.col("_k"))
                        .cast("int"))
            .withColumn("close_current_at",
                        F.when(F.col("opens") & (F.col("_k") == 1) & F.col("current_rows").isNotNull(), F.col("loaded_at"))))


def open_versions(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows of ``changes`` that open a version."""
    return judge_changes(dim, changes).where("opens")


def apply_changes(dim: DataFrame, changes: DataFrame, run_ts: dt.datetime | None = None,
                  start_after: int | None = None) -> MergeResult:
    """Apply incoming batches (one row per track and loaded_at) to the dimension.

    ``dim`` needs only the current rows of the tracks in ``changes`` (plus any
    history to pass through); new surrogate keys continue after ``start_after``,
    by default the greatest key in ``dim``.
    """
    dim = conform(dim)
    return apply_openers(dim, open_versions(dim, changes.select(*CHANGE_COLUMNS)), run_ts, start_after)


def apply_openers(dim: DataFrame, openers: DataFrame, run_ts: dt.datetime | None = None, start_after: int | None = None,
                  count: int | None = None, order: tuple[str, ...] = ()) -> MergeResult:
    """Apply version-opening rows. Few of them, if their ``count`` is known, are numbered without a range shuffle.

    New keys follow the start time, then the columns in ``order``, then the track.
    """
    stamp = ntz_literal(run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    new_rows = openers.select(
        "track_id", *DIM_ATTRIBUTE_COLUMNS, "row_hash",
        F.col("loaded_at").alias("effective_start_timestamp"),
        "effective_end_timestamp",
        F.col("effective_end_timestamp").isNull().alias("is_current_flag"),
        "version_number",
        stamp.alias("created_at"), stamp.alias("updated_at"), "close_current_at", *order)
    max_sk = start_after if start_after is not None else \
        dim.agg(F.coalesce(F.max("track_sk"), F.lit(0)).alias("m")).scalar()
    # Keys are assigned over a checkpoint, so the opening rows are computed once;
    # the closing times below are read back from it.
    keyed = assign_keys(new_rows, ["effective_start_timestamp", *order, "track_id"], max_sk, count=count)
    inserted = conform(keyed)

    closes = keyed.where(F.col("close_current_at").isNotNull()).select("track_id", "close_current_at")
    current = dim.where(F.col("is_current_flag"))
    marked = current.join(closes, "track_id", "left")
    is_closing = F.col("close_current_at").isNotNull()
    closed = marked.where(is_closing).withColumn("effective_end_timestamp", F.col("close_current_at")) \
        .withColumn("is_current_flag", F.lit(False)).select(*DIM_COLUMNS)
    kept_current = marked.where(~is_closing).select(*DIM_COLUMNS)

    old_history = dim.where(~F.col("is_current_flag") | F.col("is_current_flag").isNull())
    new_current = kept_current.unionByName(inserted.where(F.col("is_current_flag")))
    history = old_history.unionByName(closed).unionByName(inserted.where(~F.col("is_current_flag")))
    dimension = history.unionByName(new_current)
    return MergeResult(dimension, closed, inserted, new_current, history)


def merge_staging(dim: DataFrame, staging: DataFrame, run_ts: dt.datetime | None = None) -> MergeResult:
    """One merge of everything in staging: the latest document per track is applied."""
    inc = incoming_latest(staging)
    return apply_changes(dim, inc.select(*CHANGE_COLUMNS), run_ts)


def replay_batches(dim: DataFrame, staging: DataFrame, run_ts: dt.datetime | None = None) -> MergeResult:
    """Apply staging one load batch at a time, in load order, in a single pass."""
    return apply_changes(dim, incoming_batches(staging).select(*CHANGE_COLUMNS), run_ts)


def backfill_history(staging: DataFrame, run_ts: dt.datetime | None = None) -> MergeResult:
    """The full history built from all staged batches, starting from nothing."""
    return replay_batches(empty_dimension(staging.sparkSession), staging, run_ts)
