"""Put late and out-of-order batches at their run's place in the history.

An ordinary merge goes by load time: a file loaded days late either looks newer than it
is or is ignored as stale. Here every staged document counts at the time of its run, and a
track's history is told again from all that is known about it: its dimension rows and its
staged documents. The order in which files were loaded no longer matters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronotrack.functions.stamps import stamp_of_path, stamp_to_timestamp
from chronotrack.operators.keys import assign_keys
from chronotrack.operators.scd2 import conform, incoming_batches
from chronotrack.operators.timeutil import ntz_literal
from chronotrack.spec import DIM_ATTRIBUTE_COLUMNS, DIM_COLUMNS

_STAMPS = ("created_at", "updated_at")
_VERSION_COLUMNS = [c for c in DIM_COLUMNS if c not in ("track_sk", *_STAMPS)]


def retell_history(dim: DataFrame, staging: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """The whole dimension, with the history of every staged track rebuilt in run order.

    A staged document counts at the stamp of its file, or at its load time without one. Where
    several observations of a track share a time, staged ones come before dimension rows,
    then the greatest text or the greatest (version, key) counts. A version keeps the least
    surrogate key of the dimension rows that it covers and equals; new versions continue the
    sequence. Rows of tracks that staging doesn't mention stay as they are, and so do
    ``created_at`` and ``updated_at`` of versions that didn't change.
    """
    run = ntz_literal(run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    dim = conform(dim)
    run_time = F.coalesce(stamp_to_timestamp(stamp_of_path(F.col("source_file"))), F.col("loaded_at"))
    staged = incoming_batches(staging.withColumn("loaded_at", run_time)).select(
        "track_id", *DIM_ATTRIBUTE_COLUMNS, "row_hash", F.col("loaded_at").alias("_at")).checkpoint()
    tracks = staged.select("track_id").distinct()

    known = dim.join(tracks, "track_id", "left_semi").select(
        "track_id", *DIM_ATTRIBUTE_COLUMNS, "row_hash", F.col("effective_start_timestamp").alias("_at"),
        F.struct(*DIM_COLUMNS).alias("_row"))
    seen = staged.unionByName(known, allowMissingColumns=True)

    # The first observation at each time counts; others only lend their surrogate key.
    in_order = Window.partitionBy("track_id").orderBy(
        "_at", F.col("_row").isNotNull(), F.desc("_row.version_number"), F.desc("_row.track_sk"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = ~F.lag("_at").over(in_order).eqNullSafe(F.col("_at")) | (F.row_number().over(in_order) == 1)
    told = (seen.withColumn("_counts", counts)
            .withColumn("_state", F.last(F.when(F.col("_counts"), F.struct("row_hash")), ignorenulls=True).over(so_far))
            .withColumn("_opens", ~F.lag("_state").over(in_order).eqNullSafe(F.col("_state")))
            .withColumn("version_number", F.sum(F.col("_opens").cast("int")).over(so_far).cast("int")))
    same = F.col("_row").isNotNull() & F.struct("row_hash").eqNullSafe(F.col("_state"))
    kept = F.min(F.when(same, F.struct(F.col("_row.track_sk"), "_row"))).over(
        Window.partitionBy("track_id", "version_number"))
    by_version = Window.partitionBy("track_id").orderBy("version_number")
    versions = (told.withColumn("_kept", kept["_row"]).where("_opens")
                .withColumn("effective_start_timestamp", F.col("_at"))
                .withColumn("effective_end_timestamp", F.lead("_at").over(by_version))
                .withColumn("is_current_flag", F.lead("_at").over(by_version).isNull())
                .select(*_VERSION_COLUMNS, "_kept").checkpoint())

    unchanged = F.struct(*_VERSION_COLUMNS).eqNullSafe(F.struct(*[F.col(f"_kept.{c}").alias(c) for c in _VERSION_COLUMNS]))
    old = versions.where("_kept is not null").select(
        "*", "_kept.track_sk", "_kept.created_at", F.when(unchanged, F.col("_kept.updated_at")).otherwise(run).alias("updated_at"))
    last_key = dim.agg(F.coalesce(F.max("track_sk"), F.lit(0))).first()[0]
    new = assign_keys(versions.where("_kept is null"), ["effective_start_timestamp", "track_id"], last_key).select(
        "*", run.alias("created_at"), run.alias("updated_at"))
    return (dim.join(tracks, "track_id", "left_anti").select(*DIM_COLUMNS)
            .unionByName(conform(old)).unionByName(conform(new)))
