"""Bring batches of several kinds into one order, so that one merge applies them all.

After an outage, staged rows, landed files and captured runs wait side by side. Applied one after another
in time order, batches of the same time can disagree about a track. The first one that differs from what is on
record opens a version, and the others of that time then come too late. So at most two documents a track and
time matter: the first, and the first that differs from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronotrack.functions.json import key_text
from chronotrack.operators.flatten import flatten_tracks
from chronotrack.operators.scd2 import CHANGE_COLUMNS, current_summary

# Orders batches of the same time.
PLACE = "place"


def waiting_batches(staging: DataFrame, landed: DataFrame, runs: DataFrame) -> DataFrame:
    """One flattened row per track and batch; at equal times staging comes first, then landed files, then runs by page.

    ``staging`` and ``landed`` hold raw, source_file and loaded_at; ``runs`` holds raw, batch_ts and page_id. Within a
    batch a track's greatest text counts. Documents without a track id are dropped.

    The rows are dealt out by track and time alone, so what compares the batches of one time needs no other shuffle.
    """
    def placed(rows: DataFrame, kind: int, at: str = "loaded_at", page=F.lit("")) -> DataFrame:
        return rows.select(key_text(F.col("raw"), "$.id").alias("track_id"), "raw", F.col(at).alias("loaded_at"),
                           F.lit(kind).alias("kind"), page.cast("string").alias("page")).where("track_id is not null")
    keys = ["track_id", "loaded_at"]
    by_page = placed(runs, 2, "batch_ts", F.col("page_id")).groupBy(*keys, "kind", "page").agg(F.max("raw").alias("raw"))
    rows = placed(staging, 0).union(placed(landed, 1)).unionByName(by_page)
    text = F.struct("kind", "page", "raw")
    found = rows.groupBy(*keys).agg(
        F.max(F.when(F.col("kind") == 0, text)).alias("staged"), F.max(F.when(F.col("kind") == 1, text)).alias("landed"),
        F.collect_list(F.when(F.col("kind") == 2, text)).alias("runs"))
    each = found.select(*keys, F.explode(F.concat(F.array("staged", "landed"), "runs")).alias("text")).where("text is not null")
    latest = each.select(*keys, F.struct("text.kind", "text.page").alias(PLACE), "text.raw")
    return flatten_tracks(latest, keep=("loaded_at", PLACE))


def one_change_per_time(dim: DataFrame, batches: DataFrame) -> DataFrame:
    """The row of each track and time that counts when ``batches`` are applied to ``dim`` in order.

    A time with one state settles what is on record after it, whatever came before. Only times
    with two states in a row, after the last settled one, are followed step by step.
    """
    fields = F.struct(*CHANGE_COLUMNS, PLACE)
    first_hash = F.min(F.struct(PLACE, "row_hash")).over(Window.partitionBy("track_id", "loaded_at"))["row_hash"]
    differs = F.col("row_hash") != F.col("_first_hash")
    times = (batches.withColumn("_first_hash", first_hash).groupBy("track_id", "loaded_at")
             .agg(F.min_by(fields, PLACE).alias("one"),
                  F.min_by(F.when(differs, fields), F.when(differs, F.col(PLACE))).alias("two")).checkpoint())

    known = current_summary(dim).select("track_id", "current_hash", "current_start")
    live = (times.select("track_id", "loaded_at", F.col("one.row_hash").alias("one"), F.col("two.row_hash").alias("two"))
            .join(known, "track_id", "left").where("current_start is null or loaded_at > current_start"))
    settled = F.count_if(F.col("two").isNull()).over(Window.partitionBy("track_id").orderBy("loaded_at"))
    chains = (live.withColumn("_settled", settled).groupBy("track_id", "_settled")
              .agg(F.coalesce(F.max(F.when(F.col("two").isNull(), F.col("one"))), F.max("current_hash")).alias("before"),
                   F.sort_array(F.collect_list(F.when(F.col("two").isNotNull(), F.struct("loaded_at", "one", "two")))).alias("ties"))
              .where("size(ties) > 0"))
    # On record is the first state already: the second one counts.
    later = chains.select("track_id", F.explode(F.expr("""
        aggregate(ties, struct(before as state, cast(array() as array<timestamp_ntz>) as times), (seen, tie) ->
            if(seen.state <=> tie.one, struct(tie.two as state, array_append(seen.times, tie.loaded_at) as times),
               struct(tie.one as state, seen.times as times))).times""")).alias("loaded_at")).withColumn("_later", F.lit(True))
    # Most times have one state, so only the others are looked up.
    tied = times.where("two is not null").join(later, ["track_id", "loaded_at"], "left")
    return (times.where("two is null").select(F.col("one").alias("row"))
            .union(tied.select(F.when(F.col("_later"), F.col("two")).otherwise(F.col("one")))).select("row.*"))
