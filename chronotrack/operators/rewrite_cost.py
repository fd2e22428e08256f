"""How much of the dimension each merge rewrites, by the number of buckets.

Few buckets mean that a small merge rewrites much; many buckets mean many small files. The
cost is counted from the merges themselves, without writing anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronotrack.operators.scd2 import CHANGE_COLUMNS, incoming_batches, open_versions


def _bucket(track_id: Column, buckets: Column) -> Column:
    """A bucket that other tools can compute too: leading 32 bits of the MD5, modulo the number of buckets."""
    return F.conv(F.substring(F.md5(track_id.cast("binary")), 1, 8), 16, 10).cast("long") % buckets


def rewrite_cost(dim: DataFrame, staging: DataFrame, bucket_counts: list[int]) -> DataFrame:
    """Buckets and rows that each load batch of staging rewrites when merged in load order.

    Returns one row per load time and bucket count: ``buckets_rewritten``, ``rows_rewritten`` (current
    rows in these buckets after the merge), ``rows_inserted`` and ``rows_closed``. A merge that
    changes nothing has zeros.
    """
    def in_buckets(df: DataFrame) -> DataFrame:
        sized = df.withColumn("bucket_count", F.explode(F.array(*map(F.lit, bucket_counts))))
        return sized.withColumn("_bucket", _bucket(F.col("track_id"), F.col("bucket_count")))

    opened = open_versions(dim, incoming_batches(staging).select(*CHANGE_COLUMNS))
    # A track's first new version closes all its current rows, later ones the version before them.
    closes = F.when(F.col("_k") > 1, F.lit(1)).otherwise(F.coalesce("current_rows", F.lit(0)))
    merged = (in_buckets(opened.select("track_id", "loaded_at", closes.alias("_closes")))
              .groupBy("bucket_count", "_bucket", "loaded_at")
              .agg(F.count("*").alias("_inserted"), F.sum("_closes").alias("_closed")))
    before = (in_buckets(dim.where("is_current_flag").select("track_id")).groupBy("bucket_count", "_bucket")
              .agg(F.count("*").alias("_before")))
    so_far = Window.partitionBy("bucket_count", "_bucket").orderBy("loaded_at")
    rows = F.coalesce("_before", F.lit(0)) + F.sum(F.col("_inserted") - F.col("_closed")).over(so_far)
    cost = (merged.join(before, ["bucket_count", "_bucket"], "left").withColumn("_rows", rows)
            .groupBy("loaded_at", "bucket_count")
            .agg(F.count("*").alias("buckets_rewritten"), F.sum("_rows").alias("rows_rewritten"),
                 F.sum("_inserted").alias("rows_inserted"), F.sum("_closed").alias("rows_closed")))
    merges = staging.select("loaded_at").distinct().withColumn("bucket_count", F.explode(F.array(*map(F.lit, bucket_counts))))
    return merges.join(cost, ["loaded_at", "bucket_count"], "left").fillna(0).select(
        "loaded_at", "bucket_count", "buckets_rewritten", "rows_rewritten", "rows_inserted", "rows_closed")
