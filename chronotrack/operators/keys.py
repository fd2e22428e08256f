"""Gap-free surrogate keys continuing an existing sequence.

A global ``row_number()`` would pull every row into one task. Instead rows are
range-partitioned and sorted by the ordering columns, each row gets its index
inside its partition from ``monotonically_increasing_id`` (partition id in the
upper bits, position in the lower 33), the result is checkpointed so the range
boundaries cannot move between jobs, and each partition's offset is the running
total of the row counts of the partitions before it. Only one row per partition
is exchanged for the offsets.

Where the caller knows that there are few rows, one task numbers them in a single window.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronotrack.session import checkpoint_root

_LOW_BITS = 33
# Up to this many rows are numbered by one task.
FEW_ROWS = 100_000


def assign_keys(rows: DataFrame, order_by: list[str], start_after: Column | int, sk: str = "track_sk",
                partitions: int | None = None, count: int | None = None) -> DataFrame:
    """Number ``rows`` start_after + 1, + 2, ... in ``order_by`` order, without gaps.

    With a known ``count`` of at most FEW_ROWS nothing is stored, so ``order_by`` must then leave no ties.
    """
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    if count is not None and count <= FEW_ROWS:
        return rows.withColumn(sk, (base + F.row_number().over(Window.orderBy(*order_by))).cast("long"))
    spark = rows.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning samples its input in one job and shuffles it in another;
    # keeping the input spares computing it twice.
    source = rows.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (source.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    source.unpersist()
    ranged = (ranged.withColumn("_part", F.shiftright("_mid", _LOW_BITS))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a proven bound, so the offsets are broadcast.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    keyed = ranged.join(F.broadcast(offsets), "_part")
    return keyed.withColumn(sk, (base + F.col("_offset") + F.col("_pos") + 1).cast("long")).drop(
        "_mid", "_part", "_pos", "_offset")
