"""Pick the document a merge applies: the latest staged row per key.

Implemented as a grouped ``max`` over ``struct(loaded_at, raw, source_file)``
rather than a ranking window: the aggregate is partial, so every map task folds
its rows of a hot key into one before the shuffle and no task ever holds a third
of staging for one key. Ties on ``loaded_at`` go to the greatest raw text in
binary (UTF-8 byte) order, which is Spark's string ordering; identical rows
collapse into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronotrack.functions.json import key_text


def keyed_staging(staging: DataFrame, key: str = "track_id", key_path: str = "$.id") -> DataFrame:
    """Staging rows with their business key; rows without one are dropped."""
    return (staging.select(key_text(F.col("raw"), key_path).alias(key), "raw", "source_file", "loaded_at")
            .where(F.col(key).isNotNull()))


def latest_per_key(staging: DataFrame, key: str = "track_id", key_path: str = "$.id") -> DataFrame:
    """One row per key: raw, source_file, loaded_at of the winner and staged_rows."""
    winner = F.max(F.struct("loaded_at", "raw", "source_file")).alias("_w")
    agg = keyed_staging(staging, key, key_path).groupBy(key).agg(winner, F.count(F.lit(1)).alias("staged_rows"))
    return agg.select(key, "_w.raw", "_w.source_file", "_w.loaded_at", "staged_rows")


def latest_per_key_and_batch(staging: DataFrame, key: str = "track_id", key_path: str = "$.id") -> DataFrame:
    """One row per (key, loaded_at): each load time is its own batch; greatest raw wins."""
    winner = F.max(F.struct("raw", "source_file")).alias("_w")
    agg = keyed_staging(staging, key, key_path).groupBy(key, "loaded_at").agg(winner)
    return agg.select(key, "_w.raw", "_w.source_file", "loaded_at")
