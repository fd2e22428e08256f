"""Small helpers to keep intermediate tables where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from chronotrack.session import scratch_dir

# Sides of a join with at most this many narrow rows (ids, counts, keys) are
# broadcast; larger ones are left to a shuffled join.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back, which cuts its lineage."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def narrow(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Hint that a stored table of narrow rows be broadcast, if it is small enough."""
    return F.broadcast(df) if df.count() <= limit else df


def unused_name(df: DataFrame, name: str) -> str:
    """A column name that the table doesn't have yet."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name
