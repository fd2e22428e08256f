"""Assemble each run's enriched tracks from three streams of captured responses.

Release pages, album details and track pages arrive independently, and any of them may run ahead. One
query reads all three. Each micro-batch keeps what arrived in a table laid out by day. A run is
closed once none of its rows can arrive any more: its tracks are written, or its failure, and its responses
are read no more. The result is what closed runs gave and what the open ones give so far, so the newest
runs are in it too. It depends neither on the order of arrival nor on the size of batches.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chronotrack.operators import extract
from chronotrack.operators.timeutil import ntz_literal
from chronotrack.streaming.jobs import RUN_SCHEMA, run_to_end
from chronotrack.streaming.sink import BatchSink, stream_batch

PAGES, DETAILS, TRACKS = "pages", "details", "tracks"
START = dt.datetime(1000, 1, 1)

ARRIVED_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("page_id", T.LongType()), T.StructField("album_id", T.StringType()),
    T.StructField("capture_id", T.LongType()), T.StructField("at", T.TimestampNTZType()), T.StructField("body", T.StringType()),
    T.StructField("day", T.DateType())])

ASSEMBLED_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("album_pos", T.IntegerType()), T.StructField("track_pos", T.IntegerType()),
    T.StructField("track_id", T.StringType()), T.StructField("track_name", T.StringType()), T.StructField("duration_ms", T.IntegerType()),
    T.StructField("is_explicit", T.BooleanType()), T.StructField("preview_url", T.StringType()), T.StructField("album_id", T.StringType()),
    T.StructField("album_name", T.StringType()), T.StructField("album_release_date_text", T.StringType()),
    T.StructField("album_type", T.StringType()), T.StructField("popularity", T.IntegerType())])


class RunSinks(NamedTuple):
    arrived: BatchSink
    assembled: BatchSink
    failed: BatchSink


def run_sinks(spark: SparkSession, root: str) -> RunSinks:
    return RunSinks(BatchSink(spark, f"{root}/arrived", ARRIVED_SCHEMA, partition_by="day"),
                    BatchSink(spark, f"{root}/assembled", ASSEMBLED_SCHEMA), BatchSink(spark, f"{root}/failed", RUN_SCHEMA))


def responses_of(arrived: DataFrame, since: dt.datetime, before: dt.datetime | None, span: dt.timedelta) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pages of the runs from ``since`` up to ``before``, and the responses fetched for them within ``span``."""
    days = F.col("day") >= (max(since, START + span) - span).date()
    chosen = F.col("at") >= ntz_literal(since)
    if before is not None:
        days &= F.col("day") <= (before + span).date()
        chosen &= F.col("at") < ntz_literal(before)
    rows = arrived.where(days)
    pages = rows.where((F.col("kind") == PAGES) & chosen).select("page_id", F.col("at").alias("batch_ts"), "body")
    details, tracks = (rows.where(F.col("kind") == kind).select("capture_id", "page_id", "album_id", "body") for kind in (DETAILS, TRACKS))
    return pages, details, tracks


def closed_before(sinks: RunSinks) -> dt.datetime:
    """All runs before this time are closed."""
    times = [sinks.assembled.info(n)["closed_before"] for n in sinks.assembled.committed()]
    return max(map(dt.datetime.fromisoformat, times), default=START)


def assemble_runs(pages: DataFrame, details: DataFrame, track_pages: DataFrame, sinks: RunSinks, checkpoint: str,
                  lateness: dt.timedelta = dt.timedelta(days=1), span: dt.timedelta = dt.timedelta(days=1),
                  compact_after: int = 50) -> StreamingQuery:
    """Take in what arrived on the three streams, and close the runs that are complete.

    ``lateness`` is how far a row may be behind its stream's newest, and ``span`` how long after a run's
    start its responses may be fetched.
    """
    def arrivals(rows: DataFrame, kind: str, at: str) -> DataFrame:
        ids = [F.col(c) if c in rows.columns else F.lit(None) for c in ("album_id", "capture_id")]
        return rows.select(F.lit(kind).alias("kind"), "page_id", ids[0].cast("string").alias("album_id"),
                           ids[1].cast("long").alias("capture_id"), F.col(at).alias("at"), "body", F.to_date(at).alias("day"))

    def take_in(batch: DataFrame, batch_id: int) -> None:
        name = stream_batch(batch.sparkSession, checkpoint, batch_id)
        if not sinks.arrived.done(name):
            newest = {r.kind: r.at.isoformat() for r in batch.groupBy("kind").agg(F.max("at").alias("at")).collect()}
            sinks.arrived.write(name, batch, info={"newest": newest})
        if not sinks.assembled.done(name):
            close(name)

    def close(name: str) -> None:
        seen = [sinks.arrived.info(n).get("newest", {}) for n in sinks.arrived.committed()]
        newest = [max((s[kind] for s in seen if kind in s), default=None) for kind in (PAGES, DETAILS, TRACKS)]
        since = closed_before(sinks)
        if None in newest:
            return
        before = min(map(dt.datetime.fromisoformat, newest)) - lateness - span
        if before <= since:
            return
        done = responses_of(sinks.arrived.read(), since, before, span)
        if not sinks.failed.done(name):
            sinks.failed.write(name, extract.run_report(*done).where("status = 'failed'"))
        sinks.assembled.write(name, extract.enriched_tracks(*done), info={"closed_before": before.isoformat()})
        if len(sinks.arrived.live()) > compact_after:
            needed = F.col("day") >= (before - span).date()
            sinks.arrived.compact(sinks.arrived.read().where(needed))

    everything = (arrivals(pages, PAGES, "batch_ts").unionByName(arrivals(details, DETAILS, "fetched_at"))
                  .unionByName(arrivals(track_pages, TRACKS, "fetched_at")))
    return run_to_end(everything.writeStream.foreachBatch(take_in), checkpoint)


def assembled_tracks(sinks: RunSinks, span: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """The tracks of all closed runs, and of the open ones as far as their responses have arrived."""
    still_open = responses_of(sinks.arrived.read(), closed_before(sinks), None, span)
    return sinks.assembled.read().drop("batch_id").unionByName(extract.enriched_tracks(*still_open))


def failed_runs(sinks: RunSinks, span: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Runs without a result because a response is unusable or, for open runs, has not arrived yet."""
    still_open = responses_of(sinks.arrived.read(), closed_before(sinks), None, span)
    return sinks.failed.read().drop("batch_id").unionByName(extract.run_report(*still_open).where("status = 'failed'"))
