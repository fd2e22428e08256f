"""Streaming jobs over landed files, staging rows and captured release pages.

Sources are file streams (a checkpoint records which files were read, so each
file is read once and a restart resumes). Work per micro-batch goes through
``foreachBatch`` into idempotent sinks keyed by stream and batch id, or through
Spark's state store for running aggregates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chronotrack.functions.json import key_text
from chronotrack.operators import extract, landing, scd2
from chronotrack.operators.flatten import with_row_hash
from chronotrack.sources.store import DimensionStore
from chronotrack.spec import LANDED_LINES_SCHEMA, STAGING_SCHEMA
from chronotrack.streaming.sink import BatchSink, stream_batch

REJECTED_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("bad_lines", T.LongType()),
    T.StructField("first_bad_line", T.IntegerType()), T.StructField("total_lines", T.LongType())])

LOADED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("raw", T.StringType()), T.StructField("track_id", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType())])


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType, name_glob: str = "*.parquet",
                   max_files: int | None = None) -> DataFrame:
    """Rows of the parquet files arriving in ``folder`` whose names match ``name_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def line_stream(spark: SparkSession, folder: str, name_glob: str = "*.parquet",
                max_files: int | None = None) -> DataFrame:
    """Landed lines (file_path, line_no, line) arriving as parquet files."""
    return parquet_stream(spark, folder, LANDED_LINES_SCHEMA, name_glob, max_files)


def staging_stream(spark: SparkSession, folder: str, name_glob: str = "*.parquet",
                   max_files: int | None = None) -> DataFrame:
    """Staging rows (raw, source_file, loaded_at) arriving as parquet files."""
    return parquet_stream(spark, folder, STAGING_SCHEMA, name_glob, max_files)


def run_to_end(stream_writer, checkpoint: str) -> StreamingQuery:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def run_rejected_files(lines: DataFrame, rejects: BatchSink, checkpoint: str) -> StreamingQuery:
    """Judge every arriving file once; bad files are listed in ``rejects``."""
    def judge(batch: DataFrame, batch_id: int) -> None:
        name = stream_batch(batch.sparkSession, checkpoint, batch_id)
        if not rejects.done(name):
            rejects.write(name, landing.rejected_files(batch))
    return run_to_end(lines.writeStream.foreachBatch(judge), checkpoint)


def run_staging_append(lines: DataFrame, staged: BatchSink, rejects: BatchSink, checkpoint: str) -> StreamingQuery:
    """Append the accepted files of every micro-batch to staging, each file once."""
    def load(batch: DataFrame, batch_id: int) -> None:
        name = stream_batch(batch.sparkSession, checkpoint, batch_id)
        if staged.done(name):
            return
        # Files are read twice: kept in memory, a task's share of them is many times its compressed size.
        if not rejects.done(name):
            rejects.write(name, landing.rejected_files(batch))
        staged.write(name, landing.load_accepted(batch, rejects.read_batch(name)))
    return run_to_end(lines.writeStream.foreachBatch(load), checkpoint)


def run_incremental_ingest(lines: DataFrame, dim_store: DimensionStore, rejects: BatchSink,
                           checkpoint: str) -> StreamingQuery:
    """Apply newly landed files to the dimension, one committed generation per micro-batch.

    Each micro-batch may hold several files; every distinct stamp is its own
    batch, applied in stamp order in one pass, exactly as successive merges would.
    A batch already recorded in a generation is skipped on replay.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        name = stream_batch(batch.sparkSession, checkpoint, batch_id)
        if name in {dim_store.meta(n).get("batch") for n in dim_store.committed()}:
            return
        # Files are read twice, as in run_staging_append.
        if not rejects.done(name):
            rejects.write(name, landing.rejected_files(batch))
        staged = landing.staged_rows(landing.load_accepted(batch, rejects.read_batch(name)))
        dim_store.merge(scd2.incoming_batches(staged).select(*scd2.CHANGE_COLUMNS),
                        dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), info={"batch": name})
    return run_to_end(lines.writeStream.foreachBatch(apply), checkpoint)


LATEST_SCHEMA = T.StructType([
    T.StructField("track_id", T.StringType()), T.StructField("raw", T.StringType()),
    T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("staged_rows", T.LongType())])


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


MERGE_SESSIONS_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


@contextmanager
def disk_state(spark: SparkSession, **more: str) -> Iterator[None]:
    """Streams started inside keep their state on disk; an existing checkpoint stays with its own store."""
    settings = {STATE_STORE: DISK_STATE_STORE, **more}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def run_latest_per_track(staging: DataFrame, sink: BatchSink, checkpoint: str, compact_after: int = 50) -> StreamingQuery:
    """Running latest document per track, kept in the state store.

    The aggregate (greatest (loaded_at, raw, source_file), row count) does not
    depend on arrival order; update mode emits only the tracks a batch changed. The
    state holds every track's document, so it lives on disk, not in executor memory.
    The sink is compacted once it spans more than ``compact_after`` batches.
    """
    keyed = staging.select(key_text(F.col("raw")).alias("track_id"), "raw", "source_file", "loaded_at") \
        .where(F.col("track_id").isNotNull())
    agg = keyed.groupBy("track_id").agg(F.max(F.struct("loaded_at", "raw", "source_file")).alias("_w"),
                                        F.count(F.lit(1)).alias("staged_rows"))
    out = agg.select("track_id", "_w.raw", "_w.source_file", "_w.loaded_at", "staged_rows")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        name = stream_batch(batch.sparkSession, checkpoint, batch_id)
        if not sink.done(name):
            sink.write(name, batch)
        if len(sink.live()) > compact_after:
            sink.compact(latest_rows(sink, "track_id"))
    with disk_state(staging.sparkSession):
        return run_to_end(out.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def latest_rows(sink: BatchSink, key: str) -> DataFrame:
    """Per key, the row written by the newest batch."""
    rows = sink.read()
    cols = [c for c in rows.columns if c not in (key, "batch_id")]
    newest = rows.groupBy(key).agg(F.max(F.struct("batch_id", *cols)).alias("_n"))
    return newest.select(key, *[F.col(f"_n.{c}").alias(c) for c in cols])


FACT_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("track_id", T.StringType()),
    T.StructField("row_hash", T.StringType()), T.StructField("rows", T.LongType())])

CLOSED_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("rows", T.LongType()),
    T.StructField("tracks", T.LongType()), T.StructField("distinct_hashes", T.LongType())])


def daily_counts(facts: DataFrame) -> DataFrame:
    keyed = facts.where(F.col("track_id").isNotNull())
    return facts.groupBy("day").agg(F.sum("rows").cast("long").alias("rows")).join(
        keyed.groupBy("day").agg(F.count_distinct("track_id").alias("tracks"),
                                 F.count_distinct("track_id", "row_hash").alias("distinct_hashes")),
        "day", "left").fillna(0, subset=["tracks", "distinct_hashes"])


def run_daily_load_counts(staging: DataFrame, facts: BatchSink, closed: BatchSink, checkpoint: str,
                          lateness: dt.timedelta = dt.timedelta(days=7)) -> StreamingQuery:
    """Per-day staged rows, tracks and distinct (track, hash) pairs as rows stream in.

    Each batch adds its (day, track, hash) counts; nothing is dropped as late. A
    day is closed, and its final counts written once to ``closed``, when the
    newest load time seen is more than ``lateness`` past the day's end.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        name = stream_batch(batch.sparkSession, checkpoint, batch_id)
        if not facts.done(name):
            keyed = with_row_hash(batch).select(F.to_date("loaded_at").alias("day"),
                                                key_text(F.col("raw")).alias("track_id"), "row_hash")
            per_day = keyed.groupBy("day", "track_id", "row_hash").agg(F.count(F.lit(1)).alias("rows"))
            # The days a batch holds are few; they go into its commit marker.
            days = sorted(str(r.day) for r in batch.select(F.to_date("loaded_at").alias("day")).distinct().collect()
                          if r.day is not None)
            facts.write(name, per_day, info={"days": days})
        if closed.done(name):
            return
        seen = sorted({d for i in facts.committed() for d in facts.info(i).get("days", [])})
        if not seen:
            return
        cutoff = dt.date.fromisoformat(seen[-1]) - lateness
        done = {d for i in closed.committed() for d in closed.info(i).get("days", [])}
        ready = [d for d in seen if dt.date.fromisoformat(d) < cutoff and d not in done]
        if ready:
            # Facts are laid out by day, so only the closing days are read.
            wanted = [dt.date.fromisoformat(d) for d in ready]
            closed.write(name, daily_counts(facts.read().where(F.col("day").isin(wanted))),
                         info={"days": ready})
    return run_to_end(staging.writeStream.foreachBatch(add), checkpoint)


RUN_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("batch_ts", T.TimestampNTZType()),
    T.StructField("albums_found", T.IntegerType()), T.StructField("tracks_fetched", T.LongType()),
    T.StructField("status", T.StringType())])


def run_run_counts(pages: DataFrame, details: DataFrame, track_pages: DataFrame, sink: BatchSink,
                   checkpoint: str) -> StreamingQuery:
    """Run report rows for release pages as they arrive; lookups are complete tables."""
    def report(batch: DataFrame, batch_id: int) -> None:
        name = stream_batch(batch.sparkSession, checkpoint, batch_id)
        if not sink.done(name):
            sink.write(name, extract.run_report(batch, details, track_pages))
    return run_to_end(pages.writeStream.foreachBatch(report), checkpoint)


SESSION_SCHEMA = T.StructType([
    T.StructField("session_start", T.TimestampNTZType()), T.StructField("session_end", T.TimestampNTZType()),
    T.StructField("files", T.LongType()), T.StructField("rows", T.LongType())])


def run_load_sessions(staging: DataFrame, sink: BatchSink, checkpoint: str, gap_minutes: int = 30) -> StreamingQuery:
    """Bursts of staging loads, at most ``gap_minutes`` apart, as they arrive.

    No row is too late: the state keeps every session, one row with its file names, and a late row can
    join two of them. Each batch writes all sessions anew, and readers see the newest batch only.
    """
    # Loads exactly the gap apart still belong together.
    session = F.session_window("loaded_at", f"{gap_minutes} minutes 1 microsecond")
    # Session windows on a stream need a key beside them. All rows share this one, so they are merged before the shuffle.
    sessions = staging.groupBy(session, F.col("loaded_at").isNull()).agg(
        F.min("loaded_at").alias("session_start"), F.max("loaded_at").alias("session_end"),
        F.size(F.collect_set("source_file")).alias("files"), F.count(F.lit(1)).alias("rows"))

    def replace(batch: DataFrame, batch_id: int) -> None:
        name = stream_batch(batch.sparkSession, checkpoint, batch_id)
        if not sink.done(name):
            sink.write(name, batch, info={"compacted": True})
    with disk_state(staging.sparkSession, **{MERGE_SESSIONS_EARLY: "true"}):
        return run_to_end(sessions.writeStream.outputMode("complete").foreachBatch(replace), checkpoint)
