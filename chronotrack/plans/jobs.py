"""Jobs that write: merges, backfills, repairs, landing, loading and the daily run.

Each job works on stores under a folder it is given. The ``(spark, tables_dir)``
entry points make a fresh folder under the session's checkpoint root, start the
stores from the given tables (read, never written) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronotrack.functions.json import key_text
from chronotrack.operators import checks, extract, landing, scd2, timeline
from chronotrack.operators.album_history import album_history
from chronotrack.operators.catch_up import PLACE, one_change_per_time, waiting_batches
from chronotrack.operators.details import credit_history, refresh_details
from chronotrack.operators.late_batches import retell_history
from chronotrack.operators.rewrite_cost import rewrite_cost
from chronotrack.plans.tables import Tables
from chronotrack.session import scratch_dir
from chronotrack.sources.fs import FileSystem
from chronotrack.sources.landing_writer import land_runs, landing_file, read_landing
from chronotrack.sources.staging import StagingStore
from chronotrack.sources.store import DimensionStore
from chronotrack.spec import ALBUM_LIMIT, DIM_COLUMNS


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


# ---------------------------------------------------------------- merge

def merge_staging_job(dim_store: DimensionStore, staging_store: StagingStore,
                      run_ts: dt.datetime | None = None, info: dict | None = None, through: int | None = None) -> dict:
    """Merge everything in staging into the dimension, then empty staging.

    With ``through``, only staging parts up to that one are merged; later ones stay pending.

    Steps: collapse staging to the latest document per track, apply it to the
    current rows of the buckets those tracks live in, commit one new generation
    (atomic), and only then mark the merged staging parts consumed. The generation
    records the last part it merged, so a stop between the commit and the reset
    is made good by the next call. Returns the label counts.
    """
    run_ts = run_ts or _now()
    finish_reset(dim_store, staging_store)
    through = staging_store.newest() if through is None else through
    incoming = scd2.incoming_latest(staging_store.read(through))
    report = dim_store.merge(incoming.select(*scd2.CHANGE_COLUMNS), run_ts,
                             info={"run_ts": run_ts.isoformat(), **(info or {}),
                                   "staged": {"store": staging_store.root, "through": through}})
    staging_store.reset(through)
    return report


def merge_parts_job(dim_store: DimensionStore, staging_store: StagingStore, parts: list[int]) -> None:
    """Merge pending staging parts in turn, each one run, then empty them.

    Every part is committed as a generation of its own. Parts in order of their runs share one pass over the data.
    """
    run_ts = _now()
    stretches: list[dict[dt.datetime, dict]] = []
    for part in parts:
        info = staging_store.part_info(part)
        at = dt.datetime.fromisoformat(info["batch_ts"])
        if not stretches or at <= max(stretches[-1]):
            stretches.append({})
        stretches[-1][at] = {"run_ts": run_ts.isoformat(), **info, "staged": {"store": staging_store.root, "through": part}}
    for batches in stretches:
        through = list(batches.values())[-1]["staged"]["through"]
        changes = scd2.incoming_batches(staging_store.read(through)).select(*scd2.CHANGE_COLUMNS)
        dim_store.merge(changes, run_ts, batches=batches)
        staging_store.reset(through)


def finish_reset(dim_store: DimensionStore, staging_store: StagingStore) -> None:
    """Mark staging consumed as far as the dimension has merged it, if a stop prevented that."""
    staged = dim_store.meta().get("staged") or {}
    if staged.get("store") == staging_store.root:
        staging_store.reset(staged["through"])


def scd2_merge_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    work = scratch_dir(spark, "merge")
    dim_store = DimensionStore(spark, f"{work}/track_dim", seed=t.track_dim)
    staging_store = StagingStore(spark, f"{work}/track_staging", seed=t.track_staging)
    merge_staging_job(dim_store, staging_store)
    return dim_store.read()


def refresh_untracked_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge staging, and bring album and artist details of unchanged tracks up to date, in one generation."""
    t, work = Tables(spark, tables_dir), scratch_dir(spark, "refresh")
    dim_store = DimensionStore(spark, f"{work}/track_dim", seed=t.track_dim)
    staging_store = StagingStore(spark, f"{work}/track_staging", seed=t.track_staging)
    finish_reset(dim_store, staging_store)
    through = staging_store.newest()
    incoming = scd2.incoming_latest(staging_store.read(through)).checkpoint()
    dim = dim_store.read()
    merged = scd2.apply_changes(dim, incoming).dimension
    dim_store.write_full(refresh_details(merged, scd2.classify(dim, incoming), incoming),
                         info={"source": "refresh", "staged": {"store": staging_store.root, "through": through}})
    staging_store.reset(through)
    return dim_store.read()


def artist_credit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who was credited on each track and when, written as a table."""
    folder = f"{scratch_dir(spark, 'credits')}/artist_credits"
    credit_history(Tables(spark, tables_dir).track_staging).write.parquet(folder)
    return spark.read.parquet(folder)


def sequential_batch_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging applied batch by batch in load order, in one pass (see scd2)."""
    t = Tables(spark, tables_dir)
    return scd2.replay_batches(t.track_dim, t.track_staging).dimension.select(*DIM_COLUMNS)


def backfill_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    store = DimensionStore(spark, f"{scratch_dir(spark, 'backfill')}/track_dim")
    store.write_full(scd2.backfill_history(t.track_staging).dimension, info={"source": "staging"})
    return store.read()


def popularity_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every track built from staging in one pass, without surrogate keys."""
    changes = scd2.incoming_batches(Tables(spark, tables_dir).track_staging).select(*scd2.CHANGE_COLUMNS)
    return scd2.open_versions(scd2.empty_dimension(spark), changes).withColumn(
        "effective_start_timestamp", F.col("loaded_at")).withColumn(
        "is_current_flag", F.col("effective_end_timestamp").isNull())


def load_landed_job(lines: DataFrame, staging_store: StagingStore, rejects_dir: str,
                    run_ts: dt.datetime | None = None) -> DataFrame:
    """Load landed lines into staging, skipping every file with a bad line.

    Writes the rejected files (with their bad line numbers) first, then appends
    the accepted files' rows as one committed staging part. Returns the loaded
    rows with line numbers and keys. A finished rejects report from an earlier,
    interrupted attempt is reused rather than written again.
    """
    run_ts = run_ts or _now()
    spark = lines.sparkSession
    if not FileSystem(spark, rejects_dir).exists(f"{rejects_dir}/_SUCCESS"):
        # An unfinished report here is this job's own output from a stopped attempt.
        landing.rejected_files(lines).write.mode("overwrite").parquet(rejects_dir)
    rejected = spark.read.parquet(rejects_dir)
    loaded = landing.load_accepted(lines, rejected)
    part = staging_store.append(
        loaded.select("raw", "source_file",
                      F.coalesce(F.col("loaded_at"), F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz"))
                      .alias("loaded_at"), "line_no"),
        info={"loaded_at": run_ts.isoformat()})
    stored = staging_store.read_part(part, extra=("line_no",))
    return stored.select("source_file", "line_no", "raw", key_text(F.col("raw")).alias("track_id"),
                         landing.stamp_to_timestamp(landing.stamp_of_path(F.col("source_file"))).alias("loaded_at"))


def load_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = scratch_dir(spark, "load")
    return load_landed_job(Tables(spark, tables_dir).landed_lines, StagingStore(spark, f"{work}/track_staging"),
                           f"{work}/rejected_files")


def backfill_from_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = Tables(spark, tables_dir).landed_lines
    work = scratch_dir(spark, "landed-backfill")
    landing.rejected_files(lines).write.parquet(f"{work}/rejected_files")
    rejected = spark.read.parquet(f"{work}/rejected_files")
    staged = landing.staged_rows(landing.load_accepted(lines, rejected))
    store = DimensionStore(spark, f"{work}/track_dim")
    store.write_full(scd2.backfill_history(staged).dimension, info={"source": "landing"})
    return store.read()


def repair_duplicate_current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    store = DimensionStore(spark, f"{scratch_dir(spark, 'repair')}/track_dim")
    store.write_full(checks.repair_current_rows(t.track_dim), info={"source": "repair"})
    return store.read().select("track_sk", "track_id", "row_hash", "version_number", "effective_start_timestamp",
                               "effective_end_timestamp", "is_current_flag")


def apply_late_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge staging by run time instead of load time, and write the corrected dimension as a new generation."""
    t = Tables(spark, tables_dir)
    store = DimensionStore(spark, f"{scratch_dir(spark, 'late-batches')}/track_dim", seed=t.track_dim)
    store.write_full(retell_history(t.track_dim, t.track_staging), info={"source": "late batches"})
    return store.read()


def bucket_rewrite_cost(spark: SparkSession, tables_dir: str, bucket_counts: tuple[int, ...] = (16, 64, 256, 1024)) -> DataFrame:
    """What each merge of staging would rewrite at several bucket counts of the dimension store."""
    t = Tables(spark, tables_dir)
    return rewrite_cost(t.track_dim, t.track_staging, list(bucket_counts))


def replay_safety_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merging the same staging twice: the second merge must change nothing."""
    t = Tables(spark, tables_dir)
    # The first result is materialized so the second merge plans over a table.
    first = scd2.merge_staging(t.track_dim, t.track_staging).dimension.checkpoint()
    second = scd2.merge_staging(first, t.track_staging).dimension
    compared = [c for c in DIM_COLUMNS if c not in ("track_sk", "created_at", "updated_at")]
    a = first.select("track_sk", F.struct(*compared).alias("_a"))
    b = second.select("track_sk", F.struct(*compared).alias("_b"))
    j = a.join(b, "track_sk", "full_outer")
    differs = F.col("_a").isNull() | F.col("_b").isNull() | ~F.col("_a").eqNullSafe(F.col("_b"))
    return j.agg(F.count("_a").alias("rows_first"), F.count("_b").alias("rows_second"),
                 F.count_if(differs).alias("changed_rows"))


def dimension_vs_backfill_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    # Only new and changed tracks get another current version, so no merge is needed.
    moved = scd2.classify(t.track_dim, scd2.incoming_latest(t.track_staging)).where(F.col("label").isin("new", "changed"))
    after = F.when(F.col("label") == "new", F.lit(1)).otherwise(F.col("current_version") + 1).cast("int")
    return moved.select("track_id", F.col("current_hash").alias("hash_before"), F.col("incoming_hash").alias("hash_after"),
                        F.col("current_version").alias("version_before"), after.alias("version_after"))


# ---------------------------------------------------------------- landing and the daily run

def land_run_files(spark: SparkSession, tables_dir: str, limit: int = ALBUM_LIMIT) -> DataFrame:
    t = Tables(spark, tables_dir)
    docs = extract.enriched_documents(t.release_pages, t.album_details, t.album_track_pages, limit)
    listing = land_runs(docs, f"{scratch_dir(spark, 'landing')}")
    return listing


def load_landed_runs(spark: SparkSession, runs: list[dict], landing_root: str, staging_store: StagingStore,
                     rejects_dir: str) -> None:
    """Load the landed files of several runs at once, each into a staging part of its own.

    ``runs`` are rows of the run report, in the order in which they are to be merged. Files with a bad line are
    skipped whole and listed in ``rejects_dir``.
    """
    files = {landing_file(run["batch_ts"]): i for i, run in enumerate(runs)}
    # One row per run, as in the run report.
    order = spark.createDataFrame([(path, i, runs[i]["batch_ts"]) for path, i in files.items()],
                                  "file_path string, part int, batch_ts timestamp_ntz")
    lines = read_landing(spark, landing_root).join(F.broadcast(order), "file_path")
    landing.rejected_files(lines).write.parquet(rejects_dir)
    accepted = landing.load_accepted(lines, spark.read.parquet(rejects_dir)).select("source_file", "raw")
    staged = accepted.join(F.broadcast(order.withColumnRenamed("file_path", "source_file")), "source_file")
    staging_store.append_parts(staged.select("raw", "source_file", F.col("batch_ts").alias("loaded_at"), "part"),
                               [{"page_id": run["page_id"], "batch_ts": run["batch_ts"].isoformat()} for run in runs])


def run_catalog(spark: SparkSession, t: Tables, work: str, limit: int = ALBUM_LIMIT) -> DimensionStore:
    """Every captured run in batch_ts order, each landed, loaded and merged in turn.

    All runs' files are landed by one job (existing files are kept) and loaded by another, into one staging part per
    run. One more job applies all runs in turn; each is committed as a generation of its own, and then staging is
    emptied. The starting dimension is first written in buckets, so merges read only those they need. Run again on
    the same ``work`` folder, it skips what is already done.
    """
    landing_root = f"{work}/landing"
    dim_store = DimensionStore(spark, f"{work}/track_dim", seed=t.track_dim)
    staging_store = StagingStore(spark, f"{work}/track_staging")
    docs = extract.enriched_documents(t.release_pages, t.album_details, t.album_track_pages, limit)
    land_runs(docs, landing_root, skip_existing=True)
    report = extract.run_report(t.release_pages, t.album_details, t.album_track_pages, limit)
    # One row per run: the schedule is metadata and drives the loop.
    runs = [r.asDict() for r in report.where("status = 'landed'").orderBy("batch_ts", "page_id").collect()]
    if dim_store.latest() is None:
        dim_store.write_full(t.track_dim, info={"source": "start"})
    finish_reset(dim_store, staging_store)
    staged = {staging_store.part_info(n).get("page_id") for n in staging_store.parts()}
    if missing := [run for run in runs if run["page_id"] not in staged]:
        load_landed_runs(spark, missing, landing_root, staging_store, f"{work}/rejected-{uuid.uuid4().hex[:12]}")
    merge_parts_job(dim_store, staging_store, staging_store.pending_parts())
    return dim_store


def run_outcomes(report: DataFrame, dim: DataFrame, documents: DataFrame) -> DataFrame:
    """The run report with how each run's merge treated its tracks.

    One pass labels the documents of all runs against the state their run found, as merges one by one would.
    """
    staged = documents.select("raw", F.lit("").alias("source_file"), F.col("batch_ts").alias("loaded_at"))
    judged = scd2.judge_changes(dim, scd2.incoming_batches(staged).select(*scd2.CHANGE_COLUMNS))
    names = {label: f"{label}_tracks" for label in scd2.LABELS}
    counts = judged.groupBy(F.col("loaded_at").alias("batch_ts")).agg(
        *[F.count_if(F.col("label") == label).alias(name) for label, name in names.items() if label != "absent"])
    # The window runs over one row per run.
    before = F.sum("new_tracks").over(Window.orderBy("batch_ts", "page_id").rowsBetween(Window.unboundedPreceding, -1))
    known = dim.where("is_current_flag").agg(F.count_distinct("track_id")).scalar() + F.coalesce(before, F.lit(0))
    landed = F.col("status") == "landed"
    counted = report.join(counts, "batch_ts", "left").withColumn("absent_tracks", known - F.col("changed_tracks")
                                                                 - F.col("unchanged_tracks") - F.col("stale_tracks"))
    # Tracks without an id are fetched but not merged.
    absent = F.coalesce("absent_tracks", known)
    return counted.withColumn("absent_tracks", absent).select(
        "page_id", "batch_ts", "albums_found", "tracks_fetched", "status",
        *[F.when(landed, F.coalesce(names[label], F.lit(0))).cast("long").alias(names[label])
          for label in ("new", "changed", "unchanged", "stale", "absent")])


def daily_run_outcomes(spark: SparkSession, tables_dir: str, limit: int = ALBUM_LIMIT) -> DataFrame:
    """What the daily job does in every captured run, written as a table."""
    t, work = Tables(spark, tables_dir), scratch_dir(spark, "daily")
    responses = t.release_pages, t.album_details, t.album_track_pages
    outcomes = run_outcomes(extract.run_report(*responses, limit), t.track_dim, extract.enriched_documents(*responses, limit))
    outcomes.write.parquet(f"{work}/run_outcomes")
    return spark.read.parquet(f"{work}/run_outcomes")


def catalog_history(t: Tables, limit: int = ALBUM_LIMIT) -> DataFrame:
    """The dimension that all captured runs leave, from one pass over their documents."""
    docs = extract.enriched_documents(t.release_pages, t.album_details, t.album_track_pages, limit)
    staged = docs.select("raw", F.lit("").alias("source_file"), F.col("batch_ts").alias("loaded_at"))
    return scd2.replay_batches(t.track_dim, staged).dimension


def track_album_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One timeline of every track's and its album's versions, written as a table."""
    t, folder = Tables(spark, tables_dir), f"{scratch_dir(spark, 'timeline')}/track_album_timeline"
    timeline.track_album_timeline(catalog_history(t), album_history(t.album_details)).write.parquet(folder)
    return spark.read.parquet(folder)


def daily_catalog_run(spark: SparkSession, tables_dir: str, limit: int = ALBUM_LIMIT) -> DataFrame:
    """The whole daily job over every captured run; returns the final dimension."""
    return run_catalog(spark, Tables(spark, tables_dir), scratch_dir(spark, "daily"), limit).read()


def left_out_of_catch_up(rejected: DataFrame, loaded: DataFrame, report: DataFrame) -> DataFrame:
    """What a catch-up passes over: rejected files, files without a stamp in their name, and failed runs."""
    return (rejected.select(F.col("file_path").alias("name"), F.lit("rejected file").alias("reason"))
            .union(loaded.where("loaded_at is null").select("source_file", F.lit("file without a stamp")).distinct())
            .union(report.where("status = 'failed'").select(F.col("page_id").cast("string"), F.lit("failed run"))))


def catch_up(t: Tables, dim_store: DimensionStore, staging_store: StagingStore, work: str, limit: int = ALBUM_LIMIT) -> dict:
    """Merge staging, landed files and captured runs in time order, as one generation; then empty staging.

    What had to be left out is listed in a ``left-out`` folder of ``work`` first. A stop leaves the old
    dimension or the new one, and another call over the same input changes nothing. Returns the label counts.
    """
    finish_reset(dim_store, staging_store)
    through, attempt = staging_store.newest(), uuid.uuid4().hex[:12]
    responses = t.release_pages, t.album_details, t.album_track_pages
    landing.rejected_files(t.landed_lines).write.parquet(f"{work}/rejected-{attempt}")
    rejected = t.landed_lines.sparkSession.read.parquet(f"{work}/rejected-{attempt}")
    loaded = landing.load_accepted(t.landed_lines, rejected)
    left_out_of_catch_up(rejected, loaded, extract.run_report(*responses, limit)).write.parquet(f"{work}/left-out-{attempt}")
    batches = waiting_batches(staging_store.read(through), landing.staged_rows(loaded),
                              extract.enriched_documents(*responses, limit))
    report = dim_store.merge(one_change_per_time(dim_store.read(), batches), _now(), order=(PLACE,),
                             info={"source": "catch-up", "staged": {"store": staging_store.root, "through": through}})
    staging_store.reset(through)
    return report


def outage_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension after everything that waited during an outage is merged in time order."""
    t, work = Tables(spark, tables_dir), scratch_dir(spark, "catch-up")
    dim_store = DimensionStore(spark, f"{work}/track_dim", seed=t.track_dim)
    catch_up(t, dim_store, StagingStore(spark, f"{work}/track_staging", seed=t.track_staging), work)
    return dim_store.read()


def popularity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from chronotrack.operators.dimension_reports import popularity_history as history
    return history(popularity_versions(spark, tables_dir))


# ---------------------------------------------------------------- setup

NAMESPACES = {"raw_landing": {"tracks_staging": "STAGING_DDL"}, "dimensions": {"track_dim": "DIM_DDL"}}


def create_tables(spark: SparkSession, warehouse_root: str) -> list[tuple[str, str]]:
    """Create both namespaces and the empty staging and dimension tables, if absent."""
    from chronotrack import spec
    created = []
    for ns, tables in NAMESPACES.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
        for table, ddl_name in tables.items():
            ddl = getattr(spec, ddl_name)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {ns}.{table} ({ddl}) USING parquet "
                      f"LOCATION '{warehouse_root}/{ns}.db/{table}'")
            created.append((ns, table))
    return created


def dimension_table_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the tables, then compare their declared columns with the given tables'.

    One row per declared column: namespace, table_name, column_name, declared
    type, the type found in the matching table of ``tables_dir`` and the rows
    that table holds.
    """
    t = Tables(spark, tables_dir)
    created = create_tables(spark, scratch_dir(spark, "warehouse"))
    given = {"tracks_staging": t.track_staging, "track_dim": t.track_dim}
    frames = []
    for ns, table in created:
        found = {f.name: f.dataType.simpleString() for f in given[table].schema.fields}
        declared = spark.table(f"{ns}.{table}").schema.fields
        meta = spark.createDataFrame(
            [(ns, table, f.name, f.dataType.simpleString(), found.get(f.name)) for f in declared],
            "namespace string, table_name string, column_name string, declared_type string, given_type string")
        rows = given[table].agg(F.count(F.lit(1)).alias("given_rows")).scalar()
        frames.append(meta.withColumn("given_rows", rows))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
