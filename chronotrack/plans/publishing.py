"""The dimension as a catalog table that others query by name."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronotrack.operators import scd2
from chronotrack.operators.flatten import flatten_tracks
from chronotrack.plans.tables import Tables
from chronotrack.session import scratch_dir
from chronotrack.sources.staging import StagingStore
from chronotrack.spec import DIM_COLUMNS, DIM_DDL, TRACK_LENGTH_LIMITS

TABLE = "dimensions.track_dim"
SET_ASIDE = "dimensions.track_dim_set_aside"


def exceeded_limits() -> Column:
    """Names of the columns whose text is longer than the table declares, with length and limit."""
    return F.array_compact(F.array(*[
        F.when(F.char_length(name) > limit, F.struct(F.lit(name).alias("column_name"), F.char_length(name).alias("length"),
                                                     F.lit(limit).alias("limit")))
        for name, limit in TRACK_LENGTH_LIMITS.items()]))


def point_table(spark: SparkSession, table: str, columns: str, folder: str) -> None:
    """Make a catalog table show the rows in ``folder``; readers see either the old or the new rows."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{folder}'")


def publish_dimension(dim: DataFrame, staging_store: StagingStore, folder: str) -> DataFrame:
    """Merge staging into ``dim`` and publish the result as ``dimensions.track_dim``.

    Rows with a text over its declared limit, in staging or the dimension, take no part; they
    are listed in ``dimensions.track_dim_set_aside``. Staging is emptied once the table is written.
    """
    spark = dim.sparkSession
    through = staging_store.newest()
    staged = flatten_tracks(staging_store.read(through), keep=("raw", "source_file", "loaded_at")) \
        .withColumn("exceeded", exceeded_limits())
    checked = dim.withColumn("exceeded", exceeded_limits())
    columns = ["track_id", F.inline("exceeded")]
    aside = staged.select(F.lit("staging").alias("origin"), *columns).unionByName(
        checked.select(F.lit("dimension").alias("origin"), *columns))
    aside.write.parquet(f"{folder}/set_aside")

    last_key = dim.agg(F.coalesce(F.max("track_sk"), F.lit(0))).first()[0]
    incoming = scd2.incoming_latest(staged.where(F.size("exceeded") == 0).select("raw", "source_file", "loaded_at"))
    merged = scd2.apply_changes(checked.where(F.size("exceeded") == 0).drop("exceeded"), incoming.select(*scd2.CHANGE_COLUMNS),
                                dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), start_after=last_key)
    merged.dimension.select(*DIM_COLUMNS).write.parquet(f"{folder}/track_dim")
    point_table(spark, SET_ASIDE, "origin STRING, track_id STRING, column_name STRING, length INT, limit INT",
                f"{folder}/set_aside")
    point_table(spark, TABLE, DIM_DDL, f"{folder}/track_dim")
    staging_store.reset(through)
    return spark.table(TABLE)


def publish_dimension_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    folder = scratch_dir(spark, "published")
    return publish_dimension(t.track_dim, StagingStore(spark, f"{folder}/track_staging", seed=t.track_staging), folder)
