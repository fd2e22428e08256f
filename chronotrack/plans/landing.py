"""Jobs over landed JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronotrack.functions.stamps import stamp_of_path, stamp_to_timestamp
from chronotrack.operators import landing, reconciliation
from chronotrack.plans.tables import Tables


def file_stamp_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = Tables(spark, tables_dir).landed_lines
    per_file = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
    stamp = stamp_of_path(F.col("file_path"))
    return per_file.select("file_path", stamp.alias("stamp"), stamp_to_timestamp(stamp).alias("batch_ts"), "lines")


def rejected_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.rejected_files(Tables(spark, tables_dir).landed_lines)


def loaded_landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the loader takes from the landed files (not yet appended anywhere)."""
    return landing.load_accepted(Tables(spark, tables_dir).landed_lines)


def landed_vs_staged_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reconciliation.landed_vs_staged(t.landed_lines, t.landed_staging)


def out_of_order_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    staged_max = t.track_staging.agg(F.max("loaded_at").alias("m")).scalar()
    files = file_stamp_times(spark, tables_dir)
    late = files.where(F.col("batch_ts").isNull() | (F.col("batch_ts") <= staged_max))
    return late.select("file_path", "batch_ts", staged_max.alias("staged_max"), "lines")
