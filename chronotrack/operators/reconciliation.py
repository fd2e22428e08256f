"""Compare what was landed with what its loads left in staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronotrack.operators import landing


def landed_vs_staged(lines: DataFrame, staged: DataFrame) -> DataFrame:
    """Per file: accepted lines, staged rows, and the texts missing from or surplus in staging.

    Texts are compared by their SHA-256 and counted on both sides before the shuffle,
    so a line that repeats many times costs one row.
    """
    rejected = landing.rejected_files(lines).select(F.col("file_path").alias("source_file"), F.lit(True).alias("rejected"))
    accepted = landing.load_accepted(lines, landing.rejected_files(lines))

    def texts(df: DataFrame, landed: int) -> DataFrame:
        return df.select("source_file", F.unhex(F.sha2("raw", 256)).alias("text"), F.lit(landed).alias("landed"),
                         F.lit(1 - landed).alias("staged"))

    # Files without any accepted line still get a row.
    files = lines.select(F.col("file_path").alias("source_file"), F.lit(None).cast("binary").alias("text"),
                         F.lit(0).alias("landed"), F.lit(0).alias("staged")).distinct()
    counts = (texts(accepted, 1).unionByName(texts(staged, 0)).unionByName(files)
              .groupBy("source_file", "text").agg(F.sum("landed").alias("landed"), F.sum("staged").alias("staged")))
    per_file = counts.groupBy("source_file").agg(
        F.sum("landed").alias("accepted_lines"), F.sum("staged").alias("staged_rows"),
        F.sum(F.greatest(F.col("landed") - F.col("staged"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("staged") - F.col("landed"), F.lit(0))).alias("surplus_rows"))
    status = (F.when((F.col("missing_rows") == 0) & (F.col("surplus_rows") == 0), "complete")
              .when((F.col("accepted_lines") > 0) & (F.col("staged_rows") == 0), "not_loaded")
              .when(F.col("missing_rows") > 0, "partial").otherwise("surplus"))
    return per_file.join(rejected, "source_file", "left").select(
        "source_file", F.coalesce("rejected", F.lit(False)).alias("rejected"), "accepted_lines", "staged_rows", "missing_rows",
        "surplus_rows", status.alias("status"))
