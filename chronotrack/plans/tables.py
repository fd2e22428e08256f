"""Loading the catalog's tables from a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronotrack.session import ensure_utc, load_table


class Tables:
    """Lazy access to the catalog tables under one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        ensure_utc(spark)
        self.spark = spark
        self.dir = tables_dir

    def _t(self, name: str) -> DataFrame:
        return load_table(self.spark, self.dir, name)

    @property
    def release_pages(self) -> DataFrame:
        return self._t("release_pages")

    @property
    def album_details(self) -> DataFrame:
        return self._t("album_details")

    @property
    def album_track_pages(self) -> DataFrame:
        return self._t("album_track_pages")

    @property
    def landed_lines(self) -> DataFrame:
        return self._t("landed_lines")

    @property
    def track_staging(self) -> DataFrame:
        return self._t("track_staging")

    @property
    def landed_staging(self) -> DataFrame:
        return self._t("landed_staging")

    @property
    def track_dim(self) -> DataFrame:
        return self._t("track_dim")

    @property
    def catalog_notices(self) -> DataFrame:
        return self._t("catalog_notices")
