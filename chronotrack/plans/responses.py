"""Jobs over the captured API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronotrack.operators import album_history as albums, extract
from chronotrack.plans.tables import Tables
from chronotrack.session import scratch_dir
from chronotrack.spec import ALBUM_LIMIT


def release_album_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.listed_albums(Tables(spark, tables_dir).release_pages)


def first_albums_per_run(spark: SparkSession, tables_dir: str, limit: int = ALBUM_LIMIT) -> DataFrame:
    listed = extract.listed_albums(Tables(spark, tables_dir).release_pages, limit)
    return listed.select("page_id", "batch_ts", "album_pos", "album_id")


def duplicate_album_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.duplicate_listings(Tables(spark, tables_dir).release_pages)


def album_track_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.track_items(Tables(spark, tables_dir).album_track_pages)


def empty_album_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.empty_listings(Tables(spark, tables_dir).album_track_pages)


def truncated_track_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.truncated_listings(Tables(spark, tables_dir).album_track_pages)


def invalid_response_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return extract.invalid_bodies(t.release_pages, t.album_details, t.album_track_pages)


def album_enrichment_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = extract.album_fields(Tables(spark, tables_dir).album_details)
    return fields.select("page_id", "album_id", "name", "release_date_text", "album_type", "popularity",
                         "popularity_state")


def album_lookup_failures(spark: SparkSession, tables_dir: str, limit: int = ALBUM_LIMIT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return extract.lookup_failures(t.release_pages, t.album_details, t.album_track_pages, limit)


def enrich_run_tracks(spark: SparkSession, tables_dir: str, limit: int = ALBUM_LIMIT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return extract.enriched_tracks(t.release_pages, t.album_details, t.album_track_pages, limit)


def run_report(spark: SparkSession, tables_dir: str, limit: int = ALBUM_LIMIT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return extract.run_report(t.release_pages, t.album_details, t.album_track_pages, limit)


def album_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of every captured album as a table of its own."""
    folder = f"{scratch_dir(spark, 'albums')}/album_dim"
    albums.album_history(Tables(spark, tables_dir).album_details).write.parquet(folder)
    return spark.read.parquet(folder)
