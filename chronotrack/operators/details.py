"""Album and artist details that the row hash ignores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronotrack.operators.latest import latest_per_key_and_batch
from chronotrack.spec import DIM_COLUMNS

UNHASHED = ["album_name", "album_release_date", "album_type", "primary_artist_name", "all_artist_ids", "all_artist_names"]


def refresh_details(dim: DataFrame, labels: DataFrame, incoming: DataFrame) -> DataFrame:
    """``dim`` with the unhashed details of newer documents in the current rows of unchanged tracks.

    ``labels`` is what classify gives for ``incoming`` (one flattened document per track). No version opens or closes.
    """
    newer = labels.where("label = 'unchanged' and incoming_loaded_at > current_start").select(
        "track_id", F.col("current_sk").alias("track_sk"))
    details = newer.join(incoming, "track_id").select("track_id", "track_sk", F.struct(*UNHASHED).alias("_new"))
    joined = dim.join(details, ["track_id", "track_sk"], "left")
    return joined.select(*[F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c) if c in UNHASHED
                           else F.col(c) for c in DIM_COLUMNS])


def credit_history(staging: DataFrame) -> DataFrame:
    """One row per track, artist and longest stretch of loads that credit the artist in one role.

    Each load's document credits all its artists: the first listed as primary, the others as featured.
    Loads of a track are numbered, so a stretch is a run of consecutive numbers.
    """
    by_time = Window.partitionBy("track_id").orderBy("loaded_at")
    artists = F.try_variant_get(F.try_parse_json("raw"), "$.artists", "array<struct<id: string, name: string>>")
    loads = latest_per_key_and_batch(staging).select(
        "track_id", "loaded_at", artists.alias("_artists"), F.row_number().over(by_time).alias("_n"), F.lead("loaded_at").over(by_time).alias("_next"))
    listed = loads.select("track_id", "loaded_at", "_n", "_next", F.posexplode("_artists").alias("_place", "_artist")).where("_artist.id is not null")
    credits = listed.groupBy("track_id", F.col("_artist.id").alias("artist_id"), "loaded_at", "_n", "_next").agg(
        F.min(F.struct("_place", F.col("_artist.name").alias("name"))).alias("_first"))
    role = F.when(F.col("_first._place") == 0, "primary").otherwise("featured")
    runs = Window.partitionBy("track_id", "artist_id", "role").orderBy("_n")
    stretches = credits.withColumn("role", role).withColumn("_stretch", F.col("_n") - F.row_number().over(runs))
    return stretches.groupBy("track_id", "artist_id", "role", "_stretch").agg(
        F.min(F.struct("loaded_at", "_first.name")).alias("_from"), F.max(F.struct("loaded_at", "_next")).alias("_to")).select(
        "track_id", "artist_id", F.col("_from.loaded_at").alias("valid_from"), F.col("_to._next").alias("valid_to"), "role",
        F.col("_from.name").alias("artist_name"), F.col("_to._next").isNull().alias("is_current"))
