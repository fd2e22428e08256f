"""Extraction from captured API responses: listings, album fields, track items.

A run is one new-releases page. The daily job fetches the first ``limit`` listed
albums, looks up each album's detail and first page of tracks, copies four album
fields and the album's popularity onto every track, and lands the tracks. Here
the three kinds of response are tables of captured bodies, joined on
``(page_id, album_id)``; when a capture repeats, the greatest ``capture_id`` is
the one the job saw.

An element of a track page's items that isn't an object is no track: it is passed over everywhere,
and the others keep their positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronotrack.functions.json import doc_field, json_state, object_fields, parse_document
from chronotrack.spec import ALBUM_LIMIT

RESPONSE_KEYS = ["page_id", "album_id"]


def listed_albums(pages: DataFrame, limit: int | None = None) -> DataFrame:
    """One row per element of ``$.albums.items`` of each page that is one JSON object.

    With ``limit`` only positions below it are kept, per page.
    """
    doc = parse_document(F.col("body"))
    items = F.try_variant_get(doc, "$.albums.items", "array<variant>")
    exploded = pages.select("page_id", "batch_ts", F.posexplode(items).alias("album_pos", "_item"))
    if limit is not None:
        exploded = exploded.where(F.col("album_pos") < limit)
    item = F.col("_item")
    return exploded.select(
        "page_id", "batch_ts", F.col("album_pos").cast("int").alias("album_pos"),
        doc_field(item, "$.id", "string").alias("album_id"),
        doc_field(item, "$.name", "string").alias("album_name"),
        doc_field(item, "$.release_date", "string").alias("release_date_text"),
        doc_field(item, "$.album_type", "string").alias("album_type"),
        doc_field(item, "$.total_tracks", "int").alias("total_tracks"),
    )


def duplicate_listings(pages: DataFrame) -> DataFrame:
    listed = listed_albums(pages).where(F.col("album_id").isNotNull())
    return (listed.groupBy("page_id", "album_id")
            .agg(F.count(F.lit(1)).alias("listings"), F.min("album_pos").alias("first_pos"))
            .where(F.col("listings") >= 2))


def latest_capture(captures: DataFrame, keys: list[str] = RESPONSE_KEYS) -> DataFrame:
    """The capture with the greatest capture_id per key, with its parsed document.

    ``_doc`` is NULL when the chosen body is not exactly one JSON object.
    """
    chosen = F.max(F.struct("capture_id", "body")).alias("_c")
    latest = captures.groupBy(*keys).agg(chosen).select(*keys, "_c.capture_id", "_c.body")
    return latest.withColumn("_doc", parse_document(F.col("body")))


def popularity_value(doc: Column) -> tuple[Column, Column]:
    """(popularity, state): the value, 0 when the key is absent, NULL for JSON null."""
    state = json_state(doc, "$.popularity")
    value = (F.when(state == "absent", F.lit(0))
             .when(state == "null", F.lit(None).cast("int"))
             .otherwise(doc_field(doc, "$.popularity", "int")))
    return value, state


def album_fields(details: DataFrame) -> DataFrame:
    """Album fields copied onto tracks, per run and album, from the chosen capture."""
    latest = latest_capture(details).where(F.col("_doc").isNotNull())
    doc = F.col("_doc")
    pop, state = popularity_value(doc)
    return latest.select(
        "page_id", "album_id",
        doc_field(doc, "$.id", "string").alias("detail_id"),
        doc_field(doc, "$.name", "string").alias("name"),
        doc_field(doc, "$.release_date", "string").alias("release_date_text"),
        doc_field(doc, "$.album_type", "string").alias("album_type"),
        pop.alias("popularity"), state.alias("popularity_state"),
    )


def track_elements(doc: Column) -> Column:
    """The tracks of a parsed track page."""
    return F.filter(F.try_variant_get(doc, "$.items", "array<variant>"), lambda item: object_fields(item).isNotNull())


def track_items(track_pages: DataFrame) -> DataFrame:
    """One row per element of ``$.items`` of every track page that is one JSON object."""
    parsed = track_pages.select("capture_id", "page_id", "album_id", parse_document(F.col("body")).alias("_doc"))
    items = F.try_variant_get(F.col("_doc"), "$.items", "array<variant>")
    exploded = parsed.select("capture_id", "page_id", "album_id",
                             F.posexplode(items).alias("track_pos", "_item")).where(object_fields(F.col("_item")).isNotNull())
    return exploded.select("capture_id", "page_id", "album_id",
                           F.col("track_pos").cast("int").alias("track_pos"), *item_columns(F.col("_item")))


def item_columns(item: Column) -> list[Column]:
    artists = F.try_variant_get(item, "$.artists", "array<variant>")
    return [
        doc_field(item, "$.id", "string").alias("track_id"),
        doc_field(item, "$.name", "string").alias("track_name"),
        doc_field(item, "$.duration_ms", "int").alias("duration_ms"),
        doc_field(item, "$.explicit", "boolean").alias("is_explicit"),
        doc_field(item, "$.track_number", "int").alias("track_number"),
        doc_field(item, "$.disc_number", "int").alias("disc_number"),
        doc_field(item, "$.is_local", "boolean").alias("is_local"),
        doc_field(item, "$.preview_url", "string").alias("preview_url"),
        F.coalesce(F.array_size(artists), F.lit(0)).cast("int").alias("artist_count"),
        doc_field(item, "$.artists[0].id", "string").alias("primary_artist_id"),
    ]


def page_shapes(track_pages: DataFrame) -> DataFrame:
    """Per track-page capture that is one JSON object: total, next state and item count."""
    parsed = track_pages.select("capture_id", "page_id", "album_id",
                                parse_document(F.col("body")).alias("_doc")).where(F.col("_doc").isNotNull())
    doc = F.col("_doc")
    items = track_elements(doc)
    return parsed.select("capture_id", "page_id", "album_id",
                         doc_field(doc, "$.total", "int").alias("total"),
                         json_state(doc, "$.next").alias("next_state"),
                         F.coalesce(F.array_size(items), F.lit(0)).cast("int").alias("captured"))


def empty_listings(track_pages: DataFrame) -> DataFrame:
    return page_shapes(track_pages).where(F.col("captured") == 0).select("capture_id", "page_id", "album_id", "total")


def truncated_listings(track_pages: DataFrame) -> DataFrame:
    shapes = page_shapes(track_pages)
    cut = (shapes.where((F.col("next_state") == "value") | (F.col("total") > F.col("captured")))
           .withColumn("missing", F.coalesce(F.col("total") - F.col("captured"), F.lit(0)).cast("int")))
    return cut.select("capture_id", "page_id", "album_id", "total", "captured", "missing")


def invalid_bodies(pages: DataFrame, details: DataFrame, track_pages: DataFrame) -> DataFrame:
    """Captured rows, across the three tables, whose body is not one JSON object."""
    def bad(df: DataFrame, source: str, capture: Column, album: Column) -> DataFrame:
        return df.where(parse_document(F.col("body")).isNull()).select(
            F.lit(source).alias("source"), capture.cast("long").alias("capture_id"), "page_id",
            album.cast("string").alias("album_id"), F.char_length("body").cast("int").alias("body_length"))
    return (bad(pages, "release_pages", F.col("page_id"), F.lit(None))
            .unionByName(bad(details, "album_details", F.col("capture_id"), F.col("album_id")))
            .unionByName(bad(track_pages, "album_track_pages", F.col("capture_id"), F.col("album_id"))))


def fetched_responses(pages: DataFrame, details: DataFrame, track_pages: DataFrame,
                      limit: int = ALBUM_LIMIT) -> DataFrame:
    """The first ``limit`` listed albums of each run with the responses the job saw for them.

    One row per listing, repeats included: ``_detail`` and ``_tracks`` are the parsed responses, and
    ``reason`` says why the job could not use them (null if it could). Captures of
    albums that no run fetched are dropped before any body is grouped or parsed.
    """
    listed = listed_albums(pages, limit).select("page_id", "batch_ts", "album_pos", "album_id")
    wanted = listed.select(*RESPONSE_KEYS).distinct()

    def chosen(captures: DataFrame, name: str) -> DataFrame:
        return latest_capture(captures.join(wanted, RESPONSE_KEYS, "left_semi")).select(
            *RESPONSE_KEYS, F.col("_doc").alias(name), F.lit(True).alias(f"{name}_seen"))

    reason = (F.when(F.col("_detail_seen").isNull(), F.lit("missing_detail"))
              .when(F.col("_tracks_seen").isNull(), F.lit("missing_tracks"))
              .when(F.col("_detail").isNull() | F.col("_tracks").isNull(), F.lit("bad_body")))
    return (listed.join(chosen(details, "_detail"), RESPONSE_KEYS, "left")
            .join(chosen(track_pages, "_tracks"), RESPONSE_KEYS, "left").withColumn("reason", reason))


def lookup_failures(pages: DataFrame, details: DataFrame, track_pages: DataFrame,
                    limit: int = ALBUM_LIMIT) -> DataFrame:
    """(page_id, album_id, reason) for every fetched album the job could not use."""
    fetched = fetched_responses(pages, details, track_pages, limit)
    return fetched.where(F.col("reason").isNotNull()).select("page_id", "album_id", "reason").distinct()


def enriched_items(pages: DataFrame, details: DataFrame, track_pages: DataFrame,
                   limit: int = ALBUM_LIMIT) -> DataFrame:
    """Every track item of every run that does not fail, with the album detail applied.

    One row per listed element (positions below ``limit``, repeats included) and
    item of its chosen track page. Columns: page_id, batch_ts, album_pos,
    track_pos, ``_item`` (the item variant), ``_detail`` (the detail variant) and
    the album fields, including popularity.
    """
    # A run has at most ``limit`` rows here, so its window is small.
    failed = F.max(F.col("reason").isNotNull()).over(Window.partitionBy("page_id"))
    j = fetched_responses(pages, details, track_pages, limit).withColumn("_failed", failed).where(~F.col("_failed"))
    items = F.try_variant_get(F.col("_tracks"), "$.items", "array<variant>")
    exploded = j.select("page_id", "batch_ts", "album_pos", "album_id", "_detail",
                        F.posexplode(items).alias("track_pos", "_item")).where(object_fields(F.col("_item")).isNotNull())
    detail = F.col("_detail")
    pop, _ = popularity_value(detail)
    return exploded.select(
        "page_id", "batch_ts", "album_pos", F.col("track_pos").cast("int").alias("track_pos"), "_item",
        doc_field(detail, "$.id", "string").alias("detail_album_id"),
        doc_field(detail, "$.name", "string").alias("album_name"),
        doc_field(detail, "$.release_date", "string").alias("album_release_date_text"),
        doc_field(detail, "$.album_type", "string").alias("album_type"),
        pop.alias("popularity"),
    )


def enriched_tracks(pages: DataFrame, details: DataFrame, track_pages: DataFrame,
                    limit: int = ALBUM_LIMIT) -> DataFrame:
    """Typed columns of the enriched tracks: what each run hands to the landing step."""
    e = enriched_items(pages, details, track_pages, limit)
    item = F.col("_item")
    return e.select(
        "page_id", "album_pos", "track_pos",
        doc_field(item, "$.id", "string").alias("track_id"),
        doc_field(item, "$.name", "string").alias("track_name"),
        doc_field(item, "$.duration_ms", "int").alias("duration_ms"),
        doc_field(item, "$.explicit", "boolean").alias("is_explicit"),
        doc_field(item, "$.preview_url", "string").alias("preview_url"),
        F.col("detail_album_id").alias("album_id"), "album_name", "album_release_date_text", "album_type",
        "popularity",
    )


def enriched_documents(pages: DataFrame, details: DataFrame, track_pages: DataFrame,
                       limit: int = ALBUM_LIMIT) -> DataFrame:
    """Enriched track documents as JSON text, one per track, with run and order.

    Every field of the item is kept (unknown fields and JSON nulls included);
    ``album`` becomes {id, name, release_date, album_type} of the album detail and
    ``popularity`` the album's popularity, replacing any the item carried.
    """
    e = enriched_items(pages, details, track_pages, limit)
    kept = F.map_filter(object_fields(F.col("_item")), lambda k, v: ~k.isin("album", "popularity"))
    album = F.to_variant_object(F.struct(
        F.col("detail_album_id").alias("id"), F.col("album_name").alias("name"),
        F.col("album_release_date_text").alias("release_date"), F.col("album_type").alias("album_type")))
    added = F.create_map(F.lit("album"), album, F.lit("popularity"), F.col("popularity").cast("variant"))
    doc = F.to_variant_object(F.map_concat(kept, added))
    return e.select("page_id", "batch_ts", "album_pos", "track_pos", F.to_json(doc).alias("raw"))


def run_report(pages: DataFrame, details: DataFrame, track_pages: DataFrame,
               limit: int = ALBUM_LIMIT) -> DataFrame:
    """Per run: albums found, tracks fetched and whether it lands, is empty or fails.

    A page without a list of albums stops the job, so its run fails.
    """
    doc = parse_document(F.col("body"))
    items = F.try_variant_get(doc, "$.albums.items", "array<variant>")
    runs = pages.select("page_id", "batch_ts",
                        F.least(F.coalesce(F.array_size(items), F.lit(0)), F.lit(limit)).cast("int")
                        .alias("albums_found"), items.isNull().alias("_unreadable"))
    fetched = F.coalesce(F.array_size(track_elements(F.col("_tracks"))), F.lit(0))
    per_run = fetched_responses(pages, details, track_pages, limit).groupBy("page_id").agg(
        F.max(F.col("reason").isNotNull()).alias("_failed"), F.sum(fetched).alias("tracks_fetched"))
    j = runs.join(per_run, "page_id", "left").withColumn("_failed", F.col("_unreadable") | F.coalesce("_failed", F.lit(False)))
    tracks = F.when(F.col("_failed"), F.lit(0)).otherwise(F.coalesce(F.col("tracks_fetched"), F.lit(0)))
    status = (F.when(F.col("_failed"), F.lit("failed"))
              .when(tracks == 0, F.lit("empty")).otherwise(F.lit("landed")))
    return j.select("page_id", "batch_ts", "albums_found", tracks.cast("long").alias("tracks_fetched"),
                    status.alias("status"))
