"""Flatten staged JSON track documents into the dimension's typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronotrack.functions.dates import release_date
from chronotrack.functions.hashing import row_hash
from chronotrack.functions.json import doc_field, key_text
from chronotrack.spec import DIM_ATTRIBUTE_COLUMNS, TRACK_SPEC, DimensionSpec


def artist_arrays(doc: Column, max_artists: int = 3) -> tuple[Column, Column, Column]:
    """(artist_count, ids, names) of the first ``max_artists`` artists of a variant document.

    Ids and names each leave out their own NULLs, so the two arrays can differ in
    length; no artists gives two empty arrays, never NULL.
    """
    artists = F.try_variant_get(doc, "$.artists", "array<struct<id: string, name: string>>")
    return artist_arrays_of(artists, max_artists)


def artist_arrays_of(artists: Column, max_artists: int = 3) -> tuple[Column, Column, Column]:
    """The same, from an already typed ``array<struct<id, name>>``."""
    first = F.slice(F.coalesce(artists, F.array()), 1, max_artists)
    ids = F.array_compact(F.transform(first, lambda a: a.getField("id")))
    names = F.array_compact(F.transform(first, lambda a: a.getField("name")))
    count = F.coalesce(F.array_size(artists), F.lit(0))
    return count, ids, names


def typed_document(raw: Column, spec: DimensionSpec = TRACK_SPEC) -> Column:
    """The fields a dimension reads, cast from the JSON text in one pass.

    Absent keys, JSON null and values that do not cast give NULL field by field.
    """
    return F.try_variant_get(F.try_parse_json(raw), "$", spec.document_type)


def flattened_columns(spec: DimensionSpec = TRACK_SPEC) -> list[Column]:
    """The 13 attribute columns and the row hash, over the typed document ``_d``."""
    values = {a.name: F.expr(a.field) for a in spec.attributes}
    _, ids, names = artist_arrays_of(F.col("_d.artists"), spec.max_artists)
    values["album_release_date"] = release_date(values.pop("album_release_date_text"))
    values["all_artist_ids"] = ids
    values["all_artist_names"] = names
    cols = [values[name].alias(name) for name in DIM_ATTRIBUTE_COLUMNS]
    cols.append(row_hash(*[values[name] for name in spec.tracked]).alias("row_hash"))
    return cols


def flatten_tracks(staged: DataFrame, raw: str = "raw", keep: tuple[str, ...] = ("source_file", "loaded_at"),
                   spec: DimensionSpec = TRACK_SPEC, drop_null_keys: bool = True) -> DataFrame:
    """One row per staged document: key, typed attributes, row hash and lineage.

    The key is read first (a column named like the key is reused when present,
    so an upstream grouping on it keeps its partitioning); rows without one are
    dropped before the document is parsed, once, and cast to the document's
    struct type in a single pass. Unknown fields are ignored.

    The typed document comes out of an ``explode``, which filters on its fields can't pass. Otherwise
    Spark moves them below and parses the text again for each field that they read.
    """
    key = F.col(spec.key) if spec.key in staged.columns else key_text(F.col(raw), spec.key_path)
    keyed = staged.select(key.alias(spec.key), raw, *[k for k in keep if k != raw])
    if drop_null_keys:
        keyed = keyed.where(F.col(spec.key).isNotNull())
    typed = keyed.select(spec.key, F.explode(F.array(typed_document(F.col(raw), spec))).alias("_d"), *keep)
    return typed.select(spec.key, *flattened_columns(spec), *keep)


def with_row_hash(df: DataFrame, raw: str = "raw", name: str = "row_hash",
                  spec: DimensionSpec = TRACK_SPEC) -> DataFrame:
    """``df`` with the row hash of its JSON text column ``raw``."""
    typed = df.withColumn("_d", typed_document(F.col(raw), spec))
    values = {a.name: F.expr(a.field) for a in spec.attributes}
    return typed.withColumn(name, row_hash(*[values[n] for n in spec.tracked])).drop("_d")
