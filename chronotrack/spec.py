"""Table layouts and the track dimension's configuration.

The SCD2 operators are generic over a ``DimensionSpec``: the business key, the
flattened attribute columns with their JSON paths and types, which of them are
hashed for change detection, and the declared text length limits.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Attribute:
    name: str
    path: str          # JSON path inside the staged document
    type: str          # Spark SQL type name the value is cast to
    field: str         # the same value as an expression over the typed document ``_d``


@dataclass(frozen=True)
class DimensionSpec:
    key: str
    key_path: str
    attributes: tuple[Attribute, ...]
    tracked: tuple[str, ...]                 # hashed columns, in hash order
    document_type: str                       # the fields read from a document, as one struct type
    sk: str = "track_sk"
    max_artists: int = 3
    length_limits: dict = field(default_factory=dict)

    @property
    def attribute_names(self) -> list[str]:
        return [a.name for a in self.attributes]


# The fields of a track document that the dimension reads, cast in one pass.
TRACK_DOCUMENT_TYPE = (
    "struct<id: string, name: string, duration_ms: int, explicit: boolean, popularity: int, "
    "preview_url: string, album: struct<id: string, name: string, release_date: string, album_type: string>, "
    "artists: array<struct<id: string, name: string>>>"
)

# The flattened columns of a track document: name, JSON path, type, typed field.
TRACK_ATTRIBUTES = (
    Attribute("track_name", "$.name", "string", "_d.name"),
    Attribute("duration_ms", "$.duration_ms", "int", "_d.duration_ms"),
    Attribute("is_explicit", "$.explicit", "boolean", "_d.explicit"),
    Attribute("popularity", "$.popularity", "int", "_d.popularity"),
    Attribute("preview_url", "$.preview_url", "string", "_d.preview_url"),
    Attribute("album_id", "$.album.id", "string", "_d.album.id"),
    Attribute("album_name", "$.album.name", "string", "_d.album.name"),
    Attribute("album_release_date_text", "$.album.release_date", "string", "_d.album.release_date"),
    Attribute("album_type", "$.album.album_type", "string", "_d.album.album_type"),
    Attribute("primary_artist_id", "$.artists[0].id", "string", "get(_d.artists, 0).id"),
    Attribute("primary_artist_name", "$.artists[0].name", "string", "get(_d.artists, 0).name"),
)

# The seven hashed columns, in the order they are joined for the row hash.
TRACK_TRACKED = ("track_name", "duration_ms", "is_explicit", "popularity",
                 "preview_url", "album_id", "primary_artist_id")

# Declared text length limits of the dimension, in characters.
TRACK_LENGTH_LIMITS = {
    "track_id": 32, "track_name": 255, "preview_url": 1024, "album_id": 32,
    "album_name": 255, "album_type": 50, "primary_artist_id": 32,
    "primary_artist_name": 255, "row_hash": 64,
}

TRACK_SPEC = DimensionSpec(
    key="track_id", key_path="$.id", attributes=TRACK_ATTRIBUTES,
    tracked=TRACK_TRACKED, document_type=TRACK_DOCUMENT_TYPE, length_limits=TRACK_LENGTH_LIMITS,
)

# Flattened attribute columns as stored in the dimension, in table order.
DIM_ATTRIBUTE_COLUMNS = [
    "track_name", "duration_ms", "is_explicit", "popularity", "preview_url",
    "album_id", "album_name", "album_release_date", "album_type",
    "primary_artist_id", "primary_artist_name", "all_artist_ids", "all_artist_names",
]

DIM_SCHEMA = T.StructType([
    T.StructField("track_sk", T.LongType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("is_explicit", T.BooleanType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("preview_url", T.StringType()),
    T.StructField("album_id", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("album_release_date", T.DateType()),
    T.StructField("album_type", T.StringType()),
    T.StructField("primary_artist_id", T.StringType()),
    T.StructField("primary_artist_name", T.StringType()),
    T.StructField("all_artist_ids", T.ArrayType(T.StringType())),
    T.StructField("all_artist_names", T.ArrayType(T.StringType())),
    T.StructField("row_hash", T.StringType()),
    T.StructField("effective_start_timestamp", T.TimestampNTZType()),
    T.StructField("effective_end_timestamp", T.TimestampNTZType()),
    T.StructField("is_current_flag", T.BooleanType()),
    T.StructField("version_number", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

DIM_COLUMNS = [f.name for f in DIM_SCHEMA.fields]

STAGING_SCHEMA = T.StructType([
    T.StructField("raw", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

LANDED_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# DDL of the two tables, for catalog setup.
STAGING_DDL = "raw STRING, source_file STRING, loaded_at TIMESTAMP_NTZ"
DIM_REQUIRED = ("track_sk", "track_id", "row_hash", "effective_start_timestamp", "is_current_flag")
DIM_DDL = ", ".join(
    f"{f.name} " + (f"VARCHAR({TRACK_LENGTH_LIMITS[f.name]})" if f.name in TRACK_LENGTH_LIMITS
                    else f.dataType.simpleString().upper()) + (" NOT NULL" if f.name in DIM_REQUIRED else "")
    for f in DIM_SCHEMA.fields)

# Landing layout: one file per run, named by the run's UTC second.
LANDING_FOLDER = "raw/tracks"
LANDING_PREFIX = "tracks_"
LANDING_SUFFIX = ".jsonl"
STAMP_FORMAT = "yyyyMMdd_HHmmss"

# The daily job fetches the first five listed albums of each run.
ALBUM_LIMIT = 5
