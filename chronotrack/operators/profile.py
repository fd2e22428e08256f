"""Which fields staged documents hold, and of which type."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronotrack.functions.json import parse_document

_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def document_fields(text: str) -> set[tuple[str, str]]:
    """Every (path, type) of a JSON document, the root included as ``$``."""
    found, stack = set(), [("$", json.loads(text))]
    while stack:
        path, value = stack.pop()
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", inner) for key, inner in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[*]", inner) for inner in value)
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[tuple[str, str], list[int]] = {}
        for text, loaded in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.int64()).to_pylist()):
            for field in document_fields(text):
                own = counts.setdefault(field, [0, loaded, loaded])
                own[0] += 1
                own[1], own[2] = min(own[1], loaded), max(own[2], loaded)
        rows = [(path.encode("utf-8", "replace").decode(), kind, *own) for (path, kind), own in counts.items()]
        columns = list(zip(*rows)) or [[]] * 5
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        arrays[3:] = [a.cast(pa.timestamp("us")) for a in arrays[3:]]
        yield pa.RecordBatch.from_arrays(arrays, ["path", "json_type", "documents", "first_loaded_at", "last_loaded_at"])


def field_profile(staging: DataFrame) -> DataFrame:
    """Per path and JSON type: documents that hold it, their share, and when they were loaded.

    Documents are counted per batch inside the tasks, so only the profile itself is
    shuffled. Texts that are not exactly one JSON object are left out.
    """
    documents = staging.where(parse_document(F.col("raw")).isNotNull()).select("raw", "loaded_at")
    counted = documents.mapInArrow(_count, "path string, json_type string, documents long, "
                                           "first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz")
    profile = counted.groupBy("path", "json_type").agg(
        F.sum("documents").alias("documents"), F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at")).checkpoint()
    total = profile.where(F.col("path") == "$").agg(F.max("documents")).scalar()
    return profile.where(F.col("path") != "$").select(
        "path", "json_type", "documents", (F.col("documents") / total).alias("share"), "first_loaded_at", "last_loaded_at")
