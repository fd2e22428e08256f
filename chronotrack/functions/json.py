"""JSON documents as Spark variants.

A text is accepted as a document only when it is exactly one JSON object: no
trailing text, no second object, no bare value or array, no key repeated inside
an object. ``try_parse_json`` alone accepts ``{"a":1} junk``. So the text is parsed as
the first element of an array whose second is the text's own hash, and that hash must
come back in second place: a text can't hold it, and text that ends the array early,
or adds elements to it, moves it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_document(text: Column) -> Column:
    """Variant of a text that is exactly one JSON object, else NULL. Each text is parsed once."""
    check = F.xxhash64(text)
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), check.cast("string"), F.lit("]")))
    is_object = F.startswith(F.ltrim(text, F.lit(" \t\r\n")), F.lit("{"))
    return F.when(is_object & (F.try_variant_get(parsed, "$[1]", "bigint") == check), F.try_variant_get(parsed, "$[0]", "variant"))


def object_fields(value: Column) -> Column:
    """The fields of a variant that is an object, NULL for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def doc_field(doc: Column, path: str, type_name: str) -> Column:
    """Typed field of a document; absent keys, JSON null and failed casts give NULL."""
    return F.try_variant_get(doc, path, type_name)


def json_state(doc: Column, path: str) -> Column:
    """'absent', 'null' or 'value' for a path: the three kinds of missing differ."""
    v = F.try_variant_get(doc, path, "variant")
    return F.when(v.isNull(), F.lit("absent")).when(F.is_variant_null(v), F.lit("null")).otherwise(F.lit("value"))


def key_text(raw: Column, path: str = "$.id") -> Column:
    """Business key text of a staged JSON text, read without building a variant.

    Used for grouping large staging volumes: only the key is extracted, and the
    full document is parsed once per winning row afterwards.
    """
    return F.get_json_object(raw, path)
