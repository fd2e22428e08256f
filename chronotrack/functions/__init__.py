"""Column expressions: JSON access, row hash, release dates and file stamps."""

from chronotrack.functions.dates import release_date, release_date_form
from chronotrack.functions.hashing import row_hash
from chronotrack.functions.json import (
    doc_field, json_state, key_text, object_fields, parse_document,
)

__all__ = [
    "doc_field", "json_state", "key_text", "parse_document",
    "release_date", "release_date_form", "row_hash",
    
]
