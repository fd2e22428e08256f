"""Change-detection hash of the tracked columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SEPARATOR = "||"


def row_hash(*cols: Column) -> Column:
    """Lower-case MD5 hex of the values as text joined by '||'.

    Each value is cast to text (booleans 'true'/'false', integers in decimal) and
    NULL becomes the empty string, so NULL and '' hash alike and the hash is
    never NULL.
    """
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(HASH_SEPARATOR, *parts))
