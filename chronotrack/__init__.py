"""chronotrack: a Spark-native ingest and type 2 history engine for a music catalog.

Captured API responses become enriched track documents, land as JSON Lines, load
into staging with file lineage, and are merged into a slowly changing dimension of
type 2 (one row per version of each track). Every step is a DataFrame
transformation; only the sources and the dimension store touch storage.
"""

__version__ = "0.1.0"
