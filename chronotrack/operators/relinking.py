"""Match tracks that left the source with tracks that came in under another id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronotrack.operators.dimension_reports import current_snapshot

MATCH_ORDER = ["name_edits", "duration_diff_ms", "track_id", "new_track_id"]


def plain_name(name: Column) -> Column:
    """Lower case, single spaces, and without a remark such as `` (Live)`` or `` - Remastered``."""
    spaced = F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))
    return F.regexp_replace(spaced, r"(?s) (?:- |\().*$", "")


def relink_candidates(notices: DataFrame, dim: DataFrame, max_diff_ms: int = 2000, edit_share: int = 5) -> DataFrame:
    """Pairs of a lost and a found track with one first artist, close lengths and nearly the same name.

    Only tracks of one artist whose lengths fall into the same or neighbouring slots meet.
    Names may differ by one character in ``edit_share``.
    """
    removed = notices.where("change = 'removed'").select("track_id").distinct()
    added = notices.where("change = 'added'")
    slot = lambda ms: F.floor(ms / max_diff_ms)
    snapshot = current_snapshot(dim, ("track_name", "duration_ms", "primary_artist_id"))
    lost = (snapshot.join(removed, "track_id", "left_semi").join(added.select("track_id"), "track_id", "left_anti")
            .select("track_id", "primary_artist_id", "duration_ms", plain_name(F.col("track_name")).alias("name"))
            .withColumn("slot", slot(F.col("duration_ms"))))
    found = (added.join(dim.select("track_id"), "track_id", "left_anti")
             .select(F.col("track_id").alias("new_track_id"), "primary_artist_id", F.col("duration_ms").alias("new_ms"),
                     plain_name(F.col("track_name")).alias("new_name"))
             .withColumn("slot", F.explode(F.array(*[slot(F.col("new_ms")) + i for i in (-1, 0, 1)]))))
    allowed = F.floor(F.greatest(F.char_length("name"), F.char_length("new_name")) / edit_share)
    pairs = lost.join(found, ["primary_artist_id", "slot"]).select(
        "track_id", "new_track_id", F.abs(F.col("duration_ms") - F.col("new_ms")).alias("duration_diff_ms"),
        F.levenshtein("name", "new_name").alias("name_edits"), allowed.alias("_allowed"))
    return (pairs.where((F.col("duration_diff_ms") <= max_diff_ms) & (F.col("name_edits") <= F.col("_allowed")))
            .select(*MATCH_ORDER))


def one_to_one(matches: DataFrame, order: list[str], left: str, right: str) -> DataFrame:
    """The matches kept when going through them in ``order`` and using no id twice.

    A match that comes first among those of both its ids is kept whatever else happens. So all such
    matches are kept at once, their ids leave, and the rest goes on in the same way. Rows must differ in ``order``.
    """
    best = [F.row_number().over(Window.partitionBy(side).orderBy(*order)) == 1 for side in (left, right)]
    open_matches, kept = matches.distinct().checkpoint(), None
    while True:
        first = open_matches.withColumn("_l", best[0]).withColumn("_r", best[1]).where("_l and _r").drop("_l", "_r").checkpoint()
        kept = first if kept is None else kept.unionByName(first)
        open_matches = (open_matches.join(first.select(left), left, "left_anti")
                        .join(first.select(right), right, "left_anti").select(matches.columns).checkpoint())
        if open_matches.isEmpty():
            return kept


def relinked_tracks(notices: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per track that came back: its id in the dimension, its new id, and how far names and lengths differ."""
    kept = one_to_one(relink_candidates(notices, dim), MATCH_ORDER, "track_id", "new_track_id")
    return kept.select("track_id", "new_track_id", "name_edits", "duration_diff_ms")
