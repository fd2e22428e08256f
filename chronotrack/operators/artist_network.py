"""Artists ranked by their place in the network of artists credited together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronotrack.operators.dimension_reports import current_snapshot

DAMPING = 0.85


def artist_links(dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(links, shared): the weight of each link, in both directions, and each artist's rows shared with others."""
    credits = current_snapshot(dim, ("all_artist_ids",)).select(
        F.array_distinct(F.array_compact("all_artist_ids")).alias("artists")).where("size(artists) > 1")
    shared = credits.select(F.explode("artists").alias("artist_id")).groupBy("artist_id").agg(F.count(F.lit(1)).alias("shared_tracks"))
    # A row credits three artists at most, so it gives few pairs.
    pairs = credits.select(F.explode("artists").alias("a"), "artists").select("a", F.explode("artists").alias("b")).where("a <> b")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight")), shared


def artist_influence(dim: DataFrame, damping: float = DAMPING, tolerance: float = 1e-5, max_steps: int = 200) -> DataFrame:
    """Weighted PageRank of every artist linked to another.

    Links count both ways, so the ranking's equations have real eigenvalues within the damping factor.
    Chebyshev acceleration then needs about a third of the plain method's steps. Steps end when no influence
    changes by more than ``tolerance`` of itself.
    """
    links, shared = artist_links(dim)
    links = links.checkpoint()
    totals = links.groupBy("a").agg(F.sum("weight").alias("total"), F.count(F.lit(1)).alias("partners"))
    artists = totals.join(shared.withColumnRenamed("artist_id", "a"), "a").checkpoint()
    size = artists.agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("all")).first()
    if not size.n:
        return artists.select(F.col("a").alias("artist_id"), "partners", "shared_tracks", F.lit(0.0).alias("influence"))
    # Each link's share of its source's influence. Without damping, an artist's rank is its share of all weights: a good start.
    shares = links.join(totals, "a").select(F.col("a").alias("source"), F.col("b").alias("a"), (F.col("weight") / F.col("total")).alias("share")).checkpoint()
    ranks = artists.select("a", (F.col("total") / size["all"]).alias("now"), F.lit(0.0).alias("before"))
    factor = 1.0
    for step in range(max_steps):
        received = (shares.join(ranks.select(F.col("a").alias("source"), "now"), "source")
                    .groupBy("a").agg(F.sum(F.col("share") * F.col("now")).alias("received")))
        plain = (1 - damping) / size.n + damping * F.col("received")
        ranks = ranks.join(received, "a").select(
            "a", (F.lit(factor) * (plain - F.col("before")) + F.col("before")).alias("next"), "now").select(
            "a", F.col("next").alias("now"), F.col("now").alias("before")).checkpoint()
        factor = 1 / (1 - damping ** 2 / 2) if step == 0 else 1 / (1 - damping ** 2 * factor / 4)
        if ranks.agg(F.max(F.abs(F.col("now") / F.col("before") - 1))).first()[0] <= tolerance:
            break
    return artists.join(ranks, "a").select(F.col("a").alias("artist_id"), "partners", "shared_tracks", F.col("now").alias("influence"))
