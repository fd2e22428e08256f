"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from chronotrack.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every id in ``links`` (a, b) with the smallest id it is connected to.

    Each pass takes the smallest label among an id's neighbours and then follows the
    label's own label, so labels spread over doubling distances. Returns ``id`` and
    ``component``; an empty link table gives an empty result.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
                    .select("id", F.least("id", "low").alias("component")), "labels")
    while True:
        near = (both.join(labels.select(F.col("id").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        jumped = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        after = stored(labels.join(near, "id").join(jumped, "component")
                       .select("id", F.least("component", "near", "next").alias("new"), "component"), "labels")
        changed = not after.where("new < component").isEmpty()
        labels = after.select("id", F.col("new").alias("component"))
        if not changed:
            return labels
