"""Mix sources to target weights, to the word where the documents allow it.

Every source has a budget of words. Whole passes over a source come first; the rest is
a subset-sum problem over document lengths. Documents are counted by exact length,
most of the rest is spread evenly over all lengths, and a bounded-knapsack dynamic
programme over the remaining length counts closes the gap. Documents of a length are then
picked in a seeded order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from chronotrack.llm.tables import narrow, stored
from chronotrack.session import load_table

WORD = r"[^\x20\x09-\x0D]+"
# Largest budget, in words, left to the dynamic programme.
EXACT_WORDS = 1 << 14
# Documents of one source and length are ranked in this many hash cells, so that a very
# common length is not one task.
CELLS = 1024


def source_targets(sizes: list[float], weights: list[float], most: float) -> list[float]:
    """Share the sum of sizes by weight; no source gets over ``most`` times its size, the excess is shared again."""
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), list(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = most * sizes[i]
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def close_gap(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """Bounded knapsack: how many documents of each length to take so that their sum is nearest to ``budget``.

    Reachable sums are the bits of one integer. A count is split into powers of two.
    """
    taken, steps, sums, keep = [0] * len(lengths), [], 1, (1 << (2 * budget + 1)) - 1
    for i, (length, count) in enumerate(zip(lengths, counts)):
        count, part = min(count, 2 * budget // length), 1
        while count and not sums >> budget & 1:
            part = min(part, count)
            steps.append((sums, i, part))
            sums |= sums << part * length & keep
            count, part = count - part, part * 2
        if sums >> budget & 1:
            break
    gap = next(g for g in range(budget + 1) if (sums >> (budget - g) | sums >> (budget + g)) & 1)
    total = budget - gap if sums >> (budget - gap) & 1 else budget + gap
    for before, i, part in reversed(steps):
        if not before >> total & 1:
            taken[i] += part
            total -= part * lengths[i]
    return taken


def choose_counts(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """Documents to take of each length (all positive, ascending) for a budget below their total."""
    total = sum(n * c for n, c in zip(lengths, counts))
    taken = [c * budget // total for c in counts]
    gap = budget - sum(n * t for n, t in zip(lengths, taken))
    for i in reversed(range(len(lengths))):
        if gap > EXACT_WORDS:
            more = min(counts[i] - taken[i], -(-(gap - EXACT_WORDS) // lengths[i]), gap // lengths[i])
            taken[i], gap = taken[i] + more, gap - more * lengths[i]
    rest = close_gap(lengths, [c - t for c, t in zip(counts, taken)], gap)
    return [t + r for t, r in zip(taken, rest)]


def _choose(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("size")
    group["extra"] = choose_counts(group["size"].tolist(), group["n"].tolist(), int(group["rest"].iloc[0]))
    return group[["source_no", "size", "extra"]]


def mix_sources(docs: DataFrame, weights: list[float], most: float = 3.0, seed: int = 1, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often each document goes into a mix of all sources.

    Sources in code-point order, null last, take the ``weights`` in turn. Returns one row per input
    row: ``doc_id``, ``source``, ``size`` (words; 0 for null), ``source_size``, ``target`` (the source's budget)
    and ``copies``. Texts without words are taken once for every whole pass. Rows with equal ids are
    chosen independently. One row per source is held by Spark's driver.
    """
    sized = stored(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    totals = sorted(sized.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                    key=lambda r: (r.source is None, r.source or ""))
    targets = source_targets([r.size for r in totals], [weights[i % len(weights)] for i in range(len(totals))], most)
    rows = []
    for i, (r, target) in enumerate(zip(totals, targets)):
        passes = int(target // r.size) if r.size else 0
        rows.append((r.source, i, r.size, float(target), passes, round(target - passes * r.size)))
    spark = docs.sparkSession
    plan = spark.createDataFrame(rows, "name string, source_no int, source_size long, target double, passes int, rest long")
    placed = (sized.join(narrow(plan), F.col("source").eqNullSafe(F.col("name"))).drop("name")
              .withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
              .withColumn("cell", F.pmod("order", F.lit(CELLS))))

    cells = placed.where("size > 0 and rest > 0").groupBy("source_no", "size", "cell").agg(
        F.count("*").alias("n"), F.first("rest").alias("rest"))
    chosen = (cells.groupBy("source_no", "size").agg(F.sum("n").alias("n"), F.first("rest").alias("rest"))
              .groupBy("source_no").applyInPandas(_choose, "source_no int, size long, extra long").where("extra > 0"))
    before = Window.partitionBy("source_no", "size").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    open_cells = (cells.join(chosen, ["source_no", "size"])
                  .withColumn("extra", F.col("extra") - F.coalesce(F.sum("n").over(before), F.lit(0)))
                  .where("extra > 0").select("source_no", "size", "cell", "extra"))
    rank = F.row_number().over(Window.partitionBy("source_no", "size", "cell").orderBy("order", "doc_id"))
    return (placed.join(open_cells, ["source_no", "size", "cell"], "left").withColumn("rank", rank)
            .withColumn("copies", F.col("passes") + F.coalesce(F.expr("rank <= extra"), F.lit(False)).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def mixed_documents(spark, tables_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each, sources weighing 1, 2 and 3 in turn."""
    mix = mix_sources(load_table(spark, tables_dir, "documents"), [1, 2, 3])
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
