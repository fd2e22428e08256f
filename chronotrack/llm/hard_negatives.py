"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors are scaled to integers and scored by exact inner products. To score fast, several
candidates' components are shifted to be non-negative and put into separate fields of one
wide number. One multiplication per anchor component then serves all of them, and each field
of the sum is one candidate's product, since fields are wide enough never to overflow.

Anchors and candidates meet in blocks of bounded size. A block keeps only the best few rows per
anchor, so no task holds all candidates of an anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from chronotrack.llm.tables import stored

BLOCK_VECTORS = 8192
BLOCK_ANCHORS = 4096
# Anchors and candidates scored at once, which keeps their products in the CPU's cache.
ROWS, COLUMNS = 256, 2048
# Whole numbers below 2 to this power are exact in a double.
DOUBLE_BITS = 53
# Scores beyond this count as this.
CAP = 1 << 62


def _packed(anchors: np.ndarray, candidates: np.ndarray, wide: bool) -> np.ndarray:
    """Products of all pairs; with ``wide``, fields lie in integers of any length instead of doubles."""
    if wide:
        anchors, candidates = anchors.astype(object), candidates.astype(object)
    low_a, low_c, length = int(anchors.min()), int(candidates.min()), anchors.shape[1]
    most = length * (int(anchors.max()) - low_a) * (int(candidates.max()) - low_c)
    bits = max(1, most.bit_length())
    fields = 16 if wide else DOUBLE_BITS // bits
    width = math.ceil(len(candidates) / fields)
    kind = object if wide else np.float64
    shifted = np.zeros((fields * width, length), kind)
    shifted[:len(candidates)] = candidates - low_c
    shifted = shifted.reshape(fields, width, length)
    numbers = sum(shifted[f] * 2 ** (bits * f) for f in range(fields))
    sums = (anchors - low_a).astype(kind) @ numbers.T
    sums = sums if wide else sums.astype(np.int64)
    products = np.hstack([(sums >> bits * f) & ((1 << bits) - 1) for f in range(fields)])[:, :len(candidates)]
    products += (low_c * anchors.sum(axis=1))[:, None] + (low_a * candidates.sum(axis=1) - length * low_a * low_c)
    return np.clip(products, -CAP, CAP).astype(np.int64) if wide else products


def exact_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of each anchor with each candidate, all whole numbers."""
    # Vectors this small can't fill a double; the few larger ones are scored apart.
    limit = math.isqrt((1 << DOUBLE_BITS - 3) // max(1, anchors.shape[1]))
    sides = [np.maximum(v.max(axis=1, initial=0), -(v.min(axis=1, initial=0) + 1)) >= limit for v in (anchors, candidates)]
    if not anchors.shape[1]:
        return np.zeros((len(anchors), len(candidates)), np.int64)
    if not (sides[0].any() or sides[1].any()):
        return _packed(anchors, candidates, False)
    products = np.empty((len(anchors), len(candidates)), np.int64)
    for large_a in (False, True):
        for large_c in (False, True):
            rows, columns = np.flatnonzero(sides[0] == large_a), np.flatnonzero(sides[1] == large_c)
            if len(rows) and len(columns):
                products[np.ix_(rows, columns)] = _packed(anchors[rows], candidates[columns], large_a or large_c)
    return products


class Best:
    """The ``k`` highest scores in each score range of each anchor; of equal ones the first added."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.high, self.k = high, k
        # A free place holds the score just below its range.
        self.scores = np.repeat(low[:, :, None] - 1, k, axis=2)
        self.columns = np.full(self.scores.shape, -1)

    def add(self, scores: np.ndarray, columns: np.ndarray) -> None:
        last = self.scores[:, :, -1]
        rows, at = np.nonzero((scores > last.min(axis=1)[:, None]) & (scores <= self.high.max(axis=1)[:, None]))
        found = scores[rows, at]
        for w in range(self.high.shape[1]):
            fits = np.flatnonzero((found > last[rows, w]) & (found <= self.high[rows, w]))
            if not len(fits):
                continue
            fits = fits[np.lexsort((at[fits], -found[fits], rows[fits]))]
            place = np.arange(len(fits)) - np.searchsorted(rows[fits], rows[fits])
            fits, place = fits[place < self.k], place[place < self.k]
            touched, line = np.unique(rows[fits], return_inverse=True)
            new = np.full((len(touched), self.k), -CAP - 1)
            which = np.full(new.shape, -1)
            new[line, place], which[line, place] = found[fits], columns[at[fits]]
            both = np.hstack([self.scores[touched, w], new])
            order = np.argsort(-both, axis=1, kind="stable")[:, :self.k]
            self.scores[touched, w] = np.take_along_axis(both, order, 1)
            self.columns[touched, w] = np.take_along_axis(np.hstack([self.columns[touched, w], which]), order, 1)


def _steps(n: int) -> Iterator[slice]:
    """Short stretches first: after them, few scores are still among the best."""
    start, size = 0, 64
    while start < n:
        yield slice(start, start + size)
        start, size = start + size, min(2 * size, COLUMNS)


def _block(column: pa.Array) -> tuple:
    """Ids, labels and vectors of one block's rows, and the rows themselves."""
    rows = column.flatten()
    vectors = rows.field("vector").flatten().to_numpy(zero_copy_only=False)
    return (rows.field("id").to_numpy(zero_copy_only=False), rows.field("label").to_numpy(zero_copy_only=False),
            vectors.reshape(len(rows), -1), rows)


def _ranges(rows: pa.StructArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Score ranges of each anchor; anchors with fewer have empty ones at the end."""
    lists = rows.field("ranges")
    counts = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = lists.flatten()
    low, high = np.full((n, counts.max(initial=1)), CAP), np.full((n, counts.max(initial=1)), -CAP - 2)
    line = np.repeat(np.arange(n), counts)
    place = np.arange(len(line)) - np.repeat(np.cumsum(counts) - counts, counts)
    low[line, place], high[line, place] = values.field("low").to_numpy(), values.field("high").to_numpy()
    return low, high


def _scan(k: int, same_label: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels, vectors, rows = _block(batch.column(0).slice(i, 1))
                other_ids, other_labels, others, _ = _block(batch.column(1).slice(i, 1))
                low, high = _ranges(rows, len(ids))
                parts = ([(np.flatnonzero(labels == x), np.flatnonzero(other_labels == x)) for x in np.unique(labels)]
                         if same_label else [(np.arange(len(ids)), np.arange(len(other_ids)))])
                for all_mine, theirs in parts:
                    for first in range(0, len(all_mine), ROWS):
                        mine = all_mine[first:first + ROWS]
                        best = Best(low[mine], high[mine], k)
                        for step in _steps(len(theirs)):
                            columns = theirs[step]
                            scores = exact_products(vectors[mine], others[columns])
                            out = (ids[mine][:, None] == other_ids[columns] if same_label
                                   else labels[mine][:, None] == other_labels[columns])
                            scores[out] = -CAP - 1
                            best.add(scores, columns)
                        a, w, p = np.nonzero(best.columns >= 0)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids[mine][a]), pa.array(w), pa.array(other_ids[best.columns[a, w, p]]),
                             pa.array(best.scores[a, w, p])], ["anchor_id", "range", "id", "score"])
    return scan


def _best_in_ranges(anchors: DataFrame, blocks: DataFrame, n_blocks: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows in each score range of each anchor, ranked, ties to the smaller id."""
    parts = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))
    asked = (anchors.groupBy(F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
             .agg(F.collect_list(F.struct("id", "label", "vector", "ranges")).alias("anchors"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))))
    # Every block gets a copy of all anchors, far more than the anchors alone suggest, so neither side may be broadcast.
    found = asked.hint("merge").join(blocks, ["length", "block"]).select("anchors", "rows").mapInArrow(
        _scan(k, same_label), "anchor_id long, range long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, low_percent: int = 50,
                   high_percent: int = 95, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """The best-scoring rows of other labels for each anchor and each of its positives.

    ``is_anchor`` is a condition on the id column that chooses the anchors. An anchor's positives are
    its best-scoring other rows of the same label. A negative's score must lie between
    ``low_percent`` and ``high_percent`` of the positive's. Scores are inner products of the
    components times ``scale``, rounded down. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Labels are whole numbers. Rows take no part if the id, label, vector or any
    component is null, or a component isn't finite. Only vectors of the same length are compared. Of rows that share an id,
    the one with the smallest label and then vector counts. Anchors without positives or negatives give no rows.
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                            F.col(vector_col).cast("array<double>").alias("vector"), F.expr(is_anchor).alias("anchor")).where(
        "id is not null and label is not null and vector is not null "
        "and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    whole = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long")))
    rows = stored(whole.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"),
                  "scaled-vectors")
    n_blocks = max(1, math.ceil(rows.count() / BLOCK_VECTORS))
    blocks = stored(rows.groupBy(F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias("block"))
                    .agg(F.sort_array(F.collect_list(F.struct("id", "label", "vector"))).alias("rows")), "vector-blocks")

    anchors = rows.where("anchor").select("id", "label", "vector")
    everything = F.array(F.struct(F.lit(-CAP).alias("low"), F.lit(CAP).alias("high")))
    near = _best_in_ranges(anchors.withColumn("ranges", everything), blocks, n_blocks, positives, True)
    # Whole numbers between the two shares of the positive's score: up from the lower one, down from the upper one.
    low = F.expr(f"-((-score div 100) * {low_percent} + floor((-score % 100) * {low_percent} / 100))")
    high = F.expr(f"(score div 100) * {high_percent} + floor((score % 100) * {high_percent} / 100)")
    near = stored(near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
        "rank", F.col("id").alias("positive_id"), "score", low.alias("low"), high.alias("high")))).alias("ranges")), "positives")
    asked = anchors.join(near.withColumnRenamed("anchor_id", "id"), "id")
    found = _best_in_ranges(asked, blocks, n_blocks, negatives, False)
    return (found.join(near, "anchor_id").withColumn("positive", F.expr("ranges[int(range)]"))
            .select("anchor_id", "positive.positive_id", F.col("rank").cast("int").alias("rank"),
                    F.col("id").alias("negative_id"), F.col("positive.score").alias("positive_score"),
                    F.col("score").alias("negative_score")))
