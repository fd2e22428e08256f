"""Quality scores of texts from statistics, with a kernel model fitted in one pass.

Random Fourier features approximate a Gaussian kernel over text statistics. Every partition
sums its share of the normal equations, the sums give ridge weights, and isotonic
regression on rows that the weights have not seen turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from chronotrack.llm.languages import held_out
from chronotrack.llm.tables import stored
from chronotrack.llm.words import SPACED_WORDS, groups, hash_runs, hash_words, text_buffer
from chronotrack.session import load_table

FOURIER_FEATURES = 384
KERNEL_WIDTH = 3.0
RIDGE = 1e-3

# Kinds of bytes that are counted: each statistic is a share of the text's bytes.
BYTE_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:'\"()-?", "!", "|",
              "#$%&*+=<>@[]\\^_`{}~/"]


def _kinds() -> np.ndarray:
    kind = np.zeros(256, np.uint8)
    for i, letters in enumerate(BYTE_KINDS):
        kind[list(letters.encode())] = i + 1
    return kind


_KIND = _kinds()


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text; null counts as empty."""
    raw, offsets = text_buffer(column)
    parts = []
    for first, last in groups(offsets):
        cuts = offsets[first:last + 1]
        data = raw[cuts[0]:cuts[-1]]
        place, size = cuts - cuts[0], np.maximum(np.diff(cuts), 1)
        kind, shares = _KIND[data], []
        for k in range(len(BYTE_KINDS) + 1):
            counts = np.concatenate([[0], np.cumsum(kind == k, dtype=np.int64)])
            shares.append(np.diff(counts[place]) / size)
        words, at = hash_words(raw, cuts, SPACED_WORDS)
        pairs, rows = hash_runs(words, 2), []
        equal = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])]) if len(words) else np.zeros(2)
        for x, y in zip(at[:-1].tolist(), at[1:].tolist()):
            n = y - x
            if n:
                # Over fixed stretches, so that long texts are not poorer than short ones.
                step = [len(set(words[i:min(i + 200, y)].tolist())) for i in range(x, y, 200)]
                again = 1 - len(np.unique(pairs[x:y - 1])) / (n - 1) if n > 1 else 0.0
                rows.append((np.log1p(n), sum(step) / n, again, (equal[y] - equal[x + 1]) / n))
            else:
                rows.append((0.0, 0.0, 0.0, 0.0))
        rows = np.array(rows)
        length = np.log1p(size / np.maximum(np.diff(at), 1))
        parts.append(np.column_stack([np.sqrt(np.array(shares).T), rows, length]))
    return np.vstack(parts) if parts else np.empty((0, len(BYTE_KINDS) + 6))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = text_statistics(batch.column(1))
        lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "stats"])


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    steps: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.spread, -6, 6)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(z))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), *self.steps)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum_equations(model: QualityModel):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                x = model.features(_matrix(batch.column(0)))
                total = total + x.T @ np.column_stack([x, batch.column(1).to_numpy()])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())],
                                             ["line", "sums"])
    return sums


def _add_lines(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"line": group["line"].iloc[:1], "sums": [np.sum(np.stack(group["sums"]), axis=0)]})


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best non-decreasing fit of ``y`` over ascending ``x`` by pooling adjacent violators."""
    blocks: list[list[float]] = []
    for a, b, w in zip(x.tolist(), y.tolist(), weight.tolist()):
        blocks.append([a * w, b * w, w])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [u + v for u, v in zip(blocks[-1], last)]
    found = np.array(blocks)
    return found[:, 0] / found[:, 2], found[:, 1] / found[:, 2]


def fit_quality(labelled: DataFrame, seed: int = 5) -> QualityModel:
    """Fit on rows of ``stats``, ``label`` (0 or 1) and ``calibrate`` (rows kept for calibration).

    Without any labelled row, every text scores one half.
    """
    width = len(BYTE_KINDS) + 6
    moments = labelled.agg(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    values = np.array([v or 0.0 for v in moments])
    rng = np.random.default_rng(seed)
    model = QualityModel(values[:width], np.maximum(values[width:], 1e-3),
                         rng.normal(size=(width, FOURIER_FEATURES)) / KERNEL_WIDTH,
                         rng.uniform(0, 2 * np.pi, FOURIER_FEATURES))
    lines = (labelled.where("not calibrate").select("stats", F.col("label").cast("double"))
             .mapInArrow(_sum_equations(model), "line int, sums array<double>")
             .groupBy("line").applyInPandas(_add_lines, "line int, sums array<double>").orderBy("line").collect())
    sums = np.array([r.sums for r in lines]) if lines else np.zeros((FOURIER_FEATURES + 1, FOURIER_FEATURES + 2))
    left, right = sums[:, :-1], sums[:, -1]
    model.weights = np.linalg.solve(left + RIDGE * max(left[-1, -1], 1) * np.eye(len(left)) / len(left), right)

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                raw = np.round(np.clip(model.raw(_matrix(batch.column(0))), -1, 2), 3)
                yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column(1)], ["raw", "label"])

    seen = (labelled.where("calibrate").select("stats", F.col("label").cast("double"))
            .mapInArrow(bins, "raw double, label double").groupBy("raw")
            .agg(F.avg("label").alias("label"), F.count("*").alias("n")).orderBy("raw").toPandas())
    model.steps = (isotonic(*(seen[c].to_numpy(float) for c in ("raw", "label", "n"))) if len(seen)
                   else (np.zeros(1), np.full(1, 0.5)))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """Probability that each whole text has label 1, learned from labelled rows outside the held-out quarter.

    Returns one row per input row: ``doc_id``, ``held_out`` and ``score``. Null and empty texts are scored as
    texts without words. Labels that are null or belong to no document are left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    stats = stored(texts.mapInArrow(_measure, "doc_id long, stats array<double>"), "text-statistics")
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).alias("label")).dropna()
    labelled = stored(stats.where(~held_out()).join(known, "doc_id")
                      .select("stats", "label", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 3)
                              .alias("calibrate")), "labelled-statistics")
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(labelled))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(model.value.score(_matrix(batch.column(1))))], ["doc_id", "score"])

    return (stats.mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score"))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it passes 0.7."""
    scored = score_quality(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
