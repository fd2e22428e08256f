"""Draw documents that resemble a target: importance resampling over hashed n-gram counts.

Texts become words separated by single spaces. An overlapped scan then finds every run of up to
``max_words`` words where it stands, and its CRC is its bucket. The target's and the documents'
bucket counts give each bucket a gain, the scaled log ratio of its two frequencies. A document's
weight is the sum of its gains. Adding Gumbel noise from a hash of the id and keeping the highest
scores draws documents without replacement, in proportion to their weights, the same on every run.

Texts are scanned once: their buckets are written and read back for the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from chronotrack.llm.tables import stored
from chronotrack.llm.words import PLAIN_WORDS
from chronotrack.operators.keys import assign_keys
from chronotrack.session import load_table

# Every byte that separates words becomes a space, and A-Z become a-z.
PLAIN_BYTES = bytes(ord(chr(b).lower()) if b < 128 and PLAIN_WORDS[b] else b if b > 127 else 32 for b in range(256))
BUCKETS = 10_000


def ngram_pattern(n: int) -> regex.Pattern:
    """Matches ``n`` whole words between single spaces or the text's ends."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (n - 1))


def ngram_buckets(text: bytes, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a text and the bucket of each of its n-grams."""
    plain = b" ".join(text.translate(PLAIN_BYTES).split())
    found = [crc32(hit[0]) for pattern in patterns for hit in pattern.finditer(plain, overlapped=True)]
    return plain.count(b" ") + 1 if plain else 0, np.array(found, np.uint32) % np.uint32(buckets)


def _find(max_words: int, buckets: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [ngram_pattern(n) for n in range(1, max_words + 1)]
        for batch in batches:
            found = [ngram_buckets(text or b"", patterns, buckets) for text in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([words for words, _ in found], pa.int64()),
                 pa.array([len(hits) for _, hits in found], pa.int64()),
                 pa.array([hits.tobytes() for _, hits in found], pa.binary())], ["doc_id", "n_words", "n_features", "hits"])
    return find


def _count(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for hits in batch.column(0):
                total += np.bincount(np.frombuffer(hits.as_py(), np.uint32), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])
    return count


def bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts; each task adds up its own rows first."""
    counts = np.zeros(buckets, np.int64)
    for row in found.select("hits").mapInArrow(_count(buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed frequencies, rounded down."""
    n, all_target, all_source = len(target), float(target.sum()), float(source.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + n) / ((s + 1) * (all_target + n))))
                     for t, s in zip(target.astype(float).tolist(), source.astype(float).tolist())], np.int64)


def _weigh(gains):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gains.value[np.frombuffer(hits.as_py(), np.uint32)].sum()) for hits in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weights, pa.int64())],
                                             ["doc_id", "n_words", "n_features", "weight"])
    return weigh


def resample_to_target(docs: DataFrame, target: DataFrame, percent: int = 10, max_words: int = 2, min_words: int = 20,
                       buckets: int = BUCKETS, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
                       target_text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, the likelier the more they resemble ``target``.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_features`` (its n-grams, repeats
    counted), ``weight``, ``score`` and ``rank`` (1 for the highest score; null if not drawn). Ties go to the smaller id.
    A null or empty text has no n-grams and weight 0. A row without an id has no score and is never
    drawn. Rows that repeat an id have the same noise, each its own weight, and can all be drawn. An empty target
    favours documents whose words are rare.
    """
    spark = docs.sparkSession
    find = _find(max_words, buckets)
    schema = "doc_id long, n_words long, n_features long, hits binary"
    found = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
                   .mapInArrow(find, schema), "ngram-buckets")
    wanted = target.select(F.lit(0).cast("long"), F.col(target_text_col).cast("string")).mapInArrow(find, schema)
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(wanted, buckets), bucket_counts(found, buckets)))

    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296)))
    scored = stored(found.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
                    .withColumn("score", F.col("weight") + gumbel)
                    .withColumn("left_out", F.col("doc_id").isNull() | (F.col("n_words") < min_words))
                    .withColumn("behind", -F.col("score")), "document-scores")
    drawn = scored.where("not left_out").count() * percent // 100
    placed = assign_keys(scored, ["left_out", "behind", "doc_id"], 0, sk="place")
    return placed.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def documents_like_benchmark(spark, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their single words resemble the benchmark's."""
    found = resample_to_target(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"), max_words=1)
    return found.select("doc_id", "n_features", "weight", "score", "rank")
