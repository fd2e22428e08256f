"""Find benchmark passages inside training documents by winnowed fingerprints.

Both sides hash every run of ``RUN_WORDS`` words and keep those that are the smallest
of some sliding window of runs. A shared span of ``WINDOW_WORDS`` words always
holds one whole window of runs, so both sides keep the same smallest one in it: no
shared span of that length is missed. Hits on equal fingerprints are extended to
the longest equal stretch, and stretches of at least ``WINDOW_WORDS`` words count.
An item with fewer words counts where it occurs as a whole.

The benchmark's fingerprints are broadcast in blocks of bounded size; a benchmark that
needs several blocks takes one pass over the documents for each.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from chronotrack.llm.tables import stored
from chronotrack.llm.words import PLAIN_WORDS, groups, hash_runs, hash_words, text_buffer
from chronotrack.session import load_table

WINDOW_WORDS = 13
RUN_WORDS = 6
# Benchmark text that one pass holds in memory, in characters.
BLOCK_CHARS = 20_000_000


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """Smallest or largest of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def kept_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs that winnowing keeps; every tied minimum is kept."""
    runs = hash_runs(words, RUN_WORDS)
    width = WINDOW_WORDS - RUN_WORDS + 1
    if len(runs) < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    lows = _slide(runs, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    highest_low = _slide(np.concatenate([edge, lows, edge]), width, np.maximum)
    at = np.flatnonzero(runs == highest_low)
    return at, runs[at]


class Fingerprints:
    """A block of benchmark items: their words, winnowed runs, and hashes of short items."""

    def __init__(self, ids: list, texts: list):
        raw, offsets = text_buffer(pa.array(texts, pa.large_string()))
        words, at = hash_words(raw, offsets, PLAIN_WORDS)
        self.ids, self.items, self.short = ids, [], defaultdict(dict)
        places: dict[int, dict[int, list]] = defaultdict(dict)  # of each kept run: by item
        for i, (x, y) in enumerate(zip(at[:-1], at[1:])):
            item = words[x:y]
            self.items.append(item)
            if len(item) >= WINDOW_WORDS:
                for q, h in zip(*(v.tolist() for v in kept_runs(item))):
                    places[h].setdefault(i, []).append(q)
            elif len(item):
                self.short[len(item)].setdefault(int(hash_runs(item, len(item))[0]), []).append(i)
        self.places = dict(places)
        self.hashes = np.array(sorted(places), dtype=np.uint64)
        self.short = {n: (np.array(sorted(found), dtype=np.uint64), found) for n, found in self.short.items()}


def _known(values: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    if not len(hashes):
        return np.empty(0, np.int64)
    near = np.minimum(np.searchsorted(hashes, values), len(hashes) - 1)
    return np.flatnonzero(hashes[near] == values)


def _equal_stretch(a: np.ndarray, b: np.ndarray, start: int) -> int:
    """How many leading words two sequences share from ``start`` on."""
    n = min(len(a), len(b))
    while start < n:
        step = min(start + 64, n)
        differ = np.flatnonzero(a[start:step] != b[start:step])
        if len(differ):
            return start + int(differ[0])
        start = step
    return n


def _extended(text: np.ndarray, held: np.ndarray, start: int, hits: list) -> Iterator[tuple[int, int]]:
    """Hits on equal runs extended to whole shared spans; each span once."""
    reached: dict[int, int] = {}
    for p, places in hits:
        p -= start
        for q in places:
            if reached.get(p - q, -1) >= p + RUN_WORDS:
                continue
            right = _equal_stretch(text[p:], held[q:], 0)
            left = _equal_stretch(text[:p][::-1], held[:q][::-1], 0)
            reached[p - q] = p + right
            if left + right >= WINDOW_WORDS:
                yield p - left, p + right


def _common_windows(text: np.ndarray, held: np.ndarray) -> Iterator[tuple[int, int]]:
    """Spans of the text in which every window is one of the item's."""
    found = np.flatnonzero(np.isin(hash_runs(text, WINDOW_WORDS), hash_runs(held, WINDOW_WORDS)))
    for run in np.split(found, np.flatnonzero(np.diff(found) > 1) + 1) if len(found) else ():
        yield int(run[0]), int(run[-1]) + WINDOW_WORDS


def find_spans(words: np.ndarray, at: np.ndarray, bench: Fingerprints) -> dict[int, list[tuple[int, int, int]]]:
    """Per text the (start, end, item) spans of its words that lie in benchmark windows."""
    spans: dict[int, list] = defaultdict(list)
    places, hashes = kept_runs(words)
    chosen = _known(hashes, bench.hashes)
    texts = np.searchsorted(at, places[chosen], side="right") - 1
    met: dict[tuple[int, int], list] = defaultdict(list)
    for p, h, d in zip(places[chosen].tolist(), hashes[chosen].tolist(), texts.tolist()):
        if p + RUN_WORDS <= at[d + 1]:
            for item, held in bench.places[h].items():
                met[d, item].append((p, held))
    for (d, item), hits in met.items():
        text, held = words[at[d]:at[d + 1]], bench.items[item]
        # Passages that repeat themselves meet in very many ways.
        if sum(len(places) for _, places in hits) > len(text) + len(held):
            spans[d].extend((*span, item) for span in _common_windows(text, held))
        else:
            spans[d].extend((*span, item) for span in _extended(text, held, int(at[d]), hits))
    for n, (short_hashes, found) in bench.short.items():
        runs = hash_runs(words, n)
        hits = _known(runs, short_hashes)
        texts = np.searchsorted(at, hits, side="right") - 1
        for p, d in zip(hits.tolist(), texts.tolist()):
            if p + n <= at[d + 1]:
                spans[d].extend((p - int(at[d]), p - int(at[d]) + n, item) for item in found[int(runs[p])])
    return spans


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("item", pa.int64())])


def _scan(bench):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = bench.value
        for batch in batches:
            raw, offsets = text_buffer(batch.column(1))
            counts, spans = [], []
            for first, last in groups(offsets):
                words, at = hash_words(raw, offsets[first:last + 1], PLAIN_WORDS)
                found = find_spans(words, at, block)
                counts.extend(np.diff(at).tolist())
                spans.extend([{"start": s, "end": e, "item": block.ids[i]} for s, e, i in sorted(set(found[d]))]
                             if d in found else [] for d in range(last - first))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()),
                                              pa.array(spans, pa.list_(_SPAN))], ["doc_id", "n_words", "spans"])
    return scan


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text",
                      block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Words of each document that lie in a window of a benchmark item.

    Returns one row per document: ``doc_id``, ``n_words``, ``spans`` (start and end word and
    ``item``, null for an item without id), ``n_hit`` (words in any span), ``items`` (sorted
    distinct item ids) and ``contaminated`` (at least one word in twenty is hit). A null or
    empty text has no words; null items match nothing. Repeated rows and ids are judged row by row.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).dropna(
        subset=["text"])
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_chars))
    schema = "doc_id long, n_words long, spans array<struct<start: long, end: long, item: long>>"
    found, rows_of = None, None
    if blocks > 1:
        # Several passes are put together by row, since ids may repeat.
        rows_of = stored(texts.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
        texts = rows_of.select("row", "text")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        bench = spark.sparkContext.broadcast(Fingerprints([r.item for r in rows], [r.text for r in rows]))
        part = texts.mapInArrow(_scan(bench), schema)
        found = part if found is None else found.union(part)
    if blocks > 1:
        whole = found.groupBy(F.col("doc_id").alias("row")).agg(F.max("n_words").alias("n_words"),
                                                                F.flatten(F.collect_list("spans")).alias("spans"))
        found = rows_of.select("row", "doc_id").join(whole, "row").drop("row")
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda a, s: F.struct((a.n + F.greatest(F.lit(0), s.end - F.greatest(s.start, a.reach))).alias("n"),
                              F.greatest(a.reach, s.end).alias("reach")), lambda a: a.n)
    return (found.withColumn("n_hit", covered)
            .withColumn("items", F.expr("array_sort(array_distinct(filter(spans.item, i -> i is not null)))"))
            .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words")))


def contaminated_documents(spark, tables_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, with a digest of the items found."""
    found = benchmark_overlap(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))
    listed = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(listed, 256).alias("items_sha256"), "contaminated")
