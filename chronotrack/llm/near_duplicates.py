"""Near-duplicate documents by one-permutation MinHash with optimal densification.

A document's set holds its distinct five-word shingles. One hash function cuts the
hash range into bins, and the smallest hash of each bin is the signature; an empty
bin borrows from a bin found by a fixed random probe order of its own. Bands of bins
give bucket keys. Inside a bucket only star-shaped candidate edges are made, from a
centre to the others, so pairs stay linear in the bucket's size, and each
candidate is confirmed on the full sets. Buckets that still hold unlinked groups
get random centres, and new ones as long as their texts find new links. Texts in buckets
that are still open then go through an exact join on their rarest shingles, which misses
no link among them: not even a pair linked to each other alone amid thousands of looser
relatives.

Texts with equal sets are one node from the start, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from chronotrack.llm.components import connected_components
from chronotrack.llm.tables import narrow, stored
from chronotrack.llm.words import SPACED_WORDS, groups, hash_runs, hash_sequence, hash_words, mix, text_buffer

SHINGLE_WORDS = 5
BINS, BAND_BINS = 128, 4
BANDS = BINS // BAND_BINS
# Random centres per bucket in each pass after the first.
CENTRES = 4
# Texts that share a rare shingle are compared in blocks of about this many.
BLOCK = 500

_PROBES = np.array([np.random.default_rng(b).permutation(BINS) for b in range(BINS)])


def shingle_sets(column: pa.Array) -> Iterator[list[np.ndarray]]:
    """The sorted distinct shingle hashes of each text, in groups of texts."""
    raw, offsets = text_buffer(column)
    for first, last in groups(offsets):
        words, at = hash_words(raw, offsets[first:last + 1], SPACED_WORDS)
        runs = hash_runs(words, SHINGLE_WORDS)
        sets = []
        for x, y in zip(at[:-1].tolist(), at[1:].tolist()):
            if y - x >= SHINGLE_WORDS:
                sets.append(np.unique(runs[x:y - SHINGLE_WORDS + 1]))
            else:
                sets.append(np.array([hash_sequence(words[x:y])] if y > x else [], dtype=np.uint64))
        yield sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bin minima per non-empty set, empty bins filled by optimal densification."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    cell = owner * BINS + (values >> np.uint64(57)).astype(np.int64)
    smallest = np.flatnonzero(np.diff(cell, prepend=-1))
    signature = np.zeros(len(sets) * BINS, dtype=np.uint64)
    filled = np.zeros(len(sets) * BINS, dtype=bool)
    signature[cell[smallest]], filled[cell[smallest]] = values[smallest], True
    signature, filled = signature.reshape(-1, BINS), filled.reshape(-1, BINS)
    row, empty = np.nonzero(~filled)
    for part in range(0, len(row), 1 << 15):
        r, e = row[part:part + (1 << 15)], empty[part:part + (1 << 15)]
        found = np.argmax(filled[r[:, None], _PROBES[e]], axis=1)
        signature[r, e] = signature[r, _PROBES[e, found]]
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for i in range(BAND_BINS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, i::BAND_BINS])
    return keys


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, first, second, bands = [], [], [], []
        for sets in shingle_sets(batch.column(1)):
            n = np.array([len(s) for s in sets])
            full = np.flatnonzero(n)
            a, b = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64)
            keys = np.empty((0, BANDS), np.uint64)
            if len(full):
                held = [sets[i] for i in full]
                values, at = np.concatenate(held), np.concatenate([[0], np.cumsum(n[full])[:-1]])
                a[full] = np.add.reduceat(mix(values), at)
                b[full] = np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), at)
                keys = band_keys(signatures(held))
            sizes.append(n), first.append(a), second.append(b), bands.append(keys.ravel())
        n = np.concatenate(sizes) if sizes else np.empty(0, np.int64)
        ends = np.concatenate([[0], np.cumsum((n > 0) * BANDS)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(n, pa.int64()),
            *(pa.array(np.concatenate(x or [np.empty(0, np.uint64)]).view(np.int64)) for x in (first, second)),
            pa.ListArray.from_arrays(ends, np.concatenate(bands or [np.empty(0, np.uint64)]).view(np.int64)),
        ], ["id", "n_shingles", "set_a", "set_b", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for sets in shingle_sets(batch.column(1)):
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(at, len(sets)),
                pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64)),
            ], ["id", "shingles"])
            at += len(sets)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs (a, b) whose full sets reach the similarity."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return both.where(100 * shared >= percent * (F.size("sa") + F.size("sb") - shared)).select("a", "b")


def _pairs(entries: DataFrame, centres: DataFrame) -> DataFrame:
    """Star edges: every member of a bucket with its centres, unless they are linked already."""
    return (entries.join(centres, "key").where("id <> centre and component <> centre_component")
            .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct())


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each text, as many as it takes that linked texts share one.

    ``place`` is a shingle's rank in its text, from the rarest on. Shingles of a single text take
    places but are left out.
    """
    each = sets.select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = stored(each.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1"), "shingle-counts")
    ranked = (each.join(counts, "shingle").groupBy("id", "size")
              .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("common")))
    return (ranked.select("id", "size", F.size("common").alias("n"), F.posexplode("common"))
            .select("id", "size", F.col("col.shingle").alias("shingle"), F.expr("size - n + pos").alias("place"))
            .where(f"100 * (size - place) >= {percent} * size"))


def _exact_pairs(sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """All pairs of texts in different components that may reach the similarity.

    The first shingle that two texts share, from the rarest on, leaves only those after it to be
    shared too, so its places bound the overlap. Texts with a frequent shingle are dealt into
    blocks, and each pair of blocks meets on a key of its own.
    """
    rare = stored(_rare_shingles(sets, percent).join(components, "id", "left")
                  .withColumn("component", F.coalesce("component", "id")), "rare-shingles")
    blocks = stored(rare.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
                    .select("shingle", F.expr(f"int(ceil(texts / {BLOCK}))").alias("blocks")), "blocks")
    dealt = rare.join(blocks, "shingle").withColumn("block", F.expr("int(pmod(xxhash64(id), blocks))"))
    fields = ["id", "size", "place", "component"]
    left = dealt.select("shingle", F.col("block").alias("low"), F.expr("explode(sequence(block, blocks - 1))").alias("high"),
                        *[F.col(c).alias(f"{c}_a") for c in fields])
    right = dealt.select("shingle", F.expr("explode(sequence(0, block))").alias("low"), F.col("block").alias("high"),
                         *[F.col(c).alias(f"{c}_b") for c in fields])
    least = f"{percent} * (size_a + size_b)"
    return (left.join(right, ["shingle", "low", "high"])
            .where("component_a <> component_b and (low < high or id_a < id_b)")
            .where(f"{100 + percent} * (size_a - place_a) >= {least} and {100 + percent} * (size_b - place_b) >= {least}")
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())


def _labelled(entries: DataFrame, components: DataFrame) -> DataFrame:
    """The entries with their texts' components; a text without links is one of its own."""
    return entries.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _link_buckets(entries: DataFrame, links: DataFrame, components: DataFrame, sets: DataFrame,
                  percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Try random centres in all buckets with several components, and again where that found links.

    A bucket is tried again only if one of its texts has a new link, so a few late links don't
    bring back all the others. Returns all links, the components, and the ids in buckets that
    still hold several components.
    """
    seed, tried = 0, entries
    while True:
        seed += 1
        labelled = _labelled(tried, components)
        open_keys = stored(
            labelled.groupBy("key")
            .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                 F.array(*[F.min(F.struct(F.xxhash64(F.lit(seed * CENTRES + i), "key", "id").alias("order"),
                                          F.col("id").alias("centre"),
                                          F.col("component").alias("centre_component")))
                           for i in range(CENTRES)]).alias("picks"))
            .where("low < high").select("key", F.inline("picks")).drop("order"), "open-buckets")
        more = stored(confirmed(_pairs(labelled, open_keys), sets, percent), "links")
        if more.isEmpty():
            break
        links = stored(links.union(more), "links")
        components = connected_components(links)
        linked = more.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        again = tried.join(linked, "id", "left_semi").select("key").distinct()
        tried = stored(tried.join(again, "key", "left_semi"), "tried-again")
    still_open = (_labelled(entries, components).groupBy("key")
                  .agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high"))
    return links, components, stored(entries.join(still_open, "key", "left_semi").select("id").distinct(), "apart")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Group texts linked by a Jaccard similarity of ``percent`` / 100 or more of their shingle sets.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links, itself included) and ``kept``
    (it is that smallest id). A text without words, or null, has an empty set and links
    with nothing. A row without an id belongs to no group and is kept. Other columns
    are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(_sketch, "id long, n_shingles long, set_a long, set_b long, bands array<long>"),
                      "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    copies = narrow(stored(sketches.where("n_shingles > 0").groupBy(*same)
                           .agg(F.min("id").alias("class"), F.count("*").alias("n")).where("n > 1").drop("n"), "copies"))
    members = stored(sketches.join(copies, same, "left")
                     .withColumn("class", F.when(F.col("n_shingles") > 0, F.coalesce("class", "id")))
                     .select("id", "n_shingles", "class", F.when(F.expr("id = class"), F.col("bands")).alias("bands")),
                     "members")

    keys = members.where("bands is not null").select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    entries = stored(keys.join(narrow(stored(shared.select("key"), "buckets")), "key").distinct(), "entries")
    wanted = narrow(stored(entries.select("id").distinct(), "candidates"))
    sets = stored(texts.join(wanted, "id", "left_semi").mapInArrow(_full_sets, "id long, shingles array<long>")
                  .dropDuplicates(["id"]), "sets")

    # First pass: a bucket's centre is the text that shares the most bucket places
    # with others, which is most often the original of a family of edited copies.
    sizes = entries.groupBy("key").agg(F.count("*").alias("size"))
    weights = entries.join(sizes, "key").groupBy("id").agg(F.sum("size").alias("weight"))
    top = (entries.join(weights, "id").groupBy("key")
           .agg(F.max(F.struct("weight", (-F.col("id")).alias("minus"))).alias("top"))
           .select("key", (-F.col("top.minus")).alias("centre")))
    found = _pairs(entries.withColumn("component", F.col("id")), top.withColumn("centre_component", F.col("centre")))
    links = stored(confirmed(found, sets, percent), "links")
    components = connected_components(links)

    links, components, apart = _link_buckets(entries, links, components, sets, percent)
    open_sets = stored(sets.join(narrow(apart), "id", "left_semi"), "open-sets")
    more = stored(confirmed(_exact_pairs(open_sets, components, percent), open_sets, percent), "links")
    if not more.isEmpty():
        components = connected_components(links.union(more))

    return (members.join(components.select(F.col("id").alias("class"), "component"), "class", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.coalesce("component", "class", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.expr("doc_id = component_id"), F.lit(True))))


def near_duplicate_documents(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    from chronotrack.session import load_table
    return near_duplicates(load_table(spark, tables_dir, "documents"))
