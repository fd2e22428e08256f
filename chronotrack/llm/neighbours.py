"""Approximate nearest neighbours by inner product on robust-pruned directed graphs.

Vectors are dealt into shards of bounded size. In each shard, greedy searches propose
neighbours for every vector, and relaxed distance pruning keeps few but diverse edges: a
candidate goes if an edge already kept is clearly closer to it. Queries, in blocks, run a
beam search over every shard and keep the best of all shards. Equal vectors are one node
that knows its smallest ids.

One more coordinate gives all vectors of a shard the same length, which makes the largest
inner product the smallest distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from chronotrack.llm.tables import stored
from chronotrack.session import load_table

SHARD_VECTORS = 8192
QUERY_BLOCK = 512
DEGREE = 32
BUILD_BEAM = 64
SEARCH_BEAM = 160
RELAXATION = 1.2  # how much closer a kept edge must be to replace a candidate


def beam_search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int,
                rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best nodes found for each query and their inner products, best first; -1 pads."""
    n, q = len(points), len(queries)
    line = np.arange(q)[:, None]
    entries = rng.choice(n, min(n, beam), replace=False)
    nodes = np.tile(entries, (q, 1))
    scores = queries @ points[entries].T
    seen = np.zeros((q, n + 1), bool)
    seen[:, entries], seen[:, n] = True, True
    done = np.zeros(nodes.shape, bool)
    while True:
        ahead = np.where(done, -np.inf, scores)
        best = np.argpartition(-ahead, min(4, nodes.shape[1]) - 1, axis=1)[:, :4]
        going = np.take_along_axis(ahead, best, 1) > -np.inf
        if not going.any():
            break
        np.put_along_axis(done, best, True, 1)
        found = np.where(going[:, :, None], graph[np.take_along_axis(nodes, best, 1)], -1).reshape(q, -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[line, found]] = -1
        seen[line, found] = True
        new = np.einsum("qcd,qd->qc", points[found], queries)
        new[found < 0] = -np.inf
        nodes, scores = np.hstack([nodes, found]), np.hstack([scores, new])
        done = np.hstack([done, found < 0])
        if nodes.shape[1] > beam:
            top = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
            nodes, scores, done = (np.take_along_axis(a, top, 1) for a in (nodes, scores, done))
    order = np.argsort(-scores, axis=1)
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


def robust_prune(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Edges of each owner: nearest first, leaving out candidates that a kept edge is clearly closer to."""
    vectors, length = points[candidates], float(points[0] @ points[0])
    near = 2 * length - 2 * np.einsum("bcd,bd->bc", vectors, points[owners])
    near[(candidates < 0) | (candidates == owners[:, None])] = np.inf
    edges, line = np.full((len(owners), degree), -1), np.arange(len(owners))
    left = near.copy()
    for k in range(degree):
        pick = np.argmin(left, axis=1)
        open_ = left[line, pick] < np.inf
        if not open_.any():
            break
        edges[open_, k] = candidates[line, pick][open_]
        between = 2 * length - 2 * np.einsum("bcd,bd->bc", vectors, vectors[line, pick])
        left[between * RELAXATION ** 2 <= near] = np.inf
        left[line, pick] = np.inf
    return edges


def _with_reverse(edges: np.ndarray) -> np.ndarray:
    """Each node's edges and up to as many of the edges that point to it."""
    n, degree = edges.shape
    source, target = np.repeat(np.arange(n), degree), edges.ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.full((n, 2 * degree), -1)
    fits = place < 2 * degree
    back[target[fits], place[fits]] = source[fits]
    both = np.sort(np.hstack([edges, back]), axis=1)
    both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
    return both


def build_graph(points: np.ndarray, seed: int = 3) -> np.ndarray:
    """Out-edges of each node of a shard; -1 pads."""
    rng, n = np.random.default_rng(seed), len(points)
    graph = rng.integers(0, n, (n, DEGREE))
    for _ in range(2):
        for part in np.array_split(rng.permutation(n), math.ceil(n / QUERY_BLOCK)):
            found, _ = beam_search(points, graph, points[part], BUILD_BEAM, rng)
            graph[part] = robust_prune(points, part, np.hstack([found, graph[part]]), DEGREE)
        wide = _with_reverse(graph)
        for part in np.array_split(np.arange(n), math.ceil(n / QUERY_BLOCK)):
            graph[part] = robust_prune(points, part, wide[part], DEGREE)
    return graph


def _index(group: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(group["vector"]).astype(np.float32)
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    rest = np.sqrt(np.maximum(squares.max() - squares, 0))
    graph = build_graph(np.column_stack([vectors, rest]).astype(np.float32))
    return pd.DataFrame({"size": group["size"].iloc[:1], "shard": group["shard"].iloc[:1], "vectors": [vectors.tobytes()],
                         "graph": [graph.astype(np.int32).tobytes()], "ids": [[i.tolist() for i in group["ids"]]]})


def _search(k: int):
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                points = np.frombuffer(row.vectors, np.float32).reshape(-1, row.size)
                graph = np.frombuffer(row.graph, np.int32).reshape(len(points), -1)
                asked = np.array([q["vector"] for q in row.queries], np.float32)
                nodes, _ = beam_search(points, graph, asked, max(SEARCH_BEAM, 4 * k), np.random.default_rng(1))
                out = []
                for query, vector, found in zip(row.queries, asked.astype(np.float64), nodes):
                    found = found[found >= 0][:2 * k]
                    exact = points[found].astype(np.float64) @ vector
                    for node, score in zip(found[np.argsort(-exact)][:k + 1], np.sort(exact)[::-1]):
                        out.extend((query["id"], i, score) for i in row.ids[node] if i != query["id"])
                best = pd.DataFrame(out, columns=["query_id", "vec_id", "score"])
                yield best.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query, without the query's own row.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest first, ties to the smaller id. Vectors that
    are null, empty, all zero, or hold a null or non-finite component take no part, nor do rows
    without an id. Only vectors of the same length are compared. Query ids must be distinct.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector")).where(
            "id is not null and exists(vector, x -> x <> 0) "
            "and forall(vector, x -> x is not null and not isnan(x) and abs(x) < float('infinity'))")

    # Window limits are applied before the shuffle too, so many equal vectors stay few rows.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = stored(usable(vectors).withColumn("place", first).where(F.col("place") <= k + 1).groupBy("vector")
                   .agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("size", F.size("vector")), "distinct-vectors")
    shards = max(1, math.ceil(nodes.count() / SHARD_VECTORS))
    index = stored(nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
                   .groupBy("size", "shard").applyInPandas(
                       _index, "size int, shard int, vectors binary, graph binary, ids array<array<long>>"), "vector-graphs")

    asked = usable(queries)
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    asked = (asked.withColumn("size", F.size("vector")).groupBy("size", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    found = asked.join(index, ["size", "shard"]).select("size", "vectors", "graph", "ids", "queries").mapInPandas(
        _search(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = load_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
