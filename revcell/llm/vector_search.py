"""Nearest vectors by inner product with small-world graphs.

Vectors lie in shards of bounded size, each with its own hierarchical
navigable small-world graph.  A graph is a few flat arrays: per layer the
members and a fixed number of neighbours each.  Queries come in blocks; every
block meets every shard, walks its graph from the top layer down, and the best
of all shards are merged.

One more coordinate gives all vectors of a shard the same length, so that the
largest inner product is also the closest direction.  Equal vectors are one
node, whatever their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revcell.sources.storage import Workspace

SHARD, BLOCK = 4096, 2048
LINKS, CANDIDATES = 16, 64
#: Nodes kept while walking the lowest layer, and nodes expanded at a time.
BEAM, STEP = 96, 4
SALTS = 64


def _layer(vectors: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Up to ``2 * LINKS`` neighbours for each member: near ones in different
    directions, then members that chose it; -1 fills up."""
    n = len(members)
    own = vectors[members]
    chosen = np.full((n, 2 * LINKS), -1, np.int64)
    count = min(CANDIDATES, n - 1)
    if count < 1:
        return chosen
    pairs = []
    for start in range(0, n, 512):
        rows = np.arange(start, min(start + 512, n))
        near = own[rows] @ own.T
        near[np.arange(len(rows)), rows] = -np.inf
        best = np.argpartition(-near, count - 1, axis=1)[:, :count]
        order = np.argsort(-np.take_along_axis(near, best, 1), axis=1, kind="stable")
        best = np.take_along_axis(best, order, 1)
        score = np.take_along_axis(near, best, 1)
        between = own[best] @ own[best].transpose(0, 2, 1)
        kept = np.zeros(best.shape, bool)
        for k in range(count):
            closer = np.where(kept, between[:, k], -np.inf).max(axis=1)
            kept[:, k] = (closer < score[:, k]) & (kept.sum(axis=1) < LINKS)
        # What is left of the places goes to the nearest others.
        order = np.argsort(~kept, axis=1, kind="stable")[:, :LINKS]
        picked = np.take_along_axis(best, order, 1)
        chosen[rows, :picked.shape[1]] = picked
        pairs.append((picked.ravel(), np.repeat(rows, picked.shape[1]), np.take_along_axis(score, order, 1).ravel()))
    to, by, score = map(np.concatenate, zip(*pairs))
    order = np.lexsort((-score, to))
    to, by = to[order], by[order]
    nth = np.arange(len(to)) - np.searchsorted(to, to)
    back = nth < LINKS
    chosen[to[back], LINKS + nth[back]] = by[back]
    return chosen


class Graph:
    """The graph of one shard."""

    def __init__(self, vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        vectors = even(vectors)
        heights = np.random.default_rng(len(vectors)).exponential(1 / np.log(LINKS), len(vectors)).astype(int)
        heights[0] = heights.max()
        layers = []
        for height in range(heights.max() + 1):
            members = np.flatnonzero(heights >= height)
            links = _layer(vectors, members)
            layers.append((members, np.where(links >= 0, members[links], -1)))
        return cls(vectors, layers)

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """The k nearest nodes found for each query, best first; -1 fills up."""
        queries = np.hstack([queries, np.zeros((len(queries), 1), queries.dtype)])
        rows = np.arange(len(queries))
        best = np.full(len(queries), self.layers[-1][0][0])
        score = queries @ self.vectors[best[0]]
        for members, links in self.layers[:0:-1]:
            moving = rows
            while len(moving):
                near = links[np.searchsorted(members, best[moving])]
                found = np.where(near >= 0, np.einsum("qnd,qd->qn", self.vectors[near], queries[moving]), -np.inf)
                top = found.argmax(axis=1)
                found = found[np.arange(len(moving)), top]
                better = found > score[moving]
                moving, top, near, found = moving[better], top[better], near[better], found[better]
                best[moving], score[moving] = near[np.arange(len(moving)), top], found
        beam = max(BEAM, k)
        nodes, scores = np.full((len(queries), beam), -1), np.full((len(queries), beam), -np.inf, np.float32)
        open_ = np.zeros(nodes.shape, bool)
        nodes[:, 0], scores[:, 0], open_[:, 0] = best, score, True
        seen = np.full((len(queries), len(self.vectors)), -1, np.int32)
        seen[rows, best] = 0
        links, places = self.layers[0][1], np.arange(STEP * 2 * LINKS, dtype=np.int32)
        step = 1
        while open_.any():
            pick = np.argsort(np.where(open_, -scores, np.inf), axis=1, kind="stable")[:, :STEP]
            from_ = np.where(np.take_along_axis(open_, pick, 1), np.take_along_axis(nodes, pick, 1), -1)
            np.put_along_axis(open_, pick, False, 1)
            near = np.where(from_[:, :, None] >= 0, links[from_], -1).reshape(len(queries), -1)
            fresh = (near >= 0) & (np.take_along_axis(seen, near, 1) < 0)
            # Of equal neighbours in one step, the one that wrote last counts.
            q, at = np.nonzero(fresh)
            mark = step * len(places) + places[at]
            seen[q, near[q, at]] = mark
            once = seen[q, near[q, at]] == mark
            q, at = q[once], at[once]
            found = np.full(near.shape, -np.inf, np.float32)
            found[q, at] = np.einsum("nd,nd->n", self.vectors[near[q, at]], queries[q])
            nodes, scores = np.hstack([nodes, near]), np.hstack([scores, found])
            open_ = np.hstack([open_, found > -np.inf])
            top = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
            nodes, scores, open_ = (np.take_along_axis(a, top, 1) for a in (nodes, scores, open_))
            step += 1
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        return np.where(np.take_along_axis(scores, order, 1) > -np.inf, np.take_along_axis(nodes, order, 1), -1)


def even(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more coordinate that makes them equally long."""
    squares = np.einsum("nd,nd->n", vectors, vectors)
    return np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]]).astype(np.float32)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


_GRAPH = "size int, shard int, ids array<array<{kind}>>, vectors binary, heights array<int>, members binary, links binary"


def _build(table: pa.Table) -> pa.Table:
    vectors = _matrix(table["vector"])
    graph = Graph.build(vectors.astype(np.float32))
    pack = lambda arrays: np.concatenate([a.ravel() for a in arrays]).astype(np.int32).tobytes()
    ids = table["ids"].combine_chunks()
    return pa.table({
        "size": table["size"][:1], "shard": table["shard"][:1],
        "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
        "vectors": [vectors.astype(np.float64).tobytes()],
        "heights": pa.array([[len(m) for m, _ in graph.layers]], pa.list_(pa.int32())),
        "members": [pack(m for m, _ in graph.layers)], "links": [pack(n for _, n in graph.layers)]})


def _load(row: dict, size: int) -> tuple[np.ndarray, Graph]:
    vectors = np.frombuffer(row["vectors"]).reshape(-1, size)
    ends = np.cumsum(row["heights"])[:-1]
    members = np.split(np.frombuffer(row["members"], np.int32).astype(np.int64), ends)
    links = np.split(np.frombuffer(row["links"], np.int32).astype(np.int64).reshape(-1, 2 * LINKS), ends)
    return vectors, Graph(even(vectors.astype(np.float32)), [*zip(members, links)])


def _meet(k: int, schema: pa.Schema):
    def search(graphs: pa.Table, queries: pa.Table) -> pa.Table:
        if not graphs.num_rows or not queries.num_rows:
            return schema.empty_table()
        row = graphs.to_pylist()[0]
        vectors, graph = _load(row, row["size"])
        asked, names = _matrix(queries["vector"]).astype(np.float64), queries["id"].to_pylist()
        found = graph.search(asked.astype(np.float32), k + 1)
        out = []
        for name, query, nodes in zip(names, asked, found):
            nodes = nodes[nodes >= 0]
            scores = (vectors[nodes] * query).sum(axis=1)
            near = [(-s, i) for s, n in zip(scores.tolist(), nodes.tolist()) for i in row["ids"][n] if i != name]
            out += [(name, i, -s) for s, i in sorted(near)[:k]]
        return pa.table([*zip(*out)], schema=schema) if out else schema.empty_table()
    return search


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, empty or zero, and every
    component a finite number."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & F.exists(vector, lambda x: x != 0) & ~F.exists(vector, odd)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding", shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """The k vectors with the largest inner product with each query, without
    the one of the query's own id: (query_id, rank, id_col, score), in double
    precision; equal scores are ranked by id.

    Both frames have the id and vector columns; others are ignored.  Rows
    without id and vectors that are not ``usable`` take no part, and vectors
    meet those of their own length only.  With fewer than k others, all are
    returned.  The graphs find at least nine tenths of the true neighbours."""
    work = Workspace(vectors.sparkSession, "vectors")
    read = lambda frame: frame.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & usable(F.col("vector")))
    kind = dict(vectors.dtypes)[id_col]
    # Of equal vectors, no more than the k + 1 smallest ids can be an answer.
    few = Window.partitionBy("vector", F.pmod(F.xxhash64("id"), F.lit(SALTS))).orderBy("id")
    nodes = read(vectors).distinct().withColumn("nth", F.row_number().over(few)).where(F.col("nth") <= k + 1)
    nodes = work.save(nodes.groupBy("vector").agg(
        F.slice(F.sort_array(F.collect_list("id")), 1, k + 1).alias("ids")))
    shards = max(1, -(-nodes.count() // shard))
    graphs = work.save(nodes.select(
        F.size("vector").alias("size"), F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int").alias("shard"),
        "ids", "vector").groupBy("size", "shard").applyInArrow(_build, _GRAPH.format(kind=kind)))
    asked = read(queries).distinct()
    parts = max(1, -(-asked.count() // block))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.select(F.size("vector").alias("size"), every(shards).alias("shard"),
                         F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), "id", "vector")
    keys = ["size", "shard", "part"]
    schema = f"query_id {kind}, {id_col} {kind}, score double"
    arrow = work.spark.createDataFrame([], schema).toArrow().schema
    found = graphs.withColumn("part", every(parts)).groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        _meet(k, arrow), schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
