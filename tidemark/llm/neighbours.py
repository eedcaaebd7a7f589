"""Approximate nearest neighbours by inner product.

Vectors are dealt to shards of bounded size.  Each shard holds a hierarchical
navigable small-world graph in flat arrays: every vector is in the bottom
layer, ever fewer are in the layers above, and a search walks from the top
layer down towards the query.  A search asks every shard and merges their
answers.

The graph needs a true distance, which the inner product is not: each vector
gets one more component that brings all to equal length, and then the nearest
by distance is the one with the largest inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ranking import top_k_per_group
from tidemark.session import shared_dir

SHARD_VECTORS = 8192
LINKS = 16  # to other vectors of a layer; twice as many in the bottom layer
TOGETHER = 64  # queries that walk through a graph side by side
GRAPH = "size int, shard int, ids binary, firsts binary, vectors binary, members binary, links binary, layers array<int>"


def usable(vector: Column) -> Column:
    """Whether a vector is present, finite throughout and not zero."""
    def broken(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return F.coalesce(~F.exists(vector, broken) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _links(points: np.ndarray, width: int, candidates: int = 64) -> np.ndarray:
    """Up to ``width`` neighbours of each point, -1 where there are fewer.

    From its nearest points, a point keeps those that are closer to it than to
    any neighbour kept before, so links lead in all directions; nearest points
    fill the places left.  Half of the places are for links back.
    """
    n = len(points)
    own: list[list[int]] = []
    near = min(candidates, n - 1)
    for a in range(0, n if near else 0, 256):
        alike = points[a:a + 256] @ points.T  # of equal lengths, so the most alike are the nearest
        alike[np.arange(len(alike)), np.arange(a, a + len(alike))] = -np.inf
        found = np.argpartition(-alike, near - 1, axis=1)[:, :near]
        to_point = np.take_along_axis(alike, found, axis=1)
        order = np.argsort(-to_point, axis=1, kind="stable")
        found, to_point = np.take_along_axis(found, order, axis=1), np.take_along_axis(to_point, order, axis=1)
        around = points.take(found, axis=0)
        between = around @ around.transpose(0, 2, 1)
        kept = np.zeros(found.shape, bool)
        to_kept = np.full(found.shape, -np.inf, np.float32)  # of each candidate to the kept one most like it
        for i in range(near):  # one candidate of every point at a time
            keeps = (to_kept[:, i] < to_point[:, i]) & (kept.sum(axis=1) < width // 2)
            kept[keeps, i] = True
            to_kept[keeps] = np.maximum(to_kept[keeps], between[keeps, i])
        first = np.argsort(~kept, axis=1, kind="stable")[:, :width // 2]
        own.extend(np.take_along_axis(found, first, axis=1).tolist())
    both = [dict.fromkeys(x) for x in own]
    for i, found in enumerate(own):
        for j in found:
            if len(both[j]) < width:
                both[j].setdefault(i)
    out = np.full((n, width), -1, np.int32)
    for i, found in enumerate(both):
        out[i, :len(found)] = list(found)
    return out


class Graph:
    """One shard: ``members`` and ``links`` hold its layers one after the other, the bottom layer first.

    Links are positions in ``vectors``.  Equal vectors are one node, which owns
    ``ids[firsts[node]:firsts[node + 1]]`` in ascending order.
    """

    def __init__(self, ids: np.ndarray, firsts: np.ndarray, vectors: np.ndarray, members: np.ndarray, links: list[np.ndarray]):
        self.ids, self.firsts, self.vectors, self.members, self.links = ids, firsts, vectors, members, links
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []
        at = len(vectors)
        for layer in links[1:]:
            self.layers.append((members[at:at + len(layer)], layer))
            at += len(layer)
        self.entry = int(members[-1])

    @staticmethod
    def build(ids: np.ndarray, vectors: np.ndarray, seed: int = 0) -> Graph:
        nodes, of = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, of.ravel()))
        firsts = np.searchsorted(of.ravel()[order], np.arange(len(nodes) + 1))
        lengths = (nodes.astype(np.float64) ** 2).sum(axis=1)
        points = np.column_stack([nodes, np.sqrt(lengths.max() - lengths)]).astype(np.float32)
        height = np.random.default_rng(seed).exponential(1 / np.log(LINKS), len(nodes)).astype(int)
        members, links = [], []
        for layer in range(height.max() + 1):
            own = np.flatnonzero(height >= layer).astype(np.int32)
            found = _links(points[own], LINKS if layer else 2 * LINKS)
            members.append(own)
            links.append(np.where(found < 0, -1, own[found]).astype(np.int32))
        return Graph(ids[order], firsts, nodes, np.concatenate(members), links)

    def _descend(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The node of the bottom layer at which the search of each query begins, and its inner product."""
        nodes, scores = np.full(len(queries), self.entry), queries @ self.vectors[self.entry]
        for own, layer in reversed(self.layers):
            moving = np.arange(len(queries))
            while len(moving):
                near = layer[np.searchsorted(own, nodes[moving])]
                found = np.where(near < 0, -np.inf, (self.vectors.take(near, axis=0, mode="wrap") @ queries[moving, :, None])[..., 0])
                best, top = found.argmax(axis=1), found.max(axis=1)
                closer = top > scores[moving]
                near, moving = near[closer, best[closer]], moving[closer]
                nodes[moving], scores[moving] = near, top[closer]
        return nodes, scores

    def _walk(self, queries: np.ndarray, breadth: int) -> np.ndarray:
        """Up to ``breadth`` nodes near each query, -1 where there are fewer.

        Every query goes on from the best node that it has kept and not yet
        visited, until there is none.  The queries take each step together.
        """
        links, each = self.links[0], np.arange(len(queries))
        seen = np.zeros((len(queries), len(self.vectors)), bool)
        kept = np.full((len(queries), breadth), -1)
        scores = np.full((len(queries), breadth), -np.inf, np.float32)
        kept[:, 0], scores[:, 0] = self._descend(queries)
        seen[each, kept[:, 0]] = True
        ahead = scores.copy()  # of the nodes not yet visited
        while True:
            best = ahead[each].argmax(axis=1)
            going = ahead[each, best] > -np.inf
            each, best = each[going], best[going]
            if not len(each):
                return kept
            ahead[each, best] = -np.inf
            near = links[kept[each, best]]
            row, place = np.nonzero((near >= 0) & ~seen[each[:, None], near])
            new, query = near[row, place], each[row]
            seen[query, new] = True
            found = np.full(near.shape, -np.inf, np.float32)
            found[row, place] = np.einsum("ij,ij->i", self.vectors.take(new, axis=0), queries.take(query, axis=0))
            better = found.max(axis=1) > scores[each].min(axis=1)
            at, near, found = each[better], near[better], found[better]
            together = np.hstack([scores[at], found])
            stay = np.argpartition(-together, breadth - 1, axis=1)[:, :breadth]
            scores[at] = np.take_along_axis(together, stay, axis=1)
            kept[at] = np.take_along_axis(np.hstack([kept[at], near]), stay, axis=1)
            ahead[at] = np.take_along_axis(np.hstack([ahead[at], found]), stay, axis=1)

    def search(self, queries: np.ndarray, k: int, breadth: int) -> Iterator[list[tuple[float, int]]]:
        """For each query, the ``k`` ids found with the largest inner products, ties to smaller ids."""
        for a in range(0, len(queries), TOGETHER):
            some = queries[a:a + TOGETHER]
            for query, nodes in zip(some, self._walk(some, breadth)):
                nodes = nodes[nodes >= 0]
                exact = self.vectors[nodes].astype(np.float64) @ query.astype(np.float64)
                found = [(-s, i) for s, n in zip(exact.tolist(), nodes.tolist())
                         for i in self.ids[self.firsts[n]:min(self.firsts[n] + k, self.firsts[n + 1])].tolist()]
                yield [(-s, i) for s, i in heapq.nsmallest(k, found)]

    def to_row(self) -> dict[str, object]:
        return {"ids": self.ids.astype("<i8").tobytes(), "firsts": self.firsts.astype("<i8").tobytes(),
                "vectors": self.vectors.astype("<f4").tobytes(), "members": self.members.astype("<i4").tobytes(),
                "links": b"".join(x.astype("<i4").tobytes() for x in self.links), "layers": [len(x) for x in self.links]}

    @staticmethod
    def from_row(row) -> Graph:
        flat, links, at = np.frombuffer(row.links, "<i4"), [], 0
        for i, n in enumerate(row.layers):
            width = LINKS if i else 2 * LINKS
            links.append(flat[at:at + n * width].reshape(n, width))
            at += n * width
        return Graph(np.frombuffer(row.ids, "<i8"), np.frombuffer(row.firsts, "<i8"),
                     np.frombuffer(row.vectors, "<f4").reshape(-1, row.size), np.frombuffer(row.members, "<i4"), links)


def build_index(vectors: DataFrame, key: str, vector: str, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row (see ``GRAPH``) for each shard, written to the shared folder.

    Vectors that are missing, zero or hold missing or non-finite components are
    left out.  Vectors of different lengths are in different shards.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.filter(usable(F.col(vector))).select(F.col(key).alias("id"), F.col(vector).cast("array<float>").alias("vector"))
    shards = -(-max(rows.count(), 1) // shard_vectors)

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        graph = Graph.build(frame["id"].to_numpy(np.int64), np.stack(frame["vector"].to_list()).astype(np.float32))
        return pd.DataFrame([{"size": frame["size"].iloc[0], "shard": frame["shard"].iloc[0]} | graph.to_row()])

    # Dealt by a hash of the key, so a group holds about shard_vectors rows at any size of the table.
    return (rows.withColumn("size", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
                .groupBy("size", "shard").applyInPandas(build, GRAPH).checkpoint())


def search_index(index: DataFrame, queries: DataFrame, key: str, vector: str, k: int, breadth: int = 128,
                 together: int = 512) -> DataFrame:
    """The ``k`` nearest of each query: query_id, rank, vec_id, score.

    A vector is not its own neighbour: the id of the query is left out.
    Queries must be usable in the sense of ``build_index``; others get no rows.
    Every block of about ``together`` queries visits every shard.
    """
    asked = queries.filter(usable(F.col(vector))).select(F.col(key).alias("id"), F.col(vector).cast("array<float>").alias("vector"))
    blocks = -(-max(asked.count(), 1) // together)
    packed = (asked.groupBy(F.size("vector").alias("size"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block"))
                   .agg(F.collect_list("id").alias("query_ids"), F.flatten(F.collect_list("vector")).alias("query_vectors")))
    shards = index.select("size", "shard").distinct()
    visits = packed.join(shards, "size").join(index, ["size", "shard"])
    pairs = max(1, blocks * shards.count())

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                graph = Graph.from_row(row)
                asked = np.asarray(row.query_vectors, np.float32).reshape(-1, row.size)
                found = [(q, i, s) for q, nearest in zip(row.query_ids, graph.search(asked, k + 1, max(breadth, k + 1)))
                         for s, i in nearest if i != q]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = visits.repartition(pairs, "shard", "block").mapInPandas(search, "query_id bigint, vec_id bigint, score double")
    return (top_k_per_group(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k, "rank")
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """Nearest neighbours of every twentieth embedding among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return search_index(build_index(vectors, "vec_id", "embedding"), vectors.filter("vec_id % 20 = 0"), "vec_id", "embedding", k)
