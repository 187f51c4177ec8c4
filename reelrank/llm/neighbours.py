"""Approximate nearest neighbours with a pruned graph in every shard.

Vectors are dealt to shards of a bounded size.  In each, points join a directed
graph in growing batches: a greedy search from the middle, and the points that
join at the same time, propose neighbours, and pruning keeps a neighbour only if no
closer one already kept leads to it.  The slack in that rule leaves some longer
edges, which make later searches short.  Groups that no edge leads to get a
starting point of their own.  Every query then runs a beam search in every shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import stored

#: Vectors in a shard, edges of a point, candidates a search keeps, and the slack of pruning.
SHARD, EDGES, BEAM, SLACK = 10_000, 32, 64, 1.2


class PrunedGraph:
    """A search graph over the rows of ``points``, which are distinct."""

    def __init__(self, points: np.ndarray):
        self.points = points.astype(np.float32)
        n = len(points)
        self.edges = np.full((n, EDGES), -1, np.int32)
        self.measured = 0  # distances that searches computed
        middle = int(((self.points - self.points.mean(axis=0)) ** 2).sum(axis=1).argmin())
        self.starts = np.array([middle])
        order = np.random.default_rng(0).permutation(n)
        order, done = order[order != middle], 0
        while done < len(order):
            batch = order[done:done + min(max(1, done), 500)]
            found, _ = self.search(self.points[batch])
            self._link(batch, found)
            done += len(batch)
        self.starts = self._starts(middle)

    def _starts(self, middle: int) -> np.ndarray:
        """Points from which edges lead to every other."""
        reached, starts = np.zeros(len(self.points), bool), []
        at: int | None = middle
        while at is not None:
            starts.append(at)
            reached[at], ends = True, np.array([at])
            while len(ends):
                ends = np.unique(self.edges[ends])
                ends = ends[(ends >= 0) & ~reached[ends]]
                reached[ends] = True
            at = None if reached.all() else int(reached.argmin())
        return np.array(starts)

    def _link(self, batch: np.ndarray, found: np.ndarray) -> None:
        points = self.points[batch]
        squares = (points ** 2).sum(axis=1)
        away = squares[:, None] + squares - 2 * points @ points.T
        np.fill_diagonal(away, np.inf)
        together = batch[np.argsort(away, axis=1, kind="stable")[:, :EDGES]]
        self.edges[batch] = self._pruned(batch, np.concatenate([found, together], axis=1))
        ends = self.edges[batch].ravel()
        back = pd.DataFrame({"at": ends, "to": np.repeat(batch, EDGES)})[ends >= 0]
        back["k"] = back.groupby("at").cumcount()
        back = back[back.k < BEAM]
        at = back["at"].unique()
        more = np.full((len(at), EDGES + BEAM), -1, np.int32)
        more[:, :EDGES] = self.edges[at]
        row = pd.Series(np.arange(len(at)), at)
        more[row[back["at"]].to_numpy(), EDGES + back["k"].to_numpy()] = back["to"]
        more = np.take_along_axis(more, np.argsort(more < 0, axis=1, kind="stable"), axis=1)
        full = more[:, EDGES] >= 0  # others have room for all
        self.edges[at[~full]] = more[~full, :EDGES]
        self.edges[at[full]] = self._pruned(at[full], more[full])

    def _pruned(self, at: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """For each point the nearest candidates of which none kept is much closer to the next."""
        out = np.full((len(at), EDGES), -1, np.int32)
        for i in range(0, len(at), 500):
            some, kept = candidates[i:i + 500], out[i:i + 500]
            # Seen from the point itself, so that rounding stays small against the distances.
            vectors = self.points[some] - self.points[at[i:i + 500]][:, None]
            length = (vectors ** 2).sum(axis=2)
            between = length[:, :, None] + length[:, None] - 2 * vectors @ vectors.transpose(0, 2, 1)
            away, rows = length.copy(), np.arange(len(some))
            away[(some < 0) | (some == at[i:i + 500][:, None])] = np.inf
            for k in range(EDGES):
                best = away.argmin(axis=1)
                left = np.isfinite(away[rows, best])
                if not left.any():
                    break
                kept[left, k] = some[rows, best][left]
                away[SLACK ** 2 * between[rows, best] <= away] = np.inf
                away[rows, best] = np.inf
                away[some == some[rows, best][:, None]] = np.inf
        return out

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``BEAM`` points found nearest to each query (-1: none) and their squared distances."""
        queries = queries.astype(np.float32)
        beam = np.full((len(queries), BEAM), -1, np.int64)
        away = np.full(beam.shape, np.inf, np.float32)
        first = ((queries[:, None] - self.points[self.starts]) ** 2).sum(axis=2)
        near = np.argsort(first, axis=1, kind="stable")[:, :BEAM]
        beam[:, :near.shape[1]], away[:, :near.shape[1]] = self.starts[near], np.take_along_axis(first, near, axis=1)
        seen = np.zeros((len(queries), len(self.points) + 1), bool)
        seen[:, -1] = True
        seen[:, self.starts] = True
        self.measured += first.size
        opened = ~np.isfinite(away)
        while len(live := np.flatnonzero(~opened.all(axis=1))):
            at = opened[live].argmin(axis=1)
            opened[live, at] = True
            ends = self.edges[beam[live, at]].astype(np.int64)
            new = ~seen[live[:, None], ends]
            seen[live[:, None], ends] = True
            row, _ = np.nonzero(new)
            far = np.full(ends.shape, np.inf, np.float32)
            far[new] = ((self.points[ends[new]] - queries[live[row]]) ** 2).sum(axis=1)
            self.measured += len(row)
            ends[~new] = -1
            every = np.concatenate([away[live], far], axis=1)
            keep = np.argsort(every, axis=1, kind="stable")[:, :BEAM]
            away[live] = np.take_along_axis(every, keep, axis=1)
            beam[live] = np.take_along_axis(np.concatenate([beam[live], ends], axis=1), keep, axis=1)
            opened[live] = np.take_along_axis(np.concatenate([opened[live], ~new], axis=1), keep, axis=1)
        return beam, away


class _Shard:
    """The vectors of a shard by their length, with equal vectors as one point."""

    def __init__(self, ids: np.ndarray, vectors: list[np.ndarray], k: int):
        self.k, self.parts = k, {}
        sizes = np.array([len(v) for v in vectors])
        order = np.argsort(ids, kind="stable")
        for size in np.unique(sizes):
            at = order[sizes[order] == size]
            points, which = np.unique(np.stack([vectors[i] for i in at]).astype(np.float64), axis=0, return_inverse=True)
            owners: list[list[int]] = [[] for _ in points]
            for i, p in zip(ids[at].tolist(), which.ravel().tolist()):
                if len(owners[p]) <= k:  # one more than asked, for the query's own
                    owners[p].append(i)
            self.parts[int(size)] = points, owners, PrunedGraph(points)

    def nearest(self, ids: np.ndarray, vectors: list[np.ndarray]) -> Iterator[tuple[int, int, float]]:
        sizes = np.array([len(v) for v in vectors])
        for size, (points, owners, graph) in self.parts.items():
            at = np.flatnonzero(sizes == size)
            if not len(at):
                continue
            queries = np.stack([vectors[i] for i in at]).astype(np.float64)
            beam, _ = graph.search(queries)
            for own, query, found in zip(ids[at].tolist(), queries, beam):
                found = found[found >= 0]
                score = np.sqrt(((points[found] - query) ** 2).sum(axis=1))
                rows = sorted((s, i) for s, p in zip(score.tolist(), found.tolist()) for i in owners[p] if i != own)
                yield from ((own, i, s) for s, i in rows[:self.k])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` found nearest to each row of ``queries``.

    Both have ``vec_id`` and ``embedding``.  Distances are Euclidean, in double
    precision; ties go to the smaller ``vec_id``, and a row is no neighbour of
    its own id.  Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.
    Rows without id, and vectors that are null, empty, zero or hold a null, a
    NaN or an infinite number, take no part.  Of rows that share an id the smallest
    vector counts.  Vectors are compared with those of the same length.
    """
    def valid(df: DataFrame) -> DataFrame:
        good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
        return (df.where(F.col("vec_id").isNotNull() & good).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
                .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    points = stored(valid(vectors), "vectors")
    shards = max(1, math.ceil(points.count() / SHARD))
    rows = points.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.lit(False).alias("query"), "vec_id", "embedding")
    asked = valid(queries).select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.lit(True).alias("query"), "vec_id", "embedding")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, parts, shard, index = [], [], None, None
        for pdf in batches:
            for (number, query), part in pdf.groupby(["shard", "query"], sort=True):
                if number != shard:
                    ids, parts, shard, index = [], [], number, None
                if not query:
                    ids.append(part["vec_id"].to_numpy())
                    parts += list(part["embedding"])
                    continue
                if not ids:
                    continue
                index = index or _Shard(np.concatenate(ids), parts, k)
                for i in range(0, len(part), 500):
                    some = part.iloc[i:i + 500]
                    found = list(index.nearest(some["vec_id"].to_numpy(), list(some["embedding"])))
                    yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
    found = (rows.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "query")
             .mapInPandas(run, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
