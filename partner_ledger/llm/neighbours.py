"""Approximate nearest neighbours by learned partitions.

A neighbour graph over a bounded sample is cut into partitions of equal size that keep neighbours together. A small
classifier learns which partition a vector belongs to. It deals every vector of the table to one partition and sends each
query to its several most probable ones, where distances are exact. How many is measured, so that recall stays high on any data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partner_ledger.llm.components import kept

SAMPLE_ROWS = 8000
PARTITION_ROWS = 2500
MOST_PARTITIONS = 256
GRAPH_NEIGHBOURS = 10
GRAPH_BLOCK = 100
TRIED_ROWS = 1000
RECALL = 0.95
BLOCK_ROWS = 20_000


def _graph(some: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """For each of some vectors, the places of its nearest ones; equal vectors are left out."""
    norms, near = (vectors ** 2).sum(axis=1), []
    for at in range(0, len(some), GRAPH_BLOCK):
        block = some[at:at + GRAPH_BLOCK]
        away = norms - 2 * block @ vectors.T + (block ** 2).sum(axis=1, keepdims=True)
        away[away < 1e-12 * norms.max()] = np.inf
        # A copy, because a slice would keep the places of all vectors in memory.
        near.append(np.argpartition(away, min(GRAPH_NEIGHBOURS, len(vectors) - 1), axis=1)[:, :GRAPH_NEIGHBOURS].copy())
    return np.concatenate(near)


def balanced_partitions(vectors: np.ndarray, count: int, seed: int = 7) -> np.ndarray:
    """A partition for each vector, of nearly equal sizes, that cuts few edges of the nearest-neighbour graph.

    From a first cut by nearest seeds, each round moves vectors to where most of their neighbours are; the surest moves
    come first, and full partitions take no more.
    """
    norms, near = (vectors ** 2).sum(axis=1), _graph(vectors, vectors)
    centres = vectors[np.random.default_rng(seed).choice(len(vectors), count, replace=False)]
    wanted = -(((vectors[:, None, :] - centres[None]) ** 2).sum(axis=2) if len(vectors) * count < 1 << 16 else
               norms[:, None] - 2 * vectors @ centres.T + (centres ** 2).sum(axis=1))
    room, part = math.ceil(1.1 * len(vectors) / count), np.full(len(vectors), -1)
    for _ in range(12):
        best = np.sort(wanted, axis=1)
        order = np.argsort(-(best[:, -1] - best[:, -2] if count > 1 else best[:, -1]), kind="stable")
        sizes, choices = np.zeros(count, np.int64), np.argsort(-wanted, axis=1, kind="stable")
        for row in order.tolist():
            for choice in choices[row]:
                if sizes[choice] < room:
                    part[row], sizes[choice] = choice, sizes[choice] + 1
                    break
        links = np.zeros((len(vectors), count))
        np.add.at(links, (np.repeat(np.arange(len(vectors)), near.shape[1]), part[near].ravel()), 1)
        np.add.at(links, (near.ravel(), np.repeat(part, near.shape[1])), 1)
        centres = np.stack([vectors[part == p].mean(axis=0) if (part == p).any() else vectors[0] for p in range(count)])
        wanted = links - 0.01 * (norms[:, None] - 2 * vectors @ centres.T + (centres ** 2).sum(axis=1))
    return part


class Router:
    """A classifier with one hidden layer that gives each vector the probabilities of all partitions."""

    def __init__(self, vectors: np.ndarray, part: np.ndarray, count: int, hidden: int = 128, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        self.centre, self.spread = vectors.mean(axis=0), max(float(vectors.std()), 1e-12)
        sizes = [vectors.shape[1], hidden, count]
        self.layers = [random.normal(0, np.sqrt(2 / sizes[i]), (sizes[i], sizes[i + 1])) for i in range(2)]
        self.layers += [np.zeros(hidden), np.zeros(count)]
        speeds, scales = [np.zeros_like(x) for x in self.layers], [np.zeros_like(x) for x in self.layers]
        step = 0
        for _ in range(25):
            for rows in np.array_split(random.permutation(len(vectors)), max(1, len(vectors) // 256)):
                inputs = (vectors[rows] - self.centre) / self.spread
                inner = np.maximum(inputs @ self.layers[0] + self.layers[2], 0)
                error = self._softmax(inner @ self.layers[1] + self.layers[3])
                error[np.arange(len(rows)), part[rows]] -= 1
                error /= len(rows)
                back = (error @ self.layers[1].T) * (inner > 0)
                step += 1
                for i, slope in enumerate((inputs.T @ back, inner.T @ error, back.sum(axis=0), error.sum(axis=0))):
                    speeds[i] = 0.9 * speeds[i] + 0.1 * slope
                    scales[i] = 0.999 * scales[i] + 0.001 * slope ** 2
                    self.layers[i] -= 0.002 * speeds[i] / (1 - 0.9 ** step) / (
                        np.sqrt(scales[i] / (1 - 0.999 ** step)) + 1e-8)

    @staticmethod
    def _softmax(values: np.ndarray) -> np.ndarray:
        grown = np.exp(values - values.max(axis=1, keepdims=True))
        return grown / grown.sum(axis=1, keepdims=True)

    def ranked(self, vectors: np.ndarray, first: int) -> np.ndarray:
        """Each vector's ``first`` most probable partitions, best first."""
        inner = np.maximum((vectors - self.centre) / self.spread @ self.layers[0] + self.layers[2], 0)
        return np.argsort(-(inner @ self.layers[1] + self.layers[3]), axis=1, kind="stable")[:, :first]


def learn(vectors: np.ndarray, count: int, recall: float = RECALL) -> tuple[Router, int]:
    """A router for ``count`` partitions, and how many of them must be searched to find ``recall`` of all neighbours.

    The number is measured on vectors that the router hasn't seen. Where neighbours keep together a few partitions do;
    vectors without any structure need most of them.
    """
    vectors = np.random.default_rng(11).permutation(vectors)
    tried, known = np.split(vectors, [min(TRIED_ROWS, len(vectors) // 5)])
    router = Router(known, balanced_partitions(known, count), count)
    homes, ranked = router.ranked(known, 1)[:, 0], router.ranked(tried, count)
    places = np.argsort(ranked, axis=1)[np.arange(len(tried))[:, None], homes[_graph(tried, known)]]
    return router, int(np.quantile(places, recall, method="higher")) + 1


def usable(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` (array of double) without vectors that are null, zero or hold null or non-finite parts."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"),
                          F.col(embedding).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & sound & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _nearest(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
             first: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the ids and distances of its nearest vectors with other ids, ties to the smaller id.

    An id that repeats takes one place, with its nearest vector.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    norms = (vectors ** 2).sum(axis=1)
    for query, name in zip(queries, own.tolist(), strict=True):
        rough = norms - 2 * vectors @ query
        rough[ids == name] = np.inf
        if len(starts) > first:
            slack = 1e-9 * (norms.max() + query @ query)
            by_id = np.minimum.reduceat(rough, starts)
            some = np.flatnonzero(rough <= np.partition(by_id, first - 1)[first - 1] + slack)
        else:
            some = np.arange(len(ids))
        some = some[np.isfinite(rough[some])]
        away = np.sqrt(((vectors[some] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[some], away))
        best = best[np.sort(np.unique(ids[some][best], return_index=True)[1])[:first]]
        yield ids[some][best], away[best]


def nearest(vectors: DataFrame, queries: DataFrame, first: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance) of each query's nearest vectors found.

    Both inputs come from ``usable`` and hold vectors of one length. A query's own id is no candidate. Partitions that
    hold many vectors are searched in blocks, so that equal or crowded vectors never meet in one task; each block returns
    its nearest ones, and the nearest of those are the result. Ids that repeat count once, with the nearest vector.
    """
    rows = vectors.count()
    every = max(1, rows // SAMPLE_ROWS)
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).orderBy(F.xxhash64("vec_id"), "vec_id")
    sample = drawn.select("vector").limit(2 * SAMPLE_ROWS).toArrow()["vector"]
    distinct = np.unique(_matrix(sample), axis=0) if len(sample) else np.empty((0, 1))
    count = max(1, min(MOST_PARTITIONS, rows // PARTITION_ROWS, len(distinct) // 20))
    router, probed = learn(distinct, count) if count > 1 else (None, 1)

    def dealt(batches: Iterator[pa.RecordBatch], places: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = router.ranked(_matrix(batch["vector"]), places) if router else np.zeros((len(batch), 1), int)
                owner = pa.array(np.repeat(np.arange(len(batch)), found.shape[1]))
                yield pa.RecordBatch.from_arrays([*(c.take(owner) for c in batch.columns), pa.array(found.ravel())],
                                                 ["vec_id", "vector", "part"])

    schema = "vec_id long, vector array<double>, part long"
    stored = kept(vectors.mapInArrow(lambda batches: dealt(batches, 1), schema))
    blocks = {row.part: max(1, math.ceil(row["count"] / BLOCK_ROWS)) for row in stored.groupBy("part").count().collect()}
    many = F.coalesce(F.element_at(F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair)), F.col("part")),
                      F.lit(0)) if blocks else F.lit(0)
    stored = stored.withColumn("block", F.pmod(F.xxhash64("vec_id"), many).cast("int"))
    asked = queries.mapInArrow(lambda batches: dealt(batches, probed), schema).withColumn(
        "block", F.explode(F.when(many > 0, F.sequence(F.lit(0), many - 1)).otherwise(F.array().cast("array<int>"))))

    def search(asking: pa.Table, among: pa.Table) -> pa.Table:
        if not len(asking) or not len(among):
            return pa.table({c: pa.array([], t) for c, t in (("query_id", pa.int64()), ("vec_id", pa.int64()),
                                                             ("score", pa.float64()))})
        own = asking["vec_id"].to_numpy()
        found = [*_nearest(_matrix(asking["vector"]), own, _matrix(among["vector"]), among["vec_id"].to_numpy(), first)]
        return pa.table({"query_id": np.repeat(own, [len(ids) for ids, _ in found]),
                         "vec_id": np.concatenate([ids for ids, _ in found]),
                         "score": np.concatenate([away for _, away in found])})

    found = asked.groupBy("part", "block").cogroup(stored.groupBy("part", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, first)
                                           .alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")
