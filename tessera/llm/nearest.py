"""Nearest neighbours by counting collisions of random projections.

Every vector is projected on a few dozen random directions, and each
direction keeps its projections in a sorted array. A query opens a window
around its own projection in every array. A vector that falls into enough
windows is verified by its true distance. While too few near vectors are
known, the windows grow with the search radius; the arrays stay as they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import read, store

#: Directions to project on.
DIRECTIONS = 48
#: Window width for radius one. A vector at the search radius falls into a
#: window with probability 0.83, one at twice the radius with 0.5.
WIDTH = 2.72
#: Share of windows that a vector must fall into to be verified.
COLLISIONS = 0.65
#: Growth of the radius from one round to the next.
GROWTH = 1.25
#: Vectors and queries that one task compares.
BLOCK = 16_384


class SortedProjections:
    """A block of vectors with one sorted array of projections per direction."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.directions = np.random.Generator(np.random.PCG64(7)).standard_normal(
            (vectors.shape[1], DIRECTIONS))
        projected = vectors @ self.directions
        self.order = np.argsort(projected, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(projected.T, self.order, axis=1)

    def _distances(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return np.sqrt(np.square(self.vectors[rows] - query).sum(axis=1))

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the nearest vectors found, ties by id."""
        size, at = len(self.ids), query @ self.directions
        hits = np.zeros(size, np.int64)
        verified = self.ids == query_id
        rows, far = np.zeros(0, np.int64), np.zeros(0)
        # Half the way to the nearest of a few vectors is a safe first radius.
        sample = self._distances(np.arange(min(size, 64)), query)
        radius = max(sample[sample > 0].min(initial=np.inf) / 2, 1e-9)
        radius = radius if np.isfinite(radius) else 1.0
        low = high = np.array([np.searchsorted(s, x) for s, x in zip(self.sorted, at)])
        while not verified.all():
            half = WIDTH * radius / 2
            new_low = np.array([np.searchsorted(s, x - half) for s, x in zip(self.sorted, at)])
            new_high = np.array([np.searchsorted(s, x + half, "right")
                                 for s, x in zip(self.sorted, at)])
            fresh = [o[a:b] for o, a, b in zip(self.order, new_low, low)]
            fresh += [o[a:b] for o, a, b in zip(self.order, high, new_high)]
            hits += np.bincount(np.concatenate(fresh), minlength=size)
            low, high = new_low, new_high
            close = np.flatnonzero((hits >= COLLISIONS * DIRECTIONS) & ~verified)
            verified[close] = True
            rows = np.concatenate([rows, close])
            far = np.concatenate([far, self._distances(close, query)])
            order = np.lexsort((self.ids[rows], far))
            _, first = np.unique(self.ids[rows[order]], return_index=True)
            best = order[np.sort(first)[:k]]  # each id once, by its nearest vector
            rows, far = rows[best], far[best]
            if len(rows) == k and far[-1] <= radius:
                break
            radius *= GROWTH
        return self.ids[rows], far


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows with finite, non-zero vectors."""
    v = F.col("vector")
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & v.isNotNull() & ~F.exists(v, odd)
                    & F.exists(v, lambda x: x != 0)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact
    distance in double precision; ties go to the smaller id. Null and zero
    vectors and those with null or non-finite components take no part; vectors
    of another length than the query's are no neighbours of it; a vector is
    never its own neighbour. Fewer rows come back where fewer vectors exist.
    Rows that share an id are one item, as near as the nearest of their
    vectors, and listed once.

    Vectors and queries are dealt into blocks by a hash of their ids. Each
    pair of blocks is one task, which returns ``k`` rows per query, so neither
    side is ever held whole. Every vector of a block is searched or ruled out
    by its collisions.
    """
    vectors = store(usable_vectors(vectors, id_col, vector_col), "nearest")
    queries = store(usable_vectors(queries, id_col, vector_col), "nearest")
    data_blocks, query_blocks = vectors.count() // BLOCK + 1, queries.count() // BLOCK + 1
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("*", F.size("vector").alias("length"), deal(data_blocks).alias("block"),
                          every(query_blocks).alias("query_block"))
    right = queries.select("*", F.size("vector").alias("length"), every(data_blocks).alias("block"),
                           deal(query_blocks).alias("query_block"))

    def compare(data: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(data) and len(asked):
            matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
            index = SortedProjections(data["id"].to_numpy(), matrix(data))
            for query_id, query in zip(asked["id"].to_numpy(), matrix(asked)):
                ids, far = index.search(query_id, query, k)
                out["query_id"].append(np.full(len(ids), query_id))
                out["vec_id"].append(ids)
                out["score"].append(far)
        kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({c: pa.array(np.concatenate(x) if x else [], kinds[c])
                         for c, x in out.items()})

    keys = ["length", "block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """Ten neighbours for every hundredth embedding, among all others."""
    vectors = read(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
