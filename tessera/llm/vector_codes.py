"""Short codes for vectors: eight codebook entries in place of all components.

Vectors are cut into equal parts, and each position of a part gets a codebook of
sixteen entries, fitted by rounds of assigning parts and averaging. All work is
on whole numbers, so results do not depend on how rows are dealt to tasks.

The nearest entry is found by equal-average search. Entries are sorted by the sum
of their components; from a part's own sum the search goes outward, and ends on
each side once the squared gap between the sums, divided by the number of
components, exceeds the least distance so far. No entry further out can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import Scratch, join_per_key, read, store

#: Parts of a vector, entries in the codebook of each, and rounds of fitting.
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are multiplied by this and rounded down.
SCALE = 4096


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of ``entries`` for each of ``parts``, and its squared distance.

    Both are whole numbers; ties go to the lower index.
    """
    width, last = parts.shape[1], len(entries) - 1
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums, own = entries.sum(axis=1)[order], parts.sum(axis=1)
    right = np.searchsorted(sums, own)
    left = right - 1
    far = np.iinfo(np.int64).max
    index, best = np.full(len(parts), len(entries)), np.full(len(parts), far)
    active = np.arange(len(parts))
    while len(active):
        below = np.where(left[active] >= 0, own[active] - sums[np.maximum(left[active], 0)], far)
        above = np.where(right[active] <= last, sums[np.minimum(right[active], last)] - own[active], far)
        gap = np.minimum(below, above)
        active, down, gap = (x[gap < far] for x in (active, below <= above, gap))
        # Rounded up, so that only a strictly larger bound ends the search.
        reached = -(-gap * gap // width) <= best[active]
        active, down = active[reached], down[reached]
        entry = order[np.where(down, left[active], right[active])]
        left[active[down]] -= 1
        right[active[~down]] += 1
        distance = ((parts[active] - entries[entry]) ** 2).sum(axis=1)
        nearer = (distance < best[active]) | ((distance == best[active]) & (entry < index[active]))
        index[active[nearer]], best[active[nearer]] = entry[nearer], distance[nearer]
    return index, best


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as (row, part, component)."""
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), PARTS, -1)


def _whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and the scaled ``vector`` of all rows that take part."""
    v, size = F.col("vector"), F.size("vector")
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    kept = (vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
            .filter(v.isNotNull() & ~F.exists(v, odd) & (size > 0) & (size % PARTS == 0)))
    first = kept.orderBy(F.asc_nulls_last("id"), "vector").select(size).first()
    length = first[0] if first else PARTS
    largest = (1 << 30) // max(length // PARTS, 8) / SCALE
    return (kept.filter((size == length) & ~F.exists(v, lambda x: F.abs(x) >= largest))
            .select("id", "label", F.transform(v, lambda x: F.floor(x * SCALE).cast("int")).alias("vector")))


def _fit(numbers: DataFrame) -> np.ndarray:
    """Codebooks as (part, entry, component)."""
    first = numbers.orderBy(F.asc_nulls_last("id"), "vector").limit(ENTRIES).select("vector").collect()
    if not first:
        return np.zeros((PARTS, 0, 0), np.int64)
    books = np.array([r[0] for r in first], np.int64).reshape(len(first), PARTS, -1).swapaxes(0, 1)
    for _ in range(ROUNDS):
        books = _next_round(numbers, books)
    return books


def _next_round(numbers: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean of the parts nearest to it, rounded down.

    Each task adds up its own parts, so it sends one row for each entry and
    component, however many vectors it has read.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0))
            for part in range(PARTS):
                index, _ = nearest_entries(vectors[:, part], books[part])
                np.add.at(total[part], index, vectors[:, part])
                count[part] += np.bincount(index, minlength=books.shape[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel()),
             pa.array(np.repeat(count.ravel(), books.shape[2]))], names=["at", "total", "n"])

    sums = (numbers.select("vector").mapInArrow(add_up, "at long, total long, n long")
            .groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
            .filter("n > 0").toArrow())
    books = books.copy()
    books.ravel()[sums["at"].to_numpy()] = sums["total"].to_numpy() // sums["n"].to_numpy()
    return books


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
             label_col: str = "label") -> DataFrame:
    """A code of eight two-digit entry numbers for each vector.

    Returns ``id_col``, ``code``, ``error`` (the squared distance, in scaled whole
    numbers, between the vector and its entries), ``label_error`` (errors of all
    vectors with that label added up; null labels are one label; null if the sum
    passes 64 bits) and ``codebooks_sha256``, a digest of all entries.

    Codebooks start as the vectors with the smallest ids, null ids last and
    repeated ids by their vectors; with fewer than 16 vectors there are fewer
    entries. Rows take no part if their vector is null, empty, of another length
    than that of the smallest id, not divisible into eight parts, or holds
    components that are null, not finite or so large that squared distances would
    pass 64 bits (32,768 for up to 64 components). Repeated rows all count.
    """
    with Scratch(vectors.sparkSession, "vector-codes") as scratch:
        numbers = scratch.store(_whole_numbers(vectors, id_col, vector_col, label_col), "numbers")
        books = _fit(numbers)
        digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = _matrix(batch.column(2))
                found = [nearest_entries(parts[:, k], books[k]) for k in range(PARTS)]
                codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                     pa.array(sum(distance for _, distance in found))],
                    names=["id", "label", "code", "error"])

        form = numbers.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        coded = store(numbers.mapInArrow(encode, form.schema), "vector-codes")
    by_label = store(coded.groupBy("label").agg(F.try_sum("error").alias("label_error"),
                                                F.count(F.lit(1)).alias("size")), "vector-codes")
    return join_per_key(coded, by_label, "label", "size").select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark, folder: str) -> DataFrame:
    """Codes of all embeddings."""
    return compress(read(spark, folder, "embeddings"))
