"""Quality scores from a factorisation machine over words and text structure."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import free_name, read
from tessera.llm.text import mix, pieces, words

#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 10_000
#: Places for hashed features.
PLACES = 1 << 16
#: Length of the vector that stands for a feature in interactions.
FACTORS = 6
#: Documents that score less are rejected.
ACCEPT = 0.3

#: Character classes whose share of a text is a feature.
CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:",
           "mark": b"!?", "symbol": b"#$%&*+/<=>@[]\\^_`{|}~", "line": b"\n", "space": b" \t\r"}


class Rows(NamedTuple):
    """Sparse rows: places and values of features, and where each row starts."""

    place: np.ndarray
    value: np.ndarray
    start: np.ndarray


class Model(NamedTuple):
    """Bias, weight per feature, and factors per feature."""

    bias: float
    weight: np.ndarray
    factors: np.ndarray


def _row_sums(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, start[:-1], axis=0)


def features(data: np.ndarray, bounds: np.ndarray, extra: Sequence[np.ndarray] = ()) -> Rows:
    """Features of consecutive texts: hashed words, structure and metadata.

    Words have a value by how often they occur, scaled so that long and short
    texts weigh the same. Structure statistics and metadata (``extra``, one
    array of numbers per column) count as one of a few levels each.
    """
    texts = len(bounds) - 1
    h, first = words(data, bounds)
    count = np.diff(first)
    key = np.repeat(np.arange(texts), count) * PLACES + (h % np.uint64(PLACES)).astype(np.int64)
    key, times = np.unique(key, return_counts=True)
    row, value = key // PLACES, np.log1p(times)
    norm = np.sqrt(np.bincount(row, value * value, texts))
    value = value / np.maximum(norm, 1e-9)[row]

    length = np.maximum(np.diff(bounds), 1)
    levels = [np.log2(count + 1), np.log2(length / np.maximum(count, 1) + 1) * 4,
              np.bincount(row, minlength=texts) / np.maximum(count, 1) * 10]
    for chars in CLASSES.values():
        of_class = np.zeros(256, np.int64)
        of_class[list(chars)] = 1
        sums = np.concatenate([[0], np.cumsum(of_class[data])])
        levels.append(np.sqrt((sums[bounds[1:]] - sums[bounds[:-1]]) / length) * 20)
    levels += [np.log2(np.abs(np.nan_to_num(x, nan=-1.0)) + 1) for x in extra]
    level = np.stack(levels, axis=1).astype(np.int64)
    names = level + np.arange(level.shape[1]) * 1000 + 1
    place = (mix(names.astype(np.uint64).ravel()) % np.uint64(PLACES)).astype(np.int64)

    all_rows = np.concatenate([row, np.repeat(np.arange(texts), level.shape[1])])
    order = np.argsort(all_rows, kind="stable")
    start = np.concatenate([[0], np.cumsum(np.bincount(all_rows, minlength=texts))])
    return Rows(np.concatenate([key % PLACES, place])[order],
                np.concatenate([value, np.full(place.size, 0.5)])[order], start)


def margins(model: Model, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
    """The model's output before the logistic function, and the factor sums.

    All pairwise interactions of a row follow from two sums over its features:
    half of (the squared sum of factors less the sum of squared factors).
    """
    linear = _row_sums(model.weight[rows.place] * rows.value, rows.start)
    f = model.factors[rows.place] * rows.value[:, None]
    total = _row_sums(f, rows.start)
    pairs = 0.5 * (total ** 2 - _row_sums(f ** 2, rows.start)).sum(axis=1)
    return model.bias + linear + pairs, total


def _take(rows: Rows, which: np.ndarray) -> Rows:
    size = np.diff(rows.start)[which]
    start = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(start[-1]) + np.repeat(rows.start[which] - start[:-1], size)
    return Rows(rows.place[at], rows.value[at], start)


def fit(rows: Rows, label: np.ndarray, passes: int = 12, batch: int = 64,
        rate: float = 0.1, decay: float = 1e-5) -> Model:
    """Fit by stochastic gradient steps whose size adapts per feature.

    Both labels weigh the same in sum, so that the rarer one is learnt too.
    """
    rng = np.random.Generator(np.random.PCG64(11))
    mean = np.clip(label.mean(), 0.01, 0.99) if len(label) else 0.5
    bias, weight = float(np.log(mean / (1 - mean))), np.zeros(PLACES)
    factors = rng.standard_normal((PLACES, FACTORS)) * 0.02
    if not 0 < label.sum() < len(label):
        return Model(bias, weight, factors * 0)
    weigh, bias = np.where(label == 1, 0.5 / mean, 0.5 / (1 - mean)), 0.0
    seen_w, seen_f = np.full(PLACES, 1e-6), np.full((PLACES, FACTORS), 1e-6)
    for _ in range(passes):
        shuffled = rng.permutation(len(label))
        for at in range(0, len(label), batch):
            which = shuffled[at:at + batch]
            part = _take(rows, which)
            out, total = margins(Model(bias, weight, factors), part)
            error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - label[which]) * weigh[which]
            row = np.repeat(np.arange(len(which)), np.diff(part.start))
            slope = error[row] * part.value
            place, at_place = np.unique(part.place, return_inverse=True)
            g = np.bincount(at_place, slope) + decay * weight[place]
            seen_w[place] += g * g
            weight[place] -= rate * g / np.sqrt(seen_w[place])
            inner = slope[:, None] * (total[row] - factors[part.place] * part.value[:, None])
            g = np.stack([np.bincount(at_place, inner[:, j]) for j in range(FACTORS)], axis=1)
            g += decay * factors[place]
            seen_f[place] += g * g
            factors[place] -= rate / 4 * g / np.sqrt(seen_f[place])
            bias -= rate / 10 * error.mean()
    return Model(bias, weight, factors)


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality",
                  metadata: Sequence[str] = (), training_rows: int = TRAINING_ROWS) -> Model:
    """Fit a model on at most ``training_rows`` labelled documents.

    The sample is the rows whose ids have the least hashes, so it is the same
    in every run. Only labels 0 and 1 count. Without both, every text scores
    the share of label 1 (or one half without any).
    """
    key = free_name(docs, "_key")
    sample = (labels.filter(F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias(key), F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64(key), key, "label").limit(training_rows))
    chosen = docs.join(F.broadcast(sample), docs[id_col] == sample[key]).select(
        F.col(text_col).alias("text"), *[F.col(m).cast("double").alias(f"m{i}")
                                         for i, m in enumerate(metadata)], "label")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, first in _batch_features(batch.column("text"), batch.columns[1:-1]):
                ends = pa.array(rows.start, pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(ends, pa.array(rows.place, pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(rows.value, pa.float32())),
                    batch.column("label").slice(first, len(rows.start) - 1)],
                    ["place", "value", "label"])

    table = chosen.mapInArrow(extract, "place array<int>, value array<float>, label double").toArrow()
    size = np.array([len(x) for x in table["place"]], np.int64)
    flat = lambda c: table[c].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    rows = Rows(flat("place").astype(np.int64), flat("value").astype(np.float64),
                np.concatenate([[0], np.cumsum(size)]).astype(np.int64))
    # The order of collected rows may vary between runs; the fit depends on it.
    sums = np.add.reduceat(rows.value * (rows.place + 1), rows.start[:-1]) if len(size) else size
    order = np.argsort(sums, kind="stable")
    return fit(_take(rows, order), table["label"].to_numpy()[order])


def _batch_features(texts: pa.Array, extra: Sequence[pa.Array]) -> Iterator[tuple[Rows, int]]:
    extra = [x.to_numpy(zero_copy_only=False) for x in extra]
    for first, data, bounds in pieces(texts):
        yield features(data, bounds, [x[first:first + len(bounds) - 1] for x in extra]), first


def score_quality(docs: DataFrame, model: Model, text_col: str = "text",
                  metadata: Sequence[str] = (), score_col: str = "score") -> DataFrame:
    """``docs`` with the score of every whole text, from 0 to 1.

    Empty and null texts are scored by their structure. A column of ``docs``
    that bears the name of the score is replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() == score_col.lower()])
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(text: pa.Array, *extra: pa.Array) -> pa.Array:
        out = [margins(sent.value, rows)[0] for rows, _ in _batch_features(text, extra)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(out or [np.zeros(0)]), -30, 30))))

    # Only these columns go to Python. As a deterministic function, it would run again for each filter.
    scores = F.arrow_udf(score, "double").asNondeterministic()
    return docs.withColumn(score_col, scores(text_col, *[F.col(m).cast("double") for m in metadata]))


def held_out(id_col: str = "doc_id", parts: int = 5):
    """True for the part of all ids, one of ``parts``, that nothing is learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == 0, F.lit(False))


def document_quality(spark, folder: str) -> DataFrame:
    """Quality score of every document, learnt from those not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "n_chars")
    model = train_quality(docs, read(spark, folder, "labels").filter(~held_out()), metadata=["n_chars"])
    return score_quality(docs, model, metadata=["n_chars"]).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
