"""Score texts with a log-bilinear language model over words.

Each frequent word has a vector as context and one as target. The vectors of the
words before a token, each weighted by its position, add up to the vector that
is expected next. Words of like frequency form groups: the model first gives
probabilities to all groups, then to all words of the token's group. That keeps
probabilities normalised at the cost of two short lists instead of the whole
vocabulary. Words without a vector are one more group, in which each has its
share of the count.

Words are counted over all training texts, and every token of them is learnt
from. Each task fits a copy of the network to its own texts, and the copies are
averaged. The vocabulary grows with the corpus up to a bound, so that the network
takes bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import read, store
from tessera.llm.quality import held_out
from tessera.llm.text import pieces, words

#: Stand-in for a hash of the token that ends every text.
END = np.uint64(0)
#: Words before a token that the network sees, and the length of vectors.
CONTEXT, WIDTH = 4, 32
#: Words with vectors: so many times the root of the number of tokens, up to a bound.
WORDS_PER_ROOT, MOST_WORDS = 4, 1 << 13
#: Tokens learnt from in one step at most, and by one copy of the network at least.
STEP, OWN_TOKENS = 2048, 1 << 20
#: Small corpora are read again until so many tokens were seen, up to a number of times.
SEEN, MOST_PASSES = 1 << 21, 8
#: Numbers of the network that are averaged in one group.
CHUNK = 1 << 14
#: Counts added to every word's count.
SMOOTHING = 0.1
#: Words whose count is sent to every task, at most; others are joined.
FREQUENT = 1 << 19
#: Tokens scored at a time; bounds memory. Those of one block stay in the processor's cache.
SCORED, BLOCK = 1 << 16, 1 << 10


class Vocabulary(NamedTuple):
    """Frequent words by hash with their counts, and the number of those with vectors.

    ``number`` is ``size`` for words that have none.
    """

    word: np.ndarray
    count: np.ndarray
    number: np.ndarray
    size: int

    def look_up(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of every word; the count is 0 for words that are not frequent."""
        if not len(self.word):
            return np.zeros(len(h), np.int32), np.zeros(len(h), np.int64)
        at = np.minimum(np.searchsorted(self.word, h), len(self.word) - 1)
        same = self.word[at] == h
        return np.where(same, self.number[at], np.int32(self.size)), np.where(same, self.count[at], 0)

    def before(self, number: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Numbers of the tokens before each, nearest first; texts start after end tokens."""
        place = np.arange(len(number)) - np.repeat(first[:-1], np.diff(first))
        out = np.full((CONTEXT, len(number)), self.look_up(np.array([END]))[0][0], np.int32)
        for i in range(min(CONTEXT, len(number) - 1)):
            np.copyto(out[i, i + 1:], number[:-i - 1], where=place[i + 1:] > i)
        return out


class Network(NamedTuple):
    """Vectors of words as context by position, and of groups and words as targets."""

    context: np.ndarray
    group: np.ndarray
    group_bias: np.ndarray
    word: np.ndarray
    word_bias: np.ndarray

    def log10_probabilities(self, before: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Of each token after those before it; words without vectors count as one."""
        parts = [self._score(before[:, i:i + SCORED], number[i:i + SCORED])
                 for i in range(0, len(number), SCORED)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def _score(self, before: np.ndarray, number: np.ndarray) -> np.ndarray:
        expected = self.context[0].take(before[0], axis=0)
        for vectors, b in zip(self.context[1:], before[1:]):
            expected += vectors.take(b, axis=0)
        groups, size = self.word_bias.shape
        group = number // max(size, 1)
        group[number == self.context.shape[1] - 1] = groups
        out = _log_shares(expected, self.group, self.group_bias, group)
        order = np.argsort(group, kind="stable")
        bounds = np.searchsorted(group[order], np.arange(groups + 1))
        for g in np.flatnonzero(np.diff(bounds)):
            rows = order[bounds[g]:bounds[g + 1]]
            out[rows] += _log_shares(expected.take(rows, axis=0), self.word[g], self.word_bias[g],
                                     number[rows] - g * size)
        return out / np.log(10)


def _log_shares(expected: np.ndarray, target: np.ndarray, bias: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Logarithm of the chosen target's share for each expected vector."""
    out, ones = np.empty(len(chosen)), np.ones(len(bias), np.float32)
    for i in range(0, len(chosen), BLOCK):
        score = expected[i:i + BLOCK] @ target.T
        score += bias
        score -= score.max(axis=1, keepdims=True)
        own = score[np.arange(len(score)), chosen[i:i + BLOCK]].astype(np.float64)
        out[i:i + BLOCK] = own - np.log((np.exp(score, out=score) @ ones).astype(np.float64))
    return out


class LanguageModel(NamedTuple):
    """Vocabulary, all word counts, and the network.

    ``others`` is the smoothed count of all words without vectors.
    """

    vocabulary: Vocabulary
    counts: DataFrame
    tokens: int
    words: int
    network: Network
    others: float


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes with an end token behind each text, and where each text starts."""
    for _, data, bounds in pieces(texts):
        h, first = words(data, bounds)
        yield np.insert(h, first[1:], END), first + np.arange(len(first))


def _count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in all texts."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [h for h, _ in _tokens(batch.column(0))]
            if found:
                word, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array(n, pa.int64())], names=["word", "count"])

    return (texts.mapInArrow(scan, "word long, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


class Learner:
    """A network while it is fitted by gradient steps on the likelihood of tokens.

    ``counts`` has the words' counts, the largest first, and ``others`` that of all
    words without vectors, which share the next number. Before it has learnt
    anything its probabilities are the frequencies. ``state`` holds all numbers that
    change, and the squares of their slopes so far, which shorten later steps.
    """

    def __init__(self, counts: np.ndarray, others: float, rate: float = 0.1):
        rng = np.random.Generator(np.random.PCG64(17))
        self.words, self.rate = len(counts), rate
        self.size = int(np.ceil(np.sqrt(len(counts))))
        self.groups = -(-len(counts) // self.size) if self.size else 0
        mass = np.zeros(self.groups * self.size)
        mass[:len(counts)] = counts
        mass = mass.reshape(self.groups, self.size)
        in_group = np.append(mass.sum(axis=1), others)
        with np.errstate(divide="ignore"):
            biases = np.log(in_group / in_group.sum()), np.log(mass / mass.sum(axis=1, keepdims=True))
        start = (rng.standard_normal((len(counts) + 1, WIDTH)) * 0.3,
                 np.ones((CONTEXT, WIDTH)) / np.arange(1, CONTEXT + 1)[:, None] ** 0.5,
                 np.zeros((self.groups + 1, WIDTH)), biases[0], np.zeros((*mass.shape, WIDTH)), biases[1])
        self.shapes = [x.shape for x in start]
        values = np.concatenate([x.ravel() for x in start]).astype(np.float32)
        self.state = np.concatenate([values, np.ones_like(values)])

    def _views(self) -> list[list[np.ndarray]]:
        """Context, positions, groups, their biases, words and theirs; then the same of squares."""
        bounds = np.cumsum([0, *[int(np.prod(shape)) for shape in self.shapes]])
        return [[half[a:b].reshape(shape) for a, b, shape in zip(bounds, bounds[1:], self.shapes)]
                for half in np.split(self.state, 2)]

    def network(self) -> Network:
        context, position, *targets = self._views()[0]
        return Network(context * position[:, None], *targets)

    def learn(self, before: np.ndarray, number: np.ndarray) -> None:
        """Learn from all tokens once, in an order that chance decides."""
        views, squares = self._views()
        context, position, group, group_bias, word, word_bias = views
        step = min(max(len(number) // 64, 256), STEP)
        in_order = np.uint16 if self.words < 1 << 16 else np.int32  # short numbers are sorted faster

        def move(i: int, at, slope: np.ndarray) -> None:
            _move(views[i], squares[i], at, slope, self.rate)

        order = np.random.Generator(np.random.PCG64(len(number))).permutation(len(number))
        for i in range(0, len(order), step):
            rows = order[i:i + step]
            own = np.where(number[rows] == self.words, self.groups, number[rows] // self.size)
            by_group = np.argsort(own.astype(np.int16), kind="stable")
            rows, own = rows[by_group], own[by_group]
            near = before.take(rows, axis=1)
            vectors = context.take(near, axis=0)
            expected = np.einsum("ibd,id->bd", vectors, position)
            pull, *slopes = _slopes(expected[None], own[None], group[None], group_bias[None])
            pull = pull[0]
            move(2, slice(None), slopes[0][0])
            move(3, slice(None), slopes[1][0])
            first = np.searchsorted(own, np.arange(self.groups + 1))
            for some, at, real in _alike(first):
                here = number[rows[at]] - some[:, None] * self.size
                more, *found = _slopes(expected.take(at, axis=0), np.where(real, here, 0),
                                       word[some], word_bias[some], real)
                pull[at[real]] += more[real]
                move(4, some, found[0])
                move(5, some, found[1])
            slope = (pull * position[:, None]).reshape(-1, WIDTH)
            move(1, slice(None), np.einsum("ibd,bd->id", vectors, pull) / len(rows))
            near = near.ravel().astype(in_order)
            by_word = np.argsort(near, kind="stable")
            near = near[by_word]
            start = np.flatnonzero(np.append(True, near[1:] != near[:-1]))
            move(0, near[start], np.add.reduceat(slope.take(by_word, axis=0), start))


def _move(values: np.ndarray, squares: np.ndarray, at, slope: np.ndarray, rate: float) -> None:
    """Take a step against ``slope``, which is used up, and add its square to ``squares``."""
    moved = slope * slope
    if isinstance(at, slice):
        squares += moved
        np.sqrt(squares, out=moved)
    else:
        moved += squares.take(at, axis=0)
        squares[at] = moved
        np.sqrt(moved, out=moved)
    slope *= rate
    slope /= moved
    if isinstance(at, slice):
        values -= slope
    else:
        values[at] = np.subtract(values.take(at, axis=0), slope, out=slope)


def _alike(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups with about as many rows each, so that they can be worked out at once.

    The rows of group ``g`` start at ``first[g]``. Returns the groups, the places of
    their rows, one line for each group, and which of these places are real: lines
    are filled up to the longest, which is less than twice as long as any other.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    order = order[:np.count_nonzero(size)]
    while len(order):
        most = size[order[0]]
        n = np.count_nonzero(2 * size[order] > most)
        some, order = order[:n], order[n:]
        place = np.arange(most)
        real = place < size[some, None]
        yield some, first[some, None] + np.where(real, place, 0), real


def _slopes(expected: np.ndarray, own: np.ndarray, target: np.ndarray, bias: np.ndarray,
            real: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slopes of the rows' expected vectors, of the targets and of their biases.

    They lead away from a larger share of each row's own target. The first axis
    numbers lists of targets, each with rows of its own; only ``real`` rows count.
    """
    share = expected @ target.transpose(0, 2, 1)
    share += bias[:, None]
    share -= share.max(axis=2, keepdims=True)
    np.exp(share, out=share)
    total = share @ np.ones((share.shape[2], 1), np.float32)
    share[np.arange(len(own))[:, None], np.arange(own.shape[1]), own] -= total[:, :, 0]
    # The shares are never divided by their totals, as all else is smaller than they are.
    part = 1 / total
    if real is not None:
        part *= real[:, :, None]
    pull = share @ target
    pull *= part
    return pull, share.transpose(0, 2, 1) @ (expected * part), (part.transpose(0, 2, 1) @ share)[:, 0]


def _fit_network(texts: DataFrame, vocabulary: Vocabulary, learner: Learner, tokens: int) -> Network:
    """Fit copies of the network to all texts and average them, weighted by their tokens."""
    spark = texts.sparkSession
    texts = texts.coalesce(max(tokens // OWN_TOKENS, 1))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start = shared.value
        own, n = copy(start), 0
        own.state = start.state.copy()
        for batch in batches:
            for h, first in _tokens(batch.column(0)):
                number, _ = known.look_up(h)
                own.learn(known.before(number, first), number)
                n += len(h)
        for i in range(0, len(own.state) if n else 0, CHUNK):
            yield pa.RecordBatch.from_pydict({"chunk": [i], "task": [TaskContext.get().partitionId()],
                                              "n": [n], "state": [own.state[i:i + CHUNK].tobytes()]})

    def average(copies: pd.DataFrame) -> pd.DataFrame:
        copies = copies.sort_values("task")
        total = sum(n * np.frombuffer(state, np.float32).astype(np.float64)
                    for n, state in zip(copies["n"], copies["state"]))
        return pd.DataFrame({"chunk": copies["chunk"].iloc[:1],
                             "state": [(total / copies["n"].sum()).astype(np.float32).tobytes()]})

    for _ in range(min(-(-SEEN // tokens), MOST_PASSES) if learner.words else 0):
        shared = spark.sparkContext.broadcast((vocabulary, learner))
        chunks = (texts.mapInArrow(scan, "chunk long, task long, n long, state binary")
                  .groupBy("chunk").applyInPandas(average, "chunk long, state binary").collect())
        learner.state = np.frombuffer(b"".join(c.state for c in sorted(chunks)), np.float32)
    return learner.network()


def train_language_model(texts: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count all words of ``texts`` and fit the network; null texts are empty."""
    texts = texts.select(F.col(text_col).alias("text"))
    counts = store(_count_words(texts), "language-model")
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("word")).first()
    # Not more than FREQUENT words can occur so often.
    frequent = counts.filter(F.col("count") * FREQUENT >= tokens).toArrow()
    word = frequent.column("word").to_numpy().view(np.uint64)
    count = frequent.column("count").to_numpy()
    order = np.argsort(word)
    word, count = word[order], count[order]
    size = min(int(WORDS_PER_ROOT * tokens ** 0.5), MOST_WORDS, len(word))
    top = np.lexsort((word, -count))[:size]
    number = np.full(len(word), size, np.int32)
    number[top] = np.arange(size)
    vocabulary = Vocabulary(word, count, number, size)
    # The others also hold one place for words that were never seen.
    others = float(tokens - count[top].sum() + SMOOTHING * (distinct - size + 1))
    network = _fit_network(texts, vocabulary, Learner(count[top], others), int(tokens))
    return LanguageModel(vocabulary, counts, int(tokens), int(distinct), network, others)


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text.

    Returns ``id_col``, ``n_tokens`` (words and the end), ``n_known`` of them
    seen in training, ``base_score`` by smoothed word counts alone, and
    ``score`` by the model. Null texts are empty; rows that repeat are scored
    each time.

    Counts of frequent words are at hand in every task. The other words of a
    text are joined with the stored counts, pre-aggregated per text.
    """
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast((model.vocabulary, model.network, np.log10(model.others)))
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("place"),
                       F.col(text_col).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, network, others = known.value
        for batch in batches:
            done = 0
            for h, first in _tokens(batch.column(2)):
                size, texts = np.diff(first), len(first) - 1
                number, count = vocabulary.look_up(h)
                likely = network.log10_probabilities(vocabulary.before(number, first), number)
                share = np.log10(count + SMOOTHING)
                sums = lambda x: np.add.reduceat(x, first[:-1])
                rare = np.flatnonzero(count == 0)
                text = np.repeat(np.arange(texts), size)[rare]
                order = np.lexsort((h[rare], text))
                word, text = h[rare][order], text[order]
                new = np.ones(len(word), bool)
                new[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
                at = np.flatnonzero(new)
                times = np.diff(np.append(at, len(word)))
                starts = pa.array(np.searchsorted(text[at], np.arange(texts + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, texts), batch.column(1).slice(done, texts),
                    pa.array(size), pa.array(sums((count > 0).astype(np.int64))), pa.array(sums(share)),
                    pa.array(sums(likely + np.where(number == vocabulary.size, share - others, 0))),
                    pa.ListArray.from_arrays(starts, pa.array(word[at].view(np.int64))),
                    pa.ListArray.from_arrays(starts, pa.array(times, pa.int32()))], names=schema.names)
                done += texts

    schema = T.StructType([rows.schema["id"]]).add("place", "long").add("n_tokens", "long").add(
        "n_known", "long").add("share", "double").add("model", "double").add(
        "word", T.ArrayType(T.LongType())).add("times", T.ArrayType(T.IntegerType()))
    scored = store(rows.mapInArrow(scan, schema), "language-model")
    rare = (scored.select("place", F.explode(F.arrays_zip("word", "times")).alias("w"))
            .select("place", "w.word", "w.times").join(model.counts, "word")
            .groupBy("place").agg(
                F.sum("times").alias("found"),
                # So far these words were taken for unseen ones.
                F.sum(F.col("times") * (F.log10(F.col("count") + SMOOTHING)
                                        - F.log10(F.lit(SMOOTHING)))).alias("more")))
    share = F.col("share") + F.coalesce("more", F.lit(0.0))
    floor = float(np.log10(model.tokens + SMOOTHING * (model.words + 1)))
    return (scored.drop("word", "times").join(rare, "place", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        (share - F.col("n_tokens") * floor).alias("base_score"),
        (F.col("model") + F.coalesce("more", F.lit(0.0))).alias("score")))


def document_scores(spark, folder: str) -> DataFrame:
    """Score every document by a model of those not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = train_language_model(docs.filter(~held_out(parts=10)))
    return score_texts(docs, model).select(
        "doc_id", held_out(parts=10).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
