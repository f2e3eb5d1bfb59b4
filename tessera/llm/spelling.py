"""Group spelling variants of a corpus's words by a bidirectional FM-index.

Two words are near if one inserted, deleted or replaced character turns one into
the other. That character lies in one half of the word, so the other half occurs
in both. A search scheme uses this: match either half exactly, then extend across
the other half and allow one error there.

The words of a block are written one after another, parted by a delimiter. One
index of this text extends a match to the left, and one of the reversed words
extends it to the right. A match is an interval of ranks among the sorted
suffixes; once extended to the delimiter, its rank is the place of a word in
sorted order.

Blocks hold the words that share a half with a word that is looked up there, so a
word is sent to a few blocks, however large the vocabulary is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import Scratch, store

#: Words are runs of basic Latin letters and the characters from U+00C0 to U+00FF.
WORD = re.compile("[A-Za-z\u00c0-\u00ff]+")
#: Shorter and rarer words take no part.
SHORTEST, LEAST_COUNT = 5, 3
#: A word's form is at least so many times as frequent as the word.
DOMINANCE = 2
#: Entries in a block, about, and words looked up at a time.
BLOCK, LOOKED_UP = 1 << 16, 1 << 13

_LOWER = {c: c + 32 for c in range(65, 91)}


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each ``word`` and its count ``n`` over whole texts, if long and frequent enough.

    A-Z count as lower case. Null texts have no words.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = Counter()
            for text in batch.column(0):
                total.update(WORD.findall(text.as_py() or ""))
            for word in [w for w in total if not w.islower()]:
                n = total.pop(word)
                total[word.translate(_LOWER)] += n
            found = [w for w in total if len(w) >= SHORTEST]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), pa.array([total[w] for w in found], pa.int64())],
                names=["word", "n"])

    return (docs.select(text_col).mapInArrow(scan, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT))


class Letters:
    """The character codes of many words in one array."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def at(self, word: np.ndarray, place: int) -> np.ndarray:
        return self.codes[self.starts[word] + place]


class Suffixes:
    """FM-index of distinct words, each with a delimiter behind it, written in a ring.

    A match is an interval of ranks among the sorted suffixes of the text and is
    extended to the left, letter by letter. The delimiter has code 0.
    """

    def __init__(self, words: list[str]):
        letters = Letters([w + "\0" for w in words])
        text, size = letters.codes, len(letters.codes)
        rank, step, span = text, 1, max(size, int(text.max(initial=0))) + 1
        while True:  # ranks by the first 1, 2, 4, ... letters, until all differ
            pair = rank * span + np.roll(rank, -step)
            order = np.argsort(pair, kind="stable")
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(np.diff(pair[order], prepend=pair[order[:1]]) != 0)
            if rank[order[-1]] == size - 1:
                break
            step *= 2
        before = text[order - 1]
        by_letter = np.argsort(before, kind="stable")
        self.span = size + 1
        self.keys = before[by_letter] * self.span + by_letter
        self.letters = np.unique(text)[1:]
        # Suffixes that start with a delimiter come first, sorted by the word behind it.
        self.word_at = np.argsort(rank[letters.starts - 1])

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple:
        """The suffixes that consist of ``letter`` and one of those in [low, high)."""
        key = letter * self.span
        return np.searchsorted(self.keys, key + low), np.searchsorted(self.keys, key + high)


def one_error(index: Suffixes, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (one of ``words``, word of ``index``) that are near, as places in both lists.

    The last ``exact`` letters are matched as they are, and the error is before them.
    """
    asked = Letters(words)
    none = np.zeros(0, np.int64)
    same = wrong = (none, none, none)  # matches without and with the error: word, low, high
    join = lambda *states: tuple(np.concatenate(x) for x in zip(*states))
    alive = lambda s: tuple(x[s[2] > s[1]] for x in s)

    for left in range(int(asked.lengths.max(initial=0)), 0, -1):  # letters yet to be matched
        begin = np.flatnonzero(asked.lengths == left)
        same = join(same, (begin, np.zeros_like(begin), np.full_like(begin, len(index.word_at))))
        step = lambda s: alive((s[0], *index.extend(s[1], s[2], asked.at(s[0], left - 1))))
        near = tuple(x[left <= (asked.lengths - exact)[same[0]]] for x in same)
        added, other = _any_letter(index, near)
        wrong = join(wrong, alive(added))
        other = other != asked.at(added[0], left - 1)
        replaced = alive(tuple(x[other] for x in added))
        wrong = join(step(wrong), replaced, near)  # ``near`` itself: the letter is missing
        same = step(same)
    wrong = join(wrong, alive(_any_letter(index, same)[0]))
    word, low, _ = alive((wrong[0], *index.extend(wrong[1], wrong[2], np.zeros_like(wrong[0]))))
    return word, index.word_at[low]


def _any_letter(index: Suffixes, state: tuple) -> tuple[tuple, np.ndarray]:
    """The matches of ``state`` extended by each letter, and that letter."""
    word, low, high = (np.repeat(x, len(index.letters)) for x in state)
    letter = np.tile(index.letters, len(state[0]))
    return (word, *index.extend(low, high, letter)), letter


def _near_in_block(table: pa.Table) -> pa.Table:
    """Near words among the rows of a block: ``side`` tells which half is matched exactly."""
    listed = dict(zip(table["word"].to_pylist(), table["n"].to_pylist()))
    out = {"word": [], "n": [], "near": [], "near_n": []}
    here = table.filter(table["listed"])["word"].unique().to_pylist()
    for side in (0, 1):
        asked = table.filter(pc.and_(table["asked"], pc.equal(table["side"], side)))
        asked = asked["word"].unique().to_pylist()
        if not asked or not here:
            continue
        turn = (lambda w: w[::-1]) if side == 0 else (lambda w: w)
        index = Suffixes([turn(w) for w in here])
        for k in range(0, len(asked), LOOKED_UP):
            part = asked[k:k + LOOKED_UP]
            exact = np.array([len(w) // 2 if side == 0 else (len(w) + 1) // 2 for w in part])
            pairs = np.unique(np.stack(one_error(index, [turn(w) for w in part], exact)), axis=1)
            words, near = [part[i] for i in pairs[0]], [here[i] for i in pairs[1]]
            out["word"] += words
            out["near"] += near
            out["n"] += [listed[w] for w in words]
            out["near_n"] += [listed[w] for w in near]
    return pa.table({c: pa.array(v, pa.string() if c in ("word", "near") else pa.int64())
                     for c, v in out.items()})


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words: ``word``, ``n``, ``near`` and ``near_n``, once in each order.

    ``words`` has distinct words and their counts and is stored. A word is looked
    up by its own two halves. It is listed under the halves by which words of its
    own length, or one letter more or less, are looked up. A half that very many
    words share has several blocks, which divide the listed words among them.
    """
    length = F.length("word")
    half = lambda side, size, own: F.struct(
        F.lit(side).alias("side"),
        (F.substring("word", F.lit(1), size) if side == 0 else F.right("word", size)).alias("half"),
        (size == own).alias("asked"))
    down = lambda x: F.floor(x / 2).cast("int")
    first, last = down(length), down(length + 1)
    entries = words.select("word", "n", F.explode(F.array(
        half(0, down(length - 1), first), half(0, last, first),
        half(1, first, last), half(1, first + 1, last))).alias("e")).select("word", "n", "e.*")

    total = words.count() * 4
    most = max(BLOCK, total // 10_000)  # so fewer than 10,000 halves are over it
    shared = entries.groupBy("side", "half").count().filter(F.col("count") > most)
    shares = shared.select("side", "half", F.ceil(F.col("count") / most).cast("int").alias("shares"))
    dealt = entries.join(F.broadcast(shares), ["side", "half"], "left").fillna(1, "shares")
    own = F.pmod(F.xxhash64("word"), F.col("shares")).cast("int")
    dealt = (dealt.withColumn("own", own)
             .withColumn("share", F.explode(F.when(F.col("asked"), F.sequence(F.lit(0), F.col("shares") - 1))
                                            .otherwise(F.array("own"))))
             .withColumn("listed", F.col("share") == F.col("own")))
    block = F.pmod(F.xxhash64("side", "half", "share"), F.lit(total // BLOCK + 1)).alias("block")
    return (dealt.select(block, "side", "word", "n", "asked", "listed").groupBy("block")
            .applyInArrow(_near_in_block, "word string, n long, near string, near_n long").distinct())


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``word`` and ``root``, the last word reached through ``forms``.

    Counts at least double with each form, so chains are short. Every round
    doubles how far a word has come.
    """
    reached = scratch.store(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = scratch.store(reached.join(onward, "root", "left")
                                .select("word", F.coalesce("next", "root").alias("root"),
                                        F.col("next").isNotNull().alias("moved")), "further")
        reached = scratch.store(further.drop("moved"), "roots")
        if further.filter("moved").isEmpty():
            return reached


def group_spellings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The words of all texts, each with the more frequent word it is a variant of.

    Returns ``word``, ``form``, ``root``, ``n`` (occurrences), ``n_near`` (near
    words) and ``form_n``. A word's form is its most frequent near word, the first
    in code-point order on a tie, if that is at least twice as frequent as the
    word; else it is null. The root is the last word reached from form to form.
    Words of under five letters or three occurrences take no part. Null and empty
    texts have no words; repeated rows count again.
    """
    with Scratch(docs.sparkSession, "spelling") as scratch:
        words = scratch.store(count_words(docs, text_col), "words")
        best = F.min(F.struct((-F.col("near_n")).alias("m"), "near"))
        near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
        form = -F.col("best.m") >= DOMINANCE * F.col("n")
        found = scratch.store(words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(form, F.col("best.near")).alias("form"), F.when(form, -F.col("best.m")).alias("form_n")),
            "found")
        roots = _roots(found.filter("form is not null"), scratch)
        return store(found.join(roots, "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"), "spelling")
