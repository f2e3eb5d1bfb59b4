"""Pack documents into training sequences beside lexically similar ones."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import FEW_TEXTS, read, store
from tessera.llm.text import free_unused, mix, pieces, word_bounds, word_hashes

#: Tokens in a sequence.
WINDOW = 4096
#: Id that ends a document.
END = 2
#: Similar documents are gathered, indexed and packed together up to about so many tokens.
SHARD_TOKENS = 2_000_000
#: BM25 saturation of term counts and weight of document length.
K1, B = 1.2, 0.75
#: Words whose document frequency is sent to every task, at most.
FREQUENT = 1 << 20
#: Length of the vectors that documents are gathered by, and how many a shard are drawn to place shards.
WIDTH, DRAWN = 128, 32
#: Documents whose words are listed at a time where no index is needed; bounds memory.
LISTED = 256
#: Tokens from which on a word is hashed by itself.
LONG = 32
#: Bits of a posting's key that number the document; the others hold the word.
DOCUMENT_BITS = 24
#: Words whose ids a worker remembers, at most; it takes about 40 bytes for each.
REMEMBERED = 1 << 20

#: Marks the last token of each word in stored token ids.
LAST = np.uint32(1 << 31)


# Kinds of bytes: basic letters and the two bytes of U+00C0 to U+00FF, digits, other
# printable signs, white space, and those that may have to be read with what is around them.
_LETTER, _DIGIT, _SIGN, _SPACE, _ODD = 0, 1, 2, 3, 4
_KIND = np.full(256, _ODD, np.int8)
_KIND[32:127], _KIND[48:58], _KIND[39] = _SIGN, _DIGIT, _ODD
_KIND[[32, *range(9, 14)]] = _SPACE
_KIND[[*range(65, 91), *range(97, 123), *range(128, 192), 0xC3]] = _LETTER


def cut_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of what is tokenized by itself, and whether it is a single word.

    White space parts words, and so does a change from letters to digits or
    signs. Where odd characters occur, all between white space stays together.
    """
    starts, ends = word_bounds(data, bounds)
    if not len(starts):
        return starts, ends, np.zeros(0, bool)
    kind = _KIND[data]
    sign = np.flatnonzero(data == 0xC3)  # the multiplication and division signs are no letters
    kind[sign[np.isin(data[np.minimum(sign + 1, len(data) - 1)], (0x97, 0xB7))]] = _ODD
    begins = np.zeros(len(data), bool)
    begins[starts] = True
    new = begins | (kind == _DIGIT)
    new[1:] |= kind[1:] != kind[:-1]
    new &= kind != _SPACE
    first = np.flatnonzero(new)
    leads = begins[first]
    chunk = np.cumsum(leads) - 1
    odd = np.zeros(len(starts), bool)
    odd[chunk[kind[first] == _ODD]] = True
    whole = leads | ~odd[chunk]
    first, chunk = first[whole], chunk[whole]
    last = np.append(first[1:], len(data))
    return first, np.minimum(last, ends[chunk]), ~odd[chunk]


def _spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> str:
    """The words between each start and end, with a space behind each."""
    size = ends - starts + 1
    upto = np.cumsum(size)
    at = np.arange(size.sum()) + np.repeat(starts - (upto - size), size)
    found = data.take(at, mode="clip")
    found[upto - 1] = 32
    return found.tobytes().decode()


class WordTokenizer:
    """Token ids of texts for a tokenizer that treats each word by itself.

    The tokenizer lowers case and never joins what ``cut_words`` parts. So the
    ids of each word are remembered under a hash of it, and most texts are put
    together from remembered ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # Every core has a task of its own; more threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        last = np.zeros(self.tokenizer.get_vocab_size(), np.uint32)
        last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = LAST
        self.last = last
        self.clear()

    def clear(self) -> None:
        """Forget all words but the end of a document, which has hash 0."""
        slots = 1 << (2 * REMEMBERED - 1).bit_length()
        self.hash = np.zeros(slots, np.uint64)
        self.place = np.zeros(slots, np.int32)  # 0 where no word is
        self.ids, self.used = np.array([END | LAST], np.uint32), 1
        self.start = np.zeros(REMEMBERED + 2, np.int32)
        self.start[2], self.known, self.place[0] = 1, 2, 1

    def _tokenize(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [np.array(f.ids, np.uint32) for f in found]
        return [i | self.last[i] for i in ids]

    def _slots(self, h: np.ndarray) -> np.ndarray:
        """For each hash its slot, or the free one where it belongs."""
        slot = (h & np.uint64(len(self.hash) - 1)).view(np.int64)
        moving = np.flatnonzero((self.hash[slot] != h) & (self.place[slot] > 0))
        while len(moving):
            slot[moving] = (slot[moving] + 1) % len(self.hash)
            at = slot[moving]
            moving = moving[(self.hash[at] != h[moving]) & (self.place[at] > 0)]
        return slot

    def _learn(self, h: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               single: np.ndarray) -> None:
        order = np.argsort(~single, kind="stable")  # single words first
        h, starts, ends, n = h[order], starts[order], ends[order], int(single.sum())
        total, = self._tokenize([_spaced(data, starts[:n], ends[:n])])
        size = np.diff(np.flatnonzero(total & LAST), prepend=-1)
        if len(size) != n:
            raise ValueError("the tokenizer does not treat words by themselves")
        others = self._tokenize([data[a:b].tobytes().decode() for a, b in zip(starts[n:], ends[n:])])
        total = np.concatenate([total, *others])
        if self.used + len(total) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(total), np.uint32)])
        self.ids[self.used:self.used + len(total)] = total
        places = self.known + np.arange(len(h))
        self.start[places + 1] = self.used + np.cumsum([*size, *map(len, others)])
        self.used, self.known = self.used + len(total), self.known + len(h)
        waiting = np.arange(len(h))
        while len(waiting):  # words that want the same slot take it in turn
            slot = self._slots(h[waiting])
            _, first = np.unique(slot, return_index=True)
            at = slot[first]
            self.hash[at], self.place[at] = h[waiting[first]], places[waiting[first]]
            waiting = np.delete(waiting, first)

    def _places(self, h: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                single: np.ndarray) -> np.ndarray:
        """Where the ids of each word begin in ``start``; new words are learnt."""
        place = self.place[self._slots(h)]
        while True:
            new, first = np.unique(h[place == 0], return_index=True)
            if not len(new):
                return place
            first = np.flatnonzero(place == 0)[first]
            if self.known + len(new) <= REMEMBERED:
                self._learn(new, data, starts[first], ends[first], single[first])
                return self.place[self._slots(h)]
            self.clear()
            place = self.place[self._slots(h)]

    def encode_all(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Marked ids of consecutive texts, each with ``END`` behind it, and where each text begins."""
        starts, ends, single = cut_words(data, bounds)
        stop = np.searchsorted(starts, bounds[1:])
        h, starts, ends, single = (np.insert(x, stop, 0) for x in (
            word_hashes(data, starts, ends), starts, ends, single))
        ids, sizes = [], []
        for k in range(0, len(h), REMEMBERED // 2):
            part = slice(k, k + REMEMBERED // 2)
            at = self._places(h[part], data, starts[part], ends[part], single[part])
            size = self.start[at + 1] - self.start[at]
            upto = np.cumsum(size)
            ids.append(self.ids[np.arange(upto[-1]) + np.repeat(self.start[at] - (upto - size), size)])
            sizes.append(size)
        upto = np.cumsum(np.concatenate(sizes))
        return np.concatenate(ids), np.concatenate([[0], upto[stop + np.arange(len(stop))]])

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, marked ids, bounds) of consecutive runs of texts; null is empty."""
        for first, data, bounds in pieces(texts):
            if b"<|" not in data.tobytes():
                yield first, *self.encode_all(data, bounds)
                continue
            # Special tokens are told apart by their case, which hashes are not.
            texts_here = [data[a:b].tobytes().decode() for a, b in zip(bounds, bounds[1:])]
            ids = [np.append(i, END | LAST) for i in self._tokenize(texts_here)]
            yield first, np.concatenate(ids), np.cumsum([0, *map(len, ids)])


@lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process, with the words it has learnt.

    Steps that only read stored ids clear this cache, since workers live on.
    """
    return WordTokenizer(path)


class Postings(NamedTuple):
    """Each distinct word of each document, ordered by word, and its count there."""

    word: np.ndarray
    doc: np.ndarray
    count: np.ndarray


@lru_cache(maxsize=4)
def _token_hashes(bits: int) -> np.ndarray:
    return mix(np.arange(1, (1 << bits) + 1, dtype=np.uint64))


def _hash_long(h: np.ndarray) -> np.uint64:
    return (h * np.arange(1, 2 * len(h), 2, dtype=np.uint64)).sum()


def list_words(tokens: list[np.ndarray]) -> Postings:
    """Postings of documents given by their marked token ids.

    A word is known by a hash of its ids, the same in every process.
    """
    parts = [_count_words(tokens[i:i + LISTED], i) for i in range(0, len(tokens), LISTED)]
    key, count = (np.concatenate(x) for x in zip(*parts))
    if len(parts) > 1:
        order = np.argsort(key)
        key, count = key[order], count[order]
    return Postings(key >> DOCUMENT_BITS, key & ((1 << DOCUMENT_BITS) - 1), count)


def _count_words(tokens: list[np.ndarray], first: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of word and document, which are numbered from ``first``, and their counts."""
    ids, bounds = np.concatenate(tokens), np.cumsum([len(t) for t in tokens])
    ends = np.flatnonzero(ids >= LAST) + 1
    ids = ids & ~LAST
    starts = np.concatenate([[0], ends[:-1]])
    hashes = _token_hashes(int(ids.max()).bit_length())
    h = hashes.take(ids.take(starts))
    more, k = np.flatnonzero(ends - starts > 1), 1
    while len(more):  # the tokens of all words at place ``k``
        if k == LONG:
            h[more] = [_hash_long(hashes.take(ids[a:b])) for a, b in zip(starts[more], ends[more])]
            break
        at = starts.take(more) + k
        h[more] += hashes.take(ids.take(at)) * np.uint64(2 * k + 1)
        more, k = more[ends.take(more) > at + 1], k + 1
    h = mix(h)
    doc = np.repeat(np.arange(len(tokens)), np.diff(np.searchsorted(ends, bounds, "right"), prepend=0)) + first
    key = (h >> np.uint64(DOCUMENT_BITS + 1) << np.uint64(DOCUMENT_BITS)).view(np.int64) + doc
    return np.unique(key, return_counts=True)


class Corpus(NamedTuple):
    """What BM25 needs to know of all documents: how many, their tokens, and in how many words are."""

    documents: int
    tokens: int
    word: np.ndarray
    frequency: np.ndarray

    def frequencies(self, word: np.ndarray) -> np.ndarray:
        """In how many documents each word is, 0 for words that are not frequent."""
        if not len(self.word):
            return np.zeros(len(word), np.int64)
        at = np.minimum(np.searchsorted(self.word, word), len(self.word) - 1)
        return np.where(self.word[at] == word, self.frequency[at], 0)

    def weights(self, found: Postings, size: np.ndarray, df: np.ndarray) -> np.ndarray:
        """BM25 weight of each posting, for documents of ``size`` tokens."""
        idf = np.log1p((self.documents - df + 0.5) / (df + 0.5))
        scale = K1 * (1 - B + B * size / (self.tokens / self.documents))
        return idf * found.count * (K1 + 1) / (found.count + scale[found.doc])

    def vectors(self, tokens: list[np.ndarray]) -> np.ndarray:
        """Unit vectors that are near each other for documents that share weighty words."""
        return np.concatenate([self._vectors(tokens[i:i + LISTED]) for i in range(0, len(tokens), LISTED)])

    def _vectors(self, tokens: list[np.ndarray]) -> np.ndarray:
        found = list_words(tokens)
        df = self.frequencies(found.word)
        weight = self.weights(found, np.array([len(t) for t in tokens]), np.maximum(df, 1))
        weight[df < 2] = 0  # shared with no other document
        weight[found.word >> 20 & 1 == 1] *= -1
        out = np.bincount(found.doc * WIDTH + found.word % WIDTH, weight, len(tokens) * WIDTH)
        out = out.reshape(-1, WIDTH)
        return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)).astype(np.float32)


class InvertedIndex:
    """BM25 index over one shard of documents, with the word frequencies of the whole corpus."""

    def __init__(self, tokens: list[np.ndarray], corpus: Corpus):
        found = list_words(tokens)
        self.documents, self.doc = len(tokens), found.doc
        self.wanted, self.scored, self.left_out = np.ones(len(tokens), bool), len(tokens), 0
        first = np.flatnonzero(np.diff(found.word, prepend=-1))
        self.start = np.append(first, len(found.word))
        here = np.diff(self.start)
        # A word too rare to be known everywhere is counted where its documents meet.
        df = np.maximum(corpus.frequencies(found.word[first]), here)
        self.weight = corpus.weights(found, np.array([len(t) for t in tokens]), np.repeat(df, here))
        order = np.argsort(found.doc, kind="stable")
        self.terms = np.repeat(np.arange(len(first)), here)[order]
        self.first = np.searchsorted(found.doc[order], np.arange(len(tokens) + 1))

    def scores(self, seed: int) -> np.ndarray:
        """Score of every document not left out for all distinct words of document ``seed``."""
        terms = self.terms[self.first[seed]:self.first[seed + 1]]
        size = self.start[terms + 1] - self.start[terms]
        at = np.arange(size.sum()) + np.repeat(self.start[terms] - (np.cumsum(size) - size), size)
        return np.bincount(self.doc.take(at), self.weight.take(at), self.documents)

    def leave_out(self, doc: int) -> None:
        """Score ``doc`` no more; it can still be a seed.

        Postings are removed each time a quarter of the documents has been left out.
        """
        self.wanted[doc] = False
        self.left_out += 1
        if self.left_out * 4 > max(self.scored, 64):
            keep = self.wanted[self.doc]
            self.start = np.append(0, np.cumsum(keep))[self.start]
            self.doc, self.weight = self.doc[keep], self.weight[keep]
            self.scored, self.left_out = np.count_nonzero(self.wanted), 0


def pack_shard(size: np.ndarray, index: InvertedIndex, window: int = WINDOW,
               copies: dict[int, np.ndarray] | None = None) -> Iterator[tuple]:
    """(document, first token, length, sequence, offset) of each piece.

    A window opens with a seed, the rest of the document that the last window
    cut or else the next unused one, and takes unused neighbours in order of
    their score for the seed until it is full. All windows but the last are full.
    ``copies`` lists, for each document whose text others have too, all with that
    text; they go to different windows as long as other documents are left.
    """
    copies = copies or {}
    unused, apart = np.ones(len(size), bool), np.ones(len(size), bool)
    sequence, offset, next_seed = 0, 0, 0
    queue: list[int] = []
    current, done = -1, 0
    while True:
        if current < 0:
            if offset and not queue:
                queue = _nearest(score, unused, apart, most := most * 4)
            if offset and queue:
                current = queue.pop()
                if not apart[current] and (unused & apart).any():
                    current = -1  # a copy came in since the queue was made
                    continue
            elif unused.any():
                while not unused[next_seed]:
                    next_seed += 1
                current = next_seed
            else:
                return
            unused[current], done = False, 0
        if not offset:
            # Enough neighbours for most windows; more of them are fetched as needed.
            score, most = index.scores(current), 64
        if current in copies:
            apart[copies[current]] = False
        if not offset:
            queue = _nearest(score, unused, apart, most)
        length = min(size[current] - done, window - offset)
        yield current, done, length, sequence, offset
        done, offset = done + length, offset + length
        if done == size[current]:
            current = -1
        if offset == window:
            sequence, offset, queue = sequence + 1, 0, []
            if copies:
                apart[:] = True


def _nearest(score: np.ndarray, unused: np.ndarray, apart: np.ndarray, most: int) -> list[int]:
    """The unused documents with the highest scores, the best one last.

    Copies of what the window holds come in only if nothing else is left.
    """
    left = np.flatnonzero(unused & apart)
    if not len(left):
        left = np.flatnonzero(unused)
    if len(left) > most:
        left = left[np.argpartition(-score[left], most - 1)[:most]]
    return left[np.lexsort((-left, score[left]))].tolist()


def _copies(texts: pa.Array) -> dict[int, np.ndarray]:
    """For each row whose value others have too, the places of all with that value."""
    code = texts.dictionary_encode().indices.to_numpy()
    order = np.argsort(code, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(code[order])) + 1)
    return {int(row): group for group in groups if len(group) > 1 for row in group}


class Tree(NamedTuple):
    """Places documents by their vectors, similar ones in the same shard.

    At each node a vector goes to one of two children by the side of a plane it
    is on. A leaf is a shard, or several where its documents cannot be told apart.
    """

    plane: np.ndarray
    offset: np.ndarray
    child: np.ndarray
    shard: np.ndarray
    shards: np.ndarray

    def place(self, vectors: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Shard of each vector; ``number`` deals out those of a leaf with several."""
        node = np.zeros(len(vectors), np.int64)
        moving = np.flatnonzero(self.child[node, 0])
        while len(moving):
            at = node[moving]
            side = np.einsum("ij,ij->i", vectors[moving], self.plane[at]) > self.offset[at]
            node[moving] = self.child[at, side.astype(np.int64)]
            moving = moving[self.child[node[moving], 0] > 0]
        return self.shard[node] + number % self.shards[node]


def grow_tree(vectors: np.ndarray, size: np.ndarray, shards: float) -> Tree:
    """Split drawn documents in two by 2-means until each part fills a shard at most."""
    rng = np.random.Generator(np.random.PCG64(5))
    nodes: list[list] = []
    waiting, used = [(np.arange(len(vectors)), None)], 0
    while waiting:
        rows, link = waiting.pop()
        if link:
            nodes[link[0]][2][link[1]] = len(nodes)
        fill = size[rows].sum() / max(size.sum(), 1) * shards
        node = [np.zeros(WIDTH, np.float32), 0.0, [0, 0], used, 1]
        nodes.append(node)
        side = None
        if fill > 1 and len(rows) > 1:
            x = vectors[rows]
            middle, plane = x.mean(axis=0), rng.standard_normal(WIDTH).astype(np.float32)
            for _ in range(10):  # towards the direction in which they differ most
                plane = (x - middle).T @ ((x - middle) @ plane)
                plane /= max(np.linalg.norm(plane), 1e-12)
            offset = float(np.median(x @ plane))
            for _ in range(10):
                side = x @ plane > offset
                if side.all() or not side.any():
                    break
                a, b = x[~side].mean(axis=0), x[side].mean(axis=0)
                plane, offset = b - a, float((b - a) @ (a + b) / 2)
            side = x @ plane > offset
        if side is None or side.all() or not side.any():
            node[4] = max(int(np.ceil(fill)), 1)
            used += node[4]
        else:
            node[0], node[1] = plane, offset
            waiting += [(rows[side], (len(nodes) - 1, 1)), (rows[~side], (len(nodes) - 1, 0))]
    return Tree(*(np.array(c) for c in zip(*nodes)))


def _survey(stored: DataFrame) -> Corpus:
    """Numbers of documents and tokens, and the document frequencies of frequent words."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_tokenizer.cache_clear()
        for batch in batches:
            if len(batch):
                ids = _ids(batch.column(0))
                found = [list_words(ids[i:i + LISTED]).word for i in range(0, len(ids), LISTED)]
                word, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], names=["word", "n"])
            free_unused()

    documents, tokens = stored.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    counts = store(stored.select("tokens").mapInArrow(scan, "word long, n long").groupBy("word")
                   .agg(F.sum("n").alias("n")).filter("n > 1"), "packing", FEW_TEXTS)
    least, room = 2, FREQUENT
    level = F.floor(F.log2("n") * 4)
    for row in counts.groupBy(level.alias("level")).agg(
            F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).orderBy(F.desc("level")).collect():
        room -= row["words"]
        if room < 0:
            break
        least = row["least"]
    frequent = counts.filter(F.col("n") >= least).toArrow()
    word, n = (frequent.column(c).to_numpy() for c in ("word", "n"))
    order = np.argsort(word)
    return Corpus(documents, tokens, word[order], n[order])


def _ids(column: pa.Array) -> list[np.ndarray]:
    """Marked token ids of documents stored as bytes."""
    return [np.frombuffer(t.as_buffer(), "<u4") for t in column]


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW, shard_tokens: int = SHARD_TOKENS,
                   with_ids: bool = False) -> DataFrame:
    """Pieces of documents that fill sequences of ``window`` tokens.

    ``tokenizer`` is the path of a tokenizer file on every executor. A document
    is its token ids and an end id; null and empty texts are the end id alone.
    Each id lies in exactly one piece: ``id_col``, ``start`` (its document's ids
    before the piece), ``length``, ``ids_crc32`` (of the ids as little-endian
    32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` there, and
    on request the ``ids``. Rows that repeat are packed each time.

    Similar documents of the whole corpus are first brought into the same shard
    of about ``shard_tokens``, by a tree over vectors of their weighted words.
    Each shard is then indexed and packed; only its last sequence can need padding.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("number"),
                       F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_tokenizer(tokenizer)
        for batch in batches:
            for first, ids, bounds in encoder.encode(batch.column(2)):
                part = batch.slice(first, len(bounds) - 1)
                tokens = pa.Array.from_buffers(
                    pa.large_binary(), len(part), [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(np.diff(bounds)), tokens.cast(pa.binary())],
                    names=["id", "number", "size", "tokens"])

    stored = store(rows.mapInArrow(encode, T.StructType([rows.schema["id"]]).add("number", "long")
                                   .add("size", "long").add("tokens", "binary")), "packing", FEW_TEXTS)
    corpus = _survey(stored)
    spark = docs.sparkSession
    shards = corpus.tokens / shard_tokens
    known = spark.sparkContext.broadcast(corpus)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = known.value.vectors(_ids(batch.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([v.tobytes() for v in found], pa.binary())], names=["size", "vector"])
            free_unused()

    if shards > 1:
        every = max(int(corpus.documents / (DRAWN * shards)), 1)
        drawn = (stored.filter(F.pmod(F.xxhash64("number"), F.lit(every)) == 0).select("size", "tokens")
                 .mapInArrow(vectors, "size long, vector binary").toArrow())
        tree = grow_tree(np.frombuffer(b"".join(drawn.column("vector").to_pylist()), np.float32).reshape(-1, WIDTH),
                         drawn.column("size").to_numpy(), shards)
    else:
        tree = grow_tree(np.zeros((0, WIDTH), np.float32), np.zeros(0), 1)
    placing = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_tokenizer.cache_clear()
        for batch in batches:
            for start in range(0, len(batch), FEW_TEXTS):
                part = batch.slice(start, FEW_TEXTS)
                shard = np.zeros(len(part), np.int64)
                if len(placing.value.plane) > 1:
                    found = known.value.vectors(_ids(part.column(3)))
                    shard = placing.value.place(found, part.column(1).to_numpy())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shard)], names=[*part.schema.names, "shard"])
                free_unused()

    kinds = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
             ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]

    def pack(shard: pa.Table) -> pa.Table:
        worker_tokenizer.cache_clear()
        free_unused()
        shard = shard.sort_by("number").combine_chunks()
        stored_ids = shard.column("tokens").combine_chunks()
        tokens = _ids(stored_ids)
        size = np.array([len(t) for t in tokens])
        index = InvertedIndex(tokens, known.value)
        found = []
        for piece in pack_shard(size, index, window, _copies(stored_ids)):
            found.append(piece)
            index.leave_out(piece[0])
        found = np.array(found, np.int64).reshape(-1, 5)
        parts = [tokens[d][s:s + n] & ~LAST for d, s, n, _, _ in found]
        first_sequence = shard.column("shard")[0].as_py() << 32
        columns = [found[:, 1], found[:, 2], [zlib.crc32(p.tobytes()) for p in parts],
                   size[found[:, 0]], found[:, 3] + first_sequence, found[:, 4]]
        out = [shard.column("id").take(pa.array(found[:, 0]))]
        out += [pa.array(c, kind) for c, (_, kind) in zip(columns, kinds)]
        if with_ids:
            out.append(pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32())))
        return pa.Table.from_arrays(out, names=schema.names)

    schema = T.StructType([T.StructField(id_col, rows.schema["id"].dataType),
                           *[T.StructField(n, T.LongType()) for n, _ in kinds]])
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))
    placed = stored.mapInArrow(place, T.StructType([*stored.schema, T.StructField("shard", T.LongType())]))
    return placed.groupBy("shard").applyInArrow(pack, schema)


def word_tokenizer_path() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_sequences(spark, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read(spark, folder, "documents"), word_tokenizer_path())
