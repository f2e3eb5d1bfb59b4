"""Vectorised reading of words from batches of texts.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. A word is known by a 64-bit hash of its bytes that is the same in every
process. All functions work on Arrow string arrays without making a Python
object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; temporary arrays take eight times as much.
BLOCK = 1 << 18
#: Bytes of text in one piece of ``pieces``, unless a single text is longer.
PIECE = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE = _BYTE[_LOWER]
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, BLOCK)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = h ^ (h >> np.uint64(32))
    h = h * _STEP
    h ^= h >> np.uint64(29)
    h *= _STEP
    return h ^ (h >> np.uint64(32))


def free_unused() -> None:
    """Hand back what Arrow has freed but keeps, up to 100 MB in every worker."""
    pa.default_memory_pool().release_unused()


def pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds) of consecutive runs of texts; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + PIECE, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last
    free_unused()


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the first byte of every word and of the byte behind it."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    space = _SPACE[data]
    new_text = np.zeros(len(data) + 1, bool)
    new_text[bounds] = True
    start, end = ~space, ~space
    start[1:] &= space[:-1] | new_text[1:-1]
    end[:-1] &= space[1:] | new_text[1:-1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and per text the place of its first word (one more at the end)."""
    starts, ends = word_bounds(data, bounds)
    return word_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the word between each start and end."""
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        at = starts[done]
        upto = max(int(np.searchsorted(ends, at + BLOCK, "right")), done + 1)
        up, down = _power_tables(int(ends[upto - 1] - at))
        sums = np.zeros(ends[upto - 1] - at + 1, np.uint64)
        np.cumsum(_BYTE[data[at:ends[upto - 1]]] * up[:len(sums) - 1], out=sums[1:])
        s, e = starts[done:upto] - at, ends[done:upto] - at
        out[done:upto] = (sums[e] - sums[s]) * down[s]
        done = upto
    return mix(out)


def word_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has its whole word sequence as the only run; a
    text without words has none.
    """
    h, first = words(data, bounds)
    runs = h[:max(len(h) - width + 1, 0)].copy()
    for k in range(1, width):
        runs = runs * _STEP + h[k:k + len(runs)]
    runs = mix(runs)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            yield np.unique(runs[a:b - width + 1])
        elif b > a:
            short = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                short = mix(short * _STEP + h[k:k + 1])
            yield short
        else:
            yield np.zeros(0, np.uint64)
