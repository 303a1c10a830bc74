"""Hashes of words and word shingles for whole Arrow batches of texts.

A word is a run of characters other than ASCII white space; A-Z count as a-z.
Everything works on the UTF-8 bytes of the batch with numpy, without a Python
object per word.  A hash depends on the word alone, so that all executors agree.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True

_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_CODES[_SPACES] = 0

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)

#: Bytes hashed at a time, so that the intermediate arrays stay in the processor's cache.
BLOCK = 1 << 17


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits of the input."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(32))) * _STEP
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse modulo 2**64."""
    base = np.full(size, _BASE, dtype=np.uint64)
    inverse = np.full(size, pow(_BASE, -1, 2**64), dtype=np.uint64)
    base[0] = inverse[0] = 1
    return np.cumprod(base, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins; null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of every word, and the number of words before each text."""
    inside = ~_SPACES[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:-1]
    last[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + BLOCK, side="right")))
        size = int(ends[upto - 1] - low)
        power, inverse = _powers(BLOCK if size <= BLOCK else 1 << size.bit_length())
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_CODES[data[low : low + size]] * power[:size], out=sums[1:])
        begin = starts[done:upto] - low
        hashes[done:upto] = (sums[ends[done:upto] - low] - sums[begin]) * inverse[begin]
        done = upto
    return mix(hashes)


def text_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a string column, and the number of words before each text."""
    data, bounds = text_bytes(column)
    starts, ends, before = word_spans(data, bounds)
    return hash_words(data, starts, ends), before


def shingles(words: np.ndarray, before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words, and the number of runs before each text.

    A text of fewer words is one run; a text without words has none.
    """
    counts = np.diff(before)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    after = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(after[-1]) + np.repeat(before[:-1] - after[:-1], runs)
    left = np.repeat(counts, runs) if (counts < width).any() else None
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    hashes = np.zeros(len(first), dtype=np.uint64)
    for k in range(width):
        word = padded[first + k]
        if left is not None:
            word = np.where(left > k, word, np.uint64(0))
        hashes = (hashes + word) * np.uint64(_BASE)
    return mix(hashes), after
