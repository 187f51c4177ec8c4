"""Word shingles of many texts at once, as 64-bit hashes, with numpy.

A word is a run of bytes other than blank and the five ASCII line and tab
characters; A-Z count as a-z.  All texts of an Arrow batch are hashed in one
pass over their UTF-8 bytes: a polynomial hash of every prefix gives the hash
of any word as a difference, without touching words one by one.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_PART_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _bytes_table() -> tuple[np.ndarray, np.ndarray]:
    """A random value for each byte (upper case as lower case), and which bytes part words."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    blank = np.zeros(256, bool)
    blank[[32, 9, 10, 11, 12, 13]] = True
    return values, blank


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _parts(texts: pa.Array):
    """Runs of rows of about a megabyte, as (first row, bytes, bounds of each row)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + _PART_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of adjoining texts, and the number of words before each text's end."""
    values, blank = _bytes_table()
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~blank[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    cut = bounds[(bounds < len(data))]
    start[cut] = inside[cut]
    end = np.zeros(len(data) + 1, bool)
    end[1:] = inside
    end[1:-1] &= ~inside[1:]
    ends_here = bounds[bounds > 0]
    end[ends_here] = inside[ends_here - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end)
    size = 1 << max(20, int(len(data) - 1).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return hashes, np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, size: int):
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole sequence as one shingle; a text
    without words, or null, has none.
    """
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, bounds in _parts(texts):
        words, before = word_hashes(data, bounds)
        n = max(0, len(words) - size + 1)
        grams = np.zeros(n, np.uint64)
        for k in range(size):
            grams += words[k:k + n] * factors[k]
        grams = mix(grams)
        for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
            if b - a >= size:
                yield np.unique(grams[a:b - size + 1])
            elif b > a:
                whole = (words[a:b] * factors[:b - a]).sum(dtype=np.uint64)
                yield mix(np.array([whole + np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
