"""Hashes of the words of many texts at once, with numpy.

A word is a longest stretch of characters other than space and the control
characters 9 to 13.  These are single bytes in UTF-8, so texts are never decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that end a word.
SPACES = (32, 9, 10, 11, 12, 13)
#: Bytes of text hashed at a time (a longer text is hashed whole); the arrays need some 40 times as much.
CHUNK_BYTES = 1 << 20

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACES)] = False
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
_RUN_BASE = 0xD1342543DE82EF95


@dataclass
class Words:
    """The words of some texts: the range of bytes of each in ``data``, its hash, and
    ``bounds``: text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def texts(self, kept: np.ndarray) -> pa.Array:
        """Each text as the words that ``kept`` marks, joined by one space."""
        starts, lengths = self.starts[kept], (self.ends - self.starts)[kept]
        before = np.concatenate(([0], np.cumsum(kept)))[self.bounds]
        sizes = lengths + 1
        sizes[before[1:][np.diff(before) > 0] - 1] -= 1  # no space after a text's last word
        places = np.concatenate(([0], np.cumsum(sizes)))
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        out = np.full(places[-1], SPACES[0], np.uint8)
        out[np.repeat(places[:-1], lengths) + within] = self.data[np.repeat(starts, lengths) + within]
        offsets = pa.py_buffer(places[before].astype(np.int64))
        return pa.LargeStringArray.from_buffers(len(before) - 1, offsets, pa.py_buffer(out)).cast(pa.string())


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of the texts that lie in ``data`` between successive ``offsets``."""
    inside = np.append(_IS_WORD[data], False)
    before = np.concatenate(([False], inside[:-1]))
    starts, ends = inside & ~before, before & ~inside
    starts[offsets], ends[offsets] = inside[offsets], before[offsets]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(data, starts, ends, np.zeros(0, np.uint64), bounds)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), _WORD_BASE)
    powers[0] = 1
    values = _BYTE_VALUES[data[inside[:-1]]]
    values *= np.multiply.accumulate(powers)[place]
    return Words(data, starts, ends, _mixed(np.add.reduceat(values, first)), bounds)


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """The words of a column of texts, a chunk of rows at a time, each with the number of
    its first row.  A null text has no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, _words(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each stretch of ``length`` successive words, put together by doubling."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    whole, whole_length, part, size = None, 0, hashes, 1
    while True:
        if length & size:
            whole = part if whole is None else _followed(whole, part, whole_length, size)
            whole_length += size
        if whole_length == length:
            return _mixed(whole)
        part, size = _followed(part, part, size, size), 2 * size


def _followed(left: np.ndarray, right: np.ndarray, left_length: int, right_length: int) -> np.ndarray:
    """Hashes of stretches that consist of one from ``left`` and the one right after it."""
    right = right[left_length:]
    return left[:len(right)] * np.uint64(pow(_RUN_BASE, right_length, 2**64)) + right
