"""Stretches of text that repeat themselves, such as the loops of a stuck generator.

A run is a longest stretch whose words recur every ``period`` words.  A run of
four periods or more holds three successive equal steps of a grid with the
period as its width, wherever the run begins.  Walking the grids of all periods takes
a harmonic number of comparisons, and few places pass.

How far a run reaches from such a place is the length of the common extension of
two suffixes.  Only suffixes that start in a difference cover are sorted.  Two
positions reach sorted ones within a few words; the smallest common
prefix between their places in the order, looked up in a sparse table, does the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from reelrank.llm.covers import common_steps, covered
from reelrank.llm.words import Words, hashed_words, run_hashes

#: Period of the difference cover; suffixes at 6 of 31 positions are sorted.
COVER = 31
#: A run holds its period this many times, and at least so many words.
MIN_REPEATS = 4
MIN_WORDS = 6

_STEPS = common_steps(COVER)
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class CommonExtensions:
    """Answers how many words two positions of a sequence have in common from there on.

    ``words`` are numbers; each text in the sequence ends with one that occurs nowhere else.
    """

    def __init__(self, words: np.ndarray):
        n = len(words)
        ends = np.arange(2 * COVER, dtype=np.uint64) + np.uint64(1)  # made-up words after the last
        self.words = np.concatenate((words, ends))
        places = np.flatnonzero(covered(np.arange(n), COVER))
        self.rank = np.zeros(n + 2 * COVER, np.int64)
        # Sorted by their first 31 words, then by twice as many each time: the suffix that
        # follows after a multiple of 31 words is in the cover too.
        ranks = [np.unique(run_hashes(self.words, COVER)[places], return_inverse=True)[1]]
        reach = COVER
        while len(places) and ranks[-1].max() + 1 < len(places):
            after = self._looked_up(places, ranks[-1], places + reach)
            ranks.append(np.unique(ranks[-1] * (len(places) + 1) + after, return_inverse=True)[1])
            reach *= 2
        order = np.argsort(ranks[-1])
        self.rank[places[order]] = np.arange(len(places))
        self.shared = [self._neighbours_shared(places, ranks, places[order])]
        while 2 << len(self.shared) - 1 <= len(self.shared[0]):
            last, width = self.shared[-1], 1 << len(self.shared) - 1
            self.shared.append(np.minimum(last[:-width], last[width:]))

    @staticmethod
    def _looked_up(places: np.ndarray, ranks: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Ranks at the ``wanted`` places from 1; 0 beyond the end."""
        at = np.minimum(np.searchsorted(places, wanted), len(places) - 1)
        return np.where(places[at] == wanted, ranks[at] + 1, 0)

    def _neighbours_shared(self, places: np.ndarray, ranks: list[np.ndarray], order: np.ndarray) -> np.ndarray:
        """How many blocks of 31 words each suffix shares with the next one in the order."""
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            x, y = (self._looked_up(places, ranks[level], p) for p in (a, b))
            step = np.where((x == y) & (x > 0), 1 << level, 0)
            shared, a, b = shared + step, a + step * COVER, b + step * COVER
        return shared

    def _few(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words, compared one by one, up to 31."""
        ahead = np.arange(COVER)
        differ = self.words[a[:, None] + ahead] != self.words[b[:, None] + ahead]
        return np.where(differ.any(axis=1), differ.argmax(axis=1), COVER)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of words that are the same from ``a`` and from ``b`` on (two different positions each)."""
        length, step = self._few(a, b), _STEPS[a % COVER, b % COVER]
        far = np.flatnonzero(length == COVER)
        if len(far):
            x, y = a[far] + step[far], b[far] + step[far]
            low, high = np.sort((self.rank[x], self.rank[y]), axis=0)
            level = np.frexp(high - low)[1] - 1
            blocks = np.empty(len(far), np.int64)
            for i in np.unique(level):
                at = level == i
                blocks[at] = np.minimum(self.shared[i][low[at]], self.shared[i][high[at] - (1 << i)])
            whole = blocks * COVER
            length[far] = step[far] + whole + self._few(x + whole, y + whole)
        return length


def _on_grids(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of grid places from which three steps lead to the same word: first and last place, and the period."""
    rows = [np.zeros((3, 0), np.int64)]
    for period in range(1, longest + 1):
        grid = words[::period]
        same = grid[1:] == grid[:-1]
        here = same[2:] & same[1:-1] & same[:-2]
        if here.any():
            first, last = here.copy(), here.copy()
            first[1:] &= ~here[:-1]
            last[:-1] &= ~here[1:]
            first, last = np.flatnonzero(first) * period, np.flatnonzero(last) * period
            rows.append(np.stack((first, last, np.full(len(first), period))))
    return tuple(np.concatenate(rows, axis=1))


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start (a place in ``words.hashes``), length and period of all runs, by start and period."""
    sizes = np.diff(words.bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    sequence = np.empty(len(text) + len(sizes), np.uint64)
    sequence[np.arange(len(text)) + text] = words.hashes
    ends = words.bounds[1:] + np.arange(len(sizes))
    sequence[ends] = np.arange(len(sizes), dtype=np.uint64) + np.uint64(1 << 20)
    places, last, periods = _on_grids(sequence, int(sizes.max(initial=0)) // MIN_REPEATS)
    if not len(places):
        return places, places, places

    # Only texts that such rows touch are looked at further.
    touched = np.zeros(len(sizes) + 1, np.int64)
    np.add.at(touched, np.searchsorted(ends, places), 1)
    np.add.at(touched, np.searchsorted(ends, last + periods) + 1, -1)
    kept = np.flatnonzero(np.repeat(np.cumsum(touched)[:-1] > 0, sizes + 1))
    common = CommonExtensions(sequence[kept])
    # Words may differ between the places of a row: go on from the first place behind each difference.
    found, rest = [], np.stack((np.searchsorted(kept, places), np.searchsorted(kept, last), periods))
    while rest.shape[1]:
        length = common(rest[0], rest[0] + rest[2])
        found.append(np.vstack((rest, length)))
        ahead = rest + np.outer((1, 0, 0), (length // rest[2] + 1) * rest[2])
        rest = ahead[:, ahead[0] <= ahead[1]]
    y, _, periods, length = np.concatenate(found, axis=1)
    end = y + periods + length
    # The run begins less than a period before: search for the first place from which the words agree up to y.
    low, high = np.maximum(y - periods, -1), y.copy()
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        agree = middle + common(middle, middle + periods[open_]) >= y[open_]
        high[open_[agree]], low[open_[~agree]] = middle[agree], middle[~agree]
        open_ = open_[high[open_] - low[open_] > 1]
    long = end - high >= np.maximum(MIN_WORDS, MIN_REPEATS * periods)
    start, end, periods = high[long], end[long], periods[long]
    # A multiple of a run's period gives the same stretch once more.
    order = np.lexsort((periods, end, start))
    again = (np.diff(start[order]) == 0) & (np.diff(end[order]) == 0)
    order = np.delete(order, np.flatnonzero(again) + 1)
    order = order[np.lexsort((periods[order], start[order]))]
    place = kept[start[order]]
    return place - np.searchsorted(ends, place), (end - start)[order], periods[order]


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text with every run cut down to its first period, and its runs."""
    for batch in batches:
        for row, words in hashed_words(batch["_text"]):
            start, length, period = find_runs(words)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            kept = np.cumsum(change)[:-1] == 0
            within = start - words.bounds[np.searchsorted(words.bounds, start, "right") - 1]
            runs = pa.StructArray.from_arrays([pa.array(within), pa.array(length), pa.array(period)], fields=list(RUNS.value_type))
            offsets = pa.array(np.searchsorted(start, words.bounds).astype(np.int32))
            n = len(words.bounds) - 1
            yield pa.RecordBatch.from_arrays(
                [batch["doc"].slice(row, n), words.texts(kept), pa.array(np.diff(words.bounds)),
                 pa.ListArray.from_arrays(offsets, runs)], names=["doc", "left", "n_words", "runs"])


def collapse_loops(docs: DataFrame) -> DataFrame:
    """Cut every run of repeating words down to its first period.

    ``docs`` needs ``text``.  Its rows come back with the words that are left joined by one
    space, ``n_words`` (before) and ``runs``: ``start`` (a word number from 0), ``length`` and
    ``period``, by start and period; columns of these names are replaced.  A run is a longest stretch of
    at least six words that holds its smallest period four times or more.  A word
    stays unless some run holds it after its first period.

    Each row is treated by itself, so repeated rows and missing ids change nothing.  A
    null text stays null, without words and runs.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col("text").alias("_text"))
    schema = rows.select("doc").schema.add("left", "string").add("n_words", "long").add(
        "runs", ArrayType(StructType().add("start", "long").add("length", "long").add("period", "long")))
    rows = rows.mapInArrow(_collapsed, schema)
    text = F.when(F.col("doc.text").isNotNull(), F.col("left")).alias("text")
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "runs")]
    return rows.select(*[text if c.lower() == "text" else F.col(f"doc.`{c}`") for c in kept], "n_words", "runs")
