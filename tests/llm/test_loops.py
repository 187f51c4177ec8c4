"""Runs of repeating words against a search that tries every period, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from reelrank.llm.loops import CommonExtensions, collapse_loops, find_runs
from reelrank.llm.words import hashed_words


def _runs(words):
    """All runs by definition, and the words that are left."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        for i in range(n - q + 1):
            if i == n - q or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    gone = {i for (a, b), q in found.items() for i in range(a + q, b)}
    return sorted((a, b - a, q) for (a, b), q in found.items()), [w for i, w in enumerate(words) if i not in gone]


def _made_up(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        loop = rng.choices("abcd", k=rng.randint(1, rng.choice([3, 40])))
        words += rng.choices("abcdefgh", k=rng.randint(0, 20)) + (loop * rng.randint(1, 12))[:rng.randint(1, 300)]
    return words


def test_runs_are_those_of_the_definition():
    rng = random.Random(3)
    texts = [_made_up(rng) for _ in range(400)] + [["a"] * n for n in range(9)] + [["a", "b"] * 3000, ["a"] * 5000]
    for row, words in hashed_words(pa.array([" ".join(t) for t in texts])):
        start, length, period = find_runs(words)
        for i in range(len(words.bounds) - 1):
            if len(texts[row + i]) > 2000:
                continue
            here = (start >= words.bounds[i]) & (start < words.bounds[i + 1])
            got = list(zip((start[here] - words.bounds[i]).tolist(), length[here].tolist(), period[here].tolist()))
            assert got == _runs(texts[row + i])[0], texts[row + i]


def test_frequent_words_line_up_across_texts():
    rng = random.Random(4)
    texts = [["the" if rng.random() < 0.3 else str(rng.randint(0, 500)) for _ in range(rng.choice([0, 9, 60, 400]))] for _ in range(900)]
    for i in range(0, 900, 50):
        texts[i] = texts[i][:50] + ["x", "y", "the"] * 5 + texts[i][50:]
    for row, words in hashed_words(pa.array([" ".join(t) for t in texts])):
        start, length, period = find_runs(words)
        expected = [(words.bounds[i] + a, n, q) for i in range(len(words.bounds) - 1) for a, n, q in _runs(texts[row + i])[0]]
        assert list(zip(start, length, period)) == expected


def test_common_extensions():
    rng = np.random.default_rng(5)
    words = np.concatenate([np.tile(rng.integers(1, 4, p), 40)[:700] for p in (1, 7, 31, 64, 90)] + [[99]]).astype(np.uint64)
    common = CommonExtensions(words)
    a, b = rng.integers(0, len(words), (2, 3000))
    a, b = a[a != b], b[a != b]
    for i, j, length in zip(a, b, common(a, b)):
        expected = next(k for k in range(len(words)) if max(i, j) + k == len(words) or words[i + k] != words[j + k])
        assert length == expected


def test_texts_are_cut_down_to_one_period(spark):
    rng = random.Random(8)
    texts = [" \n ".join(_made_up(rng)) for _ in range(60)] + ["", " ", "stuck " * 20_000, "é ü " * 9]
    rows = [(i if i % 7 else None, t, i) for i, t in enumerate(texts)] + [(1, None, -1)] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = collapse_loops(table.repartition(4)).collect()
    assert len(found) == len(rows)
    left = {r.text: r for r in found}
    for text in texts:
        words = text.split()
        if len(words) < 3000:
            runs, kept = _runs(words)
            assert [tuple(r) for r in left[" ".join(kept)].runs] == runs or len([t for t in texts if _runs(t.split()[:3000])[1] == kept]) > 1
    assert left["stuck"].n_words == 20_000 and tuple(left["stuck"].runs[0]) == (0, 20_000, 1)
    assert left["é ü"].n_words == 18 and left[None].runs == [] and left[None].n_words == 0
    assert collapse_loops(table.limit(0)).count() == 0
