"""Repeated passages against a search that compares all windows, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm.covers import COVERS, common_steps, covered
from reelrank.llm.passages import drop_repeated_passages


def _without_repeats(rows, size):
    """The result by definition: windows in order of (id, start), each kept only if new."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            if window in seen:
                gone.update(range(at, at + size))
            seen.add(window)
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def test_any_two_positions_share_a_covered_place():
    for period in COVERS:
        step = common_steps(period)
        a, b = np.mgrid[:period, :period]
        assert covered(a + step, period).all() and covered(b + step, period).all() and step.max() < period


@pytest.mark.parametrize("size,period", [(20, 13), (9, 7)])
def test_repeated_windows_go(spark, size, period):
    rng = random.Random(size)
    passages = [[rng.choice("abcdefg") + rng.choice("xyzé") for _ in range(rng.randint(size - 2, 60))] for _ in range(12)]
    rows = []
    for i in range(120):
        words = [w for _ in range(rng.randint(0, 4)) for w in
                 [*rng.choice(passages)[rng.randint(0, 3):], *rng.choices("abcdefg", k=rng.randint(0, 30))]]
        rows.append((i * 3 - 50, "".join(w + rng.choice([" ", "\n", "\t  "]) for w in words)))
    rows += [(1001, ""), (1002, " \n"), (1003, rows[7][1]), (1004, "loop " * 500), (1005, "one")]
    table = spark.createDataFrame([(i, t, "mine", 5) for i, t in rows], "doc_id long, text string, hash string, n_words int")
    found = drop_repeated_passages(table.repartition(5), size, period).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == _without_repeats(rows, size)
    assert {r.hash for r in found} == {"mine"}


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(None, passage), (1, passage), (2, None), (None, None), (5, f"x {passage}"), (5, f"x {passage}"),
            (6, f"{passage} y"), (6, f"{passage} z")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.text or "-", r.n_removed) for r in drop_repeated_passages(table).collect())
    assert found == sorted([(0, passage, 0), (1, "-", 30), (2, "-", 0), (0, "-", 0), (5, "x", 30), (5, "x", 30),
                            (6, "y", 30), (6, "z", 30)])
    assert drop_repeated_passages(table.where(F.lit(False))).count() == 0
