"""Movies liked by the same users, with few pairs held at once and against plain counting."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

from reelrank.operators import liked_together as op


def test_counts_do_not_depend_on_how_many_pairs_are_held(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(u, rng.randrange(40) * 10**12) for u in range(60) for _ in range(rng.choice([1, 3, 12, 60]))]
    likes = defaultdict(set)
    for user, item in rows:
        likes[item].add(user)
    expected = defaultdict(list)
    for a, b in combinations(sorted(likes), 2):
        if both := len(likes[a] & likes[b]):
            share = both / len(likes[a] | likes[b])
            expected[a].append((-share, b, both))
            expected[b].append((-share, a, both))
    expected = {(item, i + 1, other, both, -share) for item, others in expected.items()
                for i, (share, other, both) in enumerate(sorted(others)[:3])}
    df = spark.createDataFrame(rows, "user_id long, item_id long")
    for held in (7, 4_000_000):
        monkeypatch.setattr(op, "PAIRS_AT_ONCE", held)
        assert {tuple(r) for r in op.liked_together(df, 3).collect()} == expected


def test_no_ratings_and_single_likes(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (2, 6)], "user_id long, item_id long")
    assert op.liked_together(df).count() == 0 and op.liked_together(df.limit(0)).count() == 0
