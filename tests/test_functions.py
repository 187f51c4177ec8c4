"""Column functions agree with plain Python on generated inputs."""

from __future__ import annotations

import math
import re
from fractions import Fraction

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.functions.parsing import parse_decimal, parse_digits, parse_whole_number
from reelrank.functions.rounding import exact_sum, mean_half_up
from reelrank.functions.split import holdout_is_train, user_in_sample
from reelrank.operators import catalog_scoring as cs

P = 2147483647


def python_is_train(user: int, item: int, seed: int = 42, percent: int = 60) -> bool:
    h = (user * 1000003 + item * 7919 + seed) % P
    return (h * h % P) * 48271 % P % 100 < percent


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9_000_000_000_000), st.integers(0, 2 ** 40)),
                min_size=1, max_size=200))
def test_split_matches_exact_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "user_id BIGINT, item_id BIGINT")
    got = df.select("user_id", "item_id", holdout_is_train().alias("t")).collect()
    assert all(r.t == python_is_train(r.user_id, r.item_id) for r in got)


def test_split_keeps_pairs_together_and_near_sixty_percent(spark):
    df = spark.range(20000).select((F.col("id") % 400).alias("user_id"), (F.col("id") % 97).alias("item_id"))
    sides = df.select("user_id", "item_id", holdout_is_train().alias("t")).distinct()
    assert sides.count() == sides.select("user_id", "item_id").distinct().count()
    share = sides.where("t").count() / sides.count()
    assert 0.55 < share < 0.65


def test_sample_is_whole_users_and_seeded(spark):
    df = spark.range(50000).select((F.col("id") % 10000).alias("user_id"))
    a = {r.user_id for r in df.where(user_in_sample(fraction=0.1, seed=3)).distinct().collect()}
    b = {r.user_id for r in df.where(user_in_sample(fraction=0.1, seed=3)).distinct().collect()}
    c = {r.user_id for r in df.where(user_in_sample(fraction=0.1, seed=4)).distinct().collect()}
    assert a == b and a != c
    assert abs(len(a) - 1000) <= 4 * math.sqrt(10000 * 0.1 * 0.9)


WHOLE = re.compile(r"[+-]?[0-9]+")
DIGITS = re.compile(r"[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
# Text fragments, some of them deliberately malformed numbers.
TEXT = st.text(alphabet=" +-.0123456789xeNa,\"", max_size=12)


def python_parse(text: str):
    t = text.strip(" ")
    whole = int(t) if WHOLE.fullmatch(t) and -2 ** 63 <= int(t) < 2 ** 63 else None
    digits = int(t) if DIGITS.fullmatch(t) and int(t) < 2 ** 63 else None
    dec = float(t) if DECIMAL.fullmatch(t) else (math.nan if t == "NaN" else None)
    return whole, digits, dec


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=200))
def test_parsers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s STRING")
    got = df.select("s", parse_whole_number("s").alias("w"), parse_digits("s").alias("d"),
                    parse_decimal("s", allow_nan=True).alias("x")).collect()
    for r in got:
        w, d, x = python_parse(r.s)
        assert r.w == w and r.d == d, r.s
        assert (x is None and r.x is None) or (x is not None and r.x is not None and (
            (math.isnan(x) and math.isnan(r.x)) or x == r.x)), r.s


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.integers(7, 10), min_size=1, max_size=60), min_size=1, max_size=30))
def test_half_up_matches_fractions(spark, groups):
    rows = [(g, h / 2) for g, halves in enumerate(groups) for h in halves]
    df = spark.createDataFrame(rows, "g INT, rating DOUBLE")
    got = {r.g: r.m for r in df.groupBy("g").agg(exact_sum("rating").alias("t"),
                                                 F.count(F.lit(1)).alias("n"))
           .select("g", mean_half_up("t", "n").alias("m")).collect()}
    for g, halves in enumerate(groups):
        mean = Fraction(sum(halves), 2 * len(halves))
        want = math.floor(mean * 10 + Fraction(1, 2)) / 10
        assert got[g] == want


VEC = st.one_of(st.none(), st.lists(st.integers(-8, 8).map(lambda v: v / 4), min_size=3, max_size=3))


@settings(max_examples=6, deadline=None)
@given(items=st.dictionaries(st.integers(1, 60), VEC, min_size=1, max_size=25),
       users=st.dictionaries(st.integers(1, 1000), st.tuples(VEC, st.lists(st.integers(1, 70), max_size=8)),
                             min_size=1, max_size=12),
       k=st.integers(1, 4), blocks=st.sampled_from([None, 7]))
def test_catalog_scoring_matches_brute_force(spark, items, users, k, blocks):
    catalog = spark.createDataFrame(list(items.items()), "item_id BIGINT, features ARRAY<FLOAT>")
    people = spark.createDataFrame([(u, f, r) for u, (f, r) in users.items()],
                                   "user_id BIGINT, features ARRAY<FLOAT>, rated ARRAY<BIGINT>")
    extra = {} if blocks is None else {"max_block_items": blocks}
    want_top, want_scores, want_pairs, want_counts = [], [], [], []
    for u, (uf, rated) in users.items():
        unrated = [i for i in items if i not in set(rated)]
        want_pairs += [(u, i) for i in unrated]
        scored = [(i, sum(a * b for a, b in zip(uf, items[i]))) for i in unrated
                  if uf is not None and items[i] is not None]
        confident = [(i, s) for i, s in scored if s > 3.5]
        want_scores += [(u, i, s) for i, s in confident]
        best = sorted(confident, key=lambda t: (-t[1], t[0]))[:k]
        want_top += [(u, p + 1, i, s) for p, (i, s) in enumerate(best)]
        n_rated = len(set(rated) & set(items))
        want_counts.append((u, len(items), n_rated, len(items) - n_rated, len(scored), len(confident)))
    for mode, want in (("top", want_top), ("scores", want_scores), ("pairs", want_pairs),
                       ("counts", want_counts)):
        got = cs.score_against_catalog(people, catalog, mode, 3.5, k, **extra).collect()
        assert sorted(map(tuple, got)) == sorted(want), mode


def test_top_list_skips_most_of_a_large_catalog():
    rng = np.random.default_rng(3)
    mat = rng.normal(0, 0.4, (60_000, 4))
    vectors = rng.normal(0, 2, (50, 4))
    users = pd.DataFrame({"user_id": range(50), "features": list(vectors), "rated": [[1, 2, 3]] * 50})
    groups = cs._similar_groups(mat, np.ones(len(mat), dtype=bool))
    top = cs._top_chunk(users, np.arange(len(mat)), mat, groups, 0.5, 5, None, 0.0)
    scores = vectors @ mat.T
    scores[:, [1, 2, 3]] = -np.inf
    assert top["item_id"].tolist() == np.argsort(-scores, axis=1, kind="stable")[:, :5].ravel().tolist()
    reach = vectors @ groups[1].T + np.abs(vectors) @ groups[2].T
    assert (reach >= top["prediction"].to_numpy()[4::5, None]).mean() < 0.1


def test_top_list_opens_few_groups_of_a_large_catalog():
    class Opened(list):
        seen = set()

        def __getitem__(self, g):
            self.seen.add(int(g))
            return super().__getitem__(g)

        def __iter__(self):
            return (self[g] for g in range(len(self)))

    rng = np.random.default_rng(5)
    mat = np.repeat(rng.normal(0, 0.4, (3_000, 4)), 20, axis=0)  # every vector stands for 20 movies, so scores tie
    vectors = rng.normal(0, 2, (10, 4))
    members, *limits = cs._similar_groups(mat, np.ones(len(mat), dtype=bool))
    best = np.argsort(-(vectors @ mat[::20].T), axis=1)[:, 0] * 20
    users = pd.DataFrame({"user_id": range(10), "features": list(vectors), "rated": [[b, b + 2] for b in best]})
    top = cs._top_chunk(users, np.arange(len(mat)), mat, (Opened(members), *limits), 0.5, 5, None, 0.0)
    assert top["item_id"].tolist() == [b + i for b in best for i in (1, 3, 4, 5, 6)]
    assert len(Opened.seen) < len(members) / 4


def test_groups_are_made_of_movies_that_users_take_for_alike():
    rng = np.random.default_rng(7)
    stretch = np.array([30.0, 1.0, 0.1, 0.01])  # users hardly differ where movies differ most
    mat, vectors = rng.normal(0, 1, (40_000, 4)) / stretch, rng.normal(0, 1, (50, 4)) * stretch
    mix = np.linalg.qr(rng.normal(0, 1, (4, 4)))[0]
    mat, vectors = mat @ mix, vectors @ mix
    users = pd.DataFrame({"user_id": range(50), "features": list(vectors), "rated": [[1, 2, 3]] * 50})
    scores = vectors @ mat.T
    scores[:, [1, 2, 3]] = -np.inf
    reached = []
    for axes in (None, cs._axes(vectors)):
        groups = cs._similar_groups(mat, np.ones(len(mat), dtype=bool), axes)
        top = cs._top_chunk(users, np.arange(len(mat)), mat, groups, 0.5, 5, None, 0.0)
        assert top["item_id"].tolist() == np.argsort(-scores, axis=1, kind="stable")[:, :5].ravel().tolist()
        turned = vectors if groups[4] is None else vectors @ groups[4]
        reach = turned @ groups[1].T + np.abs(turned) @ groups[2].T
        reached.append((reach >= top["prediction"].to_numpy()[4::5, None]).mean())
    assert reached[1] < reached[0] / 2


def test_users_of_several_batches_are_ranked_together(monkeypatch):
    monkeypatch.setattr(cs, "CHUNK_USERS", 5)
    batches = [pd.DataFrame({"user_id": range(n, n + 3), "rated": [[1]] * 3}) for n in (0, 3, 6)]
    assert [c["user_id"].tolist() for c in cs._chunks(iter(batches))] == [[0, 1, 2, 3, 4, 5], [6, 7, 8]]
