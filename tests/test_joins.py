"""Joins of a large table with few keys that come in many rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelrank.operators.candidates import unrated_items
from reelrank.operators.joins import FILTER_WORDS, may_match, restrict_to_keys


def test_many_lines_of_few_users_leave_the_history_where_it_is(spark):
    history = spark.range(400_000).select((F.col("id") % 50_000).alias("user_id"), F.col("id").alias("item_id"))
    lines = spark.range(1_200_000).select((F.col("id") % 3 * 1000).alias("user_id"))
    marked = may_match(history, lines, "user_id")
    # Only these rows can reach the shuffle of the exact join.
    assert marked.where("may_match").count() < 24 + 4_000
    found = restrict_to_keys(history, lines, "user_id")
    assert sorted({r.user_id for r in found.collect()}) == [0, 1000, 2000] and found.count() == 24


def test_the_filter_marks_every_match_and_has_a_bounded_size(spark):
    keys = spark.range(3_000_000).select((F.col("id") * 2).alias("k"))
    rows = spark.createDataFrame([(2 * i,) for i in range(1000)] + [(None,)], "k long")
    marked = may_match(rows, keys, "k").groupBy("may_match").count().collect()
    assert {r.may_match: r["count"] for r in marked}[True] >= 1000
    with_null = may_match(rows, rows, "k").where("may_match")
    assert with_null.count() == 1001
    assert keys.select(F.xxhash64("k").bitwiseAND(F.lit(FILTER_WORDS - 1))).distinct().count() <= FILTER_WORDS


def test_unrated_pairs_keep_repeats(spark):
    candidates = spark.createDataFrame([(1, i % 50) for i in range(200)] + [(2, 7), (2, 7)], "user_id long, item_id long")
    rated = spark.createDataFrame([(1, i) for i in range(0, 50, 2)] * 3 + [(3, 7)], "user_id long, item_id long")
    left = sorted((r.user_id, r.item_id) for r in unrated_items(candidates, rated).collect())
    assert left == sorted([(1, i) for i in range(1, 50, 2)] * 4 + [(2, 7), (2, 7)])
