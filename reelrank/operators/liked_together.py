"""How many users like two movies, for all movies at once.

Each user's liked movies form a list, no longer than the catalog.  Tasks count
pairs of movies over many lists at a time with numpy and pass on one row for
each different pair, so what is shuffled is bounded by the pairs of movies and
not by the pairs that users make.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.joins import bounded_broadcast

# Ship the counting function by value: executors need numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pairs that a task holds before it counts them, and different pairs before it passes them on.
PAIRS_AT_ONCE = 4_000_000


def _pairs(items: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within each list, at most ``PAIRS_AT_ONCE`` and one movie's at a time.

    ``starts`` holds where each list begins, and the end of the last.  A movie
    is paired with those after it in its list.
    """
    after = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(items)) - 1
    total = np.concatenate([[0], np.cumsum(after)])
    at = 0
    while at < len(items):
        end = max(at + 1, int(np.searchsorted(total, total[at] + PAIRS_AT_ONCE, side="right")) - 1)
        n = after[at:end]
        left = np.repeat(np.arange(at, end), n)
        yield left, left + 1 + np.arange(len(left)) - np.repeat(total[at:end] - total[at], n)
        at = end


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``a, b, n``: pairs of movies, ``a`` the smaller id, and the lists that hold both."""
    def rows(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, n)], names=["a", "b", "n"])

    def summed(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.lexsort((b, a))
        a, b, n = a[order], b[order], n[order]
        first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
        return a[first], b[first], np.add.reduceat(n, first)

    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    size = 0
    for batch in batches:
        lists = batch.column(0)
        items = lists.flatten().to_numpy()
        starts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        for left, right in _pairs(items, starts):
            if not len(left):
                continue
            held.append((items[left], items[right], np.ones(len(left), np.int64)))
            size += len(left)
            if size > PAIRS_AT_ONCE:
                held = [summed(*map(np.concatenate, zip(*held)))]
                size = len(held[0][0])
                if size > PAIRS_AT_ONCE // 2:
                    yield rows(*held[0])
                    held, size = [], 0
    if held:
        yield rows(*summed(*map(np.concatenate, zip(*held))))


def liked_together(liked: DataFrame, k: int = 10) -> DataFrame:
    """For each movie the ``k`` others that share most of their users with it.

    ``liked`` has ``user_id`` and ``item_id``; repeated rows change nothing.
    Similarity is the number of users who like both over those who like at least
    one.  Ties go to the smaller id, and movies that share no user with another
    are left out.  Columns: item_id, position, other_item_id, n_both, similarity.
    """
    pairs = liked.select("user_id", "item_id").distinct()
    lists = pairs.groupBy("user_id").agg(F.array_sort(F.collect_list("item_id")).alias("items")).where(F.size("items") > 1)
    both = (lists.select("items").mapInArrow(_count_pairs, "a BIGINT, b BIGINT, n BIGINT")
            .groupBy("a", "b").agg(F.sum("n").alias("n_both")))
    users = pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    users = bounded_broadcast(users)
    known = (both.join(users.select(F.col("item_id").alias("a"), F.col("n").alias("n_a")), "a")
             .join(users.select(F.col("item_id").alias("b"), F.col("n").alias("n_b")), "b")
             .withColumn("similarity", F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))))
    ways = F.explode(F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("other_item_id")),
                             F.struct(F.col("b").alias("item_id"), F.col("a").alias("other_item_id"))))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("similarity"), "other_item_id"))
    return (known.select(ways.alias("way"), "n_both", "similarity").select("way.*", "n_both", "similarity")
            .withColumn("position", place).where(F.col("position") <= k)
            .select("item_id", "position", "other_item_id", "n_both", "similarity"))
