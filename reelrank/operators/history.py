"""Rating-history operators: cuts, narrowing, appends, removals, current ratings.

All functions take and return DataFrames with the rating schema
``user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT`` unless stated.
Note the two cuts differ on purpose: history is kept *at or above* the
cut (``>=``), while predictions must be *strictly above* theirs (``>``), and
NaN never passes either (in Spark SQL NaN compares greater than every number,
so it is excluded explicitly).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.checks import to_int32

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")
DEFAULT_MIN_RATING = 3.5


def liked_ratings(ratings: DataFrame, min_rating: float | None = DEFAULT_MIN_RATING) -> DataFrame:
    """Ratings at or above ``min_rating`` (boundary kept, NaN dropped, repeats kept).

    ``min_rating=None`` turns the cut off (NaN is still dropped).
    """
    not_nan = ~F.isnan("rating")
    if min_rating is None:
        return ratings.where(not_nan)
    return ratings.where((F.col("rating") >= F.lit(float(min_rating))) & not_nan)


def to_interactions(ratings: DataFrame) -> DataFrame:
    """Training interactions: drop time, narrow ids to INT (failing on overflow)."""
    return ratings.select(to_int32("user_id").alias("user_id"),
                          to_int32("item_id").alias("item_id"),
                          F.col("rating").cast("double").alias("rating"))


def append_ratings(history: DataFrame, new: DataFrame) -> DataFrame:
    """Union of two rating sets, every duplicate kept."""
    cols = [c for c in RATING_COLUMNS if c in history.columns]
    return history.select(*cols).unionByName(new.select(*cols))


def remove_ratings(history: DataFrame, removals: DataFrame) -> DataFrame:
    """Drop every history row matching a removal on (user, item, rating).

    All copies of a matching row go, however often the row or the request
    repeats; other rows keep their repeats.  NaN matches NaN, because Spark
    normalizes NaN in join keys.  A request matching nothing changes nothing.
    The join is an anti join: the requests are deduplicated first and are
    broadcast only when adaptive execution finds them small.
    """
    keys = removals.select("user_id", "item_id", "rating").distinct()
    return history.join(keys, ["user_id", "item_id", "rating"], "left_anti")


def latest_per_pair(ratings: DataFrame, with_counts: bool = True) -> DataFrame:
    """Current rating per (user, item): the latest event, NaN ratings ignored.

    The row with the largest ``ts`` wins, then the largest rating; ``ts`` is
    compared as stored.  ``n_events`` counts the pair's non-NaN rows.

    Plan: two hash aggregates -- per (pair, ts) the largest rating and the
    row count, then per pair the rating of the largest ts (unique after the
    first step).  Every buffer is numeric, so both run as code-generated
    hash aggregates, and both combine map-side before their shuffle, so even
    a single row copied a third of all times is reduced before it moves.
    """
    per_ts = (ratings.where(~F.isnan("rating"))
              .groupBy("user_id", "item_id", "ts")
              .agg(F.max("rating").alias("rating"), F.count(F.lit(1)).alias("n")))
    agg = [F.max_by("rating", "ts").alias("rating"), F.max("ts").alias("ts")]
    if with_counts:
        agg.append(F.sum("n").alias("n_events"))
    return per_ts.groupBy("user_id", "item_id").agg(*agg)


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert rating events into a current-rating table.

    New pairs are inserted; a pair is updated when the update is later (larger
    ts, then larger rating).  Merging the same updates again changes nothing,
    since the merge is a per-pair maximum.
    """
    both = current.select(*RATING_COLUMNS).unionByName(updates.select(*RATING_COLUMNS))
    return latest_per_pair(both, with_counts=False)


def user_ratings(spark: SparkSession, user_id: int,
                 pairs: Iterable[tuple[int, float]]) -> DataFrame:
    """A small literal rating list for one user, as ``user_id, item_id, rating``."""
    rows = [(int(user_id), int(item), float(rating)) for item, rating in pairs]
    return spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating DOUBLE")
