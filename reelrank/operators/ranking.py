"""Top-k selection: by score descending, ties by the smaller item id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_items(scores: DataFrame, k: int = 10, then_by: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` best rows overall, with ``position`` 1..n.

    Order: prediction descending, then smaller item id, then ``then_by``
    columns ascending.  Planned as a single top-k (``TakeOrderedAndProject``):
    each task keeps only its own k best rows, so nothing but k rows per task
    is shuffled.
    """
    order = [F.desc("prediction"), F.asc("item_id"), *[F.asc(c) for c in then_by]]
    best = scores.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn("position", F.row_number().over(w).cast("int"))


def top_items_per_user(scores: DataFrame, k: int = 10, user_col: str = "user_id") -> DataFrame:
    """The ``k`` best rows of every user, with ``position`` 1..n per user.

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle, so at most k rows per user and task are exchanged.
    """
    w = Window.partitionBy(user_col).orderBy(F.desc("prediction"), F.asc("item_id"))
    return (scores.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k))
