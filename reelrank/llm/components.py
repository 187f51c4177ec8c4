"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import stored


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: the smallest node its links reach.

    ``links`` has the long columns ``a`` and ``b``; nodes without links are not
    in the result.  Each round hangs every node's larger neighbours, then its
    smaller ones, on the smallest node it knows, until the links form stars.
    The rounds grow with the logarithm of the longest chain of links.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    state = _state(links)
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = (both.join(lowest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, "a")
                   .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                   .where("a <> b").distinct())
        links = stored(smaller, "links")
        if (new := _state(links)) == state:
            break
        state = new
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
