"""Vectors for movies that a model has not seen, made of their genres'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NO_GENRE = ("", "(no genres listed)")


def _genres(column: str) -> Column:
    """A movie's genres, each once, whatever their case and outer spaces."""
    names = F.array_distinct(F.transform(column, lambda g: F.lower(F.trim(g))))
    return F.filter(names, lambda g: ~g.isin(*NO_GENRE))


def cold_item_factors(catalog: DataFrame, item_factors: DataFrame) -> DataFrame:
    """``item_id, features`` of the catalog movies without a row in ``item_factors``.

    A genre's vector is the mean over the catalog movies that have one; a movie's
    is the mean over its genres.  Movies with no genre of a known vector are left out.
    """
    movies = catalog.select("item_id", F.explode(_genres("genres")).alias("genre"))
    known = movies.join(item_factors.select("item_id", F.posexplode("features").alias("place", "value")), "item_id")
    genres = (known.groupBy("genre", "place").agg(F.avg(F.col("value").cast("double")).alias("value"))
              .groupBy("genre").agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("features")))
    cold = movies.join(item_factors.select("item_id"), "item_id", "left_anti").join(F.broadcast(genres), "genre")
    # Vectors are summed by genre name, so that reruns agree to the last bit.
    vectors = cold.groupBy("item_id").agg(F.array_sort(F.collect_list(F.struct("genre", "features")))["features"].alias("vectors"))
    total = F.aggregate(F.slice("vectors", F.lit(2), F.size("vectors")), F.col("vectors")[0],
                        lambda total, v: F.zip_with(total, v, lambda x, y: x + y))
    return vectors.select("item_id", F.transform(total, lambda x: x / F.size("vectors")).alias("features"))


def first_of_each_vector(items: DataFrame, n: int) -> DataFrame:
    """The ``n`` movies with the smallest ids among those that share a vector.

    Movies of the same genres predict alike, and then the smaller id comes first.
    So who rated at most ``n - k`` of these movies has all of their best ``k`` here.
    """
    place = F.row_number().over(Window.partitionBy("features").orderBy("item_id"))
    return items.withColumn("place", place).where(F.col("place") <= n).drop("place")
