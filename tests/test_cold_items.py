"""Vectors of unseen movies from their genres."""

from __future__ import annotations
from reelrank.operators.cold_items import cold_item_factors


def test_genre_means_and_movies_without_a_known_genre(spark):
    catalog = spark.createDataFrame(
        [(1, ["Drama"]), (2, [" drama", "War", "WAR"]), (3, ["war", "Drama ", "drama"]), (4, ["(no genres listed)"]), (5, [""]), (6, ["Western"])],
        "item_id long, genres array<string>")
    factors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [3.0, 4.0]), (99, [8.0, 8.0])], "item_id long, features array<float>")
    assert [tuple(r) for r in cold_item_factors(catalog, factors).collect()] == [(3, [2.5, 3.0])]
    assert cold_item_factors(catalog, factors.limit(0)).count() == 0
