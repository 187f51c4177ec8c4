"""Candidate generation for recommendations: rated items, unrated pairs, titles.

These are the DataFrame-level steps between a rating history and a ranked
list.  Pairing users with the catalog never uses a cross join: candidate
pairs come from the block scorer in ``catalog_scoring`` (one row per unrated
catalog movie, emitted per user chunk against the broadcast catalog).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators import catalog_scoring as cs
from reelrank.operators.joins import bounded_broadcast, may_match, restrict_to_keys
from reelrank.operators.scoring import DEFAULT_MIN_SCORE, filter_predictions, predict


def rated_items(interactions: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (user, item) pairs the given users have rated, at any rating.

    Other users' interactions are dropped where they are scanned, however
    often a user is repeated in ``users``.
    """
    return restrict_to_keys(interactions.select("user_id", "item_id"), users, "user_id").distinct()


def holdout_pairs(test: DataFrame) -> DataFrame:
    """The distinct (user, item) pairs of holdout rows, ratings stripped."""
    return test.select("user_id", "item_id").distinct()


def candidate_pairs(users: DataFrame, catalog_ids: DataFrame, rated: DataFrame | None = None,
                    catalog_bound: int | None = None) -> DataFrame:
    """Every (user, catalog item) pair the user has not rated.

    ``users`` holds ``user_id``; ``rated`` holds rated (user, item) pairs
    (none when omitted).  The pairs are produced per user chunk against the
    broadcast catalog, so no cross join is planned.
    """
    ids = catalog_ids.select("item_id").distinct()
    prepared = (users.select("user_id").distinct()
                .withColumn("features", F.lit(None).cast("array<float>")))
    if rated is None:
        prepared = prepared.withColumn("rated", F.lit(None).cast("array<bigint>"))
    else:
        prepared = prepared.join(cs.rated_catalog_lists(rated, ids, catalog_bound), "user_id", "left")
    return cs.score_against_catalog(prepared, ids.withColumn("features", F.lit(None).cast("array<float>")),
                                    "pairs", catalog_bound=catalog_bound)


def unrated_items(candidates: DataFrame, rated: DataFrame) -> DataFrame:
    """Candidate pairs minus rated pairs, repeats of the rest kept.

    A Bloom filter of the rated pairs clears most candidates where they are
    made; only those that may be rated meet the rated pairs in an anti join.
    """
    pair = ["user_id", "item_id"]
    rated = rated.select(*pair)
    marked = may_match(candidates, rated, pair)
    unsure = marked.where("may_match").drop("may_match").join(rated, pair, "left_anti")
    return marked.where("not may_match").drop("may_match").unionByName(unsure)


def attach_titles(scores: DataFrame, catalog: DataFrame, catalog_bound: int | None = None) -> DataFrame:
    """Add each movie's catalog title (movies missing from the catalog are dropped)."""
    titles = bounded_broadcast(catalog.select("item_id", "title"), bound=catalog_bound)
    return scores.join(titles, "item_id", "inner")


def recommend(user_factors: DataFrame, item_factors: DataFrame, candidates: DataFrame,
              min_score: float = DEFAULT_MIN_SCORE) -> DataFrame:
    """Score candidate pairs with a model and keep scores strictly above ``min_score``."""
    return filter_predictions(predict(candidates, user_factors, item_factors), min_score)
