"""Jobs that use a saved factorization model: scoring, candidates, recommendations.

The model is given as two factor tables (``user_factors``, ``item_factors``)
in the data folder, or with ``model_dir`` as a folder written by
``sources.model_store``, such as one that a training job saved.  The cohort is
the set of users with accepted uploaded ratings.  A user has rated
a movie when any history row or accepted upload row has it, whatever the
rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalog_scoring as cs
from reelrank.operators import ingest, ranking
from reelrank.operators.joins import bounded_broadcast, restrict_to_keys
from reelrank.operators.scoring import predict
from reelrank.operators.stats import unpivot_one_row
from reelrank.functions.vectors import dot
from reelrank.operators.training import evaluate, split_holdout
from reelrank.plans import common
from reelrank.plans.common import (ACCEPTED_UPLOADS_SQL, CATALOG_SQL, COHORT_RATED_SQL, DOT_SQL,
                                   SPLIT_SQL)
from reelrank.session import work_path
from reelrank.sources import model_store, sinks, tables
from reelrank.sources.model_store import FactorModel

# Reference SQL (DuckDB, tables as views) stating what each job returns.
SCORE_RATING_PAIRS_SQL = f"""
SELECT p.user_id, p.item_id, {DOT_SQL} AS prediction
FROM (SELECT DISTINCT user_id, item_id FROM ratings) p
JOIN user_factors uf ON uf.user_id = p.user_id
JOIN item_factors itf ON itf.item_id = p.item_id
"""

HOLDOUT_PREDICTIONS_SQL = f"""
SELECT h.user_id, h.item_id, h.rating, {DOT_SQL} AS prediction
FROM ({SPLIT_SQL}) h
JOIN user_factors uf ON uf.user_id = h.user_id
JOIN item_factors itf ON itf.item_id = h.item_id
WHERE NOT h.is_train
"""

HOLDOUT_RMSE_SAVED_MODEL_SQL = f"""
SELECT sqrt(avg(power(rating - prediction, 2))) AS rmse, count(prediction) AS n_scored, count(*) AS n_test
FROM (SELECT h.rating, {DOT_SQL} AS prediction
      FROM ({SPLIT_SQL}) h
      LEFT JOIN user_factors uf ON uf.user_id = h.user_id
      LEFT JOIN item_factors itf ON itf.item_id = h.item_id
      WHERE NOT h.is_train) s
"""

HOLDOUT_RMSE_BY_ACTIVITY_SQL = f"""
SELECT CASE WHEN history > 0 THEN 1::BIGINT << (length(bin(history::BIGINT)) - 1) ELSE 0 END AS bucket_min,
       count(DISTINCT user_id) AS n_users, count(*) AS n_test, count(prediction) AS n_scored,
       sqrt(sum(power(rating - prediction, 2)) / count(prediction)) AS rmse
FROM (SELECT h.user_id, h.rating, {DOT_SQL} AS prediction,
             coalesce((SELECT count(*) FROM ratings r WHERE r.user_id = h.user_id), 0) AS history
      FROM ({SPLIT_SQL}) h
      LEFT JOIN user_factors uf ON uf.user_id = h.user_id
      LEFT JOIN item_factors itf ON itf.item_id = h.item_id
      WHERE NOT h.is_train) s
GROUP BY 1
"""

RATED_PAIRS_OF_COHORT_SQL = COHORT_RATED_SQL

CANDIDATE_PAIRS_UNRATED_SQL = f"""
SELECT u.user_id, c.item_id
FROM (SELECT DISTINCT user_id FROM ({ACCEPTED_UPLOADS_SQL}) a) u
CROSS JOIN (SELECT DISTINCT item_id FROM movies) c
WHERE (u.user_id, c.item_id) NOT IN (SELECT (user_id, item_id) FROM ({COHORT_RATED_SQL}) r)
"""

CONFIDENT_CANDIDATE_SCORES_SQL = f"""
SELECT user_id, item_id, prediction FROM (
  SELECT p.user_id, p.item_id, {DOT_SQL} AS prediction
  FROM ({CANDIDATE_PAIRS_UNRATED_SQL}) p
  JOIN user_factors uf ON uf.user_id = p.user_id
  JOIN item_factors itf ON itf.item_id = p.item_id) s
WHERE prediction > 3.5
"""

RECOMMEND_WITH_SAVED_MODEL_SQL = f"""
SELECT user_id, position, item_id, title, prediction FROM (
  SELECT s.user_id, s.item_id, c.title, s.prediction,
         CAST(row_number() OVER (PARTITION BY s.user_id ORDER BY s.prediction DESC, s.item_id) AS INTEGER) AS position
  FROM ({CONFIDENT_CANDIDATE_SCORES_SQL}) s JOIN ({CATALOG_SQL}) c USING (item_id)) r
WHERE position <= 10
"""

TOP_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY prediction DESC, item_id, user_id) AS INTEGER) AS position,
       user_id, item_id, prediction
FROM ({CONFIDENT_CANDIDATE_SCORES_SQL}) s
ORDER BY prediction DESC, item_id, user_id LIMIT 10
"""

WRITE_RECOMMENDATIONS_SQL = RECOMMEND_WITH_SAVED_MODEL_SQL

RECOMMEND_FOR_ALL_USERS_SQL = f"""
SELECT user_id, position, item_id, prediction FROM (
  SELECT user_id, item_id, prediction,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id) AS INTEGER) AS position
  FROM (SELECT uf.user_id, itf.item_id, {DOT_SQL} AS prediction
        FROM user_factors uf CROSS JOIN item_factors itf
        WHERE itf.item_id IN (SELECT item_id FROM movies)
          AND (uf.user_id, itf.item_id) NOT IN (SELECT (user_id, item_id) FROM ratings)) s
  WHERE prediction > 3.5) r
WHERE position <= 10
"""

CANDIDATE_COUNTS_PER_USER_SQL = f"""
WITH cohort AS (SELECT DISTINCT user_id FROM ({ACCEPTED_UPLOADS_SQL}) a),
     cat AS (SELECT DISTINCT item_id FROM movies),
     rated AS (SELECT r.user_id, r.item_id FROM ({COHORT_RATED_SQL}) r JOIN cat USING (item_id)),
     scores AS (SELECT p.user_id, p.item_id, {DOT_SQL} AS prediction
                FROM ({CANDIDATE_PAIRS_UNRATED_SQL}) p
                JOIN user_factors uf ON uf.user_id = p.user_id
                JOIN item_factors itf ON itf.item_id = p.item_id)
SELECT c.user_id,
       (SELECT count(*) FROM cat) AS catalog_items,
       (SELECT count(*) FROM rated r WHERE r.user_id = c.user_id) AS rated_in_catalog,
       (SELECT count(*) FROM cat) - (SELECT count(*) FROM rated r WHERE r.user_id = c.user_id) AS candidates,
       (SELECT count(*) FROM scores s WHERE s.user_id = c.user_id) AS scored,
       (SELECT count(*) FROM scores s WHERE s.user_id = c.user_id AND s.prediction > 3.5) AS confident
FROM cohort c
"""

MODEL_FACTOR_COVERAGE_SQL = """
WITH cat AS (SELECT DISTINCT item_id FROM movies), ru AS (SELECT DISTINCT user_id FROM ratings)
SELECT 'catalog_items_with_factors' AS metric, (SELECT count(*) FROM cat WHERE item_id IN (SELECT item_id FROM item_factors)) AS n
UNION ALL SELECT 'catalog_items_without_factors', (SELECT count(*) FROM cat WHERE item_id NOT IN (SELECT item_id FROM item_factors))
UNION ALL SELECT 'factor_items_not_in_catalog', (SELECT count(*) FROM item_factors WHERE item_id NOT IN (SELECT item_id FROM cat))
UNION ALL SELECT 'rating_users_with_factors', (SELECT count(*) FROM ru WHERE user_id IN (SELECT user_id FROM user_factors))
UNION ALL SELECT 'rating_users_without_factors', (SELECT count(*) FROM ru WHERE user_id NOT IN (SELECT user_id FROM user_factors))
"""

MODEL_SAVE_LOAD_ROUNDTRIP_SQL = """
SELECT 'user' AS side, user_id AS id, features FROM user_factors
UNION ALL SELECT 'item', item_id, features FROM item_factors
"""

EVALUATE_SAVED_MODEL_ON_UPLOADS_SQL = f"""
SELECT sqrt(avg(power(rating - prediction, 2))) AS rmse, count(prediction) AS n_scored, count(*) AS n_rows
FROM (SELECT u.rating, {DOT_SQL} AS prediction
      FROM ({ACCEPTED_UPLOADS_SQL}) u
      LEFT JOIN user_factors uf ON uf.user_id = u.user_id
      LEFT JOIN item_factors itf ON itf.item_id = u.item_id
      WHERE NOT (CAST(u.rating AS VARCHAR) = 'nan')) s
"""


def model_from_tables(spark: SparkSession, data_dir: str) -> FactorModel:
    """The saved model held as the data folder's two factor tables."""
    return FactorModel(tables.user_factors(spark, data_dir), tables.item_factors(spark, data_dir),
                       tables.factor_rank(spark, data_dir))


def open_model(spark: SparkSession, data_dir: str, model_dir: str | None) -> FactorModel:
    """The model saved in ``model_dir``, or without one that of the data folder's tables."""
    return model_store.load_model(spark, model_dir) if model_dir else model_from_tables(spark, data_dir)


def _item_bound(spark: SparkSession, data_dir: str, model_dir: str | None) -> int | None:
    """Rows of the model's item factors; None leaves the count to the join."""
    return None if model_dir else tables.row_count(spark, data_dir, "item_factors")


def _cohort(spark: SparkSession, data_dir: str):
    up = common.uploads(spark, data_dir)
    return up, up.select("user_id").distinct()


def _cohort_rated_pairs(spark: SparkSession, data_dir: str, up: DataFrame, cohort: DataFrame) -> DataFrame:
    history = restrict_to_keys(common.ratings(spark, data_dir, ("user_id", "item_id")),
                               cohort, "user_id")
    return history.unionByName(up.select("user_id", "item_id"))


def _catalog_factors(spark: SparkSession, data_dir: str, model: FactorModel | None) -> DataFrame:
    ids = common.catalog_ids(spark, data_dir)
    if model is None:
        return ids.withColumn("features", F.lit(None).cast("array<float>"))
    return ids.join(bounded_broadcast(model.item_factors.select("item_id", "features")), "item_id", "left")


def _cohort_users(spark: SparkSession, data_dir: str, model: FactorModel | None) -> DataFrame:
    """Cohort users with their factors (may be null) and rated catalog movies."""
    up, cohort = _cohort(spark, data_dir)
    rated = cs.rated_catalog_lists(_cohort_rated_pairs(spark, data_dir, up, cohort),
                                   common.catalog_ids(spark, data_dir),
                                   common.catalog_bound(spark, data_dir))
    users = cohort
    if model is not None:
        feats = restrict_to_keys(model.user_factors.select("user_id", "features"), cohort, "user_id")
        users = users.join(feats, "user_id", "left")
    else:
        users = users.withColumn("features", F.lit(None).cast("array<float>"))
    return cs.spread_users(users.join(rated, "user_id", "left"))


def score_rating_pairs(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Model score of every distinct (user, item) pair of the history that has one."""
    pairs = common.ratings(spark, data_dir, ("user_id", "item_id")).distinct()
    m = open_model(spark, data_dir, model_dir)
    return predict(pairs, m.user_factors, m.item_factors, rank=m.rank,
                   item_bound=_item_bound(spark, data_dir, model_dir))


def _holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_holdout(common.combined_split_rows(spark, data_dir)).where("NOT is_train")


def holdout_predictions(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Each scorable holdout row once: user_id, item_id, rating, prediction."""
    m = open_model(spark, data_dir, model_dir)
    rows = _holdout_rows(spark, data_dir).select("user_id", "item_id", "rating")
    return predict(rows, m.user_factors, m.item_factors, rank=m.rank,
                   item_bound=_item_bound(spark, data_dir, model_dir))


def holdout_rmse_saved_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """RMSE of the saved model on the holdout side: rmse, n_scored, n_test."""
    return evaluate(_holdout_rows(spark, data_dir), open_model(spark, data_dir, model_dir),
                    item_bound=_item_bound(spark, data_dir, model_dir))


def holdout_rmse_by_activity(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Saved-model holdout RMSE per bucket of user history size.

    A user's history size is its number of rows in the rating history (any
    value); buckets are powers of two, ``bucket_min`` being the smallest size
    in the bucket (users with no history form bucket 0).  Columns:
    bucket_min, n_users, n_test, n_scored, rmse (null when nothing scored).
    Shows whether light users, about whom the model knows little, lose
    accuracy.
    """
    m = open_model(spark, data_dir, model_dir)
    holdout = _holdout_rows(spark, data_dir).select("user_id", "item_id", "rating")
    sizes = common.ratings(spark, data_dir, ("user_id",)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("history"))
    items = bounded_broadcast(m.item_factors.select("item_id", F.col("features").alias("_iv")),
                              bound=_item_bound(spark, data_dir, model_dir))
    scored = (holdout.join(m.user_factors.select("user_id", F.col("features").alias("_uv")), "user_id", "left")
              .join(sizes, "user_id", "left")
              .join(items, "item_id", "left")
              .select("user_id", "rating", dot("_uv", "_iv", m.rank).alias("prediction"),
                      F.coalesce("history", F.lit(0)).alias("history")))
    # Largest power of two not above the size, from its binary digit count
    # (exact, unlike a floating-point log2).
    bucket = F.expr("CASE WHEN history > 0 "
                    "THEN shiftleft(CAST(1 AS BIGINT), length(bin(history)) - 1) ELSE 0 END")
    err2 = F.pow(F.col("rating") - F.col("prediction"), 2)
    # Per (bucket, user) first, then per bucket: distinct users without an
    # expanded distinct aggregate, and a hot user reduced map-side.
    per_user = scored.withColumn("bucket_min", bucket).groupBy("bucket_min", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("prediction").alias("s"), F.sum(err2).alias("e"))
    return per_user.groupBy("bucket_min").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("n").alias("n_test"),
        F.sum("s").alias("n_scored"),
        F.sqrt(F.sum("e") / F.sum("s")).alias("rmse"))


def rated_pairs_of_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, item) pairs that uploading users rated, in history or uploads."""
    up, cohort = _cohort(spark, data_dir)
    return _cohort_rated_pairs(spark, data_dir, up, cohort).distinct()


def candidate_pairs_unrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (uploading user, catalog movie) pair the user has not rated."""
    users = _cohort_users(spark, data_dir, None)
    return cs.score_against_catalog(users, _catalog_factors(spark, data_dir, None), "pairs",
                                    catalog_bound=common.catalog_bound(spark, data_dir))


def confident_candidate_scores(spark: SparkSession, data_dir: str, min_score: float = 3.5,
                               model_dir: str | None = None) -> DataFrame:
    """Unrated catalog candidates of uploading users scoring strictly above the cut."""
    m = open_model(spark, data_dir, model_dir)
    return cs.score_against_catalog(_cohort_users(spark, data_dir, m),
                                    _catalog_factors(spark, data_dir, m), "scores", min_score,
                                    catalog_bound=common.catalog_bound(spark, data_dir))


def recommend_with_saved_model(spark: SparkSession, data_dir: str, k: int = 10,
                               min_score: float = 3.5,
                               model_dir: str | None = None, margin: float = 0.0) -> DataFrame:
    """Top-k unrated catalog movies per uploading user, above the cut, with titles.

    With a ``margin`` also those predicted at most that much below the k-th.
    """
    m = open_model(spark, data_dir, model_dir)
    top = cs.score_against_catalog(_cohort_users(spark, data_dir, m),
                                   _catalog_factors(spark, data_dir, m), "top", min_score, k,
                                   catalog_bound=common.catalog_bound(spark, data_dir), margin=margin)
    return common.with_titles(spark, data_dir, top)


def recommend_with_saved_model_job(spark: SparkSession, data_dir: str, out_csv: str,
                                   k: int = 10, min_score: float = 3.5, model_dir: str | None = None) -> str:
    """Write the cohort's recommendations as CSV (header; title and score per line)."""
    return sinks.write_recommendations_csv(
        recommend_with_saved_model(spark, data_dir, k, min_score, model_dir), out_csv)


def top_items(spark: SparkSession, data_dir: str, k: int = 10, model_dir: str | None = None) -> DataFrame:
    """The k best confident candidate scores over all uploading users.

    Order: prediction descending, then smaller item id, then smaller user id.
    """
    m = open_model(spark, data_dir, model_dir)
    # The k best of all are among the k best of their users.
    best = cs.score_against_catalog(_cohort_users(spark, data_dir, m), _catalog_factors(spark, data_dir, m),
                                    "top", k=k, catalog_bound=common.catalog_bound(spark, data_dir))
    return ranking.top_items(best.drop("position"), k, then_by=("user_id",)).select(
        "position", "user_id", "item_id", "prediction")


def write_recommendations(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the uploaders' recommendations as CSV and return the file read back."""
    target = path or work_path(spark, "recommendations-csv")
    sinks.write_recommendations_csv(recommend_with_saved_model(spark, data_dir), target)
    return sinks.read_recommendations_csv(spark, target)


def recommend_for_all_users(spark: SparkSession, data_dir: str, k: int = 10,
                            min_score: float = 3.5,
                            model_dir: str | None = None) -> DataFrame:
    """Top-k unrated catalog movies above the cut for every user with factors."""
    m = open_model(spark, data_dir, model_dir)
    rated = cs.rated_catalog_lists(common.ratings(spark, data_dir, ("user_id", "item_id")),
                                   common.catalog_ids(spark, data_dir),
                                   common.catalog_bound(spark, data_dir))
    # Hash-partitioning the factors by user is the shuffle a join with the
    # rated lists needs anyway; it also spreads the scoring of a small factor
    # table over all cores when the lists are broadcast instead.
    users = (m.user_factors.select("user_id", "features").repartition("user_id")
             .join(rated, "user_id", "left"))
    return cs.score_against_catalog(users, _catalog_factors(spark, data_dir, m), "top", min_score, k,
                                    catalog_bound=common.catalog_bound(spark, data_dir), user_factors=m.user_factors)


def recommend_for_all_users_job(spark: SparkSession, data_dir: str, out: str, k: int = 10) -> str:
    """Write the all-user recommendation table."""
    return sinks.write_table(recommend_for_all_users(spark, data_dir, k), out)


def candidate_counts_per_user(spark: SparkSession, data_dir: str, min_score: float = 3.5,
                              model_dir: str | None = None) -> DataFrame:
    """Per uploading user: catalog size, rated, candidates, scorable and confident counts."""
    m = open_model(spark, data_dir, model_dir)
    return cs.score_against_catalog(_cohort_users(spark, data_dir, m),
                                    _catalog_factors(spark, data_dir, m), "counts", min_score,
                                    catalog_bound=common.catalog_bound(spark, data_dir))


def model_factor_coverage(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """How much of the catalog and of the rating users the model covers, as ``metric, n``."""
    m = open_model(spark, data_dir, model_dir)
    cat_ids = common.catalog_ids(spark, data_dir).withColumn("_in_catalog", F.lit(True))
    item_ids = m.item_factors.select("item_id").withColumn("_has_factors", F.lit(True))
    items = cat_ids.join(item_ids, "item_id", "full")
    item_counts = items.agg(
        F.count_if(F.col("_in_catalog") & F.col("_has_factors").isNotNull()).alias("catalog_items_with_factors"),
        F.count_if(F.col("_in_catalog") & F.col("_has_factors").isNull()).alias("catalog_items_without_factors"),
        F.count_if(F.col("_in_catalog").isNull()).alias("factor_items_not_in_catalog"))
    rating_users = common.ratings(spark, data_dir, ("user_id",)).distinct()
    flagged = rating_users.join(
        m.user_factors.select("user_id").withColumn("_has_factors", F.lit(True)), "user_id", "left")
    user_counts = flagged.agg(
        F.count_if(F.col("_has_factors").isNotNull()).alias("rating_users_with_factors"),
        F.count_if(F.col("_has_factors").isNull()).alias("rating_users_without_factors"))
    users = unpivot_one_row(user_counts, ["rating_users_with_factors",
                                          "rating_users_without_factors"], key="metric")
    items_rows = unpivot_one_row(item_counts, ["catalog_items_with_factors",
                                               "catalog_items_without_factors",
                                               "factor_items_not_in_catalog"], key="metric")
    return items_rows.unionByName(users)


def model_save_load_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save the factor tables as one model folder, load it back, return its factors."""
    target = path or work_path(spark, "model-roundtrip")
    model_store.save_model(model_from_tables(spark, data_dir), target)
    return model_store.load_model(spark, target).factors()


def evaluate_saved_model_on_uploads(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """RMSE of the saved model on accepted, non-NaN uploaded ratings (null if none scored)."""
    rows = ingest.upload_ratings(common.uploads(spark, data_dir)).where(~F.isnan("rating"))
    metrics = evaluate(rows, open_model(spark, data_dir, model_dir), fail_when_empty=False,
                       item_bound=_item_bound(spark, data_dir, model_dir))
    return metrics.select("rmse", "n_scored", F.col("n_test").alias("n_rows"))
