"""Jobs that split, tune, train, evaluate and save models, and the whole run.

The history is cut at 3.5 before training and testing; uploaded ratings
bypass the cut.  Every split is the seeded pair hash of
``functions.split.holdout_is_train``, so all ranks are judged on one split
and a run repeats exactly under the same seed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.split import user_in_sample
from reelrank.operators import candidates as candidate_ops
from reelrank.operators import catalog_scoring as cs
from reelrank.operators import training as training_ops
from reelrank.operators import history as hist
from reelrank.operators import ingest
from reelrank.operators.joins import bounded_broadcast, restrict_to_keys
from reelrank.operators.scoring import predict
from reelrank.operators.stats import SPAN_END, SPAN_START
from reelrank.operators.training import (
    FINAL_MAX_ITER, FINAL_REG, SEARCH_MAX_ITER, SEARCH_RANKS, SEARCH_REG, FitSettings,
    build_model, fit_factors, rank_sweep, split_holdout)
from reelrank.plans import common
from reelrank.plans.common import SPLIT_SQL
from reelrank.session import exists, free_unused, work_path
from reelrank.sources import model_store, sinks, tables

SAMPLE_FRACTION = 0.02
SAMPLE_SEED = 7
SAVED_RANK = 10

# Reference SQL (DuckDB, tables as views) stating what each job returns.
HOLDOUT_SPLIT_SQL = SPLIT_SQL

HOLDOUT_PAIRS_SQL = f"SELECT DISTINCT user_id, item_id FROM ({SPLIT_SQL}) s WHERE NOT is_train"

BASELINE_MEAN_RMSE_SQL = f"""
WITH s AS ({SPLIT_SQL}), m AS (SELECT avg(rating) AS train_mean FROM s WHERE is_train)
SELECT (SELECT train_mean FROM m) AS train_mean,
       sqrt(avg(power(rating - (SELECT train_mean FROM m), 2))) AS rmse, count(*) AS n_test
FROM s WHERE NOT is_train
"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked history plus non-NaN uploads, each row with its ``is_train`` side."""
    return split_holdout(common.combined_split_rows(spark, data_dir))


def baseline_mean_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of always predicting the training mean: train_mean, rmse, n_test."""
    rows = holdout_split(spark, data_dir)
    mean = rows.where("is_train").agg(F.avg("rating")).scalar()
    test = rows.where("NOT is_train")
    return test.agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - mean, 2))).alias("rmse"),
        F.count(F.lit(1)).alias("n_test")).select(mean.alias("train_mean"), "rmse", "n_test")


def sample_tuning_ratings(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION,
                          seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded sample of users (chance ``fraction`` each) with all their liked ratings."""
    return common.liked(spark, data_dir).where(user_in_sample("user_id", fraction, seed))


def _search(rows: DataFrame, ranks=SEARCH_RANKS, parallelism: int = 4,
            progress_dir: str | None = None) -> DataFrame:
    return rank_sweep(split_holdout(rows), ranks,
                      FitSettings(max_iter=SEARCH_MAX_ITER, reg=SEARCH_REG), parallelism,
                      progress_dir)


def rank_search(spark: SparkSession, data_dir: str, ranks=SEARCH_RANKS) -> DataFrame:
    """Holdout RMSE of ranks 8, 6, 4, 10 on the liked history; one row is_best."""
    return _search(common.liked(spark, data_dir), ranks)


def rank_search_on_sample(spark: SparkSession, data_dir: str, ranks=SEARCH_RANKS) -> DataFrame:
    """The rank search on a small seeded user sample of the liked history."""
    return _search(sample_tuning_ratings(spark, data_dir), ranks)


def _best_rank(sweep: DataFrame) -> int:
    return int(sweep.where("is_best").first()["rank"])


def holdout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, item) pairs on the holdout side of the split."""
    return candidate_ops.holdout_pairs(holdout_split(spark, data_dir).where("NOT is_train"))


def best_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning rank of the rank search and its RMSE: rank, rmse."""
    return training_ops.best_rank(rank_search(spark, data_dir))


def build_and_evaluate_model(spark: SparkSession, data_dir: str, rank: int | None = None) -> DataFrame:
    """Fit on the training side (20 iterations, reg 0.01) and report holdout RMSE.

    ``rank`` defaults to the winner of ``rank_search``.
    """
    chosen = rank if rank is not None else _best_rank(rank_search(spark, data_dir))
    _, metrics = build_model(holdout_split(spark, data_dir), chosen)
    return metrics


def fit_and_save(rows: DataFrame, path: str, rank: int = SAVED_RANK) -> DataFrame:
    """Fit on all ``rows`` with the final settings, save the model in ``path`` and return the factors loaded from there."""
    model = fit_factors(rows, rank, FitSettings(max_iter=FINAL_MAX_ITER, reg=FINAL_REG))
    model_store.save_model(model, path)
    return model_store.load_model(rows.sparkSession, path).factors()


def train_and_save_model(spark: SparkSession, data_dir: str, path: str | None = None,
                         rank: int = SAVED_RANK) -> DataFrame:
    """Fit on all liked history plus uploads, save the model, return its factors."""
    rows = common.combined_split_rows(spark, data_dir)
    return fit_and_save(rows, path or work_path(spark, "model"), rank)


def backtest_by_year(spark: SparkSession, data_dir: str, rank: int = SAVED_RANK) -> DataFrame:
    """Train on all earlier years and test on the next, for each UTC year with liked ratings.

    Columns: year, n_train, n_test, n_scored (user and movie both seen in
    training), rmse, and mean_rmse, the error of predicting the training mean
    for the same rows.  The years are few; each costs one fit.
    """
    year = F.year(F.expr("date_from_unix_date(CAST(floor(ts / 86400) AS INT))"))
    rows = common.liked(spark, data_dir).where(F.col("ts").between(SPAN_START, SPAN_END)).withColumn("year", year)
    years = sorted(r.year for r in rows.select("year").distinct().collect())

    def backtest(tested: int) -> tuple:
        train = rows.where(F.col("year") < tested)
        n_train, mean = train.agg(F.count(F.lit(1)), F.avg("rating")).first()
        model = fit_factors(train, rank, FitSettings(max_iter=FINAL_MAX_ITER, reg=FINAL_REG))
        test = rows.where(F.col("year") == tested).select("user_id", "item_id", "rating")
        scored = predict(test, model.user_factors, model.item_factors)
        n_scored, rmse, mean_rmse = scored.agg(
            F.count(F.lit(1)), F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))),
            F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2)))).first()
        return tested, n_train, test.count(), n_scored, rmse, mean_rmse

    found = []
    for tested in years[1:]:
        found.append(backtest(tested))
        free_unused(spark)
    return spark.createDataFrame(
        found, "year INT, n_train BIGINT, n_test BIGINT, n_scored BIGINT, rmse DOUBLE, mean_rmse DOUBLE")


def retrain_after_removals(spark: SparkSession, data_dir: str, path: str | None = None,
                           rank: int = SAVED_RANK) -> DataFrame:
    """Apply removal requests, refit on the liked rest, save, return the factors."""
    kept = hist.remove_ratings(tables.ratings(spark, data_dir), tables.rating_removals(spark, data_dir))
    return fit_and_save(hist.liked_ratings(kept), path or work_path(spark, "model"), rank)


def retrain_after_removals_job(spark: SparkSession, data_dir: str, ratings_out: str,
                               model_out: str, rank: int = SAVED_RANK) -> dict:
    """Rewrite the history without removed rows, then refit and save the model."""
    kept = hist.remove_ratings(tables.ratings(spark, data_dir), tables.rating_removals(spark, data_dir))
    sinks.write_table(kept, ratings_out)
    cleaned = spark.read.schema(tables.RATINGS_SCHEMA).parquet(ratings_out)
    fit_and_save(hist.liked_ratings(cleaned), model_out, rank)
    return {"ratings": ratings_out, "model": model_out}


def recommend_for_new_users(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            k: int = 10, min_score: float = 3.5) -> DataFrame:
    """The whole run; returns the recommendations (see ``run_recommendation``)."""
    result = run_recommendation(spark, data_dir, work_dir or work_path(spark, "run"),
                                k=k, min_score=min_score)
    return result["recommendations"]


def _fit_key(spark: SparkSession, data_dir: str, ranks, tuning_dir: str | None = None) -> str:
    """A name for a fit's settings and input; another name means another fit."""
    inputs = [tables.table_state(spark, data_dir, name) for name in ("ratings", "rating_files")]
    if tuning_dir:
        inputs.append(tables.table_state(spark, tuning_dir, "ratings"))
    settings = (tuple(ranks), SEARCH_MAX_ITER, SEARCH_REG, FINAL_MAX_ITER, FINAL_REG)
    return hashlib.sha256(repr((settings, inputs)).encode()).hexdigest()[:16]


def run_recommendation(spark: SparkSession, data_dir: str, work_dir: str, out_csv: str | None = None,
                       k: int = 10, min_score: float = 3.5, ranks=SEARCH_RANKS,
                       refit: bool = False, max_rmse: float | None = None,
                       tuning_dir: str | None = None) -> dict:
    """Tune, train, evaluate and recommend ten movies per uploading user.

    1. pick the rank on the liked history (ranks 8, 6, 4, 10; 10 iterations,
       reg 0.1; one split);
    2. append accepted uploads, split 60/40, fit the chosen rank on the
       training side (20 iterations, reg 0.01) and report its holdout RMSE;
    3. per uploading user, rank unrated catalog movies by the model's score,
       keep those strictly above ``min_score``, the best ``k`` with titles.

    Every stage writes its result under ``work_dir`` (rank search, model,
    metrics), in a folder for the fit's settings and the state of its input
    tables.  Rerunning with the same ``work_dir`` after a stop reuses the
    finished stages; other settings or changed input fit anew.  Returns the result DataFrames and
    paths; with ``out_csv`` the recommendations are also written as CSV.

    ``max_rmse`` makes the run fail when even the best rank's search RMSE is
    not below it.  ``refit`` serves recommendations from a second fit of the
    chosen rank on all rows (training and holdout side); the reported RMSE
    stays that of the training-side fit.  ``tuning_dir`` is a folder with a smaller
    ``ratings`` table to pick the rank on, which saves a large run four full fits.
    """
    base = f"{work_dir.rstrip('/')}/{_fit_key(spark, data_dir, ranks, tuning_dir)}"
    search_path, model_path, metrics_path = f"{base}/rank_search", f"{base}/model", f"{base}/metrics"
    if not exists(spark, f"{search_path}/_SUCCESS"):
        sweep = _search(common.liked(spark, tuning_dir or data_dir), ranks,
                        progress_dir=f"{base}/rank_search_progress")
        sinks.write_table(sweep, search_path)
    sweep = spark.read.parquet(search_path)
    rank = _best_rank(sweep)
    if max_rmse is not None:
        best_rmse = float(sweep.where("is_best").first()["rmse"])
        if not best_rmse < max_rmse:
            raise ValueError(f"best search RMSE {best_rmse:.4f} (rank {rank}) is not below {max_rmse}")
    if not exists(spark, f"{model_path}/item_factors/_SUCCESS") or not exists(spark, f"{metrics_path}/_SUCCESS"):
        model, metrics = build_model(holdout_split(spark, data_dir), rank)
        model_store.save_model(model, model_path)
        sinks.write_table(metrics, metrics_path)
        del model
        free_unused(spark)
    metrics = spark.read.parquet(metrics_path)
    if refit:
        model_path = f"{base}/model_all_rows"
        if not exists(spark, f"{model_path}/item_factors/_SUCCESS"):
            full = fit_factors(holdout_split(spark, data_dir), rank,
                               FitSettings(max_iter=FINAL_MAX_ITER, reg=FINAL_REG))
            model_store.save_model(full, model_path)
            del full
            free_unused(spark)
    model = model_store.load_model(spark, model_path)

    # Uploads and the cohort are small next to the history and are used by
    # several size checks and joins below, so they are computed once.
    up = common.uploads(spark, data_dir).select("user_id", "item_id").cache()
    cohort = up.select("user_id").distinct().cache()
    cat_bound = common.catalog_bound(spark, data_dir)
    history = restrict_to_keys(common.ratings(spark, data_dir, ("user_id", "item_id")),
                               cohort, "user_id")
    rated = cs.rated_catalog_lists(history.unionByName(up.select("user_id", "item_id")),
                                   common.catalog_ids(spark, data_dir), cat_bound)
    feats = restrict_to_keys(model.user_factors, cohort, "user_id")
    users = cs.spread_users(cohort.join(feats, "user_id", "left").join(rated, "user_id", "left"))
    # The fitted model has a vector only for items in training rows, at most
    # the history's distinct items; the catalog side bounds what is scored.
    catalog = common.catalog(spark, data_dir)
    catalog_factors = catalog.select("item_id").join(model.item_factors, "item_id", "left")
    top = cs.score_against_catalog(users, catalog_factors, "top", min_score, k,
                                   catalog_bound=cat_bound)
    titles = bounded_broadcast(catalog.select("item_id", "title"), bound=cat_bound)
    recs = (top.join(titles, "item_id", "inner")
            .select("user_id", "position", "item_id", "title", "prediction"))
    if out_csv:
        sinks.write_recommendations_csv(recs, out_csv)
    return {"recommendations": recs, "rank_search": sweep, "metrics": metrics,
            "model_path": model_path, "rank": rank}


def ingest_then_recommend_job(spark: SparkSession, data_dir: str, work_dir: str, out_csv: str) -> dict:
    """Entry point of the whole run: paths in, recommendations CSV out."""
    result = run_recommendation(spark, data_dir, work_dir, out_csv=out_csv)
    rejected = ingest.rejected_files(tables.rating_files(spark, data_dir))
    sinks.write_table(rejected, f"{work_dir.rstrip('/')}/rejected_files")
    return result
