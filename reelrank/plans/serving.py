"""Choosing the model that is served."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot
from reelrank.operators.joins import bounded_broadcast
from reelrank.operators.training import FINAL_MAX_ITER, FINAL_REG, SEARCH_MAX_ITER, SEARCH_REG, FitSettings, fit_factors
from reelrank.plans import common
from reelrank.plans.modeling import SAVED_RANK
from reelrank.plans.saved_model import open_model
from reelrank.session import work_path
from reelrank.sources import model_store
from reelrank.sources.model_store import FactorModel

log = logging.getLogger(__name__)


def compare_models(holdout: DataFrame, models: dict[str, FactorModel]) -> DataFrame:
    """How well each model predicts the holdout rows that all of them can score.

    One row per model: model, n_test, n_scored (rows that it has both vectors
    for), n_compared, rmse over the compared rows, and is_served, true for the
    lowest error, the earlier model winning a tie.  Fails when no row can be compared.
    """
    rows = holdout.select("user_id", "item_id", "rating")
    for name, model in models.items():  # users first: their joins share one shuffle of the rows
        rows = rows.join(model.user_factors.select("user_id", F.col("features").alias(f"user_{name}")), "user_id", "left")
    for name, model in models.items():
        items = bounded_broadcast(model.item_factors.select("item_id", F.col("features").alias("_item")))
        rows = rows.join(items, "item_id", "left").withColumn(
            f"error_{name}", F.col("rating") - dot(f"user_{name}", "_item", model.rank)).drop("_item", f"user_{name}")
    errors = {name: F.col(f"error_{name}") for name in models}
    compared = F.lit(True)
    for error in errors.values():
        compared = compared & error.isNotNull()
    found = rows.agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(compared).alias("n_compared"),
        *[F.count(error).alias(f"n_{name}") for name, error in errors.items()],
        *[F.sqrt(F.avg(F.when(compared, error * error))).alias(f"rmse_{name}") for name, error in errors.items()]).first()
    if not found.n_compared:
        raise ValueError("no holdout row can be scored by every model")
    best = min(models, key=lambda name: found[f"rmse_{name}"])
    return holdout.sparkSession.createDataFrame(
        [(name, found.n_test, found[f"n_{name}"], found.n_compared, found[f"rmse_{name}"], name == best) for name in models],
        "model STRING, n_test BIGINT, n_scored BIGINT, n_compared BIGINT, rmse DOUBLE, is_served BOOLEAN")


def choose_model_to_serve(spark: SparkSession, data_dir: str, path: str | None = None,
                          model_dir: str | None = None) -> DataFrame:
    """Fit two new models on the latest ratings and serve the best of them and the saved one.

    The models are ``saved`` (in ``model_dir``, by default the factor tables of
    the data folder), ``search`` and ``final``, fitted with the settings of the
    rank search and of the final fit.  The best one is saved in ``path``
    (default: a new folder of the work folder), which stays as it is when no
    row can be compared.  Returns the rows of ``compare_models``.
    """
    rows, _ = common.counted_split(spark, data_dir)
    models = {"saved": open_model(spark, data_dir, model_dir)}
    for name, settings in (("search", FitSettings(max_iter=SEARCH_MAX_ITER, reg=SEARCH_REG)),
                           ("final", FitSettings(max_iter=FINAL_MAX_ITER, reg=FINAL_REG))):
        fitted = work_path(spark, f"model-{name}")
        model_store.save_model(fit_factors(rows.where("is_train"), SAVED_RANK, settings), fitted)
        models[name] = model_store.load_model(spark, fitted)
    report = compare_models(rows.where("NOT is_train"), models)
    best = report.where("is_served").first()["model"]
    if best != "saved" or path is None or path != model_dir:  # a model that is served already stays in place
        path = model_store.save_model(models[best], path or work_path(spark, "served-model"))
    log.info("serving model %s from %s", best, path)
    return report
