"""Training, tuning, sampling and recommendation invariants.

A fit has no exact expected output, so these tests check what must hold for
any correct fit: the saved user vectors solve their normal equations, a seed
repeats a model, recommendations obey every rule, and approximations stay in
their bounds.
"""

from __future__ import annotations

import math
import os
import tempfile
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import history as hist
from reelrank.operators import training
from reelrank.operators.training import FitSettings, fit_factors, rank_sweep, split_holdout
from reelrank.plans import common, history, modeling, reports, saved_model
from reelrank.sources import tables


def check_normal_equations(factor_rows, train_rows, reg: float, tol: float = 1e-4):
    users = {r.id: np.asarray(r.features, dtype=np.float64) for r in factor_rows if r.side == "user"}
    items = {r.id: np.asarray(r.features, dtype=np.float64) for r in factor_rows if r.side == "item"}
    by_user = defaultdict(list)
    for r in train_rows:
        by_user[r.user_id].append((r.item_id, r.rating))
    assert set(by_user) == set(users)
    worst = 0.0
    for u, rated in by_user.items():
        v = np.stack([items[i] for i, _ in rated])
        y = np.array([x for _, x in rated])
        lhs = (v.T @ v + reg * len(rated) * np.eye(v.shape[1])) @ users[u]
        rhs = v.T @ y
        worst = max(worst, np.linalg.norm(lhs - rhs) / max(np.linalg.norm(rhs), 1e-12))
    assert worst < tol, worst


def test_train_and_save_model_solves_normal_equations(spark, small_dir):
    factors = modeling.train_and_save_model(spark, small_dir).collect()
    train = common.combined_split_rows(spark, small_dir).collect()
    assert {len(r.features) for r in factors} == {10}
    assert {r.id for r in factors if r.side == "item"} == {r.item_id for r in train}
    check_normal_equations(factors, train, reg=0.01)


def test_same_seed_same_model(spark, small_dir):
    a = modeling.train_and_save_model(spark, small_dir).collect()
    b = modeling.train_and_save_model(spark, small_dir).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_retrain_after_removals(spark, small_dir):
    factors = modeling.retrain_after_removals(spark, small_dir).collect()
    kept = hist.liked_ratings(history.apply_rating_removals(spark, small_dir)).collect()
    assert {r.id for r in factors if r.side == "user"} == {r.user_id for r in kept}
    assert {r.id for r in factors if r.side == "item"} == {r.item_id for r in kept}
    check_normal_equations(factors, kept, reg=0.01)


@pytest.mark.parametrize("job", [modeling.rank_search, modeling.rank_search_on_sample])
def test_rank_search_shape(spark, medium_dir, job):
    rows = sorted(job(spark, medium_dir).collect(), key=lambda r: r.position)
    assert [(r.position, r.rank) for r in rows] == [(1, 8), (2, 6), (3, 4), (4, 10)]
    assert sum(r.is_best for r in rows) == 1
    best = [r for r in rows if r.is_best][0]
    assert best.rmse == min(r.rmse for r in rows)
    assert best.position == min(r.position for r in rows if r.rmse == best.rmse)
    assert all(math.isfinite(r.rmse) and r.rmse >= 0 and 0 < r.n_scored <= r.n_test for r in rows)
    assert len({r.n_test for r in rows}) == 1


def test_build_and_evaluate_model(spark, small_dir):
    r = modeling.build_and_evaluate_model(spark, small_dir, rank=4).first()
    split = modeling.holdout_split(spark, small_dir)
    assert r.rank == 4 and r.n_test == split.where("NOT is_train").count()
    assert 0 < r.n_scored <= r.n_test and math.isfinite(r.rmse)


def test_recommend_for_new_users_rules(spark, medium_dir):
    recs = modeling.recommend_for_new_users(spark, medium_dir).collect()
    assert recs, "expected recommendations for some uploader"
    catalog = {r.item_id: r.title for r in common.catalog(spark, medium_dir).collect()}
    uploads = common.uploads(spark, medium_dir).collect()
    cohort = {r.user_id for r in uploads}
    rated = defaultdict(set)
    for r in tables.ratings(spark, medium_dir).where(F.col("user_id").isin(list(cohort))).collect():
        rated[r.user_id].add(r.item_id)
    for r in uploads:
        rated[r.user_id].add(r.item_id)
    by_user = defaultdict(list)
    for r in recs:
        by_user[r.user_id].append(r)
    for u, rows in by_user.items():
        assert u in cohort
        rows.sort(key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        keys = [(-r.prediction, r.item_id) for r in rows]
        assert keys == sorted(keys)
        for r in rows:
            assert r.prediction > 3.5 and r.item_id in catalog and r.title == catalog[r.item_id]
            assert r.item_id not in rated[u]


def test_sample_keeps_whole_users(spark, medium_dir):
    liked = common.liked(spark, medium_dir)
    sample = modeling.sample_tuning_ratings(spark, medium_dir)
    again = modeling.sample_tuning_ratings(spark, medium_dir)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    users = {r.user_id for r in sample.select("user_id").distinct().collect()}
    whole = liked.where(F.col("user_id").isin(list(users)))
    assert sample.count() == whole.count()
    n = liked.select("user_id").distinct().count()
    f = modeling.SAMPLE_FRACTION
    assert abs(len(users) - n * f) <= 4 * math.sqrt(n * f * (1 - f))


def test_approx_distinct_within_bounds(spark, medium_dir):
    approx = {r.item_id: r.approx_raters for r in reports.approx_distinct_raters_per_item(spark, medium_dir).collect()}
    exact = {r.item_id: r.n for r in tables.ratings(spark, medium_dir).groupBy("item_id")
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for item, n in exact.items():
        bound = 2 if n < 20 else 0.1 * n
        assert abs(approx[item] - n) <= bound, (item, n, approx[item])


def test_model_round_trip_is_exact(spark, small_dir):
    out = saved_model.model_save_load_roundtrip(spark, small_dir)
    users = tables.user_factors(spark, small_dir).select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "features")
    items = tables.item_factors(spark, small_dir).select(F.lit("item").alias("side"), F.col("item_id").alias("id"), "features")
    assert out.exceptAll(users.unionByName(items)).count() == 0
    assert users.unionByName(items).exceptAll(out).count() == 0


def test_rank_sweep_resumes_from_progress(spark, small_dir):
    rows = split_holdout(common.liked(spark, small_dir))
    progress = os.path.join(tempfile.mkdtemp(prefix="reelrank-sweep-"), "progress")
    settings = FitSettings(max_iter=3, reg=0.1)
    first = rank_sweep(rows, (4, 6), settings, progress_dir=progress).collect()
    # A stopped search that had finished only the first rank.
    partial = rank_sweep(rows, (4,), settings, progress_dir=progress).collect()
    resumed = rank_sweep(rows, (4, 6), settings, progress_dir=progress).collect()
    assert sorted(map(tuple, resumed)) == sorted(map(tuple, first))
    assert partial[0].rmse == first[0].rmse
    assert sorted(os.listdir(progress)) == ["position=1", "position=2"]


def test_whole_run_options(spark, small_dir):
    base = tempfile.mkdtemp(prefix="reelrank-run-")
    refit = modeling.run_recommendation(spark, small_dir, os.path.join(base, "work"), refit=True)
    assert refit["model_path"].endswith("model_all_rows")
    assert refit["recommendations"].count() >= 0
    with pytest.raises(ValueError):
        modeling.run_recommendation(spark, small_dir, os.path.join(base, "work"), max_rmse=0.0)


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.endswith(".data")}


def test_fit_keeps_no_shuffle_files_of_earlier_iterations(spark):
    rows = spark.range(400).selectExpr("id % 40 AS user_id", "id % 23 AS item_id", "CAST(1 + id % 5 AS DOUBLE) AS rating")

    def left_by(iterations: int) -> int:
        before = shuffle_files(spark)
        model = fit_factors(rows, 2, FitSettings(max_iter=iterations))
        time.sleep(2)  # Spark deletes files in the background
        left = len(shuffle_files(spark) - before)
        assert model.user_factors.count() == 40
        return left

    assert left_by(8) <= left_by(2)


def test_backtest_frees_the_models_of_earlier_years(spark, small_dir):
    def cached() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    before = cached()
    assert modeling.backtest_by_year(spark, small_dir, rank=2).count() == 7
    time.sleep(2)  # Spark frees them in the background
    assert len(cached() - before) <= 2  # the user and item vectors of one model


def test_large_fits_of_a_search_run_one_at_a_time(spark, monkeypatch):
    rows = split_holdout(spark.range(400).selectExpr(
        "id % 40 AS user_id", "id % 23 AS item_id", "CAST(1 + id % 5 AS DOUBLE) AS rating"))
    running, most, fit = [], [], training.fit_model

    def watched(*args):
        running.append(1)
        most.append(len(running))
        try:
            return fit(*args)
        finally:
            running.pop()

    monkeypatch.setattr(training, "fit_model", watched)
    small = rank_sweep(rows, (2, 3), FitSettings(max_iter=1, num_blocks=2)).collect()
    most.clear()
    monkeypatch.setattr(training, "ROWS_PER_BLOCK", 20)
    assert rank_sweep(rows, (2, 3), FitSettings(max_iter=1, num_blocks=2)).collect() == small
    assert max(most) == 1
