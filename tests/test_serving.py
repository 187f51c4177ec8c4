"""Which model is served, and what is counted on the way."""

from __future__ import annotations

import math

import pytest

from conftest import duckdb_rows
from reelrank.plans import common, reports
from reelrank.plans.common import DOT_SQL, SPLIT_SQL
from reelrank.plans.serving import choose_model_to_serve, compare_models
from reelrank.sources.model_store import FactorModel, load_model


def _model(spark, users, items):
    return FactorModel(spark.createDataFrame(users, "user_id long, features array<float>"),
                       spark.createDataFrame(items, "item_id long, features array<float>"), 1)


def test_models_are_compared_on_rows_that_all_can_score(spark):
    holdout = spark.createDataFrame([(1, 1, 4.0), (1, 1, 4.0), (1, 2, 5.0), (2, 1, 3.0)], "user_id long, item_id long, rating double")
    old = _model(spark, [(1, [1.0]), (2, [1.0])], [(1, [3.0])])
    new = _model(spark, [(1, [1.0])], [(1, [5.0]), (2, [5.0])])
    rows = [tuple(r) for r in compare_models(holdout, {"old": old, "new": new}).collect()]
    assert rows == [("old", 4, 3, 2, 1.0, True), ("new", 4, 3, 2, 1.0, False)]
    with pytest.raises(ValueError):
        compare_models(holdout, {"old": old, "new": _model(spark, [(9, [1.0])], [(1, [1.0])])})


def test_counts_taken_while_writing_agree_with_the_report(spark, small_dir):
    _, counts = common.counted_split(spark, small_dir)
    report = {r.stage: r.n for r in reports.stage_counts(spark, small_dir).collect()}
    assert len(counts) == 4 and counts == {stage: report[stage] for stage in counts}


def test_best_model_is_saved(spark, small_dir, tmp_path):
    rows = {r.model: r for r in choose_model_to_serve(spark, small_dir, str(tmp_path / "served")).collect()}
    [(n_test, n_scored)] = duckdb_rows(small_dir, f"""
        SELECT count(*), count({DOT_SQL}) FROM ({SPLIT_SQL}) s
        LEFT JOIN user_factors uf USING (user_id) LEFT JOIN item_factors itf ON itf.item_id = s.item_id WHERE NOT is_train""")
    assert list(rows) == ["saved", "search", "final"] and (rows["saved"].n_test, rows["saved"].n_scored) == (n_test, n_scored)
    assert all(math.isfinite(r.rmse) for r in rows.values()) and sum(r.is_served for r in rows.values()) == 1
    assert load_model(spark, str(tmp_path / "served")).item_factors.count() > 0
