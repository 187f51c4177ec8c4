"""Physical plans keep the properties the jobs rely on at scale.

These tests read ``explain`` output: filters reach the Parquet scan, scans
read only the needed columns, no job plans a cartesian product or a nested
loop join, aggregates combine map-side before every shuffle, and only sides
with a proven size bound are broadcast.
"""

from __future__ import annotations

import inspect
import io
from contextlib import redirect_stdout

import pytest

from reelrank.operators import history as hist
from reelrank.operators.joins import bounded_broadcast
from reelrank.plans import catalog, history, reports, saved_model


def plan_text(df, mode="formatted") -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_liked_cut_reaches_the_scan(spark, small_dir):
    text = plan_text(history.liked_ratings(spark, small_dir))
    assert "GreaterThanOrEqual(rating,3.5)" in text


def test_daily_counts_read_two_columns(spark, small_dir):
    text = plan_text(reports.daily_rating_counts(spark, small_dir))
    assert "ReadSchema: struct<user_id:bigint,ts:bigint>" in text
    assert "GreaterThanOrEqual(ts,1356998400)" in text


LAZY_JOBS = [fn for module in (history, catalog, reports, saved_model)
             for name, fn in inspect.getmembers(module, inspect.isfunction)
             if fn.__module__ == module.__name__ and not name.startswith("_")
             and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
             and inspect.signature(fn).return_annotation == "DataFrame"
             and name not in ("model_save_load_roundtrip",)]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda f: f.__name__)
def test_no_pairwise_joins(spark, small_dir, job):
    text = plan_text(job(spark, small_dir), "extended")
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_latest_rating_combines_before_each_shuffle(spark, small_dir):
    text = plan_text(history.latest_rating_per_pair(spark, small_dir), "extended")
    physical = text.split("== Physical Plan ==")[1]
    assert "SortAggregate" not in physical
    assert physical.count("Exchange hashpartitioning") == 2
    assert physical.count("partial_") >= 2


def test_broadcast_only_within_bound(spark):
    df = spark.range(10)
    assert "broadcast" in plan_text(bounded_broadcast(df, max_rows=100), "extended").lower()
    hinted = plan_text(bounded_broadcast(df, max_rows=100, bound=10_000), "extended")
    assert "ResolvedHint" not in hinted and "strategy=broadcast" not in hinted


def test_remove_ratings_is_an_anti_join(spark):
    history_df = spark.createDataFrame([(1, 1, 1.0, 1)], "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT")
    text = plan_text(hist.remove_ratings(history_df, history_df), "extended")
    assert "LeftAnti" in text
