"""Jobs stay exact when one row, one user or one movie holds a third of the data."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelrank.plans import history, reports, saved_model
from reelrank.plans.oracles import oracle_queries
from reelrank.sources import tables

from conftest import TABLES, assert_same_rows, duckdb_rows


@pytest.fixture(scope="module")
def skewed_dir(spark, small_dir):
    """The small tables, with ratings extended by three hot groups.

    One exact row repeated, one user and one movie each add about a third of
    the original row count (the extra rows are made up for the test).
    """
    dst = tempfile.mkdtemp(prefix="reelrank-skew-")
    for name in TABLES:
        if name != "ratings":
            tables.read_table(spark, small_dir, name).write.parquet(os.path.join(dst, f"{name}.parquet"))
    ratings = tables.read_table(spark, small_dir, "ratings")
    n = ratings.count()
    hot_row = spark.range(n // 3).select(F.lit(7).cast("bigint").alias("user_id"),
                                         F.lit(3).cast("bigint").alias("item_id"),
                                         F.lit(4.5).alias("rating"),
                                         F.lit(1500000000).cast("bigint").alias("ts"))
    hot_user = spark.range(n // 3).select(F.lit(8).cast("bigint").alias("user_id"),
                                          (F.col("id") % 500).alias("item_id"),
                                          ((F.col("id") % 10 + 1) / 2).alias("rating"),
                                          (1400000000 + F.col("id")).alias("ts"))
    hot_item = spark.range(n // 3).select((100000 + F.col("id")).alias("user_id"),
                                          F.lit(5).cast("bigint").alias("item_id"),
                                          ((F.col("id") % 10 + 1) / 2).alias("rating"),
                                          (1450000000 + F.col("id")).alias("ts"))
    ratings.unionByName(hot_row).unionByName(hot_user).unionByName(hot_item) \
        .write.parquet(os.path.join(dst, "ratings.parquet"))
    return dst


JOBS = {
    "latest_rating_per_pair": history.latest_rating_per_pair,
    "apply_rating_removals": history.apply_rating_removals,
    "rating_quality_report": reports.rating_quality_report,
    "user_activity_stats": reports.user_activity_stats,
    "item_rating_stats": reports.item_rating_stats,
    "daily_rating_counts": reports.daily_rating_counts,
    "orphan_item_ratings": reports.orphan_item_ratings,
    "score_rating_pairs": saved_model.score_rating_pairs,
    "ratings_by_item": reports.ratings_by_item,
    "recommend_for_all_users": saved_model.recommend_for_all_users,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_exact_under_skew(spark, skewed_dir, name):
    expected = duckdb_rows(skewed_dir, oracle_queries()[name])
    assert_same_rows(JOBS[name](spark, skewed_dir).collect(), expected)


def test_uploaders_are_scored_in_several_tasks(spark, medium_dir):
    pairs = saved_model.candidate_pairs_unrated(spark, medium_dir)
    by_task = pairs.groupBy(F.spark_partition_id().alias("task")).agg(F.countDistinct("user_id").alias("users")).collect()
    assert len(by_task) > 1, by_task
