"""Stored ratings tables: jobs write only the folders that change, and give the same rows as the queries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelrank.plans import history
from reelrank.sources import tables
from reelrank.sources.rating_store import remove_from_table, stored_ratings, write_batch

from conftest import assert_same_rows

RATINGS = "user_id long, item_id long, rating double, ts long"


def files(table):
    """Data files by folder."""
    found = {}
    for folder, _, names in os.walk(table):
        parts = {n for n in names if n.endswith(".parquet")}
        if parts:
            found[os.path.relpath(folder, table)] = parts
    return found


def rows(spark, table):
    return stored_ratings(spark, table).select("user_id", "item_id", "rating", "ts").collect()


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "ratings")
    made = [(u, i, 1.0 + i % 4, 100 + i) for u in range(60) for i in range(5)] + [(7, 1, float("nan"), 5)] * 2
    write_batch(spark.createDataFrame(made, RATINGS), path, "history", buckets=16)
    return path


def test_a_removal_rewrites_only_the_buckets_of_its_ratings(spark, table):
    before, old = files(table), rows(spark, table)
    unwanted = spark.createDataFrame([(7, 1, float("nan")), (7, 2, 3.0), (7, 3, 0.5), (999, 1, 2.0)] * 2, "user_id long, item_id long, rating double")
    assert remove_from_table(spark, table, unwanted) == 1
    after = files(table)
    assert sum(before[k] != after[k] for k in before) == 1 and before.keys() == after.keys()
    assert_same_rows(rows(spark, table), [r for r in old if not (r.user_id == 7 and (r.item_id == 2 or r.rating != r.rating))])
    assert remove_from_table(spark, table, unwanted) == 0 and files(table) == after


def test_buckets_may_end_up_empty(spark, table):
    everyone = stored_ratings(spark, table).where("user_id < 50")
    remove_from_table(spark, table, everyone)
    assert {r.user_id for r in rows(spark, table)} == set(range(50, 60))


def test_a_batch_adds_only_its_rows_and_replaces_itself(spark, table):
    before, old = files(table), rows(spark, table)
    new = [(100 + i, 1, 4.0, 7) for i in range(20)]
    for _ in range(2):
        write_batch(spark.createDataFrame(new, RATINGS), table, "day-1", buckets=4)
        assert {k: v for k, v in files(table).items() if k.startswith("batch=history")} == before
        assert_same_rows(rows(spark, table), [*old, *new])
    write_batch(spark.createDataFrame(new[:1], RATINGS), table, "day-1", buckets=4)
    assert_same_rows(rows(spark, table), [*old, *new[:1]])


def test_a_write_stopped_halfway_leaves_the_table(spark, table):
    before, old = files(table), rows(spark, table)
    broken = spark.range(40).select(F.col("id").alias("user_id"), F.lit(1).cast("long").alias("item_id"),
                                    F.when(F.col("id") > 35, F.raise_error(F.lit("stopped"))).otherwise(2.0).cast("double").alias("rating"),
                                    F.lit(5).cast("long").alias("ts"))
    with pytest.raises(Exception, match="stopped"):
        write_batch(broken, table, "history", buckets=16)
    with pytest.raises(Exception, match="stopped"):
        remove_from_table(spark, table, broken)
    assert files(table) == before
    assert_same_rows(rows(spark, table), old)


def test_jobs_give_the_rows_of_their_queries(spark, odd_dir, tmp_path):
    appended, cleaned, current = (str(tmp_path / n) for n in ("appended", "cleaned", "current"))
    for _ in range(2):
        history.append_uploaded_ratings_job(spark, odd_dir, appended)
        assert_same_rows(rows(spark, appended), history.append_uploaded_ratings(spark, odd_dir).collect())
        history.apply_rating_removals_job(spark, odd_dir, cleaned)
        assert_same_rows(rows(spark, cleaned), history.apply_rating_removals(spark, odd_dir).collect())
        history.upsert_uploaded_ratings_job(spark, odd_dir, current)
        assert_same_rows(rows(spark, current), history.upsert_uploaded_ratings(spark, odd_dir).collect())
    assert tables.ratings(spark, odd_dir).count() > 0
