"""Jobs that write their results: tables, CSV files and models land intact."""

from __future__ import annotations

import os
import tempfile

import pytest

from reelrank.operators.training import blocks_for
from reelrank.plans import catalog, history, modeling
from reelrank.sources import model_store, tables

from conftest import assert_same_rows


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="reelrank-job-"), name)


def test_ingest_job_is_rerun_safe_and_records_rejections(spark, odd_dir):
    out_ratings, out_rejected = fresh("ratings"), fresh("rejected")
    want = history.ingest_rating_files(spark, odd_dir).select("user_id", "item_id", "rating", "ts").collect()
    for _ in range(2):
        history.ingest_rating_files_job(spark, odd_dir, out_ratings, out_rejected)
        got = spark.read.parquet(out_ratings).drop("upload_date", "file_name").collect()
        assert_same_rows(got, want)
    assert_same_rows(spark.read.parquet(out_rejected).collect(),
                     history.rejected_upload_files(spark, odd_dir).collect())


def test_ingest_keeps_other_files_of_the_same_day(spark):
    table = fresh("ratings")
    for name, user in (("a.csv", 1), ("b.csv", 2), ("b.csv", 3)):
        folder = fresh("tables")
        spark.sql(f"""SELECT '{name}' AS file_name, line_no, line, TIMESTAMP'2020-01-02 03:04:05' AS uploaded_at
                      FROM VALUES (1, 'userId,movieId,rating,timestamp'), (2, '{user},7,4.0,1400000000') AS t(line_no, line)
                      """).write.parquet(f"{folder}/rating_files.parquet")
        history.ingest_rating_files_job(spark, folder, table, fresh("rejected"))
    assert {(r.file_name, r.user_id) for r in spark.read.parquet(table).collect()} == {("a.csv", 1), ("b.csv", 3)}


def test_a_file_that_turns_bad_loses_its_rows(spark):
    table = fresh("ratings")
    for rating in ("4.0", "x"):
        folder = fresh("tables")
        spark.sql(f"""SELECT 'a.csv' AS file_name, line_no, line, TIMESTAMP'2020-01-02 03:04:05' AS uploaded_at
                      FROM VALUES (1, 'userId,movieId,rating,timestamp'), (2, '1,7,{rating},1400000000') AS t(line_no, line)
                      """).write.parquet(f"{folder}/rating_files.parquet")
        history.ingest_rating_files_job(spark, folder, table, fresh("rejected"))
        assert spark.read.schema("user_id BIGINT").parquet(table).count() == (rating == "4.0")


def test_a_replaced_table_is_checked_and_counted_again(spark):
    folder = fresh("tables")
    good = "SELECT 1L AS user_id, 2L AS item_id, 4.0D AS rating, 5L AS ts"
    spark.sql(good).coalesce(1).write.parquet(f"{folder}/ratings.parquet")
    assert tables.ratings(spark, folder).count() == tables.row_count(spark, folder, "ratings") == 1
    spark.sql(f"{good} UNION ALL SELECT 1L, NULL, 4.0D, 5L").coalesce(1).write.mode("overwrite").parquet(f"{folder}/ratings.parquet")
    assert tables.row_count(spark, folder, "ratings") == 2
    with pytest.raises(Exception, match="item_id"):
        tables.ratings(spark, folder).count()


def test_als_blocks_follow_the_data_within_a_bound():
    assert blocks_for(100) == (4, 4) and blocks_for(100_000_000) == (50, 50)
    users, items = blocks_for(10_000_000_000)
    assert users == 5000 and users * items <= 1_000_000


def test_fit_key_changes_with_settings(spark, small_dir):
    key = modeling._fit_key(spark, small_dir, (4,))
    assert key == modeling._fit_key(spark, small_dir, (4,)) != modeling._fit_key(spark, small_dir, (6, 8))


def test_catalog_jobs_report_skipped_lines(spark, odd_dir):
    tags = catalog.load_item_tags_job(spark, odd_dir, fresh("tags"))
    links = catalog.load_item_links_job(spark, odd_dir, fresh("links"))
    skipped = {r["table"]: r.n_invalid for r in catalog.skipped_catalog_lines(spark, odd_dir).collect()}
    assert tags["invalid_lines"] == skipped["tags"] > 0
    assert links["invalid_lines"] == skipped["links"] > 0
    assert spark.read.parquet(tags["table"]).count() == catalog.load_item_tags(spark, odd_dir).count()


def test_retrain_job_writes_clean_history_and_model(spark, small_dir):
    out_ratings, out_model = fresh("ratings"), fresh("model")
    modeling.retrain_after_removals_job(spark, small_dir, out_ratings, out_model)
    kept = spark.read.schema(tables.RATINGS_SCHEMA).parquet(out_ratings)
    assert_same_rows(kept.collect(), history.apply_rating_removals(spark, small_dir).collect())
    model = model_store.load_model(spark, out_model)
    assert model.rank == 10 and model.item_factors.count() > 0
