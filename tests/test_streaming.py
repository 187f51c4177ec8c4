"""Streaming jobs equal their batch counterparts, across batches and restarts.

Each input table is cut into parts that arrive as separate files (one file
per micro-batch).  A query first runs over half of the parts, stops, and is
restarted from its checkpoint after the other half arrived; its final table
must then equal the batch job's result over all rows.  Upload lines of one
file are spread over several parts, so a bad line can arrive after the good
ones it invalidates.
"""

from __future__ import annotations

import datetime as dt
import inspect
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelrank.plans import history, reports, saved_model
from reelrank.sources import tables
from reelrank.streaming import jobs

from conftest import assert_same_rows

PARTS = 4
STREAMED = ("ratings", "rating_files", "rating_removals")
FIXED = ("movies", "user_factors", "item_factors", "links", "tags")


def write_parts(spark, src_dir, dst_dir, parts):
    for name in STREAMED:
        df = tables.read_table(spark, src_dir, name)
        if name == "ratings":
            # Ratings arrive in table order (at most a month late), so they are
            # cut into consecutive chunks of that order.
            n = df.count()
            df = df.coalesce(1).withColumn("_i", F.monotonically_increasing_id())
            key = F.floor(F.col("_i") * PARTS / F.lit(n))
        else:
            key = F.pmod(F.xxhash64(*df.columns), F.lit(PARTS))
        df = df.withColumn("_part", key)
        cols = [c for c in tables.read_table(spark, src_dir, name).columns]
        for p in parts:
            (df.where(F.col("_part") == p).select(*cols).coalesce(1).write.mode("append")
             .parquet(os.path.join(dst_dir, f"{name}.parquet")))


@pytest.fixture(scope="module")
def staged(spark, odd_dir):
    """A table folder whose streamed tables can grow, plus a helper to grow them."""
    dst = tempfile.mkdtemp(prefix="reelrank-stream-")
    for name in FIXED:
        tables.read_table(spark, odd_dir, name).write.parquet(os.path.join(dst, f"{name}.parquet"))
    write_parts(spark, odd_dir, dst, range(PARTS // 2))
    return dst, lambda: write_parts(spark, odd_dir, dst, range(PARTS // 2, PARTS))


CASES = [
    ("liked", jobs.start_liked_ratings_sink, jobs.liked_ratings_table, history.liked_ratings),
    ("stats", jobs.start_item_stats, jobs.item_stats_table, reports.item_rating_stats),
    ("latest", jobs.start_latest_rating_upsert, jobs.latest_rating_table,
     lambda s, d: history.latest_rating_per_pair(s, d).drop("n_events")),
    ("removals", jobs.start_removals_apply, jobs.removals_table, history.apply_rating_removals),
    ("daily", jobs.start_daily_rating_counts, jobs.daily_counts_table, reports.daily_rating_counts),
    ("ingest", jobs.start_rating_files_ingest, jobs.accepted_rows_table, history.ingest_rating_files),
    ("recs", jobs.start_new_user_recommendations, jobs.recommendations_table,
     saved_model.recommend_with_saved_model),
]


def options(start):
    """One file per batch; change logs compact every second epoch."""
    opts = {"max_files_per_trigger": 1}
    if "compact_every" in inspect.signature(start).parameters:
        opts["compact_every"] = 2
    return opts


def test_streams_survive_restart(spark, staged):
    data_dir, grow = staged
    runs = {}
    for name, start, _, _ in CASES:
        base = tempfile.mkdtemp(prefix=f"reelrank-{name}-")
        runs[name] = (f"{base}/table", f"{base}/checkpoint")
        q = start(spark, data_dir, *runs[name], **options(start))
        q.awaitTermination()
        assert q.exception() is None
    grow()
    for name, start, table, batch in CASES:
        out, ckpt = runs[name]
        q = start(spark, data_dir, out, ckpt, **options(start))
        q.awaitTermination()
        assert q.exception() is None
        first = table(spark, out).collect()
        assert_same_rows(first, batch(spark, data_dir).collect())
        # A restart with nothing new changes nothing.
        q = start(spark, data_dir, out, ckpt, **options(start))
        q.awaitTermination()
        assert_same_rows(table(spark, out).collect(), first)
        if "compact_every" in options(start):
            segments = [d for d in os.listdir(out) if d.endswith("-segments")]
            assert segments, name


def test_replayed_compaction_rewrites_its_segment(spark):
    from reelrank.streaming.changelog import ChangeLog
    log = ChangeLog(tempfile.mkdtemp(prefix="reelrank-log-"))
    schema = "k BIGINT, n BIGINT"
    total = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    for epoch in range(4):
        log.write(spark.createDataFrame([(1, 1), (2, epoch)], schema), "counts", epoch)
        log.maybe_compact(spark, "counts", schema, epoch, total, every=2)
    # The batch of epoch 3 runs again after its compaction had finished.
    log.write(spark.createDataFrame([(1, 1), (2, 3)], schema), "counts", 3)
    log.maybe_compact(spark, "counts", schema, 3, total, every=2)
    got = {r.k: r.n for r in total(log.read(spark, "counts", schema)).collect()}
    assert got == {1: 4, 2: 0 + 1 + 2 + 3}
    # Each segment holds its own epochs only.
    later = spark.read.parquet(f"{log.segment_root('counts')}/upto=3")
    assert {r.k: r.n for r in later.collect()} == {1: 2, 2: 2 + 3}


def test_bad_line_on_a_compacting_batch_clears_the_list(spark):
    """A file turns bad, by a line without a readable user, on a batch that also compacts."""
    base = tempfile.mkdtemp(prefix="reelrank-clear-")
    data_dir = f"{base}/data"

    def save(name, rows, schema, mode="errorifexists"):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(f"{data_dir}/{name}.parquet")

    # Made-up tables: two users known to the model, one uploaded file each.
    save("movies", [(i, i, f"Film {i}", "Drama") for i in range(1, 6)], tables.MOVIES_SCHEMA)
    save("ratings", [(7, 1, 4.0, 1), (8, 2, 4.0, 1)], tables.RATINGS_SCHEMA)
    save("user_factors", [(7, [2.0]), (8, [2.0])], tables.USER_FACTORS_SCHEMA)
    save("item_factors", [(i, [2.0]) for i in range(1, 6)], tables.ITEM_FACTORS_SCHEMA)
    when = dt.datetime(2020, 1, 1)
    header = "userId,movieId,rating,timestamp"
    save("rating_files", [("a", 1, header, when), ("a", 2, "7,3,4.0,5", when),
                          ("b", 1, header, when), ("b", 2, "8,3,4.0,5", when)], tables.RATING_FILES_SCHEMA)

    def run():
        q = jobs.start_new_user_recommendations(spark, data_dir, f"{base}/out", f"{base}/checkpoint",
                                                compact_every=2, history_parts=4)
        q.awaitTermination()
        assert q.exception() is None
        return {(r.user_id, r.item_id) for r in jobs.recommendations_table(spark, f"{base}/out").collect()}

    assert run() == {(7, 2), (7, 4), (7, 5), (8, 1), (8, 4), (8, 5)}
    save("rating_files", [("a", 3, "x,2,3.0,5", when)], tables.RATING_FILES_SCHEMA, "append")
    assert run() == {(8, 1), (8, 4), (8, 5)}


def test_rated_pairs_are_read_by_user_part(spark, small_dir):
    pairs = jobs.store_rated_pairs(tables.ratings(spark, small_dir), tables.movies(spark, small_dir).select("item_id"), 8)
    one = pairs.where(F.col("part").isin([3]))
    assert all("/part=3/" in f for f in one.select(F.input_file_name().alias("f")).distinct().toPandas()["f"])
    assert 0 < one.count() < pairs.count()
