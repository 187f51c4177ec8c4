"""Structured Streaming versions of the incremental jobs.

Each job has a ``start_*`` function that starts the streaming query on input
paths with an output folder and a checkpoint folder, and a function of
``(spark, data_dir)`` that runs the query over everything available (an
``availableNow`` trigger), then returns the final table.  Restarting a query
with the same checkpoint folder resumes where it stopped: sources are
tracked by the checkpoint, and every sink is either Spark's exactly-once file
sink or a ``ChangeLog`` whose per-epoch writes are idempotent.

Design notes, per job:

* liked ratings -- a filter into the file sink (append only).
* item statistics -- running per-movie count and exact sum in Spark's state
  store (bounded by the catalog), emitted in update mode; the table holds
  the newest row per movie.
* latest rating -- each batch is reduced to its newest event per pair and
  logged; the current table is a per-pair maximum over the log, so arrival
  order and replays cannot change it, and no per-pair state is kept.
* removals -- both streams feed one query; rows matching a known request are
  never written, and the table view anti-joins all requests, which also
  removes rows whose request came later.
* daily counts -- each batch's counts per (UTC day, user) are logged and
  summed at read time: no state to bound, so no event is ever dropped for
  lateness (a month late, as the data promises, or more).
* rating files -- each batch is validated with the batch ingest code; files
  with a bad line are logged as rejected, and the table view drops all rows
  of rejected files, whichever batch brought the bad line.
* new-user recommendations -- the model is prepared (broadcast) once; each
  batch recomputes and logs the lists of the users it touched.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.rounding import exact_sum, mean_half_up
from reelrank.operators import catalog_scoring as cs
from reelrank.operators import history as hist
from reelrank.operators import ingest
from reelrank.operators.joins import bounded_broadcast, restrict_to_keys
from reelrank.operators.stats import SPAN_END, SPAN_START
from reelrank.plans import common
from reelrank.session import checkpoint_dir, work_path
from reelrank.sources import tables
from reelrank.streaming.changelog import DEFAULT_COMPACT_EVERY, ChangeLog
from reelrank.streaming.sources import read_stream

UPLOAD_ROW_SCHEMA = ("file_name STRING, line_no INT, user_id BIGINT, item_id BIGINT, "
                     "rating DOUBLE, ts BIGINT, uploaded_at TIMESTAMP")
REJECTED_SCHEMA = "file_name STRING, first_invalid_line INT"
# Ratings per stored part of the history that recommendations look up by user.
ROWS_PER_HISTORY_PART = 5_000_000
LISTS_SCHEMA = ("user_id BIGINT, recs ARRAY<STRUCT<position: INT, item_id: BIGINT, "
                "title: STRING, prediction: DOUBLE>>")


def _run_dir(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/reelrank-streams/{name}-{uuid.uuid4().hex[:12]}"


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


@contextmanager
def _state_partitions(spark: SparkSession, n: int):
    """Start a stateful query with ``n`` state partitions.

    A streaming query fixes its shuffle partitions (and so its number of state
    stores) when it first starts and keeps them in its checkpoint; the
    session's setting is restored right after the start.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- liked ratings -----------------------------------------------------------

def start_liked_ratings_sink(spark: SparkSession, data_dir: str, out: str, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None):
    """Append ratings at or above 3.5 (NaN dropped) from the stream to ``out``."""
    stream = read_stream(spark, data_dir, "ratings", max_files_per_trigger)
    liked = hist.liked_ratings(stream)
    writer = liked.writeStream.format("parquet").option("path", out).outputMode("append")
    return _start(writer, checkpoint, available_now)


def liked_ratings_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(tables.RATINGS_SCHEMA).parquet(out)


def liked_ratings_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The liked-ratings table after streaming every available rating."""
    base = _run_dir(spark, "liked")
    _run_to_end(start_liked_ratings_sink(spark, data_dir, f"{base}/table", f"{base}/checkpoint"))
    return liked_ratings_table(spark, f"{base}/table")


# -- item statistics ---------------------------------------------------------

STATS_SCHEMA = "item_id BIGINT, total DECIMAL(38,6), n_ratings BIGINT"


def start_item_stats(spark: SparkSession, data_dir: str, out: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None,
                     compact_every: int = DEFAULT_COMPACT_EVERY):
    """Keep per-movie liked count and exact rating sum up to date in ``out``."""
    stream = read_stream(spark, data_dir, "ratings", max_files_per_trigger)
    running = (hist.liked_ratings(stream).groupBy("item_id")
               .agg(exact_sum("rating").alias("total"), F.count(F.lit(1)).alias("n_ratings")))
    log = ChangeLog(out)

    def write(batch: DataFrame, epoch_id: int) -> None:
        log.write(batch, "stats", epoch_id)
        log.maybe_compact(spark, "stats", STATS_SCHEMA, epoch_id,
                          lambda rows: ChangeLog.newest(rows, ["item_id"]), compact_every)

    # The state holds one row per movie (bounded by the catalog), and each
    # batch is combined map-side before its shuffle, so a few state partitions
    # suffice at any data size.
    writer = running.writeStream.outputMode("update").foreachBatch(write)
    current = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _state_partitions(spark, max(1, min(current, spark.sparkContext.defaultParallelism))):
        return _start(writer, checkpoint, available_now)


def item_stats_table(spark: SparkSession, out: str) -> DataFrame:
    rows = ChangeLog(out).read(spark, "stats", STATS_SCHEMA)
    newest = ChangeLog.newest(rows, ["item_id"])
    return newest.select("item_id", mean_half_up("total", "n_ratings").alias("avg_rating"), "n_ratings")


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie liked-rating statistics after streaming every available rating."""
    base = _run_dir(spark, "item-stats")
    _run_to_end(start_item_stats(spark, data_dir, f"{base}/table", f"{base}/checkpoint"))
    return item_stats_table(spark, f"{base}/table")


# -- latest rating per pair ----------------------------------------------------

def start_latest_rating_upsert(spark: SparkSession, data_dir: str, out: str, checkpoint: str,
                               available_now: bool = True, max_files_per_trigger: int | None = None,
                               compact_every: int = DEFAULT_COMPACT_EVERY):
    """Upsert each batch's newest event per (user, item) into the table at ``out``."""
    stream = read_stream(spark, data_dir, "ratings", max_files_per_trigger)
    log = ChangeLog(out)

    def write(batch: DataFrame, epoch_id: int) -> None:
        log.write(hist.latest_per_pair(batch, with_counts=False), "events", epoch_id)
        log.maybe_compact(spark, "events", tables.RATINGS_SCHEMA, epoch_id,
                          lambda rows: hist.latest_per_pair(rows.drop("epoch"), with_counts=False),
                          compact_every)

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def latest_rating_table(spark: SparkSession, out: str) -> DataFrame:
    rows = ChangeLog(out).read(spark, "events", tables.RATINGS_SCHEMA)
    return hist.latest_per_pair(rows.drop("epoch"), with_counts=False)


def latest_rating_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-rating table after streaming every available rating."""
    base = _run_dir(spark, "latest")
    _run_to_end(start_latest_rating_upsert(spark, data_dir, f"{base}/table", f"{base}/checkpoint"))
    return latest_rating_table(spark, f"{base}/table")


# -- removals ------------------------------------------------------------------

REMOVAL_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE"


def start_removals_apply(spark: SparkSession, data_dir: str, out: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         compact_every: int = DEFAULT_COMPACT_EVERY):
    """Stream ratings and removal requests together into a cleaned ratings table."""
    ratings = read_stream(spark, data_dir, "ratings", max_files_per_trigger).select(
        F.lit("rating").alias("kind"), "user_id", "item_id", "rating", "ts")
    removals = read_stream(spark, data_dir, "rating_removals", max_files_per_trigger).select(
        F.lit("removal").alias("kind"), "user_id", "item_id", "rating",
        F.lit(None).cast("bigint").alias("ts"))
    log = ChangeLog(out)

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        requests = batch.where("kind = 'removal'").select("user_id", "item_id", "rating")
        log.write(requests, "removals", epoch_id)
        known = log.read(spark, "removals", REMOVAL_SCHEMA, before_epoch=epoch_id + 1)
        kept = hist.remove_ratings(batch.where("kind = 'rating'").drop("kind"), known)
        log.write(kept, "ratings", epoch_id)
        log.maybe_compact(spark, "ratings", tables.RATINGS_SCHEMA, epoch_id,
                          lambda rows: hist.remove_ratings(rows, known), compact_every)
        log.maybe_compact(spark, "removals", REMOVAL_SCHEMA, epoch_id,
                          lambda rows: rows.select("user_id", "item_id", "rating").distinct(),
                          compact_every)
        batch.unpersist()

    return _start(ratings.unionByName(removals).writeStream.foreachBatch(write),
                  checkpoint, available_now)


def removals_table(spark: SparkSession, out: str) -> DataFrame:
    log = ChangeLog(out)
    rows = log.read(spark, "ratings", tables.RATINGS_SCHEMA).drop("epoch")
    requests = log.read(spark, "removals", REMOVAL_SCHEMA)
    return hist.remove_ratings(rows, requests)


def removals_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings table with every removal applied, after both streams arrived."""
    base = _run_dir(spark, "removals")
    _run_to_end(start_removals_apply(spark, data_dir, f"{base}/table", f"{base}/checkpoint"))
    return removals_table(spark, f"{base}/table")


# -- daily counts --------------------------------------------------------------

COUNTS_SCHEMA = "day DATE, user_id BIGINT, n BIGINT"


def start_daily_rating_counts(spark: SparkSession, data_dir: str, out: str, checkpoint: str,
                              available_now: bool = True, max_files_per_trigger: int | None = None,
                              compact_every: int = DEFAULT_COMPACT_EVERY):
    """Log each batch's event counts per UTC day and user; no event is dropped.

    Counting per batch and summing at read time needs no state, so an event
    counts however late it arrives (a month or years), and replaying a batch
    rewrites only its own epoch.
    """
    stream = read_stream(spark, data_dir, "ratings", max_files_per_trigger)
    log = ChangeLog(out)

    def write(batch: DataFrame, epoch_id: int) -> None:
        day = F.expr("date_from_unix_date(CAST(floor(ts / 86400) AS INT))")
        counts = (batch.where(F.col("ts").between(SPAN_START, SPAN_END))
                  .groupBy(day.alias("day"), "user_id").agg(F.count(F.lit(1)).alias("n")))
        log.write(counts, "counts", epoch_id)
        log.maybe_compact(spark, "counts", COUNTS_SCHEMA, epoch_id,
                          lambda rows: rows.groupBy("day", "user_id").agg(F.sum("n").alias("n")),
                          compact_every)

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def daily_counts_table(spark: SparkSession, out: str) -> DataFrame:
    rows = ChangeLog(out).read(spark, "counts", COUNTS_SCHEMA)
    per_user = rows.groupBy("day", "user_id").agg(F.sum("n").alias("n"))
    return per_user.groupBy("day").agg(F.sum("n").alias("n_ratings"),
                                       F.count(F.lit(1)).alias("n_users"))


def daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating events and distinct users per UTC day, after streaming every rating."""
    base = _run_dir(spark, "daily")
    _run_to_end(start_daily_rating_counts(spark, data_dir, f"{base}/table", f"{base}/checkpoint"))
    return daily_counts_table(spark, f"{base}/table")


# -- uploaded rating files -------------------------------------------------------

def _ingest_batch(spark: SparkSession, log: ChangeLog, lines: DataFrame, epoch_id: int) -> DataFrame:
    """Validate one batch of upload lines; log rows and rejections; return parsed rows."""
    parsed = ingest.parse_upload_lines(lines).persist()
    newly_rejected = (parsed.where(~F.col("is_valid")).groupBy("file_name")
                      .agg(F.min("line_no").alias("first_invalid_line")))
    log.write(newly_rejected, "rejected", epoch_id)
    rejected = log.read(spark, "rejected", REJECTED_SCHEMA, before_epoch=epoch_id + 1)
    good = parsed.join(rejected.select("file_name").distinct(), "file_name", "left_anti")
    log.write(good.select(*[c.split()[0] for c in UPLOAD_ROW_SCHEMA.split(", ")]), "rows", epoch_id)
    return parsed


def _compact_uploads(spark: SparkSession, log: ChangeLog, epoch_id: int, compact_every: int) -> None:
    """Merge the log of upload rows and rejections.

    This drops the rows of rejected files, so it comes last in a batch: until
    then those rows tell whose recommendations the file had fed.
    """
    rejected = log.read(spark, "rejected", REJECTED_SCHEMA, before_epoch=epoch_id + 1, segments_before=epoch_id)
    log.maybe_compact(spark, "rows", UPLOAD_ROW_SCHEMA, epoch_id,
                      lambda rows: rows.join(rejected.select("file_name").distinct(), "file_name", "left_anti")
                      .dropDuplicates(["file_name", "line_no"]), compact_every)
    log.maybe_compact(spark, "rejected", REJECTED_SCHEMA, epoch_id,
                      lambda rows: rows.groupBy("file_name").agg(
                          F.min("first_invalid_line").alias("first_invalid_line")), compact_every)


def start_rating_files_ingest(spark: SparkSession, data_dir: str, out: str, checkpoint: str,
                              available_now: bool = True, max_files_per_trigger: int | None = None,
                              compact_every: int = DEFAULT_COMPACT_EVERY):
    """Ingest upload lines as they arrive; a file with a bad line is rejected whole."""
    lines = read_stream(spark, data_dir, "rating_files", max_files_per_trigger)
    log = ChangeLog(out)

    def write(batch: DataFrame, epoch_id: int) -> None:
        _ingest_batch(spark, log, batch, epoch_id).unpersist()
        _compact_uploads(spark, log, epoch_id, compact_every)

    return _start(lines.writeStream.foreachBatch(write), checkpoint, available_now)


def accepted_rows_table(spark: SparkSession, out: str, with_upload_time: bool = False) -> DataFrame:
    """Rows of files with no bad line so far, once per (file, line)."""
    log = ChangeLog(out)
    rows = log.read(spark, "rows", UPLOAD_ROW_SCHEMA)
    rejected = log.read(spark, "rejected", REJECTED_SCHEMA).select("file_name").distinct()
    kept = rows.join(rejected, "file_name", "left_anti").dropDuplicates(["file_name", "line_no"])
    cols = list(ingest.UPLOAD_COLUMNS) + (["uploaded_at"] if with_upload_time else [])
    return kept.select(*cols)


def rejected_files_table(spark: SparkSession, out: str) -> DataFrame:
    rows = ChangeLog(out).read(spark, "rejected", REJECTED_SCHEMA)
    return rows.groupBy("file_name").agg(F.min("first_invalid_line").alias("first_invalid_line"))


def rating_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted upload rows after streaming every available line."""
    base = _run_dir(spark, "ingest")
    _run_to_end(start_rating_files_ingest(spark, data_dir, f"{base}/table", f"{base}/checkpoint"))
    return accepted_rows_table(spark, f"{base}/table")


# -- new-user recommendations ------------------------------------------------------

def _user_part(n_parts: int):
    return F.pmod(F.xxhash64("user_id"), F.lit(n_parts)).cast("int")


def store_rated_pairs(ratings: DataFrame, catalog_ids: DataFrame, n_parts: int) -> DataFrame:
    """The catalog movies each user rated in the history, stored in ``n_parts`` parts by user.

    Columns: user_id, item_id, part.  A reader that filters ``part`` opens only
    the folders of its users.
    """
    spark = ratings.sparkSession
    path = work_path(spark, "rated-pairs")
    (ratings.join(catalog_ids, "item_id", "left_semi").select("user_id", "item_id").distinct().withColumn("part", _user_part(n_parts))
     .repartition(n_parts, "part").write.partitionBy("part").parquet(path))
    return spark.read.schema("user_id BIGINT, item_id BIGINT, part INT").parquet(path)


def start_new_user_recommendations(spark: SparkSession, data_dir: str, out: str, checkpoint: str,
                                   model=None, k: int = 10, min_score: float = 3.5,
                                   available_now: bool = True,
                                   max_files_per_trigger: int | None = None,
                                   compact_every: int = DEFAULT_COMPACT_EVERY,
                                   history_parts: int | None = None):
    """Refresh the top-k lists of uploading users as their upload lines arrive.

    ``model`` is a ``FactorModel`` (default: the data folder's factor
    tables).  Its catalog side is collected and broadcast once, when the
    query starts; each batch then scores only the users it touched.  The rated
    pairs of the history are stored once in ``history_parts`` parts by user
    (default: one per ``ROWS_PER_HISTORY_PART`` ratings), of which a batch
    reads those of its users.
    """
    from reelrank.plans.saved_model import model_from_tables
    model = model or model_from_tables(spark, data_dir)
    catalog = common.catalog(spark, data_dir).select("item_id", "title")
    catalog_ids = catalog.select("item_id")
    cat_bound = common.catalog_bound(spark, data_dir)
    items = bounded_broadcast(model.item_factors.select("item_id", "features"))
    prepared = cs.PreparedCatalog(catalog_ids.join(items, "item_id", "left"), bound=cat_bound)
    titles = bounded_broadcast(catalog, bound=cat_bound)
    n_parts = history_parts or 1 + tables.row_count(spark, data_dir, "ratings") // ROWS_PER_HISTORY_PART
    rated_pairs = store_rated_pairs(tables.ratings(spark, data_dir, ("user_id", "item_id")),
                                    bounded_broadcast(catalog_ids, bound=cat_bound), n_parts)
    lines = read_stream(spark, data_dir, "rating_files", max_files_per_trigger)
    log = ChangeLog(out)

    def write(batch: DataFrame, epoch_id: int) -> None:
        parsed = _ingest_batch(spark, log, batch, epoch_id)
        # A replayed batch must not see the segments its first attempt wrote.
        upto = {"before_epoch": epoch_id + 1, "segments_before": epoch_id}
        rejected_all = log.read(spark, "rejected", REJECTED_SCHEMA, **upto)
        logged = log.read(spark, "rows", UPLOAD_ROW_SCHEMA, **upto)
        # Users of this batch, plus users whose earlier rows belong to a file
        # that this batch rejected.
        rejected_here = rejected_all.where(F.col("epoch") == epoch_id).select("file_name")
        touched = (parsed.where(F.col("user_id").isNotNull()).select("user_id")
                   .unionByName(logged.join(rejected_here, "file_name", "left_semi").select("user_id"))
                   .distinct())
        accepted = logged.join(rejected_all.select("file_name").distinct(), "file_name", "left_anti")
        cohort = accepted.select("user_id").distinct()
        users = touched.join(cohort, "user_id", "left_semi").persist()
        parts = [r.part for r in users.select(_user_part(n_parts).alias("part")).distinct().collect()]
        history = restrict_to_keys(rated_pairs.where(F.col("part").isin(parts)), users, "user_id")
        history = history.select("user_id", "item_id")
        uploads = accepted.join(users, "user_id", "left_semi").select("user_id", "item_id")
        rated = cs.rated_catalog_lists(history.unionByName(uploads), catalog_ids, cat_bound)
        feats = restrict_to_keys(model.user_factors.select("user_id", "features"), users, "user_id")
        scored_users = users.join(feats, "user_id", "left").join(rated, "user_id", "left")
        top = cs.score_against_catalog(scored_users, None, "top", min_score, k, prepared=prepared)
        lists = (top.join(titles, "item_id", "inner")
                 .groupBy("user_id").agg(F.array_sort(F.collect_list(
                     F.struct("position", "item_id", "title", "prediction"))).alias("recs")))
        # Touched users whose files were all rejected get an empty list.
        log.write(touched.join(lists, "user_id", "left").select(
            "user_id", F.coalesce("recs", F.array().cast(
                "array<struct<position:int,item_id:bigint,title:string,prediction:double>>"))
            .alias("recs")), "lists", epoch_id)
        log.maybe_compact(spark, "lists", LISTS_SCHEMA, epoch_id,
                          lambda rows: ChangeLog.newest(rows, ["user_id"]), compact_every)
        _compact_uploads(spark, log, epoch_id, compact_every)
        users.unpersist()
        parsed.unpersist()

    return _start(lines.writeStream.foreachBatch(write), checkpoint, available_now)


def recommendations_table(spark: SparkSession, out: str) -> DataFrame:
    newest = ChangeLog.newest(ChangeLog(out).read(spark, "lists", LISTS_SCHEMA), ["user_id"])
    return newest.select("user_id", F.explode("recs").alias("r")).select(
        "user_id", "r.position", "r.item_id", "r.title", "r.prediction")


def new_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each uploading user's top ten after streaming every available upload line."""
    base = _run_dir(spark, "new-user-recs")
    _run_to_end(start_new_user_recommendations(spark, data_dir, f"{base}/table", f"{base}/checkpoint"))
    return recommendations_table(spark, f"{base}/table")
