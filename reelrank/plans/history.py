"""Jobs over the rating history and uploaded rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import history as hist
from reelrank.operators import ingest
from reelrank.operators.joins import restrict_to_keys
from reelrank.operators.stats import item_rating_stats
from reelrank.plans import common
from reelrank.plans.common import ACCEPTED_UPLOADS_SQL, LIKED_SQL
from reelrank.session import exists, work_path
from reelrank.sources import rating_store, sinks, tables

# Reference SQL (DuckDB, tables as views) stating what each job returns.
INGEST_RATING_FILES_SQL = f"""
SELECT file_name, line_no, user_id, item_id, rating, ts FROM ({ACCEPTED_UPLOADS_SQL}) u
"""

LIKED_RATINGS_SQL = LIKED_SQL

READ_RATINGS_SQL = "SELECT user_id, item_id, rating, ts FROM ratings"

INTERACTIONS_INT_SQL = f"""
SELECT CAST(user_id AS INTEGER) AS user_id, CAST(item_id AS INTEGER) AS item_id, rating
FROM ({LIKED_SQL}) l
"""

APPEND_UPLOADED_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, ts FROM ratings
UNION ALL
SELECT user_id, item_id, rating, ts FROM ({ACCEPTED_UPLOADS_SQL}) u
"""

APPLY_RATING_REMOVALS_SQL = """
SELECT r.user_id, r.item_id, r.rating, r.ts FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM rating_removals q
                  WHERE q.user_id = r.user_id AND q.item_id = r.item_id
                    AND (q.rating = r.rating OR ((CAST(q.rating AS VARCHAR) = 'nan') AND (CAST(r.rating AS VARCHAR) = 'nan'))))
"""

APPLY_DAILY_CHANGES_SQL = f"""
WITH requests AS (SELECT DISTINCT user_id, item_id, CAST(rating AS VARCHAR) AS rating FROM rating_removals),
every AS (
  SELECT a.item_id, a.rating, a.uploaded, q.user_id IS NOT NULL AS gone
  FROM (SELECT user_id, item_id, rating, false AS uploaded FROM ratings
        UNION ALL SELECT user_id, item_id, rating, true FROM ({ACCEPTED_UPLOADS_SQL}) u) a
  LEFT JOIN requests q ON q.user_id = a.user_id AND q.item_id = a.item_id AND q.rating = CAST(a.rating AS VARCHAR)),
counted AS (
  SELECT item_id, count(*) FILTER (WHERE uploaded AND NOT gone) AS n_added,
         count(*) FILTER (WHERE gone AND NOT uploaded) AS n_removed,
         count(*) FILTER (WHERE NOT gone AND rating >= 3.5 AND CAST(rating AS VARCHAR) <> 'nan') AS n,
         sum(CASE WHEN NOT gone AND rating >= 3.5 AND CAST(rating AS VARCHAR) <> 'nan' THEN CAST(rating * 2 AS BIGINT) END) AS halves
  FROM every GROUP BY item_id)
SELECT item_id, n_added, n_removed, n AS n_ratings,
       CASE WHEN n > 0 THEN ((CAST(halves AS BIGINT) * 10 + n) // (2 * n)) / 10.0 END AS avg_rating
FROM counted WHERE n_added > 0 OR n_removed > 0
"""

LATEST_RATING_PER_PAIR_SQL = """
SELECT user_id, item_id, rating, ts, n_events FROM (
  SELECT user_id, item_id, rating, ts,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, item_id) AS n_events
  FROM ratings WHERE NOT (CAST(rating AS VARCHAR) = 'nan')) t
WHERE rn = 1
"""

UPSERT_UPLOADED_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, ts FROM (
  SELECT user_id, item_id, rating, ts,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) AS rn
  FROM (SELECT user_id, item_id, rating, ts FROM ratings
        UNION ALL SELECT user_id, item_id, rating, ts FROM ({ACCEPTED_UPLOADS_SQL}) u) a
  WHERE NOT (CAST(rating AS VARCHAR) = 'nan')) t
WHERE rn = 1
"""

UPLOADED_LINES_SQL = r"""
SELECT file_name, line_no, uploaded_at, user_id, item_id, rating, ts,
       user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AS is_valid
FROM (
  SELECT file_name, line_no, uploaded_at,
    CASE WHEN len(f) >= 4 AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS user_id,
    CASE WHEN len(f) >= 4 AND regexp_full_match(trim(f[2]), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS item_id,
    CASE WHEN len(f) >= 4 AND trim(f[3]) = 'NaN' THEN CAST('NaN' AS DOUBLE)
         WHEN len(f) >= 4 AND regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS rating,
    CASE WHEN len(f) >= 4 AND regexp_full_match(trim(f[4]), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(f[4]) AS BIGINT) END AS ts
  FROM (SELECT file_name, line_no, uploaded_at, regexp_replace(line, '\r$', '') AS text,
               string_split(regexp_replace(line, '\r$', ''), ',') AS f
        FROM rating_files WHERE line_no <> 1) l
  WHERE text <> '') p
"""

REJECTED_UPLOAD_FILES_SQL = r"""
SELECT file_name, min(CASE WHEN NOT ok THEN line_no END) AS first_invalid_line,
       count(*) FILTER (WHERE NOT ok) AS n_invalid, count(*) AS n_lines, min(uploaded_at) AS uploaded_at
FROM (
  SELECT file_name, line_no, uploaded_at,
         len(f) >= 4
         AND coalesce(regexp_full_match(trim(f[1]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL, false)
         AND coalesce(regexp_full_match(trim(f[2]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[2]) AS BIGINT) IS NOT NULL, false)
         AND coalesce(trim(f[3]) = 'NaN' OR regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
         AND coalesce(regexp_full_match(trim(f[4]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[4]) AS BIGINT) IS NOT NULL, false) AS ok
  FROM (SELECT file_name, line_no, uploaded_at, regexp_replace(line, '\r$', '') AS text,
               string_split(regexp_replace(line, '\r$', ''), ',') AS f
        FROM rating_files WHERE line_no <> 1) l
  WHERE text <> '') p
GROUP BY file_name HAVING count(*) FILTER (WHERE NOT ok) > 0
"""

NEW_UPLOAD_USERS_SQL = f"""
SELECT user_id, count(*) AS n_ratings, min(uploaded_at) AS first_upload_at
FROM ({ACCEPTED_UPLOADS_SQL}) u
WHERE user_id NOT IN (SELECT user_id FROM ratings)
GROUP BY user_id
"""


def ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every accepted uploaded file (a file with a bad line gives none).

    Columns: file_name, line_no, user_id, item_id, rating, ts.
    """
    return common.uploads(spark, data_dir)


def ingest_rating_files_job(spark: SparkSession, data_dir: str, ratings_out: str,
                            rejected_out: str) -> dict:
    """Add accepted upload rows to a ratings table and record rejected files.

    The table is partitioned by upload day and keeps ``file_name``.  A run
    replaces the rows of the files it was given and keeps those of all other files
    of the same days, so a rerun leaves one copy of every row and no run
    drops another's.
    """
    files = tables.rating_files(spark, data_dir)
    rows = ingest.accepted_uploads(files, with_upload_time=True).select(
        "user_id", "item_id", "rating", "ts", "file_name", F.to_date("uploaded_at").alias("upload_date"))
    emptied = []
    if exists(spark, ratings_out):
        days = files.select(F.to_date("uploaded_at").alias("upload_date")).distinct()
        before = spark.read.schema(rows.schema).parquet(ratings_out).join(days, "upload_date", "left_semi")
        others = before.join(files.select("file_name").distinct(), "file_name", "left_anti")
        # Written first: the days below are overwritten while they would be read.
        merged = work_path(spark, "ingest")
        rows.unionByName(others).write.parquet(merged)
        rows = spark.read.schema(rows.schema).parquet(merged)
        emptied = before.select("upload_date").distinct().join(
            rows.select("upload_date").distinct(), "upload_date", "left_anti").collect()
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("upload_date").parquet(ratings_out))
    # Days left without rows: Spark overwrites only the partitions that it has rows for.
    for day in emptied:
        rows.limit(0).drop("upload_date").write.mode("overwrite").parquet(f"{ratings_out}/upload_date={day.upload_date}")
    sinks.write_table(ingest.rejected_files(files), rejected_out)
    return {"ratings": ratings_out, "rejected": rejected_out}


def uploaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of every uploaded file, split into typed fields.

    Header and empty lines are left out; a field that does not parse is null
    and ``is_valid`` tells whether the whole line parsed.  Columns:
    file_name, line_no, uploaded_at, user_id, item_id, rating, ts, is_valid.
    """
    return ingest.parse_upload_lines(tables.rating_files(spark, data_dir))


def rejected_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded files rejected for a bad line, with the first bad line number.

    Columns: file_name, first_invalid_line, n_invalid, n_lines, uploaded_at.
    """
    return ingest.rejected_files(tables.rating_files(spark, data_dir))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating history with its fixed schema; a missing field fails the job."""
    return tables.ratings(spark, data_dir)


def liked_ratings(spark: SparkSession, data_dir: str, min_rating: float = 3.5) -> DataFrame:
    """Ratings at or above ``min_rating``, NaN dropped, rows and repeats unchanged."""
    return common.liked(spark, data_dir, min_rating)


def interactions_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked ratings as training interactions with 32-bit ids (overflow fails)."""
    return hist.to_interactions(common.liked(spark, data_dir))


def append_uploaded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating history plus every accepted upload row, duplicates kept."""
    return hist.append_ratings(tables.ratings(spark, data_dir),
                               ingest.upload_ratings(common.uploads(spark, data_dir)))


def apply_rating_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating history without any record matching a removal request."""
    return hist.remove_ratings(tables.ratings(spark, data_dir),
                               tables.rating_removals(spark, data_dir))


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per (user, item) with the pair's event count."""
    return hist.latest_per_pair(tables.ratings(spark, data_dir))


def upsert_uploaded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-rating table after merging accepted uploads into it."""
    return hist.latest_per_pair(append_uploaded_ratings(spark, data_dir), with_counts=False)


def append_uploaded_ratings_job(spark: SparkSession, data_dir: str, table: str, batch: str = "uploads") -> str:
    """Add accepted uploads to a stored ratings table as one batch; returns the table's folder.

    The first run loads the rating history as a batch of its own.  Later runs write only the uploads; a rerun with the same
    ``batch`` replaces them, so name each new set of uploaded files.
    """
    if not exists(spark, table):
        rating_store.write_batch(tables.ratings(spark, data_dir), table, "history")
    rating_store.write_batch(ingest.upload_ratings(common.uploads(spark, data_dir)), table, batch)
    return table


def apply_rating_removals_job(spark: SparkSession, data_dir: str, table: str) -> int:
    """Remove requested ratings from a stored ratings table; returns how many of its buckets were rewritten.

    The first run loads the rating history.
    """
    if not exists(spark, table):
        rating_store.write_batch(tables.ratings(spark, data_dir), table, "history")
    return rating_store.remove_from_table(spark, table, tables.rating_removals(spark, data_dir))


def apply_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New statistics of the movies that a day's uploads and removal requests change.

    Loads the rating history into a stored table and applies the changes to it: see ``apply_daily_changes_job``.
    """
    return apply_daily_changes_job(spark, data_dir)


def apply_daily_changes_job(spark: SparkSession, data_dir: str, table: str | None = None,
                            batch: str = "uploads") -> DataFrame:
    """Add accepted uploads to the stored ratings ``table`` and remove requested ratings from it, uploaded ones too.

    Without a ``table`` the rating history is loaded into a new one first.

    Only the uploads' own batch and the buckets of removed ratings are written.  Returns one row per changed movie:
    item_id, n_added, n_removed, and n_ratings and avg_rating of its liked ratings from now on.  Run again with the
    same ``batch``, it leaves the table as it is.
    """
    if table is None:
        table = work_path(spark, "ratings")
        rating_store.write_batch(tables.ratings(spark, data_dir), table, "history")
    record = ["user_id", "item_id", "rating"]
    unwanted = tables.rating_removals(spark, data_dir).select(*record).distinct()
    stored = rating_store.stored_ratings(spark, table).where(F.col("batch") != batch)
    changes = work_path(spark, "changed-movies")
    added = hist.remove_ratings(ingest.upload_ratings(common.uploads(spark, data_dir)), unwanted)
    counts = [rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).withColumn("added", F.lit(is_added))
              for rows, is_added in ((added, True), (restrict_to_keys(stored, unwanted, record), False))]
    counts[0].unionByName(counts[1]).write.parquet(changes)

    rating_store.write_batch(added, table, batch)
    rating_store.remove_from_table(spark, table, unwanted)

    changed = spark.read.schema("item_id BIGINT, n BIGINT, added BOOLEAN").parquet(changes).groupBy("item_id").agg(
        *[F.sum(F.when(F.col("added") == is_added, F.col("n")).otherwise(0)).alias(name)
          for name, is_added in (("n_added", True), ("n_removed", False))])
    now = restrict_to_keys(hist.liked_ratings(rating_store.stored_ratings(spark, table)), changed, "item_id")
    return changed.join(item_rating_stats(now), "item_id", "left").select(
        "item_id", "n_added", "n_removed", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "avg_rating")


def upsert_uploaded_ratings_job(spark: SparkSession, data_dir: str, current_table: str) -> str:
    """Merge accepted uploads into the stored current-rating table and return its folder.

    The first run starts the table from the rating history; later ones rewrite only the buckets of
    users who uploaded ratings.  Merging the same uploads again leaves the rows unchanged.
    """
    if not exists(spark, current_table):
        current = hist.latest_per_pair(tables.ratings(spark, data_dir), with_counts=False)
        rating_store.write_batch(current, current_table, "current")
    uploads = ingest.upload_ratings(common.uploads(spark, data_dir)).where(~F.isnan("rating"))
    rating_store.update_table(spark, current_table, uploads, hist.merge_latest)
    return current_table


def new_upload_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaders with no rating history: user_id, n_ratings, first_upload_at.

    The history is only probed for the uploaders' ids (a broadcast semi join
    on the scan when the uploaders are few), never shuffled whole.
    """
    up = common.uploads(spark, data_dir, with_upload_time=True)
    per_user = up.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                         F.min("uploaded_at").alias("first_upload_at"))
    known = restrict_to_keys(tables.ratings(spark, data_dir, ("user_id",)), per_user, "user_id")
    return per_user.join(known.distinct(), "user_id", "left_anti")
