"""Inputs shared by the jobs, derived once per call from a folder of tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalog as cat
from reelrank.operators import history as hist
from reelrank.operators import ingest
from reelrank.operators.joins import bounded_broadcast
from reelrank.operators.training import split_holdout
from reelrank.sources import tables
from reelrank.sources.sinks import stored

log = logging.getLogger(__name__)


def ratings(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return tables.ratings(spark, data_dir, columns)


def liked(spark: SparkSession, data_dir: str, min_rating: float = hist.DEFAULT_MIN_RATING) -> DataFrame:
    return hist.liked_ratings(tables.ratings(spark, data_dir), min_rating)


def uploads(spark: SparkSession, data_dir: str, with_upload_time: bool = False) -> DataFrame:
    """Accepted upload rows: file_name, line_no, user_id, item_id, rating, ts."""
    return ingest.accepted_uploads(tables.rating_files(spark, data_dir), with_upload_time)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog: one row per movie, last line winning, genres as a list."""
    return cat.load_catalog(tables.movies(spark, data_dir))


def catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.catalog_ids(tables.movies(spark, data_dir))


def catalog_bound(spark: SparkSession, data_dir: str) -> int:
    """Upper bound on catalog rows: the line count of the catalog dump."""
    return tables.row_count(spark, data_dir, "movies")


def with_titles(spark: SparkSession, data_dir: str, ranked: DataFrame) -> DataFrame:
    """Attach titles to ranked rows; the columns are those of a recommendation."""
    titles = bounded_broadcast(catalog(spark, data_dir).select("item_id", "title"),
                               bound=catalog_bound(spark, data_dir))
    return (ranked.join(titles, "item_id", "inner")
            .select("user_id", "position", "item_id", "title", "prediction"))


def combined_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked history plus non-NaN uploads (uploads bypass the cut)."""
    up = ingest.upload_ratings(uploads(spark, data_dir)).where(~F.isnan("rating"))
    return hist.append_ratings(liked(spark, data_dir), up)


def counted_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, int]]:
    """The rows to train and test on, written once, and how many rows each step before had.

    Spark counts the rows while it writes them, so the counts need no pass of
    their own.  They carry the names of the ``stage_counts`` report and are logged.
    """
    history, uploaded = Observation("history"), Observation("uploads")
    seen = tables.ratings(spark, data_dir).observe(
        history, F.count(F.lit(1)).alias("raw_ratings"),
        F.count_if((F.col("rating") >= hist.DEFAULT_MIN_RATING) & ~F.isnan("rating")).alias("liked_ratings"))
    up = ingest.upload_ratings(uploads(spark, data_dir)).observe(uploaded, F.count(F.lit(1)).alias("upload_rows"))
    rows = stored(split_holdout(hist.append_ratings(hist.liked_ratings(seen), up.where(~F.isnan("rating")))), "split")
    counts = {**history.get, **uploaded.get}
    counts["combined_rows"] = counts["liked_ratings"] + counts["upload_rows"]
    for stage, n in counts.items():
        log.info("%s: %d rows", stage, n)
    return rows, counts


# Reference SQL (DuckDB) for the shared inputs, used to test the jobs.  Each
# fragment is a query over the stored tables, composed into the per-job SQL.
# NaN is tested as CAST(x AS VARCHAR) = 'nan': DuckDB can misjudge isnan() and
# comparisons on NaN when it evaluates a filter inside the Parquet scan.

# Accepted upload rows: every data line of every file whose data lines all parse.
ACCEPTED_UPLOADS_SQL = r"""
SELECT file_name, line_no, user_id, item_id, rating, ts, uploaded_at FROM (
  SELECT p.*, max(CASE WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL
                       THEN 1 ELSE 0 END) OVER (PARTITION BY file_name) AS bad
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
    FROM (SELECT file_name, line_no, uploaded_at,
                 regexp_replace(line, '\r$', '') AS text,
                 string_split(regexp_replace(line, '\r$', ''), ',') AS f
          FROM rating_files WHERE line_no <> 1) l
    WHERE text <> ''
  ) p
) accepted WHERE bad = 0
"""

LIKED_SQL = "SELECT user_id, item_id, rating, ts FROM ratings WHERE rating >= 3.5 AND NOT (CAST(rating AS VARCHAR) = 'nan')"

# The catalog: last line per movie, genres split after trailing pipes are removed.
CATALOG_SQL = r"""
SELECT item_id, arg_max(title, pos) AS title,
       string_split(regexp_replace(arg_max(genres, pos), '\|+$', ''), '|') AS genres
FROM movies GROUP BY item_id
"""

# Liked history plus non-NaN accepted uploads, with the seeded pair split.
SPLIT_SQL = f"""
SELECT user_id, item_id, rating, ts,
       ((h * h) % 2147483647) * 48271 % 2147483647 % 100 < 60 AS is_train
FROM (SELECT *, ((user_id * 1000003 + item_id * 7919 + 42) % 2147483647 + 2147483647) % 2147483647 AS h
      FROM (SELECT user_id, item_id, rating, ts FROM ({LIKED_SQL}) l
            UNION ALL
            SELECT user_id, item_id, rating, ts FROM ({ACCEPTED_UPLOADS_SQL}) u
            WHERE NOT (CAST(rating AS VARCHAR) = 'nan')) c) hashed
"""

# Catalog movies each cohort user (uploader) has rated, in history or uploads.
COHORT_RATED_SQL = f"""
SELECT DISTINCT r.user_id, r.item_id FROM (
  SELECT user_id, item_id FROM ratings
  WHERE user_id IN (SELECT user_id FROM ({ACCEPTED_UPLOADS_SQL}) u)
  UNION ALL SELECT user_id, item_id FROM ({ACCEPTED_UPLOADS_SQL}) u2) r
"""

# Dot product of a user's and an item's factors, in double.
DOT_SQL = "list_dot_product(CAST(uf.features AS DOUBLE[]), CAST(itf.features AS DOUBLE[]))"
