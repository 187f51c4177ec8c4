"""Reporting jobs over the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import stats
from reelrank.operators.joins import bounded_broadcast
from reelrank.operators.liked_together import liked_together
from reelrank.operators.ranking import top_items
from reelrank.plans import common
from reelrank.plans.common import ACCEPTED_UPLOADS_SQL, CATALOG_SQL, LIKED_SQL
from reelrank.session import work_path
from reelrank.sources import sinks

# Relative standard deviation for approximate distinct counts (HyperLogLog++).
APPROX_RSD = 0.02

# Reference SQL (DuckDB, tables as views) stating what each job returns.
# Means of half-star ratings rounded half up: floor((10 * 2S + n) / 2n) / 10.
ITEM_RATING_STATS_SQL = f"""
SELECT item_id, ((CAST(sum(rating * 2) AS BIGINT) * 10 + count(*)) // (2 * count(*))) / 10.0 AS avg_rating,
       count(*) AS n_ratings
FROM ({LIKED_SQL}) l GROUP BY item_id
"""

ITEM_RATING_SUM_SQL = f"SELECT item_id, sum(rating) AS total FROM ({LIKED_SQL}) l GROUP BY item_id"

ITEM_RATING_COUNT_SQL = f"SELECT item_id, count(*) AS n FROM ({LIKED_SQL}) l GROUP BY item_id"

ITEM_RATING_AVG_SQL = f"""
SELECT item_id, ((CAST(sum(rating * 2) AS BIGINT) * 10 + count(*)) // (2 * count(*))) / 10.0 AS avg_rating
FROM ({LIKED_SQL}) l GROUP BY item_id
"""

RATINGS_BY_ITEM_SQL = f"""
SELECT item_id, list({{'user_id': user_id, 'rating': rating, 'ts': ts}} ORDER BY user_id, rating, ts) AS ratings
FROM ({LIKED_SQL}) l GROUP BY item_id
"""

LIKED_TOGETHER_TOP10_SQL = f"""
WITH l AS (SELECT DISTINCT user_id, item_id FROM ({LIKED_SQL}) r),
n AS (SELECT item_id, count(*) AS n FROM l GROUP BY item_id),
pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_both
  FROM l a JOIN l b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
ranked AS (
  SELECT p.*, n_both / (x.n + y.n - n_both) AS similarity,
         CAST(row_number() OVER (PARTITION BY p.item_id ORDER BY n_both / (x.n + y.n - n_both) DESC, other_item_id) AS INTEGER) AS position
  FROM pairs p JOIN n x ON x.item_id = p.item_id JOIN n y ON y.item_id = other_item_id)
SELECT r.item_id, position, other_item_id, c.title, n_both, similarity
FROM ranked r LEFT JOIN ({CATALOG_SQL}) c ON c.item_id = other_item_id WHERE position <= 10
"""

STAGE_COUNTS_SQL = f"""
WITH up AS ({ACCEPTED_UPLOADS_SQL}), liked AS ({LIKED_SQL})
SELECT 'raw_ratings' AS stage, (SELECT count(*) FROM ratings) AS n
UNION ALL SELECT 'liked_ratings', (SELECT count(*) FROM liked)
UNION ALL SELECT 'upload_rows', (SELECT count(*) FROM up)
UNION ALL SELECT 'combined_rows', (SELECT count(*) FROM liked) + (SELECT count(*) FROM up)
UNION ALL SELECT 'cohort_users', (SELECT count(DISTINCT user_id) FROM up)
UNION ALL SELECT 'catalog_items', (SELECT count(DISTINCT item_id) FROM movies)
UNION ALL SELECT 'rated_catalog_items', (SELECT count(DISTINCT item_id) FROM movies
    WHERE item_id IN (SELECT item_id FROM liked UNION SELECT item_id FROM up))
"""

RATING_QUALITY_REPORT_SQL = """
SELECT 'total_rows' AS "check", (SELECT count(*) FROM ratings) AS n
UNION ALL SELECT 'duplicate_rows', (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings) d)
UNION ALL SELECT 'repeated_pair_rows', (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings) p)
UNION ALL SELECT 'nan_ratings', (SELECT count(*) FROM ratings WHERE (CAST(rating AS VARCHAR) = 'nan'))
UNION ALL SELECT 'off_scale_ratings', (SELECT count(*) FROM ratings WHERE NOT (CAST(rating AS VARCHAR) = 'nan')
    AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
UNION ALL SELECT 'ts_outside_span', (SELECT count(*) FROM ratings WHERE ts < 1356998400 OR ts > 1609459199)
UNION ALL SELECT 'unknown_items', (SELECT count(*) FROM ratings WHERE item_id NOT IN (SELECT item_id FROM movies))
"""

POPULAR_ITEMS_TOP20_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, item_id) AS INTEGER) AS position,
       item_id, title, n_ratings, avg_rating
FROM (SELECT s.item_id, c.title, s.n_ratings, s.avg_rating
      FROM (SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating
            FROM ({LIKED_SQL}) l GROUP BY item_id) s
      LEFT JOIN ({CATALOG_SQL}) c USING (item_id)
      ORDER BY n_ratings DESC, item_id LIMIT 20) t
"""

GENRE_RATING_STATS_SQL = f"""
SELECT genre, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM (SELECT l.rating, unnest(c.genres) AS genre
      FROM ({LIKED_SQL}) l JOIN ({CATALOG_SQL}) c USING (item_id)) g
GROUP BY genre
"""

RATING_DRIFT_BY_MONTH_SQL = f"""
SELECT month, genre, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM (SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(l.ts / 86400) AS INTEGER)) AS DATE) AS month,
             l.rating, unnest(c.genres) AS genre
      FROM ({LIKED_SQL}) l JOIN ({CATALOG_SQL}) c USING (item_id)
      WHERE l.ts BETWEEN 1356998400 AND 1609459199) g
GROUP BY month, genre
"""

USER_ACTIVITY_STATS_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT item_id) AS n_items,
       avg(CASE WHEN NOT (CAST(rating AS VARCHAR) = 'nan') THEN rating END) AS avg_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id
"""

ORPHAN_ITEM_RATINGS_SQL = """
SELECT item_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM ratings WHERE item_id NOT IN (SELECT item_id FROM movies) GROUP BY item_id
"""

RATING_VALUE_DISTRIBUTION_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating"

DAILY_RATING_COUNTS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM ratings WHERE ts BETWEEN 1356998400 AND 1609459199 GROUP BY 1
"""

RATING_PAGES_BY_ITEM_SQL = f"""
SELECT item_id, CAST(floor(user_id / 65536) AS BIGINT) AS page,
       list({{'user_id': user_id, 'rating': rating, 'ts': ts}} ORDER BY user_id, rating, ts) AS ratings
FROM ({LIKED_SQL}) l GROUP BY ALL
"""


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: liked-rating mean (rounded half up to 0.1) and count."""
    return stats.item_rating_stats(common.liked(spark, data_dir))


def item_rating_stats_job(spark: SparkSession, data_dir: str, out: str) -> str:
    """Write the item statistics table."""
    return sinks.write_table(item_rating_stats(spark, data_dir), out)


def item_rating_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of liked ratings per movie: item_id, total."""
    return stats.item_rating_sum(common.liked(spark, data_dir))


def item_rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of liked ratings per movie: item_id, n."""
    return stats.item_rating_count(common.liked(spark, data_dir))


def item_rating_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean liked rating per movie, rounded half up to one decimal: item_id, avg_rating."""
    return stats.item_rating_avg(common.liked(spark, data_dir))


def ratings_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: its liked (user_id, rating, ts) records as one sorted list."""
    return stats.ratings_by_item(common.liked(spark, data_dir))


def rating_pages_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's liked records in pages of bounded size: item_id, page, ratings."""
    return stats.rating_pages_by_item(common.liked(spark, data_dir))


def liked_together_top10(spark: SparkSession, data_dir: str, path: str | None = None, k: int = 10) -> DataFrame:
    """"Who liked this also liked": for each movie the ``k`` most often liked by the same users.

    Needs ratings only, no model.  The table is written to ``path`` (default: a
    new folder of the work folder) and read back.  Columns: item_id, position,
    other_item_id, title (null outside the catalog), n_both, similarity.
    """
    titles = bounded_broadcast(common.catalog(spark, data_dir).select(F.col("item_id").alias("other_item_id"), "title"),
                               bound=common.catalog_bound(spark, data_dir))
    found = liked_together(common.liked(spark, data_dir), k).join(titles, "other_item_id", "left").select(
        "item_id", "position", "other_item_id", "title", "n_both", "similarity")
    target = sinks.write_table(found, path or work_path(spark, "liked-together"))
    return spark.read.schema(found.schema).parquet(target)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of the recommendation run, as ``stage, n``.

    The history is scanned once: a per-movie aggregate (combined map-side, one
    row per movie after the shuffle) yields the raw and liked counts and the
    movies with liked rows; Spark reuses its exchange in every branch.
    """
    liked_flag = (F.col("rating") >= 3.5) & ~F.isnan("rating")
    per_item = common.ratings(spark, data_dir, ("item_id", "rating")).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(liked_flag).alias("n_liked"))
    history = per_item.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("raw"),
                           F.coalesce(F.sum("n_liked"), F.lit(0)).alias("liked"))
    up = common.uploads(spark, data_dir)
    upload = up.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct("user_id").alias("users"))
    catalog_ids = common.catalog_ids(spark, data_dir)
    combined_items = (per_item.where(F.col("n_liked") > 0).select("item_id")
                      .unionByName(up.select("item_id")).distinct())
    rated_catalog = catalog_ids.join(combined_items, "item_id", "left_semi")
    # combined = liked history + upload rows; both one-row counts, summed.
    combined = (history.select(F.col("liked").alias("n"))
                .unionByName(upload.select(F.col("rows").alias("n")))
                .agg(F.sum("n").alias("n")))
    return stats.stage_counts({
        "raw_ratings": history.select(F.col("raw").alias("n")),
        "liked_ratings": history.select(F.col("liked").alias("n")),
        "upload_rows": upload.select(F.col("rows").alias("n")),
        "combined_rows": combined,
        "cohort_users": upload.select(F.col("users").alias("n")),
        "catalog_items": catalog_ids.agg(F.count(F.lit(1)).alias("n")),
        "rated_catalog_items": rated_catalog.agg(F.count(F.lit(1)).alias("n")),
    })


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts of the rating history as ``check, n`` rows."""
    return stats.rating_quality(common.ratings(spark, data_dir), common.catalog_ids(spark, data_dir),
                                common.catalog_bound(spark, data_dir))


def popular_items_top20(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The movies with the most liked ratings, with title and unrounded mean."""
    per_item = common.liked(spark, data_dir).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    best = top_items(per_item.withColumn("prediction", F.col("n_ratings")), k)
    titles = common.catalog(spark, data_dir).select("item_id", "title")
    return (best.join(titles, "item_id", "left")
            .select("position", "item_id", "title", "n_ratings", "avg_rating"))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked-rating count and mean per genre."""
    return stats.genre_stats(common.liked(spark, data_dir), common.catalog(spark, data_dir),
                             common.catalog_bound(spark, data_dir))


def rating_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked-rating count and mean per UTC month and genre, to see tastes shift.

    Columns: month (first day), genre, n_ratings, avg_rating.  Rating times
    outside the data's span are left out; movies not in the catalog too.
    """
    return stats.monthly_genre_stats(common.liked(spark, data_dir), common.catalog(spark, data_dir),
                                     common.catalog_bound(spark, data_dir))


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rows, distinct movies, mean rating, first and last ts."""
    return stats.user_activity(common.ratings(spark, data_dir))


def orphan_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie missing from the catalog: its ratings rows and distinct users."""
    known = bounded_broadcast(common.catalog_ids(spark, data_dir),
                              bound=common.catalog_bound(spark, data_dir))
    orphans = common.ratings(spark, data_dir, ("user_id", "item_id")).join(known, "item_id", "left_anti")
    per_pair = orphans.groupBy("item_id", "user_id").agg(F.count(F.lit(1)).alias("c"))
    return per_pair.groupBy("item_id").agg(F.sum("c").alias("n_rows"),
                                           F.count(F.lit(1)).alias("n_users"))


def rating_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value (all NaN ratings in one row)."""
    return stats.rating_values(common.ratings(spark, data_dir, ("rating",)))


def daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows and distinct users per UTC day within the data's span."""
    return stats.daily_counts(common.ratings(spark, data_dir, ("user_id", "ts")))


def approx_distinct_raters_per_item(spark: SparkSession, data_dir: str,
                                    rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct users per movie (HyperLogLog++, map-side sketches)."""
    return common.ratings(spark, data_dir, ("user_id", "item_id")).groupBy("item_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_raters"))
