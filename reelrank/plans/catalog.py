"""Jobs over the catalog, its external links and its tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalog as cat
from reelrank.operators import stats
from reelrank.operators.joins import bounded_broadcast
from reelrank.plans import common
from reelrank.plans.common import CATALOG_SQL, LIKED_SQL
from reelrank.sources import sinks, tables

# Reference SQL (DuckDB, tables as views) stating what each job returns.
LOAD_MOVIE_CATALOG_SQL = CATALOG_SQL

CATALOG_ITEMS_SQL = f"SELECT item_id, title FROM ({CATALOG_SQL}) c"

# Tag lines whose user and item are whole numbers and ts a decimal number.
VALID_TAGS_SQL = r"""
SELECT pos, user_id, item_id, tag, ts FROM (
  SELECT pos,
    CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(trim(item_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(item_id) AS BIGINT) END AS item_id,
    tag,
    CASE WHEN regexp_full_match(trim(ts), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(ts) AS DOUBLE) END AS ts
  FROM tags) t
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
"""

LOAD_ITEM_TAGS_SQL = f"""
SELECT item_id, arg_min(user_id, pos) AS first_user_id, list(tag ORDER BY pos) AS tags,
       arg_min(ts, pos) AS first_ts
FROM ({VALID_TAGS_SQL}) v GROUP BY item_id
"""

LOAD_ITEM_LINKS_SQL = """
SELECT item_id, last.imdb_id, last.tmdb_id FROM (
SELECT item_id, arg_max({'imdb_id': imdb_id, 'tmdb_id': tmdb_id}, pos) AS last FROM (
  SELECT pos,
    TRY_CAST(trim(item_id) AS BIGINT) AS item_id,
    TRY_CAST(trim(imdb_id) AS BIGINT) AS imdb_id,
    CASE WHEN regexp_full_match(trim(tmdb_id), '[0-9]+') THEN TRY_CAST(trim(tmdb_id) AS BIGINT) END AS tmdb_id
  FROM links
  WHERE regexp_full_match(trim(item_id), '[0-9]+') AND regexp_full_match(trim(imdb_id), '[0-9]+')) v
GROUP BY item_id) w
"""

CATALOG_WITH_LINKS_SQL = f"""
SELECT c.item_id, c.title, c.genres, l.imdb_id, l.tmdb_id
FROM ({CATALOG_SQL}) c LEFT JOIN ({LOAD_ITEM_LINKS_SQL}) l USING (item_id)
"""

DUPLICATE_CATALOG_ENTRIES_SQL = """
SELECT item_id, count(*) AS n_lines, arg_min(title, pos) AS first_title,
       arg_max(title, pos) AS last_title,
       count(DISTINCT (title, genres)) > 1 AS changed
FROM movies GROUP BY item_id HAVING count(*) >= 2
"""

CATALOG_GENRE_COUNTS_SQL = f"""
SELECT genre, count(*) AS n_items FROM (
  SELECT DISTINCT item_id, unnest(genres) AS genre FROM ({CATALOG_SQL}) c) g
GROUP BY genre
"""

COLD_CATALOG_ITEMS_SQL = f"""
SELECT c.item_id, c.title, (SELECT count(*) FROM ratings r WHERE r.item_id = c.item_id) AS n_ratings_any
FROM ({CATALOG_SQL}) c
WHERE c.item_id NOT IN (SELECT item_id FROM ({LIKED_SQL}) l)
"""

TOP_TAGS_PER_ITEM_SQL = rf"""
SELECT item_id, position, tag, n FROM (
  SELECT item_id, tag, n,
         CAST(row_number() OVER (PARTITION BY item_id ORDER BY n DESC, tag ASC) AS INTEGER) AS position
  FROM (SELECT item_id, lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag, count(*) AS n
        FROM ({VALID_TAGS_SQL}) v GROUP BY 1, 2) c
  WHERE tag <> '') r
WHERE position <= 3
"""

SKIPPED_CATALOG_LINES_SQL = f"""
SELECT 'tags' AS "table", (SELECT count(*) FROM tags) - (SELECT count(*) FROM ({VALID_TAGS_SQL}) v) AS n_invalid
UNION ALL
SELECT 'links', (SELECT count(*) FROM links) - (SELECT count(*) FROM links
    WHERE regexp_full_match(trim(item_id), '[0-9]+') AND TRY_CAST(trim(item_id) AS BIGINT) IS NOT NULL
      AND regexp_full_match(trim(imdb_id), '[0-9]+') AND TRY_CAST(trim(imdb_id) AS BIGINT) IS NOT NULL)
"""

ITEM_REPORT_SQL = f"""
SELECT c.item_id, c.title, c.genres, l.imdb_id,
       CASE WHEN s.n > 0 THEN ((CAST(s.half_stars AS BIGINT) * 10 + s.n) // (2 * s.n)) / 10.0 END AS avg_rating,
       coalesce(s.n, 0) AS n_liked, coalesce(t.n, 0) AS n_tags
FROM ({CATALOG_SQL}) c
LEFT JOIN ({LOAD_ITEM_LINKS_SQL}) l USING (item_id)
LEFT JOIN (SELECT item_id, sum(rating * 2) AS half_stars, count(*) AS n FROM ({LIKED_SQL}) x GROUP BY item_id) s
  USING (item_id)
LEFT JOIN (SELECT item_id, count(*) AS n FROM ({VALID_TAGS_SQL}) v GROUP BY item_id) t USING (item_id)
"""


ITEM_TAG_PAGES_SQL = f"""
SELECT item_id, CAST(floor(pos / 1000000) AS BIGINT) AS page, list(tag ORDER BY pos) AS tags
FROM ({VALID_TAGS_SQL}) v GROUP BY ALL
"""


def load_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per movie: item_id, title, genres (last line wins)."""
    return common.catalog(spark, data_dir)


def load_movie_catalog_job(spark: SparkSession, data_dir: str, out: str) -> str:
    """Write the catalog table, clustered by item id."""
    return sinks.write_table(common.catalog(spark, data_dir).repartition("item_id"), out)


def catalog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog projected for display: item_id and title, one row per movie."""
    return cat.catalog_items(common.catalog(spark, data_dir), titles=True)


def load_item_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: first valid tagger and time (file order) and all tags in file order."""
    return cat.item_tags(tables.tags(spark, data_dir))


def item_tag_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tags per movie in file order, in pages of bounded size: item_id, page, tags."""
    return cat.item_tag_pages(tables.tags(spark, data_dir))


def load_item_tags_job(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Write the per-movie tag table and return the count of skipped lines."""
    raw = tables.tags(spark, data_dir)
    sinks.write_table(cat.item_tags(raw), out)
    return {"table": out, "invalid_lines": cat.invalid_tag_count(raw).first()["n_invalid"]}


def load_item_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """External ids per movie (last valid line wins): item_id, imdb_id, tmdb_id."""
    return cat.item_links(tables.links(spark, data_dir))


def load_item_links_job(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Write the link table and return the count of skipped lines."""
    raw = tables.links(spark, data_dir)
    sinks.write_table(cat.item_links(raw), out)
    return {"table": out, "invalid_lines": cat.invalid_link_count(raw).first()["n_invalid"]}


def skipped_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the tag and link dumps skipped as invalid: ``table, n_invalid``."""
    tags = cat.invalid_tag_count(tables.tags(spark, data_dir)).select(
        F.lit("tags").alias("table"), "n_invalid")
    links = cat.invalid_link_count(tables.links(spark, data_dir)).select(
        F.lit("links").alias("table"), "n_invalid")
    return tags.unionByName(links)


def catalog_with_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows with their IMDb and TMDb ids (null when the movie has none)."""
    links = bounded_broadcast(load_item_links(spark, data_dir),
                              bound=tables.row_count(spark, data_dir, "links"))
    return (common.catalog(spark, data_dir).join(links, "item_id", "left")
            .select("item_id", "title", "genres", "imdb_id", "tmdb_id"))


def duplicate_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies on two or more catalog lines, with first and winning title.

    ``changed`` is true when any two of the lines differ in title or genres.
    """
    movies = tables.movies(spark, data_dir)
    line = F.struct("title", "genres")
    agg = movies.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min_by("title", "pos").alias("first_title"),
        F.max_by("title", "pos").alias("last_title"),
        (F.min(line) != F.max(line)).alias("changed"))
    return agg.where(F.col("n_lines") >= 2)


def catalog_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of catalog movies in each genre."""
    return stats.catalog_genres(common.catalog(spark, data_dir))


def cold_catalog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies without a liked rating, with their count of ratings of any value.

    One pass over the history: per-movie counts (combined map-side), then a
    join with the small catalog.
    """
    liked = (F.col("rating") >= 3.5) & ~F.isnan("rating")
    per_item = common.ratings(spark, data_dir, ("item_id", "rating")).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings_any"), F.count_if(liked).alias("_n_liked"))
    joined = common.catalog(spark, data_dir).select("item_id", "title").join(
        per_item, "item_id", "left")
    return (joined.where(F.coalesce(F.col("_n_liked"), F.lit(0)) == 0)
            .select("item_id", "title",
                    F.coalesce(F.col("n_ratings_any"), F.lit(0)).cast("bigint").alias("n_ratings_any")))


def top_tags_per_item(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three most used tags per movie, compared trimmed and lower-cased."""
    return stats.top_tags(cat.valid_tag_rows(tables.tags(spark, data_dir)), k)


def item_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalog movie: titles, IMDb id, liked-rating stats and tag count."""
    catalog = common.catalog(spark, data_dir)
    links = load_item_links(spark, data_dir).select("item_id", "imdb_id")
    rated = stats.item_rating_stats(common.liked(spark, data_dir)).withColumnRenamed(
        "n_ratings", "n_liked")
    tags = cat.valid_tag_rows(tables.tags(spark, data_dir)).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_tags"))
    return (catalog.join(links, "item_id", "left").join(rated, "item_id", "left")
            .join(tags, "item_id", "left")
            .select("item_id", "title", "genres", "imdb_id", "avg_rating",
                    F.coalesce("n_liked", F.lit(0)).cast("bigint").alias("n_liked"),
                    F.coalesce("n_tags", F.lit(0)).cast("bigint").alias("n_tags")))


def item_report_job(spark: SparkSession, data_dir: str, out: str) -> str:
    """Write the item report table."""
    return sinks.write_table(item_report(spark, data_dir), out)
