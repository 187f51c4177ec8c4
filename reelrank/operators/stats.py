"""Per-item, per-user, per-genre and per-day statistics, and data-quality counts.

Aggregations are written so they combine map-side before any shuffle:
distinct counts are two-level group-bys rather than one big distinct
aggregate, and statistics are reduced per item before they are joined to the
(small, broadcast) catalog or exploded by genre.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.rounding import exact_sum, mean_half_up
from reelrank.operators.joins import bounded_broadcast

# The rating history's time span, in epoch seconds (2013-01-01 .. 2020-12-31 UTC).
SPAN_START = 1356998400
SPAN_END = 1609459199
# Valid rating values: half stars from 0.5 to 5.0.
HALF_STAR_VALUES = tuple(x / 2 for x in range(1, 11))


def item_rating_sum(liked: DataFrame) -> DataFrame:
    """``item_id, total``: the sum of ratings per movie."""
    return liked.groupBy("item_id").agg(F.sum("rating").alias("total"))


def item_rating_count(liked: DataFrame) -> DataFrame:
    """``item_id, n``: the number of ratings per movie."""
    return liked.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def item_rating_avg(liked: DataFrame) -> DataFrame:
    """``item_id, avg_rating``: the mean per movie, rounded half up to one decimal."""
    return item_rating_stats(liked).select("item_id", "avg_rating")


def item_rating_stats(liked: DataFrame) -> DataFrame:
    """``item_id, avg_rating, n_ratings`` in one aggregate, no join of sums to counts.

    The average is the exact mean (a decimal sum) rounded half up to one
    decimal: 4.25 gives 4.3 and 4.35 gives 4.4.
    """
    agg = liked.groupBy("item_id").agg(exact_sum("rating").alias("_total"),
                                       F.count(F.lit(1)).alias("n_ratings"))
    return agg.select("item_id", mean_half_up("_total", "n_ratings").alias("avg_rating"), "n_ratings")


def ratings_by_item(liked: DataFrame) -> DataFrame:
    """``item_id, ratings``: each movie's (user_id, rating, ts) records, sorted.

    One list per movie, repeats kept, ordered by user, rating and time.  The
    list of the most popular movie is one value and is assembled in one task
    from map-side partial lists; keep this report off the training path.
    """
    return (liked.groupBy("item_id")
            .agg(F.array_sort(F.collect_list(F.struct("user_id", "rating", "ts"))).alias("ratings")))


def rating_pages_by_item(liked: DataFrame, users_per_page: int = 65_536) -> DataFrame:
    """``item_id, page, ratings``: each movie's liked records in pages, sorted like ``ratings_by_item``.

    A page holds a fixed range of user ids, so a movie that everybody rated is
    spread over many rows and tasks; its pages in order make up the whole list.
    """
    page = F.floor(F.col("user_id") / users_per_page).alias("page")
    return (liked.groupBy("item_id", page)
            .agg(F.array_sort(F.collect_list(F.struct("user_id", "rating", "ts"))).alias("ratings")))


def stage_counts(counts: Mapping[str, DataFrame]) -> DataFrame:
    """``stage, n`` rows from one-row DataFrames holding a column ``n``."""
    frames = [df.select(F.lit(name).alias("stage"), F.col("n").cast("bigint").alias("n"))
              for name, df in counts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unpivot_one_row(row_df: DataFrame, names: list[str], key: str = "check") -> DataFrame:
    """Turn a one-row DataFrame of counts into ``key, n`` rows."""
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return row_df.selectExpr(f"stack({len(names)}, {pairs}) AS (`{key}`, n)")


def rating_quality(ratings: DataFrame, catalog_ids: DataFrame,
                   catalog_bound: int | None = None) -> DataFrame:
    """Data-quality counts of a rating history as ``check, n`` rows.

    total_rows; duplicate_rows (rows minus distinct rows); repeated_pair_rows
    (rows minus distinct pairs); nan_ratings; off_scale_ratings (not NaN and
    not a half star 0.5..5.0); ts_outside_span; unknown_items (rows whose
    movie is not in the catalog).  One scan: the catalog ids are broadcast
    (bounded), rows are reduced to distinct rows and then to distinct pairs,
    each step combining map-side first, so many copies of one row are
    collapsed before any shuffle.
    """
    known = bounded_broadcast(catalog_ids.select("item_id").distinct()
                              .withColumn("_known", F.lit(True)), bound=catalog_bound)
    flagged = ratings.join(known, "item_id", "left").select(
        "user_id", "item_id", "rating", "ts",
        F.isnan("rating").alias("_nan"),
        (~F.isnan("rating") & ~F.col("rating").isin(*HALF_STAR_VALUES)).alias("_off"),
        ((F.col("ts") < SPAN_START) | (F.col("ts") > SPAN_END)).alias("_out"),
        F.col("_known").isNull().alias("_unknown"))
    per_row = flagged.groupBy("user_id", "item_id", "rating", "ts").agg(
        F.count(F.lit(1)).alias("c"),
        F.first("_nan").alias("_nan"), F.first("_off").alias("_off"),
        F.first("_out").alias("_out"), F.first("_unknown").alias("_unknown"))
    per_pair = per_row.groupBy("user_id", "item_id").agg(
        F.sum("c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("_nan"), F.col("c")).otherwise(0)).alias("nan"),
        F.sum(F.when(F.col("_off"), F.col("c")).otherwise(0)).alias("off"),
        F.sum(F.when(F.col("_out"), F.col("c")).otherwise(0)).alias("out"),
        F.sum(F.when(F.col("_unknown"), F.col("c")).otherwise(0)).alias("unknown"))
    totals = per_pair.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("total_rows"),
        (F.coalesce(F.sum("rows"), F.lit(0)) - F.coalesce(F.sum("distinct_rows"), F.lit(0))).alias("duplicate_rows"),
        (F.coalesce(F.sum("rows"), F.lit(0)) - F.count(F.lit(1))).alias("repeated_pair_rows"),
        F.coalesce(F.sum("nan"), F.lit(0)).alias("nan_ratings"),
        F.coalesce(F.sum("off"), F.lit(0)).alias("off_scale_ratings"),
        F.coalesce(F.sum("out"), F.lit(0)).alias("ts_outside_span"),
        F.coalesce(F.sum("unknown"), F.lit(0)).alias("unknown_items"))
    return unpivot_one_row(totals, ["total_rows", "duplicate_rows", "repeated_pair_rows",
                                    "nan_ratings", "off_scale_ratings", "ts_outside_span",
                                    "unknown_items"])


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, mean of non-NaN ratings, first and last ts.

    Two-level aggregate: per (user, item) first, so a very active user is
    reduced map-side to at most one row per movie before the per-user step.
    """
    not_nan = ~F.isnan("rating")
    per_pair = ratings.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum(F.when(not_nan, F.col("rating"))).alias("s"),
        F.count(F.when(not_nan, F.lit(1))).alias("m"),
        F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    return per_pair.groupBy("user_id").agg(
        F.sum("c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_items"),
        (F.sum("s") / F.sum("m")).alias("avg_rating"),
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"))


def daily_counts(ratings: DataFrame, start: int = SPAN_START, end: int = SPAN_END) -> DataFrame:
    """Rows and distinct users per UTC day, for ts within [start, end].

    The day is computed from epoch seconds arithmetically, so the session
    time zone plays no part.
    """
    in_span = ratings.where(F.col("ts").between(start, end)).select(
        F.expr("date_from_unix_date(CAST(floor(ts / 86400) AS INT))").alias("day"), "user_id")
    per_user = in_span.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("c"))
    return per_user.groupBy("day").agg(F.sum("c").alias("n_ratings"),
                                       F.count(F.lit(1)).alias("n_users"))


def rating_values(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value; all NaN ratings form one row."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def genre_stats(liked: DataFrame, catalog: DataFrame, catalog_bound: int | None = None) -> DataFrame:
    """Liked-rating count and mean per genre; a movie counts in each of its genres.

    Ratings are reduced per movie first, then joined to the broadcast
    catalog and exploded, so the explode touches one row per movie.
    """
    per_item = liked.groupBy("item_id").agg(F.count(F.lit(1)).alias("c"),
                                            F.sum("rating").alias("s"))
    cat = bounded_broadcast(catalog.select("item_id", "genres"), bound=catalog_bound)
    exploded = per_item.join(cat, "item_id", "inner").select(
        F.explode("genres").alias("genre"), "c", "s")
    return exploded.groupBy("genre").agg(F.sum("c").alias("n_ratings"),
                                         (F.sum("s") / F.sum("c")).alias("avg_rating"))


def monthly_genre_stats(liked: DataFrame, catalog: DataFrame, catalog_bound: int | None = None,
                        start: int = SPAN_START, end: int = SPAN_END) -> DataFrame:
    """Liked-rating count and mean per UTC month and genre, ts within [start, end].

    Reduced per (movie, month) first, so the broadcast catalog join and the
    genre explode see one row per movie and month, not one per rating.
    """
    month = F.expr("trunc(date_from_unix_date(CAST(floor(ts / 86400) AS INT)), 'MM')")
    per_item = (liked.where(F.col("ts").between(start, end))
                .groupBy("item_id", month.alias("month"))
                .agg(F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s")))
    cat = bounded_broadcast(catalog.select("item_id", "genres"), bound=catalog_bound)
    exploded = per_item.join(cat, "item_id", "inner").select(
        "month", F.explode("genres").alias("genre"), "c", "s")
    return exploded.groupBy("month", "genre").agg(F.sum("c").alias("n_ratings"),
                                                  (F.sum("s") / F.sum("c")).alias("avg_rating"))


def catalog_genres(catalog: DataFrame) -> DataFrame:
    """Catalog movies per genre; a repeated genre in one list counts once."""
    return (catalog.select("item_id", F.explode(F.array_distinct("genres")).alias("genre"))
            .groupBy("genre").agg(F.count(F.lit(1)).alias("n_items")))


def top_tags(valid_tags: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most used tag keys per movie (trimmed, lower-cased, non-empty).

    Ties go to the smaller key in code-point order.  Counting per (movie,
    key) combines map-side; the ranking window then sees one row per key.
    """
    keyed = valid_tags.select(
        "item_id",
        F.lower(F.regexp_replace("tag", r"^\s+|\s+$", "")).alias("tag"))
    counts = keyed.where(F.col("tag") != "").groupBy("item_id", "tag").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("item_id").orderBy(F.desc("n"), F.asc("tag"))
    return (counts.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k)
            .select("item_id", "position", "tag", "n"))
