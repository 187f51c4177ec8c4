"""Catalog, tag and link tables built from raw lines in file order.

"First" and "last" always mean file order (the ``pos`` column), never time
order.  ``pos`` may be a number (stored tables) or the struct a CSV scan
produces; both sort correctly.  One row per key is chosen with
``max_by``/``min_by`` aggregates, which combine map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.genres import split_genres
from reelrank.functions.parsing import parse_decimal, parse_digits, parse_whole_number


def keep_last(df: DataFrame, key: Sequence[str] | str, order: str,
              columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: ``columns`` from the row with the largest ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col(order)).alias("_last"))
    return picked.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in columns])


def load_catalog(movies_raw: DataFrame) -> DataFrame:
    """One row per movie: ``item_id, title, genres ARRAY<STRING>``.

    The line with the largest ``pos`` wins (later lines correct earlier
    ones); the title is kept exactly; genres are split by ``split_genres``.
    """
    last = keep_last(movies_raw, "item_id", "pos", ["title", "genres"])
    return last.select("item_id", "title", split_genres("genres").alias("genres"))


def catalog_ids(movies_raw: DataFrame) -> DataFrame:
    """Distinct catalog item ids (no need to resolve titles)."""
    return movies_raw.select("item_id").distinct()


def catalog_items(catalog: DataFrame, titles: bool = False) -> DataFrame:
    """Project the catalog to ids, or ids and titles."""
    return catalog.select("item_id", "title") if titles else catalog.select("item_id")


def valid_tag_rows(tags_raw: DataFrame) -> DataFrame:
    """Tag lines whose user and item are whole numbers and ts a decimal number.

    Columns: pos, user_id BIGINT, item_id BIGINT, tag (unchanged), ts DOUBLE.
    """
    parsed = tags_raw.select(
        "pos",
        parse_whole_number("user_id").alias("user_id"),
        parse_whole_number("item_id").alias("item_id"),
        F.col("tag"),
        parse_decimal("ts").alias("ts"),
    )
    return parsed.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
                        & F.col("ts").isNotNull())


def invalid_tag_count(tags_raw: DataFrame) -> DataFrame:
    """One row: the number of tag lines skipped as invalid."""
    ok = (parse_whole_number("user_id").isNotNull() & parse_whole_number("item_id").isNotNull()
          & parse_decimal("ts").isNotNull())
    return tags_raw.agg(F.count_if(~ok).alias("n_invalid"))


def item_tags(tags_raw: DataFrame) -> DataFrame:
    """Tags of each movie in file order, with the first valid tagger and time.

    Columns: item_id, first_user_id, tags ARRAY<STRING>, first_ts DOUBLE.  Tags
    keep repeats and their exact text.  The list of a movie is one value, so
    the whole list of the most-tagged movie is built in one task; the partial
    lists are combined map-side first.
    """
    valid = valid_tag_rows(tags_raw)
    agg = valid.groupBy("item_id").agg(
        F.min_by(F.struct("user_id", "ts"), F.col("pos")).alias("first"),
        F.array_sort(F.collect_list(F.struct("pos", "tag"))).alias("ordered"),
    )
    return agg.select(
        "item_id",
        F.col("first.user_id").alias("first_user_id"),
        F.transform("ordered", lambda x: x["tag"]).alias("tags"),
        F.col("first.ts").alias("first_ts"),
    )


def item_tag_pages(tags_raw: DataFrame, lines_per_page: int = 1_000_000) -> DataFrame:
    """``item_id, page, tags``: each movie's tags in file order, in pages of a fixed range of line numbers.

    The pages of a movie in order make up its whole list; none outgrows one task.
    """
    page = F.floor(F.col("pos") / lines_per_page).alias("page")
    ordered = F.array_sort(F.collect_list(F.struct("pos", "tag")))
    return valid_tag_rows(tags_raw).groupBy("item_id", page).agg(
        F.transform(ordered, lambda x: x["tag"]).alias("tags"))


def valid_link_rows(links_raw: DataFrame) -> DataFrame:
    """Link lines whose item and IMDb ids are digit strings (spaces trimmed)."""
    parsed = links_raw.select(
        "pos",
        parse_digits("item_id").alias("item_id"),
        parse_digits("imdb_id").alias("imdb_id"),
        parse_digits("tmdb_id").alias("tmdb_id"),
    )
    return parsed.where(F.col("item_id").isNotNull() & F.col("imdb_id").isNotNull())


def invalid_link_count(links_raw: DataFrame) -> DataFrame:
    """One row: the number of link lines skipped as invalid."""
    ok = parse_digits("item_id").isNotNull() & parse_digits("imdb_id").isNotNull()
    return links_raw.agg(F.count_if(~ok).alias("n_invalid"))


def item_links(links_raw: DataFrame) -> DataFrame:
    """External ids per movie: ``item_id, imdb_id, tmdb_id`` (tmdb may be null).

    The valid line with the largest ``pos`` wins; leading zeros are lost.
    """
    return keep_last(valid_link_rows(links_raw), "item_id", "pos", ["imdb_id", "tmdb_id"])
