"""Readers for comma-separated text files (ratings, movies, tags, links).

Each file has one header line, which is skipped unread; fields are bound by
position and every field is first read as a string.  ``pos`` records the file
order of a line as a sortable struct (file path, split start, row id), computed
on the scan before any shuffle, so "first" and "last" line can be decided
later by ``min_by``/``max_by`` without a driver-side loop.

Two dialects:

* ``"csv"`` (default) -- real CSV: double quotes group fields and ``""`` is an
  escaped quote, so a title like ``"Harbor, The (1994)"`` stays whole.
* ``"raw"`` -- a plain split on every comma, quotes being ordinary
  characters, with trailing empty fields dropped.  Tag lines in this dialect
  keep commas inside the tag: the tag is every field between the item id and
  the last field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.checks import require
from reelrank.functions.parsing import parse_decimal, parse_whole_number

DIALECTS = ("csv", "raw")


def _file_order() -> F.Column:
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("row"),
    )


def read_delimited(spark: SparkSession, path: str, columns: Sequence[str],
                   dialect: str = "csv", multi_line: bool = False) -> DataFrame:
    """Read header-led comma-separated files as string columns plus ``pos``.

    In the ``csv`` dialect missing trailing fields are null and extra fields
    are ignored; with ``multi_line`` quoted fields may hold line breaks, and each
    file is read by one task.  In the ``raw`` dialect the split fields are also returned as
    the array column ``fields``.
    """
    if dialect not in DIALECTS:
        raise ValueError(f"dialect must be one of {DIALECTS}, got {dialect!r}")
    if dialect == "csv":
        schema = ", ".join(f"`{c}` STRING" for c in columns)
        df = (spark.read.schema(schema)
              .option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
              .option("multiLine", multi_line)
              .csv(path))
        return df.select(_file_order().alias("pos"), *columns)
    # raw: one string per line (no quoting, a separator that cannot occur).
    lines = (spark.read.schema("line STRING")
             .option("header", True).option("sep", "\u0001").option("quote", "")
             .option("escape", "\u0002").csv(path))
    fields = F.split(F.regexp_replace(F.coalesce(F.col("line"), F.lit("")), ",+$", ""), ",", -1)
    df = lines.select(_file_order().alias("pos"), fields.alias("fields"))
    return df.select("pos", "fields", *[
        F.try_element_at("fields", F.lit(i + 1)).alias(c) for i, c in enumerate(columns)])


def read_ratings_csv(spark: SparkSession, path: str, dialect: str = "csv") -> DataFrame:
    """Typed rating events from ``userId,movieId,rating,timestamp`` files.

    A row whose user, item or time is not a whole number, or whose rating is
    not a decimal number or ``NaN``, fails the job.  Extra fields are ignored.
    """
    raw = read_delimited(spark, path, ["user_id", "item_id", "rating", "ts"], dialect)
    parsed = raw.select(
        parse_whole_number("user_id").alias("user_id"),
        parse_whole_number("item_id").alias("item_id"),
        parse_decimal("rating", allow_nan=True).alias("rating"),
        parse_whole_number("ts").alias("ts"),
    )
    ok = (F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
          & F.col("rating").isNotNull() & F.col("ts").isNotNull())
    return parsed.select(
        *[require(ok, F.col(c), f"ratings file {path}: unparseable row").alias(c)
          for c in ("user_id", "item_id", "rating", "ts")])


def read_movies_csv(spark: SparkSession, path: str, dialect: str = "csv", multi_line: bool = False) -> DataFrame:
    """Raw catalog lines ``pos, item_id, title, genres``; a bad id fails the job.

    With ``multi_line`` quoted titles may hold line breaks.
    """
    raw = read_delimited(spark, path, ["item_id", "title", "genres"], dialect, multi_line)
    item = parse_whole_number("item_id")
    return raw.select(
        "pos",
        require(item.isNotNull(), item, f"movies file {path}: unparseable movie id").alias("item_id"),
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.coalesce(F.col("genres"), F.lit("")).alias("genres"),
    )


def read_tags_csv(spark: SparkSession, path: str, dialect: str = "csv") -> DataFrame:
    """Raw tag lines ``pos, user_id, item_id, tag, ts`` as text.

    Validation (skipping bad lines) is left to ``operators.catalog``; an empty
    tag reads as the empty string.
    """
    if dialect == "raw":
        raw = read_delimited(spark, path, ["user_id", "item_id"], "raw")
        n = F.size("fields")
        tag = F.array_join(F.slice("fields", 3, F.greatest(n - F.lit(3), F.lit(1))), ",")
        ts = F.when(n >= 4, F.element_at("fields", -1))
        return raw.select("pos", "user_id", "item_id",
                          F.coalesce(tag, F.lit("")).alias("tag"), ts.alias("ts"))
    raw = read_delimited(spark, path, ["user_id", "item_id", "tag", "ts"], "csv")
    return raw.select("pos", "user_id", "item_id",
                      F.coalesce(F.col("tag"), F.lit("")).alias("tag"), "ts")


def read_links_csv(spark: SparkSession, path: str, dialect: str = "csv") -> DataFrame:
    """Raw link lines ``pos, item_id, imdb_id, tmdb_id`` as text (empty for missing)."""
    raw = read_delimited(spark, path, ["item_id", "imdb_id", "tmdb_id"], dialect)
    return raw.select("pos", *[F.coalesce(F.col(c), F.lit("")).alias(c)
                               for c in ("item_id", "imdb_id", "tmdb_id")])


def read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a folder of uploaded rating files, as the ``rating_files`` table holds them.

    Columns: file_name, line_no (from 1), line, uploaded_at (time of the file's last change).
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("uploaded_at"), _file_order().alias("pos"))
    in_file = Window.partitionBy("file_name").orderBy("pos")
    return lines.select("file_name", F.row_number().over(in_file).alias("line_no"), "line", "uploaded_at")
