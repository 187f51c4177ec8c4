"""Readers for the project's tables, each with a fixed schema.

Every table is read with an explicit schema, never an inferred one.  A table
is stored as ``<data_dir>/<name>.parquet`` (a file or a folder of files).
Columns that the data model promises are never null are checked on read, so a
missing field fails the job instead of being dropped silently by a later
filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.checks import require_non_null

# Schemas of the stored tables, as DDL.
RATINGS_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"
MOVIES_SCHEMA = "pos BIGINT, item_id BIGINT, title STRING, genres STRING"
LINKS_SCHEMA = "pos BIGINT, item_id STRING, imdb_id STRING, tmdb_id STRING"
TAGS_SCHEMA = "pos BIGINT, user_id STRING, item_id STRING, tag STRING, ts STRING"
RATING_FILES_SCHEMA = "file_name STRING, line_no INT, line STRING, uploaded_at TIMESTAMP"
RATING_REMOVALS_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, requested_at TIMESTAMP"
USER_FACTORS_SCHEMA = "user_id BIGINT, features ARRAY<FLOAT>"
ITEM_FACTORS_SCHEMA = "item_id BIGINT, features ARRAY<FLOAT>"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "links": LINKS_SCHEMA,
    "tags": TAGS_SCHEMA,
    "rating_files": RATING_FILES_SCHEMA,
    "rating_removals": RATING_REMOVALS_SCHEMA,
    "user_factors": USER_FACTORS_SCHEMA,
    "item_factors": ITEM_FACTORS_SCHEMA,
}

# Columns each table must always fill; a null there fails the job.
REQUIRED = {
    "ratings": ("user_id", "item_id", "rating", "ts"),
    "movies": ("pos", "item_id", "title", "genres"),
    "links": ("pos", "item_id", "imdb_id", "tmdb_id"),
    "tags": ("pos", "user_id", "item_id", "tag", "ts"),
    "rating_files": ("file_name", "line_no", "line", "uploaded_at"),
    "rating_removals": ("user_id", "item_id", "rating", "requested_at"),
    "user_factors": ("user_id", "features"),
    "item_factors": ("item_id", "features"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_state(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """What changes whenever a table's files are added, removed or replaced:
    path, time of the last change, number of files and bytes.

    Hadoop's file system adds them up, so no file names reach Python.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    total = fs.getContentSummary(path)
    return (name, path.toString(), fs.getFileStatus(path).getModificationTime(), total.getFileCount(), total.getLength())


# Column sets already checked for missing values, by the state of their table,
# so a table is checked once per session and again whenever it changes.
_CHECKED: set[tuple] = set()


def read_table(spark: SparkSession, data_dir: str, name: str, validate: bool = True,
               columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its fixed schema.

    ``columns`` limits the scan to the columns a job needs; only those are
    checked for missing values, so the others are never read.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    if not validate:
        return df
    required = tuple(c for c in REQUIRED[name] if c in df.columns)
    key = (required, *table_state(spark, data_dir, name))
    if key not in _CHECKED:
        require_non_null(df, required, name)
        _CHECKED.add(key)
    return df


_COUNTS: dict[tuple, int] = {}


def row_count(spark: SparkSession, data_dir: str, name: str) -> int:
    """Rows of a stored table, counted again only when the table changes.

    A Parquet count reads no column data.  Derived tables (distinct ids, the
    catalog) never have more rows than their source, so this is the bound
    used before broadcasting them.
    """
    key = table_state(spark, data_dir, name)
    if key not in _COUNTS:
        _COUNTS[key] = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name)).count()
    return _COUNTS[key]


_RANKS: dict[tuple, int | None] = {}


def factor_rank(spark: SparkSession, data_dir: str) -> int | None:
    """Length of the saved factor vectors, read from one row; None without rows."""
    key = table_state(spark, data_dir, "item_factors")
    if key not in _RANKS:
        row = item_factors(spark, data_dir).first()
        _RANKS[key] = len(row["features"]) if row else None
    return _RANKS[key]


def ratings(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Rating events: ``user_id, item_id, rating, ts`` (epoch seconds)."""
    return read_table(spark, data_dir, "ratings", columns=columns)


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalog lines: ``pos, item_id, title, genres`` in file order."""
    return read_table(spark, data_dir, "movies")


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw link lines: ``pos`` and three text ids."""
    return read_table(spark, data_dir, "links")


def tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tag lines: ``pos`` and four text fields."""
    return read_table(spark, data_dir, "tags")


def rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of uploaded rating CSV files."""
    return read_table(spark, data_dir, "rating_files")


def rating_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests to remove single (user, item, rating) records."""
    return read_table(spark, data_dir, "rating_removals")


def user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_factors")


def item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_factors")
