"""A ratings table on disk of which a job writes only what changes.

Rows lie in folders ``batch=<name>/bucket=<number>-of-<count>``: one batch for each
load, its rows spread over buckets by a hash of the user.  A new batch leaves all
others alone, and loading a batch again replaces it.  Jobs that remove or update
ratings rewrite only the buckets that hold such rows.

Changed buckets are written to the work folder first, and Spark puts new files in place of old ones
only when all of them are complete.  A job stopped before that leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.joins import restrict_to_keys
from reelrank.session import exists, work_path
from reelrank.sources.tables import RATINGS_SCHEMA

#: Buckets of a new table.  A bucket should hold some files' worth of ratings.
DEFAULT_BUCKETS = 64
PLACE = ["batch", "bucket"]


def stored_ratings(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a table, with the ``batch`` and ``bucket`` they lie in."""
    return spark.read.schema(f"{RATINGS_SCHEMA}, batch STRING, bucket STRING").parquet(table)


def _bucket(count: int) -> Column:
    return F.format_string("%05d-of-%05d", F.pmod(F.hash(F.col("user_id").cast("long")), F.lit(count)), F.lit(count))


def _replace(rows: DataFrame, table: str) -> None:
    """Put ``rows`` in place of everything in the buckets that they lie in."""
    (rows.hint("rebalance", *PLACE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PLACE).parquet(table))


def _replace_buckets(spark: SparkSession, table: str, places: DataFrame, rows: DataFrame) -> int:
    """Put ``rows`` in place of all rows in ``places``; returns how many these are.

    Only the names of buckets come to the driver.
    """
    old = {tuple(place) for place in places.collect()}
    staged = work_path(spark, "changed-ratings")
    rows.write.parquet(staged)
    rows = spark.read.schema(rows.schema).parquet(staged)
    _replace(rows, table)
    # Spark replaces only buckets that it has rows for: the others are left without rows here.
    for batch, bucket in old - {tuple(place) for place in rows.select(*PLACE).distinct().collect()}:
        rows.limit(0).drop(*PLACE).write.mode("overwrite").parquet(f"{table}/batch={batch}/bucket={bucket}")
    return len(old)


def write_batch(ratings: DataFrame, table: str, batch: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Add ``ratings`` to a table as one batch; the same batch written again replaces its rows.

    ``batch`` may hold letters, digits, ``-`` and ``_``.
    """
    if not batch.replace("-", "").replace("_", "").isalnum():
        raise ValueError(f"not a name for a batch: {batch!r}")
    spark = ratings.sparkSession
    rows = ratings.select("user_id", "item_id", "rating", "ts", F.lit(batch).alias("batch"), _bucket(buckets).alias("bucket"))
    if not exists(spark, table):
        _replace(rows, table)
        return
    before = stored_ratings(spark, table).where(F.col("batch") == batch).select(*PLACE).distinct()
    _replace_buckets(spark, table, before, rows)


def remove_from_table(spark: SparkSession, table: str, unwanted: DataFrame) -> int:
    """Remove every record that matches ``unwanted`` on user, item and rating; returns how many buckets were rewritten.

    Three columns of the history are scanned for the buckets in question; only those are read whole and written.
    """
    record = ["user_id", "item_id", "rating"]
    keys = unwanted.select(*[F.col(c).cast(t).alias(c) for c, t in zip(record, ("long", "long", "double"))]).distinct()
    history = stored_ratings(spark, table)
    found = restrict_to_keys(history, keys, record).select(*PLACE).distinct().collect()
    places = spark.createDataFrame(found, "batch STRING, bucket STRING")
    # One row for each bucket of the table at most, so the other buckets are never opened.
    touched = history.join(F.broadcast(places), PLACE, "left_semi")
    return _replace_buckets(spark, table, places, touched.join(keys, record, "left_anti").select(history.columns))


def update_table(spark: SparkSession, table: str, updates: DataFrame, merge) -> int:
    """Merge ``updates`` into a table of one batch; returns how many buckets were rewritten.

    ``merge(current, updates)`` gets the rows of the buckets in which users of ``updates`` lie.
    """
    history = stored_ratings(spark, table)
    batch, bucket = history.select(*PLACE).first()
    count = int(bucket.rpartition("-")[2])
    places = updates.select(F.lit(batch).alias("batch"), _bucket(count).alias("bucket")).distinct()
    merged = merge(history.join(F.broadcast(places), PLACE, "left_semi"), updates)
    rows = merged.select("user_id", "item_id", "rating", "ts", F.lit(batch).alias("batch"), _bucket(count).alias("bucket"))
    return _replace_buckets(spark, table, places, rows)
