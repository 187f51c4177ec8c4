"""An append-only change log written by ``foreachBatch``, one folder per epoch.

Each micro-batch's output goes to ``<path>/<part>/epoch=<id>`` with overwrite,
so a batch that is replayed after a failure or restart replaces its own
earlier attempt instead of adding to it: together with the query's
checkpoint this gives exactly-once results.  Readers reconstruct the current
table from the log: the newest row per key, a merge, or an anti join.

A long-running stream compacts its log: the epochs since the last compaction are
merged into one segment, ``<path>/<part>-segments/upto=<E>``, and readers combine
the complete segments with the epochs after them.  A row is thus rewritten once,
however long the stream runs.  A segment is complete once its ``_SUCCESS``
marker exists; a replayed compaction rewrites the same segment.  Epoch folders
that a segment covers are skipped by readers, never deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.session import exists

# Compact a part on every this-many-th epoch.
DEFAULT_COMPACT_EVERY = 50


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


class ChangeLog:
    """Epoch-partitioned parts under one folder, with optional merged segments."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def part_path(self, part: str) -> str:
        return f"{self.path}/{part}"

    def segment_root(self, part: str) -> str:
        return f"{self.path}/{part}-segments"

    def write(self, df: DataFrame, part: str, epoch_id: int) -> None:
        """Write one batch's rows of ``part`` for ``epoch_id`` (idempotent)."""
        df.write.mode("overwrite").parquet(f"{self.part_path(part)}/epoch={int(epoch_id)}")

    def segments(self, spark: SparkSession, part: str, before_epoch: int | None = None) -> list[int]:
        """Last epochs of the complete segments (below ``before_epoch`` if given), ascending."""
        root = self.segment_root(part)
        ends = [int(name[len("upto="):]) for name in _list_dirs(spark, root)
                if name.startswith("upto=") and exists(spark, f"{root}/{name}/_SUCCESS")]
        return sorted(e for e in ends if before_epoch is None or e < before_epoch)

    def _epochs(self, spark: SparkSession, part: str, schema: str, after: int | None,
                before: int | None) -> DataFrame:
        path = self.part_path(part)
        if not exists(spark, path):
            return spark.createDataFrame([], f"{schema}, epoch INT")
        df = spark.read.schema(f"{schema}, epoch INT").option("basePath", path).parquet(path)
        if after is not None:
            df = df.where(F.col("epoch") > F.lit(after))
        if before is not None:
            df = df.where(F.col("epoch") < F.lit(int(before)))
        return df

    def read(self, spark: SparkSession, part: str, schema: str,
             before_epoch: int | None = None, segments_before: int | None = None) -> DataFrame:
        """Rows of ``part`` with their ``epoch``; only epochs < ``before_epoch`` if given.

        Rows of a segment carry its last epoch; with ``segments_before`` only
        segments that end before that epoch are used.
        """
        ends = self.segments(spark, part, segments_before if segments_before is not None else before_epoch)
        recent = self._epochs(spark, part, schema, ends[-1] if ends else None, before_epoch)
        if not ends:
            return recent
        root = self.segment_root(part)
        merged = (spark.read.schema(f"{schema}, upto INT").option("basePath", root)
                  .parquet(*[f"{root}/upto={e}" for e in ends]).withColumnRenamed("upto", "epoch"))
        return merged.unionByName(recent)

    def compact(self, spark: SparkSession, part: str, schema: str, epoch_id: int,
                merge: Callable[[DataFrame], DataFrame]) -> None:
        """Write the merged rows of the epochs after the last segment as a new one.

        ``merge`` turns log rows (with ``epoch``) into fewer rows in the part's
        own schema, for example the newest row per key or a per-key sum.
        Readers merge the segments once more.
        """
        # Only segments of earlier epochs count, so a replayed compaction
        # covers the same epochs as its first attempt.
        ends = self.segments(spark, part, int(epoch_id))
        rows = self._epochs(spark, part, schema, ends[-1] if ends else None, int(epoch_id) + 1)
        columns = spark.createDataFrame([], schema).columns
        (merge(rows).select(*columns).write.mode("overwrite")
         .parquet(f"{self.segment_root(part)}/upto={int(epoch_id)}"))

    def maybe_compact(self, spark: SparkSession, part: str, schema: str, epoch_id: int,
                      merge: Callable[[DataFrame], DataFrame],
                      every: int = DEFAULT_COMPACT_EVERY) -> None:
        """Compact on every ``every``-th epoch (``every <= 0`` turns it off)."""
        if every <= 0 or (int(epoch_id) + 1) % every:
            return
        self.compact(spark, part, schema, epoch_id, merge)

    @staticmethod
    def newest(df: DataFrame, key: list[str]) -> DataFrame:
        """The row of the highest epoch per key."""
        w = Window.partitionBy(*key).orderBy(F.desc("epoch"))
        return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
