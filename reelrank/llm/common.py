"""What the corpus operators share: intermediate tables and size-checked joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import work_path

#: Rows of a side that may be broadcast; its rows hold a few numbers each.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    The table cuts the lineage, is computed once however often it is used, and
    survives the loss of executors.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_few(left: DataFrame, right: DataFrame, on: list[str] | Column, how: str = "inner",
             size: int | None = None) -> DataFrame:
    """Join ``right``, a stored table of narrow rows that is usually small.

    It is broadcast up to ``BROADCAST_ROWS`` rows, so that ``left`` needs no
    shuffle; beyond that, both sides are shuffled.  ``size`` is given where
    rows hold lists: the number of their items.
    """
    if (right.count() if size is None else size) <= BROADCAST_ROWS:
        right = F.broadcast(right)
    return left.join(right, on, how)


def with_found(docs: DataFrame, finder: Callable[[], Callable[[list[str | None]], list[pa.Array]]],
               added: dict[str, str]) -> DataFrame:
    """The rows of ``docs`` with the columns ``added`` (names and types) that a Python function finds in their texts.

    ``finder`` is called once in each task and returns the function, which takes a list of
    texts.  Only the texts become Python objects: all other columns pass
    through as they are, large ids next to missing ones included.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder()
        for batch in batches:
            *others, texts = batch.columns
            yield pa.RecordBatch.from_arrays([*others, *find(texts.to_pylist())], names=[*batch.schema.names[:-1], *added])

    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in {a.lower() for a in added}])
    schema = kept.schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return kept.select("*", F.col("text").alias("_text")).mapInArrow(run, schema)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")
