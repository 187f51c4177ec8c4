"""Streaming readers for the stored tables.

A table is ``<folder>/<name>.parquet``, either a folder of Parquet files (new
files dropped into it arrive as new micro-batches) or a single file (streamed
from its parent folder through a file-name filter).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import is_dir
from reelrank.sources.tables import SCHEMAS, table_path


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``data_dir`` with its fixed schema."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    parent, leaf = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", leaf).parquet(parent)
