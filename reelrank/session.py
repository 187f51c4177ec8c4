"""Session-level helpers: a configured local session and the shared work folder.

Long jobs cut their lineage by checkpointing or by writing intermediate tables.
Both go to the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting.  The library never invents a folder on a
cluster; only a local-mode session without the setting gets a private folder
under the system temporary directory.
"""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "reelrank") -> SparkSession:
    """A local session tuned for small runs: AQE on, UTC, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    Order of preference: the folder already set on the SparkContext, then the
    ``spark.checkpoint.dir`` setting.  A local-mode session with neither gets
    a fresh private folder; a cluster session with neither is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder: long fits and "
                "resumable jobs keep their intermediate tables there")
        configured = tempfile.mkdtemp(prefix="reelrank-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/reelrank-work/{name}-{uuid.uuid4().hex[:12]}"


def free_unused(spark: SparkSession) -> None:
    """Let Spark drop the cached rows and shuffle files that no table in use needs.

    Spark does so when its driver collects garbage, which a driver with memory to spare
    may leave for half an hour.  A job that fits one model after another calls this
    between the fits, so that its disk does not fill with the files of all of them.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system for any scheme."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder, through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())
