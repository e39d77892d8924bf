"""Session settings and the shared folder jobs write their tables and checkpoints to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Session settings every job relies on.

    Times carry no zone and are read as UTC wall clock; adaptive execution
    coalesces small shuffles and splits skewed join partitions at run time.  Times are
    stored as integers, which Parquet writes faster than its older form, and a task keeps
    the files of several days open instead of sorting its rows by day.  A union keeps the tasks
    of its parts, also where each part is a single task.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "32")
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this setting must name storage every executor can reach.  Only
    when it is unset and Spark runs in local mode does this pick a fresh local
    folder, since there the driver's disk is the only disk.
    """
    base = spark.sparkContext.getCheckpointDir()
    if base is None:
        base = spark.conf.get(CHECKPOINT_CONF, None)
        if not base:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
            base = tempfile.mkdtemp(prefix="sensorlake-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = f"{base.rstrip('/')}/sensorlake/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made, in whatever store it lies."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def run_together(*actions):
    """Run independent Spark actions as concurrent jobs and return their results in order.

    Each action is submitted from its own thread, so jobs that cannot fill the
    cluster on their own (one table per feed, say) share it instead of queueing.
    The first error is raised after all actions have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
