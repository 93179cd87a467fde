"""Where jobs that write keep their output: a fresh folder under the shared checkpoint directory.

Jobs never fall back to a machine-local temporary folder.  The cluster names
a shared folder in ``spark.checkpoint.dir`` (or through
``SparkContext.setCheckpointDir``); each run writes below it in a folder of
its own, so reruns and concurrent runs never collide.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a SparkContext (Spark Connect) rely on the setting
            root = None
    if not root:
        raise ValueError(
            "No shared folder for job output: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder path for one run of ``job`` (created by the first write)."""
    return f"{checkpoint_root(spark)}/adpulse/{job}/{uuid.uuid4().hex}"


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows``, written and read again: smaller than a checkpoint, and of a size that Spark knows."""
    path = run_dir(rows.sparkSession, job)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


@contextmanager
def briefly_stored(rows: DataFrame, job: str) -> Iterator[DataFrame]:
    """As ``stored``, for a table that only the steps inside need: its folder, a new one, goes when they are done."""
    spark, path = rows.sparkSession, run_dir(rows.sparkSession, job)
    rows.write.option("compression", "zstd").parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, shuffle files go as soon as the step that made them has stored its result.

    Otherwise they stay until the driver collects garbage, and a job of many
    steps holds most of them at once.  It is for steps that store what they
    find: a data frame made inside shuffles anew each time it runs.
    """
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)
