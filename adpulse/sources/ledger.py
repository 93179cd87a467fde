"""The offset ledger: committed next-read positions per consumer group."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("module", T.StringType()),
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("until_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

GROUP_KEY = ["module", "group_id", "topic", "partition"]


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def latest_commits(ledger: DataFrame) -> DataFrame:
    """Latest commit per (module, group, topic, partition) with its commit count.

    Latest is the greatest committed_at, ties going to the greater
    until_offset; identical repeated rows are one commit.  A single
    aggregation: ``max`` over a (committed_at, until_offset) struct picks the
    winner without a window sort.
    """
    commits = ledger.select(*GROUP_KEY, "committed_at", "until_offset").distinct()
    return (
        commits.groupBy(*GROUP_KEY)
        .agg(
            F.max(F.struct("committed_at", "until_offset")).alias("_last"),
            F.count(F.lit(1)).alias("commits"),
        )
        .select(
            *GROUP_KEY,
            F.col("_last.until_offset").alias("until_offset"),
            F.col("_last.committed_at").alias("committed_at"),
            "commits",
        )
    )


def group_positions(ledger: DataFrame, module: str, group_id: str) -> DataFrame:
    """(topic, partition, position) of one consumer group."""
    scoped = ledger.where((F.col("module") == module) & (F.col("group_id") == group_id))
    return (
        scoped.groupBy("topic", "partition")
        .agg(F.max(F.struct("committed_at", "until_offset")).alias("_last"))
        .select("topic", "partition", F.col("_last.until_offset").alias("position"))
    )


def unread(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or past their partition's position; partitions without one read from the start.

    The positions hold one row per topic partition of one group, so the join
    is broadcast by Spark's size check (or AQE at run time) when small.
    """
    joined = records.join(positions, ["topic", "partition"], "left")
    return joined.where(F.col("position").isNull() | (F.col("offset") >= F.col("position"))).drop("position")


def next_positions(records: DataFrame, positions: DataFrame, module: str, group_id: str) -> DataFrame:
    """New ledger rows: per partition the larger of the old position and max(offset)+1.

    Partitions without new records keep their old position, so a commit never
    moves a group backwards.
    """
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    merged = ends.join(positions, ["topic", "partition"], "full_outer")
    return merged.select(
        F.lit(module).alias("module"),
        F.lit(group_id).alias("group_id"),
        "topic",
        "partition",
        F.greatest("end_offset", "position").alias("until_offset"),
    )


def regressions(ledger: DataFrame) -> DataFrame:
    """Commits whose until_offset is below that of the commit just before them."""
    commits = ledger.select(*GROUP_KEY, "committed_at", "until_offset").distinct()
    w = Window.partitionBy(*GROUP_KEY).orderBy("committed_at", "until_offset")
    prev = commits.withColumn("previous_offset", F.lag("until_offset").over(w))
    return prev.where(F.col("until_offset") < F.col("previous_offset")).select(
        *GROUP_KEY,
        "committed_at",
        "until_offset",
        "previous_offset",
        (F.col("previous_offset") - F.col("until_offset")).alias("moved_back"),
    )


def starting_offsets(positions: DataFrame) -> str:
    """The ``startingOffsets`` option of a broker stream, from a group's positions.

    ``positions`` holds (topic, partition, position), one row per topic
    partition, so the list brought to the driver is as long as the number of
    partitions.  Partitions without a position start from the earliest
    offset when the caller lists them with a null position.
    """
    out: dict[str, dict[str, int]] = {}
    for r in positions.select("topic", "partition", "position").collect():
        out.setdefault(r.topic, {})[str(r.partition)] = -2 if r.position is None else int(r.position)
    return json.dumps(out, sort_keys=True)
