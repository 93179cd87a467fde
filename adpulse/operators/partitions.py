"""Per topic-partition scans over offset order, split so that hot partitions stay parallel.

A topic partition fed by a hot campaign key can hold a large share of all
records, so a window partitioned by (topic, partition) alone would put it in
one task.  These scans cut each partition into offset ranges of fixed width,
run the window inside each range, and carry state across ranges through one
summary row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART = ["topic", "partition"]
DEFAULT_RANGE = 1 << 20


def _with_range(df: DataFrame, width: int) -> DataFrame:
    return df.withColumn("_range", F.floor(F.col("offset") / F.lit(width)).cast("long"))


def offset_gaps(positions: DataFrame, width: int = DEFAULT_RANGE) -> DataFrame:
    """Runs of missing offsets between consecutive distinct offsets of each partition."""
    offs = _with_range(positions.select(*PART, "offset").distinct(), width)
    w = Window.partitionBy(*PART, "_range").orderBy("offset")
    inner = offs.withColumn("prev", F.lag("offset").over(w)).where(F.col("prev").isNotNull())
    bounds = offs.groupBy(*PART, "_range").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    wb = Window.partitionBy(*PART).orderBy("_range")
    across = bounds.withColumn("prev", F.lag("hi").over(wb)).where(F.col("prev").isNotNull())
    pairs = inner.select(*PART, "prev", "offset").unionByName(
        across.select(*PART, "prev", F.col("lo").alias("offset"))
    )
    return pairs.where(F.col("offset") > F.col("prev") + 1).select(
        *PART,
        (F.col("prev") + 1).alias("first_missing"),
        (F.col("offset") - 1).alias("last_missing"),
        (F.col("offset") - F.col("prev") - 1).alias("missing"),
    )


def ahead_times(positions: DataFrame, width: int = DEFAULT_RANGE) -> DataFrame:
    """Add ``ahead_time``: the latest timestamp among records of the partition with a smaller offset."""
    rows = _with_range(positions, width)
    w = Window.partitionBy(*PART, "_range").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.withColumn("_inner", F.max("timestamp").over(w))
    per_range = rows.groupBy(*PART, "_range").agg(F.max("timestamp").alias("_rmax"))
    wb = Window.partitionBy(*PART).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.withColumn("_carry", F.max("_rmax").over(wb)).drop("_rmax")
    joined = inner.join(carried, [*PART, "_range"], "left")
    return joined.withColumn("ahead_time", F.greatest("_inner", "_carry")).drop("_inner", "_carry", "_range")
