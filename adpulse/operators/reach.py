"""Reach over any period from one stored summary per campaign and day.

A summary is a sketch of the distinct devices, at most some 16 KB however many
devices it covers.  Sketches of several days merge into that of the period, in
which a device counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "campaign string, sketch binary, dt string"
#: 2^14 counters keep the standard error at 0.8%.
_LOG_COUNTERS = 14


def daily_summaries(exposures: DataFrame) -> DataFrame:
    """(campaign, sketch, dt) from (campaign, device_key, dt) rows."""
    sketch = F.hll_sketch_agg("device_key", _LOG_COUNTERS).alias("sketch")
    return exposures.groupBy("campaign", "dt").agg(sketch).select("campaign", "sketch", "dt")


def store_days(summaries: DataFrame, path: str) -> None:
    """Add the days in ``summaries`` to the stored ones, or replace them; other days stay as they are."""
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path)


def stored_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def period_reach(summaries: DataFrame, from_dt: str, to_dt: str) -> DataFrame:
    """(campaign, devices_estimate) for the days from ``from_dt`` to ``to_dt``, both included."""
    merged = summaries.where(F.col("dt").between(from_dt, to_dt)).groupBy("campaign").agg(F.hll_union_agg("sketch").alias("s"))
    return merged.select("campaign", F.hll_sketch_estimate("s").cast("double").alias("devices_estimate"))


def trailing_reach(summaries: DataFrame, days: int) -> DataFrame:
    """(campaign, dt, days, devices_estimate) for the ``days`` days that end with each stored day."""
    numbered = summaries.withColumn("day", F.unix_date(F.to_date("dt")))
    period = Window.partitionBy("campaign").orderBy("day").rangeBetween(1 - days, 0)
    merged = numbered.withColumn("merged", F.hll_union_agg("sketch").over(period))
    estimate = F.hll_sketch_estimate("merged").cast("double")
    return merged.select("campaign", "dt", F.lit(days).alias("days"), estimate.alias("devices_estimate"))
