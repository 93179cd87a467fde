"""Daily exposure and click totals kept by a stream with an event-time watermark.

The state holds the days still open: a day is evicted once the watermark
(newest record time minus the delay) passes its end, and records arriving
for an evicted day are dropped.  Each micro-batch upserts the days it
changed into a day-partitioned totals table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.fields import CLICK, EXPOSURE, POSITION
from adpulse.functions.timefmt import day_text
from adpulse.operators import counts, records

TOTALS_SCHEMA = "exposure_amounts long, click_amounts long, dt string"


def daily_counts(envelopes: DataFrame, watermark: str = "1 hour") -> DataFrame:
    """Streaming aggregation of exposures and clicks per one-day window."""
    s = envelopes.withWatermark("timestamp", watermark).dropDuplicatesWithinWatermark(POSITION)
    c = records.clean(s).where(F.col("rt").isin(counts.COUNTED))
    return c.groupBy(F.window("timestamp", "1 day").alias("w")).agg(
        F.count_if(F.col("rt") == EXPOSURE).alias("exposure_amounts"),
        F.count_if(F.col("rt") == CLICK).alias("click_amounts"),
    )


def start(
    envelopes: DataFrame, out_path: str, checkpoint: str, watermark: str = "1 hour", available_now: bool = False,
    trigger_seconds: int = 59,
) -> StreamingQuery:
    """Start the stream; changed days are upserted into ``out_path`` each micro-batch."""

    def upsert(df: DataFrame, _batch_id: int) -> None:
        df.select("exposure_amounts", "click_amounts", day_text(F.col("w.start")).alias("dt")).write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(out_path)

    w = daily_counts(envelopes, watermark).writeStream.outputMode("update").foreachBatch(upsert).option(
        "checkpointLocation", checkpoint
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w.start()


def read(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(TOTALS_SCHEMA).parquet(out_path).select("dt", "exposure_amounts", "click_amounts")
