"""What became of each exposure, kept up to date while the topic is read.

Two queries, each with its own checkpoint:

* **touches** reads the topic, drops redelivered copies and appends the
  exposures and clicks of known devices to a table by day;
* **outcomes** streams from that table.  A new record can change only the
  exposures of its own device and campaign within a day of it.  For these,
  the clicks are matched again, and the rows go to a folder of the
  micro-batch, beside the older ones.  A reader takes each exposure's newest
  row.

So a record may come days late and still move a click to the exposure it
belongs to, and no state has to wait for it: the cost of a micro-batch follows
its own devices, not the length of the stream.  A micro-batch that is run
again replaces its folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.fields import EXPOSURE, POSITION, normalize_code
from adpulse.functions.timefmt import day_text
from adpulse.operators import devices, records
from adpulse.operators.attribution import KEY, attribute_clicks
from adpulse.operators.counts import COUNTED
from adpulse.streaming.job import deduplicated, state_on_disk

_POSITION_SCHEMA = "topic string, partition int, offset long"
TOUCH_SCHEMA = f"{_POSITION_SCHEMA}, timestamp timestamp, rt string, campaign string, device_key string, dt string"
OUTCOME_SCHEMA = f"{_POSITION_SCHEMA}, campaign string, clicks long, seconds_to_click double, batch long"


@dataclass(frozen=True)
class OutcomePaths:
    root: str

    @property
    def touches(self) -> str:
        return f"{self.root}/touches"

    @property
    def outcomes(self) -> str:
        return f"{self.root}/outcomes"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/_checkpoints/{query}"


def touches(envelopes: DataFrame) -> DataFrame:
    """Exposures and clicks with a campaign and a device, by day; works on streams and tables."""
    counted = devices.with_device_ids(records.clean(deduplicated(envelopes)).where(F.col("rt").isin(COUNTED)))
    rows = counted.select(
        *POSITION, "timestamp", "rt", normalize_code(F.col("k")).alias("campaign"), "device_key",
        day_text(F.col("timestamp")).alias("dt"),
    )
    return rows.where(F.col("campaign").isNotNull() & F.col("device_key").isNotNull())


def outcomes(rows: DataFrame) -> DataFrame:
    """(position, campaign, clicks, seconds_to_click, dt) for each exposure among ``rows``."""
    is_exposure = F.col("rt") == EXPOSURE
    known = reduce(and_, (F.col(f"exposure_{c}").isNotNull() for c in POSITION))
    # Each exposure stands beside the clicks that belong to it; a position with a null has none.
    own = [F.when(is_exposure, F.col(c)).otherwise(F.col(f"exposure_{c}")).alias(c) for c in POSITION]
    beside = attribute_clicks(rows).where(is_exposure | known)
    won = beside.select(*own, "campaign", "seconds_since", F.when(is_exposure, F.col("timestamp")).alias("shown"))
    return won.groupBy(*POSITION, "campaign").agg(
        F.count("seconds_since").alias("clicks"), F.min("seconds_since").alias("seconds_to_click"),
        day_text(F.max("shown")).alias("dt"),
    )


def _days_around(days: list[str], reach: int) -> list[str]:
    near = {dt.date.fromisoformat(d) + dt.timedelta(n) for d in days for n in range(-reach, reach + 1)}
    return sorted(map(str, near))


def revise(batch: DataFrame, batch_id: int, paths: OutcomePaths) -> None:
    """Match the clicks again for all exposures that the records of ``batch`` can have changed."""
    spark = batch.sparkSession
    days = [r.dt for r in batch.select("dt").distinct().collect()]  # as many as the calendar has
    stored = spark.read.schema(TOUCH_SCHEMA).parquet(paths.touches)
    # A click belongs to an exposure at most a day before it, which a third record between them can take over.
    rows = stored.where(F.col("dt").isin(_days_around(days, 2))).join(batch.select(*KEY).distinct(), KEY, "left_semi")
    changed = outcomes(rows).where(F.col("dt").isin(_days_around(days, 1))).drop("dt")
    changed.write.mode("overwrite").parquet(f"{paths.outcomes}/batch={batch_id}")


def run_to_end(spark: SparkSession, envelopes: DataFrame, paths: OutcomePaths) -> None:
    """Follow up everything available now and stop; a later call goes on from there."""
    first = (
        touches(envelopes).writeStream.format("parquet").partitionBy("dt").option("path", paths.touches)
        .option("checkpointLocation", paths.checkpoint("touches")).trigger(availableNow=True)
    )
    with state_on_disk(spark):
        first.start().awaitTermination()
    stored = spark.readStream.schema(TOUCH_SCHEMA).parquet(paths.touches).select(*KEY, "dt")  # all that a revision looks at
    second = stored.writeStream.foreachBatch(lambda batch, batch_id: revise(batch, batch_id, paths))
    second.option("checkpointLocation", paths.checkpoint("outcomes")).trigger(availableNow=True).start().awaitTermination()


def read_outcomes(spark: SparkSession, paths: OutcomePaths) -> DataFrame:
    """(position, campaign, clicks, seconds_to_click): the newest row of each exposure."""
    newest = F.max_by(F.struct("campaign", "clicks", "seconds_to_click"), "batch").alias("o")
    rows = spark.read.schema(OUTCOME_SCHEMA).parquet(paths.outcomes)
    return rows.groupBy(*POSITION).agg(newest).select(*POSITION, "o.*")
