"""Last-touch click attribution: an as-of match of clicks to earlier exposures.

Spark has no as-of join, and an equi-join on (campaign, device) followed by a
time filter would pair every click with every exposure of a busy device.  The
match here is sort based and bounded per task:

1. Records are cut into fixed time buckets (default one minute) per
   (campaign, device), and shuffled by them once for both steps below.
2. Inside each bucket a window ordered by time carries forward the latest
   exposure seen so far to each click (exposures sort before clicks at the
   same instant, so "not after" holds).
3. For clicks without an exposure earlier in their own bucket, the latest
   exposure of the preceding buckets within the lookback comes from a window
   over one summary row per (campaign, device, bucket), which is tiny.

A device that floods one campaign therefore spreads over many buckets instead
of landing in one task: a window partition holds at most one minute of one
(campaign, device), and the carried summary holds at most one row per active
minute of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.fields import CLICK, EXPOSURE, POSITION
from adpulse.functions.timefmt import US_PER_MINUTE, US_PER_SECOND

KEY = ["campaign", "device_key"]


def attribute_clicks(
    exposures: DataFrame,
    clicks: DataFrame | None = None,
    lookback_seconds: int = 86400,
    bucket_us: int = US_PER_MINUTE,
) -> DataFrame:
    """Match each click to the latest exposure at most ``lookback_seconds`` before it.

    Both inputs carry (topic, partition, offset, timestamp, campaign,
    device_key).  Ties on time go to the greatest (topic, partition, offset).
    Returns one row per click with the matched exposure position (null when
    none) and ``seconds_since``.

    Without ``clicks``, the first input has the records of both kinds and
    their ``rt``, and is read only once.  All of them are then returned, with
    ``timestamp``, ``rt`` and ``campaign``.
    """
    if clicks is None:
        touches = exposures
    else:
        columns = [*KEY, *POSITION, "timestamp"]
        touches = exposures.select(*columns, F.lit(EXPOSURE).alias("rt")).unionByName(
            clicks.select(*columns, F.lit(CLICK).alias("rt"))
        )
    us = F.unix_micros("timestamp")
    bucketed = touches.select(
        *KEY, "rt", F.floor(us / F.lit(bucket_us)).cast("long").alias("bucket"), F.struct(us.alias("us"), *POSITION).alias("touch")
    ).repartition(*KEY, "bucket")
    exposure = F.when(F.col("rt") == EXPOSURE, F.col("touch"))

    # Latest exposure at or before each click inside its own bucket.
    w = (
        Window.partitionBy(*KEY, "bucket")
        .orderBy("touch.us", "rt")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = bucketed.withColumn("same_bucket", F.max(exposure).over(w))

    # Latest exposure of each earlier bucket within the lookback.
    per_bucket = bucketed.groupBy(*KEY, "bucket").agg(
        F.max(exposure).alias("last_touch"), F.bool_or(F.col("rt") == CLICK).alias("has_click")
    )
    span = -(-lookback_seconds * US_PER_SECOND // bucket_us)
    wb = Window.partitionBy(*KEY).orderBy("bucket").rangeBetween(-span, -1)
    prior = per_bucket.withColumn("earlier", F.max("last_touch").over(wb)).where(
        F.col("has_click") & F.col("earlier").isNotNull()
    ).select(*KEY, "bucket", "earlier")

    matched = within.join(prior, [*KEY, "bucket"], "left").withColumn("m", F.coalesce("same_bucket", "earlier"))
    since = F.col("touch.us") - F.col("m.us")
    in_range = (F.col("rt") == CLICK) & (since <= F.lit(lookback_seconds * US_PER_SECOND))
    found = matched.select(
        *(F.col(f"touch.{c}") for c in POSITION),
        *(F.when(in_range, F.col(f"m.{c}")).alias(f"exposure_{c}") for c in POSITION),
        F.when(in_range, since / F.lit(float(US_PER_SECOND))).alias("seconds_since"),
        F.timestamp_micros("touch.us").alias("timestamp"), "rt", "campaign",
    )
    if clicks is None:
        return found
    return found.where(F.col("rt") == CLICK).drop("timestamp", "rt", "campaign")
