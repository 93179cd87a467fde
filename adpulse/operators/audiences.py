"""Device audiences: visits, shared devices of campaigns, and the worth of each exposure and click."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.fields import CLICK, EXPOSURE, POSITION
from adpulse.functions.timefmt import US_PER_MINUTE, epoch_bucket, truncate
from adpulse.operators.attribution import attribute_clicks
from adpulse.operators.counts import COUNTED, tally


def _visit_spans(touches: DataFrame, limit_minutes: int) -> DataFrame:
    """(device_key, span, visit, first, last, exposures, clicks) from (device_key, timestamp, rt).

    Records of a device within one span of the limit's length always belong
    together.  They are summed up first, so the windows hold a row per span,
    however busy a device is.
    """
    spans = touches.groupBy("device_key", epoch_bucket(F.col("timestamp"), 60 * limit_minutes).alias("span")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        F.count_if(F.col("rt") == EXPOSURE).alias("exposures"), F.count_if(F.col("rt") == CLICK).alias("clicks"),
    )
    in_time = Window.partitionBy("device_key").orderBy("span")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    begins = spans.withColumn("begins", F.coalesce(idle > limit_minutes * US_PER_MINUTE, F.lit(True)).cast("int"))
    return begins.withColumn("visit", F.sum("begins").over(in_time)).drop("begins")


def sessions(touches: DataFrame, limit_minutes: int) -> DataFrame:
    """(device_key, session_start, session_end, exposures, clicks) from (device_key, timestamp, rt)."""
    return _visit_spans(touches, limit_minutes).groupBy("device_key", "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("exposures").alias("exposures"), F.sum("clicks").alias("clicks"),
    ).drop("visit")


def with_visits(touches: DataFrame, limit_minutes: int) -> DataFrame:
    """``touches`` with the number ``visit`` of the device's visit that each record belongs to."""
    visits = _visit_spans(touches, limit_minutes).select("device_key", "span", "visit")
    spans = touches.withColumn("span", epoch_bucket(F.col("timestamp"), 60 * limit_minutes))
    return spans.join(visits, ["device_key", "span"]).drop("span")


def overlaps(exposures: DataFrame) -> DataFrame:
    """Pairs of campaigns with common devices, from (campaign, device_key) rows.

    Devices that saw the same campaigns are counted together, and each such
    set of campaigns is paired once.
    """
    seen = exposures.groupBy("device_key").agg(F.array_sort(F.collect_set("campaign")).alias("seen"))
    sets = seen.groupBy("seen").agg(F.count(F.lit(1)).alias("devices")).checkpoint()
    sizes = sets.select(F.explode("seen").alias("campaign"), "devices").groupBy("campaign").agg(F.sum("devices").alias("devices"))
    first = sets.select("seen", "devices", F.posexplode("seen").alias("at", "campaign_a"))
    rest = F.slice("seen", F.col("at") + 2, F.size("seen"))
    pairs = first.select("campaign_a", F.explode(rest).alias("campaign_b"), "devices")
    shared = pairs.groupBy("campaign_a", "campaign_b").agg(F.sum("devices").alias("shared_devices"))
    for side in "ab":
        shared = shared.join(sizes.toDF(f"campaign_{side}", f"devices_{side}"), f"campaign_{side}")
    return shared.select(
        "campaign_a", "campaign_b", "shared_devices", "devices_a", "devices_b",
        (F.col("shared_devices") / F.least("devices_a", "devices_b")).alias("overlap"),
    )


def traffic_status(rows: DataFrame, burst: int) -> DataFrame:
    """Exposures and clicks with ``status``: 'retry', 'burst', 'unmatched' (clicks only) or 'valid'.

    ``rows`` are clean records of any behaviour: position, timestamp, rt, ni,
    ip, campaign and device_key.  First copies are joined by position, not by
    event id, so an id of very many copies stays spread out.
    """
    counted = rows.where(F.col("rt").isin(COUNTED))
    firsts = rows.where(F.col("ni").isNotNull()).groupBy("ni").agg(F.min(F.struct("timestamp", *POSITION)).alias("f"))
    firsts = firsts.select(*(f"f.{c}" for c in POSITION), F.lit(True).alias("is_first"))
    timed = counted.withColumn("minute", truncate(F.col("timestamp"), US_PER_MINUTE))
    bursts = tally(timed.where(F.col("ip").isNotNull()), ["ip", "minute"]).where(F.col("exposures") + F.col("clicks") >= burst)
    known = counted.where(F.col("campaign").isNotNull() & F.col("device_key").isNotNull())
    matches = attribute_clicks(known.where(F.col("rt") == EXPOSURE), known.where(F.col("rt") == CLICK))
    matched = matches.where(F.col("exposure_topic").isNotNull()).select(*POSITION, F.lit(True).alias("is_matched"))
    joined = (
        timed.join(firsts, POSITION, "left").join(matched, POSITION, "left")
        .join(bursts.select("ip", "minute", F.lit(True).alias("in_burst")), ["ip", "minute"], "left")
    )
    status = (
        F.when(F.col("ni").isNotNull() & F.col("is_first").isNull(), "retry")
        .when(F.col("in_burst"), "burst")
        .when((F.col("rt") == CLICK) & F.col("is_matched").isNull(), "unmatched")
        .otherwise("valid")
    )
    return joined.select(*POSITION, "timestamp", "rt", "campaign", status.alias("status"))
