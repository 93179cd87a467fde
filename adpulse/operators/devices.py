"""Device identifiers: canonical forms, one device key per record, reach and frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.fields import DEVICE_ID_TYPES, canonical_id, device_key

ID_FIELDS = list(DEVICE_ID_TYPES)


def with_device_ids(records: DataFrame) -> DataFrame:
    """Replace m0..m6 by canonical identifiers and add ``device_key``."""
    canon = {f: canonical_id(F.col(f)) for f in ID_FIELDS}
    out = records.withColumns(canon)
    return out.withColumn("device_key", device_key({f: F.col(f) for f in ID_FIELDS}))


def new_and_returning(activity: DataFrame) -> DataFrame:
    """Per day: devices first seen that day and other active devices.

    ``activity`` has (dt, device_key).  Activity is first reduced to one row
    per (day, device); each device's first day is then a window over its own
    day rows (at most one per day, however busy the device), so there is no
    self-join and the records are read once.
    """
    daily = activity.select("dt", "device_key").distinct()
    first = F.min("dt").over(Window.partitionBy("device_key"))
    tagged = daily.withColumn("first_dt", first)
    return tagged.groupBy("dt").agg(
        F.count_if(F.col("dt") == F.col("first_dt")).alias("new_devices"),
        F.count_if(F.col("dt") != F.col("first_dt")).alias("returning_devices"),
    )


def frequency_histogram(exposures: DataFrame) -> DataFrame:
    """(dt, campaign, frequency, devices) from exposure rows of (dt, campaign, device_key)."""
    per_device = exposures.groupBy("dt", "campaign", "device_key").agg(F.count(F.lit(1)).alias("frequency"))
    return per_device.groupBy("dt", "campaign", "frequency").agg(F.count(F.lit(1)).alias("devices"))


def rank_within(df: DataFrame, part: list[str], order: list, name: str = "rank") -> DataFrame:
    """Add a 1-based row number within ``part`` by ``order``."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
