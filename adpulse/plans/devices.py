"""Device reach: distinct devices, frequency, new devices and click attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.fields import CLICK, EXPOSURE, POSITION, normalize_code
from adpulse.functions.timefmt import day_text
from adpulse.operators import devices, records
from adpulse.operators.attribution import attribute_clicks
from adpulse.operators.models import device_type
from adpulse.operators.counts import COUNTED
from adpulse.operators.records import once
from adpulse.plans import tables
from adpulse.plans.events import CANON_SQL
from adpulse.plans.sqltext import over_clean_records
from adpulse.plans.counts import CAMPAIGN_SQL

DEVICE_KEY_SQL = "coalesce(" + ", ".join(CANON_SQL[f] for f in ["m5", "m4", "m1", "m0", "m2", "m6"]) + ")"


def _device_rows(spark: SparkSession, tables_dir: str, counted_only: bool = True) -> DataFrame:
    """Distinct clean records with timestamp, rt, campaign and device_key."""
    c = records.clean(tables.envelopes(spark, tables_dir))
    if counted_only:
        c = c.where(F.col("rt").isin(COUNTED))
    c = devices.with_device_ids(c)
    return once(
        c.select(*POSITION, "timestamp", "rt", normalize_code(F.col("k")).alias("campaign"), "device_key")
    )


def daily_unique_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices with an exposure or click per UTC day."""
    rows = _device_rows(spark, tables_dir).where(F.col("device_key").isNotNull())
    pairs = rows.select(day_text(F.col("timestamp")).alias("dt"), "device_key").distinct()
    return pairs.groupBy("dt").agg(F.count(F.lit(1)).alias("devices"))


DAILY_UNIQUE_DEVICES_SQL = over_clean_records(
    f"""SELECT dt, count(DISTINCT {DEVICE_KEY_SQL}) AS devices FROM clean
        WHERE rt IN ('1', '2') AND {DEVICE_KEY_SQL} IS NOT NULL GROUP BY dt"""
)


def daily_unique_devices_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per day from a HyperLogLog++ sketch of fixed size per day."""
    rows = _device_rows(spark, tables_dir).where(F.col("device_key").isNotNull())
    return rows.groupBy(day_text(F.col("timestamp")).alias("dt")).agg(
        F.approx_count_distinct("device_key", rsd).cast("double").alias("devices_estimate")
    )


def campaign_unique_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per campaign that saw an exposure and that clicked."""
    rows = _device_rows(spark, tables_dir).where(F.col("campaign").isNotNull())
    kinds = rows.select("campaign", "rt", "device_key").distinct()
    return kinds.groupBy("campaign").agg(
        F.count_if((F.col("rt") == EXPOSURE) & F.col("device_key").isNotNull()).alias("exposed_devices"),
        F.count_if((F.col("rt") == CLICK) & F.col("device_key").isNotNull()).alias("clicking_devices"),
    )


CAMPAIGN_UNIQUE_DEVICES_SQL = over_clean_records(
    f"""SELECT {CAMPAIGN_SQL} AS campaign,
              count(DISTINCT {DEVICE_KEY_SQL}) FILTER (WHERE rt = '1') AS exposed_devices,
              count(DISTINCT {DEVICE_KEY_SQL}) FILTER (WHERE rt = '2') AS clicking_devices
        FROM clean WHERE rt IN ('1', '2') AND {CAMPAIGN_SQL} IS NOT NULL GROUP BY 1"""
)


def frequency_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per exposure frequency for each (day, campaign)."""
    rows = _device_rows(spark, tables_dir).where(
        (F.col("rt") == EXPOSURE) & F.col("campaign").isNotNull() & F.col("device_key").isNotNull()
    )
    return devices.frequency_histogram(rows.withColumn("dt", day_text(F.col("timestamp"))))


FREQUENCY_DISTRIBUTION_SQL = over_clean_records(
    f"""SELECT dt, campaign, frequency, count(*) AS devices FROM (
          SELECT dt, {CAMPAIGN_SQL} AS campaign, {DEVICE_KEY_SQL} AS d, count(*) AS frequency FROM clean
          WHERE rt = '1' AND {CAMPAIGN_SQL} IS NOT NULL AND {DEVICE_KEY_SQL} IS NOT NULL GROUP BY ALL)
        GROUP BY ALL"""
)


def new_devices_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices first seen each day, and the other devices active that day."""
    rows = _device_rows(spark, tables_dir, counted_only=False).where(F.col("device_key").isNotNull())
    return devices.new_and_returning(rows.withColumn("dt", day_text(F.col("timestamp"))))


NEW_DEVICES_DAILY_SQL = over_clean_records(
    f""", a AS (SELECT DISTINCT dt, {DEVICE_KEY_SQL} AS d FROM clean WHERE {DEVICE_KEY_SQL} IS NOT NULL),
       f AS (SELECT d, min(dt) AS first_dt FROM a GROUP BY d)
       SELECT dt, count(*) FILTER (WHERE dt = first_dt) AS new_devices,
              count(*) FILTER (WHERE dt <> first_dt) AS returning_devices
       FROM a JOIN f USING (d) GROUP BY dt"""
)


def click_attribution(spark: SparkSession, tables_dir: str, lookback_seconds: int = 86400) -> DataFrame:
    """Each click's latest exposure of the same device and campaign within the lookback."""
    rows = _device_rows(spark, tables_dir).where(
        F.col("campaign").isNotNull() & F.col("device_key").isNotNull()
    )
    return attribute_clicks(
        rows.where(F.col("rt") == EXPOSURE), rows.where(F.col("rt") == CLICK), lookback_seconds
    )


CLICK_ATTRIBUTION_SQL = over_clean_records(
    f""", r AS (SELECT topic, "partition", "offset", "timestamp" AS ts, rt,
                     {CAMPAIGN_SQL} AS campaign, {DEVICE_KEY_SQL} AS d FROM clean
              WHERE rt IN ('1', '2') AND {CAMPAIGN_SQL} IS NOT NULL AND {DEVICE_KEY_SQL} IS NOT NULL),
       c AS (SELECT * FROM r WHERE rt = '2'), e AS (SELECT * FROM r WHERE rt = '1'),
       m AS (SELECT c.topic, c."partition", c."offset",
                    arg_max(e.topic, (e.ts, e.topic, e."partition", e."offset")) AS exposure_topic,
                    arg_max(e."partition", (e.ts, e.topic, e."partition", e."offset")) AS exposure_partition,
                    arg_max(e."offset", (e.ts, e.topic, e."partition", e."offset")) AS exposure_offset,
                    min(epoch_us(c.ts) - epoch_us(e.ts)) / 1e6 AS seconds_since
             FROM c JOIN e ON c.campaign = e.campaign AND c.d = e.d
                AND e.ts <= c.ts AND e.ts >= c.ts - INTERVAL 24 HOUR
             GROUP BY ALL)
       SELECT c.topic, c."partition", c."offset", m.exposure_topic, m.exposure_partition, m.exposure_offset,
              m.seconds_since
       FROM c LEFT JOIN m USING (topic, "partition", "offset")"""
)


def device_type_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposures, clicks and distinct devices per day and device type.

    The device type is the identifier that supplied the record's device key
    (IDFA and OpenUDID for iOS, AAID, Android id and IMEI for Android, MAC
    otherwise), 'none' for records without one.
    """
    c = devices.with_device_ids(records.clean(tables.envelopes(spark, tables_dir)).where(F.col("rt").isin(COUNTED)))
    rows = once(
        c.select(*POSITION, "timestamp", "rt", "device_key",
                 device_type({f: F.col(f) for f in devices.ID_FIELDS}).alias("device_type"))
    )
    return rows.groupBy(day_text(F.col("timestamp")).alias("dt"), "device_type").agg(
        F.count_if(F.col("rt") == EXPOSURE).alias("exposures"),
        F.count_if(F.col("rt") == CLICK).alias("clicks"),
        F.count_distinct("device_key").alias("devices"),
    )


_TYPE_SQL = (
    "CASE WHEN " + CANON_SQL["m5"] + " IS NOT NULL THEN 'ios_idfa' WHEN " + CANON_SQL["m4"]
    + " IS NOT NULL THEN 'android_aaid' WHEN " + CANON_SQL["m1"] + " IS NOT NULL THEN 'android_id' WHEN "
    + CANON_SQL["m0"] + " IS NOT NULL THEN 'ios_openudid' WHEN " + CANON_SQL["m2"]
    + " IS NOT NULL THEN 'android_imei' WHEN " + CANON_SQL["m6"] + " IS NOT NULL THEN 'mac' ELSE 'none' END"
)
DEVICE_TYPE_DAILY_COUNTS_SQL = over_clean_records(
    f"""SELECT dt, {_TYPE_SQL} AS device_type,
              count(*) FILTER (WHERE rt = '1') AS exposures, count(*) FILTER (WHERE rt = '2') AS clicks,
              count(DISTINCT {DEVICE_KEY_SQL}) AS devices
        FROM clean WHERE rt IN ('1', '2') GROUP BY ALL"""
)
