"""Audience jobs: visits, retargeting, lookalikes, audience overlap and billable traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.fields import CLICK, EXPOSURE, POSITION, normalize_code, strip_low
from adpulse.functions.timefmt import day_text
from adpulse.operators import audiences, devices, identity, lookalikes, records
from adpulse.operators.counts import COUNTED
from adpulse.operators.records import once
from adpulse.plans import tables
from adpulse.plans.counts import CAMPAIGN_SQL, IP_BURST_DETECTION_SQL, IP_SQL, RETRY_DEDUP_SQL
from adpulse.plans.devices import CLICK_ATTRIBUTION_SQL, DEVICE_KEY_SQL
from adpulse.plans.identity import IDENTITY_ENRICH_SQL
from adpulse.plans.sqltext import over_clean_records
from adpulse.workspace import run_dir


def _touches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct exposures and clicks of known devices: position, timestamp, rt, campaign, device_key."""
    counted = records.clean(tables.envelopes(spark, tables_dir)).where(F.col("rt").isin(COUNTED))
    known = devices.with_device_ids(counted).where(F.col("device_key").isNotNull())
    return once(known.select(*POSITION, "timestamp", "rt", normalize_code(F.col("k")).alias("campaign"), "device_key"))


def device_sessions(spark: SparkSession, tables_dir: str, limit_minutes: int = 30) -> DataFrame:
    """Visits of each device: exposures and clicks with at most ``limit_minutes`` between neighbours."""
    return audiences.sessions(_touches(spark, tables_dir), limit_minutes)


DEVICE_SESSIONS_SQL = over_clean_records(
    f""", r AS (SELECT {DEVICE_KEY_SQL} AS device_key, "timestamp" AS ts, rt FROM clean
              WHERE rt IN ('1', '2') AND {DEVICE_KEY_SQL} IS NOT NULL),
       g AS (SELECT *, ts - lag(ts) OVER (PARTITION BY device_key ORDER BY ts) > INTERVAL 30 MINUTE AS begins FROM r),
       s AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY device_key ORDER BY ts) AS visit FROM g)
       SELECT device_key, min(ts) AS session_start, max(ts) AS session_end,
              count(*) FILTER (WHERE rt = '1') AS exposures, count(*) FILTER (WHERE rt = '2') AS clicks
       FROM s GROUP BY device_key, visit"""
)


def retargeting_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that saw a campaign and never clicked it, with their exposures and the last one's time."""
    seen = F.col("rt") == EXPOSURE
    pairs = _touches(spark, tables_dir).where(F.col("campaign").isNotNull()).groupBy("campaign", "device_key").agg(
        F.count_if(seen).alias("exposures"),
        F.max(F.when(seen, F.col("timestamp"))).alias("last_exposure"),
        F.count_if(F.col("rt") == CLICK).alias("clicks"),
    )
    return pairs.where((F.col("exposures") > 0) & (F.col("clicks") == 0)).drop("clicks")


RETARGETING_AUDIENCE_SQL = over_clean_records(
    f"""SELECT {CAMPAIGN_SQL} AS campaign, {DEVICE_KEY_SQL} AS device_key,
              count(*) AS exposures, max("timestamp") AS last_exposure
        FROM clean WHERE rt IN ('1', '2') AND {CAMPAIGN_SQL} IS NOT NULL AND {DEVICE_KEY_SQL} IS NOT NULL
        GROUP BY 1, 2 HAVING bool_and(rt = '1')"""
)


def lookalike_audience(spark: SparkSession, tables_dir: str, audience: int = 500) -> DataFrame:
    """For each campaign the ``audience`` persons most like its clickers among those who haven't clicked it."""
    clicks = records.clean(tables.envelopes(spark, tables_dir)).where((F.col("rt") == CLICK) & normalize_code(F.col("k")).isNotNull())
    known = devices.with_device_ids(clicks).select(*POSITION, normalize_code(F.col("k")).alias("campaign"), *devices.ID_FIELDS)
    persons = identity.enrich(known, tables.table(spark, tables_dir, "id_links")).where(F.col("unified_id").isNotNull())
    found = lookalikes.lookalikes(persons.select(F.col("unified_id").alias("person"), "campaign"), audience)
    return found.withColumnRenamed("person", "unified_id")


LOOKALIKE_AUDIENCE_SQL = over_clean_records(
    f""", persons AS ({IDENTITY_ENRICH_SQL}),
       c AS (SELECT unified_id, {CAMPAIGN_SQL} AS campaign FROM clean JOIN persons USING (topic, "partition", "offset")
             WHERE rt = '2' AND unified_id IS NOT NULL AND {CAMPAIGN_SQL} IS NOT NULL),
       p AS (SELECT unified_id, list_sort(list(DISTINCT campaign)) AS clicked, count(*) AS clicks FROM c GROUP BY 1),
       asked AS (SELECT unified_id, unnest(clicked) AS campaign FROM p WHERE len(clicked) <= 100),
       n AS (SELECT campaign, count(*) AS size FROM asked GROUP BY 1),
       near AS (SELECT a.campaign, b.campaign AS near, round(count(*) / sqrt(na.size * nb.size), 9) AS likeness
                FROM asked a JOIN asked b ON a.unified_id = b.unified_id AND a.campaign != b.campaign
                JOIN n na ON na.campaign = a.campaign JOIN n nb ON nb.campaign = b.campaign
                GROUP BY a.campaign, b.campaign, na.size, nb.size
                QUALIFY row_number() OVER (PARTITION BY a.campaign ORDER BY likeness DESC, b.campaign) <= 50),
       rated AS (SELECT near AS campaign, unified_id, clicked, clicks, CAST(sum(CAST(likeness AS DECIMAL(20, 9))) AS DOUBLE) AS likeness
                 FROM (SELECT *, unnest(clicked) AS own FROM p) JOIN near ON near.campaign = own
                 WHERE NOT list_contains(clicked, near) GROUP BY ALL)
       SELECT campaign, row_number() OVER (PARTITION BY campaign ORDER BY likeness DESC, clicked, clicks DESC, unified_id) AS rank,
              unified_id, likeness, clicks
       FROM rated QUALIFY rank <= 500"""
)


def campaign_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that each pair of campaigns shares, and their share of the smaller audience."""
    exposures = _touches(spark, tables_dir).where((F.col("rt") == EXPOSURE) & F.col("campaign").isNotNull())
    return audiences.overlaps(exposures)


CAMPAIGN_AUDIENCE_OVERLAP_SQL = over_clean_records(
    f""", a AS (SELECT DISTINCT {CAMPAIGN_SQL} AS c, {DEVICE_KEY_SQL} AS d FROM clean
              WHERE rt = '1' AND {CAMPAIGN_SQL} IS NOT NULL AND {DEVICE_KEY_SQL} IS NOT NULL),
       n AS (SELECT c, count(*) AS devices FROM a GROUP BY c),
       p AS (SELECT x.c AS campaign_a, y.c AS campaign_b, count(*) AS shared_devices
             FROM a x JOIN a y ON x.d = y.d AND x.c < y.c GROUP BY ALL)
       SELECT campaign_a, campaign_b, shared_devices, na.devices AS devices_a, nb.devices AS devices_b,
              shared_devices / least(na.devices, nb.devices) AS overlap
       FROM p JOIN n na ON na.c = campaign_a JOIN n nb ON nb.c = campaign_b"""
)


def billable_traffic_report(spark: SparkSession, tables_dir: str, burst: int = 20) -> DataFrame:
    """Genuine and invalid exposures and clicks per day and campaign.

    A record is a retry (a later copy of its event id), else part of a burst
    (``burst`` or more events of one address in a minute), else a click
    without an exposure in the day before it, else valid.
    """
    known = devices.with_device_ids(records.clean(tables.envelopes(spark, tables_dir)))
    rows = known.select(
        *POSITION, "timestamp", "rt", "ni", strip_low(F.col("ns")).alias("ip"),
        normalize_code(F.col("k")).alias("campaign"), "device_key",
    )
    # Four passes follow, so the few columns they need are written once.
    staged = run_dir(spark, "traffic")
    once(rows).write.parquet(staged)
    judged = audiences.traffic_status(spark.read.parquet(staged), burst)
    exposure, valid = F.col("rt") == EXPOSURE, F.col("status") == "valid"
    return judged.groupBy(day_text(F.col("timestamp")).alias("dt"), "campaign").agg(
        F.count_if(exposure).alias("exposures"),
        F.count_if(~exposure).alias("clicks"),
        F.count_if(exposure & valid).alias("valid_exposures"),
        F.count_if(~exposure & valid).alias("valid_clicks"),
        F.count_if(F.col("status") == "retry").alias("retries"),
        F.count_if(F.col("status") == "burst").alias("bursts"),
        F.count_if(F.col("status") == "unmatched").alias("unmatched_clicks"),
    )


BILLABLE_TRAFFIC_REPORT_SQL = over_clean_records(
    f""", firsts AS ({RETRY_DEDUP_SQL}), bursts AS ({IP_BURST_DETECTION_SQL}), matches AS ({CLICK_ATTRIBUTION_SQL}),
       judged AS (
         SELECT c.dt, {CAMPAIGN_SQL.replace("(k", "(c.k")} AS campaign, c.rt,
                CASE WHEN c.ni IS NOT NULL AND f.ni IS NULL THEN 'retry' WHEN b.ip IS NOT NULL THEN 'burst'
                     WHEN c.rt = '2' AND m.exposure_topic IS NULL THEN 'unmatched' ELSE 'valid' END AS status
         FROM clean c
         LEFT JOIN firsts f ON f.topic = c.topic AND f."partition" = c."partition" AND f."offset" = c."offset"
         LEFT JOIN bursts b ON b.ip = {IP_SQL.replace("(ns", "(c.ns")}
              AND b.minute = make_timestamp((epoch_us(c."timestamp") // 60000000) * 60000000)
         LEFT JOIN matches m ON m.topic = c.topic AND m."partition" = c."partition" AND m."offset" = c."offset"
         WHERE c.rt IN ('1', '2'))
       SELECT dt, campaign, count(*) FILTER (WHERE rt = '1') AS exposures, count(*) FILTER (WHERE rt = '2') AS clicks,
              count(*) FILTER (WHERE rt = '1' AND status = 'valid') AS valid_exposures,
              count(*) FILTER (WHERE rt = '2' AND status = 'valid') AS valid_clicks,
              count(*) FILTER (WHERE status = 'retry') AS retries, count(*) FILTER (WHERE status = 'burst') AS bursts,
              count(*) FILTER (WHERE status = 'unmatched') AS unmatched_clicks
       FROM judged GROUP BY ALL"""
)
