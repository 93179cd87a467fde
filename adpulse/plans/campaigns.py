"""Campaign jobs: reach of any period, credit of channels, shifts of shares, ad sequences, and rings of devices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.fields import CLICK, EXPOSURE, POSITION, normalize_code, strip_low
from adpulse.functions.timefmt import day_text
from adpulse.operators import audiences, devices, masters, paths, reach, records, rings, sequences, shifts
from adpulse.operators.counts import COUNTED
from adpulse.operators.records import once
from adpulse.plans import tables
from adpulse.plans.counts import CAMPAIGN_SQL, CHANNEL_SQL
from adpulse.plans.sqltext import over_clean_records
from adpulse.workspace import run_dir


def _touches(spark: SparkSession, tables_dir: str, **columns: F.Column) -> DataFrame:
    """Distinct exposures and clicks of known devices, with ``columns`` made from the record's fields."""
    counted = records.clean(tables.envelopes(spark, tables_dir)).where(F.col("rt").isin(COUNTED))
    named = [c.alias(name) for name, c in columns.items()]
    known = devices.with_device_ids(counted).where(F.col("device_key").isNotNull())
    return once(known.select(*POSITION, "timestamp", "rt", "device_key", *named))


def campaign_period_reach(spark: SparkSession, tables_dir: str, periods: tuple[int, ...] = (7, 28)) -> DataFrame:
    """About how many devices each campaign reached in the days that end with each of its days.

    Periods are answered from the stored daily summaries alone.
    """
    seen = _touches(spark, tables_dir, campaign=normalize_code(F.col("k"))).where(
        (F.col("rt") == EXPOSURE) & F.col("campaign").isNotNull()
    )
    path = run_dir(spark, "daily-reach")
    reach.store_days(reach.daily_summaries(seen.withColumn("dt", day_text(F.col("timestamp")))), path)
    stored = reach.stored_days(spark, path)
    return reduce(DataFrame.unionByName, (reach.trailing_reach(stored, days) for days in periods))


def channel_path_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's share of the clicks, by how many would be lost without it."""
    touches = _touches(spark, tables_dir, channel=normalize_code(F.col("p"))).where(F.col("channel").isNotNull())
    return paths.channel_credit(touches)


def device_address_rings(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Devices of groups in which every device and every address has ``k`` neighbours at least."""
    touches = _touches(spark, tables_dir, ip=strip_low(F.col("ns"))).where(F.col("ip").isNotNull())
    pairs = touches.groupBy("device_key", "ip").agg(
        F.count_if(F.col("rt") == EXPOSURE).alias("exposures"), F.count_if(F.col("rt") == CLICK).alias("clicks")
    )
    return rings.device_rings(pairs, k)


def common_ad_sequences(spark: SparkSession, tables_dir: str, one_in: int = 2000) -> DataFrame:
    """Lists of campaigns that at least one in ``one_in`` visits shows in that order, and how many bring a click."""
    touches = _touches(spark, tables_dir, campaign=normalize_code(F.col("k"))).checkpoint()
    return sequences.common_sequences(audiences.with_visits(touches, 30), one_in)


def campaign_share_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of days over which each campaign's share of all exposures stayed about the same."""
    seen = records.clean(tables.envelopes(spark, tables_dir)).where(F.col("rt") == EXPOSURE)
    rows = once(seen.select(*POSITION, normalize_code(F.col("k")).alias("campaign"), day_text(F.col("timestamp")).alias("dt")))
    return shifts.share_shifts(rows.groupBy("campaign", "dt").agg(F.count(F.lit(1)).alias("n")).checkpoint())


def campaign_master_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per campaign code: all names, channels, times and totals of its records."""
    own = F.nullif(normalize_code(F.col("key")), F.lit(""))
    rows = once(
        records.clean(tables.envelopes(spark, tables_dir)).select(
            *POSITION, "timestamp", "rt", own.alias("own"), normalize_code(F.col("k")).alias("campaign"),
            normalize_code(F.col("p")).alias("channel"),
        )
    )
    return masters.master_records(masters.with_codes(masters.spellings(rows).checkpoint()))


CAMPAIGN_MASTER_BUILD_SQL = over_clean_records(
    f""", r AS (SELECT "timestamp" AS ts, rt, {CAMPAIGN_SQL} AS campaign, {CHANNEL_SQL} AS channel,
                     nullif(lower(regexp_replace(key, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), '') AS own FROM clean),
       n AS (SELECT campaign, min(own) AS named FROM r WHERE own IS NOT NULL GROUP BY 1 HAVING count(DISTINCT own) = 1),
       c AS (SELECT r.*, CASE WHEN own IS NOT NULL THEN own WHEN campaign IN (SELECT own FROM r WHERE own IS NOT NULL) THEN campaign
                              ELSE named END AS code FROM r LEFT JOIN n USING (campaign))
       SELECT code, coalesce(list_sort(list(DISTINCT campaign) FILTER (WHERE campaign IS DISTINCT FROM code AND campaign IS NOT NULL)), []) AS names,
              coalesce(list_sort(list(DISTINCT channel) FILTER (WHERE channel IS NOT NULL)), []) AS channels,
              min(ts) AS first_time, max(ts) AS last_time,
              count(*) FILTER (WHERE rt = '1') AS exposures, count(*) FILTER (WHERE rt = '2') AS clicks
       FROM c GROUP BY code"""
)
