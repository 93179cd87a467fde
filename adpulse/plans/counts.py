"""Exposure and click reports: daily, per batch interval, hourly, sliding, by campaign and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.fields import CLICK, EXPOSURE, POSITION, normalize_code, strip_low
from adpulse.functions.timefmt import US_PER_HOUR, US_PER_MINUTE, day_text, is_second_text, truncate
from adpulse.operators import counts, records
from adpulse.operators.devices import rank_within
from adpulse.operators.records import once
from adpulse.plans import tables
from adpulse.plans.sqltext import over_clean_records


def _rows(spark: SparkSession, tables_dir: str, **extra) -> DataFrame:
    return counts.counted_rows(tables.envelopes(spark, tables_dir), **extra)


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposures and clicks per UTC day of the record time; the flagship report."""
    return counts.daily_totals(_rows(spark, tables_dir))


DAILY_TOTALS_SQL = over_clean_records(
    """SELECT dt, count(*) FILTER (WHERE rt = '1') AS exposure_amounts,
              count(*) FILTER (WHERE rt = '2') AS click_amounts
       FROM clean WHERE rt IN ('1', '2') GROUP BY dt"""
)


def daily_totals_local_tz(spark: SparkSession, tables_dir: str, tz: str = "Asia/Shanghai") -> DataFrame:
    """Daily totals by calendar day in ``tz``."""
    return counts.daily_totals(_rows(spark, tables_dir), tz)


DAILY_TOTALS_LOCAL_TZ_SQL = over_clean_records(
    """SELECT strftime(("timestamp") + INTERVAL 8 HOUR, '%Y-%m-%d') AS dt,
              count(*) FILTER (WHERE rt = '1') AS exposure_amounts,
              count(*) FILTER (WHERE rt = '2') AS click_amounts
       FROM clean WHERE rt IN ('1', '2') GROUP BY 1"""
)


def daily_totals_by_report_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals by the client's own report day (null when the report time is not exact)."""
    rt_day = F.when(is_second_text(F.col("reportTime")), F.substring("reportTime", 1, 10))
    rows = _rows(spark, tables_dir, dt=rt_day)
    return counts.tally(rows, ["dt"], "exposure_amounts", "click_amounts")


DAILY_TOTALS_BY_REPORT_TIME_SQL = over_clean_records(
    """SELECT CASE WHEN regexp_full_match(reportTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    AND try_strptime(reportTime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
                   THEN left(reportTime, 10) END AS dt,
              count(*) FILTER (WHERE rt = '1') AS exposure_amounts,
              count(*) FILTER (WHERE rt = '2') AS click_amounts
       FROM clean WHERE rt IN ('1', '2') GROUP BY 1"""
)


def batch_counts(spark: SparkSession, tables_dir: str, interval_seconds: int = 59) -> DataFrame:
    """Exposures and clicks within each batch interval of each day."""
    return counts.batch_counts(_rows(spark, tables_dir), interval_seconds)


_BUCKET = '(epoch_us("timestamp") // 59000000) * 59'
BATCH_COUNTS_SQL = over_clean_records(
    f"""SELECT dt, {_BUCKET} AS bucket, rt, count(*) AS n
        FROM clean WHERE rt IN ('1', '2') GROUP BY ALL"""
)


def running_exposures(spark: SparkSession, tables_dir: str, interval_seconds: int = 59) -> DataFrame:
    """The day's running exposure total after each batch interval."""
    return counts.running_totals(counts.batch_counts(_rows(spark, tables_dir), interval_seconds), EXPOSURE)


def running_clicks(spark: SparkSession, tables_dir: str, interval_seconds: int = 59) -> DataFrame:
    """The day's running click total after each batch interval, separate from exposures."""
    return counts.running_totals(counts.batch_counts(_rows(spark, tables_dir), interval_seconds), CLICK)


def _running_sql(code: str) -> str:
    return over_clean_records(
        f"""SELECT dt, bucket, n, sum(n) OVER (PARTITION BY dt ORDER BY bucket) AS total FROM (
              SELECT dt, {_BUCKET} AS bucket, count(*) AS n FROM clean WHERE rt = '{code}' GROUP BY ALL)"""
    )


RUNNING_EXPOSURES_SQL = _running_sql(EXPOSURE)
RUNNING_CLICKS_SQL = _running_sql(CLICK)


def exposure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily exposure report rows: total with first and last exposure time."""
    return counts.report_rows(_rows(spark, tables_dir), EXPOSURE, "exposure")


def click_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily click report rows: total with first and last click time."""
    return counts.report_rows(_rows(spark, tables_dir), CLICK, "click")


def _report_sql(code: str, prefix: str) -> str:
    return over_clean_records(
        f"""SELECT dt AS {prefix}_dt, count(*) AS {prefix}_amounts,
                   min("timestamp") AS create_time, max("timestamp") AS update_time
            FROM clean WHERE rt = '{code}' GROUP BY dt"""
    )


EXPOSURE_REPORT_SQL = _report_sql(EXPOSURE, "exposure")
CLICK_REPORT_SQL = _report_sql(CLICK, "click")


def hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposures and clicks per UTC hour of record time."""
    rows = _rows(spark, tables_dir)
    return counts.tally(rows.withColumn("hour_start", truncate(F.col("timestamp"), US_PER_HOUR)), ["hour_start"])


HOURLY_TOTALS_SQL = over_clean_records(
    """SELECT make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS hour_start,
              count(*) FILTER (WHERE rt = '1') AS exposures, count(*) FILTER (WHERE rt = '2') AS clicks
       FROM clean WHERE rt IN ('1', '2') GROUP BY 1"""
)


def sliding_window_counts(
    spark: SparkSession, tables_dir: str, length_minutes: int = 10, slide_minutes: int = 1
) -> DataFrame:
    """Exposures and clicks in ten-minute windows sliding every minute."""
    return counts.sliding_windows(_rows(spark, tables_dir), length_minutes, slide_minutes)


SLIDING_WINDOW_COUNTS_SQL = over_clean_records(
    """, m AS (SELECT epoch_us("timestamp") // 60000000 AS step, rt FROM clean WHERE rt IN ('1', '2')),
       w AS (SELECT step - i AS ws, rt FROM m, range(0, 10) r(i))
       SELECT make_timestamp(ws * 60000000) AS window_start,
              make_timestamp(ws * 60000000 + 600000000) AS window_end,
              count(*) FILTER (WHERE rt = '1') AS exposures, count(*) FILTER (WHERE rt = '2') AS clicks
       FROM w GROUP BY ws"""
)


def campaign_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposures and clicks per (day, normalised campaign), null campaign included."""
    rows = _rows(spark, tables_dir, campaign=normalize_code(F.col("k")))
    return counts.tally(rows.withColumn("dt", day_text(F.col("timestamp"))), ["dt", "campaign"])


_STRIP = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
CAMPAIGN_SQL = "lower(" + _STRIP.format("k") + ")"
CHANNEL_SQL = "lower(" + _STRIP.format("p") + ")"
IP_SQL = _STRIP.format("ns")

CAMPAIGN_DAILY_COUNTS_SQL = over_clean_records(
    f"""SELECT dt, {CAMPAIGN_SQL} AS campaign,
              count(*) FILTER (WHERE rt = '1') AS exposures, count(*) FILTER (WHERE rt = '2') AS clicks
       FROM clean WHERE rt IN ('1', '2') GROUP BY ALL"""
)


def channel_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposures and clicks per (day, normalised channel), null channel included."""
    rows = _rows(spark, tables_dir, channel=normalize_code(F.col("p")))
    return counts.tally(rows.withColumn("dt", day_text(F.col("timestamp"))), ["dt", "channel"])


CHANNEL_DAILY_COUNTS_SQL = over_clean_records(
    f"""SELECT dt, {CHANNEL_SQL} AS channel,
              count(*) FILTER (WHERE rt = '1') AS exposures, count(*) FILTER (WHERE rt = '2') AS clicks
       FROM clean WHERE rt IN ('1', '2') GROUP BY ALL"""
)


def campaign_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate of each campaign over the whole period."""
    rows = _rows(spark, tables_dir, campaign=normalize_code(F.col("k"))).where(F.col("campaign").isNotNull())
    t = counts.tally(rows, ["campaign"])
    return t.withColumn("ctr", F.when(F.col("exposures") > 0, F.col("clicks") / F.col("exposures")))


CAMPAIGN_CTR_SQL = over_clean_records(
    f"""SELECT campaign, exposures, clicks, CASE WHEN exposures > 0 THEN clicks / exposures END AS ctr FROM (
          SELECT {CAMPAIGN_SQL} AS campaign,
                 count(*) FILTER (WHERE rt = '1') AS exposures, count(*) FILTER (WHERE rt = '2') AS clicks
          FROM clean WHERE rt IN ('1', '2') AND {CAMPAIGN_SQL} IS NOT NULL GROUP BY 1)"""
)


def top_campaigns_daily(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` campaigns with most exposures each day (ties by campaign)."""
    rows = _rows(spark, tables_dir, campaign=normalize_code(F.col("k")))
    rows = rows.where((F.col("rt") == EXPOSURE) & F.col("campaign").isNotNull())
    per = rows.groupBy(day_text(F.col("timestamp")).alias("dt"), "campaign").agg(
        F.count(F.lit(1)).alias("exposures")
    )
    ranked = rank_within(per, ["dt"], [F.col("exposures").desc(), F.col("campaign").asc()])
    return ranked.where(F.col("rank") <= n).select("dt", "rank", "campaign", "exposures")


TOP_CAMPAIGNS_DAILY_SQL = over_clean_records(
    f"""SELECT dt, rank, campaign, exposures FROM (
          SELECT dt, campaign, exposures,
                 row_number() OVER (PARTITION BY dt ORDER BY exposures DESC, campaign) AS rank
          FROM (SELECT dt, {CAMPAIGN_SQL} AS campaign, count(*) AS exposures FROM clean
                WHERE rt = '1' AND {CAMPAIGN_SQL} IS NOT NULL GROUP BY ALL))
        WHERE rank <= 10"""
)


def rollup_day_channel_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by (day, channel, campaign), rolled up to (day, channel), day and grand total."""
    rows = _rows(spark, tables_dir, channel=normalize_code(F.col("p")), campaign=normalize_code(F.col("k")))
    rows = rows.withColumn("dt", day_text(F.col("timestamp")))
    return counts.rollup_levels(rows, ["dt", "channel", "campaign"])


ROLLUP_DAY_CHANNEL_CAMPAIGN_SQL = over_clean_records(
    f"""SELECT CAST(log2(grouping(dt, channel, campaign) + 1) AS INTEGER) AS level, dt, channel, campaign,
              count(*) FILTER (WHERE rt = '1') AS exposures, count(*) FILTER (WHERE rt = '2') AS clicks
       FROM (SELECT dt, {CHANNEL_SQL} AS channel, {CAMPAIGN_SQL} AS campaign, rt FROM clean
             WHERE rt IN ('1', '2'))
       GROUP BY ROLLUP (dt, channel, campaign)"""
)


def retry_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per publisher event id: its first copy and the number of copies."""
    c = records.clean(tables.envelopes(spark, tables_dir))
    rows = once(c.where(F.col("ni").isNotNull()).select(*POSITION, "timestamp", "ni"))
    first = F.min(F.struct("timestamp", *POSITION)).alias("_first")
    agg = rows.groupBy("ni").agg(first, F.count(F.lit(1)).alias("copies"))
    return agg.select(
        "ni", "_first.topic", "_first.partition", "_first.offset", "_first.timestamp", "copies"
    )


RETRY_DEDUP_SQL = over_clean_records(
    """SELECT ni, f.topic, f."partition", f."offset", f."timestamp", copies FROM (
         SELECT ni, min({'timestamp': "timestamp", 'topic': topic, 'partition': "partition", 'offset': "offset"}) AS f,
                count(*) AS copies
         FROM clean WHERE ni IS NOT NULL GROUP BY ni)"""
)


def daily_totals_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals counting each publisher event id once (its first copy).

    One aggregation: records group by their event id, or by their own
    position when they carry none, and each group keeps its first copy.
    """
    c = records.clean(tables.envelopes(spark, tables_dir))
    no_id = F.col("ni").isNull()
    event_key = [F.col("ni")] + [F.when(no_id, F.col(p)).alias(f"_{p}") for p in POSITION]
    firsts = (
        c.select(*POSITION, "timestamp", "ni", "rt")
        .groupBy(*event_key)
        .agg(F.min(F.struct("timestamp", *POSITION, "rt")).alias("_f"))
        .select("_f.timestamp", "_f.rt")
    )
    return counts.daily_totals(firsts.where(F.col("rt").isin(counts.COUNTED)))


DAILY_TOTALS_DEDUP_SQL = over_clean_records(
    """, firsts AS (
         SELECT arg_min(rt, ("timestamp", topic, "partition", "offset")) AS rt,
                min("timestamp") AS ts
         FROM clean WHERE ni IS NOT NULL GROUP BY ni
         UNION ALL SELECT rt, "timestamp" FROM clean WHERE ni IS NULL)
       SELECT strftime(ts, '%Y-%m-%d') AS dt,
              count(*) FILTER (WHERE rt = '1') AS exposure_amounts,
              count(*) FILTER (WHERE rt = '2') AS click_amounts
       FROM firsts WHERE rt IN ('1', '2') GROUP BY 1"""
)


def heavy_hitter_campaigns_approx(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Campaigns with at least ``share`` of all exposures, from a fixed-size sketch."""
    rows = _rows(spark, tables_dir, campaign=normalize_code(F.col("k")))
    exp = rows.where(F.col("rt") == EXPOSURE).select("campaign")
    return counts.heavy_hitters(exp, "campaign", share).withColumnRenamed("estimate", "exposures_estimate")


def ip_burst_detection(spark: SparkSession, tables_dir: str, threshold: int = 20) -> DataFrame:
    """Client addresses sending at least ``threshold`` counted events within one UTC minute."""
    rows = _rows(spark, tables_dir, ip=strip_low(F.col("ns"))).where(F.col("ip").isNotNull())
    rows = rows.withColumn("minute", truncate(F.col("timestamp"), US_PER_MINUTE))
    t = counts.tally(rows, ["ip", "minute"])
    return t.where(F.col("exposures") + F.col("clicks") >= threshold)


IP_BURST_DETECTION_SQL = over_clean_records(
    f"""SELECT {IP_SQL} AS ip, make_timestamp((epoch_us("timestamp") // 60000000) * 60000000) AS minute,
              count(*) FILTER (WHERE rt = '1') AS exposures, count(*) FILTER (WHERE rt = '2') AS clicks
       FROM clean WHERE rt IN ('1', '2') AND ns IS NOT NULL GROUP BY ALL HAVING count(*) >= 20"""
)


def rt_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every behaviour code seen (null included), its record count and what it counts as."""
    c = records.clean(tables.envelopes(spark, tables_dir))
    rows = once(c.select(*POSITION, "rt"))
    agg = rows.groupBy("rt").agg(F.count(F.lit(1)).alias("records"))
    kind = F.when(F.col("rt") == EXPOSURE, "exposure").when(F.col("rt") == CLICK, "click").otherwise("none")
    return agg.withColumn("counted_as", kind)


RT_VALUE_PROFILE_SQL = over_clean_records(
    """SELECT rt, count(*) AS records,
              CASE WHEN rt = '1' THEN 'exposure' WHEN rt = '2' THEN 'click' ELSE 'none' END AS counted_as
       FROM clean GROUP BY rt"""
)
