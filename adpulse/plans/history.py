"""The event history: one typed table of events from the old archive and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.history import event_history, read_history, write_history
from adpulse.plans import tables
from adpulse.plans.counts import CAMPAIGN_SQL, CHANNEL_SQL
from adpulse.plans.devices import DEVICE_KEY_SQL
from adpulse.plans.sqltext import over_clean_records
from adpulse.workspace import run_dir


def event_history_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event of archive and topic once, written by day and read back."""
    root = run_dir(spark, "event_history")
    write_history(event_history(tables.envelopes(spark, tables_dir), tables.archive_lines(spark, tables_dir)), root)
    return read_history(spark, root)


_FIELDS = ["reportTime", "k", "p", "rt", "ns", "ni", "m0", "m1", "m2", "m4", "m5", "m6"]
_ARCHIVED = ", ".join(
    f"CASE WHEN s[{i}] <> '\\N' AND regexp_matches(s[{i}], '[^\\x00-\\x20]') THEN s[{i}] END AS {f}"
    for i, f in enumerate(_FIELDS, 1)
)
_TYPED = (f"{CAMPAIGN_SQL} AS campaign, {CHANNEL_SQL} AS channel, rt, ns, ni, {DEVICE_KEY_SQL} AS device_key")
_TIME = """CASE WHEN regexp_full_match(reportTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(reportTime, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END"""
EVENT_HISTORY_BUILD_SQL = over_clean_records(
    f""", t AS (SELECT * FROM clean
              QUALIFY ni IS NULL OR row_number() OVER (PARTITION BY ni ORDER BY "timestamp", topic, "partition", "offset") = 1),
       l AS (SELECT DISTINCT dt, CASE WHEN value LIKE '%' || chr(9) || ' ' THEN left(value, length(value) - 2) ELSE value END AS line
             FROM archive_lines),
       f AS (SELECT dt, line, {_ARCHIVED} FROM (SELECT dt, line, string_split(line, ';') AS s FROM l) WHERE len(s) = 13),
       a AS (SELECT *, {_TIME} AS event_time FROM f WHERE ni IS NULL OR ni NOT IN (SELECT ni FROM t WHERE ni IS NOT NULL)
             QUALIFY ni IS NULL OR row_number() OVER (PARTITION BY ni ORDER BY dt, line) = 1)
       SELECT 'topic' AS origin, dt, "timestamp" AS event_time, {_TYPED} FROM t
       UNION ALL
       SELECT 'archive', coalesce(strftime(event_time, '%Y-%m-%d'), dt), event_time, {_TYPED} FROM a"""
)
