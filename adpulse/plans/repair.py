"""Rejected messages mended and replayed into the archive and the daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import reports
from adpulse.operators.repair import replay_rejects
from adpulse.plans import tables
from adpulse.plans.events import LINE_SQL, UNSAFE_SQL
from adpulse.plans.sqltext import CLEAN_RECORDS_SQL, over_clean_records
from adpulse.workspace import run_dir


def reject_repair_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rejected record, whether it could be mended, and the archive line it then gave.

    Copies of the stored report tables get the totals of clean and mended records together.
    """
    root = run_dir(spark, "repair")
    exposure, click = reports.exposure_table(f"{root}/exposure_daily"), reports.click_table(f"{root}/click_daily")
    exposure.initialise(tables.table(spark, tables_dir, "exposure_daily"))
    click.initialise(tables.table(spark, tables_dir, "click_daily"))
    return replay_rejects(spark, tables.envelopes(spark, tables_dir), f"{root}/archive", exposure, click, f"{root}/run")


_REJECTED_SQL = over_clean_records("SELECT * FROM decoded WHERE reject_reason IS NOT NULL")
_SOUND_SQL = "(regexp_matches({0}, '^[ \\t\\n\\r]*\\{{.*\\}}[ \\t\\n\\r]*$', 's') AND coalesce(try(json_valid({0})), false))"
_MENDED_SQL = f"""
SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", 0 AS timestamp_type, key,
       CASE WHEN {_SOUND_SQL.format("a")} THEN a WHEN {_SOUND_SQL.format("b")} THEN b ELSE value END AS value
FROM (SELECT *, replace(a, '''', '"') AS b
      FROM (SELECT *, CASE WHEN bare LIKE '[%]' THEN bare[2:-2] ELSE bare END AS a
            FROM (SELECT *, regexp_replace(value, '^[\\x00-\\x20\\x{{FEFF}}]+|[\\x00-\\x20\\x{{FEFF}}]+$', '', 'g') AS bare
                  FROM ({_REJECTED_SQL}))))"""
REJECT_REPAIR_REPLAY_SQL = (
    CLEAN_RECORDS_SQL.replace("FROM envelopes", f"FROM ({_MENDED_SQL})")
    + f"""
SELECT d.topic, d."partition", d."offset", d.reject_reason IS NULL AS mended, c.line, c.line_safe
FROM decoded d LEFT JOIN (SELECT topic, "partition", "offset", {LINE_SQL} || ';feed' AS line, NOT ({UNSAFE_SQL}) AS line_safe
                          FROM clean) c USING (topic, "partition", "offset")"""
)
