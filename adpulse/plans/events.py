"""Record-level jobs: decoding, cleaning, tagging, encoding, filtering, stamping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.fields import (
    CLICK,
    DEFAULT_SOURCE_TAG,
    EVENT_FIELDS,
    EXPOSURE,
    POSITION,
)
from adpulse.functions.payload import UNSAFE_LINE
from adpulse.functions.timefmt import day_text, second_text
from adpulse.operators import devices, records, rejects
from adpulse.operators.records import once
from adpulse.plans import tables
from adpulse.plans.sqltext import over_clean_records
from adpulse.workspace import run_dir

FIELD_LIST = ", ".join(EVENT_FIELDS)


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record position with its 12 decoded fields and reject_reason."""
    d = records.decoded(tables.envelopes(spark, tables_dir))
    return once(d.select(*POSITION, *EVENT_FIELDS, "reject_reason"))


JSON_DECODE_SQL = over_clean_records(
    f'SELECT topic, "partition", "offset", {FIELD_LIST}, reject_reason FROM decoded'
)


def blank_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records: accepted payloads with blank fields as null."""
    c = records.clean(tables.envelopes(spark, tables_dir))
    return once(c.select(*POSITION, *EVENT_FIELDS))


BLANK_TO_NULL_SQL = over_clean_records(f'SELECT topic, "partition", "offset", {FIELD_LIST} FROM clean')


def source_tag(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE_TAG) -> DataFrame:
    """Clean records with the constant publisher tag of the archive line."""
    c = records.clean(tables.envelopes(spark, tables_dir))
    return once(c.select(*POSITION, "ni", F.lit(source).alias("source")))


SOURCE_TAG_SQL = over_clean_records("SELECT topic, \"partition\", \"offset\", ni, 'feed' AS source FROM clean")


def delimited_encode(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE_TAG) -> DataFrame:
    """The archive line of each clean record and whether it is safe to split."""
    c = records.with_line(records.clean(tables.envelopes(spark, tables_dir)), source)
    return once(c.select(*POSITION, F.col("line").alias("value"), "line_safe"))


# SQL fragments: the 12 fields joined as an archive line, and "the line is unsafe".
LINE_SQL = " || ';' || ".join(f"coalesce({f}, '\\N')" for f in EVENT_FIELDS)
UNSAFE_SQL = " OR ".join(f"coalesce(regexp_matches({f}, '[;\\n\\r]'), false)" for f in EVENT_FIELDS)
DELIMITED_ENCODE_SQL = over_clean_records(
    f"""SELECT topic, "partition", "offset", {LINE_SQL} || ';feed' AS value,
       NOT ({UNSAFE_SQL}) AS line_safe FROM clean"""
)


def _kind_filter(spark: SparkSession, tables_dir: str, code: str) -> DataFrame:
    c = records.behaviour(records.clean(tables.envelopes(spark, tables_dir)), code)
    return once(c.select(*POSITION, *EVENT_FIELDS))


def exposure_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records whose behaviour code is exactly '1'."""
    return _kind_filter(spark, tables_dir, EXPOSURE)


def click_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records whose behaviour code is exactly '2'; padded codes are not clicks."""
    return _kind_filter(spark, tables_dir, CLICK)


EXPOSURE_FILTER_SQL = over_clean_records(
    f"SELECT topic, \"partition\", \"offset\", {FIELD_LIST} FROM clean WHERE rt = '1'"
)
CLICK_FILTER_SQL = over_clean_records(
    f"SELECT topic, \"partition\", \"offset\", {FIELD_LIST} FROM clean WHERE rt = '2'"
)


def day_stamp(spark: SparkSession, tables_dir: str, time_col: str = "timestamp", tz: str = "UTC") -> DataFrame:
    """Filing day and second-precision time of each clean record in ``tz``."""
    c = records.clean(tables.envelopes(spark, tables_dir))
    ts = F.col(time_col)
    return once(c.select(*POSITION, "ni", day_text(ts, tz).alias("dt"), second_text(ts, tz).alias("event_time")))


DAY_STAMP_SQL = over_clean_records(
    """SELECT topic, "partition", "offset", ni, dt,
       strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS event_time FROM clean"""
)


def device_id_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical device identifiers of each clean record and its chosen device key."""
    c = devices.with_device_ids(records.clean(tables.envelopes(spark, tables_dir)))
    return once(c.select(*POSITION, *devices.ID_FIELDS, "device_key"))


def _canon_sql(f: str) -> str:
    v = f"lower(regexp_replace({f}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))"
    return (
        f"CASE WHEN {v} <> '' AND {v} <> 'null' AND {v} <> '00000000-0000-0000-0000-000000000000' "
        f"THEN {v} END"
    )


CANON_SQL = {f: _canon_sql(f) for f in ["m0", "m1", "m2", "m4", "m5", "m6"]}
DEVICE_ID_NORMALIZE_SQL = over_clean_records(
    "SELECT topic, \"partition\", \"offset\", "
    + ", ".join(f"{CANON_SQL[f]} AS {f}" for f in ["m0", "m1", "m2", "m4", "m5", "m6"])
    + ", coalesce("
    + ", ".join(CANON_SQL[f] for f in ["m5", "m4", "m1", "m0", "m2", "m6"])
    + ") AS device_key FROM clean"
)


def reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside records that cannot be decoded or archived safely, with the raw payload and reason.

    The rejects are appended to a rejects table and the run's accepted and
    rejected counts to a run log, both in the run folder; the run's rejects
    are returned.
    """
    root = run_dir(spark, "quarantine")
    env = tables.envelopes(spark, tables_dir)
    return rejects.write_rejects(spark, env, f"{root}/rejects", f"{root}/runs", f"{root}/_stage")


REJECT_QUARANTINE_SQL = over_clean_records(
    f"""SELECT topic, "partition", "offset", "timestamp", value, reject_reason FROM decoded
        WHERE reject_reason IS NOT NULL
        UNION ALL
        SELECT topic, "partition", "offset", "timestamp", value, '{UNSAFE_LINE}' FROM clean
        WHERE {UNSAFE_SQL}"""
)


def daily_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records per UTC day and reason, with their share of the day's records."""
    env = tables.envelopes(spark, tables_dir)
    q = once(records.quarantine(env)).select("timestamp", "reject_reason")
    q = q.withColumn("dt", day_text(F.col("timestamp")))
    per_reason = q.groupBy("dt", "reject_reason").agg(F.count(F.lit(1)).alias("records"))
    day_records = (
        once(env.select(*POSITION, day_text(F.col("timestamp")).alias("dt")))
        .groupBy("dt")
        .agg(F.count(F.lit(1)).alias("day_records"))
    )
    return per_reason.join(day_records, "dt").select(
        "dt", "reject_reason", "records", (F.col("records") / F.col("day_records")).alias("share")
    )


DAILY_REJECT_COUNTS_SQL = over_clean_records(
    f""", q AS (
      SELECT "timestamp", reject_reason FROM decoded WHERE reject_reason IS NOT NULL
      UNION ALL SELECT "timestamp", '{UNSAFE_LINE}' FROM clean WHERE {UNSAFE_SQL}
    ), d AS (
      SELECT strftime("timestamp", '%Y-%m-%d') AS dt, count(*) AS n FROM rec GROUP BY 1
    )
    SELECT strftime(q."timestamp", '%Y-%m-%d') AS dt, reject_reason,
           count(*) AS records, count(*) / any_value(d.n) AS share
    FROM q JOIN d ON strftime(q."timestamp", '%Y-%m-%d') = d.dt
    GROUP BY 1, 2"""
)
