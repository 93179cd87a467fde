"""Topic health: partitions, redeliveries, gaps, late records, payload quality, ledgers."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.fields import EVENT_FIELDS, POSITION, is_blank, normalize_code
from adpulse.functions.timefmt import day_text, parse_report_time, seconds_between
from adpulse.operators import partitions, records
from adpulse.operators.devices import rank_within
from adpulse.operators.records import once
from adpulse.plans import tables
from adpulse.plans.sqltext import over_clean_records
from adpulse.sources import ledger as ledgers
from adpulse.sources.envelopes import distinct_positions
from adpulse.workspace import run_dir


def position_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record position; producer retries at other offsets are kept."""
    return distinct_positions(tables.envelopes(spark, tables_dir))


POSITION_DEDUP_SQL = (
    'SELECT DISTINCT topic, "partition", "offset", "timestamp" AT TIME ZONE \'UTC\' AS "timestamp", '
    "timestamp_type, key, value FROM envelopes"
)


def partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, records, redeliveries, offset and time range, and keys of each topic partition."""
    env = tables.envelopes(spark, tables_dir)
    # Copies of a position are identical rows, so grouping on the position with
    # its timestamp, key and a null flag keeps one row per record and a
    # fixed-width count buffer (the payload itself never enters the aggregation).
    per_pos = env.groupBy(*POSITION, "timestamp", "key", F.col("value").isNull().alias("null_value")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    prof = per_pos.groupBy("topic", "partition").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_time"),
        F.max("timestamp").alias("max_time"),
        F.count_if("null_value").alias("null_values"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_distinct("key").alias("distinct_keys"),
    )
    return prof.select(
        "topic", "partition", "rows", "records", (F.col("rows") - F.col("records")).alias("redelivered"),
        "min_offset", "max_offset", "min_time", "max_time", "null_values", "null_keys", "distinct_keys",
    )


PARTITION_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS ts, key, value FROM envelopes),
n AS (SELECT topic, "partition", count(*) AS rows FROM envelopes GROUP BY ALL)
SELECT topic, "partition", any_value(n.rows) AS rows, count(*) AS records, any_value(n.rows) - count(*) AS redelivered,
       min("offset") AS min_offset, max("offset") AS max_offset, min(ts) AS min_time, max(ts) AS max_time,
       count(*) FILTER (WHERE value IS NULL) AS null_values, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(DISTINCT key) AS distinct_keys
FROM r JOIN n USING (topic, "partition") GROUP BY topic, "partition"
"""


def partition_skew_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, each partition's records, share of the day and rank."""
    env = tables.envelopes(spark, tables_dir)
    rows = once(env.select(*POSITION, day_text(F.col("timestamp")).alias("dt")))
    per = rows.groupBy("dt", "topic", "partition").agg(F.count(F.lit(1)).alias("records"))
    day = F.sum("records").over(Window.partitionBy("dt"))
    per = per.withColumn("share", F.col("records") / day)
    ranked = rank_within(per, ["dt"], [F.col("records").desc(), "topic", "partition"], "rank_in_day")
    return ranked.select("dt", "topic", "partition", "records", "share", "rank_in_day")


PARTITION_SKEW_DAILY_SQL = over_clean_records(
    """, p AS (SELECT strftime("timestamp", '%Y-%m-%d') AS dt, topic, "partition", count(*) AS records
              FROM rec GROUP BY ALL)
       SELECT dt, topic, "partition", records, records / sum(records) OVER (PARTITION BY dt) AS share,
              CAST(row_number() OVER (PARTITION BY dt ORDER BY records DESC, topic, "partition") AS INTEGER)
                AS rank_in_day
       FROM p"""
)


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing offsets inside each topic partition."""
    return partitions.offset_gaps(tables.envelopes(spark, tables_dir))


OFFSET_GAPS_SQL = """
SELECT topic, "partition", prev + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - prev - 1 AS missing
FROM (SELECT topic, "partition", "offset", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM envelopes))
WHERE "offset" > prev + 1
"""


def late_records(spark: SparkSession, tables_dir: str, tolerance_seconds: int = 3600) -> DataFrame:
    """Records stamped over ``tolerance_seconds`` before a record at a smaller offset."""
    env = tables.envelopes(spark, tables_dir)
    rows = partitions.ahead_times(once(env.select(*POSITION, "timestamp")))
    behind = seconds_between(F.col("ahead_time"), F.col("timestamp"))
    return rows.where(behind > tolerance_seconds).select(*POSITION, "timestamp", behind.alias("behind_seconds"))


LATE_RECORDS_SQL = """
SELECT topic, "partition", "offset", ts AS "timestamp", (epoch_us(ahead) - epoch_us(ts)) / 1e6 AS behind_seconds
FROM (SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
      FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS ts FROM envelopes))
WHERE (epoch_us(ahead) - epoch_us(ts)) / 1e6 > 3600
"""


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message key: records, records without a campaign, records whose campaign differs."""
    c = records.clean(tables.envelopes(spark, tables_dir)).where(F.col("key").isNotNull())
    rows = once(c.select(*POSITION, "key", "k"))
    norm = normalize_code(F.col("k"))
    return rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("k").isNull()).alias("k_missing"),
        F.count_if(norm != F.col("key")).alias("k_differs"),
    )


KEY_PAYLOAD_MISMATCH_SQL = over_clean_records(
    """SELECT key, count(*) AS records, count(*) FILTER (WHERE k IS NULL) AS k_missing,
              count(*) FILTER (WHERE lower(regexp_replace(k, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) <> key)
                AS k_differs
       FROM clean WHERE key IS NOT NULL GROUP BY key"""
)


def unknown_fields_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level payload names outside the twelve event fields, with record counts."""
    d = records.decoded(tables.envelopes(spark, tables_dir)).where(F.col("reject_reason").isNull())
    names = d.select(*POSITION, "timestamp", F.explode(F.json_object_keys("value")).alias("field"))
    unknown = once(names.where(~F.col("field").isin(EVENT_FIELDS)))
    return unknown.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen")
    )


UNKNOWN_FIELDS_AUDIT_SQL = over_clean_records(
    """SELECT name AS field, count(DISTINCT (topic, "partition", "offset")) AS records, min(l."timestamp") AS first_seen
       FROM (SELECT DISTINCT kv.topic, kv."partition", kv."offset", kv.name FROM kv) k
       JOIN lab l USING (topic, "partition", "offset")
       WHERE name NOT IN ('reportTime', 'k', 'p', 'rt', 'ns', 'ni', 'm0', 'm1', 'm2', 'm4', 'm5', 'm6')
       GROUP BY name"""
)


def field_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event field: missing, blank, padded, non-string and longest values over accepted records."""
    d = records.decoded(tables.envelopes(spark, tables_dir)).where(F.col("reject_reason").isNull())
    typed = F.from_json("value", ", ".join(f"`{f}` variant" for f in EVENT_FIELDS)).alias("_t")

    def non_string(f: str):
        v = F.col(f"_t.{f}")
        return (v.isNotNull() & ~F.is_variant_null(v) & (F.schema_of_variant(v) != "STRING")).alias(f"_ns_{f}")

    flags = d.select(*POSITION, *EVENT_FIELDS, typed).select(
        *POSITION, *EVENT_FIELDS, *[non_string(f) for f in EVENT_FIELDS]
    )
    rows = once(flags)
    stacked = rows.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("field"), F.col(f).alias("text"), F.col(f"_ns_{f}").alias("non_string"))
                    for f in EVENT_FIELDS
                ]
            )
        ).alias("s")
    ).select("s.*")
    text = F.col("text")
    blank = text.isNotNull() & is_blank(text)
    low = "[\\x00-\\x20]"
    padded = text.isNotNull() & ~blank & (text.rlike("^" + low) | text.rlike(low + r"\z"))
    return stacked.groupBy("field").agg(
        F.count_if(text.isNull()).alias("missing"),
        F.count_if(blank).alias("blank"),
        F.count_if(padded).alias("padded"),
        F.count_if("non_string").alias("non_string"),
        F.max(F.length(text)).alias("max_length"),
    )


FIELD_QUALITY_PROFILE_SQL = over_clean_records(
    """, last AS (
         SELECT topic, "partition", "offset", name, arg_max(val, ord) AS val, arg_max(jtype, ord) AS jtype
         FROM kv WHERE name IN ('reportTime', 'k', 'p', 'rt', 'ns', 'ni', 'm0', 'm1', 'm2', 'm4', 'm5', 'm6')
         GROUP BY ALL),
       names AS (SELECT unnest(['reportTime', 'k', 'p', 'rt', 'ns', 'ni', 'm0', 'm1', 'm2', 'm4', 'm5', 'm6']) AS field),
       acc AS (SELECT topic, "partition", "offset" FROM lab WHERE reject_reason IS NULL),
       grid AS (SELECT a.*, n.field, l.val, l.jtype FROM acc a CROSS JOIN names n
                LEFT JOIN last l ON l.topic = a.topic AND l."partition" = a."partition" AND l."offset" = a."offset"
                                 AND l.name = n.field)
       SELECT field,
              count(*) FILTER (WHERE val IS NULL) AS missing,
              count(*) FILTER (WHERE val IS NOT NULL AND NOT regexp_matches(val, '[^\x00-\x20]')) AS blank,
              count(*) FILTER (WHERE val IS NOT NULL AND regexp_matches(val, '[^\x00-\x20]')
                               AND regexp_matches(val, '^[\x00-\x20]|[\x00-\x20]$')) AS padded,
              count(*) FILTER (WHERE jtype IS NOT NULL AND jtype NOT IN ('VARCHAR', 'NULL')) AS non_string,
              CAST(max(length(val)) AS INTEGER) AS max_length
       FROM grid GROUP BY field"""
)


def report_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client report time of each clean record and its skew against the record time."""
    c = records.clean(tables.envelopes(spark, tables_dir))
    rows = once(c.select(*POSITION, "timestamp", "reportTime"))
    return rows.select(*POSITION, *_report_time_columns())


def _report_time_columns():
    parsed = parse_report_time(F.col("reportTime"))
    status = F.when(F.col("reportTime").isNull(), "missing").when(parsed.isNotNull(), "ok").otherwise("bad_format")
    return [
        status.alias("status"),
        parsed.alias("report_time"),
        seconds_between(F.col("timestamp"), parsed).alias("skew_seconds"),
    ]


_RT_OK = ("regexp_full_match(reportTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
          "AND try_strptime(reportTime, '%Y-%m-%d %H:%M:%S') IS NOT NULL")
_RT_UTC = "(try_strptime(reportTime, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR)"
REPORT_TIME_PARSE_SQL = over_clean_records(
    f"""SELECT topic, "partition", "offset",
              CASE WHEN reportTime IS NULL THEN 'missing' WHEN {_RT_OK} THEN 'ok' ELSE 'bad_format' END AS status,
              CASE WHEN {_RT_OK} THEN {_RT_UTC} END AS report_time,
              CASE WHEN {_RT_OK} THEN (epoch_us("timestamp") - epoch_us({_RT_UTC})) / 1e6 END AS skew_seconds
       FROM clean"""
)


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per day, approximate 50th/90th/99th percentiles of client clock skew (rank error 1/accuracy)."""
    c = records.clean(tables.envelopes(spark, tables_dir))
    rows = once(c.select(*POSITION, "timestamp", "reportTime")).select("timestamp", *_report_time_columns())
    ok = rows.where(F.col("status") == "ok").withColumn("dt", day_text(F.col("timestamp")))
    q = ok.groupBy("dt").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("skew_seconds", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("dt", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def ledger_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest committed position per module, group, topic and partition."""
    return ledgers.latest_commits(tables.ledger(spark, tables_dir))


LEDGER_LATEST_SQL = """
SELECT module, group_id, topic, "partition", l.u AS until_offset, l.c AS committed_at, commits FROM (
  SELECT module, group_id, topic, "partition",
         max({'c': committed_at AT TIME ZONE 'UTC', 'u': until_offset}) AS l, count(*) AS commits
  FROM (SELECT DISTINCT * FROM offset_ledger) GROUP BY ALL)
"""


def ledger_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    return ledgers.regressions(tables.ledger(spark, tables_dir))


LEDGER_REGRESSIONS_SQL = """
SELECT module, group_id, topic, "partition", committed_at, until_offset, previous_offset,
       previous_offset - until_offset AS moved_back
FROM (SELECT module, group_id, topic, "partition", committed_at AT TIME ZONE 'UTC' AS committed_at, until_offset,
             lag(until_offset) OVER (PARTITION BY module, group_id, topic, "partition"
                                     ORDER BY committed_at, until_offset) AS previous_offset
      FROM (SELECT DISTINCT module, group_id, topic, "partition", committed_at, until_offset FROM offset_ledger))
WHERE until_offset < previous_offset
"""


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group's committed position is behind the end of its topic partition."""
    latest = ledgers.latest_commits(tables.ledger(spark, tables_dir))
    ends = (
        tables.envelopes(spark, tables_dir)
        .groupBy("topic", "partition")
        .agg((F.max("offset") + 1).alias("end_offset"))
    )
    j = latest.join(ends, ["topic", "partition"], "left")
    return j.select(
        *ledgers.GROUP_KEY,
        F.col("until_offset").alias("position"),
        "end_offset",
        (F.col("end_offset") - F.col("until_offset")).alias("lag"),
    )


CONSUMER_LAG_SQL = """
WITH l AS (SELECT module, group_id, topic, "partition", max({'c': committed_at, 'u': until_offset}).u AS position
           FROM offset_ledger GROUP BY ALL),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM envelopes GROUP BY ALL)
SELECT module, group_id, topic, "partition", position, end_offset, end_offset - position AS lag
FROM l LEFT JOIN e USING (topic, "partition")
"""

MODULE = "adtrack"
GROUP_ID = "adtrack-report"


def offset_resume(spark: SparkSession, tables_dir: str, module: str = MODULE, group_id: str = GROUP_ID) -> DataFrame:
    """Record positions a consumer group has not processed yet."""
    positions = ledgers.group_positions(tables.ledger(spark, tables_dir), module, group_id)
    env = tables.envelopes(spark, tables_dir).select(*POSITION)
    return once(ledgers.unread(env, positions))


_GROUP_POS_SQL = """
pos AS (SELECT topic, "partition", max({'c': committed_at, 'u': until_offset}).u AS position
        FROM offset_ledger WHERE module = 'adtrack' AND group_id = 'adtrack-report' GROUP BY ALL)"""
OFFSET_RESUME_SQL = f"""
WITH {_GROUP_POS_SQL}
SELECT DISTINCT e.topic, e."partition", e."offset" FROM envelopes e LEFT JOIN pos USING (topic, "partition")
WHERE pos.position IS NULL OR e."offset" >= pos.position
"""


def offset_ledger(spark: SparkSession, tables_dir: str, module: str = MODULE, group_id: str = GROUP_ID) -> DataFrame:
    """Commit the next positions of a group after processing the whole topic table.

    The commits are appended to a copy of the ledger (in the run folder) in
    one write, all stamped with one commit time; the rows written are
    returned.  Idle partitions keep their old position, and no partition
    moves backwards.
    """
    path = f"{run_dir(spark, 'offset-ledger')}/offset_ledger"
    tables.ledger(spark, tables_dir).write.parquet(path)
    positions = ledgers.group_positions(ledgers.read_ledger(spark, path), module, group_id)
    env = tables.envelopes(spark, tables_dir).select(*POSITION)
    committed_at = datetime.now(timezone.utc)
    commits = ledgers.next_positions(env, positions, module, group_id).withColumn(
        "committed_at", F.lit(committed_at).cast("timestamp")
    )
    commits.write.mode("append").parquet(path)
    written = ledgers.read_ledger(spark, path).where(F.col("committed_at") == F.lit(committed_at).cast("timestamp"))
    return written.select("module", "group_id", "topic", "partition", "until_offset")


OFFSET_LEDGER_SQL = f"""
WITH {_GROUP_POS_SQL},
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM envelopes GROUP BY ALL)
SELECT 'adtrack' AS module, 'adtrack-report' AS group_id, topic, "partition",
       greatest(coalesce(end_offset, position), coalesce(position, end_offset)) AS until_offset
FROM ends FULL OUTER JOIN pos USING (topic, "partition")
"""


def consumer_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group: partitions committed, last commit, idle hours and total lag.

    idle_hours is how long before the newest commit in the whole ledger the
    group last committed, so a group that stopped committing stands out even
    when the ledger is read long after; total_lag sums the lag of its
    partitions whose end is known.
    """
    latest = ledgers.latest_commits(tables.ledger(spark, tables_dir))
    ends = (
        tables.envelopes(spark, tables_dir)
        .groupBy("topic", "partition")
        .agg((F.max("offset") + 1).alias("end_offset"))
    )
    per = latest.join(ends, ["topic", "partition"], "left").groupBy("module", "group_id").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.max("committed_at").alias("last_commit"),
        F.sum(F.col("end_offset") - F.col("until_offset")).alias("total_lag"),
    )
    # One scalar: the newest commit time in the ledger.
    newest = latest.agg(F.max("committed_at")).first()[0]
    return per.select(
        "module", "group_id", "partitions", "last_commit",
        (seconds_between(F.lit(newest).cast("timestamp"), F.col("last_commit")) / 3600.0).alias("idle_hours"),
        "total_lag",
    )


CONSUMER_STALENESS_SQL = """
WITH l AS (SELECT module, group_id, topic, "partition",
                  max({'c': committed_at AT TIME ZONE 'UTC', 'u': until_offset}) AS m
           FROM offset_ledger GROUP BY ALL),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM envelopes GROUP BY ALL),
n AS (SELECT max(m.c) AS newest FROM l)
SELECT module, group_id, count(*) AS partitions, max(m.c) AS last_commit,
       (epoch_us(any_value(n.newest)) - epoch_us(max(m.c))) / 3600e6 AS idle_hours,
       sum(end_offset - m.u) AS total_lag
FROM l LEFT JOIN e USING (topic, "partition") CROSS JOIN n GROUP BY module, group_id
"""
