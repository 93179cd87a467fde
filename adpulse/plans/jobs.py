"""Whole-job runs: streaming, batch replay, incremental runs, report upserts and backfills.

Each run writes into a new folder under the session's checkpoint directory
(see ``adpulse.workspace``): copies of the stored report tables and ledger
are seeded there first, so a run never alters the input tables.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.fields import CLICK, EXPOSURE, POSITION
from adpulse.functions.lines import piece, split_line, strip_trailer
from adpulse.functions.timefmt import day_text, parse_report_time
from adpulse.operators import archive, counts, records, reports
from adpulse.operators.records import once
from adpulse.plans import tables
from adpulse.plans.counts import CAMPAIGN_SQL, DAILY_TOTALS_SQL
from adpulse.plans.devices import CLICK_ATTRIBUTION_SQL, DEVICE_KEY_SQL
from adpulse.plans.events import UNSAFE_SQL
from adpulse.plans.sqltext import over_clean_records
from adpulse.plans.topic import GROUP_ID, MODULE
from adpulse.sources import ledger as ledgers
from adpulse.sources.envelopes import stream_envelopes
from adpulse.streaming import daily as daily_stream
from adpulse.streaming import job as stream_job
from adpulse.streaming import outcomes
from adpulse.streaming.job import JobPaths, JobSettings
from adpulse.workspace import run_dir


def seed_job(spark: SparkSession, tables_dir: str, paths: JobPaths) -> None:
    """Copy the stored report tables and the offset ledger into the job's folder."""
    paths.exposure.initialise(tables.table(spark, tables_dir, "exposure_daily"))
    paths.click.initialise(tables.table(spark, tables_dir, "click_daily"))
    tables.ledger(spark, tables_dir).write.mode("errorifexists").parquet(paths.ledger)


def envelope_stream(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The envelopes table read as a file stream (its file or folder, by glob)."""
    return stream_envelopes(spark, tables.table_path(tables_dir, "envelopes") + "*", **options)


def stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic read to its end as a stream, each record position once."""
    root = run_dir(spark, "stream-source")
    deduped = stream_job.deduplicated(envelope_stream(spark, tables_dir))
    out = deduped.select(*POSITION, F.col("timestamp").alias("event_time"), "key", "value")
    writer = (
        out.writeStream.format("parquet")
        .option("path", f"{root}/records")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
    )
    with stream_job.state_on_disk(spark):
        q = writer.start()
    q.awaitTermination()
    return spark.read.schema(out.schema).parquet(f"{root}/records")


STREAM_SOURCE_SQL = (
    'SELECT DISTINCT topic, "partition", "offset", "timestamp" AT TIME ZONE \'UTC\' AS event_time, key, value '
    "FROM envelopes"
)


def tracking_stream_job(spark: SparkSession, tables_dir: str, settings: JobSettings = JobSettings()) -> DataFrame:
    """Run the streaming job over the whole topic; return its per-day totals."""
    paths = JobPaths(run_dir(spark, "tracking-stream"))
    seed_job(spark, tables_dir, paths)
    stream_job.run_to_end(spark, envelope_stream(spark, tables_dir), paths, settings)
    return stream_job.read_totals(spark, paths)


def read_back_sinks(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """(dt, archived, exposure_amounts, click_amounts) as the archive and report tables hold them."""
    archived = archive.read_lines(spark, paths.archive).groupBy("dt").agg(F.count(F.lit(1)).alias("archived"))
    exp = paths.exposure.read(spark).select(F.col("exposure_dt").alias("dt"), "exposure_amounts")
    clk = paths.click.read(spark).select(F.col("click_dt").alias("dt"), "click_amounts")
    return (
        archived.join(exp, "dt", "full_outer")
        .join(clk, "dt", "full_outer")
        .select(
            "dt",
            F.coalesce("archived", F.lit(0)).alias("archived"),
            F.coalesce("exposure_amounts", F.lit(0)).alias("exposure_amounts"),
            F.coalesce("click_amounts", F.lit(0)).alias("click_amounts"),
        )
    )


def stream_pipeline(spark: SparkSession, tables_dir: str, settings: JobSettings = JobSettings()) -> DataFrame:
    """Run the streaming job over the topic and read its sinks back: archive lines and both reports per day.

    The report tables start empty here, so every day they hold was written
    by this run.
    """
    paths = JobPaths(run_dir(spark, "stream-pipeline"))
    stream_job.run_to_end(spark, envelope_stream(spark, tables_dir), paths, settings)
    return read_back_sinks(spark, paths)


def live_exposure_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow every exposure through the stream: how many clicks it got, and how soon the first came."""
    paths = outcomes.OutcomePaths(run_dir(spark, "exposure-outcomes"))
    outcomes.run_to_end(spark, envelope_stream(spark, tables_dir), paths)
    return outcomes.read_outcomes(spark, paths)


LIVE_EXPOSURE_OUTCOMES_SQL = over_clean_records(
    f""", won AS (SELECT exposure_topic AS topic, exposure_partition AS "partition", exposure_offset AS "offset",
                     count(*) AS clicks, min(seconds_since) AS seconds_to_click
              FROM ({CLICK_ATTRIBUTION_SQL}) WHERE exposure_topic IS NOT NULL GROUP BY ALL)
       SELECT topic, "partition", "offset", {CAMPAIGN_SQL} AS campaign, coalesce(clicks, 0) AS clicks, seconds_to_click
       FROM clean LEFT JOIN won USING (topic, "partition", "offset")
       WHERE rt = '1' AND {CAMPAIGN_SQL} IS NOT NULL AND {DEVICE_KEY_SQL} IS NOT NULL"""
)


def batch_totals(classified: DataFrame) -> DataFrame:
    """Per-day job totals of classified records (one row per record position)."""
    clean = F.col("reject_reason").isNull()
    return classified.groupBy("dt").agg(
        F.count_if(F.col("quarantine_reason").isNull()).alias("archived"),
        F.count_if(F.col("quarantine_reason").isNotNull()).alias("rejected"),
        F.count_if(clean & (F.col("rt") == EXPOSURE)).alias("exposure_amounts"),
        F.count_if(clean & (F.col("rt") == CLICK)).alias("click_amounts"),
    )


def replay(spark: SparkSession, envelopes: DataFrame, paths: JobPaths, settings: JobSettings = JobSettings()) -> DataFrame:
    """The whole job over a table of envelopes in one batch run; returns per-day totals.

    Records are decoded and deduplicated once into a staged table inside the
    job folder (which also cuts the lineage); the archive days, rejects,
    totals and reports are all derived from it.  Every write replaces by
    day, and ledger commits only move forward, so a rerun leaves all outputs
    as after one run.
    """
    c = records.classified(envelopes, settings.source).withColumn("dt", day_text(F.col("timestamp")))
    staged = once(
        c.select(*POSITION, "timestamp", "dt", "rt", "reject_reason", "quarantine_reason", *records.line_or_payload())
    )
    stage_path = f"{paths.root}/_stage/{uuid.uuid4().hex}"
    staged.write.parquet(stage_path)
    recs = spark.read.parquet(stage_path)

    archive.write_lines(
        recs.where(F.col("quarantine_reason").isNull()).select("dt", F.col("line").alias("value")),
        paths.archive, "overwrite", days_only=True,
    )
    recs.where(F.col("quarantine_reason").isNotNull()).select(
        *POSITION, "timestamp", "value", F.col("quarantine_reason").alias("reject_reason"), "dt"
    ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(paths.rejects)

    totals = batch_totals(recs)
    totals.select("archived", "rejected", "exposure_amounts", "click_amounts", "dt").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("dt").parquet(paths.totals)

    rows = recs.where(F.col("reject_reason").isNull() & F.col("rt").isin(counts.COUNTED)).select("timestamp", "rt")
    paths.exposure.upsert(counts.report_rows(rows, EXPOSURE, "exposure"))
    paths.click.upsert(counts.report_rows(rows, CLICK, "click"))

    ends = recs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    stream_job.commit_positions(spark, ends, paths.ledger, settings.module, settings.group_id)
    return stream_job.read_totals(spark, paths)


def tracking_batch_replay(spark: SparkSession, tables_dir: str, settings: JobSettings = JobSettings()) -> DataFrame:
    """Replay the whole job over the stored topic table as one batch run."""
    paths = JobPaths(run_dir(spark, "tracking-replay"))
    seed_job(spark, tables_dir, paths)
    return replay(spark, tables.envelopes(spark, tables_dir), paths, settings)


TRACKING_JOB_SQL = over_clean_records(
    f""", q AS (SELECT topic, "partition", "offset" FROM decoded WHERE reject_reason IS NOT NULL
              UNION ALL SELECT topic, "partition", "offset" FROM clean WHERE {UNSAFE_SQL}),
       r AS (SELECT rec.*, strftime("timestamp", '%Y-%m-%d') AS dt,
                    (q.topic IS NOT NULL) AS is_rejected FROM rec
             LEFT JOIN q USING (topic, "partition", "offset"))
       SELECT r.dt, count(*) FILTER (WHERE NOT is_rejected) AS archived,
              count(*) FILTER (WHERE is_rejected) AS rejected,
              count(*) FILTER (WHERE c.rt = '1') AS exposure_amounts,
              count(*) FILTER (WHERE c.rt = '2') AS click_amounts
       FROM r LEFT JOIN clean c USING (topic, "partition", "offset") GROUP BY r.dt"""
)


STREAM_PIPELINE_SQL = over_clean_records(
    f""", safe AS (SELECT dt FROM clean WHERE NOT ({UNSAFE_SQL})),
       a AS (SELECT dt, count(*) AS archived FROM safe GROUP BY dt),
       n AS (SELECT dt, count(*) FILTER (WHERE rt = '1') AS e, count(*) FILTER (WHERE rt = '2') AS c
             FROM clean GROUP BY dt)
       SELECT dt, coalesce(a.archived, 0) AS archived, coalesce(n.e, 0) AS exposure_amounts,
              coalesce(n.c, 0) AS click_amounts
       FROM a FULL OUTER JOIN n USING (dt)
       WHERE coalesce(a.archived, 0) + coalesce(n.e, 0) + coalesce(n.c, 0) > 0"""
)


def report_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge fresh daily report rows into copies of the stored report tables, twice.

    The second application replays the same rows and must leave the tables
    unchanged; the merged tables are returned in long form.
    """
    root = run_dir(spark, "report-upsert")
    exp_t, clk_t = reports.exposure_table(f"{root}/exposure_daily"), reports.click_table(f"{root}/click_daily")
    exp_t.initialise(tables.table(spark, tables_dir, "exposure_daily"))
    clk_t.initialise(tables.table(spark, tables_dir, "click_daily"))
    rows = counts.counted_rows(tables.envelopes(spark, tables_dir))
    staged = f"{root}/_stage/report_rows"
    counts.report_rows_by_kind(rows).write.parquet(staged)
    by_kind = spark.read.parquet(staged)
    fresh = {
        "exposure": counts.split_report_rows(by_kind, EXPOSURE, "exposure"),
        "click": counts.split_report_rows(by_kind, CLICK, "click"),
    }
    for _ in range(2):
        exp_t.upsert(fresh["exposure"])
        clk_t.upsert(fresh["click"])
    return reports.as_long_form(exp_t.read(spark), clk_t.read(spark))


REPORT_UPSERT_SQL = over_clean_records(
    """, n AS (SELECT dt, rt, count(*) AS total, min("timestamp") AS create_time, max("timestamp") AS update_time
              FROM clean WHERE rt IN ('1', '2') GROUP BY ALL),
       s AS (SELECT exposure_dt AS dt, '1' AS rt, exposure_amounts AS total, create_time AT TIME ZONE 'UTC' AS create_time,
                    update_time AT TIME ZONE 'UTC' AS update_time FROM exposure_daily
             UNION ALL
             SELECT click_dt, '2', click_amounts, create_time AT TIME ZONE 'UTC', update_time AT TIME ZONE 'UTC'
             FROM click_daily)
       SELECT * FROM n
       UNION ALL SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.dt = s.dt AND n.rt = s.rt)"""
)


def _stored_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.as_long_form(
        tables.table(spark, tables_dir, "exposure_daily"), tables.table(spark, tables_dir, "click_daily")
    )


def report_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days where stored report totals and totals recomputed from the topic differ."""
    computed = reports.totals_long(counts.daily_totals(counts.counted_rows(tables.envelopes(spark, tables_dir))))
    return reports.reconcile(_stored_long(spark, tables_dir), computed)


REPORT_RECONCILE_SQL = (
    DAILY_TOTALS_SQL.replace("SELECT dt, count(*)", ", dtot AS (SELECT dt, count(*)", 1)
    + """),
c AS (SELECT dt, '1' AS rt, exposure_amounts AS computed FROM dtot UNION ALL
      SELECT dt, '2', click_amounts FROM dtot),
s AS (SELECT exposure_dt AS dt, '1' AS rt, exposure_amounts AS stored FROM exposure_daily UNION ALL
      SELECT click_dt, '2', click_amounts FROM click_daily)
SELECT dt, rt, stored, computed, computed - stored AS diff FROM s FULL OUTER JOIN c USING (dt, rt)
WHERE stored IS NULL OR computed IS NULL OR stored <> computed"""
)


def archive_report_rows(lines: DataFrame, code: str, prefix: str) -> DataFrame:
    """Report rows recounted from archive lines: well-formed lines with the code, per day folder.

    create_time and update_time are the earliest and latest report time of
    the counted lines (the day's midnight when none parses), so recounting
    the same lines always gives the same rows.
    """
    pieces = split_line(strip_trailer(F.col("value")))
    rows = lines.select("dt", pieces.alias("_p")).where((F.size("_p") == 13) & (piece(F.col("_p"), 3) == code))
    t = parse_report_time(piece(F.col("_p"), 0))
    day_start = F.to_timestamp(F.concat(F.col("dt"), F.lit(" 00:00:00 +00:00")), "yyyy-MM-dd HH:mm:ss XXX")
    return rows.groupBy(F.col("dt").alias(f"{prefix}_dt")).agg(
        F.count(F.lit(1)).alias(f"{prefix}_amounts"),
        F.coalesce(F.min(t), F.first(day_start)).alias("create_time"),
        F.coalesce(F.max(t), F.first(day_start)).alias("update_time"),
    )


def report_backfill_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert totals recounted from the archive lines into copies of the report tables (run twice)."""
    root = run_dir(spark, "report-backfill")
    exp_t, clk_t = reports.exposure_table(f"{root}/exposure_daily"), reports.click_table(f"{root}/click_daily")
    exp_t.initialise(tables.table(spark, tables_dir, "exposure_daily"))
    clk_t.initialise(tables.table(spark, tables_dir, "click_daily"))
    lines = tables.archive_lines(spark, tables_dir)
    for _ in range(2):
        exp_t.upsert(archive_report_rows(lines, EXPOSURE, "exposure"))
        clk_t.upsert(archive_report_rows(lines, CLICK, "click"))
    return reports.as_long_form(exp_t.read(spark), clk_t.read(spark))


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)
        return True
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def add_unread(spark: SparkSession, envelopes: DataFrame, paths: JobPaths, module: str, group_id: str) -> DataFrame:
    """Add the records past the group's committed positions to the reports, then commit; returns new counts per day.

    What the reports become is worked out and stored first, under a name made
    from the positions it starts at.  A run that broke off before its commit
    starts at the same positions, finds these rows and writes them again, so
    no record is added twice.
    """
    positions = ledgers.group_positions(ledgers.read_ledger(spark, paths.ledger), module, group_id)
    start = positions.agg(F.bit_xor(F.xxhash64("topic", "partition", "position"))).first()[0] or 0
    stage = f"{paths.root}/_stage/from-{start & (2**64 - 1):016x}"
    if not _exists(spark, f"{stage}/ready"):
        fresh = ledgers.unread(envelopes, positions)
        counts.counted_rows(fresh).write.mode("overwrite").parquet(f"{stage}/unread")
        rows = spark.read.parquet(f"{stage}/unread")
        counts.daily_totals(rows).select(
            "dt", F.col("exposure_amounts").alias("new_exposures"), F.col("click_amounts").alias("new_clicks")
        ).write.mode("overwrite").parquet(f"{stage}/new_counts")
        for table, code in ((paths.exposure, EXPOSURE), (paths.click, CLICK)):
            delta = counts.report_rows(rows, code, table.prefix).alias("d")
            delta.join(table.read(spark).alias("s"), table.key, "left").select(
                table.key,
                (F.coalesce(F.col(f"s.{table.amount}"), F.lit(0)) + F.col(f"d.{table.amount}")).alias(table.amount),
                F.least("s.create_time", "d.create_time").alias("create_time"),
                F.greatest("s.update_time", "d.update_time").alias("update_time"),
            ).write.mode("overwrite").parquet(f"{stage}/{table.prefix}")
        fresh.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset")).write.mode(
            "overwrite").parquet(f"{stage}/ends")
        spark.createDataFrame([("ready",)], "value string").write.mode("overwrite").text(f"{stage}/ready")
    for table in (paths.exposure, paths.click):
        table.upsert(spark.read.parquet(f"{stage}/{table.prefix}"))
    stream_job.commit_positions(spark, spark.read.parquet(f"{stage}/ends"), paths.ledger, module, group_id)
    return spark.read.parquet(f"{stage}/new_counts")


def incremental_ledger_run(
    spark: SparkSession, tables_dir: str, module: str = MODULE, group_id: str = GROUP_ID
) -> DataFrame:
    """Count only records past the group's committed positions, add them to the reports, commit.

    Returns the new counts per day.  The report tables and ledger written
    are copies in the run folder, seeded from the stored ones.
    """
    paths = JobPaths(run_dir(spark, "incremental"))
    seed_job(spark, tables_dir, paths)
    return add_unread(spark, tables.envelopes(spark, tables_dir), paths, module, group_id)


INCREMENTAL_LEDGER_RUN_SQL = over_clean_records(
    """, pos AS (SELECT topic, "partition", max({'c': committed_at, 'u': until_offset}).u AS position
                FROM offset_ledger WHERE module = 'adtrack' AND group_id = 'adtrack-report' GROUP BY ALL)
       SELECT dt, count(*) FILTER (WHERE rt = '1') AS new_exposures, count(*) FILTER (WHERE rt = '2') AS new_clicks
       FROM clean LEFT JOIN pos USING (topic, "partition")
       WHERE rt IN ('1', '2') AND (pos.position IS NULL OR clean."offset" >= pos.position)
       GROUP BY dt"""
)


def daily_totals_stream(spark: SparkSession, tables_dir: str, watermark: str = "1 hour") -> DataFrame:
    """Daily totals kept by a stream with an event-time watermark; changed days upserted per batch.

    Records further behind the newest record time than the watermark are
    dropped once their day's state is evicted, which bounds the state to the
    open days.  Returns the totals table after the topic is read to its end.
    """
    root = run_dir(spark, "daily-stream")
    q = daily_stream.start(
        envelope_stream(spark, tables_dir), f"{root}/daily_totals", f"{root}/_checkpoint", watermark,
        available_now=True,
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return daily_stream.read(spark, f"{root}/daily_totals")
