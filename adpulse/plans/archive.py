"""Archive jobs: decode, recount, audit, deduplicate, write, compact and rebuild day folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.fields import POSITION
from adpulse.functions.timefmt import day_text
from adpulse.operators import archive, records
from adpulse.operators.records import once
from adpulse.plans import tables
from adpulse.plans.events import LINE_SQL, UNSAFE_SQL
from adpulse.plans.sqltext import over_clean_records
from adpulse.plans.topic import GROUP_ID, MODULE
from adpulse.sources import ledger as ledgers
from adpulse.workspace import run_dir

_LINES = "archive_lines"
_STRIPPED = "CASE WHEN value LIKE '%' || chr(9) || ' ' THEN left(value, length(value) - 2) ELSE value END"
_PIECES = f"string_split({_STRIPPED}, ';')"


def delimited_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines back into fields, with the number of ';'-separated pieces."""
    return archive.decode_lines(tables.archive_lines(spark, tables_dir))


_FIELD_SQL = ", ".join(
    f"CASE WHEN len(p) = 13 AND p[{i + 1}] <> '\\N' THEN p[{i + 1}] END AS {f}"
    for i, f in enumerate(["reportTime", "k", "p", "rt", "ns", "ni", "m0", "m1", "m2", "m4", "m5", "m6", "source"])
)
DELIMITED_DECODE_SQL = f"""
SELECT dt, file_name, {_FIELD_SQL}, CAST(len(p) AS INTEGER) AS field_count
FROM (SELECT dt, file_name, {_PIECES} AS p FROM {_LINES})
"""


def archive_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposures and clicks recounted per day folder from stored archive lines."""
    return archive.daily_recount(tables.archive_lines(spark, tables_dir))


ARCHIVE_DAILY_TOTALS_SQL = f"""
SELECT dt, count(*) AS lines, count(*) FILTER (WHERE len(p) <> 13) AS bad_lines,
       count(*) FILTER (WHERE len(p) = 13 AND p[4] = '1') AS exposure_amounts,
       count(*) FILTER (WHERE len(p) = 13 AND p[4] = '2') AS click_amounts
FROM (SELECT dt, {_PIECES} AS p FROM {_LINES}) GROUP BY dt
"""


def archive_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file: trailing separators, broken or overlong lines, repeated lines."""
    return archive.audit_files(tables.archive_lines(spark, tables_dir))


ARCHIVE_LINE_AUDIT_SQL = f"""
SELECT dt, file_name, count(*) AS lines,
       count(*) FILTER (WHERE value LIKE '%' || chr(9) || ' ') AS trailing_tab,
       count(*) FILTER (WHERE len({_PIECES}) < 13) AS short_lines,
       count(*) FILTER (WHERE len({_PIECES}) > 13) AS long_lines,
       count(*) FILTER (WHERE c > 1) AS repeated
FROM (SELECT *, row_number() OVER (PARTITION BY dt, value ORDER BY file_name) AS c FROM {_LINES})
GROUP BY dt, file_name
"""


def archive_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines per day with the number of copies stored."""
    return archive.dedup_lines(tables.archive_lines(spark, tables_dir))


ARCHIVE_DEDUP_SQL = f"SELECT dt, {_STRIPPED} AS value, count(*) AS copies FROM {_LINES} GROUP BY ALL"


def archive_misfiled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed lines filed under another day than the UTC day of their report time."""
    return archive.misfiled(tables.archive_lines(spark, tables_dir))


ARCHIVE_MISFILED_SQL = f"""
SELECT dt, file_name, v AS value, report_dt FROM (
  SELECT dt, file_name, v,
         strftime(try_strptime(p[1], '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR, '%Y-%m-%d') AS report_dt
  FROM (SELECT dt, file_name, {_STRIPPED} AS v, {_PIECES} AS p FROM {_LINES})
  WHERE len(p) = 13 AND regexp_full_match(p[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'))
WHERE report_dt IS NOT NULL AND report_dt <> dt
"""


def safe_lines(envelopes: DataFrame) -> DataFrame:
    """(dt, value) archive line of every clean record whose line is safe, each position once."""
    c = records.classified(envelopes).where(F.col("quarantine_reason").isNull())
    return once(c.select(*POSITION, day_text(F.col("timestamp")).alias("dt"), F.col("line").alias("value"))).select(
        "dt", "value"
    )


def write_archive(
    spark: SparkSession, envelopes: DataFrame, root: str, compression: str | None = None,
    rejects: str | None = None,
) -> None:
    """Append safe lines under ``root`` and, when given, quarantined records to ``rejects``.

    Each batch is decoded once into a staged table beside the archive; the
    lines and the rejects are both written from it.
    """
    if rejects is None:
        archive.write_lines(safe_lines(envelopes), root, "append", compression)
        return
    c = records.classified(envelopes)
    staged = once(
        c.select(*POSITION, "timestamp", day_text(F.col("timestamp")).alias("dt"), "quarantine_reason",
                 *records.line_or_payload())
    )
    stage_path = f"{run_dir(spark, 'archive-stage')}/records"
    staged.write.parquet(stage_path)
    recs = spark.read.parquet(stage_path)
    lines = recs.where(F.col("quarantine_reason").isNull()).select("dt", F.col("line").alias("value"))
    archive.write_lines(lines, root, "append", compression)
    recs.where(F.col("quarantine_reason").isNotNull()).select(
        *POSITION, "timestamp", "value", F.col("quarantine_reason").alias("reject_reason")
    ).write.mode("append").parquet(rejects)


def _two_batches(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The topic split at the group's committed positions: processed records, then unread ones."""
    env = tables.envelopes(spark, tables_dir)
    positions = ledgers.group_positions(tables.ledger(spark, tables_dir), MODULE, GROUP_ID)
    joined = env.join(positions, ["topic", "partition"], "left")
    unread = F.col("position").isNull() | (F.col("offset") >= F.col("position"))
    return joined.where(~unread).drop("position"), joined.where(unread).drop("position")


def _append_in_two_runs(spark: SparkSession, tables_dir: str, compression: str | None) -> DataFrame:
    root = run_dir(spark, "archive")
    done, fresh = _two_batches(spark, tables_dir)
    write_archive(spark, done, f"{root}/archive", compression, f"{root}/rejects")
    write_archive(spark, fresh, f"{root}/archive", compression, f"{root}/rejects")
    return archive.read_lines(spark, f"{root}/archive")


def archive_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every safe clean record in two appended runs, and read the archive back.

    The first run holds the records the report group already processed, the
    second the unread remainder; the archive read back holds both.  Unsafe and
    undecodable records go to the rejects table beside it.
    """
    return _append_in_two_runs(spark, tables_dir, None)


def archive_compressed(spark: SparkSession, tables_dir: str, codec: str = "gzip") -> DataFrame:
    """The same archive written through a compression codec, read back."""
    return _append_in_two_runs(spark, tables_dir, codec)


_SAFE_LINES_SQL = over_clean_records(
    f""", safe AS (SELECT dt, {LINE_SQL} || ';feed' AS value FROM clean WHERE NOT ({UNSAFE_SQL}))"""
)
ARCHIVE_APPEND_SQL = _SAFE_LINES_SQL + "\nSELECT dt, value FROM safe"
ARCHIVE_COMPRESSED_SQL = ARCHIVE_APPEND_SQL


def archive_compact(spark: SparkSession, tables_dir: str, files_per_day: int = 1) -> DataFrame:
    """Compact every day folder of the archive into ``files_per_day`` files in a new location."""
    lines = tables.archive_lines(spark, tables_dir)
    before = lines.groupBy("dt").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file_name").alias("n_files_before")
    )
    dst = f"{run_dir(spark, 'archive-compact')}/archive"
    archive.compact(lines, dst, files_per_day)
    after = (
        archive.read_archive_folder(spark, dst)
        .groupBy("dt")
        .agg(F.count_distinct("file_name").alias("n_files"))
    )
    return before.join(after, "dt", "left").select("dt", "n_rows", "n_files_before", "n_files")


ARCHIVE_COMPACT_SQL = f"""
SELECT dt, count(*) AS n_rows, count(DISTINCT file_name) AS n_files_before, CAST(1 AS BIGINT) AS n_files
FROM {_LINES} GROUP BY dt
"""


def rebuild_days(envelopes: DataFrame, root: str, days: DataFrame) -> None:
    """Replace the chosen day folders of the archive at ``root`` with lines rebuilt from the topic.

    Days with new lines are replaced by dynamic partition overwrite.  A chosen
    day whose records yield no safe line at all is overwritten with an empty
    dataset, so it too ends up holding exactly what the topic gives for it.
    """
    chosen = days.select("dt").distinct()
    spark = envelopes.sparkSession
    # Records of other days are left out before any payload is parsed; the time range lets the scan skip files.
    first, last = chosen.agg(F.min("dt"), F.max("dt")).first()
    of_days = envelopes.where(
        (F.col("timestamp") >= F.to_timestamp(F.lit(f"{first} 00:00:00 +00:00"), "yyyy-MM-dd HH:mm:ss XXX"))
        & (F.col("timestamp") < F.to_timestamp(F.lit(f"{last} 00:00:00 +00:00"), "yyyy-MM-dd HH:mm:ss XXX")
           + F.expr("interval 24 hours"))
    ).join(chosen, day_text(F.col("timestamp")) == F.col("dt"), "left_semi") if first else envelopes.limit(0)
    lines = safe_lines(of_days)
    staged = f"{run_dir(spark, 'archive-rebuild-stage')}/lines"
    lines.write.parquet(staged)
    rebuilt = spark.read.parquet(staged)
    archive.write_lines(rebuilt, root, "overwrite", days_only=True)
    # The chosen days are a short list of dates, fine to bring to the driver.
    empty = chosen.join(rebuilt.select("dt").distinct(), "dt", "left_anti").collect()
    for row in empty:
        spark.createDataFrame([], "value string").write.mode("overwrite").text(f"{root}/dt={row.dt}")


def archive_rebuild_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every day of the topic in an archive seeded from the stored lines; run twice."""
    root = f"{run_dir(spark, 'archive-rebuild')}/archive"
    stored = tables.archive_lines(spark, tables_dir).select("dt", "value")
    archive.write_lines(stored, root, "errorifexists")
    env = tables.envelopes(spark, tables_dir)
    days = env.select(day_text(F.col("timestamp")).alias("dt")).distinct()
    rebuild_days(env, root, days)
    rebuild_days(env, root, days)
    return archive.read_lines(spark, root).groupBy("dt").agg(F.count(F.lit(1)).alias("lines"))


ARCHIVE_REBUILD_DAYS_SQL = _SAFE_LINES_SQL + f"""
, days AS (SELECT DISTINCT strftime("timestamp", '%Y-%m-%d') AS dt FROM rec),
kept AS (SELECT dt FROM {_LINES} WHERE dt NOT IN (SELECT dt FROM days)
         UNION ALL SELECT dt FROM safe WHERE dt IN (SELECT dt FROM days))
SELECT dt, count(*) AS lines FROM kept GROUP BY dt
"""
