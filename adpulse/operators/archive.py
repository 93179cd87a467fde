"""The day-partitioned text archive: writing, reading back, auditing, compacting.

Archive lines are written with Spark's text writer under ``dt=yyyy-MM-dd``
folders, in parallel, one file per writing task and day.  Appends add files
and never touch existing ones; rebuilding days uses dynamic partition
overwrite so only the chosen day folders are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.fields import EVENT_FIELDS
from adpulse.functions.lines import FIELDS_PER_LINE, piece, split_line, strip_trailer
from adpulse.functions.timefmt import day_text, parse_report_time
from adpulse.sources.archive import read_archive_folder


def write_lines(
    lines: DataFrame,
    root: str,
    mode: str = "append",
    compression: str | None = None,
    days_only: bool = False,
) -> None:
    """Write (dt, value) rows as text under ``root/dt=<day>/``.

    ``mode="append"`` adds files; ``days_only=True`` with ``mode="overwrite"``
    replaces just the day folders present in ``lines``.  Every task writes the
    days it holds (Spark sorts each task's rows by day first), so a large day
    is written by many tasks in parallel rather than funnelled into one;
    ``compact`` merges the files of finished days later.
    """
    w = lines.select("value", "dt").write.mode(mode)
    if compression:
        w = w.option("compression", compression)
    if days_only:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.partitionBy("dt").text(root)


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """(dt, value) lines read back from an archive folder."""
    return read_archive_folder(spark, root).select("dt", "value")


def decode_lines(lines: DataFrame) -> DataFrame:
    """Archive lines back into the 12 fields and source, with ``field_count``.

    A trailing tab-and-space is dropped first; lines of any other shape than
    13 pieces get null fields.
    """
    pieces = split_line(strip_trailer(F.col("value")))
    out = lines.withColumn("_p", pieces).withColumn("field_count", F.size("_p"))
    ok = F.col("field_count") == FIELDS_PER_LINE
    cols = [F.when(ok, piece(F.col("_p"), i)).alias(f) for i, f in enumerate(EVENT_FIELDS)]
    src = F.when(ok, piece(F.col("_p"), len(EVENT_FIELDS))).alias("source")
    keep = [c for c in lines.columns if c != "value"]
    return out.select(*keep, *cols, src, F.col("field_count").cast("int").alias("field_count"))


def daily_recount(lines: DataFrame) -> DataFrame:
    """Per day folder: lines, malformed lines, and exposures/clicks among well-formed lines."""
    d = decode_lines(lines)
    good = F.col("field_count") == FIELDS_PER_LINE
    return d.groupBy("dt").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~good).alias("bad_lines"),
        F.count_if(good & (F.col("rt") == "1")).alias("exposure_amounts"),
        F.count_if(good & (F.col("rt") == "2")).alias("click_amounts"),
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Per (dt, file_name): lines, trailing separators, short and long lines, repeated lines.

    A repeated line is any copy beyond the first of an identical value in
    the same day; the first copy is counted in the smallest file name holding
    it.  Only digests of lines are shuffled, and copies are counted with partial aggregations, so even a line repeated
    millions of times never lands in one task as raw rows.
    """
    n = F.size(split_line(strip_trailer(F.col("value"))))
    per_file = lines.groupBy("dt", "file_name", F.md5("value").alias("digest")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("value").endswith("\t ")).alias("trailing_tab"),
        F.count_if(n < FIELDS_PER_LINE).alias("short_lines"),
        F.count_if(n > FIELDS_PER_LINE).alias("long_lines"),
    )
    first_file = per_file.groupBy("dt", "digest").agg(F.min("file_name").alias("_first"))
    tagged = per_file.join(first_file, ["dt", "digest"]).withColumn(
        "repeated", F.col("copies") - F.when(F.col("file_name") == F.col("_first"), 1).otherwise(0)
    )
    return tagged.groupBy("dt", "file_name").agg(
        F.sum("copies").alias("lines"),
        F.sum("trailing_tab").alias("trailing_tab"),
        F.sum("short_lines").alias("short_lines"),
        F.sum("long_lines").alias("long_lines"),
        F.sum("repeated").alias("repeated"),
    )


def dedup_lines(lines: DataFrame) -> DataFrame:
    """Distinct (dt, line) after dropping the trailing separator, with the number of copies."""
    return (
        lines.select("dt", strip_trailer(F.col("value")).alias("value"))
        .groupBy("dt", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def misfiled(lines: DataFrame) -> DataFrame:
    """Well-formed lines whose report time falls on another UTC day than their folder."""
    stripped = lines.withColumn("value", strip_trailer(F.col("value")))
    pieces = split_line(F.col("value"))
    report = parse_report_time(F.get(pieces, 0))
    rows = stripped.where(F.size(pieces) == FIELDS_PER_LINE).withColumn("report_dt", day_text(report))
    return rows.where(F.col("report_dt").isNotNull() & (F.col("report_dt") != F.col("dt"))).select(
        "dt", "file_name", "value", "report_dt"
    )


def _numbered(lines: DataFrame) -> DataFrame:
    """``lines`` with ``_n``, numbering the lines of each day from 0 without gathering a day in one task.

    Lines are numbered within (day, task), and the counts of the tasks before are added.
    """
    placed = lines.withColumn("_task", F.spark_partition_id()).checkpoint()
    per_task = placed.groupBy("dt", "_task").agg(F.count(F.lit(1)).alias("_lines"))
    earlier = F.sum("_lines").over(Window.partitionBy("dt").orderBy("_task")) - F.col("_lines")
    own = F.row_number().over(Window.partitionBy("dt", "_task").orderBy("value")) - 1
    return placed.withColumn("_own", own).join(per_task.select("dt", "_task", earlier.alias("_before")), ["dt", "_task"]).select(
        *lines.columns, (F.col("_own") + F.col("_before")).alias("_n")
    )


def compact(lines: DataFrame, dst: str, files_per_day: int = 1) -> None:
    """Rewrite archive lines into ``files_per_day`` files per day folder under ``dst``.

    The lines of a day are dealt to its files in turn, and each (day, file)
    has a write task of its own, so every day gets exactly ``files_per_day``
    files of equal length (fewer only when it has fewer lines).  Size
    ``files_per_day`` to the day (one file per few hundred MB).  ``dst`` must
    be a new location: the source is never rewritten in place.
    """
    # One row per archive day: a short, calendar-bounded list.
    days = lines.select("dt").distinct()
    indexed = days.withColumn("_day", (F.row_number().over(Window.orderBy("dt")) - 1).cast("long"))
    n_days = indexed.count()
    slot = F.col("_n") % files_per_day if files_per_day > 1 else F.lit(0)
    dealt = _numbered(lines) if files_per_day > 1 else lines
    placed = dealt.join(indexed, "dt").withColumn("_pid", (F.col("_day") * files_per_day + slot).cast("int"))
    spread = placed.repartitionById(max(1, n_days * files_per_day), F.col("_pid"))
    spread.select("value", "dt").write.mode("errorifexists").partitionBy("dt").text(dst)
