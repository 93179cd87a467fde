"""Mending rejected payloads whose JSON was only wrapped or quoted wrongly, and replaying them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.fields import CLICK, EXPOSURE, LOW_CHARS, POSITION
from adpulse.functions.payload import EMPTY, MALFORMED, parse_payload, reject_reason
from adpulse.functions.timefmt import day_text
from adpulse.operators import counts, records
from adpulse.operators.archive import write_lines
from adpulse.operators.reports import ReportTable

_BYTE_ORDER_MARK = "\ufeff"


def mended_payload(value: Column) -> Column:
    """The JSON object inside a rejected payload, or null.

    Control characters, blanks and byte-order marks around it are dropped, and
    so is an array around a single object.  If that is no strict JSON, every
    single quote becomes a double one.
    """
    bare = F.btrim(value, F.lit(LOW_CHARS + _BYTE_ORDER_MARK))
    wrapped = bare.startswith("[") & bare.endswith("]")
    inner = F.when(wrapped, bare.substr(F.lit(2), F.length(bare) - 2)).otherwise(bare)
    quoted = F.translate(inner, "'", '"')

    def sound(text: Column) -> Column:
        return reject_reason(text, parse_payload(text)).isNull()

    return F.when(sound(inner), inner).when(sound(quoted), quoted)


def mended_records(rejected: DataFrame) -> DataFrame:
    """``rejected`` (position, timestamp, value) classified again after mending; ``reject_reason`` is null for mended ones."""
    mended = F.coalesce(mended_payload(F.col("value")), F.col("value"))
    return records.classified(rejected.select(*POSITION, "timestamp", mended.alias("value")))


def replay_rejects(
    spark: SparkSession, envelopes: DataFrame, archive: str, exposure: ReportTable, click: ReportTable, run: str
) -> DataFrame:
    """Archive and report the clean records together with the mended ones; return the rejected records and what became of them.

    The folder ``archive`` gets the days of the records anew, and the report
    tables get these days' totals, so a repeated run changes nothing.  What
    stays rejected is in ``rejects`` under ``run``, a new folder for this run.
    """
    seen = records.classified(envelopes)
    records.once(
        seen.select(*POSITION, "timestamp", "rt", *records.line_or_payload(), "quarantine_reason")
    ).write.parquet(f"{run}/records")
    known = spark.read.parquet(f"{run}/records").withColumn("dt", day_text(F.col("timestamp")))
    undecoded = F.coalesce(F.col("quarantine_reason").isin(EMPTY, MALFORMED), F.lit(False))
    tried = mended_records(known.where(undecoded)).select(
        *POSITION, "timestamp", "rt", F.col("reject_reason").isNull().alias("mended"), "line", "line_safe"
    )
    tried.write.parquet(f"{run}/tried")
    tried = spark.read.parquet(f"{run}/tried").withColumn("dt", day_text(F.col("timestamp")))

    safe = tried.where("mended AND line_safe")
    lines = known.where("quarantine_reason IS NULL").select("dt", F.col("line").alias("value"))
    write_lines(lines.unionByName(safe.select("dt", F.col("line").alias("value"))), archive, mode="overwrite", days_only=True)
    aside = known.where("quarantine_reason IS NOT NULL").join(safe, POSITION, "left_anti")
    aside.select(*POSITION, "timestamp", "value", "quarantine_reason", "dt").write.partitionBy("dt").parquet(f"{run}/rejects")

    counted = known.select("timestamp", "rt").unionByName(tried.where("mended").select("timestamp", "rt"))
    counts.report_rows_by_kind(counted).write.parquet(f"{run}/report_rows")
    by_kind = spark.read.parquet(f"{run}/report_rows")
    exposure.upsert(counts.split_report_rows(by_kind, EXPOSURE, "exposure"))
    click.upsert(counts.split_report_rows(by_kind, CLICK, "click"))
    return tried.select(*POSITION, "mended", F.when(F.col("mended"), F.col("line")).alias("line"),
                        F.when(F.col("mended"), F.col("line_safe")).alias("line_safe"))
