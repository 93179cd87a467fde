"""Exposure and click counters over clean records, for tables and streams.

All counters start from ``counted_rows``: clean exposures and clicks reduced to
the record position, the time column, the behaviour code and the grouping
columns a counter needs, with redelivered copies collapsed.  That keeps the
one wide shuffle narrow; every count after it is a partial (map-side)
aggregation followed by a small final one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.fields import CLICK, EXPOSURE, POSITION
from adpulse.functions.timefmt import US_PER_MINUTE, day_text, epoch_bucket
from adpulse.operators.records import clean, once

COUNTED = [EXPOSURE, CLICK]


def counted_rows(envelopes: DataFrame, time_col: str = "timestamp", **extra: Column) -> DataFrame:
    """Distinct clean exposure/click records: position, ``timestamp``, ``rt`` and ``extra``."""
    c = clean(envelopes).where(F.col("rt").isin(COUNTED))
    cols = [*POSITION, F.col(time_col).alias("timestamp"), "rt"]
    return once(c.select(*cols, *[v.alias(k) for k, v in extra.items()]))


def tally(rows: DataFrame, keys: list[str], exposures: str = "exposures", clicks: str = "clicks") -> DataFrame:
    """Exposures and clicks per key (0 when none)."""
    return rows.groupBy(*keys).agg(
        F.count_if(F.col("rt") == EXPOSURE).alias(exposures),
        F.count_if(F.col("rt") == CLICK).alias(clicks),
    )


def daily_totals(rows: DataFrame, tz: str = "UTC") -> DataFrame:
    """(dt, exposure_amounts, click_amounts) per calendar day of ``timestamp`` in ``tz``."""
    return tally(rows.withColumn("dt", day_text(F.col("timestamp"), tz)), ["dt"], "exposure_amounts", "click_amounts")


def batch_counts(rows: DataFrame, interval_seconds: int = 59) -> DataFrame:
    """(dt, bucket, rt, n): records per behaviour within each batch interval of each day."""
    keyed = rows.select(
        day_text(F.col("timestamp")).alias("dt"), epoch_bucket(F.col("timestamp"), interval_seconds).alias("bucket"), "rt"
    )
    return keyed.groupBy("dt", "bucket", "rt").agg(F.count(F.lit(1)).alias("n"))


def running_totals(batches: DataFrame, code: str) -> DataFrame:
    """Day's running total per bucket for one behaviour, from batch_counts rows.

    The window runs over per-bucket counts (at most one row per bucket and
    day), never over raw records.
    """
    w = Window.partitionBy("dt").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        batches.where(F.col("rt") == code)
        .select("dt", "bucket", "n")
        .withColumn("total", F.sum("n").over(w))
    )


def report_rows(rows: DataFrame, code: str, prefix: str) -> DataFrame:
    """Daily report rows for one behaviour: total and first/last record time."""
    return (
        rows.where(F.col("rt") == code)
        .withColumn(f"{prefix}_dt", day_text(F.col("timestamp")))
        .groupBy(f"{prefix}_dt")
        .agg(
            F.count(F.lit(1)).alias(f"{prefix}_amounts"),
            F.min("timestamp").alias("create_time"),
            F.max("timestamp").alias("update_time"),
        )
    )


def report_rows_by_kind(rows: DataFrame) -> DataFrame:
    """(dt, rt, amount, create_time, update_time) for exposures and clicks in one aggregation."""
    return (
        rows.where(F.col("rt").isin(COUNTED))
        .withColumn("dt", day_text(F.col("timestamp")))
        .groupBy("dt", "rt")
        .agg(
            F.count(F.lit(1)).alias("amount"),
            F.min("timestamp").alias("create_time"),
            F.max("timestamp").alias("update_time"),
        )
    )


def split_report_rows(by_kind: DataFrame, code: str, prefix: str) -> DataFrame:
    """One report's rows (``<prefix>_dt``, ``<prefix>_amounts``, times) from report_rows_by_kind."""
    return by_kind.where(F.col("rt") == code).select(
        F.col("dt").alias(f"{prefix}_dt"), F.col("amount").alias(f"{prefix}_amounts"), "create_time", "update_time"
    )


def sliding_windows(rows: DataFrame, length_minutes: int = 10, slide_minutes: int = 1) -> DataFrame:
    """Counts in windows [s, s + length) for every s on a slide boundary.

    Records are first counted per slide step; only those per-step counts are
    fanned out to the windows covering them, so the fan-out never touches raw
    records.
    """
    step_us = slide_minutes * US_PER_MINUTE
    steps = rows.select(
        F.floor(F.unix_micros("timestamp") / F.lit(step_us)).cast("long").alias("step"), "rt"
    )
    per_step = tally(steps, ["step"])
    k = length_minutes // slide_minutes
    fanned = per_step.select(
        "step", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("back"), "exposures", "clicks"
    ).select((F.col("step") - F.col("back")).alias("wstep"), "exposures", "clicks")
    agg = fanned.groupBy("wstep").agg(F.sum("exposures").alias("exposures"), F.sum("clicks").alias("clicks"))
    return agg.select(
        F.timestamp_micros(F.col("wstep") * F.lit(step_us)).alias("window_start"),
        F.timestamp_micros(F.col("wstep") * F.lit(step_us) + F.lit(length_minutes * US_PER_MINUTE)).alias("window_end"),
        F.col("exposures").cast("long").alias("exposures"),
        F.col("clicks").cast("long").alias("clicks"),
    )


def rollup_levels(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Counts at every prefix level of ``keys``: level 0 is all keys, the last level the grand total."""
    agg = rows.rollup(*keys).agg(
        F.count_if(F.col("rt") == EXPOSURE).alias("exposures"),
        F.count_if(F.col("rt") == CLICK).alias("clicks"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id sets one bit per rolled-up key, the last key being bit 0,
    # so rolling up the last n keys gives 2**n - 1.
    level = F.log2(F.col("_gid") + 1).cast("int")
    return agg.select(level.alias("level"), *keys, "exposures", "clicks")


def heavy_hitters(items: DataFrame, col: str, share: float, max_items_tracked: int = 16384) -> DataFrame:
    """Items holding at least ``share`` of all non-null values, from one bounded-memory pass.

    A frequent-items sketch (``approx_top_k``) of fixed size is merged across
    tasks; its count error is a small fraction of N (about 3.5 / map size),
    so the cut at ``share - err`` keeps every true heavy hitter.
    """
    k = int(2 / share)
    sketch = items.where(F.col(col).isNotNull()).agg(
        F.count(col).alias("n"),
        F.expr(f"approx_top_k({col}, {k}, {max_items_tracked})").alias("top"),
    )
    cut = share - 3.5 / max_items_tracked
    return (
        sketch.select("n", F.explode("top").alias("t"))
        .where(F.col("t.count") >= F.col("n") * F.lit(cut))
        .select(F.col("t.item").alias(col), F.col("t.count").cast("double").alias("estimate"))
    )
