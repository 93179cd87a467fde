"""Report tables keyed by day, and their idempotent upsert.

A report table is a parquet table partitioned by its day column, one row
per day.  Upserting writes the new rows with dynamic partition overwrite:
each day present in the new rows is replaced entirely, every other day is
left as it is, and applying the same rows again changes nothing.  The tables
hold one row per day, so the write is small whatever the size of the input
that produced the totals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ReportTable:
    """A day-keyed report table: ``<prefix>_dt`` key and ``<prefix>_amounts`` total."""

    path: str
    prefix: str

    @property
    def key(self) -> str:
        return f"{self.prefix}_dt"

    @property
    def amount(self) -> str:
        return f"{self.prefix}_amounts"

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(self.amount, T.LongType()),
                T.StructField("create_time", T.TimestampType()),
                T.StructField("update_time", T.TimestampType()),
                T.StructField(self.key, T.StringType()),
            ]
        )

    def columns(self) -> list[str]:
        return [self.key, self.amount, "create_time", "update_time"]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path).select(*self.columns())

    def upsert(self, rows: DataFrame) -> None:
        """Replace the rows of the days present in ``rows``; keep all other days."""
        (
            rows.select(self.amount, "create_time", "update_time", self.key)
            .repartition(self.key)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.key)
            .parquet(self.path)
        )

    def initialise(self, rows: DataFrame) -> None:
        """Create the table from existing rows (fails if the path exists)."""
        rows.select(self.amount, "create_time", "update_time", self.key).repartition(self.key).write.mode(
            "errorifexists"
        ).partitionBy(self.key).parquet(self.path)


def exposure_table(path: str) -> ReportTable:
    return ReportTable(path, "exposure")


def click_table(path: str) -> ReportTable:
    return ReportTable(path, "click")


def as_long_form(exposures: DataFrame, clicks: DataFrame) -> DataFrame:
    """Both report tables as (dt, rt, total, create_time, update_time)."""
    e = exposures.select(
        F.col("exposure_dt").alias("dt"), F.lit("1").alias("rt"), F.col("exposure_amounts").alias("total"),
        "create_time", "update_time",
    )
    c = clicks.select(
        F.col("click_dt").alias("dt"), F.lit("2").alias("rt"), F.col("click_amounts").alias("total"),
        "create_time", "update_time",
    )
    return e.unionByName(c)


def reconcile(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Days whose stored and computed totals differ, or that one side lacks.

    Both inputs are (dt, rt, total); the result is (dt, rt, stored, computed, diff).
    """
    s = stored.select("dt", "rt", F.col("total").alias("stored"))
    c = computed.select("dt", "rt", F.col("total").alias("computed"))
    j = s.join(c, ["dt", "rt"], "full_outer")
    differs = F.col("stored").isNull() | F.col("computed").isNull() | (F.col("stored") != F.col("computed"))
    return j.where(differs).select(
        "dt", "rt", "stored", "computed", (F.col("computed") - F.col("stored")).alias("diff")
    )


def totals_long(daily: DataFrame) -> DataFrame:
    """(dt, exposure_amounts, click_amounts) as (dt, rt, total) rows."""
    return daily.select(
        "dt",
        F.explode(
            F.array(
                F.struct(F.lit("1").alias("rt"), F.col("exposure_amounts").alias("total")),
                F.struct(F.lit("2").alias("rt"), F.col("click_amounts").alias("total")),
            )
        ).alias("x"),
    ).select("dt", "x.rt", "x.total")
