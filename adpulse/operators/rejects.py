"""The rejects table and the per-run accounting of accepted and quarantined records."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.fields import POSITION
from adpulse.functions.timefmt import day_text
from adpulse.operators import records
from adpulse.operators.records import once

RUN_LOG_COLUMNS = ["run_id", "finished_at", "records", "accepted", "rejected"]


def write_rejects(spark: SparkSession, envelopes: DataFrame, rejects: str, run_log: str, stage: str) -> DataFrame:
    """Append this run's quarantined records to ``rejects`` and one count row to ``run_log``.

    Records are classified once into a narrow staged table under ``stage``;
    the rejects and the counts both read it.  Returns the run's rejects (from
    the staged table, which holds exactly what was appended).
    """
    run_id = uuid.uuid4().hex
    c = records.classified(envelopes)
    staged = once(
        c.select(*POSITION, "timestamp", records.line_or_payload()[1], F.col("quarantine_reason").alias("reject_reason"))
    ).withColumn("dt", day_text(F.col("timestamp")))
    stage_path = f"{stage}/{run_id}"
    staged.write.parquet(stage_path)
    recs = spark.read.parquet(stage_path)
    out = recs.where(F.col("reject_reason").isNotNull()).withColumn("run_id", F.lit(run_id))
    out.write.mode("append").partitionBy("dt").parquet(rejects)
    counts = recs.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    ).select(
        F.lit(run_id).alias("run_id"),
        F.lit(datetime.now(timezone.utc)).cast("timestamp").alias("finished_at"),
        "records", "accepted", "rejected",
    )
    counts.write.mode("append").parquet(run_log)
    return recs.where(F.col("reject_reason").isNotNull()).select(*POSITION, "timestamp", "value", "reject_reason")
