"""Learned jobs: click propensity per exposure and hourly traffic anomalies per channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.fields import CLICK, EXPOSURE, POSITION, normalize_code
from adpulse.functions.timefmt import US_PER_HOUR, day_text, truncate, utc_hour
from adpulse.operators import counts, devices, models, records
from adpulse.operators.attribution import attribute_clicks
from adpulse.operators.records import once
from adpulse.plans import tables


def _exposure_features(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    c = records.clean(tables.envelopes(spark, tables_dir)).where(F.col("rt").isin(counts.COUNTED))
    c = devices.with_device_ids(c)
    rows = once(
        c.select(
            *POSITION, "timestamp", "rt",
            normalize_code(F.col("k")).alias("campaign"),
            normalize_code(F.col("p")).alias("channel"),
            "device_key",
            models.device_type({f: F.col(f) for f in devices.ID_FIELDS}).alias("device_type"),
        )
    )
    return rows.where(F.col("rt") == EXPOSURE), rows.where(F.col("rt") == CLICK)


def click_rate_model(spark: SparkSession, tables_dir: str, holdout_days: int = 7) -> DataFrame:
    """Train a click model on earlier days and score the last ``holdout_days`` days.

    An exposure is labelled clicked when a click of the same device and
    campaign is attributed to it (latest exposure within 24 hours).  Features:
    campaign, channel, hour of day and device type.  Returns per held-out
    day the exposures, clicked exposures, expected clicks, log loss and AUC.
    """
    exposures, clicks = _exposure_features(spark, tables_dir)
    def keyed(df: DataFrame) -> DataFrame:
        return df.where(F.col("campaign").isNotNull() & F.col("device_key").isNotNull())

    matched = attribute_clicks(keyed(exposures), keyed(clicks)).where(F.col("exposure_offset").isNotNull())
    clicked = matched.select(
        F.col("exposure_topic").alias("topic"), F.col("exposure_partition").alias("partition"),
        F.col("exposure_offset").alias("offset"),
    ).distinct().withColumn("label", F.lit(1.0))
    data = (
        exposures.join(clicked, POSITION, "left")
        .fillna(0.0, ["label"])
        .fillna("none", ["campaign", "channel"])
        .withColumn("hour", utc_hour(F.col("timestamp")).cast("string"))
        .withColumn("dt", day_text(F.col("timestamp")))
    )
    # Features and labels are read by several passes (indexing, encoding,
    # training, scoring): keep them as a checkpointed table, not a lineage.
    data = data.checkpoint()
    # One scalar: the first held-out day (the holdout_days-th latest day present).
    cut = (
        data.select("dt").distinct().orderBy(F.col("dt").desc()).limit(holdout_days)
        .agg(F.min("dt")).first()[0]
    )
    train = data.where(F.col("dt") < F.lit(cut))
    test = data.where(F.col("dt") >= F.lit(cut))
    model = models.fit_click_model(train)
    return models.daily_scores(model.transform(test))


def traffic_anomaly_daily(spark: SparkSession, tables_dir: str, threshold: float = 4.0) -> DataFrame:
    """Hours whose exposures or clicks per channel depart from that channel's usual volume at that hour."""
    rows = counts.counted_rows(tables.envelopes(spark, tables_dir), channel=normalize_code(F.col("p")))
    rows = rows.fillna("none", ["channel"]).withColumn("hour_start", truncate(F.col("timestamp"), US_PER_HOUR))
    # One row per channel and hour, read by several joins: checkpoint it so
    # the records are decoded once.
    hourly = counts.tally(rows, ["channel", "hour_start"]).checkpoint()
    flagged = models.flag_anomalies(models.hourly_grid(hourly, "channel"), "channel", threshold)
    return flagged.select(
        day_text(F.col("hour_start")).alias("dt"), "channel", "hour_start",
        "exposures", F.col("exp_med").alias("expected_exposures"), "exposure_score",
        "clicks", F.col("clk_med").alias("expected_clicks"), "click_score",
    )
