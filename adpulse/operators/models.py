"""Learned views of the traffic: click propensity and hourly volume baselines."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.timefmt import US_PER_HOUR, utc_hour

# The identifier a record's device key came from, as a coarse device type.
DEVICE_TYPE_BY_FIELD = {
    "m5": "ios_idfa",
    "m4": "android_aaid",
    "m1": "android_id",
    "m0": "ios_openudid",
    "m2": "android_imei",
    "m6": "mac",
}

CATEGORICAL = ["campaign", "channel", "hour", "device_type"]


def device_type(cols: dict) -> F.Column:
    """Which identifier field supplied the device key (priority order), 'none' without one."""
    expr = None
    for field, kind in DEVICE_TYPE_BY_FIELD.items():
        cond = cols[field].isNotNull()
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr.otherwise(F.lit("none"))


def fit_click_model(train: DataFrame, max_iter: int = 30, reg: float = 0.01, features: int = 1 << 14):
    """Logistic regression on campaign, channel, hour and device type.

    Values are hashed into ``features`` columns, so free campaign texts need no list of all of them.
    """
    stages = [
        FeatureHasher(inputCols=CATEGORICAL, outputCol="features", numFeatures=features),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=max_iter, regParam=reg),
    ]
    return Pipeline(stages=stages).fit(train)


def daily_scores(scored: DataFrame) -> DataFrame:
    """Per day: exposures, clicked exposures, expected clicks, log loss and ROC AUC.

    Exposures of equal features have equal scores, so they are counted by
    score first.  AUC ranks these few distinct scores of a day (the rank-sum
    identity, ties at their mean rank).
    """
    p = vector_to_array("probability")[1]
    by_score = scored.select("dt", F.col("label").cast("double").alias("y"), p.alias("p")).groupBy("dt", "p").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("y")
    )
    upto = F.sum("n").over(Window.partitionBy("dt").orderBy("p"))
    ranked = by_score.withColumn("r", upto - (F.col("n") - 1) / 2.0)
    eps = 1e-12
    loss = -(F.col("y") * F.log(F.greatest("p", F.lit(eps)))
             + (F.col("n") - F.col("y")) * F.log(F.greatest(1 - F.col("p"), F.lit(eps))))
    agg = ranked.groupBy("dt").agg(
        F.sum("n").alias("exposures"),
        F.sum("y").cast("long").alias("clicked"),
        F.sum(F.col("p") * F.col("n")).alias("expected_clicks"),
        (F.sum(loss) / F.sum("n")).alias("log_loss"),
        F.sum(F.col("y") * F.col("r")).alias("_rsum"),
    )
    npos, nneg = F.col("clicked"), F.col("exposures") - F.col("clicked")
    auc = (F.col("_rsum") - npos * (npos + 1) / 2) / (npos * nneg)
    return agg.select(
        "dt", "exposures", "clicked", "expected_clicks", "log_loss",
        F.when((npos > 0) & (nneg > 0), auc).alias("auc"),
    )


def hourly_grid(counts: DataFrame, key: str) -> DataFrame:
    """Every hour between each key's first and last active hour, missing hours as 0.

    The hours are generated per key from its own span (one row per key, then
    ``sequence``), so the grid grows with active hours, never as a product.
    """
    span = counts.groupBy(key).agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    grid = span.select(
        key, F.explode(F.sequence(F.unix_micros("lo"), F.unix_micros("hi"), F.lit(US_PER_HOUR))).alias("us")
    ).select(key, F.timestamp_micros("us").alias("hour_start"))
    return grid.join(counts, [key, "hour_start"], "left").fillna(0, ["exposures", "clicks"])


def flag_anomalies(hourly: DataFrame, key: str, threshold: float = 4.0, min_delta: int = 5) -> DataFrame:
    """Score each hour against the median and MAD of the same key and hour of day.

    The baseline is robust (median, scaled median absolute deviation), so the
    anomalies themselves barely move it.  An hour is flagged when exposures or
    clicks lie more than ``threshold`` robust deviations and at least
    ``min_delta`` events from the baseline.
    """
    h = hourly.withColumn("hod", utc_hour(F.col("hour_start")))
    base = h.groupBy(key, "hod").agg(
        F.percentile_approx("exposures", 0.5, 10000).alias("exp_med"),
        F.percentile_approx("clicks", 0.5, 10000).alias("clk_med"),
    )
    dev = h.join(base, [key, "hod"]).withColumn("exp_dev", F.abs(F.col("exposures") - F.col("exp_med"))).withColumn(
        "clk_dev", F.abs(F.col("clicks") - F.col("clk_med"))
    )
    mad = dev.groupBy(key, "hod").agg(
        F.percentile_approx("exp_dev", 0.5, 10000).alias("exp_mad"),
        F.percentile_approx("clk_dev", 0.5, 10000).alias("clk_mad"),
    )
    scored = dev.join(mad, [key, "hod"])

    def score(d: str, m: str) -> F.Column:
        return F.col(d) / F.greatest(F.col(m) * 1.4826, F.lit(1.0))

    scored = scored.withColumn("exposure_score", score("exp_dev", "exp_mad")).withColumn(
        "click_score", score("clk_dev", "clk_mad")
    )
    flag = ((F.col("exposure_score") > threshold) & (F.col("exp_dev") >= min_delta)) | (
        (F.col("click_score") > threshold) & (F.col("clk_dev") >= min_delta)
    )
    return scored.where(flag)
