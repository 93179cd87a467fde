"""Bounded-memory estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adpulse.plans import counts, devices, topic


@pytest.fixture(scope="module")
def mid(data_root):
    return os.path.join(data_root, "sf0.01")


def test_unique_devices_estimate_within_five_percent(spark, mid):
    exact = {r.dt: r.devices for r in devices.daily_unique_devices(spark, mid).collect()}
    approx = {r.dt: r.devices_estimate for r in devices.daily_unique_devices_approx(spark, mid).collect()}
    assert exact.keys() == approx.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def test_heavy_hitters_cover_every_large_campaign(spark, mid):
    per = counts.campaign_daily_counts(spark, mid).where(F.col("campaign").isNotNull())
    totals = {r.campaign: r.e for r in per.groupBy("campaign").agg(F.sum("exposures").alias("e")).collect()}
    n = sum(totals.values())
    got = {r.campaign: r.exposures_estimate for r in counts.heavy_hitter_campaigns_approx(spark, mid).collect()}
    for c, e in totals.items():
        if e >= 0.01 * n:
            assert c in got
    for c, est in got.items():
        assert totals[c] >= 0.009 * n
        assert abs(est - totals[c]) <= 0.001 * n


def test_skew_quantiles_have_rank_error_below_one_percent(spark, mid):
    rows = topic.report_time_parse(spark, mid).where("status = 'ok'")
    from adpulse.functions.timefmt import day_text
    from adpulse.plans import tables

    stamped = (
        tables.envelopes(spark, mid).select("topic", "partition", "offset", day_text(F.col("timestamp")).alias("dt"))
        .dropDuplicates(["topic", "partition", "offset"])
        .join(rows, ["topic", "partition", "offset"])
    )
    values = {}
    for r in stamped.select("dt", "skew_seconds").collect():
        values.setdefault(r.dt, []).append(r.skew_seconds)
    for r in topic.arrival_lag_quantiles(spark, mid).collect():
        vals = sorted(values[r.dt])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
