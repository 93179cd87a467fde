"""Learned jobs: the click model beats chance on held-out days; planted anomalies are flagged."""

from __future__ import annotations

import datetime as dt
import os

from adpulse.operators.models import flag_anomalies, hourly_grid
from adpulse.plans import models


def test_click_model_ranks_held_out_clicks_above_chance(spark, data_root):
    scores = models.click_rate_model(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len(scores) == 7
    aucs = [r.auc for r in scores if r.auc is not None]
    assert aucs and sum(aucs) / len(aucs) > 0.55
    for r in scores:
        assert 0 <= r.clicked <= r.exposures and r.expected_clicks >= 0


def test_planted_spike_and_silent_hour_are_flagged(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for h in range(24 * 10):
        t = start + dt.timedelta(hours=h)
        exposures = 40 + (h % 24)
        if h == 24 * 6 + 5:
            exposures = 400  # planted spike
        if h == 24 * 8 + 12:
            continue  # a silent hour: no row at all, the grid must fill it with 0
        rows.append(("ch01", t, exposures, 3))
    hourly = spark.createDataFrame(rows, "channel string, hour_start timestamp, exposures long, clicks long")
    flagged = flag_anomalies(hourly_grid(hourly, "channel"), "channel").collect()
    hours = sorted(r.hour_start.replace(tzinfo=dt.timezone.utc) for r in flagged)
    assert hours == [start + dt.timedelta(hours=24 * 6 + 5), start + dt.timedelta(hours=24 * 8 + 12)]
