"""Credit for clicks, shared among all channels on the way to them.

Each device's records form paths of channels, which end with a click or with
the device's last record.  The moves between channels make up a Markov chain.
A channel earns as much as clicks become rarer when nobody gets past it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.fields import CLICK, POSITION
from adpulse.functions.timefmt import epoch_bucket


def channel_moves(touches: DataFrame) -> DataFrame:
    """(source, target, outcome, n) from (position, timestamp, rt, channel, device_key) rows.

    A null source is the start of a path.  A move leads to the channel ``target`` or to the outcome 'click' or
    'none'.  Records of a device are lined up hour by hour, and hours by their first and last records, so a busy
    device is spread over many tasks.
    """
    order, step = ["timestamp", *POSITION], F.struct("channel", "rt")
    hourly = touches.withColumn("hour", epoch_bucket(F.col("timestamp"), 3600))
    within = hourly.select(F.lag(step).over(Window.partitionBy("device_key", "hour").orderBy(*order)).alias("before"), step.alias("step"))
    hours = hourly.groupBy("device_key", "hour").agg(
        F.min_by(step, F.struct(*order)).alias("first"), F.max_by(step, F.struct(*order)).alias("last")
    )
    between = hours.select(F.lag("last").over(Window.partitionBy("device_key").orderBy("hour")).alias("before"), F.col("first").alias("step"))
    entered = within.where("before is not null").unionByName(between).select(
        F.when(F.col("before.rt") != CLICK, F.col("before.channel")).alias("source"),
        F.col("step.channel").alias("target"), F.lit(None).cast("string").alias("outcome"),
    )
    ended = F.lit(None).cast("string").alias("target")
    clicked = touches.where(F.col("rt") == CLICK).select(F.col("channel").alias("source"), ended, F.lit("click").alias("outcome"))
    last = hours.groupBy("device_key").agg(F.max_by("last", "hour").alias("last")).where(F.col("last.rt") != CLICK)
    left = last.select(F.col("last.channel").alias("source"), ended, F.lit("none").alias("outcome"))
    return entered.unionByName(clicked).unionByName(left).groupBy("source", "target", "outcome").agg(F.count(F.lit(1)).alias("n"))


def removal_effects(moves: list[tuple[str | None, str | None, str | None, int]]) -> dict[str, float]:
    """For each channel the share of clicks that is lost when entering it leads nowhere; nothing without clicks.

    The chance lost is that of ever entering the channel times that of a click from there on.
    """
    channels = sorted({m[1] for m in moves if m[1] is not None})
    place = {c: i for i, c in enumerate([*channels, None])}
    n = np.zeros((len(place), len(place)))
    clicks = np.zeros(len(place))
    leaving = np.zeros(len(place))
    for source, target, outcome, count in moves:
        leaving[place[source]] += count
        if target is not None:
            n[place[source], place[target]] += count
        elif outcome == "click":
            clicks[place[source]] += count
    if not clicks.any():
        return {}
    visits = np.linalg.inv(np.eye(len(place)) - n / leaving[:, None])
    click = visits @ (clicks / leaving)
    start = place[None]
    entered = visits[start] / np.diag(visits)
    return {c: float(entered[i] * click[i] / click[start]) for c, i in place.items() if c is not None}


def channel_credit(touches: DataFrame) -> DataFrame:
    """(channel, removal_effect, credit): each channel's share of all clicks; without clicks, no rows.

    The driver gets one count per pair of channels that follow each other, not per device.
    """
    moves = [tuple(r) for r in channel_moves(touches).collect()]
    effects = removal_effects(moves)
    clicks, total = sum(m[3] for m in moves if m[2] == "click"), sum(effects.values())
    rows = [(c, e, clicks * e / total) for c, e in effects.items()]
    return touches.sparkSession.createDataFrame(rows, "channel string, removal_effect double, credit double")
