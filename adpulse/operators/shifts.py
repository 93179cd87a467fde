"""Lasting shifts in a campaign's share of all exposures: the cheapest cut of its days into periods."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sums of costs this close count as equal.
TOLERANCE = 1e-6


def cheapest_periods(own: np.ndarray, total: np.ndarray) -> list[int]:
    """The first days (from 0) of the periods into which a campaign's days are cut.

    A period in which the campaign has s of all T exposures costs 3 ln(days) - 2 s ln(s / T).  Among the cheapest
    cuts, that of the fewest periods wins, then that with the earlier start at the first difference.
    """
    n = len(own)
    sums = [np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (own, total)]
    s, t = (x[None, :] - x[:, None] for x in sums)
    with np.errstate(divide="ignore", invalid="ignore"):
        cost = 3 * np.log(n) - np.where(s > 0, 2 * s * np.log(s / t), 0)
    cost[np.tril_indices(n + 1)] = np.inf
    least = np.full(n + 1, np.inf)
    least[n] = 0
    for i in range(n - 1, -1, -1):
        least[i] = (cost[i] + least).min()
    # rest[k][i]: the least cost of the days from i on in exactly k periods.
    rest = [np.where(np.arange(n + 1) == n, 0, np.inf)]
    while rest[-1][0] > least[0] + TOLERANCE:
        rest.append((cost + rest[-1][None, :]).min(axis=1))
    starts, spent = [0], 0.0
    for left in reversed(rest[1:-1]):
        at = starts[-1]
        fits = spent + cost[at] + left <= least[0] + TOLERANCE
        starts.append(int(np.flatnonzero(fits)[0]))
        spent += cost[at, starts[-1]]
    return starts


def share_shifts(exposures: DataFrame) -> DataFrame:
    """(campaign, from_dt, to_dt, exposures, share) for each period of each campaign.

    ``exposures`` has (campaign, dt, n), a row per campaign and day; a null campaign counts only in the totals.
    Days without any exposure are skipped.  A campaign has at most one number per day in its task.
    """
    totals = {r.dt: r.n for r in exposures.groupBy("dt").agg(F.sum("n").alias("n")).collect()}  # a row per day
    days = sorted(totals)
    total, place = np.array([totals[d] for d in days]), {d: i for i, d in enumerate(days)}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for campaign, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = np.zeros(len(days), dtype=np.int64)
                for c in counts:
                    own[place[c["dt"]]] = c["n"]
                starts = cheapest_periods(own, total)
                for a, b in zip(starts, [*starts[1:], len(days)], strict=True):
                    s = int(own[a:b].sum())
                    rows.append((campaign, days[a], days[b - 1], s, s / int(total[a:b].sum())))
            names = ["campaign", "from_dt", "to_dt", "exposures", "share"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=schema)

    schema = pa.schema([("campaign", pa.string()), ("from_dt", pa.string()), ("to_dt", pa.string()),
                        ("exposures", pa.int64()), ("share", pa.float64())])
    series = exposures.where("campaign is not null").groupBy("campaign").agg(F.collect_list(F.struct("dt", "n")).alias("counts"))
    return series.mapInArrow(cut, "campaign string, from_dt string, to_dt string, exposures long, share double")
