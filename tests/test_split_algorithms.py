"""Algorithms that split hot groups, checked against brute force on small generated rows."""

from __future__ import annotations

import random

import pytest


from adpulse.operators.attribution import attribute_clicks
from adpulse.operators.components import connected_components
from adpulse.operators.partitions import ahead_times, offset_gaps
from tests.helpers import ts

HOUR_US = 3_600_000_000


@pytest.mark.parametrize("bucket_us", [HOUR_US, 60_000_000])
def test_click_attribution_matches_brute_force_across_buckets(spark, bucket_us):
    rng = random.Random(7)
    base = ts("2024-01-01 00:00:00").timestamp()
    rows = []
    off = 0
    for _ in range(600):
        # A hot device/campaign pair, a few ordinary ones, and exact time ties.
        dev = "hot" if rng.random() < 0.5 else f"d{rng.randint(0, 4)}"
        camp = f"c{rng.randint(0, 1)}"
        t = base + rng.choice([rng.uniform(0, 3 * 86400), 3600.0, 7200.0, 90000.0])
        kind = "1" if rng.random() < 0.6 else "2"
        rows.append(("t", rng.randint(0, 2), off, t, camp, dev, kind))
        off += 1
    import datetime as dt

    df = spark.createDataFrame(
        [(a, b, c, dt.datetime.fromtimestamp(t, dt.timezone.utc), e, f, g) for a, b, c, t, e, f, g in rows],
        "topic string, partition int, offset long, timestamp timestamp, campaign string, device_key string, rt string",
    )
    got = {
        (r.topic, r.partition, r.offset): (r.exposure_topic, r.exposure_partition, r.exposure_offset)
        for r in attribute_clicks(df.where("rt = '1'"), df.where("rt = '2'"), 86400, bucket_us=bucket_us).collect()
    }
    expected = {}
    exposures = [r for r in rows if r[6] == "1"]
    for c in (r for r in rows if r[6] == "2"):
        cands = [e for e in exposures if e[4] == c[4] and e[5] == c[5] and c[3] - 86400 <= e[3] <= c[3]]
        best = max(cands, key=lambda e: (e[3], e[0], e[1], e[2]), default=None)
        expected[(c[0], c[1], c[2])] = (best[0], best[1], best[2]) if best else (None, None, None)
    assert got == expected


def test_offset_scans_match_brute_force_with_tiny_ranges(spark):
    rng = random.Random(3)
    rows = []
    for part in range(3):
        offs = sorted(rng.sample(range(0, 200), 60))
        for o in offs:
            rows.append(("t", part, o, rng.uniform(0, 10_000)))
    import datetime as dt

    df = spark.createDataFrame(
        [(a, b, c, dt.datetime.fromtimestamp(t, dt.timezone.utc)) for a, b, c, t in rows],
        "topic string, partition int, offset long, timestamp timestamp",
    )
    gaps = {(r.partition, r.first_missing, r.last_missing) for r in offset_gaps(df, width=8).collect()}
    ahead = {(r.partition, r.offset): r.ahead_time for r in ahead_times(df, width=8).collect()}
    want_gaps, want_ahead = set(), {}
    for part in range(3):
        mine = sorted((o, t) for _, p, o, t in rows if p == part)
        for (a, _), (b, _) in zip(mine, mine[1:]):
            if b > a + 1:
                want_gaps.add((part, a + 1, b - 1))
        best = None
        for o, t in mine:
            want_ahead[(part, o)] = best
            best = t if best is None else max(best, t)
    assert gaps == want_gaps
    got_ahead = {k: (v.timestamp() if v else None) for k, v in ahead.items()}
    assert got_ahead.keys() == want_ahead.keys()
    for k, want in want_ahead.items():
        if want is None:
            assert got_ahead[k] is None
        else:
            assert abs(got_ahead[k] - want) < 1e-5


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    n = 300
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(220)]
    # A long chain, the slowest case for label propagation.
    edges += [(1000 + i, 1001 + i) for i in range(40)]
    nodes = list(range(n)) + list(range(1000, 1041))
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in nodes:
        members.setdefault(find(v), []).append(v)
    want = {v: min(ms) for ms in members.values() for v in ms}
    got = connected_components(
        spark.createDataFrame([(v,) for v in nodes], "id long"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    assert {r.id: r.component_id for r in got.collect()} == want


def test_components_of_a_long_chain_in_the_hardest_order(spark):
    # Id 1 next to the largest: its label has to travel the whole chain.
    ids = [1, *range(1000, 1, -1)]
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    got = connected_components(spark.createDataFrame([(i,) for i in ids], "id long"), edges)
    assert {r.component_id for r in got.collect()} == {1}
