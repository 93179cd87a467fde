"""Campaign operators on made-up rows against plain versions."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from adpulse.operators import audiences, reach
from adpulse.operators.paths import channel_credit, removal_effects
from adpulse.operators.rings import device_rings
from adpulse.operators.sequences import common_sequences, next_shown, of_longer_visits, only_common
from adpulse.operators.shifts import TOLERANCE, cheapest_periods, share_shifts
from tests.helpers import shuffles, ts

TOUCH = "topic string, partition int, offset long, timestamp timestamp, rt string, device_key string, {} string"


def made_up_touches(seed: int, n: int, names: list[str | None], devices: int, minutes: int) -> list[tuple]:
    """Exposures and clicks (a fifth), some at the same time."""
    dice, start = random.Random(seed), ts("2026-03-02 00:00:00")
    return [("t", 0, i, start + timedelta(minutes=dice.randrange(minutes)), dice.choice("11112"), f"d{dice.randrange(devices)}",
             dice.choice(names)) for i in range(n)]


def test_visits_of_a_leading_campaign_are_not_sorted_by_one_task(spark):
    found = spark.createDataFrame([(1, ["a"]), (2, ["a"]), (3, ["b"])], "visit int, campaigns array<string>")
    kept = only_common(found, spark.createDataFrame([(["a"], 2)], "campaigns array<string>, visits long"))
    assert sorted(r.visit for r in kept.collect()) == [1, 2]
    assert shuffles(kept) == []


def test_visits_with_one_exposure_are_left_out_of_the_search(spark):
    shown = spark.createDataFrame([("d1", 1, "a", 1), ("d2", 1, "a", 1), ("d2", 1, "a", 3)], "device_key string, visit long, campaign string, at int")
    visits = spark.createDataFrame([("d1", 1, 1, True), ("d2", 1, 2, False)], "device_key string, visit long, exposures long, clicked boolean")
    assert sorted(map(tuple, of_longer_visits(shown, visits).collect())) == [("d2", 1, False, "a", 1), ("d2", 1, False, "a", 3)]


def test_a_list_grows_by_the_first_place_of_each_campaign(spark):
    found = spark.createDataFrame([("d1", 1, False, ["a"], 2)], "device_key string, visit long, clicked boolean, campaigns array<string>, end int")
    places = [("a", 2, None), ("a", 5, 2), ("a", 7, 5), ("b", 1, None), ("b", 3, 1), ("b", 4, 3), ("b", 4, 4), ("c", 1, None)]
    shown = spark.createDataFrame([("d1", 1, *p) for p in places], "device_key string, visit long, campaign string, at int, before int")
    longer = next_shown(found, shown)
    assert sorted((r.campaigns, r.end) for r in longer.collect()) == [(["a", "a"], 5), (["a", "b"], 3)]


def test_visits_with_one_exposure_count_towards_the_share(spark):
    start = ts("2026-03-02 00:00:00")
    rows = [("t", 0, 2 * i + k, start + timedelta(minutes=k), "1", f"d{i}", 1, "ab"[k]) for i in range(2) for k in range(2)]
    rows += [("t", 0, 100 + i, start, "1", f"e{i}", 1, "a") for i in range(20)]
    rows += [("t", 0, 200 + i, start, rt, f"f{i}", 1, c) for i, (rt, c) in enumerate([("1", None), ("2", "a"), (None, "a")])]
    touches = spark.createDataFrame(rows, TOUCH.format("visit").replace("visit string", "visit long, campaign string"))
    assert [tuple(r) for r in common_sequences(touches, one_in=11).collect()] == [(["a", "b"], 2, 0)]
    assert common_sequences(touches, one_in=10).collect() == []


def test_reach_of_any_period_is_close_and_days_can_be_replaced(spark, tmp_path):
    dice = random.Random(2)
    days = {f"2026-03-{d:02}": {f"d{dice.randrange(9000)}" for _ in range(4000)} for d in range(1, 11)}
    path = str(tmp_path / "reach")

    def store(chosen: list[str]) -> None:
        seen = [("c", f"{d}", day) for day in chosen for d in days[day]]
        reach.store_days(reach.daily_summaries(spark.createDataFrame(seen, "campaign string, device_key string, dt string")), path)

    store(list(days))
    days["2026-03-04"] = {f"new{i}" for i in range(2000)}
    store(["2026-03-04"])
    stored = reach.stored_days(spark, path)
    found = {r.dt: r.devices_estimate for r in reach.trailing_reach(stored, 3).collect()}
    ordered = sorted(days)
    for i, day in enumerate(ordered):
        exact = len(set().union(*(days[d] for d in ordered[max(0, i - 2) : i + 1])))
        assert abs(found[day] - exact) <= 0.05 * exact
    whole = reach.period_reach(stored, "2026-03-02", "2026-03-09").first().devices_estimate
    exact = len(set().union(*(days[d] for d in ordered[1:9])))
    assert abs(whole - exact) <= 0.05 * exact


def plain_credit(rows: list[tuple]) -> dict[str, float]:
    """Follow the chain step by step, once for each channel left out."""
    by_device = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[3], r[:3])):
        by_device[r[5]].append((r[6], r[4]))
    moves = defaultdict(Counter)
    for steps in by_device.values():
        state = "start"
        for channel, rt in steps:
            moves[state][channel] += 1
            state = channel
            if rt == "2":
                moves[state]["click"] += 1
                state = "start"
        if state != "start":
            moves[state]["none"] += 1

    def chance(left_out: str | None) -> float:
        at, won = {"start": 1.0}, 0.0
        for _ in range(3000):
            later = defaultdict(float)
            for state, p in at.items():
                for target, n in moves[state].items():
                    share = p * n / moves[state].total()
                    if target == "click":
                        won += share
                    elif target not in ("none", left_out):
                        later[target] += share
            at = later
        return won

    effects = {c: 1 - chance(c) / chance(None) for c in {r[6] for r in rows}}
    clicks = sum(r[4] == "2" for r in rows)
    return {c: clicks * e / sum(effects.values()) for c, e in effects.items()}


def test_credit_equals_a_walk_through_the_chain_and_adds_up_to_the_clicks(spark):
    rows = made_up_touches(1, 400, ["a", "b", "c", "d"], devices=25, minutes=600)
    found = {r.channel: r.credit for r in channel_credit(spark.createDataFrame(rows, TOUCH.format("channel"))).collect()}
    expected = plain_credit(rows)
    assert found == pytest.approx(expected, abs=1e-6)
    assert sum(found.values()) == pytest.approx(sum(r[4] == "2" for r in rows))


def test_credit_of_a_chain_solved_by_hand(spark):
    # Half of the paths go a, b, click; the others a, none.  Without either channel there is no click.
    moves = [(None, "a", None, 2), ("a", "b", None, 1), ("b", None, "click", 1), ("a", None, "none", 1)]
    assert removal_effects(moves) == pytest.approx({"a": 1.0, "b": 1.0})
    exposures = spark.createDataFrame([("t", 0, 1, ts("2026-03-02 00:00:00"), "1", "d", "a")], TOUCH.format("channel"))
    assert channel_credit(exposures).collect() == channel_credit(exposures.limit(0)).collect() == []


def plain_rings(pairs: set[tuple[str, str]], k: int) -> dict[str, tuple]:
    left = set(pairs)
    while True:
        degree = Counter(x for d, a in left for x in (("d", d), ("a", a)))
        kept = {(d, a) for d, a in left if degree["d", d] >= k and degree["a", a] >= k}
        if kept == left:
            break
        left = kept
    part = {d: {d} for d, _ in left}
    for _ in range(len(part)):
        for (d, a), (e, b) in itertools.product(left, left):
            if a == b and part[d] is not part[e]:
                joined = part[d] | part[e]
                part |= dict.fromkeys(joined, joined)
    return {d: (min(p), len(p), len({a for e, a in left if e in p}), sum(e == d for e, _ in left)) for d, p in part.items()}


@pytest.mark.parametrize("k", [2, 3])
def test_rings_equal_plain_peeling(spark, k):
    dice = random.Random(6)
    pairs = {(f"d{dice.randrange(40)}", f"10.0.0.{dice.randrange(40)}") for _ in range(75)}
    planted = {(f"ring{i}", f"10.1.0.{j}") for i in range(4) for j in range(3)}
    pairs |= planted | {("ring0", "10.0.0.1"), ("tail", "10.1.0.0")}
    rows = spark.createDataFrame([(*p, 2, 1) for p in pairs], "device_key string, ip string, exposures long, clicks long")
    found = device_rings(rows, k).collect()
    assert {r.device_key: (r.ring, r.ring_devices, r.ring_addresses, r.addresses) for r in found} == plain_rings(pairs, k)
    assert {f"ring{i}" for i in range(4)} <= {r.device_key for r in found}
    assert all((r.exposures, r.clicks) == (2 * r.addresses, r.addresses) for r in found)


def plain_periods(own: list[int], total: list[int]) -> list[int]:
    n, cuts = len(own), []
    for size in range(n):
        for later in itertools.combinations(range(1, n), size):
            starts = [0, *later]
            cost = 0.0
            for a, b in zip(starts, [*later, n], strict=True):
                s, t = sum(own[a:b]), sum(total[a:b])
                cost += 3 * math.log(n) - (2 * s * math.log(s / t) if s else 0)
            cuts.append((cost, len(starts), starts))
    least = min(c[0] for c in cuts)
    return min((c[1:] for c in cuts if c[0] <= least + TOLERANCE))[1]


def test_periods_equal_trying_every_cut():
    dice = random.Random(9)
    for _ in range(60):
        n, level = dice.randrange(1, 9), dice.choice([0.0, 0.1, 0.5])
        total = [dice.randrange(1, 200) for _ in range(n)]
        own = [int(t * min(1.0, level + dice.choice([0, 0, 0.4]))) for t in total]
        assert cheapest_periods(np.array(own), np.array(total)) == plain_periods(own, total)


def test_a_planted_shift_is_found_and_periods_cover_all_days(spark):
    rows = [("c", f"2026-03-{d:02}", 50 if d < 12 else 150) for d in range(1, 21) if d != 5]
    rows += [(None, f"2026-03-{d:02}", 1000) for d in range(1, 21)] + [("late", "2026-03-20", 1)]
    found = sorted(tuple(r) for r in share_shifts(spark.createDataFrame(rows, "campaign string, dt string, n long")).collect())
    assert [r[:3] for r in found if r[0] == "c" and r[1] >= "2026-03-06"][-1] == ("c", "2026-03-12", "2026-03-20")
    for campaign in ("c", "late"):
        own = [r for r in found if r[0] == campaign]
        assert own[0][1] == "2026-03-01" and own[-1][2] == "2026-03-20"


def test_common_lists_equal_trying_all_lists_of_each_visit(spark):
    rows = made_up_touches(7, 260, ["a", "b", "c", None], devices=12, minutes=2000)
    touches = audiences.with_visits(spark.createDataFrame(rows, TOUCH.format("campaign")), 30)
    visits = defaultdict(list)
    for r in sorted(touches.collect(), key=lambda r: (r.timestamp, r.topic, r.partition, r.offset)):
        visits[r.device_key, r.visit].append(r)
    counts, clicked = Counter(), Counter()
    for own in visits.values():
        seen = [r.campaign for r in own if r.rt == "1" and r.campaign]
        lists = {c for n in range(2, len(seen) + 1) for c in itertools.combinations(seen, n)}
        counts.update(lists)
        clicked.update(lists if any(r.rt == "2" for r in own) else ())
    found = {tuple(r.campaigns): (r.visits, r.clicked_visits) for r in common_sequences(touches, one_in=40).collect()}
    least = max(2, math.ceil(sum(any(r.rt == "1" and r.campaign for r in v) for v in visits.values()) / 40))
    assert found and found == {c: (n, clicked[c]) for c, n in counts.items() if n >= least}
