"""Lookalike audiences on made-up clicks: held-out clickers rank high, and clickers are left out."""

from __future__ import annotations

import random

from adpulse.operators.lookalikes import lookalikes


def made_up_clicks() -> list[tuple[int, str]]:
    """Persons click campaigns of one of four tastes mostly, and one campaign that everybody clicks."""
    dice, rows = random.Random(3), []
    for person in range(600):
        taste = person % 4
        liked = {f"c{taste * 5 + dice.randrange(5)}" for _ in range(3)} | {f"c{dice.randrange(20)}"}
        rows += [(person, c) for c in sorted(liked) + ["everybody"]]
    return rows


def test_held_out_clickers_rank_far_above_chance(spark):
    clicks = made_up_clicks()
    dice = random.Random(5)
    hidden = {c for c in clicks if c[1] != "everybody" and dice.random() < 0.1}
    kept = [c for c in clicks if c not in hidden]
    listed = lookalikes(spark.createDataFrame(kept, "person long, campaign string"), audience=100).collect()
    pairs = {(r.person, r.campaign) for r in listed}
    assert not pairs & set(kept)
    by_chance = len(hidden) * 100 / 600
    assert len(hidden & pairs) > 2 * by_chance


def test_each_campaign_has_ranks_without_gaps_and_no_more_than_asked(spark):
    listed = lookalikes(spark.createDataFrame(made_up_clicks(), "person long, campaign string"), audience=30).collect()
    ranks: dict[str, list[int]] = {}
    for r in listed:
        ranks.setdefault(r.campaign, []).append(r.rank)
    assert len(ranks) == 20 and all(sorted(x) == list(range(1, 31)) for x in ranks.values())


def test_without_clicks_or_shared_clickers_nobody_is_listed(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "person long, campaign string")
    assert lookalikes(rows).collect() == lookalikes(rows.limit(0)).collect() == []


def test_sets_are_rated_without_a_shuffle_for_every_campaign(spark):
    listed = lookalikes(spark.createDataFrame(made_up_clicks(), "person long, campaign string"))
    plan = listed._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert shuffled and not any("near#" in line and "clicked#" in line for line in shuffled)
