"""Mended payloads, new identity links and campaign records on small rows and on repeated runs."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from adpulse.operators import devices, records, reports
from adpulse.operators.archive import read_lines
from adpulse.operators.discovery import extended_links, identifier_sets, new_ids, unlinked_identifiers
from adpulse.operators.masters import master_records, spellings, with_codes
from adpulse.operators.repair import mended_payload, replay_rejects
from adpulse.plans import campaigns, counts, tables
from tests.helpers import envelopes_df, rows, ts

# Payloads made up for this test, with what is left of each after mending.
PAYLOADS = {
    "\ufeff{\"k\": \"a\"} ": '{"k": "a"}',
    " [ {\"k\": \"a\"} ]\x00": ' {"k": "a"} ',
    "{'k': 'a'}": '{"k": "a"}',
    "[{'k': 'a'}]": '{"k": "a"}',
    "[{\"k\": \"it's\"}]": '{"k": "it\'s"}',
    "{'k': 'it's'}": None,
    "[]": None,
    "[": None,
    "[{},{}]": None,
    "[{},]": None,
    "[[{}]]": None,
    "[{}],[{}]": None,
    "{\"k\": \"a\"": None,
    "null": None,
    " \ufeff ": None,
    "": None,
    None: None,
}


def test_only_wrapped_or_misquoted_payloads_are_mended(spark):
    got = spark.createDataFrame([(p,) for p in PAYLOADS], "value string").select("value", mended_payload(F.col("value")).alias("mended"))
    assert {r.value: r.mended for r in got.collect()} == PAYLOADS


def test_replaying_rejects_again_changes_nothing(spark, tmp_path):
    day, good = ts("2026-03-02 10:00:00"), json.dumps({"k": "a", "rt": "1"})
    values = [good, f"[{good}]", good.replace('"', "'"), "\ufeff" + json.dumps({"k": "a;b", "rt": "2"}), "{", None]
    sent = [("t", 0, i, day, 0, None, v) for i, v in enumerate(values)]
    topic = envelopes_df(spark, [*sent, sent[1]])
    exposure, click = reports.exposure_table(str(tmp_path / "exposure")), reports.click_table(str(tmp_path / "click"))
    seen = []
    for run in "12":
        found = replay_rejects(spark, topic, str(tmp_path / "archive"), exposure, click, str(tmp_path / run))
        assert {r.offset: (r.mended, r.line_safe) for r in found.collect()} == {
            1: (True, True), 2: (True, True), 3: (True, False), 4: (False, None), 5: (False, None)
        }
        assert {r.offset for r in spark.read.parquet(str(tmp_path / run / "rejects")).collect()} == {3, 4, 5}
        seen.append([rows(read_lines(spark, str(tmp_path / "archive"))), rows(exposure.read(spark)), rows(click.read(spark))])
    assert seen[0] == seen[1]
    assert sum(seen[0][0].values()) == 3
    assert [r.exposure_amounts for r in exposure.read(spark).collect()] == [3]
    assert [r.click_amounts for r in click.read(spark).collect()] == [1]


def test_extended_links_leave_only_conflicts(spark, odd):
    links = tables.table(spark, odd, "id_links")
    sets = identifier_sets(devices.with_device_ids(records.clean(tables.envelopes(spark, odd))))
    found = unlinked_identifiers(sets, links).checkpoint()
    more = extended_links(links, found).checkpoint()
    assert not rows(links) - rows(more)
    added = more.join(links.select("link_id"), "link_id", "left_anti")
    assert added.count() == added.select("link_id").distinct().count() == found.where("persons < 2").count() > 0
    fresh = found.where("persons = 0").select("id_type", "id_value", "group_key").join(added, ["id_type", "id_value"])
    pairs = fresh.select("group_key", "unified_id").distinct()
    assert pairs.count() == pairs.select("unified_id").distinct().count() == pairs.select("group_key").distinct().count() > 0
    assert pairs.join(links, "unified_id").count() == 0
    assert {r.persons > 1 for r in unlinked_identifiers(sets, more).collect()} <= {True}


def test_taken_numbers_are_drawn_again(spark):
    keys = spark.createDataFrame([("a",), ("b",), ("b",)], "key string")
    first = {r.key: r.id for r in new_ids(keys, spark.createDataFrame([], "id long")).collect()}
    again = {r.key: r.id for r in new_ids(keys, spark.createDataFrame([(first["a"],)], "id long")).collect()}
    assert again["b"] == first["b"]
    assert again["a"] not in first.values()


def test_records_without_a_key_find_their_campaign(spark):
    # (own code, campaign, channel) made up for this test.
    said = [("c1", "spring sale", "x"), ("c2", "autumn", "x"), ("c3", "autumn", None), (None, "spring sale", "y"), (None, "c2", "y"),
            (None, "autumn", "z"), (None, None, None), ("c1", "c1", None)]
    table = spark.createDataFrame([(ts("2026-03-02 10:00:00"), "1", *s) for s in said],
                                  "timestamp timestamp, rt string, own string, campaign string, channel string")
    got = {r.code: (r.names, r.channels, r.exposures) for r in master_records(with_codes(spellings(table))).collect()}
    assert got == {
        "c1": (["spring sale"], ["x", "y"], 3), "c2": (["autumn"], ["x", "y"], 2), "c3": (["autumn"], [], 1), None: (["autumn"], ["z"], 2)
    }


def test_campaign_totals_add_up_to_those_of_all_days(spark, small):
    total = [F.sum(c) for c in ("exposures", "clicks")]
    daily = counts.daily_totals(spark, small).agg(F.sum("exposure_amounts"), F.sum("click_amounts")).first()
    assert tuple(campaigns.campaign_master_build(spark, small).agg(*total).first()) == tuple(daily)
