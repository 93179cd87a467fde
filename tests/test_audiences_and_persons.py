"""Visits, erasure and the event history on small rows and on repeated runs."""

from __future__ import annotations

from adpulse.functions.fields import DEVICE_ID_TYPES
from adpulse.operators.audiences import sessions
from adpulse.operators.history import event_history, read_history, write_history
from adpulse.operators.identity import enrich
from adpulse.operators.persons import lines_without
from adpulse.plans import tables
from tests.helpers import rows, shuffles, ts


def test_a_visit_ends_only_after_more_than_the_limit(spark):
    times = ["00:00:00", "00:30:00", "00:59:59.999999", "01:29:59.999999", "02:00:00", "23:50:00"]
    touches = [("d", ts(f"2026-03-02 {t}"), "1") for t in times] + [("d", ts("2026-03-03 00:10:00"), "2")]
    found = sessions(spark.createDataFrame(touches, "device_key string, timestamp timestamp, rt string"), 30)
    assert sorted((r.exposures, r.clicks) for r in found.collect()) == [(1, 0), (1, 1), (4, 0)]


def test_erasure_compares_whole_pieces_without_case_and_padding(spark):
    # Lines made up for this test.
    lines = [("d1", "a;ID-1;b"), ("d1", "a;xid-1;b"), ("d2", " Id-1 "), ("d2", "a;ID-1;b"), ("d2", ""), ("d2", "null;;")]
    left = lines_without(
        spark.createDataFrame(lines, "dt string, value string"), spark.createDataFrame([("id-1",)], "piece string")
    )
    assert sorted(r.value for r in left.collect()) == ["", "a;xid-1;b", "null;;"]


def test_lines_are_compared_by_short_keys(spark):
    # Lines made up for this test.
    lines = spark.createDataFrame([("d", f"shared;{i}") for i in range(9)], "dt string, value string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        left = lines_without(lines, spark.createDataFrame([("7",)], "piece string"))
        assert left.count() == 8
        assert shuffles(left) and not any("value" in keys for keys in shuffles(left))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_records_are_shuffled_once_to_find_their_persons(spark):
    ids = {f: None for f in DEVICE_ID_TYPES}
    made_up = [("t", 0, i % 6, {**ids, "m0": "a" if i % 3 else None, "m5": "b" if i % 2 else None}) for i in range(8)]
    recs = spark.createDataFrame([(t, p, o, *f.values()) for t, p, o, f in made_up],
                                 "topic string, partition int, offset long, " + ", ".join(f"{f} string" for f in ids))
    links = spark.createDataFrame([(1, "openudid", "A", 7), (2, "idfa", "b", 8), (3, "openudid", "b", 9)],
                                  "link_id long, id_type string, id_value string, unified_id long")
    found = enrich(recs, links)
    assert {r.offset: (r.unified_id, r.candidates) for r in found.collect()} == {
        0: (None, 0), 1: (None, 2), 2: (7, 1), 3: (8, 1), 4: (7, 1), 5: (None, 2)}
    assert found.count() == 6
    assert sum("offset" in step for step in shuffles(found)) == 0


def test_writing_the_event_history_again_changes_nothing(spark, small, tmp_path):
    events = event_history(tables.envelopes(spark, small), tables.archive_lines(spark, small))
    root = str(tmp_path / "history")
    write_history(events, root)
    first = rows(read_history(spark, root))
    write_history(events, root)
    assert first and rows(read_history(spark, root)) == first
