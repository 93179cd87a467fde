"""Filing days by another time column, the daily stream's watermark, and ledger positions."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from adpulse.functions.timefmt import day_text, parse_report_time, second_text
from adpulse.operators import counts, records
from adpulse.sources import ledger as ledgers
from adpulse.sources.envelopes import stream_envelopes
from tests.helpers import envelopes_df, ts


def payload(rt: str, report_time: str | None = None) -> str:
    # A tracking payload made up for the test.
    body = {"k": "c1", "rt": rt}
    if report_time:
        body["reportTime"] = report_time
    return json.dumps(body)


def test_late_report_time_files_under_record_day_unless_asked(spark):
    env = envelopes_df(spark, [("t", 0, 0, ts("2024-01-02 01:00:00"), 0, None, payload("1", "2024-01-01 23:30:00"))])
    c = records.clean(env).withColumn("report_time", parse_report_time(F.col("reportTime")))
    row = c.select(
        day_text(F.col("timestamp")).alias("by_record"),
        day_text(F.col("report_time")).alias("by_report"),
        second_text(F.col("report_time"), "Asia/Shanghai").alias("local"),
    ).first()
    # 23:30 at UTC+8 is 15:30 UTC on the same day.
    assert (row.by_record, row.by_report, row.local) == ("2024-01-02", "2024-01-01", "2024-01-01 23:30:00")


def test_fractions_of_a_second_are_dropped_not_rounded(spark):
    df = spark.createDataFrame([(ts("2024-01-01 23:59:59.999999"),)], "t timestamp")
    assert df.select(second_text(F.col("t"))).first()[0] == "2024-01-01 23:59:59"


def test_daily_stream_drops_records_behind_its_watermark_while_tables_keep_them(spark, tmp_path):
    from adpulse.streaming import daily

    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        q = daily.start(stream_envelopes(spark, landing + "/*"), out, ck, "1 hour", available_now=True)
        q.awaitTermination()
        return sorted(tuple(r) for r in daily.read(spark, out).collect())

    first = [("t", 0, 0, ts("2024-01-01 10:00:00"), 1, None, payload("1")),
             ("t", 0, 1, ts("2024-01-03 10:00:00"), 1, None, payload("1"))]
    envelopes_df(spark, first).coalesce(1).write.parquet(landing + "/a")
    assert run() == [("2024-01-01", 1, 0), ("2024-01-03", 1, 0)]
    # A day-1 record after day 3 was processed, and a day-3 click.
    late = [("t", 0, 2, ts("2024-01-01 11:00:00"), 0, None, payload("1")),
            ("t", 0, 3, ts("2024-01-03 10:30:00"), 1, None, payload("2"))]
    envelopes_df(spark, late).coalesce(1).write.parquet(landing + "/b")
    assert run() == [("2024-01-01", 1, 0), ("2024-01-03", 1, 1)]
    table_form = counts.daily_totals(counts.counted_rows(spark.read.parquet(landing + "/*")))
    assert sorted(tuple(r) for r in table_form.collect()) == [("2024-01-01", 2, 0), ("2024-01-03", 1, 1)]


def test_latest_commit_breaks_time_ties_by_greater_offset_and_counts_distinct_commits(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("m", "g:1", "t", 0, 5, t0), ("m", "g:1", "t", 0, 5, t0), ("m", "g:1", "t", 0, 7, t0),
            ("m", "g:1", "t", 0, 3, t0 - dt.timedelta(hours=1))]
    ledger = spark.createDataFrame(rows, ledgers.LEDGER_SCHEMA)
    r = ledgers.latest_commits(ledger).first()
    assert (r.group_id, r.until_offset, r.commits) == ("g:1", 7, 3)


def test_next_positions_keep_idle_partitions_and_never_move_back(spark):
    recs = spark.createDataFrame([("t", 0, 5), ("t", 0, 6), ("t", 2, 1)], "topic string, partition int, offset long")
    old = spark.createDataFrame([("t", 0, 5), ("t", 1, 9), ("t", 2, 4)], "topic string, partition int, position long")
    got = {(r.partition, r.until_offset) for r in ledgers.next_positions(recs, old, "m", "g").collect()}
    assert got == {(0, 7), (1, 9), (2, 4)}


def test_starting_offsets_seed_a_broker_stream_from_the_ledger(spark):
    import json

    pos = spark.createDataFrame([("a", 0, 12), ("a", 1, None), ("b", 0, 3)], "topic string, partition int, position long")
    assert json.loads(ledgers.starting_offsets(pos)) == {"a": {"0": 12, "1": -2}, "b": {"0": 3}}
