"""The streaming job across micro-batches, restarts, duplicates, midnight and late records."""

from __future__ import annotations

import json
import os
import uuid
from threading import Event

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from adpulse.operators import archive as archive_ops
from adpulse.sources.envelopes import stream_envelopes
from adpulse.sources.ledger import group_positions, read_ledger
from adpulse.streaming import job as stream_job
from adpulse.streaming.job import JobPaths
from tests.helpers import envelopes_df, ts


def event(rt: str, k: str = "c1") -> str:
    # A tracking payload made up for the test.
    return json.dumps({"k": k, "rt": rt, "ni": f"n-{uuid.uuid4().hex[:8]}"})


class Topic:
    """A landing folder the test appends batches of envelope files to."""

    def __init__(self, spark, root):
        self.spark, self.landing, self.paths = spark, f"{root}/landing", JobPaths(f"{root}/job")
        self.next_offset = {0: 0, 1: 0}

    def send(self, rows):
        """rows: (partition, timestamp text, payload[, offset])."""
        recs = []
        for r in rows:
            part, when, value = r[:3]
            off = r[3] if len(r) > 3 else self.next_offset[part]
            self.next_offset[part] = max(self.next_offset[part], off + 1)
            recs.append(("ad_track", part, off, ts(when), 1, "c1", value))
        if recs:
            envelopes_df(self.spark, recs).coalesce(1).write.mode("append").parquet(self.landing)

    def run(self):
        stream_job.run_to_end(self.spark, stream_envelopes(self.spark, self.landing), self.paths)

    def totals(self):
        rows = stream_job.read_totals(self.spark, self.paths).collect()
        return {r.dt: (r.exposure_amounts, r.click_amounts) for r in rows}

    def clicks_table(self):
        try:
            return self.paths.click.read(self.spark).collect()
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e):
                return []
            raise

    def archive(self):
        return archive_ops.read_lines(self.spark, self.paths.archive).collect()


@pytest.fixture
def topic(spark, tmp_path):
    return Topic(spark, str(tmp_path))


def test_accumulates_across_batches_and_restarts(topic):
    topic.send([(0, "2024-01-01 10:00:00", event("1")), (0, "2024-01-01 10:00:01", event("1")),
                (1, "2024-01-01 10:00:02", event("2"))])
    topic.run()
    assert topic.totals() == {"2024-01-01": (2, 1)}
    topic.run()  # no new input
    assert topic.totals() == {"2024-01-01": (2, 1)}
    topic.send([(1, "2024-01-01 11:00:00", event("1"))])
    topic.run()
    assert topic.totals() == {"2024-01-01": (3, 1)}
    assert len(topic.archive()) == 4
    exp = topic.paths.exposure.read(topic.spark).collect()
    assert [(r.exposure_dt, r.exposure_amounts) for r in exp] == [("2024-01-01", 3)]


def test_no_clicks_means_no_click_row(topic):
    topic.send([(0, "2024-01-01 10:00:00", event("1"))])
    topic.run()
    assert topic.clicks_table() == []


def test_redelivered_position_counts_once_retry_counts_again(topic):
    payload = event("1")
    topic.send([(0, "2024-01-01 10:00:00", payload, 0), (0, "2024-01-01 10:00:00", payload, 0),
                (0, "2024-01-01 10:00:05", payload, 1)])
    topic.run()
    assert topic.totals() == {"2024-01-01": (2, 0)}
    assert len(topic.archive()) == 2


def test_midnight_splits_days_and_archive_folders(topic):
    topic.send([(0, "2024-01-01 23:59:59", event("1")), (0, "2024-01-02 00:00:00", event("1"))])
    topic.run()
    assert topic.totals() == {"2024-01-01": (1, 0), "2024-01-02": (1, 0)}
    assert sorted(r.dt for r in topic.archive()) == ["2024-01-01", "2024-01-02"]


def test_late_record_counts_under_its_own_day(topic):
    topic.send([(0, "2024-01-03 10:00:00", event("1"))])
    topic.run()
    topic.send([(0, "2024-01-01 09:00:00", event("1"))])
    topic.run()
    assert topic.totals() == {"2024-01-01": (1, 0), "2024-01-03": (1, 0)}


def test_ledger_commits_after_batches_and_keeps_idle_partitions(topic):
    topic.send([(0, "2024-01-01 10:00:00", event("1"), 4), (1, "2024-01-01 10:00:00", event("1"), 8)])
    topic.run()
    topic.send([(0, "2024-01-01 10:00:01", event("1"), 5), (0, "2024-01-01 10:00:02", event("1"), 6)])
    topic.run()
    from adpulse.sources import ledger as ledgers

    pos = ledgers.group_positions(ledgers.read_ledger(topic.spark, topic.paths.ledger), "adtrack", "adtrack-report")
    assert {(r.partition, r.position) for r in pos.collect()} == {(0, 7), (1, 9)}


def test_unsafe_and_broken_records_go_to_rejects_and_still_count(topic):
    topic.send([(0, "2024-01-01 10:00:00", '{"k":"a;b","rt":"1"}'), (0, "2024-01-01 10:00:01", "{'rt':'1'}"),
                (0, "2024-01-01 10:00:02", "")])
    topic.run()
    t = stream_job.read_totals(topic.spark, topic.paths).collect()[0]
    assert (t.archived, t.rejected, t.exposure_amounts) == (0, 3, 1)
    rejects = topic.spark.read.parquet(topic.paths.rejects).select("reject_reason").collect()
    assert sorted(r.reject_reason for r in rejects) == ["empty", "malformed", "unsafe_line"]


def test_stream_totals_equal_batch_replay_whatever_the_batch_cuts(spark, small, tmp_path):
    from adpulse.plans import jobs, tables

    landing = str(tmp_path / "landing")
    tables.envelopes(spark, small).repartitionByRange(4, "timestamp").write.parquet(landing)
    stream_paths = JobPaths(str(tmp_path / "stream"))
    stream_job.run_to_end(spark, stream_envelopes(spark, landing, max_files_per_trigger=1), stream_paths)
    batch_paths = JobPaths(str(tmp_path / "batch"))
    jobs.seed_job(spark, small, batch_paths)
    batch = sorted(tuple(r) for r in jobs.replay(spark, tables.envelopes(spark, small), batch_paths).collect())
    assert sorted(tuple(r) for r in stream_job.read_totals(spark, stream_paths).collect()) == batch
    assert sorted(tuple(r) for r in archive_ops.read_lines(spark, stream_paths.archive).collect()) == sorted(
        tuple(r) for r in archive_ops.read_lines(spark, batch_paths.archive).collect()
    )


def test_copy_delivered_long_after_the_original_counts_once(topic):
    first = (0, "2024-01-01 10:00:00", event("1"), 0)
    topic.send([first])
    topic.run()
    for day in (2, 3):
        topic.send([(0, f"2024-01-0{day} 10:00:00", event("1"))])
        topic.run()
    topic.send([first])
    topic.run()
    assert topic.totals() == {f"2024-01-0{d}": (1, 0) for d in (1, 2, 3)}
    assert len(topic.archive()) == 3


def test_no_position_is_committed_when_the_archive_fails(topic):
    topic.send([(0, "2024-01-01 10:00:00", event("1"))])
    os.makedirs(topic.paths.archive)
    with open(f"{topic.paths.archive}/dt=2024-01-01", "w") as f:
        f.write("a file where the day's folder should be")
    with pytest.raises(StreamingQueryException):
        topic.run()
    with pytest.raises(AnalysisException):
        topic.spark.read.parquet(topic.paths.ledger)


def test_new_run_from_ledger_positions_adds_to_the_day(topic, tmp_path):
    topic.send([(0, f"2024-01-01 10:00:0{i}", event("1")) for i in range(5)])
    topic.run()
    later = Topic(topic.spark, str(tmp_path / "later"))
    later.paths = JobPaths(topic.paths.root, run="-2")
    later.send([(0, "2024-01-01 11:00:00", event("1"), 5)])
    settings = stream_job.JobSettings(add_to_stored=True)
    for _ in range(2):  # a restart of the new run changes nothing
        stream_job.run_to_end(topic.spark, stream_envelopes(topic.spark, later.landing), later.paths, settings)
        assert later.totals() == {"2024-01-01": (6, 0)}
        assert [r.exposure_amounts for r in topic.paths.exposure.read(topic.spark).collect()] == [6]


def test_unread_records_are_added_once_when_a_run_breaks_off(topic, small, monkeypatch):
    from adpulse.plans import jobs
    from adpulse.sources import ledger as ledgers

    spark, paths = topic.spark, topic.paths
    jobs.seed_job(spark, small, paths)
    before = {r.exposure_dt: r.exposure_amounts for r in paths.exposure.read(spark).collect()}
    env = envelopes_df(spark, [("t", 0, i, ts("2026-03-01 10:00:00"), 1, None, event("1")) for i in range(3)])

    def broken(*_args):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as m:
        m.setattr(stream_job, "commit_positions", broken)
        with pytest.raises(RuntimeError):
            jobs.add_unread(spark, env, paths, "adtrack", "new-group")
    for want in ([(3, 0)], []):  # the repeated run, then one that finds nothing unread
        got = jobs.add_unread(spark, env, paths, "adtrack", "new-group").collect()
        assert [(r.new_exposures, r.new_clicks) for r in got] == want
        after = {r.exposure_dt: r.exposure_amounts for r in paths.exposure.read(spark).collect()}
        assert after == {**before, "2026-03-01": before["2026-03-01"] + 3}
        pos = ledgers.group_positions(ledgers.read_ledger(spark, paths.ledger), "adtrack", "new-group").collect()
        assert [r.position for r in pos] == [3]


def test_positions_are_committed_while_the_job_goes_on(topic):
    class Arrivals(Event):
        """Instead of waiting, notes the positions committed so far and lets the next records arrive."""

        seen: list[dict] = []

        def wait(self, timeout=None):
            ledger = group_positions(read_ledger(topic.spark, topic.paths.ledger), "adtrack", "adtrack-report")
            self.seen.append({r.partition: r.position for r in ledger.collect()})
            if len(self.seen) == 3:
                self.set()
            topic.send([(0, f"2024-01-0{len(self.seen)} 12:00:00", event("2"))])

    topic.send([(0, "2024-01-01 10:00:00", event("1")), (1, "2024-01-01 10:00:01", event("1"))])
    stop = Arrivals()
    stream_job.run_until(stop, topic.spark, stream_envelopes(topic.spark, topic.landing), topic.paths)
    assert stop.seen == [{0: 1, 1: 1}, {0: 2, 1: 1}, {0: 3, 1: 1}]
    files = [f for _, _, names in os.walk(topic.paths.ends) for f in names if f.endswith(".parquet")]
    assert len(files) == 2
