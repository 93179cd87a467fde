"""Writers: appends keep files, compaction keeps lines, upserts and reruns are idempotent."""

from __future__ import annotations

import glob
import gzip
import os
from collections import Counter

from pyspark.sql import functions as F

from adpulse.operators import archive, reports
from adpulse.plans import jobs, tables
from adpulse.streaming.job import JobPaths, read_totals


def files_under(root: str) -> dict[str, float]:
    return {p: os.path.getmtime(p) for p in glob.glob(f"{root}/dt=*/part-*")}


def test_append_adds_files_and_leaves_existing_ones(spark, tmp_path):
    root = str(tmp_path / "archive")
    first = spark.createDataFrame([("2024-01-01", "a;1"), ("2024-01-02", "b;2")], "dt string, value string")
    archive.write_lines(first, root)
    before = files_under(root)
    archive.write_lines(spark.createDataFrame([("2024-01-01", "a;1")], "dt string, value string"), root)
    after = files_under(root)
    assert all(after[p] == t for p, t in before.items())
    got = Counter((r.dt, r.value) for r in archive.read_lines(spark, root).collect())
    assert got == Counter({("2024-01-01", "a;1"): 2, ("2024-01-02", "b;2"): 1})


def test_compressed_archive_has_only_gzip_files(spark, tmp_path):
    root = str(tmp_path / "archive")
    archive.write_lines(spark.createDataFrame([("2024-01-01", "a;1")], "dt string, value string"), root, compression="gzip")
    files = list(files_under(root))
    assert files and all(f.endswith(".gz") for f in files)
    with gzip.open(files[0], "rt") as f:
        assert f.read() == "a;1\n"


def test_compaction_keeps_every_line_in_one_file_per_day(spark, small, tmp_path):
    lines = tables.archive_lines(spark, small)
    dst = str(tmp_path / "compact")
    archive.compact(lines, dst, 1)
    back = archive.read_archive_folder(spark, dst)
    assert Counter((r.dt, r.value) for r in back.collect()) == Counter(
        (r.dt, r.value) for r in lines.select("dt", "value").collect()
    )
    files = back.groupBy("dt").agg(F.count_distinct("file_name").alias("n")).collect()
    assert {r.n for r in files} == {1}


def test_upsert_replaces_days_keeps_others_and_replays_cleanly(spark, tmp_path):
    t = reports.exposure_table(str(tmp_path / "exposure_daily"))
    cols = "exposure_dt string, exposure_amounts long, create_time timestamp, update_time timestamp"
    import datetime as dt

    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    t.initialise(spark.createDataFrame([("2024-01-01", 5, now, now), ("2024-01-02", 7, now, now)], cols))
    new = spark.createDataFrame([("2024-01-02", 9, now, now), ("2024-01-03", 1, now, now)], cols)
    t.upsert(new)
    once = sorted((r.exposure_dt, r.exposure_amounts) for r in t.read(spark).collect())
    t.upsert(new)
    twice = sorted((r.exposure_dt, r.exposure_amounts) for r in t.read(spark).collect())
    assert once == twice == [("2024-01-01", 5), ("2024-01-02", 9), ("2024-01-03", 1)]


def test_batch_replay_twice_leaves_outputs_as_after_one_run(spark, small, tmp_path):
    paths = JobPaths(str(tmp_path / "job"))
    jobs.seed_job(spark, small, paths)
    env = tables.envelopes(spark, small)
    jobs.replay(spark, env, paths)

    def snapshot():
        return (
            Counter(tuple(r) for r in archive.read_lines(spark, paths.archive).collect()),
            Counter(tuple(r) for r in spark.read.parquet(paths.rejects).collect()),
            sorted(tuple(r) for r in read_totals(spark, paths).collect()),
            sorted(tuple(r) for r in paths.exposure.read(spark).collect()),
            sorted(tuple(r) for r in paths.click.read(spark).collect()),
            spark.read.parquet(paths.ledger).count(),
        )

    first = snapshot()
    jobs.replay(spark, env, paths)
    assert snapshot() == first


def test_rebuilt_days_replace_only_chosen_days(spark, tmp_path):
    root = str(tmp_path / "archive")
    old = spark.createDataFrame(
        [("2024-01-01", "old1"), ("2024-01-02", "old2"), ("2024-01-02", "old2b")], "dt string, value string"
    )
    archive.write_lines(old, root)
    archive.write_lines(spark.createDataFrame([("2024-01-02", "new2")], "dt string, value string"), root,
                        "overwrite", days_only=True)
    got = sorted((r.dt, r.value) for r in archive.read_lines(spark, root).collect())
    assert got == [("2024-01-01", "old1"), ("2024-01-02", "new2")]


def test_rebuild_clears_a_chosen_day_without_safe_lines(spark, tmp_path):
    from adpulse.plans.archive import rebuild_days
    from tests.helpers import envelopes_df, ts

    root = str(tmp_path / "archive" / "lines")
    old = spark.createDataFrame([("2024-01-01", "old1"), ("2024-01-02", "old2")], "dt string, value string")
    archive.write_lines(old, root)
    # Records made up for the test: one safe exposure on the 1st, only a broken payload on the 2nd.
    env = envelopes_df(spark, [
        ("t", 0, 0, ts("2024-01-01 10:00:00"), 1, None, '{"rt":"1"}'),
        ("t", 0, 1, ts("2024-01-02 10:00:00"), 1, None, "{broken"),
    ])
    days = spark.createDataFrame([("2024-01-01",), ("2024-01-02",)], "dt string")
    rebuild_days(env, root, days)
    rebuild_days(env, root, days)
    got = sorted((r.dt, r.value) for r in archive.read_lines(spark, root).collect())
    assert got == [("2024-01-01", "\\N;\\N;\\N;1;\\N;\\N;\\N;\\N;\\N;\\N;\\N;\\N;feed")]


def test_backfill_upserts_archive_recounts_and_keeps_other_days(spark, small):
    from adpulse.plans import archive as archive_plans

    merged = {(r.dt, r.rt): r for r in jobs.report_backfill_from_archive(spark, small).collect()}
    recount = archive_plans.archive_daily_totals(spark, small).collect()
    new = {}
    for r in recount:
        if r.exposure_amounts:
            new[(r.dt, "1")] = r.exposure_amounts
        if r.click_amounts:
            new[(r.dt, "2")] = r.click_amounts
    stored = {
        (r.dt, r.rt): r
        for r in reports.as_long_form(tables.table(spark, small, "exposure_daily"),
                                      tables.table(spark, small, "click_daily")).collect()
    }
    assert set(merged) == set(new) | set(stored)
    for key, row in merged.items():
        if key in new:
            assert row.total == new[key]
        else:
            assert tuple(row) == tuple(stored[key])


def test_quarantine_run_logs_accepted_and_rejected_counts(spark, odd, tmp_path):
    from adpulse.operators import rejects

    env = tables.envelopes(spark, odd)
    root = str(tmp_path / "q")
    got = rejects.write_rejects(spark, env, f"{root}/rejects", f"{root}/runs", f"{root}/stage")
    log = spark.read.parquet(f"{root}/runs").collect()
    assert len(log) == 1
    total = env.select("topic", "partition", "offset").distinct().count()
    assert log[0].records == total == log[0].accepted + log[0].rejected
    assert log[0].rejected == got.count()


def test_compaction_into_several_files_keeps_every_line(spark, small, tmp_path):
    lines = tables.archive_lines(spark, small)
    dst = str(tmp_path / "compact3")
    archive.compact(lines, dst, 3)
    back = archive.read_archive_folder(spark, dst)
    assert Counter((r.dt, r.value) for r in back.collect()) == Counter(
        (r.dt, r.value) for r in lines.select("dt", "value").collect()
    )
    per_day = lines.groupBy("dt").count().collect()
    files = {r.dt: r.n for r in back.groupBy("dt").agg(F.count_distinct("file_name").alias("n")).collect()}
    for r in per_day:
        assert 1 <= files[r.dt] <= 3
        if r["count"] >= 10:
            assert files[r.dt] == 3
