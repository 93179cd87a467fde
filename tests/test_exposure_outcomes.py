"""Live outcomes of exposures: late records, restarts and the cutting of the stream don't change them."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from adpulse.plans import tables
from adpulse.sources.envelopes import stream_envelopes
from adpulse.streaming import outcomes
from tests.helpers import envelopes_df, rows, ts


def record(offset: int, when: str, rt: str) -> tuple:
    # A tracking payload made up for the test.
    return ("ad_track", 0, offset, ts(when), 1, None, json.dumps({"k": "c1", "rt": rt, "m5": "device-0000001"}))


def test_a_late_exposure_takes_over_the_click(spark, tmp_path):
    landing, paths = str(tmp_path / "landing"), outcomes.OutcomePaths(str(tmp_path / "job"))

    def arrive(*records: tuple) -> dict:
        envelopes_df(spark, list(records)).write.mode("append").parquet(landing)
        outcomes.run_to_end(spark, stream_envelopes(spark, landing), paths)
        return {r.offset: (r.clicks, r.seconds_to_click) for r in outcomes.read_outcomes(spark, paths).collect()}

    first, click = record(0, "2026-03-02 23:00:00", "1"), record(1, "2026-03-03 22:00:00", "2")
    assert arrive(first) == {0: (0, None)}
    assert arrive(click, first) == {0: (1, 82800.0)}
    assert arrive(record(2, "2026-03-10 00:00:00", "1")) == {0: (1, 82800.0), 2: (0, None)}
    assert arrive(record(3, "2026-03-03 21:00:00", "1"))[0] == (0, None)
    assert arrive(record(4, "2026-03-03 21:30:00", "2"))[3] == (2, 1800.0)


def test_outcomes_do_not_depend_on_how_the_stream_is_cut(spark, small, tmp_path):
    landing = str(tmp_path / "landing")
    tables.envelopes(spark, small).repartition(3, F.xxhash64("offset")).write.parquet(landing)
    found = []
    for files in (1, 3):
        paths = outcomes.OutcomePaths(str(tmp_path / f"job{files}"))
        outcomes.run_to_end(spark, stream_envelopes(spark, landing, max_files_per_trigger=files), paths)
        found.append(rows(outcomes.read_outcomes(spark, paths)))
    assert found[0] and found[0] == found[1]


def test_outcomes_read_the_touches_once(spark, small, tmp_path):
    outcomes.touches(tables.envelopes(spark, small)).write.parquet(str(tmp_path / "touches"))
    stored = spark.read.parquet(str(tmp_path / "touches")).where("campaign is not null and device_key is not null")
    found = outcomes.outcomes(stored)
    assert found.collect()
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1


def test_clicks_count_only_for_exposures_with_a_whole_position(spark):
    touches = [
        ("t", 0, 0, ts("2026-03-02 10:00:00"), "1", "c1", "d1", "2026-03-02"),
        ("t", 0, 1, ts("2026-03-02 10:00:00"), "1", "c1", "d1", "2026-03-02"),
        ("t", 0, 2, ts("2026-03-02 10:00:00"), "2", "c1", "d1", "2026-03-02"),
        ("t", 0, None, ts("2026-03-02 23:59:59"), "1", "c1", "d2", "2026-03-02"),
        ("t", 0, 3, ts("2026-03-03 00:00:01"), "2", "c1", "d2", "2026-03-03"),
    ]
    found = outcomes.outcomes(spark.createDataFrame(touches, outcomes.TOUCH_SCHEMA)).collect()
    assert {(r.offset, r.clicks, r.seconds_to_click, r.dt) for r in found} == {
        (0, 0, None, "2026-03-02"), (1, 1, 0.0, "2026-03-02"), (None, 0, None, "2026-03-02")
    }
