"""Physical plans: one parse per record, no Python in the hot path, pruned scans."""

from __future__ import annotations

from adpulse.plans import counts, devices


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_parses_each_payload_once_without_python(spark, small):
    plan = plan_text(counts.daily_totals(spark, small))
    assert plan.count("from_json(") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # The scan reads only the columns the count needs.
    assert "key:" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_flagship_has_one_wide_shuffle_and_partial_aggregation(spark, small):
    df = counts.daily_totals(spark, small)
    plan = plan_text(df)
    assert "HashAggregate" in plan
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # Dedup by position and the per-day count.
    assert final.count("Exchange hashpartitioning") <= 2


def test_device_jobs_stay_in_the_jvm(spark, small):
    plan = plan_text(devices.click_attribution(spark, small))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_building_a_plan_runs_no_job(spark, small):
    spark.sparkContext.setJobGroup("plan-only", "building a plan")
    try:
        counts.daily_totals(spark, small)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("plan-only")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
