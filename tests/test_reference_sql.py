"""Every job with reference SQL returns exactly what the SQL states, on clean and odd tables."""

from __future__ import annotations

import pytest

from adpulse.plans import archive, audiences, campaigns, counts, devices, events, history, identity, jobs, persons, repair, topic
from tests.helpers import assert_same

CASES = {
    "json_decode": (events.json_decode, events.JSON_DECODE_SQL),
    "blank_to_null": (events.blank_to_null, events.BLANK_TO_NULL_SQL),
    "source_tag": (events.source_tag, events.SOURCE_TAG_SQL),
    "delimited_encode": (events.delimited_encode, events.DELIMITED_ENCODE_SQL),
    "exposure_filter": (events.exposure_filter, events.EXPOSURE_FILTER_SQL),
    "click_filter": (events.click_filter, events.CLICK_FILTER_SQL),
    "day_stamp": (events.day_stamp, events.DAY_STAMP_SQL),
    "device_id_normalize": (events.device_id_normalize, events.DEVICE_ID_NORMALIZE_SQL),
    "reject_quarantine": (events.reject_quarantine, events.REJECT_QUARANTINE_SQL),
    "daily_reject_counts": (events.daily_reject_counts, events.DAILY_REJECT_COUNTS_SQL),
    "daily_totals": (counts.daily_totals, counts.DAILY_TOTALS_SQL),
    "daily_totals_local_tz": (counts.daily_totals_local_tz, counts.DAILY_TOTALS_LOCAL_TZ_SQL),
    "daily_totals_by_report_time": (counts.daily_totals_by_report_time, counts.DAILY_TOTALS_BY_REPORT_TIME_SQL),
    "batch_counts": (counts.batch_counts, counts.BATCH_COUNTS_SQL),
    "running_exposures": (counts.running_exposures, counts.RUNNING_EXPOSURES_SQL),
    "running_clicks": (counts.running_clicks, counts.RUNNING_CLICKS_SQL),
    "exposure_report": (counts.exposure_report, counts.EXPOSURE_REPORT_SQL),
    "click_report": (counts.click_report, counts.CLICK_REPORT_SQL),
    "hourly_totals": (counts.hourly_totals, counts.HOURLY_TOTALS_SQL),
    "sliding_window_counts": (counts.sliding_window_counts, counts.SLIDING_WINDOW_COUNTS_SQL),
    "campaign_daily_counts": (counts.campaign_daily_counts, counts.CAMPAIGN_DAILY_COUNTS_SQL),
    "channel_daily_counts": (counts.channel_daily_counts, counts.CHANNEL_DAILY_COUNTS_SQL),
    "campaign_ctr": (counts.campaign_ctr, counts.CAMPAIGN_CTR_SQL),
    "top_campaigns_daily": (counts.top_campaigns_daily, counts.TOP_CAMPAIGNS_DAILY_SQL),
    "rollup_day_channel_campaign": (counts.rollup_day_channel_campaign, counts.ROLLUP_DAY_CHANNEL_CAMPAIGN_SQL),
    "retry_dedup": (counts.retry_dedup, counts.RETRY_DEDUP_SQL),
    "daily_totals_dedup": (counts.daily_totals_dedup, counts.DAILY_TOTALS_DEDUP_SQL),
    "ip_burst_detection": (counts.ip_burst_detection, counts.IP_BURST_DETECTION_SQL),
    "rt_value_profile": (counts.rt_value_profile, counts.RT_VALUE_PROFILE_SQL),
    "daily_unique_devices": (devices.daily_unique_devices, devices.DAILY_UNIQUE_DEVICES_SQL),
    "campaign_unique_devices": (devices.campaign_unique_devices, devices.CAMPAIGN_UNIQUE_DEVICES_SQL),
    "frequency_distribution": (devices.frequency_distribution, devices.FREQUENCY_DISTRIBUTION_SQL),
    "new_devices_daily": (devices.new_devices_daily, devices.NEW_DEVICES_DAILY_SQL),
    "click_attribution": (devices.click_attribution, devices.CLICK_ATTRIBUTION_SQL),
    "device_type_daily_counts": (devices.device_type_daily_counts, devices.DEVICE_TYPE_DAILY_COUNTS_SQL),
    "position_dedup": (topic.position_dedup, topic.POSITION_DEDUP_SQL),
    "partition_profile": (topic.partition_profile, topic.PARTITION_PROFILE_SQL),
    "partition_skew_daily": (topic.partition_skew_daily, topic.PARTITION_SKEW_DAILY_SQL),
    "offset_gaps": (topic.offset_gaps, topic.OFFSET_GAPS_SQL),
    "late_records": (topic.late_records, topic.LATE_RECORDS_SQL),
    "key_payload_mismatch": (topic.key_payload_mismatch, topic.KEY_PAYLOAD_MISMATCH_SQL),
    "unknown_fields_audit": (topic.unknown_fields_audit, topic.UNKNOWN_FIELDS_AUDIT_SQL),
    "field_quality_profile": (topic.field_quality_profile, topic.FIELD_QUALITY_PROFILE_SQL),
    "report_time_parse": (topic.report_time_parse, topic.REPORT_TIME_PARSE_SQL),
    "ledger_latest": (topic.ledger_latest, topic.LEDGER_LATEST_SQL),
    "ledger_regressions": (topic.ledger_regressions, topic.LEDGER_REGRESSIONS_SQL),
    "consumer_lag": (topic.consumer_lag, topic.CONSUMER_LAG_SQL),
    "consumer_staleness": (topic.consumer_staleness, topic.CONSUMER_STALENESS_SQL),
    "offset_resume": (topic.offset_resume, topic.OFFSET_RESUME_SQL),
    "offset_ledger": (topic.offset_ledger, topic.OFFSET_LEDGER_SQL),
    "delimited_decode": (archive.delimited_decode, archive.DELIMITED_DECODE_SQL),
    "archive_daily_totals": (archive.archive_daily_totals, archive.ARCHIVE_DAILY_TOTALS_SQL),
    "archive_line_audit": (archive.archive_line_audit, archive.ARCHIVE_LINE_AUDIT_SQL),
    "archive_dedup": (archive.archive_dedup, archive.ARCHIVE_DEDUP_SQL),
    "archive_misfiled": (archive.archive_misfiled, archive.ARCHIVE_MISFILED_SQL),
    "archive_append": (archive.archive_append, archive.ARCHIVE_APPEND_SQL),
    "archive_compressed": (archive.archive_compressed, archive.ARCHIVE_COMPRESSED_SQL),
    "archive_compact": (archive.archive_compact, archive.ARCHIVE_COMPACT_SQL),
    "archive_rebuild_days": (archive.archive_rebuild_days, archive.ARCHIVE_REBUILD_DAYS_SQL),
    "identity_enrich": (identity.identity_enrich, identity.IDENTITY_ENRICH_SQL),
    "identity_coverage_daily": (identity.identity_coverage_daily, identity.IDENTITY_COVERAGE_DAILY_SQL),
    "person_daily_reach": (identity.person_daily_reach, identity.PERSON_DAILY_REACH_SQL),
    "identity_link_conflicts": (identity.identity_link_conflicts, identity.IDENTITY_LINK_CONFLICTS_SQL),
    "identity_components": (identity.identity_components, identity.IDENTITY_COMPONENTS_SQL),
    "identity_link_discovery": (identity.identity_link_discovery, identity.IDENTITY_LINK_DISCOVERY_SQL),
    "stream_source": (jobs.stream_source, jobs.STREAM_SOURCE_SQL),
    "tracking_stream_job": (jobs.tracking_stream_job, jobs.TRACKING_JOB_SQL),
    "tracking_batch_replay": (jobs.tracking_batch_replay, jobs.TRACKING_JOB_SQL),
    "stream_pipeline": (jobs.stream_pipeline, jobs.STREAM_PIPELINE_SQL),
    "live_exposure_outcomes": (jobs.live_exposure_outcomes, jobs.LIVE_EXPOSURE_OUTCOMES_SQL),
    "report_upsert": (jobs.report_upsert, jobs.REPORT_UPSERT_SQL),
    "report_reconcile": (jobs.report_reconcile, jobs.REPORT_RECONCILE_SQL),
    "incremental_ledger_run": (jobs.incremental_ledger_run, jobs.INCREMENTAL_LEDGER_RUN_SQL),
    "device_sessions": (audiences.device_sessions, audiences.DEVICE_SESSIONS_SQL),
    "retargeting_audience": (audiences.retargeting_audience, audiences.RETARGETING_AUDIENCE_SQL),
    "lookalike_audience": (audiences.lookalike_audience, audiences.LOOKALIKE_AUDIENCE_SQL),
    "campaign_audience_overlap": (audiences.campaign_audience_overlap, audiences.CAMPAIGN_AUDIENCE_OVERLAP_SQL),
    "billable_traffic_report": (audiences.billable_traffic_report, audiences.BILLABLE_TRAFFIC_REPORT_SQL),
    "campaign_master_build": (campaigns.campaign_master_build, campaigns.CAMPAIGN_MASTER_BUILD_SQL),
    "reject_repair_replay": (repair.reject_repair_replay, repair.REJECT_REPAIR_REPLAY_SQL),
    "person_profiles": (persons.person_profiles, persons.PERSON_PROFILES_SQL),
    "person_erasure": (persons.person_erasure, persons.PERSON_ERASURE_SQL),
    "event_history_build": (history.event_history_build, history.EVENT_HISTORY_BUILD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_small_tables(spark, small, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, small), small, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd), odd, sql)


@pytest.mark.parametrize(
    "name", ["daily_totals", "day_stamp", "hourly_totals", "report_time_parse", "exposure_report", "archive_misfiled"]
)
def test_results_do_not_depend_on_the_session_time_zone(spark, small, name):
    fn, sql = CASES[name]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(fn(spark, small), small, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
