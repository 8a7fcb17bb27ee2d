"""Every report with a SQL restatement matches it on the sf0.01 tables and on
the odd tables (nulls, repeated rows and repeated keys)."""

import os

import pytest

from gatewarden.plans import jobs, reference_sql, reports
from tests.support import assert_same, duck, rows_of_duck, rows_of_spark

# (query function, reference SQL, whether the row order is part of the result)
CASES = {
    "block_backtest": (reports.block_backtest, reference_sql.BLOCK_BACKTEST_SQL, False),
    "slow_login_guessing": (reports.slow_login_guessing, reference_sql.SLOW_LOGIN_GUESSING_SQL, False),
    "rolling_baseline": (jobs.rolling_baseline, reference_sql.ROLLING_BASELINE_SQL, False),
    "geo_threat_trend": (jobs.geo_threat_trend, reference_sql.GEO_THREAT_TREND_SQL, False),
    "reconcile_alerts": (reports.reconcile_alerts, reference_sql.RECONCILE_ALERTS_SQL, False),
    "threshold_backtest": (reports.threshold_backtest, reference_sql.THRESHOLD_BACKTEST_SQL, False),
    "register_functions": (jobs.register_functions, reference_sql.REGISTER_FUNCTIONS_SQL, False),
    "window_metrics": (reports.window_metrics, reference_sql.WINDOW_METRICS_SQL, False),
    "sliding_window_assign": (reports.sliding_window_assign, reference_sql.SLIDING_WINDOW_ASSIGN_SQL, False),
    "detect_ddos": (reports.detect_ddos, reference_sql.DETECT_DDOS_SQL, False),
    "detect_brute_force": (reports.detect_brute_force, reference_sql.DETECT_BRUTE_FORCE_SQL, False),
    "detect_endpoint_abuse": (reports.detect_endpoint_abuse, reference_sql.DETECT_ENDPOINT_ABUSE_SQL, False),
    "detect_error_spike": (reports.detect_error_spike, reference_sql.DETECT_ERROR_SPIKE_SQL, False),
    "detect_large_payload": (reports.detect_large_payload, reference_sql.DETECT_LARGE_PAYLOAD_SQL, False),
    "classify_windows": (reports.classify_windows, reference_sql.CLASSIFY_WINDOWS_SQL, False),
    "detect_alerts": (jobs.detect_alerts, reference_sql.DETECT_ALERTS_SQL, False),
    "backfill_alerts": (jobs.backfill_alerts, reference_sql.BACKFILL_ALERTS_SQL, False),
    "top_attackers": (reports.top_attackers, reference_sql.TOP_ATTACKERS_SQL, True),
    "attacker_ranking": (reports.attacker_ranking, reference_sql.ATTACKER_RANKING_SQL, True),
    "brute_force_timeline": (reports.brute_force_timeline, reference_sql.BRUTE_FORCE_TIMELINE_SQL, True),
    "brute_force_detail": (reports.brute_force_detail, reference_sql.BRUTE_FORCE_DETAIL_SQL, True),
    "hourly_distribution": (reports.hourly_distribution, reference_sql.HOURLY_DISTRIBUTION_SQL, True),
    "hourly_incidents": (reports.hourly_incidents, reference_sql.HOURLY_INCIDENTS_SQL, True),
    "daily_severity": (reports.daily_severity, reference_sql.DAILY_SEVERITY_SQL, True),
    "targeted_endpoints": (reports.targeted_endpoints, reference_sql.TARGETED_ENDPOINTS_SQL, True),
    "geo_threat_matrix": (reports.geo_threat_matrix, reference_sql.GEO_THREAT_MATRIX_SQL, True),
    "alert_window_endpoints": (reports.alert_window_endpoints, reference_sql.ALERT_WINDOW_ENDPOINTS_SQL, False),
    "incident_timeline": (reports.incident_timeline, reference_sql.INCIDENT_TIMELINE_SQL, False),
    "client_risk_profile": (reports.client_risk_profile, reference_sql.CLIENT_RISK_PROFILE_SQL, False),
    "running_totals": (reports.running_totals, reference_sql.RUNNING_TOTALS_SQL, True),
    "severity_counts": (reports.severity_counts, reference_sql.SEVERITY_COUNTS_SQL, True),
    "recent_logs": (reports.recent_logs, reference_sql.RECENT_LOGS_SQL, True),
    "recent_alerts": (reports.recent_alerts, reference_sql.RECENT_ALERTS_SQL, True),
    "request_rate_series": (reports.request_rate_series, reference_sql.REQUEST_RATE_SERIES_SQL, True),
    "attacker_summary": (reports.attacker_summary, reference_sql.ATTACKER_SUMMARY_SQL, False),
    "attacker_summary_filtered": (
        reports.attacker_summary_filtered,
        reference_sql.ATTACKER_SUMMARY_FILTERED_SQL,
        False,
    ),
    "alert_evidence": (reports.alert_evidence, reference_sql.ALERT_EVIDENCE_SQL, False),
    "large_payload_events": (reports.large_payload_events, reference_sql.LARGE_PAYLOAD_EVENTS_SQL, False),
    "partition_scan": (jobs.partition_scan, reference_sql.PARTITION_SCAN_SQL, False),
    "endpoint_health": (reports.endpoint_health, reference_sql.ENDPOINT_HEALTH_SQL, False),
    "baseline_stats": (reports.baseline_stats, reference_sql.BASELINE_STATS_SQL, False),
    "z_score": (reports.z_score, reference_sql.Z_SCORE_SQL, False),
    "rolling_z_anomaly": (reports.rolling_z_anomaly, reference_sql.ROLLING_Z_ANOMALY_SQL, False),
    "normalize_features": (reports.normalize_features, reference_sql.NORMALIZE_FEATURES_SQL, False),
    "merge_alert_updates": (jobs.merge_alert_updates, reference_sql.MERGE_ALERT_UPDATES_SQL, False),
    "duplicate_deliveries": (reports.duplicate_deliveries, reference_sql.DUPLICATE_DELIVERIES_SQL, False),
    "sql_query": (jobs.sql_query, reference_sql.SQL_QUERY_SQL, True),
    "heavy_hitter_clients": (reports.heavy_hitter_clients, reference_sql.HEAVY_HITTER_CLIENTS_SQL, False),
    "parse_messages": (reports.parse_messages, reference_sql.PARSE_MESSAGES_SQL, False),
    "event_time": (reports.event_time, reference_sql.EVENT_TIME_SQL, False),
    "validate_messages": (reports.validate_messages, reference_sql.VALIDATE_MESSAGES_SQL, False),
    "valid_events": (reports.valid_events, reference_sql.VALID_EVENTS_SQL, False),
    "invalid_events": (reports.invalid_events, reference_sql.INVALID_EVENTS_SQL, False),
    "dead_letters": (reports.dead_letters, reference_sql.DEAD_LETTERS_SQL, False),
    "partition_date": (reports.partition_date, reference_sql.PARTITION_DATE_SQL, False),
    "dead_letter_summary": (reports.dead_letter_summary, reference_sql.DEAD_LETTER_SUMMARY_SQL, False),
    "ingest_raw_logs": (jobs.ingest_raw_logs, reference_sql.INGEST_RAW_LOGS_SQL, False),
    "detect_message_alerts": (jobs.detect_message_alerts, reference_sql.DETECT_MESSAGE_ALERTS_SQL, False),
    "message_top_attackers": (reports.message_top_attackers, reference_sql.MESSAGE_TOP_ATTACKERS_SQL, True),
    "distributed_login_failures": (
        reports.distributed_login_failures,
        reference_sql.DISTRIBUTED_LOGIN_FAILURES_SQL,
        False,
    ),
    "endpoint_error_spikes": (reports.endpoint_error_spikes, reference_sql.ENDPOINT_ERROR_SPIKES_SQL, False),
    "client_sessions": (reports.client_sessions, reference_sql.CLIENT_SESSIONS_SQL, False),
    "session_alerts": (reports.session_alerts, reference_sql.SESSION_ALERTS_SQL, False),
    "unusual_sequences": (reports.unusual_sequences, reference_sql.UNUSUAL_SEQUENCES_SQL, False),
    "repair_log_partitions": (jobs.repair_log_partitions, reference_sql.REPAIR_LOG_PARTITIONS_SQL, False),
    "register_tables": (jobs.register_tables, reference_sql.REGISTER_TABLES_SQL, False),
    "baseline_drift": (reports.baseline_drift, reference_sql.BASELINE_DRIFT_SQL, False),
    "stream_running_totals": (jobs.stream_running_totals, reference_sql.STREAM_RUNNING_TOTALS_SQL, True),
    "stream_ingest_raw_logs": (jobs.stream_ingest_raw_logs, reference_sql.STREAM_INGEST_RAW_LOGS_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"{folder} not present")
    fn, sql, ordered = CASES[name]
    got = rows_of_spark(fn(spark, tables))
    want = rows_of_duck(duck(tables), sql)
    assert_same(got, want, ordered)
