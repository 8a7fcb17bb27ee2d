"""Reports over a folder of stored tables.

Each function takes (spark, tables_dir), where the folder holds
`gateway_messages`, `raw_api_logs`, `threat_alerts` and `baseline_windows` as
Parquet, and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewarden.operators import baseline as stats
from gatewarden.operators import forensics, forest, ingest, monitoring, patterns, reviews, rules, traffic, windows
from gatewarden.session import configure
from gatewarden.settings import DEFAULTS, DetectorSettings
from gatewarden.sources.tables import TableSet


def _tables(spark: SparkSession, tables_dir: str) -> TableSet:
    configure(spark)
    return TableSet(tables_dir)


# Parsing and validation of broker records.


def prepared_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broker record parsed, timed and flagged, with its arrival time and raw text."""
    return ingest.prepare(_tables(spark, tables_dir).messages(spark), keep=("msg_id", "arrival_ts"))


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten wire fields of each broker record's JSON value, keyed by msg_id."""
    msgs = _tables(spark, tables_dir).messages(spark)
    return ingest.parse_messages(msgs).drop("_payload")


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's timestamp text and the UTC instant it names (null if not ISO-8601)."""
    msgs = _tables(spark, tables_dir).messages(spark)
    return ingest.with_event_time(ingest.parse_messages(msgs)).select("msg_id", "timestamp", "event_timestamp")


def validate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each record has a client IP, an endpoint and an event time."""
    return prepared_messages(spark, tables_dir).select("msg_id", "is_valid")


def valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records as request events with their event time."""
    return ingest.valid_events(prepared_messages(spark, tables_dir)).drop("arrival_ts")


def invalid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that failed validation, with their parsed fields and the false flag."""
    return ingest.invalid_events(prepared_messages(spark, tables_dir)).drop("arrival_ts")


def dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records with raw text, arrival time and first failure reason."""
    messages = _tables(spark, tables_dir).messages(spark)
    prepared = ingest.prepare(messages, keep=("msg_id", "arrival_ts"), fields=ingest.VALIDATION_FIELDS)
    return ingest.dead_letters(prepared, keep=("msg_id",))


def partition_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The UTC day partition of each valid event."""
    valid = valid_events(spark, tables_dir)
    return ingest.partition_date(valid).select("msg_id", "event_timestamp", "dt")


def message_alerts(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Alerts of the valid broker records (parse, validate, window, classify),
    without writing them. Only the six wire fields detection uses are parsed."""
    messages = _tables(spark, tables_dir).messages(spark)
    valid = ingest.valid_events(ingest.prepare(messages, fields=ingest.DETECTION_FIELDS, payload=False))
    metrics = windows.window_metrics(valid, settings)
    return rules.alerts(rules.classify_windows(metrics, settings))


def message_top_attackers(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n hardest attackers found in the broker records: client and attack
    type pairs with the greatest summed window requests among fresh alerts."""
    return forensics.top_attackers(message_alerts(spark, tables_dir), n)


def attack_counts(classified: DataFrame) -> DataFrame:
    """Classified windows per attack type, NONE included."""
    return classified.groupBy("attack_type").agg(F.count(F.lit(1)).alias("windows"))


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters per day of arrival and rejection reason."""
    return traffic.dead_letter_summary(dead_letters(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records delivered more than once, by byte-exact key and value."""
    return traffic.duplicate_deliveries(_tables(spark, tables_dir).messages(spark))


def heavy_hitter_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message keys carrying more than one percent of all keyed records."""
    return traffic.heavy_hitter_clients(_tables(spark, tables_dir).messages(spark))


# Windows, rules and classification over the stored request log.


def window_metrics(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Five traffic measures per client for every sliding window of the request log."""
    return windows.window_metrics(_tables(spark, tables_dir).raw_logs(spark), settings)


def sliding_window_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored request in each of the six sliding windows containing it."""
    return windows.sliding_window_assign(_tables(spark, tables_dir).raw_logs(spark))


def _detect(flag: str):
    def run(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS) -> DataFrame:
        return rules.detect(window_metrics(spark, tables_dir, settings), flag, settings)

    run.__name__ = flag.replace("is_", "detect_")
    run.__doc__ = f"(window_start, client_ip, {flag}) over the stored request log."
    return run


detect_ddos = _detect("is_ddos")
detect_brute_force = _detect("is_brute_force")
detect_endpoint_abuse = _detect("is_endpoint_abuse")
detect_error_spike = _detect("is_error_spike")
detect_large_payload = _detect("is_large_payload")


def classify_windows(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Every window of the request log with its attack type, severity and rule score."""
    return rules.classify_windows(window_metrics(spark, tables_dir, settings), settings)


def log_alerts(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Alerts computed from the stored request log (not yet written)."""
    return rules.alerts(classify_windows(spark, tables_dir, settings))


# Forensics over the alert archive.


def top_attackers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five client and attack-type pairs with the most summed window requests."""
    return forensics.top_attackers(_tables(spark, tables_dir).alerts(spark))


def attacker_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client and attack-type pair by summed window requests."""
    return forensics.attacker_ranking(_tables(spark, tables_dir).alerts(spark))


def brute_force_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brute-force alerts with more than ten failed logins, newest first."""
    return forensics.brute_force_timeline(_tables(spark, tables_dir).alerts(spark))


def brute_force_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All brute-force alerts with failed logins and scores, newest first."""
    return forensics.brute_force_detail(_tables(spark, tables_dir).alerts(spark))


def hourly_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert rows per UTC hour of day and attack type."""
    return forensics.hourly_distribution(_tables(spark, tables_dir).alerts(spark))


def hourly_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly alert distribution under the operations guide's column names."""
    return forensics.hourly_incidents(_tables(spark, tables_dir).alerts(spark))


def daily_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert rows and impacted requests per stored day and severity."""
    return forensics.daily_severity(_tables(spark, tables_dir).alerts(spark))


def targeted_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoints used by flooding or abusive clients, weighted by alert volume."""
    t = _tables(spark, tables_dir)
    return forensics.targeted_endpoints(t.alerts(spark), t.raw_logs(spark))


def geo_threat_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct alerted clients per request country and attack type."""
    t = _tables(spark, tables_dir)
    return forensics.geo_threat_matrix(t.alerts(spark), t.raw_logs(spark))


def alert_window_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flood or abuse alert window, the client's requests per endpoint inside it."""
    t = _tables(spark, tables_dir)
    return forensics.alert_window_endpoints(t.alerts(spark), t.raw_logs(spark))


def incident_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's overlapping alert windows of one type merged into incidents."""
    return forensics.incident_timeline(_tables(spark, tables_dir).alerts(spark))


def client_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per client: traffic, failures and the alerts raised against it."""
    t = _tables(spark, tables_dir)
    return forensics.client_risk_profile(t.raw_logs(spark), t.alerts(spark))


# Monitoring views.


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests logged and alert rows stored."""
    t = _tables(spark, tables_dir)
    return monitoring.running_totals(t.raw_logs(spark), t.alerts(spark))


def severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert rows per severity level, all four levels present."""
    return monitoring.severity_counts(_tables(spark, tables_dir).alerts(spark))


def recent_logs(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The newest requests in display form."""
    return monitoring.recent_logs(_tables(spark, tables_dir).raw_logs(spark), n)


def recent_alerts(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The newest alerts with evidence text."""
    return monitoring.recent_alerts(_tables(spark, tables_dir).alerts(spark), n)


def request_rate_series(spark: SparkSession, tables_dir: str, n: int = 12) -> DataFrame:
    """Request counts of the latest twelve 10-second buckets, oldest first."""
    return monitoring.request_rate_series(_tables(spark, tables_dir).raw_logs(spark), n)


def attacker_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client, attack type and severity: alert rows, volume and first sighting."""
    return monitoring.attacker_summary(_tables(spark, tables_dir).alerts(spark))


def attacker_summary_filtered(
    spark: SparkSession,
    tables_dir: str,
    severities: tuple[str, ...] | None = ("CRITICAL", "HIGH"),
    attack_types: tuple[str, ...] | None = None,
) -> DataFrame:
    """The attacker summary restricted to chosen severities or attack types."""
    return monitoring.attacker_summary_filtered(_tables(spark, tables_dir).alerts(spark), severities, attack_types)


def alert_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert row with the evidence text of its attack type."""
    return monitoring.alert_evidence(_tables(spark, tables_dir).alerts(spark))


def large_payload_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single requests whose response exceeded the payload threshold."""
    return monitoring.large_payload_events(_tables(spark, tables_dir).raw_logs(spark))


# Traffic health.


def endpoint_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly requests, 5xx share, mean latency and bytes per endpoint."""
    return traffic.endpoint_health(_tables(spark, tables_dir).raw_logs(spark))


def endpoint_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per endpoint."""
    return traffic.endpoint_latency_quantiles(_tables(spark, tables_dir).raw_logs(spark))


def daily_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and approximate distinct clients per UTC day."""
    return traffic.daily_distinct_clients(_tables(spark, tables_dir).raw_logs(spark))


# Patterns beyond the per-client window rules.


def distributed_login_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows of credential guessing spread over many addresses on one endpoint."""
    return patterns.distributed_login_failures(_tables(spark, tables_dir).raw_logs(spark))


def endpoint_error_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows in which an endpoint's 5xx share over all clients exceeds the rate."""
    return patterns.endpoint_error_spikes(_tables(spark, tables_dir).raw_logs(spark))


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's requests split into sessions at idle gaps over five minutes."""
    return patterns.client_sessions(_tables(spark, tables_dir).raw_logs(spark))


def session_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client session of the request log with the alerts it raised."""
    logs = _tables(spark, tables_dir).raw_logs(spark)
    return patterns.session_alerts(logs, log_alerts(spark, tables_dir))


def unusual_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client session of the request log with how unusual its order of endpoints is."""
    return patterns.unusual_sequences(_tables(spark, tables_dir).raw_logs(spark))


def baseline_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's mean window requests against its quiet-week baseline."""
    t = _tables(spark, tables_dir)
    return patterns.baseline_drift(windows.window_metrics(t.raw_logs(spark)), stats.baseline_stats(t.baseline(spark)))


# Statistics and the isolation forest.


def baseline_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-client mean and sample deviation of window requests in the quiet week."""
    return stats.baseline_stats(_tables(spark, tables_dir).baseline(spark))


def z_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window's request count against its client's quiet-week baseline."""
    t = _tables(spark, tables_dir)
    return stats.z_score(windows.window_metrics(t.raw_logs(spark)), stats.baseline_stats(t.baseline(spark)))


def rolling_z_anomaly(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Windows far above the client's previous thirty windows."""
    return stats.rolling_z_anomaly(window_metrics(spark, tables_dir, settings), settings)


def normalize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window's five measures scaled to the quiet-week ranges."""
    t = _tables(spark, tables_dir)
    return stats.normalize_features(windows.window_metrics(t.raw_logs(spark)), stats.feature_ranges(t.baseline(spark)))


def trained_forest(
    spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS, model_path: str | None = None
) -> forest.ForestArrays:
    """The forest stored at `model_path` (see `jobs.iforest_fit`), or one
    trained now on the folder's baseline when no path is given."""
    if model_path:
        return forest.load_forest(forest.read_model(spark, model_path))
    model = forest.fit_forest(_tables(spark, tables_dir).baseline(spark), settings)
    return forest.load_forest(model)


def iforest_score(
    spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS, model_path: str | None = None
) -> DataFrame:
    """Every window scored by an isolation forest of the quiet week."""
    trained = trained_forest(spark, tables_dir, settings, model_path)
    return forest.score_windows(window_metrics(spark, tables_dir, settings), trained)


def iforest_decision(
    spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS, model_path: str | None = None
) -> DataFrame:
    """Forest scores with the alert-style score and the anomaly verdict."""
    return forest.decide(iforest_score(spark, tables_dir, settings, model_path), settings)


def iforest_contamination_cut(
    spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS, model_path: str | None = None
) -> DataFrame:
    """Windows above the forest-score quantile of the expected anomaly share."""
    t = _tables(spark, tables_dir)
    trained = trained_forest(spark, tables_dir, settings, model_path)
    scored = forest.score_windows(window_metrics(spark, tables_dir, settings), trained)
    return forest.flag_by_cut(scored, forest.contamination_cut(t.baseline(spark), trained, settings))


def hybrid_classify(
    spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS, model_path: str | None = None
) -> DataFrame:
    """Windows classified by rules, then the forest, then the rolling z-score."""
    from gatewarden.operators.hybrid import hybrid_classify as classify

    trained = trained_forest(spark, tables_dir, settings, model_path)
    return classify(window_metrics(spark, tables_dir, settings), trained, settings)


def alert_precision_by_type(
    spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS, model_path: str | None = None
) -> DataFrame:
    """Per attack type, the share of rule alerts that the forest or the rolling z-score confirms."""
    from gatewarden.operators.hybrid import alert_agreement

    trained = trained_forest(spark, tables_dir, settings, model_path)
    return alert_agreement(window_metrics(spark, tables_dir, settings), trained, settings)


def reconcile_alerts(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """The live detector's alert archive compared with alerts recomputed from the request log."""
    recomputed = rules.alerts(classify_windows(spark, tables_dir, settings))
    return reviews.reconcile_alerts(_tables(spark, tables_dir).alerts(spark), recomputed)


def threshold_backtest(spark: SparkSession, tables_dir: str, factors: tuple[float, ...] = (0.5, 1.0, 2.0)) -> DataFrame:
    """How many windows and clients each rule would flag at looser and stricter thresholds."""
    return reviews.threshold_backtest(window_metrics(spark, tables_dir), factors)


def block_backtest(spark: SparkSession, tables_dir: str, minutes: float = 60) -> DataFrame:
    """What blocking every alerted client for an hour would have stopped."""
    t = _tables(spark, tables_dir)
    return reviews.block_backtest(t.alerts(spark), t.raw_logs(spark), minutes)


def slow_login_guessing(spark: SparkSession, tables_dir: str, span_hours: float = 24, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Clients with many failed logins in a day, though no window crosses the threshold."""
    return patterns.slow_login_guessing(_tables(spark, tables_dir).raw_logs(spark), span_hours, settings)
