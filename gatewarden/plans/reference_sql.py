"""Reference SQL for the reports and jobs, written for DuckDB over the stored
tables registered as views under their own names.

Each statement restates what a query returns in the plainest SQL, without the
rewrites the Spark plans use (pre-aggregated joins, sketches, struct maxima),
so the tests can compare the two. Times are computed from epoch microseconds,
so the results do not depend on the engine's time zone.
"""

from __future__ import annotations

# Days, hours and clock text from epoch microseconds.
_DAY = "CAST(DATE '1970-01-01' + CAST(epoch_us({ts}) // 86400000000 AS INTEGER) AS VARCHAR)"
_HOUR = "CAST((epoch_us({ts}) // 3600000000) % 24 AS INTEGER)"
_CLOCK = (
    "printf('%02d:%02d:%02d', (epoch_us({ts}) // 1000000 % 86400) // 3600, "
    "(epoch_us({ts}) // 1000000 % 3600) // 60, epoch_us({ts}) // 1000000 % 60)"
)

_SEVERITY_RANK = (
    "CASE {s} WHEN 'CRITICAL' THEN 4 WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 1 END"
)
_RANK_SEVERITY = (
    "CASE {r} WHEN 4 THEN 'CRITICAL' WHEN 3 THEN 'HIGH' WHEN 2 THEN 'MEDIUM' WHEN 1 THEN 'LOW' END"
)

def window_metrics_sql(source: str = "raw_api_logs") -> str:
    """Window measures over any relation with the request-log columns."""
    return f"""
WITH w AS (
  SELECT client_ip, status_code, response_time_ms, bytes_sent,
         (epoch_us(event_timestamp) // 10000000 - i) * 10000000 AS ws
  FROM {source}, range(6) r(i))
SELECT to_timestamp(ws / 1000000) AS window_start,
       to_timestamp(ws / 1000000 + 60) AS window_end,
       client_ip,
       count(*) AS total_requests,
       count(*) FILTER (WHERE status_code = 401) AS failed_logins,
       count(*) FILTER (WHERE status_code >= 500) AS error_5xx_count,
       CAST(trunc(avg(response_time_ms)) AS INTEGER) AS avg_response_time,
       CAST(sum(bytes_sent) AS BIGINT) AS total_bytes
FROM w GROUP BY ws, client_ip
"""


WINDOW_METRICS_SQL = window_metrics_sql()

_FLAGS = {
    "is_ddos": "total_requests > 100",
    "is_brute_force": "failed_logins > 10",
    "is_endpoint_abuse": "total_requests > 50 AND coalesce(avg_response_time > 1000, false)",
    "is_error_spike": "total_requests > 10 AND error_5xx_count * 5 > total_requests",
    "is_large_payload": "coalesce(total_bytes > 10485760, false)",
}


def _detect(flag: str) -> str:
    return f"WITH m AS ({WINDOW_METRICS_SQL}) SELECT window_start, client_ip, ({_FLAGS[flag]}) AS {flag} FROM m"


DETECT_DDOS_SQL = _detect("is_ddos")
DETECT_BRUTE_FORCE_SQL = _detect("is_brute_force")
DETECT_ENDPOINT_ABUSE_SQL = _detect("is_endpoint_abuse")
DETECT_ERROR_SPIKE_SQL = _detect("is_error_spike")
DETECT_LARGE_PAYLOAD_SQL = _detect("is_large_payload")

def _classified(source: str = "raw_api_logs") -> str:
    return f"""
WITH m AS ({window_metrics_sql(source)}),
c AS (
  SELECT *, CASE
      WHEN {_FLAGS['is_ddos']} THEN 'DDoS_ATTACK'
      WHEN {_FLAGS['is_brute_force']} THEN 'BRUTE_FORCE'
      WHEN {_FLAGS['is_endpoint_abuse']} THEN 'ENDPOINT_ABUSE'
      WHEN {_FLAGS['is_error_spike']} THEN 'HTTP_5XX_SPIKE'
      WHEN {_FLAGS['is_large_payload']} THEN 'PAYLOAD_EXFILTRATION'
      ELSE 'NONE' END AS attack_type
  FROM m)
"""


_CLASSIFIED_COLUMNS = """
  window_start, window_end, client_ip, total_requests, failed_logins, error_5xx_count,
  avg_response_time, total_bytes, attack_type,
  CASE attack_type WHEN 'DDoS_ATTACK' THEN 'CRITICAL' WHEN 'BRUTE_FORCE' THEN 'HIGH'
       WHEN 'ENDPOINT_ABUSE' THEN 'MEDIUM' WHEN 'HTTP_5XX_SPIKE' THEN 'MEDIUM'
       WHEN 'PAYLOAD_EXFILTRATION' THEN 'HIGH' ELSE 'LOW' END AS severity,
  CASE WHEN attack_type <> 'NONE' THEN 0.95 ELSE 0.05 END::DOUBLE AS anomaly_score
"""

CLASSIFY_WINDOWS_SQL = _classified() + f"SELECT {_CLASSIFIED_COLUMNS} FROM c"


def detect_alerts_sql(source: str = "raw_api_logs") -> str:
    """Alert rows of every attack window over a relation with request-log columns."""
    return (
        _classified(source)
        + f"SELECT {_CLASSIFIED_COLUMNS}, {_DAY.format(ts='window_start')} AS dt FROM c WHERE attack_type <> 'NONE'"
    )


DETECT_ALERTS_SQL = detect_alerts_sql()

BACKFILL_ALERTS_SQL = f"SELECT * FROM ({DETECT_ALERTS_SQL}) a WHERE dt BETWEEN '2026-02-18' AND '2026-02-20'"

SLIDING_WINDOW_ASSIGN_SQL = """
SELECT request_id, client_ip, event_timestamp,
       to_timestamp(ws / 1000000) AS window_start, to_timestamp(ws / 1000000 + 60) AS window_end
FROM (SELECT *, (epoch_us(event_timestamp) // 10000000 - i) * 10000000 AS ws
      FROM raw_api_logs, range(6) r(i)) x
"""

TOP_ATTACKERS_SQL = """
SELECT client_ip, attack_type, count(*) AS attack_instances, CAST(sum(total_requests) AS BIGINT) AS total_volume
FROM threat_alerts GROUP BY client_ip, attack_type
ORDER BY total_volume DESC, client_ip, attack_type LIMIT 5
"""

ATTACKER_RANKING_SQL = """
SELECT client_ip, attack_type, count(*) AS alert_count, CAST(sum(total_requests) AS BIGINT) AS total_volume
FROM threat_alerts GROUP BY client_ip, attack_type
ORDER BY total_volume DESC, client_ip, attack_type
"""

BRUTE_FORCE_TIMELINE_SQL = """
SELECT window_start, window_end, client_ip, failed_logins, anomaly_score
FROM threat_alerts WHERE attack_type = 'BRUTE_FORCE' AND failed_logins > 10
ORDER BY window_start DESC, client_ip, failed_logins DESC
"""

BRUTE_FORCE_DETAIL_SQL = """
SELECT window_start, client_ip, failed_logins, anomaly_score
FROM threat_alerts WHERE attack_type = 'BRUTE_FORCE'
ORDER BY window_start DESC, client_ip, failed_logins DESC
"""

HOURLY_DISTRIBUTION_SQL = f"""
SELECT {_HOUR.format(ts='window_start')} AS attack_hour, attack_type, count(*) AS incident_count
FROM threat_alerts GROUP BY 1, 2 ORDER BY 1, 2
"""

HOURLY_INCIDENTS_SQL = f"""
SELECT {_HOUR.format(ts='window_start')} AS hour, attack_type, count(*) AS incidents
FROM threat_alerts GROUP BY 1, 2 ORDER BY 1, 2
"""

DAILY_SEVERITY_SQL = """
SELECT dt, severity, count(*) AS total_alerts, CAST(sum(total_requests) AS BIGINT) AS impacted_requests
FROM threat_alerts GROUP BY dt, severity ORDER BY dt DESC, total_alerts DESC, severity
"""

TARGETED_ENDPOINTS_SQL = """
SELECT l.endpoint, count(*) AS attacking_ips, CAST(sum(a.total_requests) AS BIGINT) AS total_hits
FROM threat_alerts a JOIN raw_api_logs l ON a.client_ip = l.client_ip
WHERE a.attack_type IN ('DDoS_ATTACK', 'ENDPOINT_ABUSE')
GROUP BY l.endpoint ORDER BY total_hits DESC, l.endpoint
"""

GEO_THREAT_MATRIX_SQL = """
SELECT l.country, a.attack_type, count(DISTINCT a.client_ip) AS unique_attackers
FROM threat_alerts a JOIN raw_api_logs l ON a.client_ip = l.client_ip
GROUP BY l.country, a.attack_type
ORDER BY unique_attackers DESC, l.country NULLS FIRST, a.attack_type
"""

ALERT_WINDOW_ENDPOINTS_SQL = """
SELECT w.window_start, w.client_ip, l.endpoint,
       count(*) AS requests,
       count(*) FILTER (WHERE l.status_code = 401) AS failed_logins,
       count(*) FILTER (WHERE l.status_code >= 500) AS errors_5xx,
       CAST(sum(l.bytes_sent) AS BIGINT) AS bytes
FROM (SELECT DISTINCT window_start, window_end, client_ip FROM threat_alerts
      WHERE attack_type IN ('DDoS_ATTACK', 'ENDPOINT_ABUSE')) w
JOIN raw_api_logs l ON l.client_ip = w.client_ip
 AND l.event_timestamp >= w.window_start AND l.event_timestamp < w.window_end
GROUP BY w.window_start, w.client_ip, l.endpoint
"""

INCIDENT_TIMELINE_SQL = f"""
WITH pw AS (
  SELECT client_ip, attack_type, window_start, max(window_end) AS window_end, count(*) AS n,
         max(total_requests) AS peak, max({_SEVERITY_RANK.format(s='severity')}) AS pr
  FROM threat_alerts GROUP BY client_ip, attack_type, window_start),
o AS (
  SELECT *, max(window_end) OVER (PARTITION BY client_ip, attack_type ORDER BY window_start
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM pw),
g AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR window_start > prev_end THEN 1 ELSE 0 END)
            OVER (PARTITION BY client_ip, attack_type ORDER BY window_start ROWS UNBOUNDED PRECEDING) AS inc
  FROM o)
SELECT client_ip, attack_type, min(window_start) AS incident_start, max(window_end) AS incident_end,
       count(*) AS windows, CAST(sum(n) AS BIGINT) AS alert_rows, max(peak) AS peak_requests,
       {_RANK_SEVERITY.format(r='max(pr)')} AS peak_severity
FROM g GROUP BY client_ip, attack_type, inc
"""

CLIENT_RISK_PROFILE_SQL = f"""
WITH t AS (
  SELECT client_ip, count(*) AS requests,
         count(*) FILTER (WHERE status_code = 401) AS failed_logins,
         count(*) FILTER (WHERE status_code >= 500) AS errors_5xx,
         CAST(sum(bytes_sent) AS BIGINT) AS bytes,
         min(event_timestamp) AS first_request, max(event_timestamp) AS last_request,
         count(DISTINCT endpoint) AS endpoints, count(DISTINCT country) AS countries
  FROM raw_api_logs GROUP BY client_ip),
a AS (
  SELECT client_ip, count(*) AS alert_rows, count(DISTINCT window_start) AS alert_windows,
         list_sort(list(DISTINCT attack_type)) AS attack_types,
         {_RANK_SEVERITY.format(r='max(' + _SEVERITY_RANK.format(s='severity') + ')')} AS top_severity
  FROM threat_alerts GROUP BY client_ip)
SELECT coalesce(t.client_ip, a.client_ip) AS client_ip,
       coalesce(requests, 0) AS requests, coalesce(failed_logins, 0) AS failed_logins,
       coalesce(errors_5xx, 0) AS errors_5xx, bytes, first_request, last_request,
       coalesce(endpoints, 0) AS endpoints, coalesce(countries, 0) AS countries,
       coalesce(alert_rows, 0) AS alert_rows, coalesce(alert_windows, 0) AS alert_windows,
       coalesce(attack_types, []::VARCHAR[]) AS attack_types, top_severity
FROM t FULL OUTER JOIN a ON t.client_ip = a.client_ip
"""

RUNNING_TOTALS_SQL = """
SELECT (SELECT count(*) FROM raw_api_logs) AS events_streamed,
       (SELECT count(*) FROM threat_alerts) AS alerts_triggered
"""

SEVERITY_COUNTS_SQL = """
SELECT s.severity, count(a.severity) AS alert_count
FROM (VALUES ('CRITICAL', 1), ('HIGH', 2), ('MEDIUM', 3), ('LOW', 4)) s(severity, o)
LEFT JOIN threat_alerts a ON a.severity = s.severity
GROUP BY s.severity, s.o ORDER BY s.o
"""

RECENT_LOGS_SQL = f"""
SELECT coalesce(client_ip, '?') AS ip, coalesce(endpoint, '/') AS endpoint,
       coalesce(status_code, 200) AS status, coalesce(response_time_ms, 0) AS resp_ms,
       {_CLOCK.format(ts='event_timestamp')} AS ts
FROM raw_api_logs
ORDER BY event_timestamp DESC, client_ip NULLS LAST, endpoint NULLS LAST, request_id NULLS LAST
LIMIT 10
"""

_EVIDENCE = """
CASE WHEN total_requests = 0 THEN NULL
     WHEN attack_type = 'DDoS_ATTACK' THEN CAST(total_requests AS VARCHAR) || ' req/min'
     WHEN attack_type = 'BRUTE_FORCE' THEN CAST(failed_logins AS VARCHAR) || ' failed logins/min'
     WHEN attack_type = 'ENDPOINT_ABUSE' THEN CAST(avg_response_time AS VARCHAR) || 'ms avg lat'
     WHEN attack_type = 'HTTP_5XX_SPIKE'
       THEN CAST(CAST(floor(100.0 * error_5xx_count / total_requests) AS BIGINT) AS VARCHAR) || '% error rate'
     WHEN attack_type = 'PAYLOAD_EXFILTRATION'
       THEN CAST(total_bytes // 1048576 AS VARCHAR) || '.0 MB payload'
END
"""

ALERT_EVIDENCE_SQL = f"SELECT window_start, client_ip, attack_type, {_EVIDENCE} AS val FROM threat_alerts"

RECENT_ALERTS_SQL = f"""
SELECT client_ip, attack_type, severity, {_EVIDENCE} AS val, window_end AS timestamp
FROM threat_alerts
ORDER BY window_end DESC, client_ip, total_requests DESC, attack_type
LIMIT 10
"""

REQUEST_RATE_SERIES_SQL = f"""
WITH b AS (
  SELECT to_timestamp((epoch_us(event_timestamp) // 10000000) * 10) AS bucket_start, count(*) AS req_count
  FROM raw_api_logs GROUP BY 1 ORDER BY 1 DESC LIMIT 12)
SELECT bucket_start, {_CLOCK.format(ts='bucket_start')} AS label, req_count FROM b ORDER BY bucket_start
"""

ATTACKER_SUMMARY_SQL = """
SELECT client_ip, attack_type, severity, count(*) AS alert_count,
       CAST(sum(total_requests) AS BIGINT) AS total_volume, min(window_start) AS first_seen
FROM threat_alerts GROUP BY client_ip, attack_type, severity
"""

ATTACKER_SUMMARY_FILTERED_SQL = """
SELECT client_ip, attack_type, severity, count(*) AS alert_count,
       CAST(sum(total_requests) AS BIGINT) AS total_volume, min(window_start) AS first_seen
FROM threat_alerts WHERE severity IN ('CRITICAL', 'HIGH')
GROUP BY client_ip, attack_type, severity
"""

LARGE_PAYLOAD_EVENTS_SQL = "SELECT * FROM raw_api_logs WHERE bytes_sent > 10485760"

PARTITION_SCAN_SQL = "SELECT * FROM raw_api_logs WHERE dt = '2026-02-20'"

ENDPOINT_HEALTH_SQL = """
SELECT to_timestamp((epoch_us(event_timestamp) // 3600000000) * 3600) AS hour_start, endpoint,
       count(*) AS requests,
       count(*) FILTER (WHERE status_code >= 500) AS errors_5xx,
       count(*) FILTER (WHERE status_code >= 500) / count(*) AS error_rate,
       avg(response_time_ms) AS avg_response_ms,
       CAST(sum(bytes_sent) AS BIGINT) AS bytes
FROM raw_api_logs GROUP BY 1, 2
"""

BASELINE_STATS_SQL = """
SELECT client_ip, count(*) AS n_windows, avg(total_requests) AS mean_requests,
       coalesce(stddev_samp(total_requests), 0.0) AS stddev_requests
FROM baseline_windows GROUP BY client_ip
"""

Z_SCORE_SQL = f"""
WITH m AS ({WINDOW_METRICS_SQL}), s AS ({BASELINE_STATS_SQL})
SELECT m.window_start, m.client_ip, m.total_requests,
       coalesce(s.mean_requests, 0.0) AS baseline_mean,
       coalesce(s.stddev_requests, 0.0) AS baseline_stddev,
       CASE WHEN coalesce(s.stddev_requests, 0.0) = 0 THEN 0.0
            ELSE (m.total_requests - s.mean_requests) / s.stddev_requests END AS z_score
FROM m LEFT JOIN s ON m.client_ip = s.client_ip
"""

ROLLING_Z_ANOMALY_SQL = f"""
WITH m AS ({WINDOW_METRICS_SQL}),
p AS (
  SELECT window_start, client_ip, total_requests,
         CAST(count(total_requests) OVER w AS INTEGER) AS n_prior,
         avg(total_requests) OVER w AS prior_mean,
         stddev_samp(total_requests) OVER w AS prior_stddev
  FROM m
  WINDOW w AS (PARTITION BY client_ip ORDER BY window_start ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN n_prior < 2 OR prior_stddev IS NULL OR prior_stddev = 0 THEN 0.0
               ELSE (total_requests - prior_mean) / prior_stddev END AS z_score,
       CASE WHEN n_prior < 2 OR prior_stddev IS NULL OR prior_stddev = 0 THEN false
            ELSE (total_requests - prior_mean) / prior_stddev > 3.0 END AS is_z_anomaly
FROM p
"""


def _scaled(col: str) -> str:
    return (
        f"CASE WHEN m.{col} IS NULL OR r.min_{col} IS NULL THEN NULL "
        f"WHEN r.max_{col} = r.min_{col} THEN 0.0 "
        f"ELSE greatest(0.0, least(1.0, (m.{col} - r.min_{col}) / (r.max_{col} - r.min_{col}))) END"
    )


_METRICS = ["total_requests", "failed_logins", "error_5xx_count", "avg_response_time", "total_bytes"]
_FEATURES = ["f_requests", "f_failed_logins", "f_error_5xx", "f_response_time", "f_bytes"]

NORMALIZE_FEATURES_SQL = (
    f"WITH m AS ({WINDOW_METRICS_SQL}), r AS (SELECT "
    + ", ".join(f"min({c})::DOUBLE AS min_{c}, max({c})::DOUBLE AS max_{c}" for c in _METRICS)
    + " FROM baseline_windows) SELECT m.window_start, m.client_ip, "
    + ", ".join(f"{_scaled(c)} AS {f}" for c, f in zip(_METRICS, _FEATURES))
    + " FROM m, r"
)

MERGE_ALERT_UPDATES_SQL = """
SELECT window_start, window_end, client_ip, total_requests, failed_logins, error_5xx_count,
       avg_response_time, total_bytes, attack_type, severity, anomaly_score, dt
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY window_start, client_ip
      ORDER BY total_requests DESC, failed_logins DESC, error_5xx_count DESC,
               total_bytes DESC NULLS LAST, avg_response_time DESC NULLS LAST,
               CASE attack_type WHEN 'DDoS_ATTACK' THEN 1 WHEN 'BRUTE_FORCE' THEN 2
                    WHEN 'ENDPOINT_ABUSE' THEN 3 WHEN 'HTTP_5XX_SPIKE' THEN 4
                    WHEN 'PAYLOAD_EXFILTRATION' THEN 5 END ASC NULLS LAST,
               anomaly_score DESC NULLS LAST, window_end DESC, severity DESC, attack_type DESC, dt DESC) AS rn
  FROM threat_alerts) x
WHERE rn = 1
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT decode(key) AS key, decode(value) AS value, count(*) AS copies, min(msg_id) AS first_msg_id,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM gateway_messages GROUP BY key, value HAVING count(*) > 1
"""


# Broker records: parse, event time, validation and dead letters.

_ISO = r"\d{4}(-\d{2}(-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?)?)?"


def _string_field(name: str) -> str:
    return f"CASE WHEN is_obj THEN json_extract_string(txt, '$.{name}') END AS {name}"


def _int_field(name: str, sql_type: str) -> str:
    return (
        f"CASE WHEN is_obj THEN CASE WHEN json_type(txt, '$.{name}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(txt, '$.{name}') AS {sql_type}) END END AS {name}"
    )


_EVENT_TIME = f"""
CASE WHEN regexp_full_match(timestamp, '{_ISO}') THEN TRY_CAST(
  CASE length(timestamp)
    WHEN 4 THEN timestamp || '-01-01T00:00:00+00:00'
    WHEN 7 THEN timestamp || '-01T00:00:00+00:00'
    WHEN 10 THEN timestamp || 'T00:00:00+00:00'
    ELSE (CASE WHEN substr(timestamp, 17, 1) = ':' THEN timestamp
               ELSE substr(timestamp, 1, 16) || ':00' || substr(timestamp, 17) END)
         || CASE WHEN timestamp LIKE '%Z' OR substr(timestamp, -6, 1) IN ('+', '-') THEN '' ELSE '+00:00' END
  END AS TIMESTAMPTZ) END
"""

_PARSED = f"""
WITH m AS (
  SELECT msg_id, arrival_ts, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS txt
  FROM gateway_messages),
o AS (
  SELECT *, CASE WHEN coalesce(json_valid(txt), false) THEN json_type(txt) = 'OBJECT' ELSE false END AS is_obj
  FROM m),
p AS (
  SELECT msg_id, arrival_ts, txt, is_obj,
         {_string_field('timestamp')}, {_string_field('request_id')}, {_string_field('client_ip')},
         {_string_field('endpoint')}, {_string_field('http_method')},
         {_int_field('status_code', 'INTEGER')}, {_int_field('response_time_ms', 'INTEGER')},
         {_int_field('bytes_sent', 'BIGINT')},
         {_string_field('user_agent')}, {_string_field('country')}
  FROM o),
t AS (SELECT *, {_EVENT_TIME} AS event_timestamp FROM p),
v AS (
  SELECT *, client_ip IS NOT NULL AND endpoint IS NOT NULL AND event_timestamp IS NOT NULL AS is_valid FROM t)
"""

_WIRE = (
    "timestamp, request_id, client_ip, endpoint, http_method, status_code, response_time_ms, "
    "bytes_sent, user_agent, country"
)
_STORED = (
    "request_id, client_ip, endpoint, http_method, status_code, response_time_ms, bytes_sent, "
    "user_agent, country, event_timestamp"
)

PARSE_MESSAGES_SQL = _PARSED + f"SELECT msg_id, {_WIRE} FROM v"

EVENT_TIME_SQL = _PARSED + "SELECT msg_id, timestamp, event_timestamp FROM v"

VALIDATE_MESSAGES_SQL = _PARSED + "SELECT msg_id, is_valid FROM v"

VALID_EVENTS_SQL = _PARSED + f"SELECT msg_id, {_WIRE}, event_timestamp FROM v WHERE is_valid"

INVALID_EVENTS_SQL = _PARSED + f"SELECT msg_id, {_WIRE}, event_timestamp, is_valid FROM v WHERE NOT is_valid"

_REASON = """
CASE WHEN NOT is_obj THEN 'malformed_json'
     WHEN client_ip IS NULL THEN 'missing_client_ip'
     WHEN endpoint IS NULL THEN 'missing_endpoint'
     ELSE 'invalid_timestamp' END
"""

DEAD_LETTERS_SQL = (
    _PARSED + f"SELECT msg_id, txt AS raw_payload, arrival_ts AS ingestion_time, {_REASON} AS error_reason "
    "FROM v WHERE NOT is_valid"
)

PARTITION_DATE_SQL = (
    _PARSED + f"SELECT msg_id, event_timestamp, {_DAY.format(ts='event_timestamp')} AS dt FROM v WHERE is_valid"
)

INGEST_RAW_LOGS_SQL = _PARSED + f"SELECT {_STORED}, {_DAY.format(ts='event_timestamp')} AS dt FROM v WHERE is_valid"

DEAD_LETTER_SUMMARY_SQL = (
    _PARSED
    + f""", d AS (SELECT txt AS raw_payload, arrival_ts AS ingestion_time, {_REASON} AS error_reason
               FROM v WHERE NOT is_valid)
SELECT {_DAY.format(ts='ingestion_time')} AS day, error_reason, count(*) AS letters,
       count(DISTINCT raw_payload) AS distinct_payloads, count(*) FILTER (WHERE raw_payload IS NULL) AS null_payloads
FROM d GROUP BY 1, 2
"""
)

DETECT_MESSAGE_ALERTS_SQL = (
    _PARSED + f", valid AS (SELECT * FROM v WHERE is_valid) SELECT * FROM ({detect_alerts_sql('valid')}) a"
)

MESSAGE_ALERTS_SQL = DETECT_MESSAGE_ALERTS_SQL

MESSAGE_TOP_ATTACKERS_SQL = (
    "SELECT client_ip, attack_type, count(*) AS attack_instances, CAST(sum(total_requests) AS BIGINT) AS total_volume "
    f"FROM ({DETECT_MESSAGE_ALERTS_SQL}) a GROUP BY client_ip, attack_type "
    "ORDER BY total_volume DESC, client_ip, attack_type LIMIT 5"
)

# The streaming ingest's final table holds exactly the batch ingest's rows.
STREAM_INGEST_RAW_LOGS_SQL = INGEST_RAW_LOGS_SQL

STREAM_RUNNING_TOTALS_SQL = (
    _PARSED
    + "SELECT count(*) AS records_read, count(*) FILTER (WHERE is_valid) AS valid_events, "
    "count(*) FILTER (WHERE NOT is_valid) AS dead_letters FROM v"
)

# Patterns beyond the per-client window rules.

DISTRIBUTED_LOGIN_FAILURES_SQL = """
WITH f AS (
  SELECT endpoint, client_ip, (epoch_us(event_timestamp) // 10000000 - i) * 10000000 AS ws
  FROM raw_api_logs, range(6) r(i) WHERE status_code = 401),
pc AS (SELECT ws, endpoint, client_ip, count(*) AS n FROM f GROUP BY ws, endpoint, client_ip),
pe AS (SELECT ws, endpoint, sum(n) AS failed, count(*) AS clients, max(n) AS mx FROM pc GROUP BY ws, endpoint)
SELECT to_timestamp(ws / 1000000) AS window_start, to_timestamp(ws / 1000000 + 60) AS window_end, endpoint,
       CAST(failed AS BIGINT) AS failed_logins, clients AS distinct_clients, mx AS max_client_failures
FROM pe WHERE failed > 10 AND mx <= 10 AND clients >= 5
"""

ENDPOINT_ERROR_SPIKES_SQL = """
WITH e AS (
  SELECT endpoint, client_ip, status_code, (epoch_us(event_timestamp) // 10000000 - i) * 10000000 AS ws
  FROM raw_api_logs, range(6) r(i)),
pe AS (
  SELECT ws, endpoint, count(*) AS requests, count(*) FILTER (WHERE status_code >= 500) AS errors_5xx,
         count(DISTINCT client_ip) AS clients
  FROM e GROUP BY ws, endpoint)
SELECT to_timestamp(ws / 1000000) AS window_start, to_timestamp(ws / 1000000 + 60) AS window_end, endpoint,
       requests, errors_5xx, errors_5xx / requests AS error_rate, clients
FROM pe WHERE requests > 10 AND errors_5xx * 5 > requests
"""

CLIENT_SESSIONS_SQL = """
WITH o AS (
  SELECT *, lag(event_timestamp) OVER (PARTITION BY client_ip ORDER BY event_timestamp) AS prev FROM raw_api_logs),
g AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_timestamp) - epoch_us(prev) > 300000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY client_ip ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING) AS sid
  FROM o)
SELECT client_ip, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS requests, count(*) FILTER (WHERE status_code = 401) AS failed_logins,
       count(*) FILTER (WHERE status_code >= 500) AS errors_5xx, CAST(sum(bytes_sent) AS BIGINT) AS bytes,
       count(DISTINCT endpoint) AS endpoints,
       (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1000000 AS duration_s
FROM g GROUP BY client_ip, sid
"""

BASELINE_DRIFT_SQL = f"""
WITH m AS ({WINDOW_METRICS_SQL}),
c AS (SELECT client_ip, count(*) AS windows, avg(total_requests) AS mean_requests FROM m GROUP BY client_ip),
s AS ({BASELINE_STATS_SQL}),
j AS (
  SELECT c.client_ip, c.windows, c.mean_requests, coalesce(s.n_windows, 0) AS baseline_windows,
         coalesce(s.mean_requests, 0.0) AS baseline_mean, coalesce(s.stddev_requests, 0.0) AS baseline_stddev
  FROM c LEFT JOIN s ON c.client_ip = s.client_ip)
SELECT *, CASE WHEN baseline_stddev = 0 THEN 0.0 ELSE (mean_requests - baseline_mean) / baseline_stddev END AS drift_z,
       CASE WHEN baseline_stddev = 0 THEN false ELSE (mean_requests - baseline_mean) / baseline_stddev > 3.0 END
         AS is_drifting
FROM j
"""

HEAVY_HITTER_CLIENTS_SQL = """
WITH k AS (SELECT decode(key) AS client_key FROM gateway_messages WHERE key IS NOT NULL),
c AS (SELECT client_key, count(*) AS est_count FROM k GROUP BY client_key),
n AS (SELECT count(*) AS n FROM k)
SELECT client_key, est_count FROM c, n WHERE est_count > n * 0.01
"""

# The ad-hoc SQL runner's default statement, restated for DuckDB.
SQL_QUERY_SQL = """
SELECT attack_type, severity, count(*) AS alerts, CAST(sum(total_requests) AS BIGINT) AS volume
FROM threat_alerts GROUP BY attack_type, severity ORDER BY volume DESC, attack_type, severity
"""

SESSION_ALERTS_SQL = f"""
WITH o AS (
  SELECT client_ip, event_timestamp AS ts, lag(event_timestamp) OVER (PARTITION BY client_ip ORDER BY event_timestamp) AS prev
  FROM raw_api_logs),
g AS (
  SELECT client_ip, ts, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 300000000 THEN 1 ELSE 0 END)
         OVER (PARTITION BY client_ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
  FROM o),
s AS (
  SELECT client_ip, sid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests FROM g GROUP BY client_ip, sid),
a AS ({DETECT_ALERTS_SQL}),
m AS (
  SELECT DISTINCT g.client_ip, g.sid, a.window_start, a.attack_type
  FROM g JOIN a ON g.client_ip = a.client_ip AND g.ts >= a.window_start AND g.ts < a.window_end),
c AS (
  SELECT client_ip, sid, count(*) AS n, list_sort(list(DISTINCT attack_type)) AS types FROM m GROUP BY client_ip, sid)
SELECT s.client_ip, session_start, session_end, requests, n IS NOT NULL AS has_alert, coalesce(n, 0) AS alert_windows,
       coalesce(types, CAST([] AS VARCHAR[])) AS attack_types
FROM s LEFT JOIN c ON s.client_ip = c.client_ip AND s.sid = c.sid
"""

UNUSUAL_SEQUENCES_SQL = """
WITH o AS (
  SELECT client_ip, endpoint, event_timestamp AS ts, row_number() OVER (PARTITION BY client_ip ORDER BY event_timestamp, endpoint) AS i
  FROM raw_api_logs),
p AS (
  SELECT *, lag(ts) OVER (PARTITION BY client_ip ORDER BY i) AS prev, lag(endpoint) OVER (PARTITION BY client_ip ORDER BY i) AS came
  FROM o),
b AS (SELECT *, prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 300000000 AS opens FROM p),
g AS (SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY client_ip ORDER BY i ROWS UNBOUNDED PRECEDING) AS sid FROM b),
pairs AS (SELECT came, endpoint, count(*) AS n FROM g WHERE NOT opens GROUP BY came, endpoint),
likely AS (
  SELECT came, endpoint, (n + 1) / (sum(n) OVER (PARTITION BY came) + (SELECT count(DISTINCT endpoint) FROM raw_api_logs)) AS p
  FROM pairs),
scored AS (
  SELECT client_ip, sid, g.came, g.endpoint, l.p,
         row_number() OVER (PARTITION BY client_ip, sid ORDER BY l.p, g.came, g.endpoint) AS place
  FROM g JOIN likely l ON g.came = l.came AND g.endpoint = l.endpoint WHERE NOT opens),
s AS (
  SELECT client_ip, sid, avg(-ln(p)) AS surprise, max(came) FILTER (WHERE place = 1) AS rarest_from,
         max(endpoint) FILTER (WHERE place = 1) AS rarest_to
  FROM scored GROUP BY client_ip, sid),
t AS (SELECT client_ip, sid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests FROM g GROUP BY client_ip, sid)
SELECT t.client_ip, session_start, session_end, requests, surprise, rarest_from, rarest_to
FROM t LEFT JOIN s ON t.client_ip = s.client_ip AND t.sid = s.sid
"""

REPAIR_LOG_PARTITIONS_SQL = """
SELECT DISTINCT request_id, client_ip, endpoint, http_method, status_code, response_time_ms, bytes_sent, user_agent,
       country, event_timestamp, strftime(event_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt
FROM raw_api_logs
"""

REGISTER_TABLES_SQL = f"""
SELECT 'raw_api_logs' AS table_name, 'dt' AS partition_column, count(DISTINCT dt) AS partitions, count(*) AS row_count
FROM raw_api_logs
UNION ALL SELECT 'threat_alerts', 'dt', count(DISTINCT dt), count(*) FROM threat_alerts
UNION ALL SELECT 'dead_letter_events', NULL, 0, count(*) FROM ({DEAD_LETTERS_SQL})
"""

RECONCILE_ALERTS_SQL = f"""
WITH old AS ({MERGE_ALERT_UPDATES_SQL}), new AS ({DETECT_ALERTS_SQL})
SELECT coalesce(old.window_start, new.window_start) AS window_start, coalesce(old.client_ip, new.client_ip) AS client_ip,
  CASE WHEN new.client_ip IS NULL THEN 'ARCHIVE_ONLY' WHEN old.client_ip IS NULL THEN 'LOGS_ONLY'
    WHEN (old.total_requests, old.failed_logins, old.error_5xx_count, old.avg_response_time, old.total_bytes, old.attack_type)
      IS NOT DISTINCT FROM (new.total_requests, new.failed_logins, new.error_5xx_count, new.avg_response_time, new.total_bytes, new.attack_type)
    THEN 'SAME' ELSE 'DIFFERENT' END AS status,
  old.attack_type AS archived_type, new.attack_type AS recomputed_type,
  old.total_requests AS archived_requests, new.total_requests AS recomputed_requests
FROM old FULL JOIN new ON old.window_start = new.window_start AND old.client_ip = new.client_ip
"""

THRESHOLD_BACKTEST_SQL = f"""
WITH m AS ({WINDOW_METRICS_SQL}),
f AS (SELECT unnest([0.5, 1.0, 2.0]::DECIMAL(4,1)[]) AS factor),
judged AS (
  SELECT 'DDoS_ATTACK' AS attack_type, factor, 100 * factor AS threshold, client_ip, total_requests > 100 * factor AS hit FROM m, f
  UNION ALL SELECT 'BRUTE_FORCE', factor, 10 * factor, client_ip, failed_logins > 10 * factor FROM m, f
  UNION ALL SELECT 'ENDPOINT_ABUSE', factor, 50 * factor, client_ip, total_requests > 50 * factor AND avg_response_time > 1000 FROM m, f
  UNION ALL SELECT 'HTTP_5XX_SPIKE', factor, 0.20 * factor, client_ip, total_requests > 10 AND error_5xx_count * 100 > total_requests * 20 * factor FROM m, f
  UNION ALL SELECT 'PAYLOAD_EXFILTRATION', factor, 10485760 * factor, client_ip, total_bytes > 10485760 * factor FROM m, f)
SELECT attack_type, factor::DOUBLE AS factor, threshold::DOUBLE AS threshold,
  count(*) FILTER (WHERE hit) AS windows, count(DISTINCT client_ip) FILTER (WHERE hit) AS clients
FROM judged GROUP BY ALL
"""

REGISTER_FUNCTIONS_SQL = """
WITH judged AS (
  SELECT *,
    CASE WHEN total_requests > 100 THEN 'DDoS_ATTACK' WHEN failed_logins > 10 THEN 'BRUTE_FORCE'
      WHEN total_requests > 50 AND avg_response_time > 1000 THEN 'ENDPOINT_ABUSE'
      WHEN total_requests > 10 AND error_5xx_count * 5 > total_requests THEN 'HTTP_5XX_SPIKE'
      WHEN total_bytes > 10485760 THEN 'PAYLOAD_EXFILTRATION' ELSE 'NONE' END AS rule_type,
    CASE WHEN total_requests = 0 THEN NULL ELSE CASE attack_type WHEN 'DDoS_ATTACK' THEN total_requests WHEN 'BRUTE_FORCE' THEN failed_logins
      WHEN 'ENDPOINT_ABUSE' THEN avg_response_time WHEN 'HTTP_5XX_SPIKE' THEN error_5xx_count * 100 // total_requests
      WHEN 'PAYLOAD_EXFILTRATION' THEN total_bytes // 1048576 END END AS evidence
  FROM threat_alerts)
SELECT attack_type, rule_type,
  CASE rule_type WHEN 'DDoS_ATTACK' THEN 'CRITICAL' WHEN 'BRUTE_FORCE' THEN 'HIGH' WHEN 'ENDPOINT_ABUSE' THEN 'MEDIUM'
    WHEN 'HTTP_5XX_SPIKE' THEN 'MEDIUM' WHEN 'PAYLOAD_EXFILTRATION' THEN 'HIGH' ELSE 'LOW' END AS rule_severity,
  count(*) AS alerts, count(DISTINCT evidence) AS evidence_texts
FROM judged GROUP BY ALL
"""

BLOCK_BACKTEST_SQL = """
WITH b AS (SELECT DISTINCT client_ip, epoch_us(window_end) AS s, epoch_us(window_end) + 3600000000 AS e FROM threat_alerts),
uncovered AS (
  SELECT client_ip, s, least(e, coalesce(lead(s) OVER (PARTITION BY client_ip ORDER BY s), e)) AS e FROM b),
t AS (SELECT client_ip, sum(e - s) / 1000000 AS blocked_seconds FROM uncovered GROUP BY client_ip),
l AS (
  SELECT client_ip, status_code, EXISTS (
    SELECT 1 FROM b WHERE b.client_ip = r.client_ip AND epoch_us(r.event_timestamp) >= b.s AND epoch_us(r.event_timestamp) < b.e) AS hit
  FROM raw_api_logs r),
c AS (
  SELECT client_ip, count(*) AS requests, count(*) FILTER (WHERE hit) AS stopped, count(*) FILTER (WHERE hit AND status_code < 400) AS stopped_ok
  FROM l GROUP BY client_ip)
SELECT t.client_ip, coalesce(requests, 0) AS requests, coalesce(stopped, 0) AS stopped, coalesce(stopped_ok, 0) AS stopped_ok,
  CAST(blocked_seconds AS DOUBLE) AS blocked_seconds
FROM t LEFT JOIN c ON t.client_ip = c.client_ip
"""

SLOW_LOGIN_GUESSING_SQL = f"""
WITH f AS (SELECT client_ip, event_timestamp AS t FROM raw_api_logs WHERE status_code = 401),
n AS (
  SELECT a.client_ip, a.t, count(*) AS n
  FROM (SELECT DISTINCT client_ip, t FROM f) a JOIN f ON f.client_ip = a.client_ip AND f.t <= a.t AND epoch_us(f.t) > epoch_us(a.t) - 86400000000
  GROUP BY a.client_ip, a.t),
p AS (SELECT client_ip, max(n) AS peak_failures FROM n GROUP BY client_ip),
m AS (SELECT client_ip, max(failed_logins) AS peak_window FROM ({WINDOW_METRICS_SQL}) GROUP BY client_ip)
SELECT p.client_ip, (SELECT count(*) FROM f WHERE f.client_ip = p.client_ip) AS failed_logins, peak_failures,
  (SELECT min(t) FROM n WHERE n.client_ip = p.client_ip AND n.n = peak_failures) AS peak_end, peak_window,
  peak_failures > 10 AND peak_window <= 10 AS is_slow_guessing
FROM p JOIN m ON p.client_ip = m.client_ip
"""

ROLLING_BASELINE_SQL = f"""
WITH m AS ({WINDOW_METRICS_SQL}),
attacks AS (
  SELECT window_start, window_end, client_ip FROM threat_alerts UNION SELECT window_start, window_end, client_ip FROM ({DETECT_ALERTS_SQL})),
w AS (
  SELECT client_ip, window_start, total_requests FROM baseline_windows
  UNION ALL
  SELECT client_ip, window_start, total_requests FROM m WHERE NOT EXISTS (
    SELECT 1 FROM attacks a WHERE a.client_ip = m.client_ip AND a.window_start < m.window_end AND a.window_end > m.window_start)),
d AS (SELECT client_ip, total_requests AS x, epoch_us(window_start) // 86400000000 AS day FROM w),
l AS (SELECT client_ip, max(day) AS last, count(*) AS n FROM d GROUP BY client_ip),
f AS (SELECT d.client_ip, x, last, n, power(0.5, (last - day) / 7.0) AS w FROM d JOIN l ON d.client_ip = l.client_ip),
a AS (SELECT client_ip, sum(w * x) / sum(w) AS mean FROM f GROUP BY client_ip),
s AS (
  SELECT f.client_ip, n, last, mean, sqrt(n / greatest(n - 1, 1) * sum(w * (x - mean) * (x - mean)) / sum(w)) AS deviation
  FROM f JOIN a ON f.client_ip = a.client_ip GROUP BY f.client_ip, n, last, mean)
SELECT client_ip, n AS windows, CAST(DATE '1970-01-01' + CAST(last AS INTEGER) AS VARCHAR) AS last_day, mean AS mean_requests,
  CASE WHEN deviation < 0.000001 THEN 0 ELSE deviation END AS stddev_requests
FROM s
"""

GEO_THREAT_TREND_SQL = """
WITH a AS (SELECT DISTINCT epoch_us(window_start) // 86400000000 AS d, attack_type, client_ip FROM threat_alerts),
r AS (SELECT DISTINCT epoch_us(event_timestamp) // 86400000000 AS d, country, client_ip FROM raw_api_logs),
days AS (SELECT d AS day FROM a UNION SELECT d FROM r),
sa AS (SELECT DISTINCT day, attack_type, client_ip FROM days JOIN a ON d BETWEEN day - 6 AND day),
sr AS (SELECT DISTINCT day, country, client_ip FROM days JOIN r ON d BETWEEN day - 6 AND day),
n AS (SELECT sa.day, country, attack_type, count(*) AS n FROM sa JOIN sr ON sa.day = sr.day AND sa.client_ip = sr.client_ip GROUP BY ALL),
p AS (SELECT x.day, country, attack_type FROM (SELECT DISTINCT day, country FROM sr) x JOIN (SELECT DISTINCT day, attack_type FROM sa) y ON x.day = y.day)
SELECT CAST(DATE '1970-01-01' + CAST(p.day AS INTEGER) AS VARCHAR) AS day, p.country, p.attack_type, coalesce(n, 0) AS unique_attackers
FROM p LEFT JOIN n ON p.day = n.day AND p.country IS NOT DISTINCT FROM n.country AND p.attack_type = n.attack_type
"""
