"""Rule boundaries, statistics helpers and join fan-out on hand-made rows."""

import datetime as dt

import pytest

from gatewarden.operators import forensics, monitoring, rules
from gatewarden.schemas import WINDOW_METRICS

T0 = dt.datetime(2024, 1, 1)

# requests, failed logins, 5xx, mean latency, bytes -> attack type
BOUNDARIES = [
    (100, 0, 0, 50, 1000, "NONE"),
    (101, 0, 0, 50, 1000, "DDoS_ATTACK"),
    (10, 10, 0, 50, 1000, "NONE"),
    (11, 11, 0, 50, 1000, "BRUTE_FORCE"),
    (50, 0, 0, 1001, 1000, "NONE"),
    (51, 0, 0, 1000, 1000, "NONE"),
    (51, 0, 0, 1001, 1000, "ENDPOINT_ABUSE"),
    (10, 0, 10, 50, 1000, "NONE"),
    (15, 0, 3, 50, 1000, "NONE"),
    (15, 0, 4, 50, 1000, "HTTP_5XX_SPIKE"),
    (1, 0, 0, 50, 10485760, "NONE"),
    (1, 0, 0, 50, 10485761, "PAYLOAD_EXFILTRATION"),
    (101, 50, 50, 2000, 20000000, "DDoS_ATTACK"),
    (60, 0, 0, 2000, 20000000, "ENDPOINT_ABUSE"),
    (60, 0, 0, None, None, "NONE"),
]

SEVERITY = {"DDoS_ATTACK": "CRITICAL", "BRUTE_FORCE": "HIGH", "ENDPOINT_ABUSE": "MEDIUM",
            "HTTP_5XX_SPIKE": "MEDIUM", "PAYLOAD_EXFILTRATION": "HIGH", "NONE": "LOW"}


def _metrics(spark, rows):
    return spark.createDataFrame(
        [(T0 + dt.timedelta(seconds=10 * i), T0 + dt.timedelta(seconds=10 * i + 60), f"c{i}", *r[:5])
         for i, r in enumerate(rows)],
        WINDOW_METRICS,
    )


def test_rule_boundaries(spark):
    out = rules.classify_windows(_metrics(spark, BOUNDARIES)).orderBy("window_start").collect()
    for row, case in zip(out, BOUNDARIES):
        assert row["attack_type"] == case[5], case
        assert row["severity"] == SEVERITY[case[5]]
        assert row["anomaly_score"] == (0.05 if case[5] == "NONE" else 0.95)
    flags = rules.with_flags(_metrics(spark, BOUNDARIES)).collect()
    for row in flags:
        for name in rules.FLAGS:
            assert row[name] in (True, False)


def test_alert_day_is_the_window_start_day(spark):
    late = [(dt.datetime(2024, 1, 1, 23, 59, 50), dt.datetime(2024, 1, 2, 0, 0, 50), "x", 200, 0, 0, 5, 5)]
    alerts = rules.alerts(rules.classify_windows(spark.createDataFrame(late, WINDOW_METRICS))).collect()
    assert alerts[0]["dt"] == "2024-01-01"


@pytest.fixture()
def fanout(spark):
    # Made-up alerts and log rows for clients A to D.
    alerts = spark.createDataFrame(
        [("A", "DDoS_ATTACK", 120), ("A", "DDoS_ATTACK", 130), ("B", "BRUTE_FORCE", 20), ("C", "ENDPOINT_ABUSE", 60)],
        "client_ip string, attack_type string, total_requests long",
    )
    logs = spark.createDataFrame(
        [("A", "/products", "RU"), ("A", "/products", "RU"), ("A", "/search", "US"), ("B", "/login", "CN"),
         ("D", "/search", "US")],
        "client_ip string, endpoint string, country string",
    )
    return alerts, logs


def test_targeted_endpoints_counts_pairs(fanout):
    alerts, logs = fanout
    assert [tuple(r) for r in forensics.targeted_endpoints(alerts, logs).collect()] == [
        ("/products", 4, 500), ("/search", 2, 250)]


def test_geo_threat_matrix_counts_distinct_clients(fanout):
    alerts, logs = fanout
    assert [tuple(r) for r in forensics.geo_threat_matrix(alerts, logs).collect()] == [
        ("CN", "BRUTE_FORCE", 1), ("RU", "DDoS_ATTACK", 1), ("US", "DDoS_ATTACK", 1)]


def test_evidence_text(spark):
    rows = [("DDoS_ATTACK", 140, 0, 0, 55, 1), ("BRUTE_FORCE", 35, 35, 0, 25, 1), ("ENDPOINT_ABUSE", 60, 0, 0, 2750, 1),
            ("HTTP_5XX_SPIKE", 15, 0, 4, 50, 1), ("PAYLOAD_EXFILTRATION", 1, 0, 0, 1, 25165824),
            ("PAYLOAD_EXFILTRATION", 1, 0, 0, 1, None), ("HTTP_5XX_SPIKE", 0, 0, 0, 1, 1), ("OTHER", 5, 0, 0, 1, 1)]
    df = spark.createDataFrame(
        [(T0, "x", *r) for r in rows],
        "window_start timestamp, client_ip string, attack_type string, total_requests long, failed_logins long, "
        "error_5xx_count long, avg_response_time int, total_bytes long",
    )
    assert [r["val"] for r in monitoring.alert_evidence(df).collect()] == [
        "140 req/min", "35 failed logins/min", "2750ms avg lat", "26% error rate", "24.0 MB payload", None, None, None]


def test_sessions_split_only_on_gaps_longer_than_the_timeout(spark):
    from gatewarden.operators import patterns

    us = dt.timedelta(microseconds=1)
    five = dt.timedelta(minutes=5)
    rows = [
        ("a", T0), ("a", T0 + five), ("a", T0 + 2 * five + us),          # exact gap joins, longer gap splits
        ("b", T0 + dt.timedelta(minutes=4, seconds=59)), ("b", T0 + dt.timedelta(minutes=9, seconds=58)),
    ]
    # A client that never pauses for long, across many panes, forms one session.
    rows += [("hot", T0 + dt.timedelta(seconds=30 * i)) for i in range(200)]
    logs = spark.createDataFrame(
        [(c, "/x", 200, 1, 10, ts) for c, ts in rows],
        "client_ip string, endpoint string, status_code int, response_time_ms int, bytes_sent long, "
        "event_timestamp timestamp",
    )
    got = {(r["client_ip"], r["session_start"]): r for r in patterns.client_sessions(logs).collect()}
    assert sorted((c, r["requests"]) for (c, _), r in got.items()) == [("a", 1), ("a", 2), ("b", 2), ("hot", 200)]
    hot = got[("hot", T0)]
    assert hot["duration_s"] == 199 * 30.0 and hot["bytes"] == 2000


def test_totals_beyond_a_bigint_do_not_fail(spark):
    alerts = spark.createDataFrame([("a", "DDoS_ATTACK", 2**62), ("b", "DDoS_ATTACK", 5)], "client_ip string, attack_type string, total_requests long")
    logs = spark.createDataFrame([("a", "/x")] * 4 + [("b", "/y")], "client_ip string, endpoint string")
    assert [tuple(r) for r in forensics.targeted_endpoints(alerts, logs).collect()] == [("/x", 4, None), ("/y", 1, 5)]


def test_duplicate_search_equals_a_count_of_bytes(spark, sf001):
    from collections import Counter

    from gatewarden.operators import traffic
    from gatewarden.sources.tables import TableSet

    messages = TableSet(sf001).messages(spark)
    text = lambda raw: None if raw is None else bytes(raw).decode()
    counts = Counter((text(r.key), text(r.value)) for r in messages.select("key", "value").collect())
    found = {(r.key, r.value): r.copies for r in traffic.duplicate_deliveries(messages).collect()}
    assert found and found == {pair: n for pair, n in counts.items() if n > 1}
