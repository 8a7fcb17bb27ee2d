"""Late events correct alerts, and rejected records get a second reading."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gatewarden.operators import ingest, redrive
from gatewarden.plans import jobs, reports
from gatewarden.schemas import ALERT, ALERT_COLUMNS, MESSAGES, RAW_LOG
from gatewarden.sources.warehouse import Warehouse
from gatewarden.streaming import jobs as streams
from gatewarden.streaming.corrections import correct_alerts


def test_late_events_are_read_once(spark, scratch, monkeypatch):
    # Made-up requests: a flood that came late, and a later one that closes its windows.
    times = ["2026-03-02 10:00:05"] * 120 + ["2026-03-02 10:30:00"]
    given = spark.createDataFrame([(time, "10.0.0.1", "/", "2026-03-02") for time in times], "event_timestamp string, client_ip string, endpoint string, dt string")
    events = given.select(*((F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_LOG))
    warehouse, read = Warehouse(scratch + "/tables"), spark.sparkContext.accumulator(0)
    warehouse.append_raw_logs(events)
    warehouse.append_late_events(events.where("event_timestamp < '2026-03-02 10:30:00'"))
    warehouse.append_alerts(spark.createDataFrame([], ALERT))
    late_events = Warehouse.late_events
    counted = F.udf(lambda client: read.add(1) is None, "boolean")
    monkeypatch.setattr(Warehouse, "late_events", lambda self, session: late_events(self, session).where(counted("client_ip")))
    correct_alerts(spark, warehouse)
    assert read.value == 120
    assert [r.total_requests for r in warehouse.alerts(spark).collect()] == [120] * 6


def test_second_reading_of_rejected_records(spark):
    # Made-up records with the faults of some senders.
    good = {"timestamp": "2026-03-02T10:00:00Z", "client_ip": "10.0.0.1", "endpoint": "/é \"q\"", "status_code": 200, "bytes_sent": "7"}
    renamed = {name.upper(): value for name, value in good.items()}
    texts = {
        1: json.dumps(renamed),
        2: json.dumps([good]),
        3: json.dumps(good | {"timestamp": 1772445600}),
        4: json.dumps([renamed | {"TIMESTAMP": "1772445600"}]),
        5: json.dumps(renamed | {"client_ip": "10.0.0.2"}),  # names one field twice
        6: json.dumps([good, good]),
        7: json.dumps(good)[:-3],
        8: json.dumps(good | {"timestamp": "17724456001"}),
        9: json.dumps(renamed) + " more",
        10: "[]",
        11: None,
        12: json.dumps({"Client_IP": "10.0.0.1"}),
    }
    rows = spark.createDataFrame([(i, t and t.encode(), None) for i, t in texts.items()], "msg_id long, value binary, arrival_ts timestamp")
    letters = ingest.dead_letters(ingest.prepare(rows, keep=("msg_id", "arrival_ts")), keep=("msg_id",))
    assert letters.count() == len(texts)
    recovered, left = redrive.redrive(letters)
    found = {r.msg_id: (r.client_ip, r.endpoint, r.status_code, r.bytes_sent, str(r.event_timestamp), r.dt) for r in recovered.collect()}
    assert found == dict.fromkeys([1, 2, 3, 4], ("10.0.0.1", "/é \"q\"", 200, None, "2026-03-02 10:00:00", "2026-03-02"))
    assert {r.raw_payload for r in left.collect()} == {text for i, text in texts.items() if i > 4}


def test_recovered_and_remaining_letters_add_up(spark, sf001):
    recovered = jobs.redrive_dead_letters(spark, sf001)
    assert 0 < recovered.count() < reports.dead_letters(spark, sf001).count()
    assert recovered.join(reports.valid_events(spark, sf001), "msg_id").isEmpty()


def test_rules_can_be_called_in_statements(spark, sf001):
    statement = "SELECT count(*) AS n FROM threat_alerts WHERE evidence_of(attack_type, total_requests, failed_logins, error_5xx_count, avg_response_time, total_bytes) IS NOT NULL"
    assert jobs.sql_query(spark, sf001, statement).first()["n"] == reports.alert_evidence(spark, sf001).where("val IS NOT NULL").count()
    calls = "attack_type_of(null, null, null, null, null), attack_type_of(20, 0, 4, null, null), attack_type_of(20, 0, 5, 1, 1), severity_of(null)"
    assert tuple(jobs.sql_query(spark, sf001, f"SELECT {calls}").first()) == ("NONE", "NONE", "HTTP_5XX_SPIKE", "LOW")
