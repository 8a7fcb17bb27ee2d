"""Topic encoders: decoding a value gives back what was stored."""

import json

from pyspark.sql import functions as F

from gatewarden.operators import ingest
from gatewarden.plans import jobs, reports
from gatewarden.schemas import MESSAGES, WIRE_FIELDS
from gatewarden.sources import topics
from gatewarden.sources.tables import TableSet


def test_events_round_trip_through_the_parser(spark, sf001):
    logs = TableSet(sf001).raw_logs(spark)
    encoded = jobs.publish_events(spark, sf001)
    as_messages = encoded.select(
        F.monotonically_increasing_id().alias("msg_id"), F.lit("t").alias("topic"), F.lit(0).alias("topic_partition"),
        F.lit(0).cast("long").alias("topic_offset"), F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"), F.current_timestamp().alias("arrival_ts"),
    ).select(*[f.name for f in MESSAGES.fields])
    parsed = ingest.prepare(as_messages).select(*[f for f in WIRE_FIELDS if f != "timestamp"], "event_timestamp")
    original = logs.select(*[f for f in WIRE_FIELDS if f != "timestamp"], "event_timestamp")
    assert parsed.exceptAll(original).count() == 0 and original.exceptAll(parsed).count() == 0
    keys = encoded.select("key").exceptAll(logs.select(F.coalesce("client_ip", F.lit("default_key"))))
    assert keys.count() == 0


def test_alerts_decode_to_stored_values(spark, sf001):
    stored = {(r["client_ip"], r["window_start"].isoformat(), r["total_requests"], r["attack_type"]): r
              for r in TableSet(sf001).alerts(spark).collect()}
    for r in jobs.publish_alerts(spark, sf001).collect():
        v = json.loads(r["value"])
        assert r["key"] == v["client_ip"]
        assert v["window_start"].endswith("+00:00")
        key = (v["client_ip"], v["window_start"][:-6].replace(".000000", ""), v["total_requests"], v["attack_type"])
        assert key in stored
        assert v["anomaly_score"] == stored[key]["anomaly_score"]


def test_dead_letters_decode_exactly(spark, sf001):
    letters = sorted(
        (r["raw_payload"] or "", r["error_reason"]) for r in reports.dead_letters(spark, sf001).collect()
    )
    decoded = sorted(
        (json.loads(r["value"])["raw_payload"] or "", json.loads(r["value"])["error_reason"])
        for r in jobs.publish_dead_letters(spark, sf001).collect()
    )
    assert decoded == letters


def test_publish_jobs_send_their_records(spark, sf0001, monkeypatch):
    """The writer is replaced, as no broker is at hand."""
    sent = {}
    monkeypatch.setattr(topics, "publish", lambda records, bootstrap, topic: sent.update({topic: (bootstrap, records.count())}))
    expected = {}
    for job, topic in ((jobs.publish_events, "api-raw-logs"), (jobs.publish_alerts, "threat-alerts"), (jobs.publish_dead_letters, "dead-letter-events")):
        expected[topic] = ("broker:9092", job(spark, sf0001, "broker:9092").count())
    assert sent == expected and all(n for _, n in sent.values())


def test_broker_records_have_the_landed_columns(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    rows = spark.createDataFrame([(b"k", b"{}", "t", 2, 7, None, 0)], schema)
    row = topics.broker_records(rows).first()
    assert row.msg_id == 2 * 2**40 + 7 and (row.topic_partition, row.topic_offset, row.arrival_ts) == (2, 7, None)
