"""Topic records: (key, value) encoders for the request, alert and dead-letter
topics, and the broker source and sink.

Values are UTF-8 JSON objects. Instants are ISO-8601 UTC text with an offset,
to the microsecond, so decoding a value with the request parser gives back the
stored instant exactly. Null fields are written as JSON nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewarden.functions.timecols import iso_utc_text

DEFAULT_KEY = "default_key"
_JSON = {"ignoreNullFields": "false"}

ALERT_FIELDS = [
    "window_start",
    "window_end",
    "client_ip",
    "total_requests",
    "failed_logins",
    "error_5xx_count",
    "avg_response_time",
    "total_bytes",
    "attack_type",
    "severity",
    "anomaly_score",
]


def encode_events(events: DataFrame) -> DataFrame:
    """Stored request events as request-topic records, keyed by client IP, or
    `default_key` when the event has none."""
    value = F.struct(
        iso_utc_text("event_timestamp").alias("timestamp"),
        "request_id",
        "client_ip",
        "endpoint",
        "http_method",
        "status_code",
        "response_time_ms",
        "bytes_sent",
        "user_agent",
        "country",
    )
    return events.select(
        F.coalesce(F.col("client_ip"), F.lit(DEFAULT_KEY)).alias("key"),
        F.to_json(value, _JSON).alias("value"),
    )


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts as alert-topic records keyed by client IP."""
    fields = [
        iso_utc_text(c).alias(c) if c in ("window_start", "window_end") else F.col(c) for c in ALERT_FIELDS
    ]
    return alerts.select(F.col("client_ip").alias("key"), F.to_json(F.struct(*fields), _JSON).alias("value"))


def encode_dead_letters(letters: DataFrame) -> DataFrame:
    """Dead letters as dead-letter-topic records, with no key."""
    value = F.struct(
        "raw_payload", iso_utc_text("ingestion_time").alias("ingestion_time"), "error_reason"
    )
    return letters.select(F.lit(None).cast("string").alias("key"), F.to_json(value, _JSON).alias("value"))


def broker_stream(spark: SparkSession, bootstrap: str, topic: str, starting: str = "latest") -> DataFrame:
    """Subscribe to a topic. Needs the Kafka connector on the classpath; offline,
    `streaming.sources.message_files` gives a stream with the same columns."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )


def broker_records(kafka: DataFrame) -> DataFrame:
    """Give broker records the columns of the landed message table: the
    partition and offset, the broker's receive time as `arrival_ts`, and a
    landing id `msg_id` = partition * 2^40 + offset, unique per topic."""
    return kafka.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        "key",
        "value",
        F.col("timestamp").alias("arrival_ts"),
    )


def publish(records: DataFrame, bootstrap: str, topic: str) -> None:
    """Write (key, value) records to a topic in one batch."""
    (
        records.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("topic", topic)
        .option("kafka.acks", "1")
        .option("kafka.retries", "3")
        .save()
    )


def publish_stream(
    records: DataFrame, bootstrap: str, topic: str, checkpoint: str, mode: str = "append", trigger: dict | None = None
):
    """Start a stream writing (key, value) records to a topic."""
    writer = (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()
