"""Fixed schemas of the wire event, the stored tables and the topic records.

Schemas are declared, never inferred: a scan over thousands of day folders must
not sample files, and `dt` must stay text rather than be guessed as a date.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of a request event as the gateway sends it, in wire order.
WIRE_EVENT = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("http_method", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("response_time_ms", T.IntegerType()),
        T.StructField("bytes_sent", T.LongType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)
WIRE_FIELDS = [f.name for f in WIRE_EVENT.fields]

# Raw broker records as landed from the request topic.
MESSAGES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

# Stored request log: the wire event without its timestamp text, plus the parsed
# event time and the day partition.
RAW_LOG = T.StructType(
    [f for f in WIRE_EVENT.fields if f.name != "timestamp"]
    + [
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("dt", T.StringType()),
    ]
)
RAW_LOG_COLUMNS = [f.name for f in RAW_LOG.fields]

# Five per-window measures, in feature order.
METRIC_COLUMNS = [
    "total_requests",
    "failed_logins",
    "error_5xx_count",
    "avg_response_time",
    "total_bytes",
]

WINDOW_METRICS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("total_requests", T.LongType()),
        T.StructField("failed_logins", T.LongType()),
        T.StructField("error_5xx_count", T.LongType()),
        T.StructField("avg_response_time", T.IntegerType()),
        T.StructField("total_bytes", T.LongType()),
    ]
)

ALERT = T.StructType(
    WINDOW_METRICS.fields
    + [
        T.StructField("attack_type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("anomaly_score", T.DoubleType()),
        T.StructField("dt", T.StringType()),
    ]
)
ALERT_COLUMNS = [f.name for f in ALERT.fields]

DEAD_LETTER = T.StructType(
    [
        T.StructField("raw_payload", T.StringType()),
        T.StructField("ingestion_time", T.TimestampType()),
        T.StructField("error_reason", T.StringType()),
    ]
)
DEAD_LETTER_COLUMNS = [f.name for f in DEAD_LETTER.fields]

BASELINE_WINDOWS = T.StructType(
    [
        T.StructField("baseline_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("total_requests", T.LongType()),
        T.StructField("failed_logins", T.LongType()),
        T.StructField("error_5xx_count", T.LongType()),
        T.StructField("avg_response_time", T.IntegerType()),
        T.StructField("total_bytes", T.LongType()),
    ]
)
