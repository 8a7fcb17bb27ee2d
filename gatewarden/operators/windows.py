"""Sliding-window traffic measures per client.

Windows are [start, start + length) with start a multiple of the slide since the
epoch, so with the default 60 s / 10 s every event lies in six windows. The
grouping key is (window, client_ip): a client that floods for days still spreads
over many keys, and the partial aggregate before the shuffle folds each task's
events for one key into a single row, so a hot client does not land whole in
one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewarden.settings import DEFAULTS, DetectorSettings


def _window(settings: DetectorSettings, ts: str = "event_timestamp"):
    return F.window(ts, settings.window, settings.slide)


def sliding_window_assign(events: DataFrame, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """One row per (event, window containing it): request_id, client_ip,
    event_timestamp, window_start, window_end."""
    return events.select(
        "request_id",
        "client_ip",
        "event_timestamp",
        _window(settings).alias("w"),
    ).select(
        "request_id",
        "client_ip",
        "event_timestamp",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
    )


def metric_aggregates():
    """The five window measures as aggregate expressions.

    total_requests counts every event; failed_logins counts status 401 on any
    endpoint; error_5xx_count counts status >= 500; avg_response_time is the
    mean of non-null latencies truncated toward zero; total_bytes sums non-null
    sizes. Null statuses count in neither status measure.
    """
    return [
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("status_code") == 401).alias("failed_logins"),
        F.count_if(F.col("status_code") >= 500).alias("error_5xx_count"),
        F.avg("response_time_ms").cast("int").alias("avg_response_time"),
        F.sum("bytes_sent").alias("total_bytes"),
    ]


def window_metrics(events: DataFrame, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Five measures per (window, client_ip). On a stream the caller adds the
    watermark first.

    Tables are grouped by the window start alone, a single timestamp, which
    makes shuffle rows smaller and hashing cheaper than the start/end struct;
    the end is added after the aggregate. Streams keep the struct, which
    carries the watermark that lets the state store evict closed windows.
    """
    if events.isStreaming:
        grouped = events.groupBy(_window(settings).alias("w"), "client_ip").agg(*metric_aggregates())
        start, end = F.col("w.start"), F.col("w.end")
    else:
        grouped = events.groupBy(_window(settings).start.alias("window_start"), "client_ip").agg(
            *metric_aggregates()
        )
        start = F.col("window_start")
        end = start + F.expr(f"INTERVAL {settings.window_seconds} SECONDS")
    return grouped.select(
        start.alias("window_start"),
        end.alias("window_end"),
        "client_ip",
        "total_requests",
        "failed_logins",
        "error_5xx_count",
        "avg_response_time",
        "total_bytes",
    )
