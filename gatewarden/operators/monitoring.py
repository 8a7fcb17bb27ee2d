"""Monitoring views over the request log and the alert archive: headline
counters, severity counts, newest rows, a request-rate series and attacker
summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewarden.functions import labels
from gatewarden.functions.evidence import evidence_text
from gatewarden.functions.timecols import floor_timestamp, utc_clock
from gatewarden.settings import DEFAULTS, DetectorSettings


def running_totals(logs: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row: requests logged and alert rows stored. Two global counts, each
    computed with partial aggregation, then joined as two one-row frames."""
    events = logs.agg(F.count(F.lit(1)).alias("events_streamed"))
    raised = alerts.agg(F.count(F.lit(1)).alias("alerts_triggered"))
    return events.crossJoin(raised)


def severity_counts(alerts: DataFrame) -> DataFrame:
    """Alert rows per severity level: exactly four rows, CRITICAL to LOW, zero
    included. One global aggregate with a conditional count per level, then
    unpacked into rows; rows of any other severity are not counted."""
    counts = alerts.agg(
        *[F.count_if(F.col("severity") == level).alias(level) for level in labels.SEVERITIES]
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(level).alias("severity"), F.col(level).alias("alert_count"))
                    for level in labels.SEVERITIES
                ]
            )
        )
    )


def recent_logs(logs: DataFrame, n: int = 10) -> DataFrame:
    """The n newest requests in display form, with defaults for missing values."""
    return (
        logs.orderBy(
            F.desc("event_timestamp"),
            F.asc_nulls_last("client_ip"),
            F.asc_nulls_last("endpoint"),
            F.asc_nulls_last("request_id"),
        )
        .limit(n)
        .select(
            F.coalesce("client_ip", F.lit("?")).alias("ip"),
            F.coalesce("endpoint", F.lit("/")).alias("endpoint"),
            F.coalesce("status_code", F.lit(200)).alias("status"),
            F.coalesce("response_time_ms", F.lit(0)).alias("resp_ms"),
            utc_clock("event_timestamp").alias("ts"),
        )
    )


def alert_evidence(alerts: DataFrame) -> DataFrame:
    """Every alert row with its evidence text."""
    return alerts.select("window_start", "client_ip", "attack_type", evidence_text().alias("val"))


def recent_alerts(alerts: DataFrame, n: int = 10) -> DataFrame:
    """The n newest alert rows, newest window end first, with evidence text."""
    return (
        alerts.orderBy(F.desc("window_end"), "client_ip", F.desc("total_requests"), "attack_type")
        .limit(n)
        .select(
            "client_ip",
            "attack_type",
            "severity",
            evidence_text().alias("val"),
            F.col("window_end").alias("timestamp"),
        )
    )


def request_rate_series(logs: DataFrame, n: int = 12, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Request counts for the latest n 10-second buckets that have requests,
    oldest first. The count is a partial aggregate per bucket; only n rows
    reach the final sort."""
    step = settings.rate_bucket_seconds
    counts = logs.groupBy(floor_timestamp("event_timestamp", step).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("req_count")
    )
    latest = counts.orderBy(F.desc("bucket_start")).limit(n)
    return latest.select("bucket_start", utc_clock("bucket_start").alias("label"), "req_count").orderBy(
        "bucket_start"
    )


def attacker_summary(alerts: DataFrame) -> DataFrame:
    """Per (client_ip, attack_type, severity): alert rows, summed requests and
    first window start."""
    return alerts.groupBy("client_ip", "attack_type", "severity").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.sum("total_requests").alias("total_volume"),
        F.min("window_start").alias("first_seen"),
    )


def attacker_summary_filtered(
    alerts: DataFrame,
    severities: tuple[str, ...] | None = ("CRITICAL", "HIGH"),
    attack_types: tuple[str, ...] | None = None,
) -> DataFrame:
    """The attacker summary restricted to severities and, when given, attack
    types. The filter is applied to the alert rows, before grouping."""
    rows = alerts
    if severities is not None:
        rows = rows.where(F.col("severity").isin(list(severities)))
    if attack_types is not None:
        rows = rows.where(F.col("attack_type").isin(list(attack_types)))
    return attacker_summary(rows)


def large_payload_events(
    logs: DataFrame, settings: DetectorSettings = DEFAULTS, threshold: int | None = None
) -> DataFrame:
    """Single requests whose response exceeded the payload threshold."""
    limit = settings.payload_bytes if threshold is None else threshold
    return logs.where(F.col("bytes_sent") > limit)
