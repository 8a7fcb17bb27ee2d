"""Forensic reports over the alert archive and the request log.

The archive holds one row per update of a window, so counts here are counts of
stored rows, and summed request volumes count a request once per window it fell
in. Sorts append their grouping keys, so every limit is deterministic.

Joins of alerts with logs are on client IP alone and have no time bound. They
are written to aggregate before joining: each side is reduced to one row per
key first, which also folds the rows of a flooding client into a handful of
rows, so the join neither fans out nor skews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewarden.functions import labels
from gatewarden.functions.timecols import utc_hour

VOLUME_ATTACKS = [labels.DDOS, labels.ENDPOINT_ABUSE]


def _rank_attackers(alerts: DataFrame, count_name: str) -> DataFrame:
    return (
        alerts.groupBy("client_ip", "attack_type")
        .agg(F.count(F.lit(1)).alias(count_name), F.sum("total_requests").alias("total_volume"))
        .orderBy(F.desc("total_volume"), "client_ip", "attack_type")
    )


def top_attackers(alerts: DataFrame, n: int = 5) -> DataFrame:
    """The n (client_ip, attack_type) pairs with the greatest summed requests."""
    return _rank_attackers(alerts, "attack_instances").limit(n)


def attacker_ranking(alerts: DataFrame) -> DataFrame:
    """Every (client_ip, attack_type) pair by summed requests, largest first."""
    return _rank_attackers(alerts, "alert_count")


def brute_force_timeline(alerts: DataFrame, min_failed: int | None = 10) -> DataFrame:
    """Brute-force alerts with more than `min_failed` failed logins, newest first."""
    rows = alerts.where(F.col("attack_type") == labels.BRUTE_FORCE)
    if min_failed is not None:
        rows = rows.where(F.col("failed_logins") > min_failed)
    return rows.select(
        "window_start", "window_end", "client_ip", "failed_logins", "anomaly_score"
    ).orderBy(F.desc("window_start"), "client_ip", F.desc("failed_logins"))


def brute_force_detail(alerts: DataFrame) -> DataFrame:
    """All brute-force alerts with failed logins and scores, newest first."""
    return brute_force_timeline(alerts, None).drop("window_end")


def hourly_distribution(alerts: DataFrame) -> DataFrame:
    """Alert rows per UTC hour of window_start and attack type, across all days."""
    return (
        alerts.groupBy(utc_hour("window_start").alias("attack_hour"), "attack_type")
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .orderBy("attack_hour", "attack_type")
    )


def hourly_incidents(alerts: DataFrame) -> DataFrame:
    """`hourly_distribution` under the operations guide's column names."""
    return hourly_distribution(alerts).toDF("hour", "attack_type", "incidents")


def daily_severity(alerts: DataFrame) -> DataFrame:
    """Alert rows and summed requests per stored day and severity."""
    return (
        alerts.groupBy("dt", "severity")
        .agg(F.count(F.lit(1)).alias("total_alerts"), F.sum("total_requests").alias("impacted_requests"))
        .orderBy(F.desc("dt"), F.desc("total_alerts"), "severity")
    )


def critical_alerts(alerts_of_day: DataFrame) -> DataFrame:
    """CRITICAL alerts only; pass the rows of one day partition."""
    return alerts_of_day.where(F.col("severity") == "CRITICAL")


def targeted_endpoints(alerts: DataFrame, logs: DataFrame) -> DataFrame:
    """Endpoints used by clients with flood or abuse alerts.

    Each alert pairs with every log row of its client: attacking_ips counts the
    pairs (not distinct addresses) and total_hits sums the alert's
    total_requests over them. Both sides are folded per client first and the
    pair counts are recovered by multiplication, in decimals, as these grow with
    the square of the data. A figure too large for a bigint is null; the order
    still follows the exact one.
    """
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    per_client = (
        alerts.where(F.col("attack_type").isin(VOLUME_ATTACKS))
        .groupBy("client_ip")
        .agg(F.count(F.lit(1)).alias("n_alerts"), F.sum("total_requests").alias("volume"))
    )
    per_endpoint = logs.groupBy("client_ip", "endpoint").agg(F.count(F.lit(1)).alias("n_logs"))
    return (
        per_endpoint.join(per_client, "client_ip")
        .groupBy("endpoint")
        .agg(
            F.sum(wide("n_logs") * wide("n_alerts")).alias("pairs"),
            F.sum(wide("n_logs") * wide("volume")).alias("hits"),
        )
        .orderBy(F.desc("hits"), "endpoint")
        .select("endpoint", F.col("pairs").try_cast("bigint").alias("attacking_ips"), F.col("hits").try_cast("bigint").alias("total_hits"))
    )


def geo_threat_matrix(alerts: DataFrame, logs: DataFrame) -> DataFrame:
    """Distinct alerted clients per request country and attack type. Both sides
    are made distinct per client first, so the join emits each (client,
    country, type) once and a plain count is the distinct count."""
    types = alerts.select("client_ip", "attack_type").distinct()
    countries = logs.select("client_ip", "country").distinct()
    return (
        countries.join(types, "client_ip")
        .groupBy("country", "attack_type")
        .agg(F.count(F.lit(1)).alias("unique_attackers"))
        .orderBy(F.desc("unique_attackers"), F.asc_nulls_first("country"), "attack_type")
    )


def alert_window_endpoints(alerts: DataFrame, logs: DataFrame, slide_seconds: int = 10) -> DataFrame:
    """Per flood or abuse alert window, the client's requests per endpoint inside it.

    Requests are counted per client, endpoint and slide first, and only these
    counts are joined, each to the windows that hold its whole slide. The detector's
    windows consist of whole slides. Where others begin or end within a slide, that
    slide's single requests are joined by their exact time.
    """
    step = slide_seconds * 1_000_000
    slides = F.sequence(F.floor(F.unix_micros("window_start") / step), F.floor((F.unix_micros("window_end") - 1) / step))
    windows = (
        alerts.where(F.col("attack_type").isin(VOLUME_ATTACKS) & (F.col("window_end") > F.col("window_start")))
        .select("window_start", "window_end", "client_ip")
        .distinct()
        .select("*", F.explode(slides).alias("slide"))
    )
    starts, ends = F.unix_micros("window_start") <= F.col("slide") * step, F.unix_micros("window_end") >= (F.col("slide") + 1) * step
    measures = [
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") == 401).alias("failed_logins"),
        F.count_if(F.col("status_code") >= 500).alias("errors_5xx"),
        F.sum("bytes_sent").alias("bytes"),
    ]
    placed = logs.withColumn("slide", F.floor(F.unix_micros("event_timestamp") / step))
    whole = placed.groupBy("client_ip", "endpoint", "slide").agg(*measures).join(windows.where(starts & ends), ["client_ip", "slide"])
    inside = (F.col("event_timestamp") >= F.col("window_start")) & (F.col("event_timestamp") < F.col("window_end"))
    partial = placed.join(windows.where(~(starts & ends)), ["client_ip", "slide"]).where(inside)
    columns = ["window_start", "client_ip", "endpoint"]
    return (
        whole.select(*columns, "requests", "failed_logins", "errors_5xx", "bytes")
        .unionByName(partial.groupBy(*columns).agg(*measures))
        .groupBy(*columns)
        .agg(*(F.sum(name).alias(name) for name in ("requests", "failed_logins", "errors_5xx", "bytes")))
    )


def incident_timeline(alerts: DataFrame) -> DataFrame:
    """Merge each client's overlapping or touching alert windows of one attack
    type into incidents.

    Windows are first folded to one row per (client, type, window_start); a
    window opens a new incident when it starts after the greatest end seen so
    far (gaps and islands with two running window functions). The per-group
    sort holds at most one row per window start of the client, which is bounded
    by the time span, not by the number of requests.
    """
    per_window = alerts.groupBy("client_ip", "attack_type", "window_start").agg(
        F.max("window_end").alias("window_end"),
        F.count(F.lit(1)).alias("rows"),
        F.max("total_requests").alias("peak_requests"),
        F.max(labels.severity_rank("severity")).alias("peak_rank"),
    )
    ordered = Window.partitionBy("client_ip", "attack_type").orderBy("window_start")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    starts = per_window.withColumn(
        "opens",
        F.when(
            F.max("window_end").over(before).isNull()
            | (F.col("window_start") > F.max("window_end").over(before)),
            1,
        ).otherwise(0),
    ).withColumn("incident", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("client_ip", "attack_type", "incident").agg(
        F.min("window_start").alias("incident_start"),
        F.max("window_end").alias("incident_end"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("rows").alias("alert_rows"),
        F.max("peak_requests").alias("peak_requests"),
        labels.severity_of_rank(F.max("peak_rank")).alias("peak_severity"),
    ).drop("incident")


def client_risk_profile(logs: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per client seen in the logs or the alerts: traffic, failures and
    the alerts raised against it. A client missing from one side gets zero
    counts and an empty type list from it."""
    traffic = logs.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") == 401).alias("failed_logins"),
        F.count_if(F.col("status_code") >= 500).alias("errors_5xx"),
        F.sum("bytes_sent").alias("bytes"),
        F.min("event_timestamp").alias("first_request"),
        F.max("event_timestamp").alias("last_request"),
        F.count_distinct("endpoint").alias("endpoints"),
        F.count_distinct("country").alias("countries"),
    )
    raised = alerts.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("alert_rows"),
        F.count_distinct("window_start").alias("alert_windows"),
        F.array_sort(F.collect_set("attack_type")).alias("attack_types"),
        labels.severity_of_rank(F.max(labels.severity_rank("severity"))).alias("top_severity"),
    )
    zero = F.lit(0).cast("long")
    return traffic.join(raised, "client_ip", "full_outer").select(
        "client_ip",
        F.coalesce("requests", zero).alias("requests"),
        F.coalesce("failed_logins", zero).alias("failed_logins"),
        F.coalesce("errors_5xx", zero).alias("errors_5xx"),
        "bytes",
        "first_request",
        "last_request",
        F.coalesce("endpoints", zero).alias("endpoints"),
        F.coalesce("countries", zero).alias("countries"),
        F.coalesce("alert_rows", zero).alias("alert_rows"),
        F.coalesce("alert_windows", zero).alias("alert_windows"),
        F.coalesce("attack_types", F.array().cast("array<string>")).alias("attack_types"),
        "top_severity",
    )


def final_alert_updates(alerts: DataFrame) -> DataFrame:
    """Fold update-mode alert rows into one final row per (window_start, client_ip).

    The final update is the greatest by total_requests, failed_logins,
    error_5xx_count, total_bytes, avg_response_time (nulls lowest), then the
    attack type earliest in rule priority, then the greatest anomaly_score
    (null lowest); the remaining columns only break exact ties. A max over a
    struct is associative, so folding again, in any order or batches, gives
    the same rows, and the partial aggregate keeps the shuffle small.
    """
    order = F.struct(
        F.col("total_requests").alias("k1"),
        F.col("failed_logins").alias("k2"),
        F.col("error_5xx_count").alias("k3"),
        F.col("total_bytes").alias("k4"),
        F.col("avg_response_time").alias("k5"),
        (-labels.attack_priority("attack_type")).alias("k6"),
        F.col("anomaly_score").alias("k7"),
        F.col("window_end").alias("k8"),
        F.col("severity").alias("k9"),
        F.col("attack_type").alias("k10"),
        F.col("dt").alias("k11"),
    )
    best = alerts.groupBy("window_start", "client_ip").agg(F.max(order).alias("b"))
    return best.select(
        "window_start",
        F.col("b.k8").alias("window_end"),
        "client_ip",
        F.col("b.k1").alias("total_requests"),
        F.col("b.k2").alias("failed_logins"),
        F.col("b.k3").alias("error_5xx_count"),
        F.col("b.k5").alias("avg_response_time"),
        F.col("b.k4").alias("total_bytes"),
        F.col("b.k10").alias("attack_type"),
        F.col("b.k9").alias("severity"),
        F.col("b.k7").alias("anomaly_score"),
        F.col("b.k11").alias("dt"),
    )
