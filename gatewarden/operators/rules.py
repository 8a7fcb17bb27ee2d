"""Threshold rules over window measures, and the classification they drive.

Every comparison is strict, and every flag is false rather than null when a
measure is missing. Flags and labels are plain projections, so they run on
streams and tables alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewarden.functions import labels
from gatewarden.functions.timecols import utc_day
from gatewarden.schemas import ALERT_COLUMNS, WINDOW_METRICS
from gatewarden.settings import DEFAULTS, DetectorSettings

KEY = ["window_start", "client_ip"]
METRIC_FIELDS = [f.name for f in WINDOW_METRICS.fields]


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def ddos_flag(settings: DetectorSettings = DEFAULTS) -> Column:
    """Request flood: total_requests above the flood threshold."""
    return _flag(F.col("total_requests") > settings.flood_requests)


def brute_force_flag(settings: DetectorSettings = DEFAULTS) -> Column:
    """Credential guessing: 401 responses above the threshold."""
    return _flag(F.col("failed_logins") > settings.failed_logins)


def endpoint_abuse_flag(settings: DetectorSettings = DEFAULTS) -> Column:
    """Busy window with a truncated mean latency above the latency limit. The
    endpoint itself is not looked at."""
    return _flag(
        (F.col("total_requests") > settings.abuse_hits)
        & (F.col("avg_response_time") > settings.abuse_latency_ms)
    )


def error_spike_flag(settings: DetectorSettings = DEFAULTS) -> Column:
    """Enough requests and a 5xx share above the rate. The share is compared
    exactly, in decimal: errors > requests * rate."""
    rate = F.lit(settings.error_rate)
    return _flag(
        (F.col("total_requests") > settings.error_min_requests)
        & (F.col("error_5xx_count").cast("decimal(20,0)") > F.col("total_requests") * rate)
    )


def large_payload_flag(settings: DetectorSettings = DEFAULTS) -> Column:
    """Summed response bytes of the window above the payload threshold."""
    return _flag(F.col("total_bytes") > settings.payload_bytes)


FLAGS = {
    "is_ddos": ddos_flag,
    "is_brute_force": brute_force_flag,
    "is_endpoint_abuse": endpoint_abuse_flag,
    "is_error_spike": error_spike_flag,
    "is_large_payload": large_payload_flag,
}


def detect(metrics: DataFrame, flag: str, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """(window_start, client_ip, <flag>) for one rule."""
    return metrics.select(*KEY, FLAGS[flag](settings).alias(flag))


def with_flags(metrics: DataFrame, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Window measures with all five rule flags."""
    return metrics.select("*", *[make(settings).alias(name) for name, make in FLAGS.items()])


def attack_type_of(flags: dict[str, Column]) -> tuple[Column, Column]:
    """(attack_type, severity) from the first true flag in rule priority."""
    attack = None
    severity = None
    for name, attack_name, severity_name in labels.RULES:
        cond = flags[name]
        attack = F.when(cond, F.lit(attack_name)) if attack is None else attack.when(cond, F.lit(attack_name))
        severity = (
            F.when(cond, F.lit(severity_name)) if severity is None else severity.when(cond, F.lit(severity_name))
        )
    return attack.otherwise(F.lit(labels.NO_ATTACK)), severity.otherwise(F.lit("LOW"))


def classify_windows(metrics: DataFrame, settings: DetectorSettings = DEFAULTS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every window with its attack type, severity and rule score (0.95 for an
    attack, 0.05 for none). `keep` names further columns to carry through."""
    attack, severity = attack_type_of({name: make(settings) for name, make in FLAGS.items()})
    return metrics.select(
        *METRIC_FIELDS,
        *keep,
        attack.alias("attack_type"),
        severity.alias("severity"),
        F.when(attack != labels.NO_ATTACK, F.lit(settings.attack_score))
        .otherwise(F.lit(settings.quiet_score))
        .cast("double")
        .alias("anomaly_score"),
    )


def alerts(classified: DataFrame) -> DataFrame:
    """Attack windows in the alert layout, with `dt` the UTC day of window_start."""
    return classified.where(F.col("attack_type") != labels.NO_ATTACK).select(
        *[c for c in ALERT_COLUMNS if c != "dt"], utc_day("window_start").alias("dt")
    )
