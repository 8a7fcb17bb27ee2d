"""Short evidence text for an alert, from the metric behind its attack type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatewarden.functions import labels

MIB = 1_048_576


def evidence_text(
    attack_type="attack_type",
    total_requests="total_requests",
    failed_logins="failed_logins",
    error_5xx_count="error_5xx_count",
    avg_response_time="avg_response_time",
    total_bytes="total_bytes",
) -> Column:
    """'N req/min', 'N failed logins/min', 'Nms avg lat', 'N% error rate' or
    'N.0 MB payload' (whole mebibytes, floored). Null when the metric is null,
    the window has no requests, or the type is not a rule type."""
    t, req, fail, err, lat, size = (
        F.col(c) if isinstance(c, str) else c
        for c in (attack_type, total_requests, failed_logins, error_5xx_count, avg_response_time, total_bytes)
    )
    error_pct = F.floor(F.try_divide(err * F.lit(100), req))
    mib = F.floor(size / F.lit(MIB))
    text = (
        F.when(t == labels.DDOS, F.concat(req.cast("string"), F.lit(" req/min")))
        .when(t == labels.BRUTE_FORCE, F.concat(fail.cast("string"), F.lit(" failed logins/min")))
        .when(t == labels.ENDPOINT_ABUSE, F.concat(lat.cast("string"), F.lit("ms avg lat")))
        .when(t == labels.ERROR_SPIKE, F.concat(error_pct.cast("string"), F.lit("% error rate")))
        .when(t == labels.EXFILTRATION, F.concat(mib.cast("string"), F.lit(".0 MB payload")))
    )
    return F.when((req.isNull()) | (req != 0), text)
