"""The detection rules as SQL functions, for statements that judge any traffic figures.

They are plain SQL, so Spark puts them into the plan of the statement that calls them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from gatewarden.functions import labels
from gatewarden.functions.evidence import MIB
from gatewarden.settings import DEFAULTS, DetectorSettings

MEASURES = "total_requests BIGINT, failed_logins BIGINT, error_5xx_count BIGINT, avg_response_time BIGINT, total_bytes BIGINT"


def register_functions(spark: SparkSession, settings: DetectorSettings = DEFAULTS) -> None:
    """Make `attack_type_of`, `severity_of` and `evidence_of` callable in this session.

    - attack_type_of(measures): the first rule that the five window measures break, or
      NONE; a null measure breaks no rule;
    - severity_of(attack_type): the severity of a rule's attack type, LOW for other text;
    - evidence_of(attack_type, measures): a short text with the measure behind the type.
    """
    conditions = {
        "is_ddos": f"total_requests > {settings.flood_requests}",
        "is_brute_force": f"failed_logins > {settings.failed_logins}",
        "is_endpoint_abuse": f"total_requests > {settings.abuse_hits} AND avg_response_time > {settings.abuse_latency_ms}",
        "is_error_spike": f"total_requests > {settings.error_min_requests} AND error_5xx_count > total_requests * {settings.error_rate}BD",
        "is_large_payload": f"total_bytes > {settings.payload_bytes}",
    }
    texts = {
        labels.DDOS: "concat(total_requests, ' req/min')",
        labels.BRUTE_FORCE: "concat(failed_logins, ' failed logins/min')",
        labels.ENDPOINT_ABUSE: "concat(avg_response_time, 'ms avg lat')",
        labels.ERROR_SPIKE: "concat(floor(try_divide(error_5xx_count * 100, total_requests)), '% error rate')",
        labels.EXFILTRATION: f"concat(floor(total_bytes / {MIB}), '.0 MB payload')",
    }
    cases = {
        f"attack_type_of({MEASURES})": [*(f"WHEN {conditions[flag]} THEN '{attack}'" for flag, attack, _ in labels.RULES), f"ELSE '{labels.NO_ATTACK}'"],
        "severity_of(attack_type STRING)": [*(f"WHEN attack_type = '{attack}' THEN '{severity}'" for _, attack, severity in labels.RULES), "ELSE 'LOW'"],
        f"evidence_of(attack_type STRING, {MEASURES})": ["WHEN total_requests = 0 THEN NULL", *(f"WHEN attack_type = '{attack}' THEN {text}" for attack, text in texts.items())],
    }
    for signature, branches in cases.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS STRING RETURN CASE {' '.join(branches)} END")
