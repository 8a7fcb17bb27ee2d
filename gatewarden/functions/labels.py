"""Attack types, severities and the expressions that rank them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

DDOS = "DDoS_ATTACK"
BRUTE_FORCE = "BRUTE_FORCE"
ENDPOINT_ABUSE = "ENDPOINT_ABUSE"
ERROR_SPIKE = "HTTP_5XX_SPIKE"
EXFILTRATION = "PAYLOAD_EXFILTRATION"
NO_ATTACK = "NONE"
ML_ANOMALY = "ML_ANOMALY"
STATISTICAL_ANOMALY = "STATISTICAL_ANOMALY"

# Rule flags in priority order, with the attack type and severity each one gives.
# The first true flag decides; priority is not severity order.
RULES = [
    ("is_ddos", DDOS, "CRITICAL"),
    ("is_brute_force", BRUTE_FORCE, "HIGH"),
    ("is_endpoint_abuse", ENDPOINT_ABUSE, "MEDIUM"),
    ("is_error_spike", ERROR_SPIKE, "MEDIUM"),
    ("is_large_payload", EXFILTRATION, "HIGH"),
]
ATTACK_TYPES = [attack for _, attack, _ in RULES]

# Severity levels from highest to lowest.
SEVERITIES = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]


def severity_rank(col) -> Column:
    """4 for CRITICAL down to 1 for LOW; null for any other text."""
    c = F.col(col) if isinstance(col, str) else col
    return reduce(
        lambda acc, item: acc.when(c == item[1], F.lit(len(SEVERITIES) - item[0])),
        enumerate(SEVERITIES[1:], start=1),
        F.when(c == SEVERITIES[0], F.lit(len(SEVERITIES))),
    )


def severity_of_rank(rank) -> Column:
    """Inverse of `severity_rank`."""
    r = F.col(rank) if isinstance(rank, str) else rank
    out = F.when(r == len(SEVERITIES), F.lit(SEVERITIES[0]))
    for i, name in enumerate(SEVERITIES[1:], start=1):
        out = out.when(r == len(SEVERITIES) - i, F.lit(name))
    return out


def attack_priority(col) -> Column:
    """1 for the first rule's attack type up to 5 for the last; null otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    out = F.when(c == ATTACK_TYPES[0], F.lit(1))
    for i, name in enumerate(ATTACK_TYPES[1:], start=2):
        out = out.when(c == name, F.lit(i))
    return out
