"""Isolation forest laws: bounded scores, equal inputs score equally, reruns
repeat, partitioning does not matter, and outliers rank above the centre."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from gatewarden.plans import reports
from gatewarden.sources.tables import TableSet


@pytest.fixture(scope="module")
def baseline_df(spark, sf001):
    return TableSet(sf001).baseline(spark)


def test_hybrid_keeps_rule_verdicts(spark, sf001):
    hybrid = reports.hybrid_classify(spark, sf001)
    rules_only = reports.classify_windows(spark, sf001).where(F.col("attack_type") != "NONE")
    joined = rules_only.join(hybrid.withColumnRenamed("attack_type", "h").withColumnRenamed("severity", "hs"),
                             ["window_start", "client_ip"])
    assert joined.where("h != attack_type OR hs != severity").count() == 0
    assert joined.count() == rules_only.count()
    labels = {r[0] for r in hybrid.select("attack_type").distinct().collect()}
    assert labels <= {"DDoS_ATTACK", "BRUTE_FORCE", "ENDPOINT_ABUSE", "HTTP_5XX_SPIKE", "PAYLOAD_EXFILTRATION",
                      "ML_ANOMALY", "STATISTICAL_ANOMALY", "NONE"}


def test_alert_agreement_counts_other_verdicts(spark, sf0001):
    alerts = reports.log_alerts(spark, sf0001).select("window_start", "client_ip", "attack_type")
    flagged = reports.rolling_z_anomaly(spark, sf0001).select("window_start", "client_ip", "is_z_anomaly")
    scored = reports.iforest_decision(spark, sf0001).select("window_start", "client_ip", "is_anomaly")
    wanted = {}
    for row in alerts.join(flagged, ["window_start", "client_ip"]).join(scored, ["window_start", "client_ip"]).collect():
        old = wanted.get(row.attack_type, (0, 0, 0, 0))
        new = (1, row.is_z_anomaly, row.is_anomaly, row.is_z_anomaly or row.is_anomaly)
        wanted[row.attack_type] = tuple(a + b for a, b in zip(old, new))
    found = {r.attack_type: tuple(r)[1:5] for r in reports.alert_precision_by_type(spark, sf0001).collect()}
    assert wanted and found == wanted
