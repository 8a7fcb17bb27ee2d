"""Hybrid classification: rules first, then the isolation forest, then the
rolling z-score.

The rules and the forest score are projections of the window measures. The rolling
z-score also needs each client's previous windows: from a table they come with
`baseline.with_prior_windows`, on a stream from state (`streaming.verdicts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewarden.functions import labels
from gatewarden.operators import rules
from gatewarden.operators.baseline import PRIOR, prior_z, with_prior_windows
from gatewarden.operators.forest import ForestArrays, forest_score_column
from gatewarden.settings import DEFAULTS, DetectorSettings


def scored(known: DataFrame, forest: ForestArrays, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Windows with the statistics of their previous windows, judged by the rules,
    and whether the forest (`forest_hit`) and the rolling z-score (`z_hit`) flag them."""
    flags = {"forest_hit": F.col("forest_score") > settings.anomaly_cut, "z_hit": prior_z() > settings.z_multiplier}
    return rules.classify_windows(known, settings, keep=PRIOR).withColumn("forest_score", forest_score_column(forest)).withColumns(flags)


def verdicts(metrics: DataFrame, forest: ForestArrays, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """All three verdicts of each stored window."""
    return scored(with_prior_windows(metrics, settings), forest, settings)


def alert_agreement(metrics: DataFrame, forest: ForestArrays, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Per attack type of the rules: its windows, those the rolling z-score and
    the forest also flag, those that at least one of them flags, and their share."""
    alerts = verdicts(metrics, forest, settings).where(F.col("attack_type") != labels.NO_ATTACK)
    counts = alerts.groupBy("attack_type").agg(
        F.count("*").alias("alert_windows"),
        F.count_if("z_hit").alias("z_windows"),
        F.count_if("forest_hit").alias("forest_windows"),
        F.count_if(F.col("z_hit") | F.col("forest_hit")).alias("agreed_windows"),
    )
    return counts.withColumn("agreement", F.col("agreed_windows") / F.col("alert_windows"))


def classify(judged: DataFrame, settings: DetectorSettings = DEFAULTS, keep: list[str] = rules.KEY) -> DataFrame:
    """Rule attack types first, then ML_ANOMALY above the forest cut, then
    STATISTICAL_ANOMALY above the rolling z multiplier, else NONE."""
    rule_hit = F.col("attack_type") != labels.NO_ATTACK
    ml_hit, z_hit = F.col("forest_hit"), F.col("z_hit")
    return judged.select(
        *keep,
        F.when(rule_hit, F.col("attack_type"))
        .when(ml_hit, F.lit(labels.ML_ANOMALY))
        .when(z_hit, F.lit(labels.STATISTICAL_ANOMALY))
        .otherwise(F.lit(labels.NO_ATTACK))
        .alias("attack_type"),
        F.when(rule_hit, F.col("severity")).otherwise(F.lit("LOW")).alias("severity"),
        F.when(rule_hit, F.col("anomaly_score"))
        .when(ml_hit | z_hit, F.col("forest_score"))
        .otherwise(F.lit(settings.quiet_score))
        .alias("anomaly_score"),
    )


def hybrid_classify(metrics: DataFrame, forest: ForestArrays, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """One attack type, severity and score for every stored window."""
    return classify(verdicts(metrics, forest, settings), settings)
