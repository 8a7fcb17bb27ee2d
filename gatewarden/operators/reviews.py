"""Checks of the detector itself: archived against recomputed alerts, how many
windows other thresholds would flag, and what blocking alerted clients would stop."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewarden.functions import labels
from gatewarden.functions.timecols import MICROS_PER_HOUR, MICROS_PER_SECOND
from gatewarden.operators import rules
from gatewarden.operators.forensics import final_alert_updates
from gatewarden.schemas import METRIC_COLUMNS
from gatewarden.settings import DEFAULTS, DetectorSettings

# Each rule's main threshold; the others bound when a rule applies at all.
MAIN_THRESHOLDS = {
    "is_ddos": "flood_requests",
    "is_brute_force": "failed_logins",
    "is_endpoint_abuse": "abuse_hits",
    "is_error_spike": "error_rate",
    "is_large_payload": "payload_bytes",
}


def reconcile_alerts(archived: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Every alert window of either side with its status: SAME, DIFFERENT,
    ARCHIVE_ONLY or LOGS_ONLY.

    The archive is folded to each window's final update first. Windows are the same
    if all five measures and the attack type agree.
    """
    compared = [*METRIC_COLUMNS, "attack_type"]
    old, new = (side.select(*rules.KEY, F.struct(*compared).alias(name)) for side, name in ((final_alert_updates(archived), "old"), (recomputed, "new")))
    status = (
        F.when(F.col("new").isNull(), "ARCHIVE_ONLY")
        .when(F.col("old").isNull(), "LOGS_ONLY")
        .when(F.col("old").eqNullSafe(F.col("new")), "SAME")
        .otherwise("DIFFERENT")
    )
    return old.join(new, rules.KEY, "full").select(
        *rules.KEY,
        status.alias("status"),
        F.col("old.attack_type").alias("archived_type"),
        F.col("new.attack_type").alias("recomputed_type"),
        F.col("old.total_requests").alias("archived_requests"),
        F.col("new.total_requests").alias("recomputed_requests"),
    )


def threshold_backtest(metrics: DataFrame, factors: Sequence[float] = (0.5, 1.0, 2.0), settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """How many windows and clients each rule flags with its main threshold scaled.

    All settings are judged in one pass over the windows. Counts are folded per
    client before clients are counted, so no task holds all windows of a setting.
    """
    spark, trials, wanted = metrics.sparkSession, [], []
    for factor in dict.fromkeys(map(float, factors)):
        scaled = {name: Decimal(str(getattr(settings, name))) * Decimal(str(factor)) for name in MAIN_THRESHOLDS.values()}
        for flag, attack, _ in labels.RULES:
            name = MAIN_THRESHOLDS[flag]
            hit = rules.FLAGS[flag](settings.with_(**{name: scaled[name]}))
            trials.append(F.when(hit, F.lit(len(wanted))))
            wanted.append((len(wanted), attack, factor, float(scaled[name])))
    hits = metrics.select("client_ip", F.explode(F.array_compact(F.array(*trials))).alias("trial"))
    counts = hits.groupBy("trial", "client_ip").agg(F.count("*").alias("n")).groupBy("trial").agg(F.sum("n").alias("windows"), F.count("*").alias("clients"))
    table = spark.createDataFrame(wanted, "trial int, attack_type string, factor double, threshold double")
    found = table.join(counts, "trial", "left")
    return found.select("attack_type", "factor", "threshold", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("windows", "clients")))


def block_backtest(alerts: DataFrame, logs: DataFrame, minutes: float = 60) -> DataFrame:
    """What would have been stopped had every alert blocked its client from the end of
    its window on, for `minutes` minutes.

    Returns every alerted client: its requests, those stopped, those stopped that had
    succeeded (status below 400), and for how long it was blocked. Overlapping blocks
    are merged first, so a request meets one block at most. Blocks are cut at full
    hours and joined by client and hour, which spreads a busy client over many tasks.
    """
    length = int(minutes * 60 * MICROS_PER_SECOND)
    starts = alerts.select("client_ip", F.unix_micros("window_end").alias("start")).distinct()
    # at most one row per client and window end, however busy the client
    by_time = Window.partitionBy("client_ip").orderBy("start")
    opens = F.coalesce((F.col("start") > F.lag("start").over(by_time) + length).cast("int"), F.lit(1))
    numbered = starts.withColumn("opens", opens).withColumn("block", F.sum("opens").over(by_time))
    blocks = numbered.groupBy("client_ip", "block").agg(F.min("start").alias("start"), (F.max("start") + length).alias("end"))
    clients = blocks.groupBy("client_ip").agg((F.sum(F.col("end") - F.col("start")) / MICROS_PER_SECOND).alias("blocked_seconds"))

    hours = F.sequence(F.floor(F.col("start") / MICROS_PER_HOUR), F.floor(F.col("end") / MICROS_PER_HOUR))
    pieces = blocks.select("client_ip", "start", "end", F.explode(hours).alias("hour"))
    requests = logs.select("client_ip", "status_code", F.unix_micros("event_timestamp").alias("at")).withColumn("hour", F.floor(F.col("at") / MICROS_PER_HOUR))
    stopped = requests.join(pieces, ["client_ip", "hour"]).where("at >= start AND at < end")
    stopped = stopped.groupBy("client_ip").agg(F.count("*").alias("stopped"), F.count_if(F.col("status_code") < 400).alias("stopped_ok"))
    sent = logs.groupBy("client_ip").agg(F.count("*").alias("requests"))
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("requests", "stopped", "stopped_ok")]
    return clients.join(sent, "client_ip", "left").join(stopped, "client_ip", "left").select("client_ip", *counts, "blocked_seconds")
