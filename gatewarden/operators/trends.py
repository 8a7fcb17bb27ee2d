"""Figures over many days from small daily summaries.

- Threat map: how many alerted clients sent requests from each country, for any
  span of days. Each day keeps a theta sketch of its clients per country and one
  per attack type; spans are unions of days, and an intersection of the two gives
  the clients in both.
- Client baseline: mean and deviation of each client's window request counts, in
  which older days fade. One row per client holds all that a new day needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewarden.functions.timecols import utc_day

SKETCH_BITS = 14  # 16,384 hashes: exact below that many clients, above it about 0.8% standard error

# A client's stored baseline. `weight` and `spread` (squared distances from the mean)
# are those of its windows as faded by `last_day`.
CLIENT_BASELINE = "client_ip string, windows long, last_day date, weight double, mean_requests double, spread double"


def daily_client_sketches(alerts: DataFrame, logs: DataFrame) -> DataFrame:
    """Per UTC day, a sketch of the clients with requests from each country and one
    of the clients with alerts of each attack type.

    Columns: dt, country or attack_type by `side`, clients. Clients are made distinct
    first, which spreads a busy country over all tasks.
    """

    def sketches(rows: DataFrame, time: str, group: str) -> DataFrame:
        seen = rows.where("client_ip IS NOT NULL").select(utc_day(time).alias("dt"), F.col(group).alias("name"), "client_ip").distinct()
        # sketches pass over empty text, so every address gets a prefix
        clients = F.theta_sketch_agg(F.concat(F.lit("ip:"), "client_ip"), SKETCH_BITS)
        return seen.groupBy("dt", "name").agg(clients.alias("clients")).select("dt", F.lit(group).alias("side"), "name", "clients")

    return sketches(logs, "event_timestamp", "country").unionByName(sketches(alerts, "window_start", "attack_type"))


def geo_threat_trend(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Approximate number of clients with both alerts of a type and requests from a
    country in the `days` days up to each summarised day.

    Pairs without a common client have 0. Text is compared exactly; a null country
    is a group of its own.
    """
    dated = summaries.withColumn("_day", F.unix_date(F.to_date("dt")))
    ends = dated.select(F.col("_day").alias("_end")).distinct()
    reached = dated.withColumn("_end", F.explode(F.sequence("_day", F.col("_day") + (days - 1)))).join(ends, "_end", "left_semi")
    spans = reached.groupBy("_end", "side", "name").agg(F.theta_union_agg("clients", SKETCH_BITS).alias("clients"))
    requests = spans.where("side = 'country'").select("_end", F.col("name").alias("country"), F.col("clients").alias("_requests"))
    alerts = spans.where("side = 'attack_type'").select("_end", F.col("name").alias("attack_type"), F.col("clients").alias("_alerts"))
    both = F.theta_sketch_estimate(F.theta_intersection("_requests", "_alerts"))
    return requests.join(alerts, "_end").select(
        F.date_from_unix_date("_end").cast("string").alias("day"), "country", "attack_type", both.cast("long").alias("unique_attackers")
    )


def add_to_client_baseline(stored: DataFrame | None, windows: DataFrame, half_life: float = 7.0) -> DataFrame:
    """The stored client baseline with more windows added.

    `stored` has the columns of CLIENT_BASELINE, or is None at first. A window counts
    half as much for every `half_life` days between its day and its client's last one.
    Windows may come in any order and in any number of steps; repeated ones count each.
    """
    daily = windows.groupBy("client_ip", F.to_date(utc_day("window_start")).alias("last_day")).agg(
        F.count("*").alias("windows"), F.avg("total_requests").alias("mean_requests"), (F.var_pop("total_requests") * F.count("*")).alias("spread")
    )
    parts = daily.withColumn("weight", F.col("windows").cast("double"))
    if stored is not None:
        parts = parts.unionByName(stored)
    # at most one part for each day that is added, and the stored one
    part = F.struct("last_day", "weight", "mean_requests", "spread")
    clients = parts.groupBy("client_ip").agg(F.sum("windows").alias("windows"), F.max("last_day").alias("last_day"), F.array_sort(F.collect_list(part)).alias("parts"))

    def fade(p: Column) -> Column:
        return F.pow(F.lit(0.5), F.date_diff("last_day", p["last_day"]) / F.lit(float(half_life)))

    def total(term) -> Column:
        return F.aggregate("parts", F.lit(0.0), lambda so_far, p: so_far + fade(p) * term(p))

    newest = F.element_at("parts", -1)["mean_requests"]  # distances from it lose no digits
    weighed = clients.withColumn("weight", total(lambda p: p["weight"]))
    centred = weighed.withColumn("mean_requests", newest + total(lambda p: p["weight"] * (p["mean_requests"] - newest)) / F.col("weight"))
    spread = total(lambda p: p["spread"] + p["weight"] * F.pow(p["mean_requests"] - F.col("mean_requests"), F.lit(2.0)))
    return centred.select("client_ip", "windows", "last_day", "weight", "mean_requests", spread.alias("spread"))


def client_baseline_figures(stored: DataFrame) -> DataFrame:
    """Mean and sample deviation of each client's faded window request counts; the
    deviation of a single window is 0."""
    n = F.col("windows")
    deviation = F.sqrt(n / (n - 1) * F.col("spread") / F.col("weight"))
    return stored.select(
        "client_ip",
        "windows",
        F.col("last_day").cast("string").alias("last_day"),
        "mean_requests",
        F.when((n > 1) & (F.try_divide(F.col("spread"), F.col("weight")) > 0), F.when(deviation >= 1e-6, deviation)).alias("stddev_requests"),
    ).na.fill(0.0, ["stddev_requests"])
