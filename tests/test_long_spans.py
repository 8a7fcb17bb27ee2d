"""Figures over many days: slow guessing, blocking, fading baselines and sketches."""

import datetime as dt

from pyspark.sql import functions as F

from gatewarden.operators import patterns, reviews, trends

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def failures(spark, client, minutes):
    # Made-up failed logins at the given minutes.
    rows = [(client, 401, START + dt.timedelta(minutes=m)) for m in minutes]
    return spark.createDataFrame(rows, "client_ip string, status_code int, event_timestamp timestamp").withColumns({"response_time_ms": F.lit(1), "bytes_sent": F.lit(1)})


def test_slow_guessing_needs_a_day_but_no_busy_window(spark):
    rows = failures(spark, "hourly", [60 * i for i in range(11)]).union(failures(spark, "burst", [0] * 11)).union(failures(spark, "rare", [180 * i for i in range(11)]))
    rows = rows.union(failures(spark, "edge", [0] * 6 + [1440] * 6))  # a day apart to the microsecond
    found = {r.client_ip: (r.failed_logins, r.peak_failures, r.peak_window, r.is_slow_guessing) for r in patterns.slow_login_guessing(rows).collect()}
    assert found == {"hourly": (11, 11, 1, True), "burst": (11, 11, 11, False), "rare": (11, 8, 1, False), "edge": (12, 6, 6, False)}


def test_longer_blocks_stop_more(spark):
    alerts = spark.createDataFrame([("a", START), ("a", START), ("a", START + dt.timedelta(minutes=30)), ("b", START)], "client_ip string, window_end timestamp")
    logs = failures(spark, "a", [-1, 0, 30, 89, 90, 200]).withColumn("status_code", F.when(F.minute("event_timestamp") == 30, 200))
    found = {m: [tuple(r)[1:] for r in reviews.block_backtest(alerts, logs, m).orderBy("client_ip").collect()] for m in (10, 60, 300)}
    assert found == {
        10: [(6, 2, 1, 1200.0), (0, 0, 0, 600.0)],
        60: [(6, 3, 1, 5400.0), (0, 0, 0, 3600.0)],
        300: [(6, 5, 2, 19800.0), (0, 0, 0, 18000.0)],
    }


def test_sketches_count_many_clients_closely(spark):
    ids = spark.range(120_000).withColumn("client_ip", F.col("id").cast("string"))
    at = F.lit(START)
    logs = ids.where("id < 90000").select("client_ip", at.alias("event_timestamp"), F.when(F.col("id") % 2 == 0, "US").alias("country"))
    alerts = ids.where("id >= 60000").select("client_ip", (at + F.expr("INTERVAL 3 DAYS")).alias("window_start"), F.lit("DDoS_ATTACK").alias("attack_type"))
    found = {(r.day, r.country): r.unique_attackers for r in trends.geo_threat_trend(trends.daily_client_sketches(alerts, logs)).collect()}
    assert set(found) == {("2026-03-05", None), ("2026-03-05", "US")}
    assert all(abs(n - 15_000) < 0.05 * 90_000 for n in found.values())
