"""Approximate reports stay within their stated error of the exact answer."""

import math
import os

import pandas as pd

from gatewarden.plans import reports
from gatewarden.sources.tables import TableSet


def test_daily_distinct_clients_within_five_percent(spark, sf001):
    logs = TableSet(sf001).raw_logs(spark).toPandas()
    logs["day"] = logs["event_timestamp"].dt.strftime("%Y-%m-%d")
    exact = logs.groupby("day").agg(requests=("client_ip", "size"), distinct=("client_ip", "nunique"))
    got = reports.daily_distinct_clients(spark, sf001).toPandas().set_index("day")
    assert set(got.index) == set(exact.index)
    for day, row in got.iterrows():
        assert row["requests"] == exact.loc[day, "requests"]
        assert abs(row["distinct_clients"] - exact.loc[day, "distinct"]) <= 0.05 * exact.loc[day, "distinct"]


def test_latency_quantiles_within_rank_error(spark, sf001):
    logs = TableSet(sf001).raw_logs(spark).toPandas()
    got = reports.endpoint_latency_quantiles(spark, sf001).toPandas().set_index("endpoint")
    for endpoint, group in logs.groupby("endpoint", dropna=False):
        values = sorted(group["response_time_ms"].dropna().astype(int))
        n = len(values)
        row = got.loc[endpoint]
        assert row["n"] == n
        if n == 0:
            assert pd.isna(row["p50"])
            continue
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert any(abs(r - target) <= 0.01 * n + 1e-9 for r in ranks), (endpoint, col)
        assert row["p50"] <= row["p95"] <= row["p99"]


def test_heavy_hitters_meet_the_bounds(spark, sf001):
    msgs = spark.read.parquet(os.path.join(sf001, "gateway_messages.parquet")).select("key").toPandas()
    keys = msgs["key"].dropna().map(lambda b: bytes(b).decode("utf-8"))
    n = len(keys)
    counts = keys.value_counts()
    got = reports.heavy_hitter_clients(spark, sf001).toPandas().set_index("client_key")["est_count"]
    for key, c in counts.items():
        if c > 0.01 * n:
            assert key in got.index
        if c < 0.005 * n:
            assert key not in got.index
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.005 * n
