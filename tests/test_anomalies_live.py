"""Rolling statistics across time spans, live verdicts and fresh baselines."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from gatewarden.operators import rules, windows
from gatewarden.plans import jobs, reports
from gatewarden.sources.tables import TableSet
from gatewarden.streaming import jobs as streams

START = dt.datetime(2026, 3, 2)


def test_fresh_baseline_avoids_all_attacks(spark, sf0001):
    quiet = jobs.refresh_baseline(spark, sf0001)
    found = {(r.client_ip, r.window_start) for r in quiet.collect()}
    metrics = reports.window_metrics(spark, sf0001)
    attacks = [(r.client_ip, r.window_start, r.window_end) for f in (rules.alerts(rules.classify_windows(metrics)), TableSet(sf0001).alerts(spark)) for r in f.collect()]
    by_client = {}
    for client, start, end in attacks:
        by_client.setdefault(client, set()).add((start, end))
    want = {(r.client_ip, r.window_start) for r in metrics.collect() if not any(r.window_start < end and start < r.window_end for start, end in by_client.get(r.client_ip, ()))}
    assert found == want and quiet.select("baseline_id").distinct().count() == quiet.count()
