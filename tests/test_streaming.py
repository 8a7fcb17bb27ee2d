"""Streams against their batch counterparts, and restarts from a checkpoint."""

import datetime as dt
import glob
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from gatewarden.plans import reports
from gatewarden.schemas import MESSAGES
from gatewarden.sources.tables import TableSet
from gatewarden.sources.warehouse import Warehouse
from gatewarden.streaming import jobs as streams

DELAY = pd.Timedelta(minutes=10)


def _paths(scratch):
    return streams.StreamPaths(Warehouse(scratch + "/tables"), scratch + "/checkpoints")


def _eligible_windows(spark, tables):
    """Per valid event: B, the greatest valid event time among records with a
    smaller msg_id, minus the delay. Returns events and the final watermark."""
    ev = reports.valid_events(spark, tables).select("msg_id", "client_ip", "event_timestamp").toPandas()
    ev = ev.sort_values("msg_id").reset_index(drop=True)
    ev["B"] = ev["event_timestamp"].cummax().shift(1) - DELAY
    return ev, ev["event_timestamp"].max() - DELAY


def _at(minute, second):
    return dt.datetime(2024, 1, 1, 0, minute, second)


def _eligible_keys(spark, tables, keys):
    """Keys (window_start, client_ip) whose window closed by the final
    watermark and whose events all arrived before the watermark passed it."""
    ev, final_wm = _eligible_windows(spark, tables)
    slide = pd.Timedelta(seconds=10)
    base = ev["event_timestamp"].dt.floor("10s")
    before_all = pd.Timestamp("1900-01-01")
    memberships = pd.concat(
        pd.DataFrame({"window_start": base - i * slide, "client_ip": ev["client_ip"], "B": ev["B"].fillna(before_all)})
        for i in range(6)
    )
    latest_b = memberships.groupby(["window_start", "client_ip"])["B"].max()
    ends = latest_b.index.get_level_values("window_start") + pd.Timedelta(seconds=60)
    eligible = set(latest_b[(latest_b.to_numpy() < ends) & (ends <= final_wm)].index)
    return {k for k in keys if k in eligible}


def test_a_retried_batch_replaces_its_load(spark, sf0001, scratch):
    wh = Warehouse(scratch)
    logs = TableSet(sf0001).raw_logs(spark)
    for _ in range(2):
        wh.append_raw_logs(logs, "stream-a-0")
    assert wh.raw_logs(spark).count() == logs.count()
