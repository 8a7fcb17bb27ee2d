"""Alerts that late events still change.

A stream closes a window once the watermark has passed its end, and Spark drops
events that come later. Here the request log keeps all valid events anyway, and
those that may have been too late for one of their windows are also stored in a
table of their own. A batch job then judges exactly these windows again, from all of
their stored events, and puts the result in place of what the stream had written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatewarden.functions.timecols import utc_day
from gatewarden.operators import ingest, rules, windows
from gatewarden.session import checkpoint_root
from gatewarden.settings import DEFAULTS, DetectorSettings
from gatewarden.sources.warehouse import RAW_LOGS, Warehouse
from gatewarden.streaming.jobs import StreamPaths, prepared_stream, start_loads


def watermark(newest: Column, settings: DetectorSettings = DEFAULTS) -> Column:
    """The time before which windows are closed, once `newest` has been seen."""
    return newest - F.expr(f"INTERVAL {settings.watermark_delay}")


def start_log_with_late_events(
    messages: DataFrame, paths: StreamPaths, settings: DetectorSettings = DEFAULTS, trigger: dict | None = None
) -> StreamingQuery:
    """Append valid events to the request log, and late ones also to their own table.

    An event counts as late if the newest event up to and including its micro-batch
    lies beyond the watermark delay from the end of its first window. The alert
    stream may have cut its batches elsewhere, but its watermark never was ahead of
    that, so this finds every event it dropped. Others among them do no harm.
    """
    spark, warehouse = messages.sparkSession, paths.warehouse
    stored = ingest.stored_events(ingest.valid_events(prepared_stream(messages, payload=False)))
    newest: list = []

    def store(batch: DataFrame, load: str) -> None:
        warehouse.append_raw_logs(batch, load)
        added = warehouse.raw_logs(spark, load)
        # After a start or restart, the log tells how far earlier batches went.
        seen = (added if newest else warehouse.raw_logs(spark)).agg(F.max("event_timestamp")).first()[0]
        newest[:] = [max(time for time in (*newest, seen) if time is not None)] if newest or seen else []
        if newest:
            first_end = F.window("event_timestamp", settings.slide).end
            warehouse.append_late_events(added.withColumn("_end", first_end).where(F.col("_end") <= watermark(F.lit(newest[0]), settings)), load)

    return start_loads(stored, store, paths.checkpoint(RAW_LOGS), trigger)


def correct_alerts(spark: SparkSession, warehouse: Warehouse, settings: DetectorSettings = DEFAULTS) -> None:
    """Judge every closed window that holds a late event again, from the request log.

    Run it when the alert stream has handled all that the log holds. It rewrites the
    alert days it touches. Doing it again, or with more late events, leaves the same
    alerts as judging all events at once.
    """
    closed = warehouse.raw_logs(spark).agg(watermark(F.max("event_timestamp"), settings).alias("closed"))
    touched = (
        windows.sliding_window_assign(warehouse.late_events(spark), settings)
        .select("window_start", "window_end", "client_ip")
        .distinct()
        .join(F.broadcast(closed), F.col("window_end") <= F.col("closed"))
        .drop("closed")
    )
    # Read several times below; late events can be most of the log.
    folder = f"{checkpoint_root(spark)}/late-windows-{uuid.uuid4().hex}"
    touched.write.parquet(folder)
    touched = spark.read.schema(touched.schema).parquet(folder)
    days = [row["day"] for row in touched.select(F.explode(F.array(utc_day("window_start"), utc_day("window_end"))).alias("day")).distinct().collect()]
    logs = warehouse.raw_logs(spark).where(F.col("dt").isin(days)).join(touched.select("client_ip").distinct(), "client_ip", "left_semi")
    again = windows.window_metrics(logs, settings).join(touched, rules.KEY, "left_semi")
    kept = warehouse.alerts(spark).join(touched, rules.KEY, "left_anti")
    warehouse.replace_days(spark, kept.unionByName(rules.alerts(rules.classify_windows(again, settings))), days)
