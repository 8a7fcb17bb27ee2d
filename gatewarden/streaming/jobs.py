"""Streaming jobs over a message stream.

Every sink is its own query with its own checkpoint, so a stop or a lost
executor resumes from the last committed micro-batch. The request log, the alert
table and the dead letters are shared with batch jobs: each micro-batch is stored
as a load named after it, so a retried batch replaces its own output instead of
adding to it. Tables that only one stream writes use Spark's file sinks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatewarden.operators import baseline as stats
from gatewarden.operators import forest as iforest
from gatewarden.operators import ingest, rules, windows
from gatewarden.session import checkpoint_root
from gatewarden.settings import DEFAULTS, DetectorSettings
from gatewarden.sources import topics
from gatewarden.sources.warehouse import ALERTS, DEAD_LETTERS, RAW_LOGS, Warehouse


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep window state in RocksDB on executor disk rather than on the JVM
    heap, so a week of per-client windows does not bound executor memory. A
    query restarted from a checkpoint keeps the provider it was started with."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Commit each batch as a changelog of the keys it touched instead of a
    # full snapshot; snapshots are taken in the background.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # Counting all rows in state would look up each key again before it is written.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job writes: tables under a warehouse, progress under a
    checkpoint root."""

    warehouse: Warehouse
    checkpoints: str

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints.rstrip('/')}/{name}"


def prepared_stream(
    messages: DataFrame, fields: tuple[str, ...] = tuple(ingest.WIRE_FIELDS), payload: bool = True
) -> DataFrame:
    """Parse, time and validate a message stream, reading only `fields`."""
    return ingest.prepare(messages, keep=("msg_id", "arrival_ts"), fields=fields, payload=payload)


def watermarked_events(messages: DataFrame, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Valid events with the event-time watermark that bounds window state;
    only the wire fields detection uses are parsed."""
    valid = ingest.valid_events(prepared_stream(messages, ingest.DETECTION_FIELDS, payload=False))
    return valid.withWatermark("event_timestamp", settings.watermark_delay)


def start_loads(rows: DataFrame, store, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Store each micro-batch with `store(batch, load)`. The load is named by the
    batch and by the id that Spark keeps in the checkpoint, so a stream begun anew
    never replaces the loads of an older one."""

    query = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not query:  # Spark writes it when the query starts
            query.append(batch.sparkSession.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"])
        store(batch, f"stream-{query[0]}-{batch_id}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint).outputMode("append").foreachBatch(write_batch)
    return _trigger(writer, trigger).start()


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


BATCH_COUNTERS = "batch_counters"


def with_batch_counters(prepared: DataFrame) -> DataFrame:
    """Attach per-micro-batch counters (records, valid, rejected) that Spark
    computes inside the query and reports in each batch's progress under
    `observedMetrics`; no extra pass over the data."""
    return prepared.observe(
        BATCH_COUNTERS,
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("is_valid")).alias("valid"),
        F.count_if(~F.col("is_valid")).alias("rejected"),
    )


def batch_counters(query: StreamingQuery) -> list[dict]:
    """The counters of each recent micro-batch of a query started with them."""
    out = []
    for p in query.recentProgress:
        metrics = p.observedMetrics if hasattr(p, "observedMetrics") else p.get("observedMetrics", {})
        row = (metrics or {}).get(BATCH_COUNTERS)
        if row is not None:
            values = row.asDict() if hasattr(row, "asDict") else dict(row)
            out.append({"batch_id": p.batchId if hasattr(p, "batchId") else p["batchId"], **values})
    return out


def start_dead_letters(messages: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Append rejected records to the dead-letter table (JSON lines). Each
    micro-batch also reports its record, valid and rejected counts."""
    prepared = with_batch_counters(prepared_stream(messages, ingest.VALIDATION_FIELDS))
    letters = ingest.dead_letters(prepared)
    return start_loads(letters, paths.warehouse.append_dead_letters, paths.checkpoint(DEAD_LETTERS), trigger)


def start_raw_log_ingest(messages: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Append valid events to the dt-partitioned Parquet request log. No
    watermark applies: late and far-future events are stored like any other."""
    stored = ingest.stored_events(ingest.valid_events(prepared_stream(messages, payload=False)))
    return start_loads(stored, paths.warehouse.append_raw_logs, paths.checkpoint(RAW_LOGS), trigger)


def alert_stream(messages: DataFrame, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Classified alerts of closed windows: window measures kept in state until
    the watermark passes the window end, then rules and classification."""
    metrics = windows.window_metrics(watermarked_events(messages, settings), settings)
    return rules.alerts(rules.classify_windows(metrics, settings))


def start_alert_table(
    messages: DataFrame, paths: StreamPaths, settings: DetectorSettings = DEFAULTS, trigger: dict | None = None
) -> StreamingQuery:
    """Append each window's final alert once to the ORC alert table."""
    return start_loads(alert_stream(messages, settings), paths.warehouse.append_alerts, paths.checkpoint(ALERTS), trigger)


def alert_update_stream(messages: DataFrame, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Alerts in update mode: a window's row is re-emitted whenever its
    measures change, and its attack type may change between updates."""
    return alert_stream(messages, settings)


def start_alert_updates(
    messages: DataFrame,
    paths: StreamPaths,
    settings: DetectorSettings = DEFAULTS,
    sink: str = "table",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run the update-mode detector. `sink="console"` prints each batch's
    changed rows untruncated; `sink="table"` keeps every batch's updates in a
    Parquet folder named by batch id, rewritten whole on a retry."""
    updates = alert_update_stream(messages, settings)
    writer = updates.writeStream.outputMode("update").option(
        "checkpointLocation", paths.checkpoint("alert_updates")
    )
    if sink == "console":
        writer = writer.format("console").option("truncate", "false")
    else:
        target = paths.warehouse.path("alert_updates")

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

        writer = writer.foreachBatch(write_batch)
    return _trigger(writer, trigger).start()


def start_alert_topic(
    messages: DataFrame,
    paths: StreamPaths,
    bootstrap: str,
    topic: str = "threat-alerts",
    settings: DetectorSettings = DEFAULTS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish every update of an alert window to the alert topic, keyed by
    client IP, as a dashboard or responder would consume it."""
    records = topics.encode_alerts(alert_update_stream(messages, settings))
    return topics.publish_stream(
        records, bootstrap, topic, paths.checkpoint("alert_topic"), mode="update", trigger=trigger
    )


def start_dead_letter_topic(
    messages: DataFrame,
    paths: StreamPaths,
    bootstrap: str,
    topic: str = "dead-letter-events",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish rejected records to the dead-letter topic, without a key."""
    records = topics.encode_dead_letters(ingest.dead_letters(prepared_stream(messages, ingest.VALIDATION_FIELDS)))
    return topics.publish_stream(records, bootstrap, topic, paths.checkpoint("dead_letter_topic"), trigger=trigger)


def start_request_rate(
    messages: DataFrame, paths: StreamPaths, settings: DetectorSettings = DEFAULTS, trigger: dict | None = None
) -> StreamingQuery:
    """Valid requests per 10-second bucket of event time, each bucket written
    once after the watermark passes its end."""
    events = watermarked_events(messages, settings)
    counts = events.groupBy(F.window("event_timestamp", settings.rate_bucket).alias("w")).agg(
        F.count(F.lit(1)).alias("req_count")
    )
    writer = (
        counts.select(F.col("w.start").alias("bucket_start"), "req_count")
        .writeStream.format("parquet")
        .option("path", paths.warehouse.path("request_rate"))
        .option("checkpointLocation", paths.checkpoint("request_rate"))
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()


def start_z_scores(
    messages: DataFrame,
    baseline_stats: DataFrame,
    paths: StreamPaths,
    settings: DetectorSettings = DEFAULTS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Each closed window's z-score against the quiet-week baseline, held as a
    static table and joined to every micro-batch. The statistics are written
    to the checkpoint folder once, so micro-batches read a small table instead
    of aggregating the baseline again each time."""
    checkpoint_root(messages.sparkSession)
    baseline_stats = baseline_stats.checkpoint(eager=True)
    metrics = windows.window_metrics(watermarked_events(messages, settings), settings)
    scored = stats.z_score(metrics, baseline_stats)
    writer = (
        scored.writeStream.format("parquet")
        .option("path", paths.warehouse.path("window_z_scores"))
        .option("checkpointLocation", paths.checkpoint("window_z_scores"))
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()


def start_forest_scores(
    messages: DataFrame,
    forest: iforest.ForestArrays,
    paths: StreamPaths,
    settings: DetectorSettings = DEFAULTS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Each closed window scored with a stored isolation forest."""
    metrics = windows.window_metrics(watermarked_events(messages, settings), settings)
    scored = iforest.decide(iforest.score_windows(metrics, forest), settings)
    writer = (
        scored.writeStream.format("parquet")
        .option("path", paths.warehouse.path("window_forest_scores"))
        .option("checkpointLocation", paths.checkpoint("window_forest_scores"))
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()


def start_running_totals(messages: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Records read, valid events and dead letters, kept in state across
    restarts and rewritten after every micro-batch."""
    prepared = prepared_stream(messages, ingest.VALIDATION_FIELDS, payload=False)
    totals = prepared.agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(F.col("is_valid")).alias("valid_events"),
        F.count_if(~F.col("is_valid")).alias("dead_letters"),
    )
    target = paths.warehouse.path("running_totals")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(target)

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", paths.checkpoint("running_totals"))
        .foreachBatch(write_batch)
    )
    return _trigger(writer, trigger).start()


LATE_COUNTS = "watermark_ms long, events long, late_events long, memberships long, late_memberships long"


def late_event_counts(messages: DataFrame, settings: DetectorSettings = DEFAULTS, salt_buckets: int = 64) -> DataFrame:
    """Per micro-batch and salt bucket: valid events read, events whose every
    window the watermark had already closed, window memberships, and
    memberships in closed windows (window end at or before the watermark).

    The stateful call only reads the watermark of the current batch; it keeps
    no state. Keys are a hash of the record id, so every call sees about
    1/`salt_buckets` of a batch whatever the clients.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    window_us = settings.window_seconds * 1_000_000
    slide_us = settings.slide_seconds * 1_000_000
    per_event = window_us // slide_us
    events = watermarked_events(messages, settings).select(
        F.pmod(F.xxhash64("msg_id"), F.lit(salt_buckets)).alias("_salt"),
        F.unix_micros("event_timestamp").alias("ts_us"),
        "event_timestamp",
    )

    def count_late(key, batches, state):
        import numpy as np
        import pandas as pd

        watermark_ms = state.getCurrentWatermarkMs()
        watermark_us = watermark_ms * 1000
        n = late = members = late_members = 0
        for pdf in batches:
            ts = pdf["ts_us"].to_numpy(dtype="int64")
            last_end = ts - np.mod(ts, slide_us) + window_us
            ends = last_end[:, None] - np.arange(per_event)[None, :] * slide_us
            closed = ends <= watermark_us
            n += len(ts)
            late += int(closed.all(axis=1).sum())
            members += closed.size
            late_members += int(closed.sum())
        yield pd.DataFrame(
            {"watermark_ms": [watermark_ms], "events": [n], "late_events": [late],
             "memberships": [members], "late_memberships": [late_members]}
        )

    return events.groupBy("_salt").applyInPandasWithState(
        count_late, LATE_COUNTS, "unused int", "append", GroupStateTimeout.NoTimeout
    )


def start_late_event_counter(
    messages: DataFrame, paths: StreamPaths, settings: DetectorSettings = DEFAULTS, trigger: dict | None = None
) -> StreamingQuery:
    """Write the late-event counts of every micro-batch to Parquet."""
    writer = (
        late_event_counts(messages, settings)
        .writeStream.format("parquet")
        .option("path", paths.warehouse.path("late_events"))
        .option("checkpointLocation", paths.checkpoint("late_events"))
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()


def start_pipeline(
    messages: DataFrame,
    paths: StreamPaths,
    settings: DetectorSettings = DEFAULTS,
    trigger: dict | None = None,
    console_updates: bool = False,
) -> list[StreamingQuery]:
    """The whole detector from one message stream: the request log, the dead
    letters and the final alert per window, each a query with its own
    checkpoint; optionally the update-mode alert rows on the console.

    `trigger` is passed to every query, for example {"processingTime": "10
    seconds"} for steady micro-batches or {"availableNow": True} to drain what
    has arrived and stop.
    """
    use_rocksdb_state(messages.sparkSession)
    queries = [
        start_raw_log_ingest(messages, paths, trigger),
        start_dead_letters(messages, paths, trigger),
        start_alert_table(messages, paths, settings, trigger),
    ]
    if console_updates:
        queries.append(start_alert_updates(messages, paths, settings, sink="console", trigger=trigger))
    return queries


def drained(queries: list[StreamingQuery]) -> None:
    """Let every query process all data landed so far."""
    for q in queries:
        q.processAllAvailable()


def watermark_drops(query: StreamingQuery) -> list[dict]:
    """Per micro-batch: input rows, the watermark in force and the state rows
    dropped because the watermark had passed their windows."""
    out = []
    for p in query.recentProgress:
        dropped = sum(op.get("numRowsDroppedByWatermark", 0) for op in p.get("stateOperators", []))
        out.append(
            {
                "batch_id": p.get("batchId"),
                "input_rows": p.get("numInputRows", 0),
                "watermark": (p.get("eventTime") or {}).get("watermark"),
                "rows_dropped_by_watermark": dropped,
            }
        )
    return out
