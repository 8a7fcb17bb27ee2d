"""Jobs that write tables, and streaming jobs, over a folder of stored tables.

Each takes (spark, tables_dir), writes into a fresh run folder under the
session's warehouse (stream progress under the checkpoint folder), and returns
what it stored, read back from the written tables.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewarden.functions import sql as functions
from gatewarden.operators import baseline as stats
from gatewarden.operators import forensics, ingest, redrive, rules, trends, windows
from gatewarden.operators import forest as iforest
from gatewarden.plans.reports import _tables, classify_windows, trained_forest
from gatewarden.schemas import ALERT, BASELINE_WINDOWS, RAW_LOG
from gatewarden.session import checkpoint_root, new_run_folder, warehouse_root
from gatewarden.settings import DEFAULTS, DetectorSettings
from gatewarden.sources import topics
from gatewarden.sources.tables import TableSet, read_partition
from gatewarden.sources.warehouse import ALERTS, DEAD_LETTERS, RAW_LOGS, Warehouse, upsert_alerts
from gatewarden.streaming import jobs as streams
from gatewarden.streaming.corrections import correct_alerts, start_log_with_late_events
from gatewarden.streaming.sources import TableReplay, message_files
from gatewarden.streaming.verdicts import start_verdicts

DEFAULT_SQL = (
    "SELECT attack_type, severity, count(*) AS alerts, sum(total_requests) AS volume "
    "FROM threat_alerts GROUP BY attack_type, severity ORDER BY volume DESC, attack_type, severity"
)

RULE_TYPES_SQL = """
SELECT attack_type, rule_type, severity_of(rule_type) AS rule_severity, count(*) AS alerts, count(DISTINCT evidence) AS evidence_texts
FROM (
  SELECT attack_type,
    attack_type_of(total_requests, failed_logins, error_5xx_count, avg_response_time, total_bytes) AS rule_type,
    evidence_of(attack_type, total_requests, failed_logins, error_5xx_count, avg_response_time, total_bytes) AS evidence
  FROM threat_alerts)
GROUP BY attack_type, rule_type
"""

IMPORTED = "imported"


def _warehouse(spark: SparkSession, job: str) -> Warehouse:
    return Warehouse(new_run_folder(spark, job))


# Batch jobs.


def ingest_raw_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load broker records into the dt-partitioned request log and set rejects
    aside as dead letters. The two writes parse the records independently
    rather than caching the parsed set, which at scale would not fit."""
    messages = _tables(spark, tables_dir).messages(spark)
    wh = _warehouse(spark, "ingest")
    wh.append_raw_logs(ingest.stored_events(ingest.valid_events(ingest.prepare(messages, payload=False))))
    wh.append_dead_letters(_rejects(messages))
    return wh.raw_logs(spark)


def _rejects(messages: DataFrame) -> DataFrame:
    """Dead letters, parsing only the fields validation reads."""
    prepared = ingest.prepare(messages, keep=("msg_id", "arrival_ts"), fields=ingest.VALIDATION_FIELDS)
    return ingest.dead_letters(prepared)


def detect_alerts(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Classify every window of the stored request log and append the attack
    windows to the ORC alert table."""
    wh = _warehouse(spark, "detect")
    wh.append_alerts(rules.alerts(classify_windows(spark, tables_dir, settings)))
    return wh.alerts(spark)


def detect_message_alerts(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Parse and validate broker records, store rejects as dead letters, and
    append the alerts of the valid events. A batch has no watermark: late,
    duplicate and far-future events count like any other."""
    messages = _tables(spark, tables_dir).messages(spark)
    wh = _warehouse(spark, "detect-messages")
    wh.append_dead_letters(_rejects(messages))
    valid = ingest.valid_events(ingest.prepare(messages, fields=ingest.DETECTION_FIELDS, payload=False))
    metrics = windows.window_metrics(valid, settings)
    wh.append_alerts(rules.alerts(rules.classify_windows(metrics, settings)))
    return wh.alerts(spark)


def backfill_alerts(
    spark: SparkSession,
    tables_dir: str,
    from_dt: str = "2026-02-18",
    to_dt: str = "2026-02-20",
    settings: DetectorSettings = DEFAULTS,
    warehouse: Warehouse | None = None,
    filed_late_days: int | None = None,
) -> DataFrame:
    """Recompute the alerts of days from_dt..to_dt from the request log and
    replace exactly those day partitions of the alert table.

    Events are selected by event time, not by the day they were filed under,
    so late-filed events still reach their windows; the time bounds are pushed
    into the Parquet scan. When the loader is known to file events at most
    `filed_late_days` after their day, the scan is also limited to those day
    partitions, which prunes folders before any file is opened. Rerunning
    leaves the same table.
    """
    wh = warehouse or _warehouse(spark, "backfill")
    logs = _tables(spark, tables_dir).raw_logs(spark)
    first = datetime.fromisoformat(from_dt).replace(tzinfo=timezone.utc)
    after = datetime.fromisoformat(to_dt).replace(tzinfo=timezone.utc) + timedelta(
        days=1, seconds=settings.window_seconds
    )
    needed = logs.where((F.col("event_timestamp") >= F.lit(first)) & (F.col("event_timestamp") < F.lit(after)))
    if filed_late_days is not None:
        last_filed = (after + timedelta(days=filed_late_days)).date().isoformat()
        needed = needed.where(F.col("dt").between(from_dt, last_filed))
    metrics = windows.window_metrics(needed, settings)
    recomputed = rules.alerts(rules.classify_windows(metrics, settings))
    wh.replace_alert_days(spark, recomputed, from_dt, to_dt)
    return wh.alerts(spark).where(F.col("dt").between(from_dt, to_dt))


def merge_alert_updates(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Fold the update-mode alert archive into one final row per window and
    client and upsert it into the alert table."""
    wh = warehouse or _warehouse(spark, "merge")
    upsert_alerts(spark, wh, _tables(spark, tables_dir).alerts(spark))
    return wh.alerts(spark)


def partition_scan(spark: SparkSession, tables_dir: str, day: str = "2026-02-20") -> DataFrame:
    """One stored day of the request log, chosen by its partition value."""
    t = _tables(spark, tables_dir)
    return read_partition(spark, t.path("raw_api_logs"), RAW_LOG, day)


def critical_today(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """CRITICAL alerts of one stored day, by default the current UTC date."""
    day = day or datetime.now(timezone.utc).date().isoformat()
    t = _tables(spark, tables_dir)
    return forensics.critical_alerts(read_partition(spark, t.path("threat_alerts"), ALERT, day))


def sql_query(
    spark: SparkSession, tables_dir: str, statement: str = DEFAULT_SQL, args: dict | None = None
) -> DataFrame:
    """Run an ad-hoc SQL statement over `raw_api_logs`, `threat_alerts` and
    `dead_letter_events` (the rejects of the broker records), with named
    parameters bound by Spark rather than pasted into the text. Statements can call
    the detection rules (see `functions.sql`)."""
    t = _tables(spark, tables_dir)
    t.raw_logs(spark).createOrReplaceTempView("raw_api_logs")
    t.alerts(spark).createOrReplaceTempView("threat_alerts")
    _rejects(t.messages(spark)).createOrReplaceTempView("dead_letter_events")
    functions.register_functions(spark)
    return spark.sql(statement, args or {})


def register_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the rules as SQL functions and show them on the alert archive: for
    each stored attack type and the type its measures give now, the number of rows
    and of different evidence texts."""
    functions.register_functions(spark)
    _tables(spark, tables_dir).alerts(spark).createOrReplaceTempView("threat_alerts")
    return spark.sql(RULE_TYPES_SQL)


def _published(records: DataFrame, bootstrap: str | None, topic: str) -> DataFrame:
    if bootstrap:
        topics.publish(records, bootstrap, topic)
    return records


def publish_events(
    spark: SparkSession, tables_dir: str, bootstrap: str | None = None, topic: str = "api-raw-logs"
) -> DataFrame:
    """Stored request events as keyed JSON records, sent to the request topic
    when a broker is given."""
    return _published(topics.encode_events(_tables(spark, tables_dir).raw_logs(spark)), bootstrap, topic)


def publish_alerts(
    spark: SparkSession, tables_dir: str, bootstrap: str | None = None, topic: str = "threat-alerts"
) -> DataFrame:
    """Stored alerts as keyed JSON records, sent to the alert topic when a broker is given."""
    return _published(topics.encode_alerts(_tables(spark, tables_dir).alerts(spark)), bootstrap, topic)


def publish_dead_letters(
    spark: SparkSession, tables_dir: str, bootstrap: str | None = None, topic: str = "dead-letter-events"
) -> DataFrame:
    """Dead letters as JSON records, sent to the dead-letter topic when a broker is given."""
    return _published(topics.encode_dead_letters(_rejects(_tables(spark, tables_dir).messages(spark))), bootstrap, topic)


def register_tables(spark: SparkSession, tables_dir: str, database: str = "api_security") -> DataFrame:
    """Store the request log, the alerts and the rejects of the broker records as
    one load of the database's tables, and register what is missing in the
    catalog. A rerun replaces its own load only; other loads and tables stay.
    Returns each table's days and rows, read by name."""
    t = _tables(spark, tables_dir)
    wh = Warehouse(f"{warehouse_root(spark)}/gatewarden/{database}")
    wh.append_raw_logs(t.raw_logs(spark), IMPORTED)
    wh.append_alerts(t.alerts(spark), IMPORTED)
    wh.append_dead_letters(_rejects(t.messages(spark)), IMPORTED)
    wh.register_tables(spark, database)
    by_day = [
        spark.table(f"{database}.{name}").agg(
            F.lit(name).alias("table_name"), F.lit("dt").alias("partition_column"),
            F.count_distinct("dt").alias("partitions"), F.count("*").alias("row_count"),
        )
        for name in (RAW_LOGS, ALERTS)
    ]
    letters = spark.table(f"{database}.{DEAD_LETTERS}").agg(
        F.lit(DEAD_LETTERS).alias("table_name"), F.lit(None).cast("string").alias("partition_column"),
        F.lit(0).cast("long").alias("partitions"), F.count("*").alias("row_count"),
    )
    return by_day[0].union(by_day[1]).union(letters)


def repair_log_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the request log so that rows loaded more than once count once and
    every request lies in the partition of its own UTC day."""
    logs = _tables(spark, tables_dir).raw_logs(spark)
    wh = _warehouse(spark, "repaired-log")
    wh.append_raw_logs(ingest.partition_date(logs.drop("dt").distinct()))
    return wh.raw_logs(spark)


def redrive_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the rejected broker records again more leniently, append what can be
    recovered to the request log and keep the rest as dead letters. Returns the
    recovered events with their msg_id."""
    checkpoint_root(spark)
    messages = ingest.prepare(_tables(spark, tables_dir).messages(spark), keep=("msg_id", "arrival_ts"), fields=ingest.VALIDATION_FIELDS)
    recovered, left = redrive.redrive(ingest.dead_letters(messages, keep=("msg_id",)).checkpoint())
    wh = _warehouse(spark, "redrive")
    wh.append_raw_logs(recovered)
    wh.append_dead_letters(left)
    return recovered


def refresh_baseline(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Build a new baseline from the request log: every window that overlaps no
    attack, neither an archived alert nor a window that a rule flags now. It is
    stored as `baseline_windows`, which the statistics and the forest can read."""
    checkpoint_root(spark)
    t = _tables(spark, tables_dir)
    classified = classify_windows(spark, tables_dir, settings).checkpoint()  # read twice below
    columns = ["window_start", "window_end", "client_ip"]
    attacks = rules.alerts(classified).select(*columns).union(t.alerts(spark).select(*columns))
    quiet = stats.quiet_windows(classified, attacks, settings)
    stored = TableSet(new_run_folder(spark, "baseline"))
    names = [name for name in BASELINE_WINDOWS.names if name != "baseline_id"]
    quiet.select(F.monotonically_increasing_id().alias("baseline_id"), *names).write.parquet(stored.path("baseline_windows"))
    return stored.baseline(spark)


def rolling_baseline(spark: SparkSession, tables_dir: str, half_life: float = 7.0, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Keep each client's traffic baseline current. The quiet week gives the first one;
    the quiet windows of the request log are then added to it without reading the
    week again. Each step is stored in a folder of its own, so it can be repeated."""
    folder, stored = new_run_folder(spark, "client-baseline"), None
    for step, added in enumerate([_tables(spark, tables_dir).baseline(spark), refresh_baseline(spark, tables_dir, settings)]):
        trends.add_to_client_baseline(stored, added, half_life).write.parquet(f"{folder}/step-{step}")
        stored = spark.read.schema(trends.CLIENT_BASELINE).parquet(f"{folder}/step-{step}")
    return trends.client_baseline_figures(stored)


def geo_threat_trend(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Store a summary of each day's clients, then answer the weekly threat map of
    every day from these alone."""
    t = _tables(spark, tables_dir)
    path = new_run_folder(spark, "client-sketches")
    trends.daily_client_sketches(t.alerts(spark), t.raw_logs(spark)).hint("rebalance", "dt").write.partitionBy("dt").parquet(path)
    return trends.geo_threat_trend(spark.read.schema("side string, name string, clients binary, dt string").parquet(path), days)


def iforest_fit(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Train the forest on the quiet-week baseline and store it as Parquet."""
    model = iforest.fit_forest(_tables(spark, tables_dir).baseline(spark), settings)
    path = new_run_folder(spark, "forest") + "/model"
    iforest.save_model(model, path)
    return iforest.read_model(spark, path)


# Streaming jobs, driven by replaying the stored broker records in offset order.


class _Replay:
    def __init__(self, spark: SparkSession, tables_dir: str, job: str, slices: int = 4):
        run = new_run_folder(spark, job)
        self.paths = streams.StreamPaths(Warehouse(run), f"{checkpoint_root(spark)}/{run.rsplit('/', 1)[-1]}")
        self.inbox = run + "/inbox"
        self.replay = TableReplay(_tables(spark, tables_dir).messages(spark), self.inbox, slices)
        self.spark = spark
        streams.use_rocksdb_state(spark)

    def stream(self) -> DataFrame:
        return message_files(self.spark, self.inbox)

    def run(self, start) -> list:
        """Land the first slice, start the queries, then land and drain the rest.

        A query fixes its number of state partitions when it starts; the replay
        starts its queries with one per task slot, then restores the session."""
        slices = iter(self.replay)
        next(slices)
        previous = self.spark.conf.get("spark.sql.shuffle.partitions")
        self.spark.conf.set("spark.sql.shuffle.partitions", str(self.spark.sparkContext.defaultParallelism))
        try:
            queries = start(self.stream())
        finally:
            self.spark.conf.set("spark.sql.shuffle.partitions", previous)
        try:
            streams.drained(queries)
            for _ in slices:
                streams.drained(queries)
            streams.drained(queries)
        finally:
            for q in queries:
                q.stop()
        return queries


def stream_ingest_raw_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the broker records into the request log and dead letters, with checkpoints."""
    r = _Replay(spark, tables_dir, "stream-ingest")
    r.run(lambda s: [streams.start_raw_log_ingest(s, r.paths), streams.start_dead_letters(s, r.paths)])
    return r.paths.warehouse.raw_logs(spark)


def stream_detect_alerts(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Stream the broker records to one final alert per closed window, with dead letters."""
    r = _Replay(spark, tables_dir, "stream-detect")
    r.run(lambda s: [streams.start_alert_table(s, r.paths, settings), streams.start_dead_letters(s, r.paths)])
    return r.paths.warehouse.alerts(spark)


def stream_hybrid_alerts(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Stream the broker records to a verdict on every closed window, by rules, then
    forest, then rolling z-score; all but NONE also become alerts."""
    forest = trained_forest(spark, tables_dir, settings)
    r = _Replay(spark, tables_dir, "stream-hybrid")
    r.run(lambda s: [start_verdicts(s, forest, r.paths, settings), streams.start_dead_letters(s, r.paths)])
    return r.paths.warehouse.verdicts(spark)


def correct_late_alerts(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Stream the broker records to alerts, keep the events that came too late, and
    correct the alerts with them. Returns the alerts of all closed windows."""
    r = _Replay(spark, tables_dir, "correct-late")
    r.run(
        lambda s: [
            streams.start_alert_table(s, r.paths, settings),
            start_log_with_late_events(s, r.paths, settings),
            streams.start_dead_letters(s, r.paths),
        ]
    )
    correct_alerts(spark, r.paths.warehouse, settings)
    return r.paths.warehouse.alerts(spark)


def stream_alert_updates(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Stream every update of an alert window, as update mode emits it."""
    r = _Replay(spark, tables_dir, "stream-updates")
    r.run(lambda s: [streams.start_alert_updates(s, r.paths, settings)])
    return spark.read.parquet(r.paths.warehouse.path("alert_updates"))


def stream_request_rate(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Stream request counts per 10-second bucket, each written once when closed."""
    r = _Replay(spark, tables_dir, "stream-rate")
    r.run(lambda s: [streams.start_request_rate(s, r.paths, settings)])
    return spark.read.schema("bucket_start timestamp, req_count long").parquet(r.paths.warehouse.path("request_rate"))


def stream_z_score(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Stream each closed window's z-score against the quiet-week baseline."""
    baseline = stats.baseline_stats(_tables(spark, tables_dir).baseline(spark))
    r = _Replay(spark, tables_dir, "stream-z")
    r.run(lambda s: [streams.start_z_scores(s, baseline, r.paths, settings)])
    return spark.read.parquet(r.paths.warehouse.path("window_z_scores"))


def stream_iforest_score(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Score each closed window of the message stream with a forest trained on
    the baseline and stored as a table first; the stream loads the stored model."""
    stored = iforest_fit(spark, tables_dir, settings)
    trained = iforest.load_forest(stored)
    r = _Replay(spark, tables_dir, "stream-forest")
    r.run(lambda s: [streams.start_forest_scores(s, trained, r.paths, settings)])
    return spark.read.parquet(r.paths.warehouse.path("window_forest_scores"))


def stream_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream records read, valid events and dead letters, kept across restarts."""
    r = _Replay(spark, tables_dir, "stream-totals")
    r.run(lambda s: [streams.start_running_totals(s, r.paths)])
    return spark.read.parquet(r.paths.warehouse.path("running_totals")).select(
        "records_read", "valid_events", "dead_letters"
    )


def late_event_drops(spark: SparkSession, tables_dir: str, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Per watermark of the message stream: valid events read, events dropped
    because the watermark had passed all their windows, and window memberships
    read and dropped. Runs beside the alert stream, over the same micro-batches."""
    r = _Replay(spark, tables_dir, "stream-late")
    r.run(
        lambda s: [
            streams.start_alert_table(s, r.paths, settings),
            streams.start_late_event_counter(s, r.paths, settings),
        ]
    )
    counts = spark.read.schema(streams.LATE_COUNTS).parquet(r.paths.warehouse.path("late_events"))
    return (
        counts.groupBy("watermark_ms")
        .agg(*[F.sum(c).alias(c) for c in ("events", "late_events", "memberships", "late_memberships")])
        .select(F.timestamp_millis("watermark_ms").alias("watermark"), "events", "late_events", "memberships",
                "late_memberships")
        .orderBy("watermark")
    )
