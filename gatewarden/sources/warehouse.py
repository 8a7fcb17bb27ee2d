"""The three stored tables: request log, alert archive and dead letters.

- Request log: Snappy Parquet, partitioned by `dt`, appended.
- Alerts: ORC, partitioned by `dt`, appended; days can be replaced (backfill)
  and rows upserted by (window_start, client_ip).
- Dead letters: JSON lines, so payloads with newlines, quotes or delimiters
  survive intact.

Batch jobs and streams share these tables. Each write is a load of its own: a
`load_id` partition below the day, or a folder for dead letters. A stream names
its loads after the micro-batch, so a retried batch replaces what it wrote before,
and replacing a day replaces all of its loads.

Readers declare schemas, so `dt` stays text and nothing is inferred.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatewarden import schemas
from gatewarden.functions.timecols import utc_day
from gatewarden.session import checkpoint_root
from gatewarden.sources.tables import read_partition, read_table

RAW_LOGS = "raw_api_logs"
ALERTS = "threat_alerts"
DEAD_LETTERS = "dead_letter_events"
VERDICTS = "window_verdicts"
LATE_EVENTS = "late_requests"
LOAD = "load_id"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # the folder value of a null dt
DAYS_AT_ONCE = 8

# JSON lines keep instants to the microsecond; Spark's default keeps milliseconds.
JSON_TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def days_between(first: str, last: str) -> list[str]:
    """Every yyyy-MM-dd day from first to last, inclusive."""
    start, end = date.fromisoformat(first), date.fromisoformat(last)
    return [(start + timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]


@dataclass(frozen=True)
class Warehouse:
    """Table folders under one root."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _add(self, rows: DataFrame, table: str, fmt: str, load: str | None) -> None:
        """Store rows as one load, replacing an earlier load of the same name."""
        (
            rows.withColumn(LOAD, F.lit(load or new_load()))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dt", LOAD)
            .format(fmt)
            .save(self.path(table))
        )

    def _read(self, spark: SparkSession, table: str, schema: T.StructType, load: str | None = None) -> DataFrame:
        """A Parquet table, or one load of it, whose folders alone are then read."""
        rows = read_table(spark, self.path(table), T.StructType([*schema.fields, T.StructField(LOAD, T.StringType())]))
        return (rows.where(F.col(LOAD) == load) if load else rows).select(*schema.names)

    # Request log.

    def append_raw_logs(self, events: DataFrame, load: str | None = None) -> None:
        """Append events, grouped by day so that a load leaves few files in each."""
        self._add(_by_day(events.select(*schemas.RAW_LOG_COLUMNS)), RAW_LOGS, "parquet", load)

    def raw_logs(self, spark: SparkSession, load: str | None = None) -> DataFrame:
        """The whole request log, or one load of it."""
        return self._read(spark, RAW_LOGS, schemas.RAW_LOG, load)

    def append_late_events(self, events: DataFrame, load: str | None = None) -> None:
        """Keep events that came after one of their windows had closed; the request log has them too."""
        self._add(_by_day(events.select(*schemas.RAW_LOG_COLUMNS)), LATE_EVENTS, "parquet", load)

    def late_events(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, LATE_EVENTS, schemas.RAW_LOG)

    def raw_log_day(self, spark: SparkSession, day: str) -> DataFrame:
        return read_partition(spark, self.path(RAW_LOGS), schemas.RAW_LOG, day).select(*schemas.RAW_LOG.names)

    # Alerts.

    def append_alerts(self, alerts: DataFrame, load: str | None = None) -> None:
        """Append alerts. Alerts come out of a shuffle already, so a rebalance
        on `dt` is cheap and gives a few well-sized files per day instead of
        one per task and day; adaptive execution splits a day that is large."""
        self._add(_by_day(alerts.select(*schemas.ALERT_COLUMNS)), ALERTS, "orc", load)

    def alerts(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path(ALERTS), schemas.ALERT, "orc").select(*schemas.ALERT.names)

    def alert_day(self, spark: SparkSession, day: str) -> DataFrame:
        return read_partition(spark, self.path(ALERTS), schemas.ALERT, day, "orc").select(*schemas.ALERT.names)

    # Verdicts on every closed window, attack or not.

    def append_verdicts(self, verdicts: DataFrame, load: str | None = None) -> None:
        rows = verdicts.withColumn("dt", utc_day("window_start")).select(*schemas.ALERT_COLUMNS)
        self._add(_by_day(rows), VERDICTS, "parquet", load)

    def verdicts(self, spark: SparkSession, load: str | None = None) -> DataFrame:
        """All verdicts, or those of one load."""
        return self._read(spark, VERDICTS, schemas.ALERT, load)

    def replace_alert_days(self, spark: SparkSession, alerts: DataFrame, first: str, last: str) -> None:
        """Make the dt partitions first..last hold exactly `alerts` rows of those
        days; other partitions are untouched. Days with no rows end up empty."""
        self.replace_days(spark, alerts, days_between(first, last))

    def replace_days(self, spark: SparkSession, alerts: DataFrame, days: list[str]) -> None:
        """Replace all loads of these days. The rows are stored elsewhere first,
        so they may come from the table itself; each day then reads its own folder."""
        staged = f"{checkpoint_root(spark)}/alert-days-{uuid.uuid4().hex}"
        rows = alerts.where(_day().isin(days)).select(*schemas.ALERT_COLUMNS)
        _by_day(rows).write.partitionBy("dt").orc(staged)
        ready, load = read_table(spark, staged, schemas.ALERT, "orc"), new_load()

        def replace(day: str) -> None:
            (
                ready.where(_day() == day)
                .drop("dt")
                .withColumn(LOAD, F.lit(load))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .partitionBy(LOAD)
                .orc(f"{self.path(ALERTS)}/dt={day}")
            )

        with ThreadPoolExecutor(DAYS_AT_ONCE) as pool:
            list(pool.map(replace, days))

    # Dead letters.

    def append_dead_letters(self, letters: DataFrame, load: str | None = None) -> None:
        letters.select(*schemas.DEAD_LETTER_COLUMNS).write.mode("overwrite").options(**JSON_TIMESTAMPS).json(
            f"{self.path(DEAD_LETTERS)}/{load or new_load()}"
        )

    def dead_letters(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(schemas.DEAD_LETTER).options(**JSON_TIMESTAMPS, recursiveFileLookup="true")
        return reader.json(self.path(DEAD_LETTERS))

    # Catalog.

    def register_views(self, spark: SparkSession) -> None:
        """Expose the three tables to SQL under their own names for this session."""
        self.raw_logs(spark).createOrReplaceTempView(RAW_LOGS)
        self.alerts(spark).createOrReplaceTempView(ALERTS)
        self.dead_letters(spark).createOrReplaceTempView(DEAD_LETTERS)

    def register_tables(self, spark: SparkSession, database: str = "api_security") -> None:
        """Register what is missing of the database and its three tables, then pick
        up partitions written by jobs. Changes no file and replaces no table.

        The request log and the alerts are external tables with a partition for each
        load, `raw_api_logs_loads` and `threat_alerts_loads`; their own names are
        views that leave the loads out."""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name, schema, fmt in ((RAW_LOGS, schemas.RAW_LOG, "parquet"), (ALERTS, schemas.ALERT, "orc")):
            if spark.catalog.tableExists(f"{database}.{name}") and not spark.catalog.tableExists(f"{database}.{name}_loads"):
                continue  # a table of someone else's making
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {database}.{name}_loads ({_ddl(schema)}, {LOAD} string) "
                f"USING {fmt} PARTITIONED BY (dt, {LOAD}) LOCATION '{self.path(name)}'"
            )
            spark.catalog.recoverPartitions(f"{database}.{name}_loads")
            columns = ", ".join(f"`{column}`" for column in schema.names)
            spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{name} AS SELECT {columns} FROM {database}.{name}_loads")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{DEAD_LETTERS} ({_ddl(schemas.DEAD_LETTER)}) "
            f"USING json OPTIONS ({_options(JSON_TIMESTAMPS | {'recursiveFileLookup': 'true'})}) "
            f"LOCATION '{self.path(DEAD_LETTERS)}'"
        )
        spark.catalog.refreshTable(f"{database}.{DEAD_LETTERS}")


def new_load() -> str:
    """A name for one write of a batch job."""
    return f"job-{uuid.uuid4().hex}"


def _by_day(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", "dt")


def _day() -> Column:
    return F.coalesce("dt", F.lit(NO_DAY))


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _options(options: dict[str, str]) -> str:
    return ", ".join(f'{key} "{value}"' for key, value in options.items())


def upsert_alerts(spark: SparkSession, warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert alert rows keyed by (window_start, client_ip).

    The existing rows of the days the updates touch are folded together with
    the updates, keeping the final update of each key, and those days are
    rewritten. The fold is an associative max, so merging the same updates
    again, in any order or batches, leaves the same table.
    """
    from gatewarden.operators.forensics import final_alert_updates

    updates = updates.select(*schemas.ALERT_COLUMNS)
    days = [row["day"] for row in updates.select(_day().alias("day")).distinct().collect()]
    try:
        rows = warehouse.alerts(spark).where(_day().isin(days)).select(*schemas.ALERT_COLUMNS).unionByName(updates)
    except AnalysisException as err:  # a first upsert into a table that has no files yet
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = updates
    warehouse.replace_days(spark, final_alert_updates(rows), days)
