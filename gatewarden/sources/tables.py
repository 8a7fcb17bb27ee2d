"""Readers for the stored tables.

Every reader declares its schema, so no file is sampled and `dt` stays text.
A table is either one Parquet file or a folder; a folder may be partitioned by
`dt`, in which case a filter on `dt` prunes whole folders before any file is
listed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatewarden import schemas

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "gateway_messages": schemas.MESSAGES,
    "raw_api_logs": schemas.RAW_LOG,
    "threat_alerts": schemas.ALERT,
    "baseline_windows": schemas.BASELINE_WINDOWS,
    "events": EVENTS,
}


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table file or folder with a declared schema. For a partitioned
    folder, `basePath` keeps the partition column."""
    reader = spark.read.schema(schema).format(fmt)
    if not path.endswith("." + fmt):
        reader = reader.option("basePath", path)
    return reader.load(path)


def read_partition(
    spark: SparkSession, path: str, schema: T.StructType, day: str, fmt: str = "parquet"
) -> DataFrame:
    """One `dt` value of a table. On a dt-partitioned folder this lists only the
    matching folder (a partition filter); on a single file the equality is pushed
    into the Parquet or ORC reader, which skips row groups by their statistics."""
    return read_table(spark, path, schema, fmt).where(F.col("dt") == F.lit(day))


@dataclass(frozen=True)
class TableSet:
    """The tables of one folder, each stored as `<name>.parquet`."""

    root: str
    suffix: str = ".parquet"
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        """Where a table of this folder is stored."""
        return f"{self.root.rstrip('/')}/{name}{self.suffix}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(spark, self.path(name), TABLE_SCHEMAS[name], self.fmt)

    def messages(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "gateway_messages")

    def raw_logs(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "raw_api_logs")

    def alerts(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "threat_alerts")

    def baseline(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "baseline_windows")

    def events(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "events")
