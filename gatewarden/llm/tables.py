"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from gatewarden.session import checkpoint_root

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it was running,
    and later steps plan with the table's true size. The shuffle files of the step are
    dropped at once; else those of all steps stay until the driver collects garbage.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)
