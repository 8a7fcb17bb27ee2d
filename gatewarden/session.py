"""Session settings and shared folders for jobs.

Jobs write tables under the session's warehouse folder and keep stream progress
and lineage cuts under `spark.checkpoint.dir`, both of which a cluster points at
shared storage. A folder is never chosen on the local disk of one machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on. UTC makes timestamps print and cast the same
# everywhere; adaptive execution coalesces small shuffles and splits skewed
# join partitions at run time. Writes that replace partitions set their
# overwrite mode themselves.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where jobs write tables."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, or one under the warehouse when
    the session names none."""
    try:
        context = spark.sparkContext
    except Exception:  # Spark Connect: the server resolves checkpoint folders itself
        context = None
    configured = (context.getCheckpointDir() if context else None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_root(spark) + "/_checkpoints"
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_folder(spark: SparkSession, job: str, under: str | None = None) -> str:
    """A fresh folder for one run of a job, so reruns never append to old output."""
    root = under or (warehouse_root(spark) + "/gatewarden")
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
