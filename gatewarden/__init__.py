"""Abuse detection over API-gateway request logs, built on Spark.

The same DataFrame transforms run over stored tables and over Structured
Streaming sources: parse and validate broker records, measure each client over
sliding windows, apply threshold rules, score windows statistically and with an
isolation forest, store logs and alerts in day-partitioned tables, and answer
forensic and monitoring questions over them.
"""

from gatewarden.settings import DEFAULTS, DetectorSettings

__all__ = ["DEFAULTS", "DetectorSettings"]
