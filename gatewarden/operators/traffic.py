"""Traffic health and delivery-quality reports over the request log and the
raw broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewarden.functions.timecols import floor_timestamp, utc_day


def endpoint_health(logs: DataFrame) -> DataFrame:
    """Per UTC hour and endpoint: requests, 5xx count and share, mean latency
    and bytes."""
    return (
        logs.groupBy(floor_timestamp("event_timestamp", 3600).alias("hour_start"), "endpoint")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status_code") >= 500).alias("errors_5xx"),
            F.avg("response_time_ms").alias("avg_response_ms"),
            F.sum("bytes_sent").alias("bytes"),
        )
        .select(
            "hour_start",
            "endpoint",
            "requests",
            "errors_5xx",
            (F.col("errors_5xx") / F.col("requests")).alias("error_rate"),
            "avg_response_ms",
            "bytes",
        )
    )


def endpoint_latency_quantiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per endpoint.

    `percentile_approx` keeps a mergeable quantile sketch per endpoint, so the
    busiest endpoint is summarised map-side instead of being sorted in one task;
    the rank error is at most n / accuracy.
    """
    return logs.groupBy("endpoint").agg(
        F.count("response_time_ms").alias("n"),
        F.percentile_approx("response_time_ms", [0.5, 0.95, 0.99], accuracy).alias("q"),
    ).select(
        "endpoint",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"),
    )


def daily_distinct_clients(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of the event: exact requests and a HyperLogLog++ estimate of
    distinct client addresses (relative standard deviation `rsd`)."""
    return logs.groupBy(utc_day("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("client_ip", rsd).alias("distinct_clients"),
    )


def heavy_hitter_clients(messages: DataFrame, phi: float = 0.01) -> DataFrame:
    """Message keys carrying more than `phi` of all keyed records.

    Counts per key are exact: the partial aggregate folds each task's records
    per key before the shuffle, so even a key holding a third of the records
    moves one row per task. The total is a separate one-row aggregate joined
    to every key.
    """
    keyed = messages.where(F.col("key").isNotNull())
    per_key = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("est_count"))
    total = keyed.agg(F.count(F.lit(1)).alias("n"))
    return (
        per_key.crossJoin(F.broadcast(total))
        .where(F.col("est_count") > F.col("n") * F.lit(phi))
        .select(F.col("key").cast("string").alias("client_key"), "est_count")
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Records delivered more than once, grouped by byte-exact (key, value).

    A 64-bit hash of (key, value) and the lengths find the repeated groups with a
    shuffle of a few bytes per record. Only the records of these groups are then
    grouped on their exact bytes, which also separates any hash collisions. A
    null key or value matches only a null.
    """
    fingerprint = [
        F.xxhash64("key", "value").alias("h"),
        F.coalesce(F.length("key"), F.lit(-1)).alias("kl"),
        F.coalesce(F.length("value"), F.lit(-1)).alias("vl"),
    ]
    hashed = messages.select("*", *fingerprint)
    repeated = hashed.groupBy("h", "kl", "vl").count().where(F.col("count") > 1).drop("count")
    return (
        hashed.join(repeated, ["h", "kl", "vl"], "left_semi")
        .groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("msg_id").alias("first_msg_id"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        .where(F.col("copies") > 1)
        .select(
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "copies",
            "first_msg_id",
            "first_arrival",
            "last_arrival",
        )
    )


def dead_letter_summary(letters: DataFrame) -> DataFrame:
    """Per UTC day of ingestion and rejection reason: letters, distinct non-null
    payloads and null payloads."""
    return letters.groupBy(utc_day("ingestion_time").alias("day"), "error_reason").agg(
        F.count(F.lit(1)).alias("letters"),
        F.count_distinct("raw_payload").alias("distinct_payloads"),
        F.count_if(F.col("raw_payload").isNull()).alias("null_payloads"),
    )
