"""Read rejected records again, more leniently.

Three faults of senders are forgiven: field names in another case, an object wrapped
in an array, and timestamps in Unix seconds. The record is rewritten as the gateway
should have sent it and then passes through the usual parser and checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewarden.functions.timecols import parse_iso_instant
from gatewarden.operators import ingest
from gatewarden.schemas import WIRE_FIELDS

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _sole(values: Column) -> Column:
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))


def rewritten(text: str) -> Column:
    """The record as one JSON object with the wire's own field names, or null if it
    isn't one object, alone or in an array, or names a field twice."""
    # As in the usual parser, the text must be the first of exactly two elements.
    records = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), "array<variant>", ingest.STRICT_JSON)
    record = F.when((F.size(records) == 2) & F.is_variant_null(F.get(records, F.lit(1))), F.get(records, F.lit(0)))
    record = F.coalesce(_sole(record.try_cast("array<variant>")), record)
    entries = F.map_entries(record.try_cast("map<string,variant>"))
    named = F.transform(entries, lambda e: F.struct(F.translate(e["key"], UPPER, LOWER).alias("name"), F.to_json(e["value"]).alias("json")))
    wire = F.filter(named, lambda e: e["name"].isin(WIRE_FIELDS))
    names = F.transform(wire, lambda e: e["name"])
    members = F.transform(wire, lambda e: F.concat(F.lit('"'), e["name"], F.lit('":'), F.coalesce(e["json"], F.lit("null"))))
    return F.when(F.size(F.array_distinct(names)) == F.size(names), F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")))


def redrive(letters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split dead letters with their msg_id into recovered events and the rest.

    Returns (events in the stored layout with msg_id, dead letters as they were).
    """
    letter = F.struct("raw_payload", "ingestion_time", "error_reason").alias("letter")
    again = ingest.parse_messages(letters.select("msg_id", letter, rewritten("raw_payload").alias("value")), keep=("msg_id", "letter"))
    seconds = F.when(F.col("timestamp").rlike("^[0-9]{10}$"), F.timestamp_seconds(F.col("timestamp").try_cast("long")))
    judged = ingest.validate(again.withColumn("event_timestamp", F.coalesce(seconds, parse_iso_instant("timestamp"))))
    recovered = ingest.partition_date(judged.where("is_valid")).select("msg_id", *ingest.RAW_LOG_COLUMNS)
    return recovered, judged.where("NOT is_valid").select("letter.*")
