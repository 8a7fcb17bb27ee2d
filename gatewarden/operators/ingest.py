"""Parse, validate and split broker records.

A record's value is UTF-8 JSON holding one object. Parsing is one `from_json`
against the fixed wire schema; a field whose JSON value does not fit its type becomes null while
the others survive. Validation needs a client IP, an endpoint and an event time.
Rejected records keep their raw text and get the first reason they failed.

All steps are narrow projections and filters: no shuffle, and they run the same
on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatewarden.functions.timecols import parse_iso_instant, utc_day
from gatewarden.schemas import RAW_LOG_COLUMNS, WIRE_EVENT, WIRE_FIELDS

MALFORMED_JSON = "malformed_json"
MISSING_CLIENT_IP = "missing_client_ip"
MISSING_ENDPOINT = "missing_endpoint"
INVALID_TIMESTAMP = "invalid_timestamp"

_PAYLOAD = "_payload"

# Spark's JSON reader accepts single-quoted strings unless told otherwise.
STRICT_JSON = {"allowSingleQuotes": "false"}

# Wire fields each use needs. Fields outside the parse schema are skipped by
# the JSON reader instead of being converted, which saves the long user agents.
VALIDATION_FIELDS = ("timestamp", "client_ip", "endpoint")
DETECTION_FIELDS = VALIDATION_FIELDS + ("status_code", "response_time_ms", "bytes_sent")


def decoded_payload(value="value") -> Column:
    """The record value as text (UTF-8), null when the record has no value."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def _in_array(text: Column, element: T.DataType) -> Column:
    """The text parsed as the first of two array elements, the second being null.

    Spark's JSON reader stops after the first value and ignores what follows. In an
    array, further text is an error or shifts the null."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), T.ArrayType(element), STRICT_JSON)


def _only_element(records: Column) -> Column:
    """The parsed value, or null unless the text held exactly one."""
    return F.when((F.size(records) == 2) & F.get(records, F.lit(1)).isNull(), F.get(records, F.lit(0)))


def is_json_object(text) -> Column:
    """True when the text is one JSON object and nothing else; false for arrays,
    scalars, `null`, empty, truncated or otherwise unparsable text and for null."""
    c = F.col(text) if isinstance(text, str) else text
    return _only_element(_in_array(c, T.MapType(T.StringType(), T.StringType()))).isNotNull()


def _decode(
    messages: DataFrame,
    keep: tuple[str, ...],
    with_time: bool,
    fields: tuple[str, ...] = tuple(WIRE_FIELDS),
    payload: bool = True,
) -> DataFrame:
    """Parse each value once, reading only `fields`.

    `from_json` runs in its own projection. The fields then leave a one-row
    `inline`, which the optimizer cannot push filters below, so a later
    validity filter reads parsed columns instead of parsing the text again for
    each predicate. The decoded text is carried as `_payload` only when
    `payload` is set (dead letters need it).
    """
    text = decoded_payload("value")
    schema = T.StructType([f for f in WIRE_EVENT.fields if f.name in fields])
    carried = [text.alias(_PAYLOAD)] if payload else []
    parsed = messages.select(*keep, *carried, _in_array(text, schema).alias("_records"))
    wire = _only_element(F.col("_records"))
    out = [F.col(_PAYLOAD)] if payload else []
    out += [wire.getField(f.name).alias(f.name) for f in schema.fields]
    if with_time:
        out.append(parse_iso_instant(wire.getField("timestamp")).alias("event_timestamp"))
    return parsed.select(*keep, F.inline(F.array(F.struct(*out))))


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Decode each record's value into the ten wire fields.

    `keep` names record columns carried through. The decoded text is kept in a
    hidden `_payload` column for dead letters and dropped by the public
    projections below.
    """
    return _decode(messages, keep, with_time=False)


def with_event_time(parsed: DataFrame) -> DataFrame:
    """Add `event_timestamp`, the UTC instant of the ISO-8601 `timestamp` text."""
    return parsed.withColumn("event_timestamp", parse_iso_instant("timestamp"))


def is_valid() -> Column:
    """A record is valid when its client IP, endpoint and event time are present.
    Empty strings and white space count as present."""
    return (
        F.col("client_ip").isNotNull()
        & F.col("endpoint").isNotNull()
        & F.col("event_timestamp").isNotNull()
    )


def validate(parsed_with_time: DataFrame) -> DataFrame:
    """Add the `is_valid` flag."""
    return parsed_with_time.withColumn("is_valid", is_valid())


def prepare(
    messages: DataFrame,
    keep: tuple[str, ...] = ("msg_id",),
    fields: tuple[str, ...] = tuple(WIRE_FIELDS),
    payload: bool = True,
) -> DataFrame:
    """Parse, derive event time and flag validity, parsing each value once.

    `fields` limits the wire fields read (they must include the validation
    fields); `payload` keeps the decoded text for dead letters."""
    missing = set(VALIDATION_FIELDS) - set(fields)
    if missing:
        raise ValueError(f"validation needs the fields {sorted(missing)}")
    return validate(_decode(messages, keep, with_time=True, fields=fields, payload=payload))


def valid_events(prepared: DataFrame) -> DataFrame:
    """Valid records as request events, without the flag or hidden payload."""
    return prepared.where("is_valid").drop("is_valid", _PAYLOAD)



def invalid_events(prepared: DataFrame) -> DataFrame:
    """Records that failed validation, with their parsed fields and the flag."""
    return prepared.where(~F.col("is_valid")).drop(_PAYLOAD)


def rejection_reason() -> Column:
    """First reason a record failed. The JSON-object test parses the text again,
    but it runs only for rejected records."""
    return (
        F.when(~is_json_object(F.col(_PAYLOAD)), F.lit(MALFORMED_JSON))
        .when(F.col("client_ip").isNull(), F.lit(MISSING_CLIENT_IP))
        .when(F.col("endpoint").isNull(), F.lit(MISSING_ENDPOINT))
        .when(F.col("event_timestamp").isNull(), F.lit(INVALID_TIMESTAMP))
    )


def dead_letters(prepared: DataFrame, arrival="arrival_ts", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rejected records as dead letters: raw text, arrival time and reason.

    `prepared` must carry the arrival column (pass it in `keep` to `prepare`).
    When the source has no arrival time, pass `arrival=None` to stamp the
    processing time instead.
    """
    ingestion = F.current_timestamp() if arrival is None else F.col(arrival)
    return prepared.where(~F.col("is_valid")).select(
        *keep,
        F.col(_PAYLOAD).alias("raw_payload"),
        ingestion.cast("timestamp").alias("ingestion_time"),
        rejection_reason().alias("error_reason"),
    )


def partition_date(events: DataFrame, ts="event_timestamp") -> DataFrame:
    """Add `dt`, the UTC day of the event time as yyyy-MM-dd text."""
    return events.withColumn("dt", utc_day(ts))


def stored_events(valid: DataFrame) -> DataFrame:
    """Valid events in the stored request-log layout: the wire fields without the
    timestamp text, plus event time and day partition."""
    return partition_date(valid).select(*RAW_LOG_COLUMNS)
