"""Parsing, event time, validation and dead letters, checked against a plain
Python reading of every record, and on hand-made edge cases."""

import datetime as dt
import json
import os
import re

import pytest

from gatewarden.operators import ingest
from gatewarden.plans import reports
from gatewarden.schemas import MESSAGES, WIRE_FIELDS

INT_FIELDS = {"status_code": 2**31, "response_time_ms": 2**31, "bytes_sent": 2**63}
ISO = re.compile(r"^\d{4}(-\d{2}(-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?)?)?$")


def python_parse(raw: bytes | None):
    """The ten wire fields, or None when the value is not one JSON object."""
    if raw is None:
        return None
    try:
        obj = json.loads(raw.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in WIRE_FIELDS:
        v = obj.get(f)
        if f in INT_FIELDS:
            ok = isinstance(v, int) and not isinstance(v, bool) and -INT_FIELDS[f] <= v < INT_FIELDS[f]
            out[f] = v if ok else None
        elif v is None or isinstance(v, str):
            out[f] = v
        else:
            out[f] = json.dumps(v, separators=(",", ":"))
    return out


def python_instant(text):
    if text is None or not ISO.match(text):
        return None
    s = text
    if len(s) == 4:
        s += "-01-01"
    if len(s) == 7:
        s += "-01"
    if len(s) == 10:
        s += "T00:00:00"
    if s.endswith("Z"):
        s = s[:-1] + "+00:00"
    m = re.match(r"^(.*T\d{2}:\d{2}(?::\d{2})?)(\.\d+)?([+-]\d{2}:\d{2})?$", s)
    base, frac, zone = m.group(1), m.group(2) or "", m.group(3) or "+00:00"
    if len(base) == 16:
        base += ":00"
    frac = (frac[1:] + "000000")[:6] if frac else "000000"
    try:
        value = dt.datetime.fromisoformat(f"{base}.{frac}{zone}")
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def python_reason(fields, instant):
    if fields is None:
        return ingest.MALFORMED_JSON
    if fields["client_ip"] is None:
        return ingest.MISSING_CLIENT_IP
    if fields["endpoint"] is None:
        return ingest.MISSING_ENDPOINT
    if instant is None:
        return ingest.INVALID_TIMESTAMP
    return None


def expected(rows):
    out = {}
    for r in rows:
        fields = python_parse(r["value"])
        ts_text = fields["timestamp"] if fields else None
        instant = python_instant(ts_text)
        out[r["msg_id"]] = (fields or {f: None for f in WIRE_FIELDS}, instant, python_reason(fields, instant))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_validate_and_reasons_match_python(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    raw = spark.read.parquet(os.path.join(tables, "gateway_messages.parquet")).select("msg_id", "value").collect()
    want = expected(raw)
    prepared = reports.prepared_messages(spark, tables).collect()
    assert len(prepared) == len(want)
    for r in prepared:
        fields, instant, reason = want[r["msg_id"]]
        for f in WIRE_FIELDS:
            assert r[f] == fields[f], (r["msg_id"], f, r[f], fields[f])
        assert r["event_timestamp"] == instant, (r["msg_id"], r["timestamp"])
        assert r["is_valid"] == (reason is None)
    letters = {r["msg_id"]: r for r in reports.dead_letters(spark, tables).collect()}
    assert set(letters) == {k for k, v in want.items() if v[2] is not None}
    by_id = {r["msg_id"]: r for r in raw}
    for msg_id, letter in letters.items():
        assert letter["error_reason"] == want[msg_id][2]
        value = by_id[msg_id]["value"]
        assert letter["raw_payload"] == (None if value is None else bytes(value).decode("utf-8"))


def test_valid_and_invalid_partition_the_records(spark, sf001):
    total = spark.read.parquet(os.path.join(sf001, "gateway_messages.parquet")).count()
    valid = reports.valid_events(spark, sf001)
    invalid = reports.invalid_events(spark, sf001)
    assert valid.count() + invalid.count() == total
    assert valid.join(invalid, "msg_id").count() == 0
    assert invalid.where("is_valid").count() == 0


# Made-up records covering each way a value can be broken.
EDGE_CASES = [
    ('{"timestamp": "2024-01-01T00:00:05.123456+00:00", "client_ip": "a", "endpoint": "/x"}', None,
     dt.datetime(2024, 1, 1, 0, 0, 5, 123456)),
    ('{"timestamp": "2024-01-01T05:30:05+05:30", "client_ip": "a", "endpoint": "/x"}', None,
     dt.datetime(2024, 1, 1, 0, 0, 5)),
    ('{"timestamp": "2024-01-01", "client_ip": "a", "endpoint": "/x"}', None, dt.datetime(2024, 1, 1)),
    ('{"timestamp": "2024", "client_ip": "a", "endpoint": "/x"}', None, dt.datetime(2024, 1, 1)),
    ('{"timestamp": "2024-03", "client_ip": "a", "endpoint": "/x"}', None, dt.datetime(2024, 3, 1)),
    ('{"timestamp": "2024-01-01T00:07", "client_ip": "a", "endpoint": "/x"}', None, dt.datetime(2024, 1, 1, 0, 7)),
    ('{"timestamp": "2024-01-01T00:07Z", "client_ip": "a", "endpoint": "/x"}', None, dt.datetime(2024, 1, 1, 0, 7)),
    ('{"timestamp": "nope", "client_ip": "a", "endpoint": "/x"}', "invalid_timestamp", None),
    ('{"timestamp": "1704067200", "client_ip": "a", "endpoint": "/x"}', "invalid_timestamp", None),
    ('{"timestamp": "", "client_ip": "a", "endpoint": "/x"}', "invalid_timestamp", None),
    ('{"timestamp": "12:34:56", "client_ip": "a", "endpoint": "/x"}', "invalid_timestamp", None),
    ('{"timestamp": "2024-02-30", "client_ip": "a", "endpoint": "/x"}', "invalid_timestamp", None),
    ('{"timestamp": "2024-01-01", "client_ip": 7, "endpoint": ""}', None, dt.datetime(2024, 1, 1)),
    ('{"timestamp": "2024-01-01", "Client_IP": "a", "endpoint": "/x"}', "missing_client_ip", None),
    ('{"timestamp": "2024-01-01", "client_ip": "a"}', "missing_endpoint", None),
    ("{}", "missing_client_ip", None),
    ('{"timestamp": "2024-01-01", "client_ip": "a", "endpoint": "/x"', "malformed_json", None),
    ('[{"client_ip": "a"}]', "malformed_json", None),
    ("null", "malformed_json", None),
    ("", "malformed_json", None),
    (None, "malformed_json", None),
]


def test_edge_cases(spark):
    rows = [(i, None if v is None else v.encode("utf-8")) for i, (v, _, _) in enumerate(EDGE_CASES)]
    messages = spark.createDataFrame(
        [(i, "t", 0, i, None, v, dt.datetime(2024, 1, 2)) for i, v in rows], MESSAGES
    )
    prepared = {r["msg_id"]: r for r in ingest.prepare(messages, keep=("msg_id", "arrival_ts")).collect()}
    letters = {r["msg_id"]: r for r in ingest.dead_letters(prepared_df(messages), keep=("msg_id",)).collect()}
    for i, (_, reason, instant) in enumerate(EDGE_CASES):
        assert prepared[i]["is_valid"] == (reason is None), i
        if reason is None:
            assert prepared[i]["event_timestamp"] == instant, i
            assert i not in letters
        else:
            assert letters[i]["error_reason"] == reason, i


def prepared_df(messages):
    return ingest.prepare(messages, keep=("msg_id", "arrival_ts"))


def test_wrong_types_null_only_their_field(spark):
    values = [
        '{"client_ip": "a", "endpoint": "/x", "status_code": "abc", "bytes_sent": 5}',
        '{"client_ip": "a", "endpoint": "/x", "status_code": 401.5, "bytes_sent": 5}',
        '{"client_ip": "a", "endpoint": "/x", "status_code": 3000000000, "bytes_sent": 5}',
        '{"client_ip": "a", "endpoint": "/x", "status_code": "401", "bytes_sent": 5, "extra": {"n": [1]}}',
    ]
    messages = spark.createDataFrame(
        [(i, "t", 0, i, None, v.encode(), dt.datetime(2024, 1, 2)) for i, v in enumerate(values)], MESSAGES
    )
    for r in ingest.parse_messages(messages).collect():
        assert r["status_code"] is None
        assert r["bytes_sent"] == 5
        assert r["client_ip"] == "a"


def test_text_that_is_not_json_is_malformed(spark):
    # made-up records: single quotes, and a raw line break inside a string
    good = '{"timestamp": "2026-03-02T00:00:00+00:00", "client_ip": "a", "endpoint": "/x"}'
    texts = [good, good.replace('"', "'"), good.replace("/x", "/\nx"), "{}", "[1]", "null", ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    assert [r[0] for r in rows.orderBy("i").select(ingest.is_json_object("text")).collect()] == [True, False, False, True, False, False, False]
