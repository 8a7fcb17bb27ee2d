"""Input that looks right at first sight. All records are made up for the tests."""

import datetime as dt

from gatewarden.operators import forensics, ingest
from gatewarden.plans import jobs
from gatewarden.sources.warehouse import Warehouse

EVENT = '{"timestamp":"2026-03-02T10:00:00Z","client_ip":"10.0.0.1","endpoint":"/a","status_code":"x","bytes_sent":5}'


def test_only_one_json_object_is_accepted(spark):
    broken = [" trailing", EVENT, "," + EVENT, "]", "] x", ",", "}"]
    texts = [EVENT, f" {EVENT}\n", "{}", "null", "7", "", f"[{EVENT}]", EVENT[:-1], None] + [EVENT + rest for rest in broken]
    rows = spark.createDataFrame([(i, None if t is None else t.encode(), None) for i, t in enumerate(texts)], "msg_id long, value binary, arrival_ts timestamp")
    parsed = {r.msg_id: r for r in ingest.parse_messages(rows).collect()}
    assert [i for i, r in parsed.items() if r.client_ip == "10.0.0.1"] == [0, 1]
    assert parsed[0].bytes_sent == 5 and parsed[0].status_code is None
    letters = ingest.dead_letters(ingest.prepare(rows, keep=("msg_id", "arrival_ts")), keep=("msg_id",)).collect()
    reasons = {r.msg_id: r.error_reason for r in letters}
    assert reasons == {2: ingest.MISSING_CLIENT_IP} | dict.fromkeys(range(3, len(texts)), ingest.MALFORMED_JSON)


def test_windows_that_cut_a_slide_count_exactly(spark):
    at = lambda seconds: dt.datetime(2026, 3, 2, 10, 0, 0) + dt.timedelta(seconds=seconds)
    alerts = spark.createDataFrame(
        [(at(5), at(65), "c", "DDoS_ATTACK"), (at(10), at(70), "c", "DDoS_ATTACK")], "window_start timestamp, window_end timestamp, client_ip string, attack_type string"
    )
    logs = spark.createDataFrame([("c", "/a", at(s), 200, 1) for s in (1, 4.999, 5, 12, 64.5, 65, 69, 70)], "client_ip string, endpoint string, event_timestamp timestamp, status_code int, bytes_sent long")
    found = {r.window_start: (r.requests, r.bytes) for r in forensics.alert_window_endpoints(alerts, logs).collect()}
    assert found == {at(5): (3, 3), at(10): (4, 4)}


def test_registering_replaces_no_table_and_no_other_load(spark, sf0001, scratch):
    database = f"db_{scratch.rsplit('-', 1)[-1]}".lower()
    first = {r.table_name: r.row_count for r in jobs.register_tables(spark, sf0001, database).collect()}
    stored = spark.table(f"{database}.raw_api_logs")
    assert "load_id" not in stored.columns and dict(stored.dtypes)["dt"] == "string"
    again = jobs.register_tables(spark, sf0001, database)
    assert {r.table_name: r.row_count for r in again.collect()} == first
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {database}.raw_api_logs_loads").where("col_name = 'Location'").first()["data_type"]
    extra = stored.limit(3).withColumn("dt", stored.dt)
    Warehouse(location.rsplit("/", 1)[0]).append_raw_logs(extra)
    assert {r.table_name: r.row_count for r in jobs.register_tables(spark, sf0001, database).collect()} == first | {"raw_api_logs": first["raw_api_logs"] + 3}
    other = f"{database}_own"
    spark.sql(f"CREATE DATABASE {other}")
    spark.sql(f"CREATE TABLE {other}.raw_api_logs (dt string) USING parquet LOCATION '{scratch}/own'")
    spark.sql(f"INSERT INTO {other}.raw_api_logs VALUES ('kept')")
    jobs.register_tables(spark, sf0001, other)
    assert [r.dt for r in spark.table(f"{other}.raw_api_logs").collect()] == ["kept"]
