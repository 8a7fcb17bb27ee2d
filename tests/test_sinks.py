"""Stored tables: round trips, partition replacement, upserts and pruning."""

from pyspark.sql import functions as F

from gatewarden.operators import forensics
from gatewarden.plans import jobs, reports
from gatewarden.sources.tables import TableSet
from gatewarden.sources.warehouse import Warehouse, upsert_alerts


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_round_trip_keeps_rows_and_types(spark, sf001):
    stored = jobs.ingest_raw_logs(spark, sf001)
    fresh = reports.valid_events(spark, sf001)
    assert stored.count() == fresh.count()
    assert dict(stored.dtypes)["dt"] == "string"
    assert dict(stored.dtypes)["event_timestamp"] == "timestamp"
    letters = reports.dead_letters(spark, sf001).count()
    total = TableSet(sf001).messages(spark).count()
    assert stored.count() + letters == total


def test_detect_alerts_round_trip(spark, sf001):
    stored = jobs.detect_alerts(spark, sf001)
    assert _same(stored, reports.log_alerts(spark, sf001))


def test_backfill_replaces_only_its_days_and_is_repeatable(spark, sf001, scratch):
    wh = Warehouse(scratch)
    # Seed the table with the archive's rows so there is something to replace.
    archive = TableSet(sf001).alerts(spark)
    wh.append_alerts(archive)
    outside_before = wh.alerts(spark).where(~F.col("dt").between("2026-02-18", "2026-02-20"))
    outside_rows = outside_before.collect()
    first = jobs.backfill_alerts(spark, sf001, warehouse=wh).collect()
    second = jobs.backfill_alerts(spark, sf001, warehouse=wh).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    expected = reports.log_alerts(spark, sf001).where(F.col("dt").between("2026-02-18", "2026-02-20"))
    assert _same(wh.alerts(spark).where(F.col("dt").between("2026-02-18", "2026-02-20")), expected)
    outside_after = wh.alerts(spark).where(~F.col("dt").between("2026-02-18", "2026-02-20"))
    assert sorted(map(tuple, outside_after.collect())) == sorted(map(tuple, outside_rows))


def test_backfill_of_a_quiet_range_empties_it(spark, sf001, scratch):
    wh = Warehouse(scratch)
    archive = TableSet(sf001).alerts(spark)
    wh.append_alerts(archive)
    day = archive.select("dt").orderBy("dt").first()["dt"]
    wh.replace_alert_days(spark, spark.createDataFrame([], archive.schema), day, day)
    assert wh.alerts(spark).where(F.col("dt") == day).count() == 0
    assert wh.alerts(spark).count() == archive.where(F.col("dt") != day).count()


def test_upsert_is_idempotent_and_order_free(spark, sf001, scratch):
    archive = TableSet(sf001).alerts(spark)
    a = Warehouse(scratch + "/a")
    upsert_alerts(spark, a, archive)
    once = a.alerts(spark)
    assert _same(once, forensics.final_alert_updates(archive))
    upsert_alerts(spark, a, archive)
    assert _same(a.alerts(spark), forensics.final_alert_updates(archive))
    b = Warehouse(scratch + "/b")
    halves = archive.randomSplit([0.5, 0.5], seed=7)
    upsert_alerts(spark, b, halves[1])
    upsert_alerts(spark, b, halves[0])
    assert _same(b.alerts(spark), forensics.final_alert_updates(archive))
    assert a.alerts(spark).groupBy("window_start", "client_ip").count().where("count > 1").count() == 0


def test_day_reads_prune_partitions(spark, sf001, scratch):
    wh = Warehouse(scratch)
    wh.append_raw_logs(TableSet(sf001).raw_logs(spark))
    wh.append_alerts(TableSet(sf001).alerts(spark))
    day = wh.raw_log_day(spark, "2026-02-20")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "2026-02-20" in plan
    assert _same(day, TableSet(sf001).raw_logs(spark).where(F.col("dt") == "2026-02-20"))
    critical = forensics.critical_alerts(wh.alert_day(spark, "2026-02-20"))
    expected = TableSet(sf001).alerts(spark).where("dt = '2026-02-20' AND severity = 'CRITICAL'")
    assert _same(critical, expected)


def test_dead_letters_keep_awkward_payloads(spark, scratch):
    wh = Warehouse(scratch)
    # Made-up payloads with newlines, quotes, delimiters and non-ASCII text.
    payloads = ['{"a": "line\\nbreak"', 'tab\there, comma', '"quoted"', "é中\U0001f50e", None]
    df = spark.createDataFrame(
        [(p, None, "malformed_json") for p in payloads], "raw_payload string, ingestion_time timestamp, error_reason string"
    ).withColumn("ingestion_time", F.current_timestamp())
    wh.append_dead_letters(df)
    assert sorted(r["raw_payload"] or "" for r in wh.dead_letters(spark).collect()) == sorted(p or "" for p in payloads)


def test_tables_register_in_catalog(spark, sf001, scratch):
    wh = Warehouse(scratch)
    wh.append_raw_logs(TableSet(sf001).raw_logs(spark))
    wh.append_alerts(TableSet(sf001).alerts(spark))
    wh.append_dead_letters(reports.dead_letters(spark, sf001).drop("msg_id"))
    wh.register_tables(spark, "gw_test")
    wh.register_tables(spark, "gw_test")
    assert spark.sql("SELECT count(*) FROM gw_test.threat_alerts").first()[0] == TableSet(sf001).alerts(spark).count()
    day_rows = TableSet(sf001).raw_logs(spark).where("dt = '2026-02-20'").count()
    assert spark.sql("SELECT count(*) FROM gw_test.raw_api_logs WHERE dt = '2026-02-20'").first()[0] == day_rows
    q = jobs.sql_query(spark, sf001, "SELECT count(*) AS n FROM threat_alerts WHERE severity = :s", {"s": "CRITICAL"})
    assert q.first()["n"] == TableSet(sf001).alerts(spark).where("severity = 'CRITICAL'").count()


def test_backfill_with_a_filing_bound_gives_the_same_rows(spark, sf001, scratch):
    exact = jobs.backfill_alerts(spark, sf001, warehouse=Warehouse(scratch + "/a"))
    bounded = jobs.backfill_alerts(spark, sf001, warehouse=Warehouse(scratch + "/b"), filed_late_days=1)
    assert _same(exact, bounded)
