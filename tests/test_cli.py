"""The command-line runner writes a report where it is told to."""

from gatewarden.__main__ import available, main
from gatewarden.plans import reports
from gatewarden.sources.tables import TableSet
from gatewarden.sources.warehouse import Warehouse
from gatewarden.streaming import __main__ as detector


def test_runner_lists_reports_and_jobs():
    runnable = available()
    assert {"top_attackers", "ingest_raw_logs", "stream_detect_alerts", "client_sessions"} <= set(runnable)


def test_runner_writes_a_report(spark, sf001, scratch):
    main(["top_attackers", sf001, "--out", scratch + "/top"])
    written = spark.read.parquet(scratch + "/top")
    expected = reports.top_attackers(spark, sf001)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))


def test_live_detector_drains_a_folder(spark, sf0001, scratch):
    messages = TableSet(sf0001).messages(spark)
    messages.write.parquet(scratch + "/landed")
    for _ in range(2):  # the second run finds nothing new
        detector.main([scratch + "/tables", scratch + "/progress", "--folder", scratch + "/landed", "--drain"])
    tables = Warehouse(scratch + "/tables")
    assert tables.raw_logs(spark).count() + tables.dead_letters(spark).count() == messages.count()
    assert tables.raw_logs(spark).count() == reports.valid_events(spark, sf0001).count()
