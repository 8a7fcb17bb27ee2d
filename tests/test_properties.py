"""Laws that hold whatever the data: window sums, partitioning independence
and event-time parsing over many generated texts."""

import datetime as dt
import random

from pyspark.sql import functions as F

from gatewarden.functions.timecols import parse_iso_instant
from gatewarden.plans import reports
from gatewarden.sources.tables import TableSet
from tests.test_ingest import python_instant


def test_window_requests_sum_to_six_per_event(spark, sf001):
    logs = TableSet(sf001).raw_logs(spark)
    total = reports.window_metrics(spark, sf001).agg(F.sum("total_requests")).first()[0]
    assert total == 6 * logs.count()
    assert reports.sliding_window_assign(spark, sf001).count() == 6 * logs.count()


def test_window_metrics_do_not_depend_on_partitioning(spark, sf001):
    from gatewarden.operators import windows

    logs = TableSet(sf001).raw_logs(spark)
    a = windows.window_metrics(logs)
    b = windows.window_metrics(logs.repartition(13, "endpoint").sortWithinPartitions(F.rand(5)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _texts(n: int, seed: int = 11) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        moment = dt.datetime(1990, 1, 1) + dt.timedelta(seconds=rng.randrange(0, 60 * 365 * 86400))
        date = moment.strftime("%Y-%m-%d")
        clock = moment.strftime("%H:%M:%S")
        frac = "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 9))) if rng.random() < 0.5 else ""
        sign = rng.choice("+-")
        zone = rng.choice(["", "Z", f"{sign}{rng.randint(0, 14):02d}:{rng.choice([0, 30, 45]):02d}"])
        shape = rng.randrange(12)
        if shape == 0:
            out.append(date[:4])
        elif shape == 1:
            out.append(date[:7])
        elif shape == 2:
            out.append(date)
        elif shape == 3:
            out.append(f"{date}T{clock[:5]}{zone}")
        elif shape == 4:
            out.append(f"{date} {clock}{zone}")  # a space instead of T is not ISO-8601
        elif shape == 5:
            out.append(str(int(moment.timestamp())))  # epoch digits
        elif shape == 6:
            out.append(clock)  # a time without a date
        elif shape == 7:
            out.append(f"{date}T{clock}{frac}{sign}{rng.randint(0, 14):02d}{rng.choice([0, 30]):02d}")  # offset without colon
        else:
            out.append(f"{date}T{clock}{frac}{zone}")
    return out


def test_event_time_matches_python_on_generated_texts(spark):
    texts = _texts(3000)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["ts"] for r in df.select("i", parse_iso_instant("t").alias("ts")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == python_instant(text), text
