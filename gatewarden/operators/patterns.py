"""Traffic patterns the per-client window rules cannot see.

- Distributed credential guessing: 401s on one endpoint spread over many
  addresses, none of which crosses the per-client brute-force threshold (a
  botnet of one-off addresses).
- Slow credential guessing: many 401s of one client within a day, never enough of
  them in one window.
- Endpoint error spikes: server errors concentrated on an endpoint across all
  its clients, which points at the service rather than at a client.
- Client sessions: each client's activity split at idle gaps, with volume and
  failure figures per session.
- Session alerts: which sessions raised alerts, so an attack reads as one episode.
- Unusual sequences: sessions that visit endpoints in an order few others do.
- Baseline drift: a client's window request counts this period against its
  quiet-week baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewarden.functions.timecols import MICROS_PER_HOUR
from gatewarden.operators.baseline import guarded_z
from gatewarden.operators.windows import window_metrics
from gatewarden.settings import DEFAULTS, DetectorSettings


def _window_start(settings: DetectorSettings):
    """The sliding window start alone; grouping on one timestamp is cheaper
    than on the start/end struct, and the end is added afterwards."""
    return F.window("event_timestamp", settings.window, settings.slide).start.alias("window_start")


def _window_end(settings: DetectorSettings):
    return (F.col("window_start") + F.expr(f"INTERVAL {settings.window_seconds} SECONDS")).alias("window_end")


def distributed_login_failures(
    logs: DataFrame, settings: DetectorSettings = DEFAULTS, min_clients: int = 5
) -> DataFrame:
    """Windows in which one endpoint received more 401s than the brute-force
    threshold from at least `min_clients` addresses while no single address
    exceeded it.

    Failures are first counted per (window, endpoint, client) with a partial
    aggregate, then rolled up per (window, endpoint); a hot endpoint spreads
    over its windows.
    """
    per_client = (
        logs.where(F.col("status_code") == 401)
        .groupBy(_window_start(settings), "endpoint", "client_ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_endpoint = per_client.groupBy("window_start", "endpoint").agg(
        F.sum("n").alias("failed_logins"),
        F.count(F.lit(1)).alias("distinct_clients"),
        F.max("n").alias("max_client_failures"),
    )
    return per_endpoint.where(
        (F.col("failed_logins") > settings.failed_logins)
        & (F.col("max_client_failures") <= settings.failed_logins)
        & (F.col("distinct_clients") >= min_clients)
    ).select(
        "window_start",
        _window_end(settings),
        "endpoint",
        "failed_logins",
        "distinct_clients",
        "max_client_failures",
    )


def slow_login_guessing(logs: DataFrame, span_hours: float = 24, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Clients whose failed logins exceed the brute-force threshold within a long
    span, though no single window does.

    Returns every client with a failed login: their number, the most within any
    `span_hours` hours (an instant just that long ago no longer counts), the first
    instant that reaches it, and the most in one window.

    Each failure adds one when it happens and takes one away a span later, so the
    number within the span is a running sum. It is summed within each hour, on top of
    the running sum of whole hours: no task sorts all failures of a busy client.
    """
    failures = logs.where(F.col("status_code") == 401)
    at = F.unix_micros("event_timestamp")
    changes = F.array(F.struct(at.alias("at"), F.lit(1).alias("step")), F.struct((at + int(span_hours * MICROS_PER_HOUR)).alias("at"), F.lit(-1).alias("step")))
    steps = (
        failures.select("client_ip", F.inline(changes))
        .groupBy("client_ip", "at")
        .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("failures"))
        .withColumn("hour", F.floor(F.col("at") / MICROS_PER_HOUR))
    )
    earlier = Window.partitionBy("client_ip").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = steps.groupBy("client_ip", "hour").agg(F.sum("step").alias("net"))
    hours = hours.select("client_ip", "hour", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("client_ip", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = steps.withColumn("so_far", F.sum("step").over(within)).join(hours, ["client_ip", "hour"]).where("failures > 0")
    peaks = counted.groupBy("client_ip").agg(
        F.sum("failures").alias("failed_logins"), F.max(F.struct((F.col("before") + F.col("so_far")).alias("n"), (-F.col("at")).alias("first"))).alias("peak")
    )
    windows = window_metrics(failures, settings).groupBy("client_ip").agg(F.max("failed_logins").alias("peak_window"))
    return peaks.join(windows, "client_ip").select(
        "client_ip",
        "failed_logins",
        F.col("peak.n").alias("peak_failures"),
        F.timestamp_micros(-F.col("peak.first")).alias("peak_end"),
        "peak_window",
        ((F.col("peak.n") > settings.failed_logins) & (F.col("peak_window") <= settings.failed_logins)).alias("is_slow_guessing"),
    )


def endpoint_error_spikes(logs: DataFrame, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Windows in which an endpoint, over all its clients, served more than the
    minimum volume with a 5xx share above the error rate (compared exactly)."""
    per_endpoint = logs.groupBy(_window_start(settings), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") >= 500).alias("errors_5xx"),
        F.count_distinct("client_ip").alias("clients"),
    )
    rate = F.lit(settings.error_rate)
    return per_endpoint.where(
        (F.col("requests") > settings.error_min_requests)
        & (F.col("errors_5xx").cast("decimal(20,0)") > F.col("requests") * rate)
    ).select(
        "window_start",
        _window_end(settings),
        "endpoint",
        "requests",
        "errors_5xx",
        (F.col("errors_5xx") / F.col("requests")).alias("error_rate"),
        "clients",
    )


def client_sessions(logs: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Each client's requests split into sessions at idle gaps longer than
    `gap_seconds`: first and last request, duration, requests, 401s, 5xx
    responses, bytes and distinct endpoints.

    Built on panes of the gap's length instead of Spark's session windows,
    which move every row of a client to one task: two events in one pane are
    less than a gap apart, so a pane never splits a session. Events fold
    map-side into one row per (client, pane, endpoint); sessions then break
    between consecutive non-empty panes exactly when the idle time between the
    last event of one and the first of the next exceeds the gap. A client's
    pane rows are bounded by the time span, not by its request volume.
    """
    step = gap_seconds * 1_000_000
    micros = F.unix_micros("event_timestamp")
    pane_rows = logs.groupBy("client_ip", F.floor(micros / step).alias("pane"), "endpoint").agg(
        F.min("event_timestamp").alias("first"),
        F.max("event_timestamp").alias("last"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") == 401).alias("failed_logins"),
        F.count_if(F.col("status_code") >= 500).alias("errors_5xx"),
        F.sum("bytes_sent").alias("bytes"),
    )
    panes = pane_rows.groupBy("client_ip", "pane").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    numbered = _number_sessions(panes, step)
    sessions = (
        pane_rows.join(numbered.select("client_ip", "pane", "session"), ["client_ip", "pane"])
        .groupBy("client_ip", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("requests").alias("requests"),
            F.sum("failed_logins").alias("failed_logins"),
            F.sum("errors_5xx").alias("errors_5xx"),
            F.sum("bytes").alias("bytes"),
            F.count_distinct("endpoint").alias("endpoints"),
        )
    )
    duration = (F.unix_micros("session_end") - F.unix_micros("session_start")).cast("double") / 1_000_000
    return sessions.select(
        "client_ip",
        "session_start",
        "session_end",
        "requests",
        "failed_logins",
        "errors_5xx",
        "bytes",
        "endpoints",
        duration.alias("duration_s"),
    )


def _number_sessions(panes: DataFrame, step: int) -> DataFrame:
    """Number each client's sessions: a pane opens one after more than `step` idle microseconds."""
    ordered = Window.partitionBy("client_ip").orderBy("pane")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(ordered))
    opens = F.when(idle.isNull() | (idle > step), 1).otherwise(0)
    return panes.withColumn("opens", opens).withColumn(
        "session", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )


def session_alerts(logs: DataFrame, alerts: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Each client session with the number and types of the alert windows it raised.

    `alerts` holds one row per alert window of these logs, shorter than the gap,
    so all requests of a window lie in one session. A window meets that session
    through the one or two panes it touches: it has a request in a pane exactly
    when the pane's first and last requests don't both lie outside it.
    """
    step = gap_seconds * 1_000_000
    panes = logs.groupBy("client_ip", F.floor(F.unix_micros("event_timestamp") / step).alias("pane")).agg(
        F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"), F.count("*").alias("requests")
    )
    numbered = _number_sessions(panes, step)
    touched = F.sequence(F.floor(F.unix_micros("window_start") / step), F.floor((F.unix_micros("window_end") - 1) / step))
    raised = (
        alerts.select("client_ip", "window_start", "window_end", "attack_type", F.explode(touched).alias("pane"))
        .join(numbered, ["client_ip", "pane"])
        .where("first < window_end AND last >= window_start")
        .groupBy("client_ip", "session")
        .agg(F.count_distinct("window_start").alias("alert_windows"), F.array_sort(F.collect_set("attack_type")).alias("attack_types"))
    )
    sessions = numbered.groupBy("client_ip", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("requests").alias("requests")
    )
    return sessions.join(raised, ["client_ip", "session"], "left").select(
        "client_ip",
        "session_start",
        "session_end",
        "requests",
        F.col("alert_windows").isNotNull().alias("has_alert"),
        F.coalesce("alert_windows", F.lit(0).cast("long")).alias("alert_windows"),
        F.coalesce("attack_types", F.array().cast("array<string>")).alias("attack_types"),
    )


def unusual_sequences(logs: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Each client session with how unusual its order of endpoints is.

    A step leads from one request's endpoint to the next one's; requests at the same
    instant go by endpoint. A step's probability is its share of all steps that leave
    its endpoint, with one more of every possible step counted. `surprise` is the
    mean of -ln of a session's steps, and `rarest_from`, `rarest_to` its least
    likely one. All three are null for a session of one request.

    Requests are ordered within panes of the gap's length, which never split a
    session, and panes are then joined end to end: no task sorts a whole client.
    """
    step = gap_seconds * 1_000_000
    requests = logs.select("client_ip", F.floor(F.unix_micros("event_timestamp") / step).alias("pane"), "event_timestamp", "endpoint")
    request = F.struct("event_timestamp", "endpoint")
    panes = requests.groupBy("client_ip", "pane").agg(F.min(request).alias("opening"), F.max(request).alias("closing"), F.count("*").alias("requests"))
    panes = panes.withColumns({"first": F.col("opening.event_timestamp"), "last": F.col("closing.event_timestamp")})
    numbered = _number_sessions(panes, step)

    inside = Window.partitionBy("client_ip", "pane").orderBy("event_timestamp", "endpoint")
    within = (
        requests.select("client_ip", "pane", F.lag("endpoint").over(inside).alias("from"), F.col("endpoint").alias("to"))
        .where(F.col("from").isNotNull())
        .groupBy("client_ip", "pane", "from", "to")
        .agg(F.count("*").alias("n"))
        .join(numbered.select("client_ip", "pane", "session"), ["client_ip", "pane"])
    )
    earlier = F.lag("closing.endpoint").over(Window.partitionBy("client_ip", "session").orderBy("pane"))
    between = numbered.select("client_ip", "session", earlier.alias("from"), F.col("opening.endpoint").alias("to"), F.lit(1).cast("long").alias("n"))
    steps = within.select(*between.columns).union(between.where(F.col("from").isNotNull()))
    steps = steps.groupBy("client_ip", "session", "from", "to").agg(F.sum("n").alias("n"))

    pairs = steps.groupBy("from", "to").agg(F.sum("n").alias("taken"))
    leaving = pairs.groupBy("from").agg(F.sum("taken").alias("left"))
    endpoints = logs.agg(F.count_distinct("endpoint")).scalar()
    likely = pairs.join(leaving, "from").select("from", "to", ((F.col("taken") + 1) / (F.col("left") + endpoints)).alias("p"))
    scored = (
        steps.join(likely, ["from", "to"])
        .groupBy("client_ip", "session")
        .agg((F.sum(-F.log("p") * F.col("n")) / F.sum("n")).alias("surprise"), F.min(F.struct("p", "from", "to")).alias("rarest"))
    )
    sessions = numbered.groupBy("client_ip", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("requests").alias("requests")
    )
    return sessions.join(scored, ["client_ip", "session"], "left").select(
        "client_ip",
        "session_start",
        "session_end",
        "requests",
        "surprise",
        F.col("rarest.from").alias("rarest_from"),
        F.col("rarest.to").alias("rarest_to"),
    )


def baseline_drift(metrics: DataFrame, stats: DataFrame, settings: DetectorSettings = DEFAULTS) -> DataFrame:
    """Per client with windows in `metrics`: its mean window request count
    against the quiet-week baseline mean, in baseline deviations; flagged above
    the z multiplier. Clients without a baseline get mean and deviation 0."""
    current = metrics.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("windows"), F.avg("total_requests").alias("mean_requests")
    )
    joined = current.join(
        stats.select("client_ip", F.col("n_windows").alias("baseline_windows"), "mean_requests", "stddev_requests")
        .withColumnRenamed("mean_requests", "baseline_mean")
        .withColumnRenamed("stddev_requests", "baseline_stddev"),
        "client_ip",
        "left",
    )
    mean = F.coalesce("baseline_mean", F.lit(0.0))
    stddev = F.coalesce("baseline_stddev", F.lit(0.0))
    drift = guarded_z(F.col("mean_requests"), mean, stddev)
    return joined.select(
        "client_ip",
        "windows",
        "mean_requests",
        F.coalesce("baseline_windows", F.lit(0).cast("long")).alias("baseline_windows"),
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        drift.alias("drift_z"),
        (drift > F.lit(settings.z_multiplier)).alias("is_drifting"),
    )
