"""Time expressions that do not depend on the session time zone.

Days, hours and clock labels are computed from microseconds since the epoch, so
a job gives the same partitions and labels whatever `spark.sql.session.timeZone`
the cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# ISO-8601 date or date-time: a year, a year-month, a date, or a date with a
# time of hours and minutes, optional seconds and fraction, and an optional
# Z or +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = (
    r"^\d{4}(-\d{2}(-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?)?)?$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_micros(ts, step_micros: int) -> Column:
    """Microseconds since the epoch of `ts`, rounded down to a multiple of step."""
    micros = F.unix_micros(_col(ts))
    return micros - F.pmod(micros, F.lit(step_micros))


def floor_timestamp(ts, step_seconds: int) -> Column:
    """`ts` rounded down to a multiple of `step_seconds` since the epoch."""
    return F.timestamp_micros(floor_micros(ts, step_seconds * MICROS_PER_SECOND))


def utc_day(ts) -> Column:
    """UTC calendar day of an instant as yyyy-MM-dd text."""
    days = (floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def utc_hour(ts) -> Column:
    """UTC hour of day, 0 to 23."""
    return (F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast(
        "int"
    )


def utc_clock(ts) -> Column:
    """UTC time of day as HH:mm:ss text."""
    seconds = (
        F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_SECOND)
    ).cast("long")
    return F.format_string(
        "%02d:%02d:%02d",
        (seconds / 3600).cast("int"),
        (F.pmod(seconds, F.lit(3600)) / 60).cast("int"),
        F.pmod(seconds, F.lit(60)).cast("int"),
    )


def iso_utc_text(ts) -> Column:
    """An instant as ISO-8601 UTC text with offset, to the microsecond."""
    c = _col(ts)
    return F.concat(
        utc_day(c),
        F.lit("T"),
        utc_clock(c),
        F.lit("."),
        F.lpad(F.pmod(F.unix_micros(c), F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0"),
        F.lit("+00:00"),
    )


def parse_iso_instant(text) -> Column:
    """Parse ISO-8601 text into a UTC instant; anything else gives null.

    A year, year-month or date alone means its first instant; a missing offset
    means UTC; fractions are kept to the microsecond. Epoch digits, words, time
    without a date and empty text give null.
    """
    s = _col(text)
    n = F.length(s)
    # Minutes-only times get seconds, since the cast needs them before a zone.
    with_seconds = F.when(F.substring(s, 17, 1) == ":", s).otherwise(
        F.concat(F.substring(s, 1, 16), F.lit(":00"), F.substr(s, F.lit(17)))
    )
    has_zone = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    canonical = (
        F.when(n == 4, F.concat(s, F.lit("-01-01T00:00:00Z")))
        .when(n == 7, F.concat(s, F.lit("-01T00:00:00Z")))
        .when(n == 10, F.concat(s, F.lit("T00:00:00Z")))
        .when(has_zone, with_seconds)
        .otherwise(F.concat(with_seconds, F.lit("Z")))
    )
    return F.when(s.rlike(ISO_INSTANT_PATTERN), canonical.try_cast("timestamp"))

