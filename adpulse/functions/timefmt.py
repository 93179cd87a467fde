"""Calendar arithmetic on epoch microseconds.

Days, hours and minutes are computed from the instant itself rather than
through the session time zone, so results do not depend on
``spark.sql.session.timeZone``.  A zone argument shifts the instant to local
wall-clock time first (``from_utc_timestamp``), which is exact for zones with
daylight saving as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_HOUR = 60 * US_PER_MINUTE
US_PER_DAY = 24 * US_PER_HOUR

DAY_FORMAT = "yyyy-MM-dd"
SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Client report times carry no zone; they are wall-clock times at UTC+8.
REPORT_TIME_OFFSET = "+08:00"
_SECOND_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _local_micros(ts: Column, tz: str) -> Column:
    if tz in ("UTC", "Z", "+00:00", "Etc/UTC", "GMT"):
        return F.unix_micros(ts)
    return F.unix_micros(F.from_utc_timestamp(ts, tz))


def _floor_div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("long")


def day_text(ts: Column, tz: str = "UTC") -> Column:
    """'yyyy-MM-dd' calendar date of an instant in ``tz``."""
    return F.date_from_unix_date(_floor_div(_local_micros(ts, tz), US_PER_DAY).cast("int")).cast("string")


def second_text(ts: Column, tz: str = "UTC") -> Column:
    """'yyyy-MM-dd HH:mm:ss' wall-clock time of an instant in ``tz``; fractions dropped."""
    us = _local_micros(ts, tz)
    day = _floor_div(us, US_PER_DAY)
    sod = _floor_div(us, US_PER_SECOND) - day * 86400

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit(" "),
        two(F.floor(sod / 3600)),
        F.lit(":"),
        two(F.floor((sod % 3600) / 60)),
        F.lit(":"),
        two(sod % 60),
    )


def truncate(ts: Column, unit_us: int) -> Column:
    """Instant rounded down to a multiple of ``unit_us`` microseconds since the epoch."""
    return F.timestamp_micros(_floor_div(F.unix_micros(ts), unit_us) * F.lit(unit_us))


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """Epoch second of ``ts`` rounded down to a multiple of ``seconds``."""
    return _floor_div(F.unix_micros(ts), seconds * US_PER_SECOND) * F.lit(seconds)


def is_second_text(c: Column) -> Column:
    """True when ``c`` is exactly 'yyyy-MM-dd HH:mm:ss' and a valid date and time."""
    return c.rlike(_SECOND_TEXT) & F.try_to_timestamp(c, F.lit(SECOND_FORMAT)).isNotNull()


def parse_report_time(c: Column, offset: str = REPORT_TIME_OFFSET) -> Column:
    """The instant of an exact 'yyyy-MM-dd HH:mm:ss' wall-clock text at ``offset``; else null."""
    parsed = F.try_to_timestamp(F.concat(c, F.lit(" " + offset)), F.lit(SECOND_FORMAT + " XXX"))
    return F.when(c.rlike(_SECOND_TEXT), parsed)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(US_PER_SECOND))


def utc_hour(ts: Column) -> Column:
    """The hour of the day from 0 to 23 in UTC, whatever the session's time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / US_PER_HOUR), F.lit(24)).cast("int")
