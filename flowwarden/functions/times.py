"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits; return null otherwise."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def period_index(time: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing ``time``, counted from the Unix epoch."""
    micros = F.unix_micros(time)
    period_micros = F.lit(duration // MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(time, timedelta(days=1)).cast("int"))


def utc_weekday(time: Column) -> Column:
    """Return the ISO day of the week, from 1 for Monday to 7 for Sunday."""
    return F.weekday(utc_date(time)) + 1


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)
