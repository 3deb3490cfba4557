"""Time functions over epoch milliseconds.

Event times arrive as epoch milliseconds.  The star schema keeps whole
seconds as ``timestamp_ntz`` wall-clock values in UTC, so none of these
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first, as weekday() numbers them (0 = Monday).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Width of the weekday column: names are blank-padded to the longest, 9 characters.
WEEKDAY_WIDTH = 9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts_ms: Column | str) -> Column:
    """floor(ts / 1000) as an exact bigint, also for times before 1970."""
    ts = _col(ts_ms)
    return ((ts - F.pmod(ts, F.lit(1000))) / F.lit(1000)).cast("bigint")


def epoch_ms_to_timestamp(ts_ms: Column | str) -> Column:
    """Epoch milliseconds to a whole-second ``timestamp_ntz`` (UTC wall clock).

    1970-01-01 00:00:00 plus floor(ts / 1000) seconds; NULL stays NULL, and
    so does a time beyond what a timestamp can hold (some 290,000 years)."""
    second = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(1))
    return F.try_add(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.try_multiply(second, epoch_seconds(ts_ms)))


def utc_date(ts_ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return F.to_date(epoch_ms_to_timestamp(ts_ms))


def extract_hour(t: Column | str) -> Column:
    return F.hour(_col(t))


def extract_day(t: Column | str) -> Column:
    return F.dayofmonth(_col(t))


def extract_week(t: Column | str) -> Column:
    """ISO-8601 week number, 1-53."""
    return F.weekofyear(_col(t))


def extract_month(t: Column | str) -> Column:
    return F.month(_col(t))


def extract_year(t: Column | str) -> Column:
    """Calendar year (not the ISO week-year)."""
    return F.year(_col(t)).cast("int")


def weekday_name(t: Column | str) -> Column:
    """English weekday name blank-padded to 9 characters ("Friday   ")."""
    t = _col(t)
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    name = F.rpad(F.element_at(names, F.weekday(t) + 1), WEEKDAY_WIDTH, " ")
    return F.when(t.isNotNull(), name)


def format_second(t: Column | str) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' text."""
    return _col(t).cast("string")  # date_format would read it in the session's time zone
