"""UTC date and timestamp arithmetic.

Timestamps are handled as epoch microseconds, so results are independent of the session time zone.
"""

from datetime import date, timedelta
from decimal import Decimal
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import integer_divide
from shopfloor.functions.columns import ColumnOrName, as_column

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

Grain = Literal["day", "week", "month"]

_TIME_WITH_ZONE = r":\d\d(\.\d*)?\s*[A-Za-z+-]"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal, so that sums are exact."""
    return micros_between(start, end) * F.lit(Decimal("0.000001"))


def elapsed_time(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of ``unit``."""
    return micros_between(start, end) / to_micros(unit)


def add_duration(ts: ColumnOrName, duration: timedelta) -> Column:
    """Add a duration to a timestamp."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def floor_time(ts: ColumnOrName, interval: timedelta) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket of length ``interval``."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        integer_divide(F.unix_micros(floor_time(ts, DAY)), to_micros(DAY)).cast("int")
    )


def start_of_day(day: ColumnOrName) -> Column:
    """Return midnight UTC at the start of ``day``."""
    return F.timestamp_micros(F.unix_date(day) * to_micros(DAY))


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per date from ``start_date`` to ``end_date``, inclusive."""
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))


def period_start(day: ColumnOrName, grain: Grain) -> Column:
    """Truncate a date to the given grain. Weeks start on Monday."""
    if grain not in ("day", "week", "month"):
        raise ValueError(f"grain must be day, week or month, not {grain!r}")
    return as_column(day) if grain == "day" else F.trunc(day, grain)


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def year_from_key(key: ColumnOrName) -> Column:
    """Extract the year from a date key."""
    return integer_divide(key, 10000).cast("int")


def month_from_key(key: ColumnOrName) -> Column:
    """Extract the month (1 to 12) from a date key."""
    return (integer_divide(key, 100) % 100).cast("int")


def date_from_key(key: ColumnOrName) -> Column:
    """Convert a yyyyMMdd key to a date."""
    return F.make_date(year_from_key(key), month_from_key(key), as_column(key) % 100)


def time_key(ts: ColumnOrName) -> Column:
    """Return the UTC time of day as an integer HHmm key."""
    minute_of_day = integer_divide(
        F.pmod(F.unix_micros(ts), F.lit(to_micros(DAY))), to_micros(MINUTE)
    )
    return (integer_divide(minute_of_day, 60) * 100 + minute_of_day % 60).cast("int")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if no time zone is given. Invalid input returns null."""
    utc_text = F.concat(text.try_cast("timestamp_ntz").cast("string"), F.lit("Z"))
    return (
        F.when(text.rlike(_TIME_WITH_ZONE), text)
        .otherwise(utc_text)
        .try_cast("timestamp")
    )
