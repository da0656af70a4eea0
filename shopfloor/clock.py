"""Default dates for jobs. Reports never read the wall clock, so results are reproducible."""

from datetime import UTC, date, datetime, time, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Defaults for the as-of timestamp and the first day of recorded activity.
AS_OF = datetime(2026, 4, 1, tzinfo=UTC)
HISTORY_START = date(2025, 12, 1)

# First and last day of the date dimension.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 1, 1)


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time(), UTC)


def to_utc_date(ts: datetime) -> date:
    """Return the UTC date of a timestamp."""
    return ts.astimezone(UTC).date()


def last_full_day(ts: datetime) -> date:
    """Return the last complete UTC day as of ``ts``."""
    return to_utc_date(ts) - timedelta(days=1)


def month_starts_before(ts: datetime, count: int) -> list[datetime]:
    """Return the last ``count`` UTC month starts strictly before ``ts``, oldest first."""
    starts = []
    for _ in range(count):
        ts = utc_midnight(to_utc_date(ts - timedelta(microseconds=1)).replace(day=1))
        starts.append(ts)
    return starts[::-1]
