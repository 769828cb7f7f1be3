"""Source timestamp parsing, epoch conversions and SQL date and time literals."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR_MILLIS = 3_600_000
DAY_MILLIS = 24 * HOUR_MILLIS

Day = date | str
"""A date or ISO date string. Dates read from data are strings, as Python's stop at year 9999."""

# Timestamps are 64-bit microsecond counts, covering about 292,000 years either side of the epoch.
# A one-year margin ensures that truncating to the week, month or year cannot overflow.
_MAX_MILLIS = 2**63 // 1000 - 366 * DAY_MILLIS

_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?\z"
)


def overflows(millis: str) -> str:
    """Check whether epoch milliseconds are outside the supported timestamp range."""
    return f"({millis} < -{_MAX_MILLIS} OR {millis} > {_MAX_MILLIS})"


def instant(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp; return null if missing or out of range."""
    return f"timestamp_millis(if({overflows(millis)}, NULL, {millis}))"


def iso_instant(text: str) -> str:
    """Parse an ISO 8601 timestamp, truncated to milliseconds; return null if missing or invalid.

    The format is validated first because Spark would also accept partial dates such as ``2024``.
    """
    parsed = f"date_trunc('MILLISECOND', try_cast({text} AS timestamp))"
    return f"if({text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}', {parsed}, NULL)"


def coalesce_to_epoch(timestamp: str) -> str:
    """Default a null timestamp to the epoch, since warehouse columns do not store nulls."""
    return f"coalesce({timestamp}, timestamp_millis(0))"


def iso_text(timestamp: str) -> str:
    """Format a timestamp as an ISO 8601 UTC string with microsecond precision."""
    return rf"date_format({timestamp}, 'yyyy-MM-dd\'T\'HH:mm:ss.SSSSSS\'Z\'')"


def date_literal(day: Day) -> str:
    """Convert a date to a SQL date literal."""
    return f"DATE '{day}'"


def timestamp_literal(dt: datetime) -> str:
    """Convert a datetime to a SQL timestamp expression."""
    return f"timestamp_micros({epoch_micros(dt)})"


def epoch_millis(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds."""
    return epoch_micros(dt) // 1000


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds, treating naive values as UTC, not local time."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - EPOCH) // timedelta(microseconds=1)


def day_start_millis(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - EPOCH.date()).days * DAY_MILLIS
