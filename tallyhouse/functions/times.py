"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

HOUR = 3600
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def timestamp_literal(dt: datetime) -> str:
    """Format a timezone-aware datetime as a SQL timestamp literal."""
    return f"timestamp_micros({(dt - _EPOCH) // timedelta(microseconds=1)}L)"


# Sentinel timestamp later than any block, for rows that must sort last.
END_OF_TIME = timestamp_literal(datetime(9999, 1, 1, tzinfo=UTC))


def is_before(cutoff: datetime, timestamp: str = "block_timestamp") -> str:
    """Check whether `timestamp` is strictly before `cutoff`."""
    return f"{timestamp} < {timestamp_literal(cutoff)}"


def seconds_between(start: str, end: str) -> str:
    """Return the difference `end - start` in whole seconds."""
    return f"(unix_seconds({end}) - unix_seconds({start}))"


def utc_hour(timestamp: str = "block_timestamp") -> str:
    """Truncate `timestamp` to the UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / {HOUR}) * {HOUR})"


def utc_day(timestamp: str = "block_timestamp") -> str:
    """Return the UTC date of `timestamp`."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {DAY}) AS INT))"


def utc_month(timestamp: str = "block_timestamp") -> str:
    """Return the first day of the UTC month containing `timestamp`."""
    return f"trunc({utc_day(timestamp)}, 'MONTH')"


def utc_quarter(timestamp: str = "block_timestamp") -> str:
    """Return the first day of the UTC quarter containing `timestamp`."""
    return f"trunc({utc_day(timestamp)}, 'QUARTER')"


def start_of_day(date: str) -> str:
    """Return the timestamp of midnight UTC at the start of `date`."""
    return f"timestamp_seconds(unix_date({date}) * {DAY}L)"
