"""Date and time helpers for formatting, recency filters and processing latency."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, date_format, expr, from_utc_timestamp, lit

SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, not local time."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a UTC timestamp literal."""
    return lit(to_utc(dt))


def epoch_micros(dt: datetime) -> int:
    return (to_utc(dt) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(
        microseconds=1
    )


def days_before(dt: datetime, days: int) -> date:
    """Return the UTC date `days` days before `dt`."""
    return to_utc(dt).date() - timedelta(days=days)


def is_in_dates(date_expr: str, dates: Iterable[date]) -> Column:
    """Check whether the SQL expression `date_expr` matches one of `dates`."""
    date_literals = ", ".join(f"DATE'{day}'" for day in dates)
    return expr(f"{date_expr} IN ({date_literals})" if date_literals else "false")


def processed_within(lookback: timedelta, now: datetime) -> Column:
    """Match rows processed at most `lookback` ago, including after `now` to allow for clock drift."""
    return col("processed_at") >= timestamp_literal(now - lookback)


def processing_delay_ms() -> Column:
    """Return the publish-to-processing latency in milliseconds, truncated toward zero."""
    return expr("(unix_micros(processed_at) - unix_micros(published_at)) DIV 1000")


def format_local_time(col_name: str, pattern: str, time_zone: str) -> Column:
    """Format a UTC timestamp column as local time in `time_zone`."""
    return date_format(from_utc_timestamp(col_name, time_zone), pattern)
