"""UTC date and time helpers that are independent of the session and system time zones."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def utc_date(name: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({name}) / 86400) AS INT))"
    )


def utc_hour(name: str) -> Column:
    """Truncate a timestamp column to the start of its UTC hour."""
    return F.expr(f"timestamp_seconds(floor(unix_seconds({name}) / 3600) * 3600)")
