"""Timestamp helpers that work in UTC microseconds, regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, unix_micros, when

_ISO_TIME_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def utc_now() -> str:
    """Return the current time as an ISO 8601 string with a +00:00 offset."""
    return datetime.now(timezone.utc).isoformat()


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a literal comparable with `timestamp_ntz` columns in UTC."""
    return lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def iso_to_epoch_micros(text: Column) -> Column:
    """Parse an ISO 8601 string to epoch microseconds, defaulting to UTC; null if invalid."""
    with_offset = when(
        text.rlike(rf"{_ISO_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_ISO_TIME_PATTERN}\z"), concat(text, lit("Z")))
    return unix_micros(with_offset.try_cast("timestamp_ltz"))


def utc_to_epoch_micros(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` column in UTC to epoch microseconds."""
    seconds = (timestamp - timestamp_literal(datetime(1970, 1, 1))).cast(
        "decimal(20,6)"
    )
    return (seconds * 1_000_000).cast("bigint")
