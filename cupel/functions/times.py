"""Arithmetic on UTC `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, unix_micros

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
# Without this option, JSON timestamps are truncated to millisecond precision.
JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def micros_between(start: Column, end: Column) -> Column:
    seconds = (end - start).cast("decimal(18, 6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def to_utc_ntz(timestamp_col: str) -> Column:
    """Convert a timezone-aware timestamp column to `timestamp_ntz` in UTC."""
    since_epoch = unix_micros(timestamp_col) * expr("INTERVAL 1 MICROSECOND")
    return timestamp_ntz_literal(EPOCH) + since_epoch


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    return timestamp_ntz_literal(datetime.now(timezone.utc).replace(tzinfo=None))
