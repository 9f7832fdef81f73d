"""Conversions between Unix time and ``TIMESTAMP_NTZ`` values interpreted as UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _origin() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def utc_time(epoch_s: Column) -> Column:
    """Convert Unix seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return _origin() + epoch_s * F.expr("INTERVAL '1' SECOND")


def utc_date(epoch_s: Column) -> Column:
    """Convert Unix seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_s / SECONDS_PER_DAY).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed between two ``TIMESTAMP_NTZ`` values as an exact decimal."""
    return (end - start).cast("decimal(20, 6)")


def unix_seconds(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` in UTC to Unix seconds as an exact decimal."""
    return seconds_between(_origin(), timestamp)
