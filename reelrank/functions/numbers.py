"""Strict number parsing and NaN-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"\A[0-9]+\z"
INTEGER = r"\A-?[0-9]+\z"
DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
SCIENTIFIC = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(col_name), F.col(col_name))


def parse_number(text: Column, pattern: str, data_type: str) -> Column:
    """Parse ``text`` as a number, returning null unless it matches ``pattern`` and fits the type.

    A plain cast is too lenient: it accepts surrounding spaces, type suffixes and words like ``inf``.
    """
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def parse_int64(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint, or return null if invalid."""
    return parse_number(text, INTEGER, "bigint")


def root_mean_square(value: Column) -> Column:
    """Return the root mean square of the non-null values, or null if there are none."""
    return F.sqrt(F.avg(value * value))


def bucketize(value: Column, edges: tuple[int, ...]) -> Column:
    """Return the largest bucket edge at or below ``value``, or null if there is none."""
    return F.coalesce(
        *[F.when(value >= edge, edge) for edge in sorted(edges, reverse=True)]
    )
