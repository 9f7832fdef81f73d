"""Strict parsing of individual CSV lines.

``from_csv`` silently repairs malformed quotes and pads short lines. The landing zone must detect
both, so incoming lines are validated against the RFC 4180 quoting rules instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and prevent stack overflows on long lines.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE), F.transform(raw_fields, _unquote)
    )


def field_at(fields: Column, index: int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    return F.nullif(F.get(fields, index), F.lit(""))
