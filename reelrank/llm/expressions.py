"""Array expression helpers built on native Spark SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def indexes(count: Column) -> Column:
    """Return an array of 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    empty_array = F.array().cast("array<int>")
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(empty_array)


def slice_elements(array: Column, start: Column, count: int) -> list[Column]:
    """Return ``count`` elements from index ``start`` as separate columns.

    Avoids ``slice``, which would copy the whole array when used inside a lambda.
    """
    return [array[start + offset if offset else start] for offset in range(count)]


def ngram_hashes(array: Column, size: int) -> Column:
    """Hash each n-gram of ``size`` consecutive elements."""
    starts = indexes(F.size(array) - size + 1)
    return F.transform(
        starts, lambda start: F.xxhash64(*slice_elements(array, start, size))
    )
