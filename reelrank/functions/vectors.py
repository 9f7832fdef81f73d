"""Double-precision arithmetic on factor vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores have six decimal places. Scaling by the next larger double makes ``rint`` round halves away
# from zero, matching SQL rounding without the cost of decimal arithmetic.
SCORE_UNITS = 1e6
TO_SCORE_UNITS = math.nextafter(SCORE_UNITS, math.inf)

_MAX_TERMS_PER_METHOD = 16
_MAX_UNROLLED_TERMS = 100


def dot(left: str, right: str, rank: int, offset: int = 0) -> Column:
    """Compute the dot product of ``rank`` elements of two array columns, starting at ``offset``.

    The sum is unrolled, as generated code is several times faster than a higher-order function.
    """
    if not 0 < rank <= _MAX_UNROLLED_TERMS:
        slices = (F.slice(name, offset + 1, rank) for name in (left, right))
        return _array_sum(F.zip_with(*slices, lambda x, y: x.cast("double") * y))
    terms = [
        f"double(get({left}, {i})) * get({right}, {i})"
        for i in range(offset, offset + rank)
    ]
    if rank > _MAX_TERMS_PER_METHOD:
        # Whole-stage codegen would put all terms in one method, too large for the JIT compiler.
        # This zero term disables it for the projection, so Spark generates short methods instead.
        terms.append("aggregate(array(0D), 0D, (total, zero) -> total)")
    return F.expr(" + ".join(terms))


def rounded_score(score: Column) -> Column:
    """Round a score before ranking so that ties do not depend on summation order."""
    return F.rint(score * TO_SCORE_UNITS) / SCORE_UNITS


def squared_norm(vector: Column | str) -> Column:
    """Return the sum of the squared elements."""
    return _array_sum(F.transform(vector, lambda x: x.cast("double") * x))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
