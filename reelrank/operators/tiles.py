"""Utilities for partitioning a matrix into numbered tiles, each processed by one NumPy task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, StructField

from reelrank.functions.vectors import SCORE_UNITS, TO_SCORE_UNITS
from reelrank.limits import MAX_TASKS, pieces

_COPIES_PER_STEP = 32


def hash_to_block(key: Column | str, block_count: int) -> Column:
    """Hash a key to a zero-based block id."""
    return F.pmod(F.xxhash64(key), F.lit(block_count)).cast("int")


def explode_block_ids(block_count: Column | int) -> Column:
    """Return a generator column that emits one row per block id."""
    return F.explode(F.sequence(F.lit(0), F.lit(block_count) - 1))


def replicate_per_block(
    df: DataFrame, block_col: str, block_count: int, key: str
) -> DataFrame:
    """Replicate each row once per block, adding the block id as ``block_col``.

    Large fan-outs run in steps with a shuffle between them. Otherwise the single task that holds a
    small table would have to write it out for every tile of a large one.
    """
    if block_count <= _COPIES_PER_STEP:
        return df.withColumn(block_col, explode_block_ids(block_count))
    coarse = replicate_per_block(
        df, block_col, pieces(block_count, _COPIES_PER_STEP), key
    )
    first = F.col(block_col) * _COPIES_PER_STEP
    last = F.least(first + _COPIES_PER_STEP, F.lit(block_count)) - 1
    return coarse.repartition(block_col, key).withColumn(
        block_col, F.explode(F.sequence(first, last))
    )


def repartition_by_tile(
    df: DataFrame, tile_count: int, max_tasks: int = MAX_TASKS
) -> DataFrame:
    """Assign each ``tile`` its own partition, or hash partition if there are over ``max_tasks``.

    With few tiles, hash collisions would leave cores idle.
    """
    if tile_count > max_tasks:
        return df.repartition(max_tasks, "tile")
    return df.repartitionById(tile_count, "tile")


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table."""
    return groups.applyInArrow(func, from_arrow_schema(schema))


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Cogroup both inputs by ``tile`` and apply ``func``. Null arrays are passed as empty lists."""

    def build_select_expr(field: StructField) -> str:
        # Spark converts long runs of null arrays to Arrow in quadratic time. Columns are also
        # ambiguous when both sides share a source, unless aliasing assigns new expression ids.
        is_array = isinstance(field.dataType, ArrayType)
        expr = f"coalesce({field.name}, array())" if is_array else field.name
        return f"{expr} AS {field.name}"

    left_tiles, right_tiles = (
        df.selectExpr(*map(build_select_expr, df.schema)).groupBy("tile")
        for df in (left, right)
    )
    return left_tiles.cogroup(right_tiles).applyInArrow(func, from_arrow_schema(schema))


def filter_non_empty_lists(table: pa.Table, list_col: str) -> pa.Table:
    """Return the rows with a non-empty list in ``list_col``."""
    return table.filter(flatten_lists(table[list_col])[1] > 0)


def flatten_lists(lists: pa.ChunkedArray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a list column's flattened values and list lengths. Null lists have length 0."""
    column = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return column.flatten(), column.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )


def as_matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix."""
    values, lengths = flatten_lists(vectors)
    return (
        values.to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(lengths), lengths[0])
    )


def as_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list column by splitting ``values`` into consecutive slices of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def top_n_per_row(scores: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """Return the row index, rank, column index and rounded score of each row's top ``n`` entries.

    Ties go to the lowest column index, and ``-inf`` entries are excluded. ``scores`` is modified
    in place.
    """
    scores *= TO_SCORE_UNITS
    np.rint(scores, out=scores)
    rows = np.arange(len(scores))
    columns = np.empty((len(scores), min(n, scores.shape[1])), dtype=np.int64)
    top_scores = np.empty(columns.shape)
    for rank in range(columns.shape[1]):
        columns[:, rank] = max_indices = scores.argmax(axis=1)
        top_scores[:, rank] = scores[rows, max_indices]
        scores[rows, max_indices] = -np.inf
    row, rank = np.nonzero(top_scores > -np.inf)
    return (
        row,
        (rank + 1).astype(np.int32),
        columns[row, rank],
        top_scores[row, rank] / SCORE_UNITS,
    )
