"""Exact maximum inner product search between two sets of vectors.

Both sides are hashed into blocks of bounded size. A task multiplies one block of queries by one
block of candidates and keeps the top ``n`` per query, so the other pairs are never emitted as rows.
Nothing is broadcast or collected, and either side may be the large one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.limits import Limits, pieces
from reelrank.operators.ordering import top_n
from reelrank.operators.tiles import (
    as_matrix,
    top_n_per_row,
    hash_to_block,
    repartition_by_tile,
    replicate_per_block,
    flatten_lists,
    map_tiles,
    filter_non_empty_lists,
)

MATCHES_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "place": pa.int32(),
        "candidate_id": pa.int64(),
        "score": pa.float64(),
    }
)
# Scores held in memory at once: 512 KiB, which stays in a core's cache during top-N selection.
_SCORES_PER_CHUNK = 65_536


class Vectors(NamedTuple):
    """A DataFrame with id column ``key`` and ``features``, plus an upper bound on its row count."""

    rows: DataFrame
    key: str
    row_count: int

    def named(self, key: str) -> DataFrame:
        return self.rows.select(F.col(self.key).cast("bigint").alias(key), "features")


def top_inner_products(
    queries: Vectors, candidates: Vectors, n: int, excluded: DataFrame
) -> DataFrame:
    """Return ``<query key>, place, <candidate key>, score`` for each query's top ``n`` candidates.

    ``excluded`` lists pairs, under the two key names, that must not be returned; it may contain
    duplicates. Scores are rounded and ties are broken by the lower candidate id.
    """
    limits = Limits.of(queries.rows.sparkSession)
    num_candidate_blocks = pieces(candidates.row_count, limits.block_size)
    num_query_blocks = max(
        pieces(queries.row_count, limits.block_size),
        pieces(limits.cores, num_candidate_blocks),
    )
    num_query_blocks = min(num_query_blocks, max(1, queries.row_count))

    # Grouping by candidate block bounds the size of each set, however many exclusions a query has.
    exclusions = excluded.groupBy(
        F.col(queries.key).cast("bigint").alias("query_id"),
        hash_to_block(F.col(candidates.key).cast("bigint"), num_candidate_blocks).alias(
            "column"
        ),
    ).agg(F.collect_set(F.col(candidates.key).cast("bigint")).alias("excluded"))
    query_tiles = (
        replicate_per_block(
            queries.named("query_id"), "column", num_candidate_blocks, "query_id"
        )
        .unionByName(exclusions.dropna(subset=["query_id"]), allowMissingColumns=True)
        .withColumn(
            "tile",
            hash_to_block("query_id", num_query_blocks) * num_candidate_blocks
            + F.col("column"),
        )
        .drop("column")
    )
    candidate_tiles = (
        replicate_per_block(
            candidates.named("candidate_id"), "stripe", num_query_blocks, "candidate_id"
        )
        .withColumn(
            "tile",
            F.col("stripe") * num_candidate_blocks
            + hash_to_block("candidate_id", num_candidate_blocks),
        )
        .drop("stripe")
    )
    tiles = [
        repartition_by_tile(df, num_query_blocks * num_candidate_blocks)
        for df in (query_tiles, candidate_tiles)
    ]
    matches = search_tiles(*tiles, n)
    if num_candidate_blocks > 1:
        matches = merge_tiles(matches, n)
    return matches.toDF(queries.key, "place", candidates.key, "score")


def search_tiles(queries: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
    """Return each query's top ``n`` candidates within each ``tile`` it is assigned to.

    ``queries`` has ``query_id, features, excluded``; a query's vector and its list of excluded
    ids may be in the same row or in two separate rows. ``candidates`` has
    ``candidate_id, features``.
    """

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_tile(query_rows, candidate_rows, n)

    return map_tiles(queries, candidates, search, MATCHES_SCHEMA)


def merge_tiles(matches: DataFrame, n: int) -> DataFrame:
    """Merge the per-tile matches into one top ``n`` list per query."""
    return top_n(matches, ["query_id"], [F.desc("score"), "candidate_id"], n)


def _search_tile(query_rows: pa.Table, candidate_rows: pa.Table, n: int) -> pa.Table:
    queries = filter_non_empty_lists(query_rows, "features").sort_by("query_id")
    if not queries.num_rows or not candidate_rows.num_rows:
        return MATCHES_SCHEMA.empty_table()
    candidates = candidate_rows.sort_by("candidate_id")
    query_ids = queries["query_id"].to_numpy()
    candidate_ids = candidates["candidate_id"].to_numpy()
    query_matrix = as_matrix(queries["features"])
    candidate_matrix = np.ascontiguousarray(as_matrix(candidates["features"]).T)
    excluded_offsets = _excluded_cells(query_rows, query_ids, candidate_ids)

    num_candidates = len(candidate_ids)
    chunk_size = max(4, _SCORES_PER_CHUNK // num_candidates)
    matches = []
    for start in range(0, len(query_ids), chunk_size):
        scores = query_matrix[start : start + chunk_size] @ candidate_matrix
        lo, hi = np.searchsorted(
            excluded_offsets,
            [start * num_candidates, (start + chunk_size) * num_candidates],
        )
        scores.flat[excluded_offsets[lo:hi] - start * num_candidates] = -np.inf
        row, rank, column, score = top_n_per_row(scores, n)
        matches.append((query_ids[start + row], rank, candidate_ids[column], score))
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*matches)], schema=MATCHES_SCHEMA
    )


def _excluded_cells(
    query_rows: pa.Table, query_ids: np.ndarray, candidate_ids: np.ndarray
) -> np.ndarray:
    """Return the sorted row-major offsets of the excluded pairs in the tile's score matrix."""
    excluded_ids, lengths = flatten_lists(query_rows["excluded"])
    row = np.repeat(_index_in(query_ids, query_rows["query_id"].to_numpy()), lengths)
    column = _index_in(candidate_ids, excluded_ids.to_numpy())
    return np.sort((row * len(candidate_ids) + column)[(row >= 0) & (column >= 0)])


def _index_in(sorted_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    index = np.minimum(np.searchsorted(sorted_ids, ids), len(sorted_ids) - 1)
    return np.where(sorted_ids[index] == ids, index, -1)
