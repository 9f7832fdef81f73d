"""Brute-force reference implementations for verifying the numerical jobs."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import DataFrame

Vectors = Mapping[int, np.ndarray]
Ratings = Iterable[tuple[int, int, float]]


def collect_vectors(df: DataFrame, id_col: str) -> dict[int, np.ndarray]:
    return {row[id_col]: np.array(row.features, dtype=float) for row in df.collect()}


def solve_nonnegative_quadratic(
    quadratic: np.ndarray, linear: np.ndarray
) -> np.ndarray:
    """Minimize ``xAx/2 - bx`` subject to ``x >= 0`` using coordinate descent."""
    x = np.zeros(len(linear))
    while True:
        x_prev = x.copy()
        for i in range(len(x)):
            x[i] = max(0.0, x[i] + (linear[i] - quadratic[i] @ x) / quadratic[i, i])
        if np.abs(x - x_prev).max() < 1e-11:
            return x


def solve_factors(
    ratings: Ratings, fixed_factors: Vectors, reg_param: float
) -> dict[int, np.ndarray]:
    """Solve for the factors of each first id in ``ratings``, holding the second ids' factors fixed."""
    by_entity = defaultdict(list)
    for entity_id, fixed_id, rating in ratings:
        by_entity[entity_id].append((fixed_factors[fixed_id], rating))
    factors = {}
    for entity_id, rows in by_entity.items():
        design, targets = (np.array(column) for column in zip(*rows))
        ridge = reg_param * len(rows) * np.eye(design.shape[1])
        factors[entity_id] = solve_nonnegative_quadratic(
            design.T @ design + ridge, design.T @ targets
        )
    return factors


def transpose_ratings(ratings: Ratings) -> list[tuple[int, int, float]]:
    return [(col_id, row_id, rating) for row_id, col_id, rating in ratings]


def loss(
    ratings: Ratings, row_factors: Vectors, col_factors: Vectors, reg_param: float
) -> float:
    return sum(
        (rating - x @ y) ** 2 + reg_param * (x @ x + y @ y)
        for x, y, rating in (
            (row_factors[a], col_factors[b], rating) for a, b, rating in ratings
        )
    )


def top_n_candidates(
    queries: Vectors, candidates: Vectors, excluded: set, n: int
) -> list[tuple]:
    """Score every pair and return the top ``n`` ``(query, rank, candidate, score)`` rows per query."""
    ids = sorted(candidates)
    matrix = np.array([candidates[candidate] for candidate in ids])
    rows = []
    for query, vector in sorted(queries.items()):
        scores = np.floor(matrix @ vector * 1e6 + 0.5) / 1e6
        ranked = (
            i
            for i in np.argsort(-scores, kind="stable")
            if (query, ids[i]) not in excluded
        )
        rows += [
            (query, rank, ids[i], scores[i]) for rank, i in zip(range(1, n + 1), ranked)
        ]
    return rows


def dense_core(rows: list[tuple], min_user: int, min_movie: int) -> list[tuple]:
    rows = [row for row in rows if None not in row[:2]]
    while True:
        user_counts, movie_counts = Counter(row[0] for row in rows), Counter(
            row[1] for row in rows
        )
        filtered_rows = [
            row
            for row in rows
            if user_counts[row[0]] >= min_user and movie_counts[row[1]] >= min_movie
        ]
        if len(filtered_rows) == len(rows):
            return filtered_rows
        rows = filtered_rows
