"""Check that co-occurrence counts are exact regardless of tiling. All ratings are synthetic."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from reelrank import limits
from reelrank.operators import cooccurrence
from tests.support import make_df, get_sorted_rows, settings, iter_shuffle_exchanges

USER_MOVIE_SCHEMA = "user_id bigint, movie_id bigint"


def compute_expected_neighbors(pairs, n):
    users_by_movie = defaultdict(set)
    for user, movie in pairs:
        if user is not None and movie is not None:
            users_by_movie[movie].add(user)
    for movie, users in sorted(users_by_movie.items()):
        ranked = sorted(
            (
                -round(overlap / math.sqrt(len(users) * len(other_users)), 6),
                other_movie,
                overlap,
            )
            for other_movie, other_users in users_by_movie.items()
            if other_movie != movie and (overlap := len(users & other_users))
        )
        for rank, (neg_similarity, other_movie, overlap) in enumerate(ranked[:n], 1):
            yield movie, rank, other_movie, overlap, -neg_similarity


def get_shuffles_with_column(column, executed_df):
    return [
        node
        for node in iter_shuffle_exchanges(executed_df)
        if column in node.schema().fieldNames()
    ]


@pytest.mark.parametrize(
    "chosen",
    [
        {},
        {limits.BLOCK_SIZE: "2"},
        {limits.BLOCK_SIZE: "3", limits.TASK_VALUES: "6000"},
        {limits.TASK_VALUES: "300"},
    ],
    ids=["one tile", "one shard", "a few shards", "a tree of shards"],
)
def test_cooccurrence_is_exact_for_edge_case_ratings(spark, chosen):
    movies = [-(2**63), -1, 0, 7, 8, 2**40, 2**63 - 1]
    pairs = [
        (u, movie)
        for u in range(640)
        for bit, movie in enumerate(movies)
        if u >> bit & 1
    ]
    pairs += [
        *pairs[:50],
        (None, 7),
        (None, 99),
        (3, None),
        (None, None),
        (-5, 55),
        (9, 56),
    ]

    with settings(spark, chosen):
        actual = get_sorted_rows(
            cooccurrence.find_co_rated_movies(
                make_df(spark, USER_MOVIE_SCHEMA, pairs), n=3
            )
        )

    assert actual == list(compute_expected_neighbors(pairs, 3))


@pytest.mark.parametrize("pairs", [[], [(None, 1), (1, None)], [(1, 1), (1, 1)]])
def test_fewer_than_two_movies_returns_no_rows(spark, pairs):
    assert (
        get_sorted_rows(
            cooccurrence.find_co_rated_movies(make_df(spark, USER_MOVIE_SCHEMA, pairs))
        )
        == []
    )


def test_single_shard_counts_are_not_shuffled(spark):
    pairs = [(user, movie) for user in range(20) for movie in range(60)]

    with settings(spark, {limits.BLOCK_SIZE: "20"}):
        co_rated = cooccurrence.find_co_rated_movies(
            make_df(spark, USER_MOVIE_SCHEMA, pairs), n=2
        )
        assert sorted(map(tuple, co_rated.collect())) == list(
            compute_expected_neighbors(pairs, 2)
        )

    assert not get_shuffles_with_column("counts", co_rated)
    (user_shuffle,) = get_shuffles_with_column("user_id", co_rated)
    assert user_shuffle.metrics().apply("shuffleRecordsWritten").value() == 20 * 3 * 3


def test_block_pair_counts_are_shuffled_in_one_direction_only(spark):
    pairs = [(user, movie) for user in range(20) for movie in range(60)]

    with settings(spark, {limits.BLOCK_SIZE: "20", limits.TASK_VALUES: "5000"}):
        co_rated = cooccurrence.find_co_rated_movies(
            make_df(spark, USER_MOVIE_SCHEMA, pairs), n=2
        )
        assert sorted(map(tuple, co_rated.collect())) == list(
            compute_expected_neighbors(pairs, 2)
        )

    (counts_shuffle,) = get_shuffles_with_column("counts", co_rated)
    num_shards, num_blocks = 2, 3
    assert (
        counts_shuffle.metrics().apply("shuffleRecordsWritten").value()
        < 0.8 * num_shards * num_blocks * 60
    )


def test_slot_indices_do_not_overflow_for_large_catalog(spark):
    slots = cooccurrence._assign_slots(spark.range(40_000).toDF("movie_id"), blocks=1)
    assert slots.rows.filter("number = movie_id").count() == 40_000
