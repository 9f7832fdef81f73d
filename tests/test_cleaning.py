"""Tests for filters, splits and estimates that have no exact SQL equivalent."""

from __future__ import annotations

import logging
import math
from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest

from reelrank.operators import profiling
from reelrank.operators.cold_start import Thresholds, cold_start_filter, convert_epoch
from reelrank.operators.dense_core import compute_dense_core
from reelrank.plans import cleaning, reporting
from reelrank.sources.inputs import SCHEMAS, Inputs
from tests import awkward, brute_force
from tests.support import (
    make_arrow_table,
    assert_same_table,
    make_df,
    get_sorted_rows,
    run_sql,
)


def test_single_pass_cold_start_filter_can_leave_users_below_threshold(spark):
    rows = [
        (1, 10, 4.0),
        (1, 20, 3.0),
        (1, 30, 5.0),
        (2, 10, 2.0),
        (2, 40, 1.0),
        (3, 20, 5.0),
    ]
    rows += [(4, 10, 3.5), (4, 20, 4.5)]
    ratings = make_df(spark, "user_id bigint, movie_id bigint, rating double", rows)

    silver = cold_start_filter(ratings, Thresholds(2, 2))

    assert [row[:2] for row in get_sorted_rows(silver)] == [
        (1, 10),
        (1, 20),
        (2, 10),
        (4, 10),
        (4, 20),
    ]
    assert get_sorted_rows(profiling.cold_start_filter_summary(ratings, silver)) == [
        (8, 5, 3, 37.5, 3, 2)
    ]
    assert get_sorted_rows(profiling.user_stats(silver)) == [
        (1, 2, 3.5, pytest.approx(math.sqrt(0.5))),
        (2, 1, 2.0, None),
        (4, 2, 4.0, pytest.approx(math.sqrt(0.5))),
    ]


@pytest.mark.parametrize(("removed", "percent"), [(1, 6.2), (3, 18.8)])
def test_removed_pct_rounds_half_to_even(spark, removed, percent):
    ratings = make_df(spark, "ratings", [(1, 1, 3.0, 0)] * 16)
    summary = profiling.cold_start_filter_summary(
        ratings, ratings.limit(16 - removed)
    ).first()
    assert summary.removed_pct == percent


def test_converts_epoch_seconds_to_utc(spark):
    converted = convert_epoch(
        make_df(spark, "epoch_s bigint", [(964_982_703,), (None,)])
    )
    assert get_sorted_rows(converted) == [(None,), (datetime(2000, 7, 30, 18, 45, 3),)]


def test_preview_sorts_before_selecting_columns(spark):
    df = make_df(spark, "a int, b int", [(3, 30), (1, 10), (2, 20)])
    assert get_sorted_rows(profiling.preview(df, 2, ["b"], order_by=["a"])) == [
        (10,),
        (20,),
    ]


def test_dense_core_matches_brute_force_on_sample_data(spark, small_dir):
    expected = brute_force.dense_core(
        get_sorted_rows(run_sql("FROM ratings", small_dir)), 5, 10
    )
    assert expected
    result = cleaning.dense_core_filter(spark, small_dir)
    assert_same_table(result, make_arrow_table(SCHEMAS["ratings"], expected))


def test_dense_core_matches_brute_force_on_edge_cases(spark, awkward_dir, tiny_limits):
    expected = brute_force.dense_core(awkward.TABLES["ratings"], 5, 10)
    result = cleaning.dense_core_filter(spark, awkward_dir)
    assert_same_table(result, make_arrow_table(SCHEMAS["ratings"], expected))


def test_dense_core_prunes_long_chain_in_few_iterations(spark, caplog):
    core = [(-1, -1, None, 0)] * 2
    chain = [(user, user + offset, 3.0, 0) for user in range(500) for offset in (0, 1)]

    with caplog.at_level(logging.INFO, "reelrank"):
        result = compute_dense_core(
            make_df(spark, "ratings", core + chain), Thresholds(2, 2)
        )

    assert get_sorted_rows(result) == core
    assert (
        len([record for record in caplog.records if record.name.startswith("reelrank")])
        <= 3
    )


def test_random_split_is_complete_unbiased_and_deterministic(spark, medium_dir):
    split = cleaning.split_ratings_random(spark, medium_dir).toArrow()

    assert_same_table(
        split.drop_columns("split_name"), Inputs(spark, medium_dir).silver()
    )
    assert_same_table(split, cleaning.split_ratings_random(spark, medium_dir))
    groups = defaultdict(list)
    for _, _, rating, epoch_s, split_name in get_sorted_rows(split):
        year = None if epoch_s is None else datetime.fromtimestamp(epoch_s, UTC).year
        for group in ("all", ("rating", rating), ("year", year)):
            groups[group].append(split_name == "train")
    for train_flags in groups.values():
        assert len(train_flags) < 100 or abs(
            np.mean(train_flags) - 0.8
        ) <= 2 / math.sqrt(len(train_flags))


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts_sql = """count(*), count(DISTINCT user_id), count(DISTINCT movie_id),
        count(DISTINCT user_id || ':' || movie_id) FROM ratings"""
    month_sql = (
        "coalesce(strftime(make_timestamp(epoch_s * 1000000), '%Y-%m'), 'unknown')"
    )
    exact = run_sql(
        f"SELECT {month_sql}, {counts_sql} GROUP BY 1 UNION ALL SELECT 'all', {counts_sql}",
        data_dir,
    )

    estimates = get_sorted_rows(reporting.approx_distinct_counts(spark, data_dir))

    for estimate, expected in zip(estimates, get_sorted_rows(exact), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


@pytest.mark.parametrize(
    "data", ["medium_dir", "small_dir", "awkward_dir", "empty_dir"]
)
def test_activity_quantiles_are_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    ratings = run_sql("FROM ratings", data_dir)

    quantiles = get_sorted_rows(reporting.approx_activity_quantiles(spark, data_dir))

    assert len(quantiles) == (12 if ratings.num_rows else 0)
    for entity_type, pct, id_count, value in quantiles:
        counts = np.array(
            list(Counter(ratings[f"{entity_type}_id"].drop_null().to_pylist()).values())
        )
        assert id_count == len(counts) and value in counts
        assert 100 * np.mean(counts <= value) >= pct - 0.5
        assert 100 * np.mean(counts < value) <= pct + 0.5
