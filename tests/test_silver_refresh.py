"""Tests for the reads and state of the incremental silver refresh. All ratings are synthetic."""

from __future__ import annotations

import math

import pytest

from reelrank.operators.cold_start import Thresholds
from reelrank.sources.bronze import get_bronze_updates_table
from reelrank.sources.inputs import Inputs
from reelrank.sources.tables import Table
from reelrank.streaming import job
from reelrank.streaming.ingestion import ingest_history
from reelrank.streaming.silver import SILVER_USER_STATS, IncrementalSilver
from tests.awkward import START, TABLES
from tests.support import make_df, get_sorted_rows


def append_landed_updates(warehouse, *updates):
    updates_df = make_df(
        warehouse.spark, "rating_updates", [(*update, START) for update in updates]
    )
    get_bronze_updates_table(warehouse).append_new(updates_df)


def test_updates_user_stats_without_rereading_silver(spark, warehouse, monkeypatch):
    original_read, read_paths = Table.read, []

    def read_spy(table):
        read_paths.append(table.folder.path)
        return original_read(table)

    monkeypatch.setattr(Table, "read", read_spy)
    history = [
        (1, 1, 2.0, 0),
        (1, 1, 4.0, 0),
        (2, 1, 1.0, 0),
        (2, 1, 1.0, 0),
        (3, 1, 5.0, 0),
    ]
    warehouse.overwrite_table("bronze_ratings", make_df(spark, "ratings", history))
    silver = IncrementalSilver(warehouse, Thresholds(2, 2))
    silver.follow().catch_up()
    append_landed_updates(warehouse, (1, 1, 1, 3.0, 0))
    silver.follow().catch_up()

    user_stats = get_sorted_rows(warehouse.read_table(SILVER_USER_STATS))
    assert user_stats == [(1, 3, 3.0, pytest.approx(1.0)), (2, 2, 1.0, 0.0)]
    assert not [path for path in read_paths if "/silver_ratings/batch-" in path]


def test_pending_rows_preserve_edge_case_values(spark, warehouse):
    edge_values = [
        None,
        None,
        -0.0,
        0.0,
        math.nan,
        math.inf,
        -math.inf,
        5e-324,
        0.1 + 0.2,
        4.5,
        4.5,
    ]
    history = [
        *((1, 7, rating, None) for rating in edge_values),
        (None, 7, 1.0, 0),
        (1, None, 1.0, 0),
    ]
    warehouse.overwrite_table("bronze_ratings", make_df(spark, "ratings", history))
    silver = IncrementalSilver(warehouse, Thresholds(min_user=13, min_movie=1))
    assert silver.catch_up().isEmpty()
    assert warehouse.read_table(SILVER_USER_STATS).isEmpty()

    append_landed_updates(
        warehouse,
        (1, 1, 7, 3.0, None),
        (1, 1, 7, 3.0, None),
        (2, None, None, None, None),
    )
    new_rows = silver.catch_up().collect()

    expected = [
        *((1, 7, rating, None, True) for rating in edge_values),
        (1, 7, 3.0, None, False),
    ]
    assert sorted(repr(tuple(row)) for row in new_rows) == sorted(map(repr, expected))
    (user_stats,) = warehouse.read_table(SILVER_USER_STATS).collect()
    assert user_stats[:3] == (1, 12, pytest.approx(12.3 / 7))


def test_append_only_batch_is_not_cached(spark, awkward_dir, warehouse, monkeypatch):
    original_cached, cached_batches = job.cached, []
    monkeypatch.setattr(
        job,
        "cached",
        lambda batch: cached_batches.append(batch) or original_cached(batch),
    )

    ingested = ingest_history(Inputs(spark, awkward_dir), warehouse).catch_up()

    assert ingested.count() == len(TABLES["ratings"])
    assert not cached_batches


def test_single_upsert_is_read_without_merging(spark, warehouse):
    schema = "id bigint, total bigint"
    rows = [(None, 3), (1, 5), (2, None)]
    table = warehouse.keyed_table("totals", schema, ["id"])
    table.upsert(make_df(spark, schema, rows))

    result = table.read()

    assert get_sorted_rows(result) == rows
    assert "Aggregate" not in result._jdf.queryExecution().optimizedPlan().toString()
