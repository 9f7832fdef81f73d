"""Tests that streaming results match batch results across micro-batches, failures and restarts."""

from __future__ import annotations

from collections import Counter
from itertools import count

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from reelrank.operators.landing import TAG_FILES
from reelrank.operators.serving import score_requests
from reelrank.operators.versions import MODEL_NAME
from reelrank.plans import streams, streams_sql
from reelrank.plans.reporting_sql import USER_STATS
from reelrank.sources.bronze import get_bronze_updates_table
from reelrank.sources.deliveries import IngestionTables
from reelrank.sources.folders import Folder
from reelrank.sources.inputs import Inputs
from reelrank.sources.top_lists import RecommendationStore
from reelrank.streaming.ingestion import ingest_updates
from reelrank.streaming.silver import IncrementalSilver
from tests.awkward import START, TABLES, timestamp_at
from tests.brute_force import solve_factors, top_n_candidates
from tests.support import (
    add_parquet_file,
    assert_same_table,
    make_df,
    get_sorted_rows,
    run_sql,
)

STREAMED_TABLES = {
    "stream_ingest_updates": ["rating_updates"],
    "stream_ingest_tag_files": ["landing_lines"],
    "stream_silver": ["ratings"],
    "stream_score_pairs": ["rating_updates"],
    "stream_score_requests": ["serving_requests"],
    "stream_user_stats": ["rating_updates"],
    "stream_daily_rmse": ["rating_updates"],
    "stream_match_responses": ["serving_requests", "serving_responses"],
}


class Stopped(Exception):
    pass


def inject_failure_after_write(patch, write_number):
    """Raise right after the given table write completes, before control returns to the caller."""
    original_publish = Folder.publish
    call_counter = count(1)

    def publish_then_fail(*args):
        original_publish(*args)
        if next(call_counter) == write_number:
            raise Stopped

    patch.setattr(Folder, "publish", publish_then_fail)


def add_newer_model(data_dir):
    for table in ("user_factors", "movie_factors"):
        add_parquet_file(
            data_dir,
            table,
            [(entity_id, 12, [2.0]) for entity_id in {row[0] for row in TABLES[table]}],
        )
    add_parquet_file(
        data_dir,
        "alias_changes",
        [(99, MODEL_NAME, "Production", "12", timestamp_at(10**6))],
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_restart_does_not_drop_or_duplicate_records(spark, tmp_path, monkeypatch, name):
    job = getattr(streams, name)
    data_dir = tmp_path / "data"
    store_dir = str(tmp_path / "store")
    for table in ("user_factors", "movie_factors", "alias_changes"):
        add_parquet_file(data_dir, table, TABLES[table])

    def add_input_batch(batch_index):
        for table in STREAMED_TABLES[name]:
            add_parquet_file(data_dir, table, TABLES[table][batch_index::3])

    add_input_batch(0)
    job(spark, str(data_dir), store_dir)
    add_input_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        inject_failure_after_write(patch, 1)
        job(spark, str(data_dir), store_dir)
    add_input_batch(2)

    expected = run_sql(getattr(streams_sql, name.upper()), data_dir)
    assert_same_table(job(spark, str(data_dir), store_dir), expected)


@pytest.mark.parametrize(
    "name", ["stream_score_pairs", "stream_score_requests", "stream_daily_rmse"]
)
def test_restart_keeps_initial_model_version(spark, awkward_dir, tmp_path, name):
    job = getattr(streams, name)
    data_dir = tmp_path / "data"
    store_dir = str(tmp_path / "store")
    (source_table,) = STREAMED_TABLES[name]
    for table in ("user_factors", "movie_factors", "alias_changes"):
        add_parquet_file(data_dir, table, TABLES[table])
    add_parquet_file(data_dir, source_table, TABLES[source_table][::2])
    job(spark, str(data_dir), store_dir)

    add_newer_model(data_dir)
    add_parquet_file(data_dir, source_table, TABLES[source_table][1::2])

    expected = run_sql(getattr(streams_sql, name.upper()), awkward_dir)
    assert_same_table(job(spark, str(data_dir), store_dir), expected)


def test_personalised_recommendations_use_all_ratings_after_failure_and_new_model(
    spark, tmp_path, warehouse, monkeypatch
):
    data_dir = tmp_path / "data"
    inactive_user_row = (123_456, 1, 5, 2.5)
    for table in ("ratings", "movies", "user_factors", "movie_factors"):
        add_parquet_file(data_dir, table, TABLES[table])
    schema = "user_id bigint, place int, movie_id bigint, prediction double"
    RecommendationStore(warehouse).replace_all(
        make_df(spark, schema, [inactive_user_row]), 9
    )
    add_parquet_file(data_dir, "rating_updates", TABLES["rating_updates"][::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        inject_failure_after_write(patch, 4)
        streams.stream_personalise(spark, str(data_dir), warehouse.folder)
    add_newer_model(data_dir)
    add_parquet_file(data_dir, "rating_updates", TABLES["rating_updates"][1::2])

    recommendations = get_sorted_rows(
        streams.stream_personalise(spark, str(data_dir), warehouse.folder)
    )

    updates = {row[0]: row[1:4] for row in TABLES["rating_updates"]}.values()
    active_user_ids = {row[0] for row in updates} - {None}
    ratings = [
        row[:3] for row in (*TABLES["ratings"], *updates) if row[0] in active_user_ids
    ]
    movie_factors = {
        m: np.array(v) for m, version, v in TABLES["movie_factors"] if version == 10
    }
    valid_ratings = [
        row
        for row in ratings
        if row[1] in movie_factors and np.isfinite(np.float64(row[2]))
    ]
    catalog_factors = {
        movie: movie_factors[movie]
        for movie, _, _ in TABLES["movies"]
        if movie in movie_factors
    }
    expected = top_n_candidates(
        solve_factors(valid_ratings, movie_factors, 0.1),
        catalog_factors,
        {row[:2] for row in ratings},
        10,
    )
    rating_counts = Counter(row[0] for row in valid_ratings)
    assert [(*row[:3], row[4]) for row in recommendations] == [
        (*row[:3], rating_counts[row[0]]) for row in expected
    ]
    assert [row[3] for row in recommendations] == pytest.approx(
        [row[3] for row in expected], abs=1e-5
    )
    assert (*inactive_user_row, False, 9) in get_sorted_rows(
        RecommendationStore(warehouse).read()
    )


def test_silver_ratings_and_stats_recover_from_failure_at_each_step(
    spark, awkward_dir, warehouse, monkeypatch
):
    ratings = TABLES["ratings"]
    updates = [(update_id, *row, START) for update_id, row in enumerate(ratings[100:])]
    warehouse.overwrite_table(
        "bronze_ratings", make_df(spark, "ratings", ratings[:100])
    )
    silver = IncrementalSilver(warehouse)
    silver.catch_up()
    get_bronze_updates_table(warehouse).append_new(
        make_df(spark, "rating_updates", updates[:300] * 2)
    )

    # Each retry completes one more write before failing.
    for _ in range(4):
        expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
        with monkeypatch.context() as patch, expect_failure:
            inject_failure_after_write(patch, 1)
            silver.catch_up()
    get_bronze_updates_table(warehouse).append_new(
        make_df(spark, "rating_updates", updates * 2)
    )
    silver.catch_up()

    assert silver.catch_up().isEmpty()
    stored_df = warehouse.read_table("silver_ratings")
    assert_same_table(stored_df, run_sql(streams_sql.STREAM_SILVER, awkward_dir))
    assert_same_table(
        warehouse.read_table("silver_user_stats"), run_sql(USER_STATS, awkward_dir)
    )


def test_uses_rocksdb_state_store_and_preserves_session_config(
    spark, awkward_dir, warehouse
):
    original_conf = spark.conf.getAll
    job = ingest_updates(Inputs(spark, awkward_dir).stream("rating_updates"), warehouse)

    query = job.start(availableNow=True)
    query.awaitTermination()

    metrics = query.lastProgress["stateOperators"][0]["customMetrics"]
    assert any(name.startswith("rocksdb") for name in metrics)
    assert spark.conf.getAll == original_conf


def test_invalid_tag_lines_are_quarantined_with_raw_text(spark, awkward_dir, warehouse):
    streams.stream_ingest_tag_files(spark, awkward_dir, warehouse.folder)
    assert get_sorted_rows(IngestionTables(warehouse, TAG_FILES).rejected.read()) == [
        ("tags_1.csv", 6, "1,2,x,unknown", "bad_value"),
        ("tags_1.csv", 7, "1,2,x", "bad_shape"),
    ]
