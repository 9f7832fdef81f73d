"""Tests for the scoring endpoint client."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from reelrank import limits
from reelrank.model import FactorModel, ModelShape
from reelrank.operators import serving
from reelrank.operators.recommend import top_n_per_user
from reelrank.operators.signatures import InputField, Signature, check_signatures
from reelrank.operators.versions import MODEL_NAME, PRODUCTION
from reelrank.plans import serving as jobs
from reelrank.sources.model_store import ModelStore
from tests.awkward import START
from tests.support import (
    TINY_LIMITS,
    add_parquet_file,
    make_df,
    get_sorted_rows,
    settings,
    count_shuffled_rows,
)

CANDIDATES_SCHEMA = "user_id bigint, movie_ids array<bigint>"
NARROW_SIGNATURE = Signature(
    (InputField("userId", "integer"), InputField("rating", "double"))
)


def movie_id_model(spark):
    """Build a model where user 1's prediction equals the movie ID. Movie 2 has no vector."""
    users = make_df(spark, "user_id bigint, features array<float>", [(1, [1.0])])
    movies = [(movie, [float(movie)]) for movie in range(1, 20) if movie != 2]
    movies = make_df(spark, "movie_id bigint, features array<float>", movies)
    return FactorModel(users, movies, ModelShape(1, 1, 18))


def test_batching_preserves_all_candidates_in_order(spark):
    candidates = make_df(
        spark, CANDIDATES_SCHEMA, [(2**40, list(range(120))), (2, []), (3, None)]
    )

    batches = get_sorted_rows(serving.build_request_batches(candidates))

    assert [(batch_no, len(ids)) for _, batch_no, ids, _ in batches] == [
        (1, 50),
        (2, 50),
        (3, 20),
    ]
    records = [r for *_, body in batches for r in json.loads(body)["dataframe_records"]]
    assert records == [
        {"userId": 2**40, "movieId": m, "rating": 0.0} for m in range(120)
    ]


def test_endpoint_rejects_malformed_body(spark):
    requests = make_df(spark, "request_id int, body string", [(1, "ping"), (2, None)])
    responses = serving.model_endpoint(movie_id_model(spark))(requests)
    assert [row[:2] for row in get_sorted_rows(responses)] == [(1, 400), (2, 400)]


def test_failed_calls_are_reported_without_misaligning_predictions(spark, caplog):
    def flaky_endpoint(requests):
        """Simulate a missing response, an HTTP 503, truncated predictions and a non-JSON body."""
        batch_no = F.col("request_id.batch_no")
        body = F.when(batch_no == 4, '{"predictions": [9.0]}').when(
            batch_no == 5, "<html>"
        )
        return (
            serving.model_endpoint(movie_id_model(spark))(requests)
            .filter(batch_no != 2)
            .withColumn("http_status", F.when(batch_no == 3, 503).otherwise(200))
            .withColumn("body", body.otherwise(F.col("body")))
        )

    candidates = make_df(spark, CANDIDATES_SCHEMA, [(1, list(range(1, 17)))])
    result = serving.score_through_endpoint(candidates, flaky_endpoint, batch_size=3)

    assert get_sorted_rows(result.predictions) == [
        (1, 1, 1.0),
        (1, 2, None),
        (1, 3, 3.0),
        (1, 16, 16.0),
    ]
    assert get_sorted_rows(result.failures) == [
        (1, 2, "no_response"),
        (1, 3, "failed"),
        (1, 4, "wrong_length"),
        (1, 5, "no_predictions"),
    ]
    assert "4 of 6 calls failed" in caplog.text


@pytest.mark.parametrize(("user_count", "rows_per_user"), [(40, 1), (10**7, 22)])
def test_calls_preserve_user_partitioning(
    spark, monkeypatch, user_count, rows_per_user
):
    original_checkpoint = serving.checkpoint_measured
    checkpointed_dfs = []

    def checkpoint_spy(df, **metrics):
        checkpointed_dfs.append(df)
        return original_checkpoint(df, **metrics)

    monkeypatch.setattr(serving, "checkpoint_measured", checkpoint_spy)
    users = make_df(
        spark, "user_id bigint, features array<float>", [(u, [1.0]) for u in range(40)]
    )
    endpoint = serving.model_endpoint(
        movie_id_model(spark).with_users(users, user_count)
    )
    candidates = make_df(
        spark, CANDIDATES_SCHEMA, [(user, list(range(20))) for user in range(40)]
    )

    result = serving.score_through_endpoint(candidates, endpoint, batch_size=2)

    calls = checkpointed_dfs[-1]
    top_predictions = top_n_per_user(result.predictions, n=1)
    assert [call.outcome for call in calls.collect()] == ["ok"] * 400
    assert count_shuffled_rows(calls) <= 40 * rows_per_user
    assert sorted(map(tuple, top_predictions.collect())) == [
        (user, 1, 19, 19.0) for user in range(40)
    ]
    assert count_shuffled_rows(top_predictions) == 40


def test_partition_count_scales_with_record_count(spark):
    endpoint = serving.model_endpoint(movie_id_model(spark))
    candidates = make_df(
        spark, CANDIDATES_SCHEMA, [(user, list(range(100))) for user in range(100)]
    )

    with settings(spark, {limits.TASK_VALUES: "8000"}):
        result = serving.score_through_endpoint(candidates, endpoint)

    assert 100 * 100 / result.predictions.rdd.getNumPartitions() <= 500


@pytest.mark.parametrize("repeats_shard", [True, False])
def test_predictions_stay_aligned_for_edge_case_candidates(
    spark, any_limits, repeats_shard
):
    def endpoint(requests):
        model = movie_id_model(spark)
        responses = serving.model_endpoint(model.with_users(model.users, 1000))(
            requests
        )
        return (
            responses
            if repeats_shard
            else responses.select("request_id", "http_status", "body")
        )

    candidates = [
        (1, [3, 3, 2, 4]),
        (None, [3]),
        (5, []),
        (6, None),
        (7, [3]),
        (7, [3]),
        (8, [3, None]),
    ]
    result = serving.score_through_endpoint(
        make_df(spark, CANDIDATES_SCHEMA, candidates), endpoint, batch_size=3
    )
    empty_result = serving.score_through_endpoint(
        make_df(spark, CANDIDATES_SCHEMA, []), endpoint
    )

    assert get_sorted_rows(result.predictions) == [
        (1, 2, None),
        (1, 3, 3.0),
        (1, 3, 3.0),
        (1, 4, 4.0),
    ]
    assert get_sorted_rows(result.failures) == [
        (None, 1, "failed"),
        (7, 1, "wrong_length"),
        (7, 1, "wrong_length"),
        (8, 1, "wrong_length"),
    ]
    assert (
        get_sorted_rows(empty_result.predictions)
        == get_sorted_rows(empty_result.failures)
        == []
    )


def test_serving_job_persists_failed_calls(spark, awkward_dir, warehouse, monkeypatch):
    original_endpoint = serving.model_endpoint

    def make_lossy_endpoint(model):
        return lambda requests: original_endpoint(model)(requests).filter(
            "request_id.user_id <> 555"
        )

    monkeypatch.setattr(serving, "model_endpoint", make_lossy_endpoint)
    jobs.serve_recommendations_batched(spark, awkward_dir, warehouse.folder)

    failed_calls = get_sorted_rows(warehouse.read_table("failed_calls"))
    assert failed_calls == [(555, batch_no, "no_response") for batch_no in range(1, 11)]


def test_request_bodies_are_read_once_when_vectors_exceed_broadcast_limit(
    spark, tiny_limits
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    body = '{"dataframe_records": [{"userId": 1, "movieId": 3}]}'
    requests = make_df(
        spark, "request_id int, body string", [(n, body) for n in range(50)]
    )
    model = movie_id_model(spark)
    model = model.with_users(model.users, 1000)

    responses = serving.score_requests(
        requests.mapInArrow(count_rows, requests.schema), model
    )

    assert get_sorted_rows(responses) == [(n, [3.0], 1) for n in range(50)]
    assert rows_read.value == 50


def test_avoids_per_record_shuffle_when_user_vectors_exceed_broadcast_limit(spark):
    pairs = [(user, movie) for user in (1, None, 7, 1) for movie in range(25)]
    body = json.dumps(
        {"dataframe_records": [{"userId": u, "movieId": m} for u, m in pairs]}
    )
    bodies = ["ping", '{"dataframe_records": []}', *[body] * 20]
    requests = make_df(spark, "request_id int, body string", list(enumerate(bodies)))
    model = movie_id_model(spark)

    with settings(spark, {**TINY_LIMITS, limits.BROADCAST_BYTES: "10000"}):
        responses = serving.score_requests(
            requests, model.with_users(model.users, 1000)
        )
        rows = sorted(map(tuple, responses.collect()))

    expected_predictions = [
        float(m) if u == 1 and 0 < m < 20 and m != 2 else None for u, m in pairs
    ]
    assert rows == [
        (0, None, 0),
        (1, [], 0),
        *((n, expected_predictions, 36) for n in range(2, 22)),
    ]
    assert 0 < count_shuffled_rows(responses) < 20 * len(pairs) / 5


def test_validates_requests_against_each_version_signature(spark):
    records = [
        '{"userId": "7", "movieId": 1, "rating": 1e2}',
        '{"userId": 2147483648, "movieId": 1, "rating": "0.0"}, {"userId": 1, "rating": 0}',
        '"{\\"userId\\": 1}", {"userId": "s1", "movieId": 1.0, "rating": true}',
        "",
    ]
    bodies = [*(f'{{"dataframe_records": [{text}]}}' for text in records), "ping"]
    requests = make_df(spark, "request_id bigint, body string", list(enumerate(bodies)))

    assert get_sorted_rows(
        check_signatures(requests, {1: NARROW_SIGNATURE, 2: Signature()})
    ) == [
        (1, 0, [], [], 0, True),
        (1, 1, [], ["userId", "rating"], 1, False),
        (1, 2, ["userId", "rating"], ["userId", "rating"], 2, False),
        (1, 3, [], [], 0, True),
        (1, 4, None, None, None, False),
        (2, 0, [], [], 0, True),
        (2, 1, ["movieId"], [], 1, False),
        (2, 2, ["userId", "movieId"], ["userId", "movieId"], 2, False),
        (2, 3, [], [], 0, True),
        (2, 4, None, None, None, False),
    ]


def test_validation_uses_registered_model_signature(spark, tmp_path, warehouse):
    model_store = ModelStore(warehouse)
    version = model_store.register(
        MODEL_NAME, movie_id_model(spark), signature=NARROW_SIGNATURE
    )
    model_store.set_alias(MODEL_NAME, PRODUCTION, version)
    body = (
        '{"dataframe_records": [{"userId": 1}, {"userId": 2147483648, "movieId": 1}]}'
    )
    add_parquet_file(tmp_path, "serving_requests", [(1, START, body)])

    registered_result = jobs.validate_requests(spark, str(tmp_path), warehouse.folder)
    default_result = jobs.validate_requests(spark, str(tmp_path))

    assert [row[-1] for row in get_sorted_rows(registered_result)] == [None, "bad_user"]
    assert [row[-1] for row in get_sorted_rows(default_result)] == [
        "missing_movie",
        None,
    ]
