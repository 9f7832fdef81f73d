"""Jobs that build, score and audit requests to the scoring endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import call_logs, candidates, recommend, serving
from reelrank.operators.candidates import select_unseen_movies
from reelrank.operators.joins import Lookup, join_lookup
from reelrank.operators.scoring import score_by_version
from reelrank.operators.signatures import Signature
from reelrank.operators.versions import MODEL_NAME, PRODUCTION, with_version_as_of
from reelrank.sources.inputs import Inputs
from reelrank.sources.model_store import ModelStore
from reelrank.sources.tables import Warehouse


def serve_recommendations_batched(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Score each user's first 500 unseen movies through the endpoint and return the top ten.

    Batches that fail or return the wrong number of predictions are written to ``failed_calls``.
    """
    inputs = Inputs(spark, data_dir)
    model = inputs.factors().newest()
    movies = inputs.table("movies")
    unseen = select_unseen_movies(model.users, movies, inputs.silver())
    result = serving.score_through_endpoint(unseen, serving.model_endpoint(model))
    Warehouse(spark, store).overwrite_table("failed_calls", result.failures)
    return recommend.attach_titles(recommend.top_n_per_user(result.predictions), movies)


def recommend_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the recommendations that serving would return, without the JSON overhead."""
    inputs = Inputs(spark, data_dir)
    movies = inputs.table("movies")
    top_n = recommend.recommend_capped(
        inputs.factors().newest(), movies, inputs.silver()
    )
    return recommend.attach_titles(top_n, movies)


def cap_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate pairs for serving: each silver user's first 500 unseen movies."""
    inputs = Inputs(spark, data_dir)
    silver = inputs.silver()
    users = silver.select("user_id").distinct()
    return candidates.cap_candidates(users, inputs.table("movies"), silver)


def pack_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each silver user's first 500 unseen movies into JSON requests of up to 50 records."""
    inputs = Inputs(spark, data_dir)
    silver = inputs.silver()
    users = silver.select("user_id").distinct()
    return serving.build_request_batches(
        select_unseen_movies(users, inputs.table("movies"), silver)
    ).select(
        "user_id",
        "batch_no",
        F.size("movie_ids").alias("record_count"),
        F.array_min("movie_ids").alias("first_movie_id"),
        F.array_max("movie_ids").alias("last_movie_id"),
        "body",
    )


def validate_requests(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Validate each logged record against the model signature and report any reject reason.

    Uses the signature of the store's production model, falling back to the default signature.
    """
    model_store = ModelStore(Warehouse(spark, store))
    production_version = model_store.resolve(MODEL_NAME, PRODUCTION)
    signature = model_store.signatures(MODEL_NAME).get(production_version, Signature())
    return serving.validate_requests(Inputs(spark, data_dir).requests(), signature)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged request with the latest model, returning one array element per record."""
    inputs = Inputs(spark, data_dir)
    return serving.score_requests(inputs.requests(), inputs.factors().newest())


def replay_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logged requests with the model version that was in production when each arrived."""
    inputs = Inputs(spark, data_dir)
    versioned_requests = with_version_as_of(
        inputs.requests(),
        "received_at",
        inputs.table("alias_changes"),
        MODEL_NAME,
        PRODUCTION,
    )
    records = serving.explode_records(versioned_requests).filter(
        F.col("record_no").isNotNull()
    )
    scored = score_by_version(records, inputs.factors(), keep_cold=True, is_costly=True)
    return scored.select("request_id", "record_no", "model_version", "prediction")


def unpack_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the endpoint's logged predictions to their request records."""
    inputs = Inputs(spark, data_dir)
    unpacked = call_logs.unpack_responses(inputs.requests(), inputs.responses())
    return unpacked.drop("received_at", "responded_at")


def reconcile_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile requests with responses, flagging failed, unanswered and mismatched calls."""
    inputs = Inputs(spark, data_dir)
    return call_logs.reconcile_calls(inputs.requests(), inputs.responses())


def recommend_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's top ten recommendations from the endpoint's logged predictions."""
    inputs = Inputs(spark, data_dir)
    titles = Lookup.measure(inputs.table("movies").select("movie_id", "title"))
    latest_predictions = call_logs.get_latest_predictions(
        _load_served_predictions(inputs)
    )
    in_catalog = join_lookup(latest_predictions, titles, "movie_id", "left_semi")
    return join_lookup(recommend.top_n_per_user(in_catalog), titles, "movie_id").select(
        "user_id", "place", "movie_id", "title", "prediction"
    )


def serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily drift between served predictions and those of the latest model."""
    inputs = Inputs(spark, data_dir)
    return call_logs.compute_daily_drift(
        _load_served_predictions(inputs), inputs.factors().newest()
    )


def served_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error between each new rating and the last prediction served for it."""
    inputs = Inputs(spark, data_dir)
    return call_logs.compute_serving_errors(
        _load_served_predictions(inputs), inputs.updates()
    )


def _load_served_predictions(inputs: Inputs) -> DataFrame:
    return call_logs.get_served_predictions(inputs.requests(), inputs.responses())
