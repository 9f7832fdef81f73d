"""Analysis of served predictions from the endpoint's request and response logs.

Every function expects one row per ``request_id`` in each log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import payloads
from reelrank.functions.numbers import is_finite, root_mean_square
from reelrank.model import FactorModel
from reelrank.operators.cold_start import has_both_ids
from reelrank.operators.ordering import as_of_join, first_per_key
from reelrank.operators.scoring import score_pairs
from reelrank.operators.serving import HTTP_OK, classify_call_outcome, record_ids


def reconcile_calls(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return every call in either log with its record count, prediction count and ``outcome``."""
    outcome = classify_call_outcome(
        F.col("received_at").isNotNull(),
        F.col("responded_at").isNotNull(),
        F.col("records"),
    )
    return _parse_and_join_calls(requests, responses, "full").select(
        "request_id",
        "http_status",
        F.array_size("records").alias("record_count"),
        F.array_size("predictions").alias("prediction_count"),
        outcome.alias("outcome"),
    )


def unpack_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Explode successful calls with equal record and prediction counts into one row per record."""
    is_aligned = F.array_size("records") == F.array_size("predictions")
    exploded_pairs = F.posexplode(
        F.when(is_aligned, F.arrays_zip("records", "predictions"))
    )
    call_columns = ["request_id", "received_at", "responded_at"]
    return (
        _parse_and_join_calls(
            requests, responses.filter(F.col("http_status") == HTTP_OK), "inner"
        )
        .select(*call_columns, exploded_pairs.alias("index", "slot"))
        .select(
            *call_columns,
            (F.col("index") + 1).alias("record_no"),
            *record_ids(F.col("slot.records")),
            F.col("slot.predictions").alias("prediction"),
        )
    )


def get_served_predictions(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the unpacked records with valid user and movie ids and a non-null prediction."""
    unpacked = unpack_responses(requests, responses)
    return unpacked.dropna(subset=["user_id", "movie_id", "prediction"])


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest served prediction for each user-movie pair."""
    latest_first = [F.desc("request_id"), F.desc("record_no")]
    return first_per_key(predictions, ["user_id", "movie_id"], latest_first)


def compute_daily_drift(predictions: DataFrame, model: FactorModel) -> DataFrame:
    """Compute daily drift between the model's predictions and the served predictions."""
    pairs = predictions.select(
        "received_at", "user_id", "movie_id", F.col("prediction").alias("served")
    )
    rescored = score_pairs(pairs, model, keep_cold=True, is_costly=True)
    drift = F.col("prediction") - F.col("served")
    return rescored.groupBy(F.col("received_at").cast("date").alias("served_on")).agg(
        F.count("*").alias("served_count"),
        F.count("prediction").alias("compared_count"),
        F.avg(drift).alias("mean_gap"),
        root_mean_square(drift).alias("rms_gap"),
    )


def compute_serving_errors(predictions: DataFrame, updates: DataFrame) -> DataFrame:
    """Compare each new rating with the latest prediction served for its pair before it arrived."""
    matched = as_of_join(
        updates.filter(has_both_ids() & is_finite("rating")),
        predictions.drop("received_at"),
        keys=["user_id", "movie_id"],
        event_time="received_at",
        precedence=["responded_at", "request_id", "record_no"],
    )
    return matched.filter(F.col("request_id").isNotNull()).select(
        "update_id",
        "request_id",
        "prediction",
        "rating",
        F.abs(F.col("prediction") - F.col("rating")).alias("abs_error"),
    )


def _parse_and_join_calls(
    requests: DataFrame, responses: DataFrame, how: str
) -> DataFrame:
    body = F.col("body")
    parsed_requests = requests.withColumn(
        "records", payloads.parse_request_records(body)
    ).drop("body")
    parsed_responses = responses.withColumn(
        "predictions", payloads.parse_response_predictions(body)
    ).drop("body")
    return parsed_requests.join(parsed_responses, "request_id", how)
