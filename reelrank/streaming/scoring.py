"""Streaming inference for user-movie pairs and JSON requests.

Scoring runs per micro-batch rather than as a stream-static join, so it gets the same size checks
and skew handling as a batch job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.model import FactorModel
from reelrank.operators.scoring import score_pairs
from reelrank.operators.serving import score_requests
from reelrank.sources.tables import Warehouse
from reelrank.streaming.job import StreamJob, deduplicate_stream

SCORED_UPDATES = "scored_updates"
ANSWERED_REQUESTS = "answered_requests"


def score_updates(
    updates: DataFrame, model: FactorModel, warehouse: Warehouse
) -> StreamJob:
    """Append a prediction for every update that the model can score.

    The query is stateless, so redelivered updates are scored again.
    """
    table = warehouse.table(
        SCORED_UPDATES,
        "update_id bigint, user_id bigint, movie_id bigint, prediction double",
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        table.append(score_pairs(batch, model), label)

    return StreamJob(
        updates.select("update_id", "user_id", "movie_id"), table, write_batch
    )


def answer_requests(
    requests: DataFrame, get_model: Callable[[], FactorModel], warehouse: Warehouse
) -> StreamJob:
    """Append one response per request, calling ``get_model`` for each micro-batch's model."""
    table = warehouse.table(
        ANSWERED_REQUESTS,
        "request_id bigint, model_version bigint, predictions array<double>",
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        model = get_model()
        responses = score_requests(batch, model).withColumn(
            "model_version", F.lit(model.version)
        )
        table.append(responses, label)

    unique_requests = deduplicate_stream(
        requests.select("request_id", "body"), "request_id"
    )
    return StreamJob(unique_requests, table, write_batch)
