"""Streaming jobs over the input tables.

Each job processes the available files and returns its output table. Rerunning with the same
``store`` processes only new files and reuses the model version pinned on the first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.times import unix_seconds
from reelrank.model import FactorModel, FactorTables
from reelrank.operators.cold_start import convert_epoch
from reelrank.operators.landing import TAG_FILES
from reelrank.operators.versions import MODEL_NAME, PRODUCTION, resolve_alias
from reelrank.sources.bronze import RawTable
from reelrank.sources.inputs import Inputs
from reelrank.sources.tables import Warehouse
from reelrank.sources.top_lists import RecommendationStore
from reelrank.streaming import ingestion, monitoring, personalising, scoring
from reelrank.streaming.job import get_or_pin_model
from reelrank.streaming.silver import SILVER_RATINGS, IncrementalSilver
from reelrank.workflow import seed_history


def stream_ingest_updates(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest new ratings exactly once, handling redelivered and late-arriving records.

    ``delay_s`` is the delay in seconds between a rating's event time and its arrival.
    """
    updates = Inputs(spark, data_dir).stream("rating_updates")
    ingested = ingestion.ingest_updates(updates, Warehouse(spark, store)).catch_up()
    delay = F.floor(unix_seconds(F.col("received_at"))).cast("bigint") - F.col(
        "epoch_s"
    )
    return convert_epoch(ingested.withColumn("delay_s", delay).drop("received_at"))


def stream_ingest_tag_files(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest tag files as they arrive, preserving free text and quarantining malformed lines."""
    lines = Inputs(spark, data_dir).stream("landing_lines")
    return ingestion.ingest_files(lines, TAG_FILES, Warehouse(spark, store)).catch_up()


def stream_silver(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Promote incoming ratings to silver once their user and movie have enough ratings."""
    warehouse = Warehouse(spark, store)
    ingestion_job = ingestion.ingest_history(Inputs(spark, data_dir), warehouse)
    if ingestion_job is None:
        raise ValueError(
            f"{warehouse.folder} already has its ratings from another source"
        )
    ingestion_job.catch_up()
    IncrementalSilver(warehouse).catch_up()
    return warehouse.read_table(SILVER_RATINGS)


def stream_score_pairs(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Score incoming user-movie pairs with the latest model as of the first run."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, store)
    model = _pin_latest_model(inputs.factors(), warehouse, scoring.SCORED_UPDATES)
    return scoring.score_updates(
        inputs.stream("rating_updates"), model, warehouse
    ).catch_up()


def stream_score_requests(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Score each incoming JSON request once, with the production model as of the first run."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, store)
    version = resolve_alias(inputs.table("alias_changes"), MODEL_NAME, PRODUCTION)
    model = get_or_pin_model(
        warehouse, scoring.ANSWERED_REQUESTS, inputs.factors(), version
    )
    requests = inputs.stream("serving_requests")
    return scoring.answer_requests(requests, lambda: model, warehouse).catch_up()


def stream_personalise(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refit each user's factors as their ratings arrive and refresh their top ten movies."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, store)
    seed_history(warehouse, inputs)
    RawTable.seeded(warehouse, "movies", inputs)
    model = _pin_latest_model(
        inputs.movie_factors(), warehouse, personalising.USER_TASTES
    )
    ingestion.ingest_updates(inputs.stream("rating_updates"), warehouse).catch_up()
    user_factors = personalising.personalise(model, warehouse).catch_up()
    recommendations = (
        RecommendationStore(warehouse).read().join(user_factors, "user_id")
    )
    return recommendations.select(
        "user_id", "place", "movie_id", "prediction", "rating_count"
    )


def stream_user_stats(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain the running count, mean and standard deviation of each user's new ratings."""
    updates = Inputs(spark, data_dir).stream("rating_updates")
    return monitoring.track_user_stats(updates, Warehouse(spark, store)).catch_up()


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Track the latest model's daily RMSE and cold-start counts against incoming ratings."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, store)
    model = _pin_latest_model(inputs.factors(), warehouse, monitoring.DAILY_ERROR)
    job = monitoring.track_daily_error(
        inputs.stream("rating_updates"), model, warehouse
    )
    return job.catch_up().drop("squared_error")


def stream_match_responses(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Flag requests with no response within ten minutes and report the latency of the rest."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.stream("serving_requests")
    responses = inputs.stream("serving_responses")
    return monitoring.match_responses(
        requests, responses, Warehouse(spark, store)
    ).catch_up()


def _pin_latest_model(
    factors: FactorTables, warehouse: Warehouse, table: str
) -> FactorModel:
    return get_or_pin_model(
        warehouse, table, factors, max(factors.versions, default=None)
    )
