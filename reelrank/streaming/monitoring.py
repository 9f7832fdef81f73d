"""Running statistics on ratings, model error and endpoint latency.

These jobs do not use watermarks, so late-arriving rows update the corresponding stored results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import is_finite
from reelrank.functions.times import seconds_between, utc_date, utc_time
from reelrank.model import FactorModel
from reelrank.operators.profiling import rating_stats_aggregates
from reelrank.operators.scoring import score_pairs
from reelrank.scratch import checkpoint
from reelrank.sources.tables import Warehouse
from reelrank.streaming.job import StreamJob, deduplicate_stream

RESPONSE_DEADLINE_S = 600
DAILY_ERROR = "daily_error"


def track_user_stats(updates: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Track each user's rating count, mean, standard deviation and last rating time.

    Only changed rows are written.
    """
    table = warehouse.keyed_table(
        "update_user_stats",
        "user_id bigint, total_ratings bigint, avg_rating double, std_rating double, "
        "last_rated_at timestamp_ntz",
        ["user_id"],
    )
    stats = (
        deduplicate_stream(updates.filter(F.col("user_id").isNotNull()), "update_id")
        .groupBy("user_id")
        .agg(
            *rating_stats_aggregates(),
            utc_time(F.max("epoch_s")).alias("last_rated_at"),
        )
    )
    return StreamJob(stats, table, table.upsert, "update")


def track_daily_error(
    updates: DataFrame, model: FactorModel, warehouse: Warehouse
) -> StreamJob:
    """Track the model's RMSE and the number of cold-start ratings for each rating date."""
    table = warehouse.keyed_table(
        DAILY_ERROR,
        "rated_on date, scored_count bigint, cold_count bigint, rmse double, squared_error double",
        ["rated_on"],
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("scored_count", "cold_count", "squared_error")
    ]

    def write_batch(batch: DataFrame, label: str) -> None:
        batch_totals = checkpoint(
            score_pairs(batch, model, keep_cold=True)
            .groupBy(utc_date(F.col("epoch_s")).alias("rated_on"))
            .agg(
                F.count("prediction").alias("scored_count"),
                F.count_if(F.col("prediction").isNull()).alias("cold_count"),
                F.sum((F.col("prediction") - F.col("rating")) ** 2).alias(
                    "squared_error"
                ),
            )
        )
        existing_totals = (
            table.read().drop("rmse").join(batch_totals, "rated_on", "left_semi")
        )
        daily_totals = (
            batch_totals.unionByName(existing_totals).groupBy("rated_on").agg(*sums)
        )
        rmse = F.sqrt(F.try_divide("squared_error", "scored_count"))
        table.upsert(daily_totals.withColumn("rmse", rmse), label)

    valid_updates = updates.filter(is_finite("rating") & F.col("epoch_s").isNotNull())
    return StreamJob(deduplicate_stream(valid_updates, "update_id"), table, write_batch)


def match_responses(
    requests: DataFrame,
    responses: DataFrame,
    warehouse: Warehouse,
    deadline_s: int = RESPONSE_DEADLINE_S,
) -> StreamJob:
    """Track whether each request received a response within the deadline, and its latency.

    An outer stream-stream join would need a watermark, which drops late rows and delays output for
    the latest requests. Instead, both logs are unioned and aggregated into one small state row per
    request. Duplicates do not affect the result, and the ``body`` columns are not read.
    """
    table = warehouse.keyed_table(
        "call_outcomes",
        "request_id bigint, is_answered boolean, http_status int, latency_ms bigint",
        ["request_id"],
    )
    events = requests.select("request_id", "received_at").unionByName(
        responses.select("request_id", "responded_at", "http_status"),
        allowMissingColumns=True,
    )
    latency_s = seconds_between(F.col("received_at"), F.col("responded_at"))
    is_within_deadline = F.coalesce(latency_s.between(0, deadline_s), F.lit(False))
    outcomes = (
        events.groupBy("request_id")
        .agg(*[F.max(name).alias(name) for name in events.columns[1:]])
        .filter(F.col("received_at").isNotNull())
        .select(
            "request_id",
            is_within_deadline.alias("is_answered"),
            F.when(is_within_deadline, F.col("http_status")).alias("http_status"),
            F.when(is_within_deadline, F.floor(latency_s * 1000)).alias("latency_ms"),
        )
    )
    return StreamJob(outcomes, table, table.upsert, "update")
