"""Jobs that transform raw ratings into training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import cold_start, profiling, splits
from reelrank.operators.dense_core import compute_dense_core
from reelrank.sources.bronze import RAW_TABLES, get_bronze_updates_table
from reelrank.sources.inputs import Inputs
from reelrank.sources.tables import Warehouse
from reelrank.streaming.silver import IncrementalSilver
from reelrank.workflow import seed_history, store_silver

SWEPT_MIN_USERS = (1, 5, 10, 20)
SWEPT_MIN_MOVIES = (1, 10, 25, 50)


def build_silver(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Rebuild the stored silver ratings and user statistics, and return the ratings."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, store)
    ratings = inputs.table("ratings")
    if warehouse.has_table(RAW_TABLES["ratings"]):
        seed_history(warehouse, inputs)
        ratings = warehouse.read_table(RAW_TABLES["ratings"])
    silver, _ = store_silver(warehouse, ratings)
    return silver


def refresh_silver(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally apply rating updates to silver and return the newly added rows.

    ``origin`` is ``history`` for an older row whose user or movie has only now become active.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, store)
    seed_history(warehouse, inputs)
    silver = IncrementalSilver(warehouse)
    silver.catch_up()
    get_bronze_updates_table(warehouse).append_new(inputs.table("rating_updates"))
    added_rows = silver.catch_up()
    origin = F.when(F.col("had_waited"), "history").otherwise("update")
    return added_rows.withColumn("origin", origin).drop("had_waited")


def silver_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the cold-start filter removes and how many users and movies remain."""
    ratings = Inputs(spark, data_dir).table("ratings")
    return profiling.cold_start_filter_summary(
        ratings, cold_start.cold_start_filter(ratings)
    )


def active_users_and_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each user and movie meets its threshold, and its retained row count."""
    return cold_start.activity_report(Inputs(spark, data_dir).table("ratings"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retained rating, user and movie counts across sixteen threshold pairs."""
    ratings = Inputs(spark, data_dir).table("ratings")
    return cold_start.sweep_thresholds(ratings, SWEPT_MIN_USERS, SWEPT_MIN_MOVIES)


def dense_core_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the cold-start filter until every remaining user and movie meets its threshold."""
    return compute_dense_core(Inputs(spark, data_dir).table("ratings"))


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split silver 80/20 deterministically and flag cold-start test rows that cannot be scored."""
    return splits.flag_cold_rows(splits.split_by_hash(Inputs(spark, data_dir).silver()))


def split_ratings_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split silver 80/20 using a seeded random value per row.

    The split runs directly on the source files, before the cold-start filter, because row order
    is deterministic there.
    """
    split_df = splits.split_at_random(Inputs(spark, data_dir).table("ratings"))
    return cold_start.cold_start_filter(split_df)


def split_latest_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split silver chronologically, holding out each user's latest 20% of ratings for testing."""
    return splits.split_by_recency(Inputs(spark, data_dir).silver())
