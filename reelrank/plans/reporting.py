"""Profiling and reporting jobs for ratings, users and movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import dashboard, profiling, splits
from reelrank.sources.inputs import Inputs


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in raw ratings that would break or bias training."""
    inputs = Inputs(spark, data_dir)
    return profiling.rating_defects(inputs.table("ratings"), inputs.table("movies"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each stage: the raw tables, silver, and the train and test splits."""
    inputs = Inputs(spark, data_dir)
    split_aggs = [
        F.count_if(F.col("split_name") == name).alias(name)
        for name in ("train", "test")
    ]
    counts = splits.split_by_hash(inputs.silver()).agg(
        F.count("*").alias("silver"), *split_aggs
    )
    raw = {name: inputs.table(name) for name in ("ratings", "movies", "movie_tags")}
    return profiling.table_counts(raw).union(
        counts.unpivot([], None, "table_name", "row_count")
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows per rating value, including null and off-scale values."""
    return profiling.rating_distribution(Inputs(spark, data_dir).silver()).orderBy(
        "rating"
    )


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each user's silver ratings."""
    return profiling.user_stats(Inputs(spark, data_dir).silver())


def top_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating statistics for the 10 users with the most ratings."""
    return profiling.top_user_stats(user_stats(spark, data_dir))


def movie_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog movie's rater count, mean rating and most frequent tag."""
    inputs = Inputs(spark, data_dir)
    return profiling.movie_profile(
        *map(inputs.table, ("movies", "ratings", "movie_tags"))
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, movies and pairs per month to cheaply size the rating matrix."""
    return profiling.monthly_distinct_estimates(
        Inputs(spark, data_dir).table("ratings")
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of user and movie rating counts to choose thresholds and detect skew."""
    return profiling.activity_quantiles(Inputs(spark, data_dir).table("ratings"))


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four dashboard panels: ratings, runs, top raters and one user's recommendations."""
    inputs = Inputs(spark, data_dir)
    panels = dashboard.build_panels(
        inputs.silver(),
        inputs.table("movies"),
        inputs.table("training_runs"),
        inputs.factors().newest(),
    )
    return dashboard.union_panels(panels)
