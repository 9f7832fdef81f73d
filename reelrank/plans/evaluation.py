"""Jobs that evaluate the predictions and top-N recommendations of stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import evaluation, scoring, splits
from reelrank.operators.joins import join_lookup
from reelrank.operators.recommend import (
    DEFAULT_TOP_N,
    recommend_capped,
    recommend_unseen,
)
from reelrank.sources.inputs import Inputs


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every raw rating whose user and movie both have factors in the latest model."""
    inputs = Inputs(spark, data_dir)
    return scoring.score_pairs(
        inputs.table("ratings").drop("epoch_s"), inputs.factors().newest()
    )


def evaluate_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE and cold-start row count for each stored model version."""
    inputs = Inputs(spark, data_dir)
    _, test = splits.sides(splits.split_by_hash(inputs.silver()))
    return evaluation.rmse_by_version(test, inputs.factors())


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout error of the mean-rating baselines that a factor model has to beat."""
    train, test = splits.sides(splits.split_by_hash(Inputs(spark, data_dir).silver()))
    return evaluation.evaluate_baselines(train, test)


def error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report error and coverage on rating updates, bucketed by past user and movie activity."""
    inputs = Inputs(spark, data_dir)
    model = inputs.factors().newest()
    return evaluation.error_by_activity(
        inputs.updates(), inputs.table("ratings"), model
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each user's top 10 recommendations against the movies they later liked."""
    inputs = Inputs(spark, data_dir)
    model = inputs.factors().newest()
    silver = inputs.silver()
    known_users = scoring.id_lookup(model, "user")
    updates = join_lookup(
        inputs.table("rating_updates"), known_users, "user_id", "left_semi"
    )
    liked_pairs = evaluation.get_newly_liked_pairs(updates, silver)
    recs = recommend_unseen(model, inputs.table("movies"), silver, users=liked_pairs)
    return evaluation.ranking_metrics(recs, liked_pairs, DEFAULT_TOP_N)


def candidate_cap_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-user quality loss from capping candidates at the first 500 unseen movies."""
    inputs = Inputs(spark, data_dir)
    recommend_args = inputs.factors().newest(), inputs.table("movies"), inputs.silver()
    comparison = evaluation.compare_lists(
        full=recommend_unseen(*recommend_args), capped=recommend_capped(*recommend_args)
    )
    return comparison.select(
        "user_id",
        "shared_count",
        F.col("full_best").alias("best_full"),
        F.col("capped_best").alias("best_capped"),
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's recommendation count with its rating count to reveal exposure bias."""
    inputs = Inputs(spark, data_dir)
    movies = inputs.table("movies")
    silver = inputs.silver()
    recs = recommend_unseen(inputs.factors().newest(), movies, silver)
    return evaluation.compute_exposure(recs, silver, movies)


def genre_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's share of the top 10 recommendations with its share of the ratings."""
    movies = Inputs(spark, data_dir).table("movies")
    return evaluation.compute_genre_shares(
        recommendation_exposure(spark, data_dir), movies
    )


def version_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each user's top 10 changes between the two latest model versions."""
    inputs = Inputs(spark, data_dir)
    factors = inputs.factors()
    movies = inputs.table("movies")
    silver = inputs.silver()
    comparison = evaluation.compare_lists(
        old=recommend_unseen(factors.newest(skip=1), movies, silver),
        new=recommend_unseen(factors.newest(), movies, silver),
    )
    return comparison.select("user_id", "old_first", "new_first", "shared_count")
