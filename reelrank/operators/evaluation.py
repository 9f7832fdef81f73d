"""Evaluation metrics for rating predictions and top-N recommendations."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import bucketize, is_finite, root_mean_square
from reelrank.model import FactorModel, FactorTables
from reelrank.operators.cold_start import (
    KINDS,
    count_activity,
    has_both_ids,
    join_entities,
    filter_by_kind,
    aggregate_per_entity,
)
from reelrank.operators.joins import Lookup, join_lookup
from reelrank.operators.scoring import score_by_version, score_pairs
from reelrank.scratch import checkpoint, checkpoint_measured

ACTIVITY_BANDS = (0, 5, 10, 100, 1000)
LIKED_RATINGS = (4.0, 5.0)


def error_aggregates() -> list[Column]:
    """Aggregate ``scored_rows, cold_rows, rmse`` over ``rating`` and a nullable ``prediction``."""
    return [
        F.count("prediction").alias("scored_rows"),
        (F.count("rating") - F.count("prediction")).alias("cold_rows"),
        root_mean_square(F.col("prediction") - F.col("rating")).alias("rmse"),
    ]


def evaluate_rmse(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return one row with the scored and cold-start row counts and the RMSE on finite ratings."""
    scored = score_pairs(ratings.filter(is_finite("rating")), model, keep_cold=True)
    return scored.agg(*error_aggregates())


def rmse_by_version(ratings: DataFrame, factors: FactorTables) -> DataFrame:
    """Compute the :func:`evaluate_rmse` metrics for every stored version in one ratings scan."""
    version_col = F.explode(F.lit(factors.versions).cast("array<bigint>")).alias(
        "model_version"
    )
    pairs = ratings.filter(is_finite("rating")).select(
        "user_id", "movie_id", "rating", version_col
    )
    versions = ratings.sparkSession.range(1, numPartitions=1).select(version_col)
    return (
        score_by_version(pairs, factors, keep_cold=True)
        .unionByName(versions, allowMissingColumns=True)
        .groupBy("model_version")
        .agg(*error_aggregates())
    )


def compare_models(
    ratings: DataFrame, current: FactorModel, latest: FactorModel
) -> DataFrame:
    """Return one row of ``compared_rows, current_rmse, latest_rmse`` on ratings both can score."""
    scored = ratings.filter(is_finite("rating")).select("user_id", "movie_id", "rating")
    for name, model in (("current", current), ("latest", latest)):
        scored = score_pairs(scored, model).withColumnRenamed("prediction", name)
    return scored.agg(
        F.count("*").alias("compared_rows"),
        root_mean_square(F.col("current") - F.col("rating")).alias("current_rmse"),
        root_mean_square(F.col("latest") - F.col("rating")).alias("latest_rmse"),
    )


def error_by_activity(
    new_ratings: DataFrame, history: DataFrame, model: FactorModel
) -> DataFrame:
    """Compute coverage, RMSE and bias on ``new_ratings``, by historical user and movie activity."""
    valid_ratings = new_ratings.filter(has_both_ids() & is_finite("rating"))
    scored = score_pairs(
        valid_ratings.select("user_id", "movie_id", "rating"), model, keep_cold=True
    )
    bands = [
        bucketize(F.coalesce(f"{kind}_raw_rows", F.lit(0)), ACTIVITY_BANDS).alias(
            f"{kind}_band"
        )
        for kind in KINDS
    ]
    error = F.col("prediction") - F.col("rating")
    return (
        join_entities(scored, count_activity(history), "raw_rows", "left")
        .groupBy(*bands)
        .agg(
            F.count("*").alias("update_count"),
            F.count("prediction").alias("scored_count"),
            root_mean_square(error).alias("rmse"),
            F.avg(error).alias("mean_error"),
        )
    )


def evaluate_baselines(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute RMSE and MAE for baselines that predict the global, user or movie training mean.

    All three are evaluated on the test rows that a factor model could also score.
    """
    train, test = (df.filter(is_finite("rating")) for df in (train, test))
    means = checkpoint(
        aggregate_per_entity(
            train, F.avg("rating").alias("mean"), F.count("*").alias("rows")
        )
    )
    global_mean = filter_by_kind(means, "movie").agg(
        F.sum(F.col("mean") * F.col("rows")) / F.sum("rows")
    )
    predictions = join_entities(test, means, "mean").withColumn(
        "global_mean", global_mean.scalar()
    )

    def build_error_metrics(predictor: str) -> Column:
        error = F.col(predictor) - F.col("rating")
        return F.struct(
            F.lit(predictor).alias("predictor"),
            F.count("*").alias("scored_rows"),
            root_mean_square(error).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
        )

    report = F.array(
        *map(build_error_metrics, ("global_mean", "user_mean", "movie_mean"))
    )
    return predictions.agg(report.alias("report")).select(F.inline("report"))


def get_newly_liked_pairs(new_ratings: DataFrame, seen: DataFrame) -> DataFrame:
    """Return distinct ``user_id, movie_id`` rated highly in ``new_ratings`` and not in ``seen``."""
    join_keys = ["user_id", "movie_id"]
    liked = Lookup.measure(
        new_ratings.filter(has_both_ids() & F.col("rating").between(*LIKED_RATINGS))
        .select(*join_keys)
        .distinct()
    )
    already_seen = join_lookup(
        seen.select(*join_keys), liked, join_keys, "left_semi"
    ).distinct()
    return liked.rows.join(already_seen, join_keys, "left_anti")


def ranking_metrics(recommendations: DataFrame, liked: DataFrame, n: int) -> DataFrame:
    """Compute recall and NDCG at ``n`` for every user in ``liked``."""
    ideal_dcg = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, n + 1)))
    )
    liked_count = F.count("*")
    hit_count = F.count("place")
    dcg = F.coalesce(F.sum(1 / F.log2(F.col("place") + 1)), F.lit(0.0))
    return (
        liked.join(recommendations, ["user_id", "movie_id"], "left")
        .groupBy("user_id")
        .agg(
            liked_count.alias("liked_count"),
            hit_count.cast("int").alias("hit_count"),
            (hit_count / liked_count).alias("recall"),
            (dcg / ideal_dcg[F.least(liked_count, F.lit(n)) - 1]).alias("ndcg"),
        )
    )


def compare_lists(**named_lists: DataFrame) -> DataFrame:
    """Return ``shared_count`` and each list's top entry, per user in either of two top-N lists.

    The top entries are ``<name>_first`` (the movie) and ``<name>_best`` (its prediction).
    """
    left_df, right_df = (
        df.withColumn("list", F.lit(name)) for name, df in named_lists.items()
    )
    movie_id_aggs, top_entry_aggs = [], []
    for name in named_lists:
        is_in_list = F.col("list") == name
        is_top_entry = is_in_list & (F.col("place") == 1)
        movie_id_aggs.append(F.collect_list(F.when(is_in_list, F.col("movie_id"))))
        top_entry_aggs.append(
            F.max(F.when(is_top_entry, F.col("movie_id"))).alias(f"{name}_first")
        )
        top_entry_aggs.append(
            F.max(F.when(is_top_entry, F.col("prediction"))).alias(f"{name}_best")
        )
    shared_count = F.size(F.array_intersect(*movie_id_aggs)).alias("shared_count")
    return (
        left_df.unionByName(right_df)
        .groupBy("user_id")
        .agg(shared_count, *top_entry_aggs)
    )


def compute_exposure(
    recommendations: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Count how often each catalog movie is recommended, ranked first and rated."""
    recommendation_counts = recommendations.groupBy("movie_id").agg(
        F.count("*").alias("list_count"),
        F.count_if(F.col("place") == 1).alias("first_count"),
    )
    rating_counts = ratings.groupBy("movie_id").agg(F.count("*").alias("silver_rows"))
    return (
        movies.select("movie_id")
        .join(recommendation_counts, "movie_id", "left")
        .join(rating_counts, "movie_id", "left")
        .fillna(0)
    )


def compute_genre_shares(exposure: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each genre's share of ratings and of recommendations from :func:`compute_exposure`.

    A movie counts fully towards each of its genres; one without any counts towards a null genre.
    """
    genres = F.array_distinct(F.array_remove(F.split("genres", r"\|"), ""))
    movie_exposure, totals = checkpoint_measured(
        exposure.join(movies, "movie_id"),
        ratings=F.sum("silver_rows"),
        entries=F.sum("list_count"),
    )
    return (
        movie_exposure.withColumn("genre", F.explode_outer(genres))
        .groupBy("genre")
        .agg(
            F.count("*").alias("movie_count"),
            F.try_divide(F.sum("silver_rows"), F.lit(totals["ratings"] or 0)).alias(
                "rating_share"
            ),
            F.try_divide(F.sum("list_count"), F.lit(totals["entries"] or 0)).alias(
                "list_share"
            ),
        )
    )
