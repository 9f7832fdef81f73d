"""Build the datasets for the overview dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import finite_or_null
from reelrank.model import FactorModel
from reelrank.operators.profiling import most_active_users
from reelrank.operators.recommend import attach_titles, recommend_capped
from reelrank.operators.runs import finished_grid_runs
from reelrank.scratch import checkpoint

FEATURED_USER = 1
TITLE_LABEL_LENGTH = 30


def build_panels(
    silver_ratings: DataFrame,
    movies: DataFrame,
    runs: DataFrame,
    model: FactorModel,
    featured_user: int = FEATURED_USER,
) -> dict[str, DataFrame]:
    """Return four bar chart datasets keyed by panel name, each as ``subject, label, amount``.

    ``ratings`` holds row counts per rating, ``runs`` the RMSE per grid run, ``users`` the ten most
    active users and ``movies`` the recommendations that would be served to the featured user.
    """
    is_featured = F.col("user_id") == featured_user
    featured_model = model.with_users(model.users.filter(is_featured), 1)
    # Count by rating and by user, and list the featured user's movies, in a single scan.
    grouping_keys = ["rating", "user_id", "movie_id"]
    counts = checkpoint(
        silver_ratings.select(
            finite_or_null("rating"), "user_id", F.when(is_featured, F.col("movie_id"))
        )
        .toDF(*grouping_keys)
        .groupingSets([[key] for key in grouping_keys], *grouping_keys)
        .agg(F.count("*").alias("total_ratings"))
    )
    rating_counts, user_counts, seen_movies = (
        counts.dropna(subset=[key]) for key in grouping_keys
    )
    seen_movies = seen_movies.withColumn("user_id", F.lit(featured_user).cast("bigint"))
    recommendations = attach_titles(
        recommend_capped(featured_model, movies, seen_movies), movies
    )
    short_title = F.substring("title", 1, TITLE_LABEL_LENGTH)
    return {
        "ratings": _to_bar_chart(rating_counts, "rating", "total_ratings"),
        "runs": _to_bar_chart(
            finished_grid_runs(runs), "run_id", "rmse", F.col("label")
        ),
        "users": _to_bar_chart(
            most_active_users(user_counts), "user_id", "total_ratings"
        ),
        "movies": _to_bar_chart(recommendations, "movie_id", "prediction", short_title),
    }


def union_panels(panels: dict[str, DataFrame]) -> DataFrame:
    """Union all panels into one DataFrame, with a ``panel`` column identifying each."""
    tagged_dfs = (
        df.select(F.lit(name).alias("panel"), "*") for name, df in panels.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def _to_bar_chart(
    df: DataFrame, category_col: str, value_col: str, label: Column | None = None
) -> DataFrame:
    return df.select(
        F.col(category_col).cast("string").alias("subject"),
        F.lit(label).cast("string").alias("label"),
        F.col(value_col).cast("double").alias("amount"),
    )
