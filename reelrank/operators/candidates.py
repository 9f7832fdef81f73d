"""Candidate generation: find each user's rated movies and select unseen ones to recommend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.limits import get_shuffle_partitions
from reelrank.operators.joins import Lookup, join_lookup
from reelrank.operators.ordering import Order, number_rows

# Number of unseen movies that the serving flow scores per user.
CANDIDATE_LIMIT = 500

_MIN_PAGE_SIZE = 256


def get_seen_pairs(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``user_id, movie_id`` for the given users' ratings, including duplicates."""
    target_users = Lookup.measure(users.select("user_id").distinct())
    return join_lookup(
        ratings.select("user_id", "movie_id"), target_users, "user_id", "left_semi"
    )


def collect_seen_movies(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return each given user's sorted, distinct rated ``movie_ids`` and their ``unseen_count``.

    Map-side aggregation ensures that each user-movie pair is shuffled at most once per task.
    """
    catalog = Lookup.measure(movies.select("movie_id", F.lit(True).alias("is_listed")))
    seen_pairs = join_lookup(
        get_seen_pairs(ratings, users), catalog, "movie_id", "left"
    )
    unlisted_ids = F.collect_set(F.when(F.col("is_listed").isNull(), F.col("movie_id")))
    rated_ids = F.collect_set("movie_id")
    return (
        seen_pairs.unionByName(
            users.select("user_id").dropna(), allowMissingColumns=True
        )
        .groupBy("user_id")
        .agg(
            F.sort_array(rated_ids).alias("movie_ids"),
            (
                F.lit(catalog.row_count).cast("bigint")
                - F.size(rated_ids)
                + F.size(unlisted_ids)
            ).alias("unseen_count"),
        )
    )


def select_unseen_movies(
    users: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    limit: int = CANDIDATE_LIMIT,
    order: Order = ("movie_id",),
) -> DataFrame:
    """Return ``user_id, movie_ids`` with each user's first ``limit`` unrated movies in ``order``.

    Avoids a cross join of users and movies by splitting the ordered catalog into pages. A running
    count of rated movies determines which pages a user needs (usually one), and rated movies are
    removed from those pages. Users who have rated every movie are omitted.
    """
    page_size = max(2 * limit, _MIN_PAGE_SIZE)
    catalog_index = Lookup.measure(
        number_rows(movies, [], order).select(
            "movie_id",
            "position",
            F.floor((F.col("position") - 1) / page_size).alias("page"),
        )
    )
    pages = catalog_index.rows.groupBy("page").agg(
        F.sort_array(F.collect_list(F.struct("position", "movie_id")))[
            "movie_id"
        ].alias("listed")
    )
    seen_pairs = join_lookup(
        ratings.select("user_id", "movie_id"), catalog_index, "movie_id"
    )
    required_pages = _find_required_pages(users, seen_pairs, limit, page_size)
    unseen_ids = F.slice(F.array_except("listed", "rated"), 1, F.col("room"))
    return (
        join_lookup(
            required_pages,
            Lookup(pages, catalog_index.row_count, catalog_index.size_bytes),
            "page",
        )
        .groupBy("user_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("page", unseen_ids.alias("ids")))
            ).alias("parts")
        )
        .select("user_id", F.flatten("parts.ids").alias("movie_ids"))
        .filter(F.size("movie_ids") > 0)
    )


def cap_candidates(
    users: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    limit: int = CANDIDATE_LIMIT,
) -> DataFrame:
    """Return ``user_id, movie_id`` for the ``limit`` lowest catalog ids each user has not rated."""
    candidate_lists = select_unseen_movies(users, movies, ratings, limit)
    return candidate_lists.select("user_id", F.explode("movie_ids").alias("movie_id"))


def _find_required_pages(
    users: DataFrame, seen_pairs: DataFrame, limit: int, page_size: int
) -> DataFrame:
    """Return each user's required pages with ``rated`` ids and remaining capacity (``room``)."""
    # Each row later expands ``limit``-fold, so Spark must not coalesce these small partitions.
    partition_count = get_shuffle_partitions(users.sparkSession)
    first_pages = users.select(
        "user_id", F.lit(0).alias("page"), F.lit(True).alias("is_wanted")
    )
    user_pages = (
        seen_pairs.unionByName(first_pages, allowMissingColumns=True)
        .dropna(subset=["user_id"])
        .groupBy("user_id", "page")
        .agg(
            F.collect_set("movie_id").alias("rated"),
            F.max("is_wanted").alias("is_wanted"),
        )
        .repartition(partition_count, "user_id")
    )
    user_window = Window.partitionBy("user_id").orderBy("page")
    page = F.col("page")
    page_capacities = user_pages.select(
        "user_id",
        "page",
        "rated",
        F.max("is_wanted").over(user_window).alias("is_wanted"),
        F.lead("page").over(user_window).eqNullSafe(page + 1).alias("next_is_touched"),
        (
            limit - (page + 1) * page_size + F.sum(F.size("rated")).over(user_window)
        ).alias("room_after"),
    ).filter("is_wanted")
    capacity_before = F.col("room_after") + page_size - F.size("rated")
    current_page = F.struct(page, F.col("rated"), capacity_before.alias("room"))
    # A page with no rated movies can fill any candidate list, so one such page is enough.
    next_page = F.struct(
        (page + 1).alias("page"),
        F.slice("rated", 1, 0).alias("rated"),
        F.when(~F.col("next_is_touched"), F.col("room_after")).alias("room"),
    )
    return page_capacities.select(
        "user_id", F.inline(F.array(current_page, next_page))
    ).filter("room > 0")
