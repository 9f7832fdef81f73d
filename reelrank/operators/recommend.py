"""Top-N recommendations: movies per user and users per movie."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot, rounded_score
from reelrank.limits import pieces
from reelrank.literals import create_literal_df
from reelrank.model import FactorModel
from reelrank.operators.candidates import CANDIDATE_LIMIT, select_unseen_movies
from reelrank.operators.inner_product import Vectors, top_inner_products
from reelrank.operators.joins import Lookup, join_lookup
from reelrank.operators.ordering import top_n
from reelrank.operators.scoring import drop_unscored, vector_lookup
from reelrank.scratch import checkpoint_measured

log = logging.getLogger(__name__)

DEFAULT_TOP_N = 10

_INITIAL_SAMPLE_USERS = 400
_SAMPLE_GROWTH_FACTOR = 4
# Over-fetch by this factor for sampled users, since already rated movies are excluded later.
_SHORTLIST_DEPTH = 3


def top_n_per_user(scored: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each user's top ``n`` rows as ``user_id, place, movie_id, prediction``.

    Ties are broken by ascending movie id.
    """
    return _rank_top_movies(drop_unscored(scored), n)


def attach_titles(df: DataFrame, movies: DataFrame, key: str = "movie_id") -> DataFrame:
    """Insert ``title`` after ``key``, dropping rows whose movie is not in the catalog."""
    titles = Lookup.measure(movies.select(F.col("movie_id").alias(key), "title"))
    columns = df.columns
    columns.insert(columns.index(key) + 1, "title")
    return join_lookup(df, titles, key).select(*columns)


def recommend_unseen(
    model: FactorModel,
    movies: DataFrame,
    ratings: DataFrame,
    users: DataFrame | None = None,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return each user's top ``n`` unrated movies as ``user_id, place, movie_id, prediction``.

    Runs an exact search over the whole catalog for every user in the model, or only for those in
    ``users`` if given.
    """
    if users is not None:
        target_users = Lookup.measure(users.select("user_id").distinct())
        model, ratings = _filter_to_users(model, ratings, target_users)
    return _search(_filter_to_catalog(model, movies), ratings, n)


def recommend_from_shortlist(
    model: FactorModel,
    movies: DataFrame,
    ratings: DataFrame,
    n: int = DEFAULT_TOP_N,
    recall: float = 0.96,
) -> DataFrame:
    """Approximate :func:`recommend_unseen` at lower cost, targeting the given ``recall``.

    Top-N results come from a small subset of the catalog, which can be estimated from the factor
    vectors alone. Users are scored against only that shortlist, and ratings of other movies are
    dropped before the shuffle. The few users who have rated nearly all of it are also scored
    against the remaining movies. No rating is shuffled twice.
    """
    model = _filter_to_catalog(model, movies)
    shortlist = _build_shortlist(model, n * _SHORTLIST_DEPTH, recall)

    def search(
        model: FactorModel, ratings: DataFrame, how: str, movie_count: int
    ) -> DataFrame:
        vectors = join_lookup(model.movies, shortlist, "movie_id", how)
        seen = join_lookup(ratings, shortlist, "movie_id", how)
        return _search(model.with_movies(vectors, movie_count), seen, n)

    is_complete = F.col("place") == n
    recs, metrics = checkpoint_measured(
        search(model, ratings, "left_semi", shortlist.row_count),
        full=F.count_if(is_complete),
    )
    if metrics["full"] >= model.shape.user_count:
        return recs
    fallback_users = Lookup.measure(
        model.users.select("user_id").join(
            recs.filter(is_complete), "user_id", "left_anti"
        )
    )
    fallback_recs = search(
        *_filter_to_users(model, ratings, fallback_users),
        "left_anti",
        model.shape.movie_count,
    )
    reranked = _rank_top_movies(
        join_lookup(recs, fallback_users, "user_id", "left_semi").union(fallback_recs),
        n,
    )
    return join_lookup(recs, fallback_users, "user_id", "left_anti").union(reranked)


def recommend_capped(
    model: FactorModel,
    movies: DataFrame,
    ratings: DataFrame,
    limit: int = CANDIDATE_LIMIT,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top ``n`` of each user's first ``limit`` unseen catalog ids, matching serving.

    Candidates without a vector still count toward ``limit``.
    """
    candidates = select_unseen_movies(model.users, movies, ratings, limit)
    pairs = join_lookup(candidates, vector_lookup(model, "user"), "user_id").select(
        "user_id", "user_vector", F.explode("movie_ids").alias("movie_id")
    )
    scored = join_lookup(pairs, vector_lookup(model, "movie"), "movie_id").withColumn(
        "prediction",
        rounded_score(dot("user_vector", "movie_vector", model.shape.rank)),
    )
    return _rank_top_movies(scored, n)


def recommend_popular(
    users: DataFrame,
    movies: DataFrame,
    silver: DataFrame,
    seen: DataFrame,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Recommend each user's unseen movies with the most distinct raters.

    Returns ``user_id, place, movie_id, title, rater_count``. No vectors are required, so this is
    the fallback for cold-start users.
    """
    rater_counts = silver.groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("rater_count")
    )
    popularity = Lookup.measure(
        movies.select("movie_id", "title").join(rater_counts, "movie_id")
    )
    target_users = Lookup.measure(users.select("user_id").distinct())
    history = join_lookup(seen, target_users, "user_id", "left_semi")
    candidates = select_unseen_movies(
        target_users.rows,
        popularity.rows,
        history,
        n,
        [F.desc("rater_count"), "movie_id"],
    )
    recs = candidates.select(
        "user_id", F.posexplode("movie_ids").alias("place", "movie_id")
    )
    return join_lookup(
        recs.withColumn("place", F.col("place") + 1), popularity, "movie_id"
    )


def recommend_users_per_movie(
    model: FactorModel, movies: DataFrame, ratings: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each movie's top ``n`` users as ``movie_id, place, user_id, prediction``.

    Users who have already rated the movie are excluded.
    """
    user_vectors, movie_vectors = _get_factor_vectors(_filter_to_catalog(model, movies))
    return top_inner_products(
        movie_vectors, user_vectors, n, ratings
    ).withColumnRenamed("score", "prediction")


def _rank_top_movies(scored: DataFrame, n: int) -> DataFrame:
    ranked = top_n(scored, ["user_id"], [F.desc("prediction"), "movie_id"], n)
    return ranked.select("user_id", "place", "movie_id", "prediction")


def _get_factor_vectors(model: FactorModel) -> tuple[Vectors, Vectors]:
    return (
        Vectors(model.users, "user_id", model.shape.user_count),
        Vectors(model.movies, "movie_id", model.shape.movie_count),
    )


def _search(model: FactorModel, ratings: DataFrame, n: int) -> DataFrame:
    return top_inner_products(
        *_get_factor_vectors(model), n, ratings
    ).withColumnRenamed("score", "prediction")


def _filter_to_catalog(model: FactorModel, movies: DataFrame) -> FactorModel:
    catalog_vectors = model.movies.join(movies, "movie_id", "left_semi")
    return model.with_movies(catalog_vectors, model.shape.movie_count)


def _filter_to_users(
    model: FactorModel, ratings: DataFrame, users: Lookup
) -> tuple[FactorModel, DataFrame]:
    vectors, user_ratings = (
        join_lookup(df, users, "user_id", "left_semi") for df in (model.users, ratings)
    )
    return (
        model.with_users(vectors, min(users.row_count, model.shape.user_count)),
        user_ratings,
    )


def _build_shortlist(model: FactorModel, depth: int, recall: float) -> Lookup:
    """Build a shortlist from each sampled user's top ``depth`` movies, including rated ones.

    The fraction of recommendations whose movie appears for only one user estimates the
    leave-one-out miss rate (the Good-Turing estimate). The sample grows until that rate is below
    ``1 - recall`` or all users are sampled.
    """
    user_count = model.shape.user_count
    sample_modulus = pieces(user_count, _INITIAL_SAMPLE_USERS)
    empty_ratings = create_literal_df(
        model.users.sparkSession, "user_id bigint, movie_id bigint", []
    )
    while True:
        is_sampled = F.hash(F.col("user_id").cast("bigint")) % sample_modulus == 0
        sampled_model = model.with_users(
            model.users.filter(is_sampled), pieces(user_count, sample_modulus)
        )
        movie_counts, metrics = checkpoint_measured(
            _search(sampled_model, empty_ratings, depth).groupBy("movie_id").count(),
            movies=F.count("*"),
            entries=F.sum("count"),
            lone_entries=F.count_if(F.col("count") == 1),
        )
        if sample_modulus == 1 or metrics["lone_entries"] < (1 - recall) * (
            metrics["entries"] or 0
        ):
            log.info(
                "shortlist of %d movies from one user in %d",
                metrics["movies"],
                sample_modulus,
            )
            return Lookup.counted(movie_counts.select("movie_id"), metrics["movies"], 1)
        sample_modulus = pieces(sample_modulus, _SAMPLE_GROWTH_FACTOR)
