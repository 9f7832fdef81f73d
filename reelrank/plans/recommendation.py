"""Jobs that produce top-N recommendations, nearest neighbours and user segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import workflow
from reelrank.operators import (
    candidates,
    cooccurrence,
    explanations,
    neighbours,
    recommend,
)
from reelrank.operators.content import impute_movie_vectors
from reelrank.operators.segments import segment_users
from reelrank.operators.versions import MODEL_NAME, PRODUCTION
from reelrank.plans import cleaning
from reelrank.sources.bronze import RAW_TABLES, MovieCatalog, RawTable
from reelrank.sources.inputs import Inputs
from reelrank.sources.model_store import ModelStore
from reelrank.sources.tables import Warehouse
from reelrank.sources.top_lists import RecommendationStore
from reelrank.streaming.silver import SILVER_RATINGS

_PAIR = ("user_id", "movie_id")


def recommend_unseen(
    spark: SparkSession, data_dir: str, users: DataFrame | None = None
) -> DataFrame:
    """Recommend the top 10 unseen movies for every user, or only for the given ``users``."""
    inputs = Inputs(spark, data_dir)
    movies = inputs.table("movies")
    recs = recommend.recommend_unseen(
        inputs.factors().newest(), movies, inputs.silver(), users
    )
    return recommend.attach_titles(recs, movies)


def recommend_from_registry(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the top 10 from the stored production and oldest models for users with updates.

    Comparing the two shows what a rollback would change. No model is trained.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, store)
    if not warehouse.has_table(SILVER_RATINGS):
        cleaning.build_silver(spark, data_dir, warehouse.folder)
    RawTable.seeded(warehouse, "movies", inputs)
    oldest_version = min(
        ModelStore.seeded(warehouse, inputs).signatures(MODEL_NAME), default=None
    )
    users = inputs.table("rating_updates")
    production_recs, pinned_recs = (
        workflow.recommend_from_store(
            warehouse, selector, users, missing_ok=True
        ).select(F.lit(model_ref).alias("model_ref"), "*")
        for model_ref, selector in (
            (f"@{PRODUCTION}", PRODUCTION),
            ("pinned", oldest_version),
        )
    )
    return production_recs.union(pinned_recs)


def vectors_from_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing catalog movie vectors as the mean of their nearest neighbours by content."""
    inputs = Inputs(spark, data_dir)
    movies = inputs.table("movies")
    tags = inputs.table("movie_tags")
    return impute_movie_vectors(movies, tags, inputs.movie_factors().newest())


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each recommendation with the most similar movie that the user rated 4 to 5."""
    inputs = Inputs(spark, data_dir)
    model = inputs.factors().newest()
    silver = inputs.silver()
    recs = recommend.recommend_unseen(model, inputs.table("movies"), silver)
    return explanations.explain(recs, silver, model)


def approx_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate top 10 per user without scoring every user-movie pair."""
    inputs = Inputs(spark, data_dir)
    model = inputs.factors().newest()
    return recommend.recommend_from_shortlist(
        model, inputs.table("movies"), inputs.silver()
    )


def refresh_recommendations(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store the top 10 recommendations per user, then refresh them for users with rating updates.

    Newly rated movies are excluded, and ``is_new`` flags the entries added by the refresh.
    Uses the store's production model, falling back to the latest model in the input data.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, store)
    model_store = ModelStore(warehouse)
    rec_store = RecommendationStore(warehouse)
    is_deployed = model_store.resolve(MODEL_NAME, PRODUCTION) is not None
    model = model_store.load(MODEL_NAME) if is_deployed else inputs.factors().newest()
    has_catalog = warehouse.has_table(RAW_TABLES["movies"])
    movies = MovieCatalog(warehouse).read() if has_catalog else inputs.table("movies")
    seen = workflow.current_silver(warehouse, inputs).select(*_PAIR)
    updates = inputs.table("rating_updates").select(*_PAIR)
    rec_store.replace_all(
        recommend.recommend_unseen(model, movies, seen), model.version
    )
    refreshed_recs = recommend.recommend_unseen(
        model, movies, seen.union(updates), users=updates
    )
    rec_store.replace_for(updates, refreshed_recs, model.version)
    return rec_store.read().drop("model_version")


def recommend_cold_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 10 unseen movies with the most raters to each cold-start user."""
    inputs = Inputs(spark, data_dir)
    history, updates = (
        inputs.table(name).select(*_PAIR) for name in ("ratings", "rating_updates")
    )
    seen = history.union(updates)
    factors = inputs.factors().newest().users
    cold_users = (
        seen.select("user_id").dropna().distinct().join(factors, "user_id", "left_anti")
    )
    return recommend.recommend_popular(
        cold_users, inputs.table("movies"), inputs.silver(), seen
    )


def seen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the movies already rated by each user with updates, to exclude them at serving time."""
    inputs = Inputs(spark, data_dir)
    updates = inputs.table("rating_updates")
    return candidates.collect_seen_movies(
        inputs.silver(), updates, inputs.table("movies")
    )


def audience_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's top 10 users by predicted rating, excluding those who already rated it."""
    inputs = Inputs(spark, data_dir)
    model = inputs.factors().newest()
    return recommend.recommend_users_per_movie(
        model, inputs.table("movies"), inputs.silver()
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each catalog movie's 10 nearest neighbours in the latest model's factor space."""
    inputs = Inputs(spark, data_dir)
    movies = inputs.table("movies")
    factors = _filter_latest_version(inputs.table("movie_factors")).join(
        movies, "movie_id", "left_semi"
    )
    nearest_neighbours = neighbours.find_exact_neighbours(factors, "movie_id")
    return recommend.attach_titles(nearest_neighbours, movies, key="similar_id")


def co_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's 10 most similar movies by rating co-occurrence. No model is required."""
    return cooccurrence.find_co_rated_movies(Inputs(spark, data_dir).silver())


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours for every user, without comparing all pairs."""
    user_factors = _filter_latest_version(Inputs(spark, data_dir).table("user_factors"))
    return neighbours.find_approximate_neighbours(user_factors, "user_id")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all users into eight segments by their factor vectors."""
    return segment_users(
        _filter_latest_version(Inputs(spark, data_dir).table("user_factors"))
    )


def _filter_latest_version(factors: DataFrame) -> DataFrame:
    """Filter a factor table to its latest version, for jobs that do not need both factor tables."""
    latest_version = factors.agg(F.max("model_version")).first()[0]
    return factors.filter(F.col("model_version") == F.lit(latest_version))
