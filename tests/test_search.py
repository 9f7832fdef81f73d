"""Check top-N recommendations, nearest neighbours and user segments against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from reelrank import limits
from reelrank.model import FactorModel, ModelShape
from reelrank.operators import recommend
from reelrank.operators.candidates import select_unseen_movies
from reelrank.operators.content import impute_movie_vectors
from reelrank.operators.cooccurrence import find_co_rated_movies
from reelrank.operators.evaluation import compute_genre_shares
from reelrank.operators.explanations import explain
from reelrank.operators.neighbours import find_approximate_neighbours
from reelrank.operators.scoring import score_pairs
from reelrank.operators.segments import segment_users
from reelrank.plans import recommendation
from reelrank.plans.recommendation_sql import CO_RATED_MOVIES
from reelrank.sources.inputs import Inputs
from tests.brute_force import top_n_candidates, collect_vectors
from tests.support import (
    TINY_LIMITS,
    assert_same_table,
    make_df,
    get_sorted_rows,
    run_sql,
    settings,
)

USER_MOVIE_SCHEMA = "user_id bigint, movie_id bigint"


def make_vector_df(spark, id_col, vectors):
    rows = [
        (entity_id, [float(x) for x in vector]) for entity_id, vector in vectors.items()
    ]
    return make_df(spark, f"{id_col} bigint, features array<float>", rows)


def make_model(spark, users, movies):
    shape = ModelShape(len(next(iter(users.values()))), len(users), len(movies))
    return FactorModel(
        make_vector_df(spark, "user_id", users),
        make_vector_df(spark, "movie_id", movies),
        shape,
    )


def make_id_df(spark, id_col, ids):
    return make_df(spark, f"{id_col} bigint", [(entity_id,) for entity_id in ids])


def make_random_vectors(count, rank, seed):
    values = np.random.default_rng(seed).random((count, rank), dtype=np.float32) ** 3
    return dict(enumerate(values.astype(float)))


def normalize_vectors(vectors):
    return {
        key: vector / np.linalg.norm(vector)
        for key, vector in vectors.items()
        if vector.any()
    }


def compute_recall(actual, queries, candidates, excluded):
    """Return tie-aware recall@10, after asserting ranks, scores, uniqueness and exclusions."""
    expected = top_n_candidates(queries, candidates, excluded, 10)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    pairs = {(query, candidate) for query, _, candidate, _ in actual}
    assert len(pairs) == len(actual) and not pairs & excluded
    scores = [
        queries[query] @ candidates[candidate] for query, _, candidate, _ in actual
    ]
    assert np.allclose([row[3] for row in actual], scores, rtol=0, atol=5.1e-7)
    cutoff_scores = {query: score for query, _, _, score in expected}
    return np.mean([score >= cutoff_scores[query] for query, _, _, score in actual])


@pytest.fixture
def hand_made(spark):
    movie_vectors = {10: [2, 2], 20: [1, 1], 50: [3, 0], 60: [2, 2], 70: [9, 9]}
    model = make_model(spark, {1: [1, 0.5], 2: [0, 2]}, movie_vectors)
    movies = make_id_df(spark, "movie_id", [10, 20, 30, 40, 50, 60])
    return (
        model,
        movies,
        make_df(
            spark, USER_MOVIE_SCHEMA, [(1, 10), (1, 20), (2, 10), (2, 10), (None, 50)]
        ),
    )


def test_recommends_only_unseen_catalog_movies_and_breaks_ties_by_id(hand_made):
    assert get_sorted_rows(recommend.recommend_unseen(*hand_made, n=2)) == [
        (1, 1, 50, 3.0),
        (1, 2, 60, 3.0),
        (2, 1, 60, 4.0),
        (2, 2, 20, 2.0),
    ]


def test_recommends_for_user_subset(spark, hand_made):
    users = make_id_df(spark, "user_id", [2, 2, 99, None])
    assert get_sorted_rows(recommend.recommend_unseen(*hand_made, users, n=1)) == [
        (2, 1, 60, 4.0)
    ]


def test_candidates_without_vectors_count_towards_limit(hand_made):
    capped = recommend.recommend_capped(*hand_made, limit=3)
    assert get_sorted_rows(capped) == [(1, 1, 50, 3.0), (2, 1, 20, 2.0)]


def test_top_n_excludes_nan_and_null_predictions(spark):
    scored = make_df(
        spark,
        f"{USER_MOVIE_SCHEMA}, prediction double",
        [(1, 1, float("nan")), (1, 2, None), (1, 3, 0.5)],
    )
    assert get_sorted_rows(recommend.top_n_per_user(scored)) == [(1, 1, 3, 0.5)]


@pytest.mark.parametrize("rank", [1, 17, 120])
def test_joined_and_tiled_scores_match_and_round_half_up(spark, rank):
    model = make_model(spark, {1: [2**-7] + [1] * (rank - 1)}, {5: [1] * rank})
    expected = round(rank - 1 + 0.007813, 6)
    assert get_sorted_rows(
        score_pairs(make_df(spark, USER_MOVIE_SCHEMA, [(1, 5)]), model)
    ) == [(1, 5, expected)]
    recommendations = recommend.recommend_unseen(
        model, model.movies, make_df(spark, USER_MOVIE_SCHEMA, [])
    )
    assert get_sorted_rows(recommendations) == [(1, 1, 5, expected)]


def test_selects_first_unseen_movies_across_pages(spark, any_limits):
    catalog = list(range(0, 2400, 3))
    seen = {
        1: [],
        2: catalog,
        3: catalog[:256],
        4: catalog[2:600] + [1, 2],
        5: catalog[:250] + catalog[520:530],
        6: catalog[:-3],
        7: catalog[300:],
    }
    pairs = [(user, movie) for user, movies in seen.items() for movie in movies * 2] + [
        (8, 0)
    ]

    candidates = select_unseen_movies(
        make_id_df(spark, "user_id", [*seen, 1, None]),
        make_id_df(spark, "movie_id", catalog[::-1]),
        make_df(spark, USER_MOVIE_SCHEMA, pairs),
        limit=20,
    )

    unseen = {
        user: [m for m in catalog if m not in movies][:20]
        for user, movies in seen.items()
    }
    assert get_sorted_rows(candidates) == [
        (user, movies) for user, movies in unseen.items() if movies
    ]


def test_cooccurrence_counts_are_summed_across_shards(spark, awkward_dir):
    with settings(spark, {limits.TASK_VALUES: "60"}):
        co_rated = find_co_rated_movies(Inputs(spark, awkward_dir).silver()).toArrow()
    assert_same_table(co_rated, run_sql(CO_RATED_MOVIES, awkward_dir))


def test_shortlist_recall_on_sample_tables(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    model = inputs.factors().newest()
    movies = collect_vectors(
        model.movies.join(inputs.table("movies"), "movie_id"), "movie_id"
    )
    seen = set(get_sorted_rows(inputs.silver().select("user_id", "movie_id")))

    actual = get_sorted_rows(recommendation.approx_recommend(spark, medium_dir))

    assert (
        compute_recall(actual, collect_vectors(model.users, "user_id"), movies, seen)
        >= 0.9
    )


@pytest.mark.parametrize(
    "job", [recommendation.approx_recommend, recommendation.approx_similar_users]
)
def test_limits_do_not_change_approximate_results(spark, medium_dir, job):
    with settings(spark, {**TINY_LIMITS, limits.BLOCK_SIZE: "300"}):
        low_limit_result = job(spark, medium_dir).toArrow()
    assert_same_table(low_limit_result, job(spark, medium_dir))


def test_explanation_is_most_similar_liked_movie(spark):
    model = make_model(
        spark, {1: [1, 1]}, {10: [1, 0], 20: [3, 4], 30: [4, 3], 40: [2, 0]}
    )
    recommendations = make_df(
        spark, "user_id bigint, place int, movie_id bigint", [(1, 1, 10), (2, 1, 10)]
    )
    ratings = make_df(
        spark, "ratings", [(1, 20, 5.0, 0), (1, 30, 4.0, 0), (1, 40, 3.5, 0)]
    )
    assert get_sorted_rows(explain(recommendations, ratings, model)) == [
        (1, 1, 10, 30, 0.8),
        (2, 1, 10, None, None),
    ]


def test_movie_counts_fully_towards_each_of_its_genres(spark):
    movies = make_df(spark, "movies", [(1, "", "A|B|A"), (2, "", "B"), (3, "", "")])
    counts = [(1, 2, 3), (2, 6, 0), (3, 2, 1)]
    exposure = make_df(
        spark, "movie_id bigint, silver_rows bigint, list_count bigint", counts
    )
    assert get_sorted_rows(compute_genre_shares(exposure, movies)) == [
        (None, 1, 0.2, 0.25),
        ("A", 1, 0.2, 0.75),
        ("B", 2, 0.8, 0.75),
    ]


def test_imputes_vectors_from_movies_with_most_similar_content(spark):
    model = make_model(spark, {1: [1, 1]}, {1: [4, 0], 2: [0, 2], 3: [9, 9], 7: [9, 9]})
    genres = {1: "Drama", 2: "Drama|War", 3: "War", 4: " drama |", 5: "Noir", 6: None}
    movies = make_df(
        spark, "movies", [(movie, "", text) for movie, text in genres.items()]
    )
    tags = make_df(
        spark, "movie_tags", [(1, 4, "WAR", 0), (2, 4, "war", 0), (1, 7, "noir", 0)]
    )
    assert get_sorted_rows(impute_movie_vectors(movies, tags, model, n=2)) == [
        (4, 2, [2, 1], [2.0, 1.0]),
        (5, 1, [], None),
        (6, 0, [], None),
    ]


def test_users_who_exhaust_shortlist_still_get_full_recommendations(spark):
    users = make_random_vectors(1500, 6, seed=1)
    movies = make_random_vectors(900, 6, seed=2)
    users[0] = np.zeros(6)
    movies_by_norm_desc = sorted(movies, key=lambda movie: -movies[movie].sum())
    seen = {
        (user, m)
        for user, n in ((7, 800), (8, 897), (9, 900))
        for m in movies_by_norm_desc[:n]
    }
    model = make_model(spark, users, movies)

    actual = recommend.recommend_from_shortlist(
        model, model.movies, make_df(spark, USER_MOVIE_SCHEMA, list(seen))
    )

    assert compute_recall(get_sorted_rows(actual), users, movies, seen) >= 0.9


def test_neighbour_recall_on_sample_tables(spark, medium_dir):
    users = normalize_vectors(
        collect_vectors(Inputs(spark, medium_dir).factors().newest().users, "user_id")
    )
    actual = get_sorted_rows(recommendation.approx_similar_users(spark, medium_dir))
    assert compute_recall(actual, users, users, {(user, user) for user in users}) >= 0.8


@pytest.mark.parametrize("count", [2, 12, 14, 1500])
def test_neighbour_recall_with_duplicate_vectors(spark, count):
    users = make_random_vectors(count, 24, seed=3)
    users |= {user: np.ones(24) * (1 + user % 2) for user in range(0, count, 3)}
    users[-1] = np.zeros(24)

    with settings(spark, {limits.BLOCK_SIZE: "300"}):
        actual = get_sorted_rows(
            find_approximate_neighbours(
                make_vector_df(spark, "user_id", users), "user_id"
            )
        )

    unit_vectors = normalize_vectors(users)
    assert (
        compute_recall(
            actual, unit_vectors, unit_vectors, {(user, user) for user in users}
        )
        >= 0.8
    )


def test_segments_are_compact_and_report_distance_to_centroid(spark, medium_dir):
    users = collect_vectors(
        Inputs(spark, medium_dir).factors().newest().users, "user_id"
    )

    ids, segments, distances = map(
        np.array, zip(*get_sorted_rows(recommendation.user_segments(spark, medium_dir)))
    )

    assert list(ids) == sorted(users) and set(segments) == set(range(8))
    points = np.array([users[user] for user in ids])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(centroid_distances[np.arange(len(ids)), segments])
    assert np.mean(centroid_distances.argmin(axis=1) == segments) >= 0.95
    assert (distances**2).sum() <= 0.7 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("distinct", [1, 5, 9])
def test_no_empty_segments_when_most_users_are_identical(spark, distinct):
    users = {user: [10.0**user if user < distinct else 1.0, 0.0] for user in range(300)}

    segments = dict(
        get_sorted_rows(
            segment_users(make_vector_df(spark, "user_id", users)).drop("distance")
        )
    )

    assert set(segments.values()) == set(range(min(distinct, 8)))
    assert Counter(segments.values())[segments[0]] >= 301 - distinct


@pytest.mark.parametrize(
    "job",
    [
        recommendation.approx_recommend,
        recommendation.approx_similar_users,
        recommendation.user_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
