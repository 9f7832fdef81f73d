"""DuckDB SQL reference queries for the recommendation jobs."""

from reelrank.plans.shared_sql import (
    ALIASES_CTE,
    TOP_N_CTE,
    MODEL_USERS,
    NEWEST_VERSION,
    PRODUCTION_VERSION,
    SILVER_CTE,
    top_ten,
    unseen_scores,
)

RECOMMEND_UNSEEN = f"""
WITH {SILVER_CTE}, {TOP_N_CTE}
SELECT user_id, place, movie_id, title, prediction FROM lists JOIN movies USING (movie_id)
"""

_OLDEST_VERSION = "(SELECT min(model_version) FROM movie_factors)"

RECOMMEND_FROM_REGISTRY = f"""
WITH {SILVER_CTE}, {ALIASES_CTE},
lists AS (
    SELECT '@Production' AS model_ref, {PRODUCTION_VERSION} AS model_version, *
    FROM ({top_ten(unseen_scores(PRODUCTION_VERSION))})
    UNION ALL
    SELECT 'pinned', {_OLDEST_VERSION}, * FROM ({top_ten(unseen_scores(_OLDEST_VERSION))}))
SELECT model_ref, user_id, place, movie_id, title, model_version, prediction
FROM lists JOIN movies USING (movie_id) SEMI JOIN rating_updates USING (user_id)
"""

VECTORS_FROM_CONTENT = f"""
WITH vectors AS (
    SELECT movie_id, features::DOUBLE[] AS v FROM movie_factors
    WHERE model_version = {NEWEST_VERSION}),
terms AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM (
        SELECT DISTINCT movie_id, lower(trim(term, ' ')) AS term
        FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS term FROM movies
              UNION ALL SELECT movie_id, tag FROM movie_tags SEMI JOIN movies USING (movie_id))
        WHERE trim(term, ' ') <> '')),
pairs AS (
    SELECT a.movie_id, b.movie_id AS donor_id,
           count(*) / (max(a.size) + max(b.size) - count(*)) AS similarity
    FROM (FROM terms ANTI JOIN vectors USING (movie_id)) a
    JOIN (FROM terms SEMI JOIN vectors USING (movie_id)) b USING (term) GROUP BY 1, 2),
donors AS ({top_ten("pairs", "movie_id", "similarity DESC, donor_id")}),
means AS (
    SELECT movie_id, i, avg(x) AS x FROM (
        SELECT donors.movie_id, unnest(v) AS x, generate_subscripts(v, 1) AS i
        FROM donors JOIN vectors ON donor_id = vectors.movie_id) GROUP BY 1, 2)
SELECT movie_id, (SELECT count(*) FROM terms WHERE movie_id = m.movie_id) AS term_count,
       coalesce((SELECT list(donor_id ORDER BY place) FROM donors WHERE movie_id = m.movie_id), [])
           AS donor_ids,
       (SELECT list(x ORDER BY i) FROM means WHERE movie_id = m.movie_id) AS features
FROM movies m ANTI JOIN vectors USING (movie_id)
"""

EXPLAIN_RECOMMENDATIONS = f"""
WITH {SILVER_CTE}, {TOP_N_CTE},
directions AS (
    SELECT movie_id AS id, features::DOUBLE[] AS v FROM movie_factors
    WHERE model_version = {NEWEST_VERSION} AND list_max(v) > 0),
liked AS (SELECT DISTINCT user_id, movie_id AS liked_id FROM silver WHERE rating BETWEEN 4 AND 5),
closest AS (
    SELECT user_id, place, liked_id, round(list_cosine_similarity(a.v, b.v), 6) AS similarity
    FROM lists JOIN liked USING (user_id)
    JOIN directions a ON a.id = movie_id JOIN directions b ON b.id = liked_id
    QUALIFY row_number() OVER (PARTITION BY user_id, place ORDER BY similarity DESC, liked_id) = 1)
SELECT user_id, place, movie_id, prediction, liked_id, similarity
FROM lists LEFT JOIN closest USING (user_id, place)
"""

REFRESH_RECOMMENDATIONS = f"""
WITH {SILVER_CTE}, {TOP_N_CTE},
remaining AS (SELECT * FROM {unseen_scores()} ANTI JOIN rating_updates USING (user_id, movie_id))
SELECT user_id, fresh.place, movie_id, fresh.prediction, lists.place IS NULL AS is_new
FROM ({top_ten("remaining")}) fresh LEFT JOIN lists USING (user_id, movie_id)
"""

RECOMMEND_COLD_USERS = f"""
WITH {SILVER_CTE},
seen AS (SELECT user_id, movie_id FROM ratings UNION SELECT user_id, movie_id FROM rating_updates),
cold AS (SELECT user_id FROM seen WHERE user_id IS NOT NULL EXCEPT {MODEL_USERS}),
chart AS (
    SELECT movie_id, title, count(DISTINCT user_id) AS rater_count
    FROM silver JOIN movies USING (movie_id) GROUP BY 1, 2),
offers AS (
    SELECT * FROM (SELECT user_id, unnest((SELECT list(movie_id) FROM chart)) AS movie_id FROM cold)
    ANTI JOIN seen USING (user_id, movie_id) JOIN chart USING (movie_id))
SELECT user_id, place, movie_id, title, rater_count
FROM ({top_ten("offers", order="rater_count DESC, movie_id")})
"""

SEEN_MOVIES = f"""
WITH {SILVER_CTE}
SELECT user_id,
       coalesce(list(movie_id ORDER BY movie_id) FILTER (movie_id IS NOT NULL), []) AS movie_ids,
       (SELECT count(*) FROM movies)
           - count(*) FILTER (movie_id IN (SELECT movie_id FROM movies)) AS unseen_count
FROM (SELECT DISTINCT user_id FROM rating_updates WHERE user_id IS NOT NULL)
LEFT JOIN (SELECT DISTINCT user_id, movie_id FROM silver) USING (user_id) GROUP BY 1
"""

AUDIENCE_PER_MOVIE = f"""
WITH {SILVER_CTE}
SELECT movie_id, place, user_id, prediction
FROM ({top_ten(unseen_scores(), "movie_id", "prediction DESC, user_id")})
"""

SIMILAR_MOVIES = f"""
WITH listed AS (
    SELECT movie_id, model_version, features::DOUBLE[] AS v FROM movie_factors
    SEMI JOIN movies USING (movie_id) WHERE model_version = {NEWEST_VERSION} AND list_max(v) > 0),
cosines AS (
    SELECT a.movie_id, b.movie_id AS similar_id,
           round(list_cosine_similarity(a.v, b.v), 6) AS similarity
    FROM listed a JOIN listed b USING (model_version) WHERE a.movie_id <> b.movie_id)
SELECT t.movie_id, place, similar_id, title, similarity
FROM ({top_ten("cosines", "movie_id", "similarity DESC, similar_id")}) t
JOIN movies ON similar_id = movies.movie_id
"""

CO_RATED_MOVIES = f"""
WITH {SILVER_CTE},
pairs AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience
    FROM (SELECT DISTINCT user_id, movie_id FROM silver)),
shared AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS shared_users,
           round(count(*) / sqrt(max(a.audience) * max(b.audience)), 6) AS similarity
    FROM pairs a JOIN pairs b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY 1, 2)
SELECT movie_id, place, other_id, shared_users, similarity
FROM ({top_ten("shared", "movie_id", "similarity DESC, other_id")})
"""
