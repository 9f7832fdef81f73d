"""DuckDB SQL reference queries for the evaluation jobs."""

from reelrank.plans.shared_sql import (
    CAPPED_TOP_N_CTE,
    IS_TRAIN,
    TOP_N_CTE,
    MODEL_USERS,
    NEWEST_VERSION,
    PREDICTION,
    SILVER_CTE,
    UPDATES_CTE,
    score_pairs_sql,
    top_ten,
    unseen_scores,
)

_SECOND_NEWEST_VERSION = f"""(SELECT max(model_version) FROM movie_factors
    WHERE model_version < {NEWEST_VERSION})"""

SCORE_PAIRS = f"""
SELECT user_id, movie_id, rating, prediction FROM ({score_pairs_sql("ratings")})
WHERE prediction IS NOT NULL
"""

EVALUATE_RMSE = f"""
WITH {SILVER_CTE}, test AS (SELECT * FROM silver WHERE isfinite(rating) AND NOT {IS_TRAIN}),
errors AS (
    SELECT model_version, {PREDICTION} - rating AS error
    FROM test JOIN user_factors u USING (user_id)
    JOIN movie_factors m USING (movie_id, model_version))
SELECT model_version, count(error) AS scored_rows,
       (SELECT count(*) FROM test) - count(error) AS cold_rows, sqrt(avg(error ** 2)) AS rmse
FROM (SELECT DISTINCT model_version FROM movie_factors) LEFT JOIN errors USING (model_version)
GROUP BY 1
"""

BASELINE_RMSE = f"""
WITH {SILVER_CTE}, train AS (SELECT * FROM silver WHERE isfinite(rating) AND {IS_TRAIN}),
predicted AS (
    SELECT *, (SELECT avg(rating) FROM train) AS global_mean FROM silver
    JOIN (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY 1) USING (user_id)
    JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM train GROUP BY 1) USING (movie_id)
    WHERE isfinite(rating) AND NOT {IS_TRAIN})
""" + "UNION ALL".join(
    f"""
SELECT '{name}' AS predictor, count(*) AS scored_rows, sqrt(avg(({name} - rating) ** 2)) AS rmse,
       avg(abs({name} - rating)) AS mae
FROM predicted
""" for name in ("global_mean", "user_mean", "movie_mean")
)

ERROR_BY_ACTIVITY = f"""
WITH {UPDATES_CTE}, edges AS (SELECT unnest([0, 5, 10, 100, 1000]) AS edge),
banded AS (
    SELECT prediction - rating AS error,
           (SELECT max(edge) FROM edges WHERE edge <= coalesce(user_rows, 0)) AS user_band,
           (SELECT max(edge) FROM edges WHERE edge <= coalesce(movie_rows, 0)) AS movie_band
    FROM ({score_pairs_sql("updates")})
    LEFT JOIN (SELECT user_id, count(*) AS user_rows FROM ratings GROUP BY 1) USING (user_id)
    LEFT JOIN (SELECT movie_id, count(*) AS movie_rows FROM ratings GROUP BY 1) USING (movie_id)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating))
SELECT user_band, movie_band, count(*) AS update_count, count(error) AS scored_count,
       sqrt(avg(error ** 2)) AS rmse, avg(error) AS mean_error
FROM banded GROUP BY 1, 2
"""

RANKING_METRICS = f"""
WITH {SILVER_CTE}, {TOP_N_CTE},
liked AS (
    SELECT DISTINCT user_id, movie_id FROM rating_updates SEMI JOIN {MODEL_USERS} USING (user_id)
    ANTI JOIN silver USING (user_id, movie_id)
    WHERE rating BETWEEN 4 AND 5 AND movie_id IS NOT NULL),
gains AS (
    SELECT user_id, count(*) AS liked_count, count(place)::INT AS hit_count,
           coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM liked LEFT JOIN lists USING (user_id, movie_id) GROUP BY 1)
SELECT user_id, liked_count, hit_count, hit_count / liked_count AS recall,
       gain / list_sum([1 / log2(p + 2) FOR p IN range(least(10, liked_count))]) AS ndcg
FROM gains
"""

CANDIDATE_CAP_LOSS = f"""
WITH {SILVER_CTE}, {TOP_N_CTE}, {CAPPED_TOP_N_CTE}
SELECT user_id, count(a.place + b.place)::INT AS shared_count,
       max(a.prediction) AS best_full, max(b.prediction) AS best_capped
FROM lists a FULL JOIN capped b USING (user_id, movie_id) GROUP BY 1
"""

RECOMMENDATION_EXPOSURE = f"""
WITH {SILVER_CTE}, {TOP_N_CTE}
SELECT movie_id,
       (SELECT count(*) FROM lists WHERE movie_id = c.movie_id) AS list_count,
       (SELECT count(*) FROM lists WHERE movie_id = c.movie_id AND place = 1) AS first_count,
       (SELECT count(*) FROM silver WHERE movie_id = c.movie_id) AS silver_rows
FROM movies c
"""

GENRE_CALIBRATION = f"""
WITH exposed AS ({RECOMMENDATION_EXPOSURE}),
named AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT genre, count(*) AS movie_count,
       sum(silver_rows) / (SELECT nullif(sum(silver_rows), 0) FROM exposed) AS rating_share,
       sum(list_count) / (SELECT nullif(sum(list_count), 0) FROM exposed) AS list_share
FROM exposed LEFT JOIN (SELECT * FROM named WHERE genre <> '') USING (movie_id) GROUP BY 1
"""

VERSION_CHURN = f"""
WITH {SILVER_CTE}, {TOP_N_CTE}, old_lists AS ({top_ten(unseen_scores(_SECOND_NEWEST_VERSION))})
SELECT user_id, max(movie_id) FILTER (a.place = 1) AS old_first,
       max(movie_id) FILTER (b.place = 1) AS new_first,
       count(a.place + b.place)::INT AS shared_count
FROM old_lists a FULL JOIN lists b USING (user_id, movie_id) GROUP BY 1
"""
