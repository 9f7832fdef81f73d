"""DuckDB SQL reference queries for the reporting jobs."""

from reelrank.plans.shared_sql import (
    IS_TRAIN,
    SILVER_CTE,
    RATING_STATS_AGGREGATES,
    first_500_unseen,
    score_pairs_sql,
    top_ten,
)

VALIDATE_RATINGS = """
WITH pairs AS (
    SELECT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
SELECT count(*) AS total_rows,
       count(*) FILTER (user_id IS NULL) AS null_user_rows,
       count(*) FILTER (movie_id IS NULL) AS null_movie_rows,
       count(*) FILTER (rating IS NULL) AS null_rating_rows,
       count(*) FILTER (rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS off_scale_rows,
       count(*) FILTER (epoch_s IS NULL OR epoch_s = 0) AS no_time_rows,
       count(*) FILTER (user_id NOT BETWEEN -2147483648 AND 2147483647
                        OR movie_id NOT BETWEEN -2147483648 AND 2147483647) AS wide_id_rows,
       count(movie_id) FILTER (
           movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_rows,
       (SELECT count(*) - count(DISTINCT (user_id, movie_id)) FROM pairs) AS repeated_pair_rows
FROM ratings
"""

TABLE_COUNTS = f"""
WITH {SILVER_CTE}, train AS (SELECT * FROM silver WHERE {IS_TRAIN}),
test AS (SELECT * FROM silver WHERE NOT {IS_TRAIN})
""" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in ("ratings", "movies", "movie_tags", "silver", "train", "test")
)

RATING_DISTRIBUTION = f"""
WITH {SILVER_CTE} SELECT rating, count(*) AS row_count FROM silver GROUP BY 1
"""

USER_STATS = f"""
WITH {SILVER_CTE} SELECT user_id, {RATING_STATS_AGGREGATES} FROM silver GROUP BY 1
"""

TOP_USER_STATS = f"""
SELECT row_number() OVER (ORDER BY total_ratings DESC, user_id)::INT AS place, *
FROM ({USER_STATS}) QUALIFY place <= 10
"""

MOVIE_PROFILE = """
WITH audience AS (
    SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS raters,
           avg(rating) FILTER (isfinite(rating)) AS avg_rating
    FROM ratings GROUP BY 1),
uses AS (
    SELECT movie_id, lower(trim(tag, ' ')) AS word, count(*) AS n FROM movie_tags
    WHERE word <> '' GROUP BY 1, 2),
tagging AS (
    SELECT movie_id, count(*) AS words, first(word ORDER BY n DESC, word) AS top_tag
    FROM uses GROUP BY 1)
SELECT movie_id, title, coalesce(n, 0) AS rating_rows, coalesce(raters, 0) AS rater_count,
       avg_rating, coalesce(words, 0) AS tag_count, top_tag
FROM movies LEFT JOIN audience USING (movie_id) LEFT JOIN tagging USING (movie_id)
"""

DASHBOARD_PANELS = f"""
WITH {SILVER_CTE}, candidates AS ({score_pairs_sql(first_500_unseen("(SELECT 1 AS user_id)"))}),
served AS ({top_ten("candidates WHERE prediction IS NOT NULL")})
SELECT 'ratings' AS panel, rating::VARCHAR AS subject, NULL::VARCHAR AS label,
       count(*)::DOUBLE AS amount
FROM silver WHERE isfinite(rating) GROUP BY rating
UNION ALL (SELECT 'users', user_id::VARCHAR, NULL, count(*) FROM silver GROUP BY user_id
           ORDER BY count(*) DESC, user_id LIMIT 10)
UNION ALL SELECT 'runs', run_id, 'rank=' || factor_rank || chr(10) || 'reg=' || reg_param, rmse
FROM training_runs WHERE run_name <> 'als_best_model' AND isfinite(rmse)
    AND factor_rank IS NOT NULL AND reg_param IS NOT NULL
UNION ALL SELECT 'movies', movie_id::VARCHAR, title[1:30], prediction
FROM served JOIN movies USING (movie_id)
"""
