"""DuckDB SQL reference queries for the cleaning jobs."""

from reelrank.plans.shared_sql import (
    IS_TRAIN,
    RATED_AT,
    SILVER_CTE,
    UPDATES_CTE,
    cold_start_filter,
)

BUILD_SILVER = f"""
WITH {SILVER_CTE} SELECT user_id, movie_id, rating, {RATED_AT} AS rated_at FROM silver
"""

REFRESH_SILVER = f"""
WITH {SILVER_CTE}, {UPDATES_CTE},
everything AS (
    SELECT *, 'history' AS origin FROM ratings
    UNION ALL SELECT user_id, movie_id, rating, epoch_s, 'update' FROM updates),
gained AS ({cold_start_filter("everything")} EXCEPT ALL SELECT *, 'history' FROM silver)
SELECT user_id, movie_id, rating, {RATED_AT} AS rated_at, origin FROM gained
"""

SILVER_VALIDATION = f"""
WITH {SILVER_CTE},
counts AS (
    SELECT (SELECT count(*) FROM ratings) AS bronze_rows, count(*) AS silver_rows,
           count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS movie_count
    FROM silver)
SELECT bronze_rows, silver_rows, bronze_rows - silver_rows AS removed_rows,
       round_even(removed_rows * 1000 / nullif(bronze_rows, 0), 0) / 10 AS removed_pct,
       user_count, movie_count
FROM counts
"""

ACTIVE_USERS_AND_MOVIES = f"WITH {SILVER_CTE}" + "UNION ALL".join(f"""
SELECT '{kind}' AS kind, {kind}_id AS entity_id, raw_rows, raw_rows >= {minimum} AS is_active,
       coalesce(kept, 0) AS silver_rows
FROM (SELECT {kind}_id, count(*) AS raw_rows FROM ratings WHERE {kind}_id IS NOT NULL GROUP BY 1)
LEFT JOIN (SELECT {kind}_id, count(*) AS kept FROM silver GROUP BY 1) USING ({kind}_id)
""" for kind, minimum in (("user", 5), ("movie", 10)))

THRESHOLD_SWEEP = """
WITH counted AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS user_rows,
           count(*) OVER (PARTITION BY movie_id) AS movie_rows
    FROM ratings QUALIFY user_id IS NOT NULL AND movie_id IS NOT NULL),
grid AS (
    SELECT min_user, unnest([1, 10, 25, 50]) AS min_movie
    FROM (SELECT unnest([1, 5, 10, 20]) AS min_user))
SELECT min_user, min_movie, count(user_id) AS kept_rows, count(DISTINCT user_id) AS user_count,
       count(DISTINCT movie_id) AS movie_count
FROM grid LEFT JOIN counted ON user_rows >= min_user AND movie_rows >= min_movie GROUP BY 1, 2
"""

SPLIT_RATINGS = f"""
WITH {SILVER_CTE}, train AS (SELECT * FROM silver WHERE {IS_TRAIN})
SELECT *, CASE WHEN {IS_TRAIN} THEN 'train' ELSE 'test' END AS split_name,
       user_id NOT IN (SELECT user_id FROM train)
           OR movie_id NOT IN (SELECT movie_id FROM train) AS is_cold
FROM silver
"""

SPLIT_LATEST_PER_USER = f"""
WITH {SILVER_CTE},
numbered AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n, row_number() OVER (PARTITION BY user_id
        ORDER BY epoch_s NULLS FIRST, movie_id, rating NULLS FIRST) AS turn
    FROM silver)
SELECT * EXCLUDE (n, turn), CASE WHEN turn > n - n // 5 THEN 'test' ELSE 'train' END AS split_name
FROM numbered
"""
