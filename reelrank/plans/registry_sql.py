"""DuckDB SQL reference queries for the registry jobs."""

from reelrank.plans.shared_sql import (
    ALIASES_CTE,
    PRODUCTION_VERSION,
    UPDATES_CTE,
    score_pairs_sql,
)

_LATEST_REGISTERED = """(SELECT max(model_version::BIGINT) FROM model_versions
    WHERE model_name = 'recommender')"""

_PAIRS = "(SELECT DISTINCT user_id, movie_id FROM rating_updates)"

RUN_LEADERBOARD = """
SELECT run_id, experiment, 'rank=' || factor_rank || chr(10) || 'reg=' || reg_param AS label,
       rmse, rmse = min(rmse) OVER (PARTITION BY experiment) AS is_best
FROM training_runs WHERE run_name <> 'als_best_model' AND isfinite(rmse) AND label IS NOT NULL
"""

BEST_RUN_PER_SEARCH = """
SELECT search_id, run_id, factor_rank, reg_param, rmse, run_count
FROM (SELECT *, count(*) OVER (PARTITION BY search_id) AS run_count FROM training_runs)
WHERE search_id IS NOT NULL AND isfinite(rmse)
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY rmse, run_seq NULLS LAST, run_id) = 1
"""

LATEST_VERSIONS = f"""
WITH {ALIASES_CTE},
newest AS (
    SELECT model_name, run_id, model_version::BIGINT AS latest_version,
           count(*) OVER (PARTITION BY model_name) AS version_count
    FROM model_versions QUALIFY latest_version = max(latest_version) OVER (PARTITION BY model_name))
SELECT model_name, version_count, latest_version,
       CASE WHEN isfinite(rmse) THEN rmse END AS latest_rmse, model_version AS production_version,
       coalesce(model_version = latest_version, false) AS is_current
FROM newest LEFT JOIN training_runs USING (run_id)
LEFT JOIN (SELECT * FROM aliases WHERE alias_name = 'Production') USING (model_name)
"""

SAVE_MODEL_VERSION = f"""
WITH vectors AS (
    SELECT 'user' AS kind, user_id AS entity_id, model_version, features FROM user_factors
    UNION ALL SELECT 'movie', movie_id, model_version, features FROM movie_factors)
SELECT kind, entity_id,
       greatest((SELECT max(model_version) FROM vectors), {_LATEST_REGISTERED}) + 1
           AS model_version,
       features
FROM vectors v WHERE v.model_version = (SELECT min(model_version) FROM movie_factors)
"""

PROMOTE_LATEST_VERSION = f"""
SELECT user_id, movie_id, {_LATEST_REGISTERED} AS model_version, prediction
FROM ({score_pairs_sql(_PAIRS, _LATEST_REGISTERED)}) WHERE prediction IS NOT NULL
"""

PROMOTE_IF_BETTER = f"""
WITH {ALIASES_CTE}, {UPDATES_CTE},
errors AS (
    SELECT {PRODUCTION_VERSION} AS current_version, {_LATEST_REGISTERED} AS latest_version,
           count(*) AS compared_rows,
           sqrt(avg((a.prediction - a.rating) ** 2)) AS current_rmse,
           sqrt(avg((b.prediction - a.rating) ** 2)) AS latest_rmse
    FROM ({score_pairs_sql("updates", PRODUCTION_VERSION)}) a
    JOIN ({score_pairs_sql("updates", _LATEST_REGISTERED)}) b USING (update_id)
    WHERE isfinite(a.rating) AND a.prediction IS NOT NULL AND b.prediction IS NOT NULL)
SELECT *, CASE WHEN latest_rmse < current_rmse OR current_version IS NULL
               THEN latest_version ELSE current_version END AS production_version
FROM errors
"""

SCORE_BY_ALIAS = f"""
WITH {ALIASES_CTE},
selectors AS (
    SELECT '@' || alias_name AS model_ref, model_version FROM aliases
    WHERE model_name = 'recommender'
    UNION ALL SELECT min(model_version)::VARCHAR, min(model_version) FROM movie_factors),
wanted AS (
    SELECT *, unnest((SELECT list(selectors) FROM selectors), recursive := true) FROM {_PAIRS})
SELECT model_ref, user_id, movie_id, model_version, prediction
FROM ({score_pairs_sql("wanted", "model_version")}) WHERE prediction IS NOT NULL
"""
