"""DuckDB reference queries for the serving jobs."""

from reelrank.plans.shared_sql import (
    CAPPED_TOP_N_CTE,
    RECORDS_CTE,
    SERVED_CTE,
    SILVER_CTE,
    UPDATES_CTE,
    first_500_unseen,
    score_pairs_sql,
    top_ten,
)

RECOMMEND_CAPPED = f"""
WITH {SILVER_CTE}, {CAPPED_TOP_N_CTE}
SELECT user_id, place, movie_id, title, prediction FROM capped JOIN movies USING (movie_id)
"""

SERVE_RECOMMENDATIONS_BATCHED = RECOMMEND_CAPPED

CAP_CANDIDATES = f"""
WITH {SILVER_CTE}
SELECT user_id, movie_id FROM {first_500_unseen("(SELECT DISTINCT user_id FROM silver)")}
"""

PACK_REQUESTS = f"""
WITH {SILVER_CTE}
SELECT user_id, ((turn - 1) // 50 + 1)::INT AS batch_no, count(*)::INT AS record_count,
       min(movie_id) AS first_movie_id, max(movie_id) AS last_movie_id,
       json_object('dataframe_records', list(
           json_object('userId', user_id, 'movieId', movie_id, 'rating', 0::DOUBLE) ORDER BY turn
       ))::VARCHAR AS body
FROM {first_500_unseen("(SELECT DISTINCT user_id FROM silver)")} GROUP BY 1, 2
"""

VALIDATE_REQUESTS = f"""
WITH {RECORDS_CTE}
SELECT request_id, record_no, user_id, movie_id,
       CASE WHEN (record ->> '$.userId') IS NULL THEN 'missing_user'
            WHEN user_id IS NULL THEN 'bad_user'
            WHEN (record ->> '$.movieId') IS NULL THEN 'missing_movie'
            WHEN movie_id IS NULL THEN 'bad_movie' END AS reject_reason
FROM records
UNION ALL SELECT request_id, 0, NULL, NULL, 'bad_body' FROM requests WHERE items IS NULL
"""

SCORE_REQUESTS = f"""
WITH {RECORDS_CTE},
answers AS (
    SELECT request_id, list(prediction ORDER BY record_no) AS slots, count(prediction) AS n
    FROM ({score_pairs_sql("records")}) GROUP BY 1)
SELECT request_id, CASE WHEN items IS NOT NULL THEN coalesce(slots, []) END AS predictions,
       coalesce(n, 0)::INT AS scored_count
FROM requests LEFT JOIN answers USING (request_id)
"""

REPLAY_REQUESTS_AS_OF = f"""
WITH {RECORDS_CTE},
dated AS (
    SELECT *, (SELECT first(model_version::BIGINT ORDER BY set_at DESC, change_id DESC)
               FROM alias_changes WHERE model_name = 'recommender' AND alias_name = 'Production'
                   AND set_at <= received_at) AS model_version
    FROM records)
SELECT request_id, record_no, model_version, prediction FROM ({score_pairs_sql("dated", "model_version")})
"""

UNPACK_RESPONSES = f"""
WITH {SERVED_CTE} SELECT request_id, record_no, user_id, movie_id, prediction FROM unpacked
"""

RECONCILE_RESPONSES = f"""
WITH {SERVED_CTE}
SELECT request_id, http_status, len(items)::INT AS record_count,
       len(slots)::INT AS prediction_count,
       CASE WHEN received_at IS NULL THEN 'no_request'
            WHEN responded_at IS NULL THEN 'no_response'
            WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN items IS NULL THEN 'bad_request'
            WHEN slots IS NULL THEN 'no_predictions'
            WHEN len(items) <> len(slots) THEN 'wrong_length' ELSE 'ok' END AS outcome
FROM requests FULL JOIN responses USING (request_id)
"""

RECOMMEND_FROM_RESPONSES = f"""
WITH {SERVED_CTE},
latest AS (
    SELECT * FROM served JOIN movies USING (movie_id) QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY request_id DESC, record_no DESC) = 1)
SELECT user_id, place, movie_id, title, prediction FROM ({top_ten("latest")})
"""

SERVING_DRIFT = f"""
WITH {SERVED_CTE}, logged AS (SELECT * RENAME (prediction AS answer) FROM served)
SELECT received_at::DATE AS served_on, count(*) AS served_count,
       count(prediction) AS compared_count, avg(prediction - answer) AS mean_gap,
       sqrt(avg((prediction - answer) ** 2)) AS rms_gap
FROM ({score_pairs_sql("logged")}) GROUP BY 1
"""

SERVED_ACCURACY = f"""
WITH {SERVED_CTE}, {UPDATES_CTE}
SELECT update_id, request_id, prediction, rating, abs(prediction - rating) AS abs_error
FROM updates JOIN served USING (user_id, movie_id)
WHERE isfinite(rating) AND responded_at <= updates.received_at
QUALIFY row_number() OVER (
    PARTITION BY update_id ORDER BY responded_at DESC, request_id DESC, record_no DESC) = 1
"""
