"""DuckDB reference queries for the streaming jobs' output once all input is processed."""

from reelrank.plans.shared_sql import (
    ALIASES_CTE,
    CSV_LINES_CTE,
    PRODUCTION_VERSION,
    RATED_AT,
    RECORDS_CTE,
    SILVER_CTE,
    RATING_STATS_AGGREGATES,
    UPDATES_CTE,
    is_empty_or_int64,
    score_pairs_sql,
)

STREAM_INGEST_UPDATES = f"""
WITH {UPDATES_CTE}
SELECT update_id, user_id, movie_id, rating, {RATED_AT} AS rated_at,
       floor(epoch(received_at))::BIGINT - epoch_s AS delay_s
FROM updates
"""

STREAM_INGEST_TAG_FILES = f"""
WITH {CSV_LINES_CTE}
SELECT file_name, line_no, TRY_CAST(f[1] AS BIGINT) AS user_id,
       TRY_CAST(f[2] AS BIGINT) AS movie_id, nullif(f[3], '') AS tag,
       TRY_CAST(f[4] AS BIGINT) AS epoch_s
FROM lines WHERE starts_with(file_name, 'tags_') AND len(f) = 4
    AND {is_empty_or_int64("f[1]")} AND {is_empty_or_int64("f[2]")} AND {is_empty_or_int64("f[4]")}
"""

STREAM_SILVER = f"""
WITH {SILVER_CTE} SELECT user_id, movie_id, rating, {RATED_AT} AS rated_at FROM silver
"""

STREAM_SCORE_PAIRS = f"""
SELECT update_id, user_id, movie_id, prediction FROM ({score_pairs_sql("rating_updates")})
WHERE prediction IS NOT NULL
"""

STREAM_SCORE_REQUESTS = f"""
WITH {ALIASES_CTE}, {RECORDS_CTE},
answers AS (
    SELECT request_id, list(prediction ORDER BY record_no) AS slots
    FROM ({score_pairs_sql("records", PRODUCTION_VERSION)}) GROUP BY 1)
SELECT request_id, {PRODUCTION_VERSION} AS model_version,
       CASE WHEN items IS NOT NULL THEN coalesce(slots, []) END AS predictions
FROM requests LEFT JOIN answers USING (request_id)
"""

STREAM_USER_STATS = f"""
WITH {UPDATES_CTE}
SELECT user_id, {RATING_STATS_AGGREGATES}, max({RATED_AT}) AS last_rated_at
FROM updates WHERE user_id IS NOT NULL GROUP BY 1
"""

STREAM_DAILY_RMSE = f"""
WITH {UPDATES_CTE}
SELECT {RATED_AT}::DATE AS rated_on, count(prediction) AS scored_count,
       count(*) - count(prediction) AS cold_count, sqrt(avg((prediction - rating) ** 2)) AS rmse
FROM ({score_pairs_sql("updates")}) WHERE isfinite(rating) AND epoch_s IS NOT NULL GROUP BY 1
"""

STREAM_MATCH_RESPONSES = """
SELECT DISTINCT q.request_id, a.request_id IS NOT NULL AS is_answered, http_status,
       (epoch_us(responded_at) - epoch_us(received_at)) // 1000 AS latency_ms
FROM serving_requests q LEFT JOIN serving_responses a ON q.request_id = a.request_id
    AND responded_at BETWEEN received_at AND received_at + INTERVAL 600 SECOND
"""
