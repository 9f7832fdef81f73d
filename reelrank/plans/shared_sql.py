"""DuckDB SQL fragments shared by the jobs' reference queries.

The queries favour readability over speed: they define a job's expected output on small datasets.
"""

NEWEST_VERSION = "(SELECT max(model_version) FROM movie_factors)"

IS_TRAIN = "('0x' || md5('42:' || user_id || ':' || movie_id)[1:8])::BIGINT % 100 < 80"

PREDICTION = "round(list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[]), 6)"

RATED_AT = "make_timestamp(epoch_s * 1000000)"

RATING_STATS_AGGREGATES = """count(*) AS total_ratings,
       avg(rating) FILTER (isfinite(rating)) AS avg_rating,
       stddev_samp(rating) FILTER (isfinite(rating)) AS std_rating"""


def cold_start_filter(table: str) -> str:
    return f"""SELECT * FROM {table}
    WHERE user_id IN (SELECT user_id FROM {table} GROUP BY 1 HAVING count(*) >= 5)
      AND movie_id IN (SELECT movie_id FROM {table} GROUP BY 1 HAVING count(*) >= 10)"""


def score_pairs_sql(table: str, version: str = NEWEST_VERSION) -> str:
    """Build a query that scores each row of ``table`` (alias ``t``); cold-start pairs get null."""
    return f"""SELECT t.* EXCLUDE (chosen), {PREDICTION} AS prediction
    FROM (SELECT *, {version} AS chosen FROM {table}) t
    LEFT JOIN user_factors u ON u.user_id = t.user_id AND u.model_version = chosen
    LEFT JOIN movie_factors m ON m.movie_id = t.movie_id AND m.model_version = chosen"""


def top_ten(
    table: str, key: str = "user_id", order: str = "prediction DESC, movie_id"
) -> str:
    return f"""SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order})::INT AS place
    FROM {table} QUALIFY place <= 10"""


def unseen_scores(version: str = NEWEST_VERSION) -> str:
    """Build a subquery that scores every catalog movie each user has not rated in silver."""
    return f"""(SELECT user_id, movie_id, {PREDICTION} AS prediction
    FROM user_factors u JOIN movie_factors m USING (model_version)
    SEMI JOIN movies USING (movie_id) ANTI JOIN silver USING (user_id, movie_id)
    WHERE model_version = {version})"""


def first_500_unseen(users: str) -> str:
    return f"""(SELECT user_id, movie_id,
           row_number() OVER (PARTITION BY user_id ORDER BY movie_id) AS turn
    FROM (SELECT user_id, unnest((SELECT list(movie_id) FROM movies)) AS movie_id FROM {users})
    ANTI JOIN silver USING (user_id, movie_id) QUALIFY turn <= 500)"""


def _extract_json_array(key: str) -> str:
    return f"""CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body, '$.{key}') = 'ARRAY' THEN json_extract(body, '$.{key}[*]') END
    END"""


def _parse_id(key: str) -> str:
    expr = f"(record ->> '$.{key}')"
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


SILVER_CTE = f"silver AS ({cold_start_filter('ratings')})"

UPDATES_CTE = "updates AS (SELECT DISTINCT * FROM rating_updates)"

MODEL_USERS = (
    f"(SELECT user_id FROM user_factors WHERE model_version = {NEWEST_VERSION})"
)

TOP_N_CTE = f"lists AS ({top_ten(unseen_scores())})"

CAPPED_TOP_N_CTE = f"""candidates AS ({score_pairs_sql(first_500_unseen(MODEL_USERS))}),
capped AS ({top_ten("candidates WHERE prediction IS NOT NULL")})"""

ALIASES_CTE = """aliases AS (
    SELECT model_name, alias_name, model_version::BIGINT AS model_version FROM alias_changes
    QUALIFY row_number() OVER (
        PARTITION BY model_name, alias_name ORDER BY set_at DESC, change_id DESC) = 1)"""

PRODUCTION_VERSION = """(SELECT model_version FROM aliases
    WHERE model_name = 'recommender' AND alias_name = 'Production')"""

RECORDS_CTE = f"""requests AS (
    SELECT request_id, received_at, {_extract_json_array("dataframe_records")} AS items
    FROM (SELECT DISTINCT * FROM serving_requests)),
records AS (
    SELECT *, {_parse_id("userId")} AS user_id, {_parse_id("movieId")} AS movie_id
    FROM (SELECT request_id, received_at, len(items) AS record_count, unnest(items) AS record,
                 generate_subscripts(items, 1)::INT AS record_no FROM requests))"""

SERVED_CTE = f"""{RECORDS_CTE},
responses AS (
    SELECT request_id, responded_at, http_status, {_extract_json_array("predictions")} AS slots
    FROM (SELECT DISTINCT * FROM serving_responses)),
unpacked AS (
    SELECT request_id, received_at, responded_at, record_no, user_id, movie_id,
           CASE WHEN json_type(slot) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN slot::DOUBLE END AS prediction
    FROM records JOIN (
        SELECT request_id, responded_at, len(slots) AS record_count, unnest(slots) AS slot,
               generate_subscripts(slots, 1) AS record_no FROM responses WHERE http_status = 200
    ) USING (request_id, record_count, record_no)),
served AS (
    SELECT * FROM unpacked
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND prediction IS NOT NULL)"""

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

CSV_LINES_CTE = f"""lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1),
        lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) END AS f
    FROM landing_lines WHERE line_text <> '')"""


def is_empty_or_int64(expr: str) -> str:
    return f"""({expr} = '' OR (regexp_full_match({expr}, '-?[0-9]+')
        AND TRY_CAST({expr} AS BIGINT) IS NOT NULL))"""
