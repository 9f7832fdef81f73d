"""DuckDB SQL reference queries for the ingestion jobs."""

from reelrank.plans.shared_sql import CSV_LINES_CTE, is_empty_or_int64

_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"

INFER_CSV_SCHEMA = f"""
WITH {CSV_LINES_CTE},
headers AS (SELECT file_name, line_text, f FROM lines WHERE line_no = 1 AND f IS NOT NULL),
names AS (
    SELECT file_name, generate_subscripts(f, 1)::INT AS column_no, unnest(f) AS column_name
    FROM headers),
fields AS (
    SELECT file_name, generate_subscripts(l.f, 1) AS column_no, nullif(unnest(l.f), '') AS v
    FROM lines l JOIN headers h USING (file_name)
    WHERE l.line_text <> h.line_text AND len(l.f) = len(h.f))
SELECT file_name, column_no, column_name,
       CASE WHEN bool_and(regexp_full_match(v, '-?[0-9]+'))
                 AND count(TRY_CAST(v AS INT)) = count(v) THEN 'int'
            WHEN bool_and(regexp_full_match(v, '-?[0-9]+'))
                 AND count(TRY_CAST(v AS BIGINT)) = count(v) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '{_DECIMAL_PATTERN}')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(v) AS filled_count
FROM names LEFT JOIN fields USING (file_name, column_no) GROUP BY 1, 2, 3
"""

INGEST_RATING_FILES = f"""
WITH {CSV_LINES_CTE},
judged AS (
    SELECT *, CASE
        WHEN f IS NULL OR len(f) <> 4 THEN 'bad_shape'
        WHEN NOT ({is_empty_or_int64("f[1]")} AND {is_empty_or_int64("f[2]")}
                  AND regexp_full_match(f[3], '({_DECIMAL_PATTERN})?')
                  AND {is_empty_or_int64("f[4]")}) THEN 'bad_value' END AS reject_reason,
        CASE WHEN reject_reason IS NULL THEN f END AS good
    FROM lines
    WHERE starts_with(file_name, 'ratings_') AND line_text <> 'userId,movieId,rating,timestamp')
SELECT file_name, line_no, nullif(good[1], '')::BIGINT AS user_id,
       nullif(good[2], '')::BIGINT AS movie_id, nullif(good[3], '')::DOUBLE AS rating,
       nullif(good[4], '')::BIGINT AS epoch_s, reject_reason
FROM judged
"""

INGEST_INFERRED_FILES = f"""
WITH {CSV_LINES_CTE},
files AS (
    SELECT file_name, max(line_text) FILTER (line_no = 1) AS header, CASE
        WHEN starts_with(file_name, 'ratings_') THEN [2, 2, 3, 2]
        WHEN starts_with(file_name, 'movies_') THEN [2, 4, 4]
        WHEN starts_with(file_name, 'tags_') THEN [2, 2, 4, 2] END AS allowed
    FROM landing_lines GROUP BY 1 HAVING allowed IS NOT NULL),
data AS (
    SELECT file_name, f, coalesce(len(f) = len(allowed), false) AS is_record
    FROM lines JOIN files USING (file_name) WHERE line_text IS DISTINCT FROM header),
fields AS (
    SELECT file_name, generate_subscripts(f, 1) AS i, unnest(f) AS v FROM data WHERE is_record),
needs AS (
    SELECT file_name, i, widest, count(v) AS records, count(*) FILTER (v = '') AS nulls,
           max(CASE WHEN coalesce(v, '') = '' THEN 1 WHEN {is_empty_or_int64("v")} THEN 2
                    WHEN regexp_full_match(v, '{_DECIMAL_PATTERN}') THEN 3 ELSE 4 END) AS needed
    FROM (SELECT file_name, generate_subscripts(allowed, 1) AS i, unnest(allowed) AS widest
          FROM files)
    LEFT JOIN fields USING (file_name, i) GROUP BY 1, 2, 3)
SELECT file_name, list(['void', 'bigint', 'double', 'string'][needed] ORDER BY i) AS inferred_types,
       bool_and(needed <= widest) AS is_loaded,
       CASE WHEN is_loaded THEN max(records) ELSE 0 END AS loaded_rows,
       CASE WHEN is_loaded THEN sum(nulls) ELSE 0 END::BIGINT AS null_cells,
       (SELECT count(*) FROM data WHERE file_name = needs.file_name AND NOT is_record) AS bad_lines
FROM needs GROUP BY 1
"""

MERGE_CATALOG_FILES = f"""
WITH {CSV_LINES_CTE},
delivered AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS movie_id, nullif(f[2], '') AS title,
           nullif(f[3], '') AS genres
    FROM lines WHERE starts_with(file_name, 'movies_') AND len(f) = 3 AND f[1] <> ''
        AND {is_empty_or_int64("f[1]")}
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT d.*, CASE WHEN m.movie_id IS NULL THEN 'inserted'
                 WHEN d.title IS DISTINCT FROM m.title OR d.genres IS DISTINCT FROM m.genres
                 THEN 'updated' ELSE 'kept' END AS outcome
FROM delivered d LEFT JOIN movies m ON d.movie_id = m.movie_id
UNION ALL SELECT *, 'kept' FROM movies ANTI JOIN delivered USING (movie_id)
"""

UPSERT_LATEST_RATINGS = """
WITH usable AS (
    SELECT * FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM rating_updates)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating))
SELECT user_id, movie_id, rating, epoch_s, update_id,
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN bool_or(update_id IS NULL) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM usable
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
    ORDER BY epoch_s DESC NULLS LAST, update_id DESC NULLS LAST, rating DESC) = 1
"""
