"""DuckDB reference queries for some of the corpus reports, over ``documents`` and ``benchmark``.

The queries favour readability over speed: they enumerate every window and are meant for small data.
"""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWER = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_TRIMMED = "trim(line, ' ' || chr(9) || chr(13))"
_NOT_WHITESPACE = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _word_windows_sql(table: str, key: str, text: str, pattern: str, size: int) -> str:
    """Build a query that returns a sliding window of up to ``size`` words for each ``word``.

    ``place`` is the word's position, ``n`` the text's word count and ``run`` the window it starts.
    """
    return f"""SELECT *, string_agg(word, ' ') OVER (PARTITION BY {key} ORDER BY place
            ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING) AS run
    FROM (SELECT {key}, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS n
          FROM (SELECT {key}, regexp_extract_all({text}, {pattern}) AS w FROM {table}))"""


LINE_DEDUP = f"""
WITH lines AS (
    SELECT doc_id, unnest(l) AS line, generate_subscripts(l, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS l FROM documents WHERE text <> '')),
removed AS (
    SELECT doc_id, place, true AS is_removed FROM lines WHERE {_TRIMMED} <> ''
    QUALIFY row_number() OVER (PARTITION BY {_TRIMMED} ORDER BY doc_id, place) > 1)
SELECT doc_id, count(line) AS n_lines, count(is_removed) AS n_removed,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_removed IS NULL), '')
           AS kept_text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place) GROUP BY 1
"""

DECONTAMINATION = f"""
WITH words AS ({_word_windows_sql("documents", "doc_id", _LOWER, _ALPHANUMERIC, 13)}),
passages AS (
    SELECT item_id::VARCHAR AS item, word, run, least(n, 13) AS size
    FROM ({_word_windows_sql("benchmark", "item_id", _LOWER, _ALPHANUMERIC, 13)})
    WHERE place <= greatest(n - 12, 1)),
found AS (
    SELECT doc_id, item, place, size FROM words JOIN passages USING (run) WHERE size = 13
    UNION ALL
    SELECT doc_id, item, place, size FROM words JOIN passages USING (word)
    WHERE size < 13 AND starts_with(words.run || ' ', passages.run || ' ')),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_words, count(DISTINCT item) AS item_count,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + size)) AS hit FROM found) GROUP BY 1)
SELECT doc_id, len(regexp_extract_all({_LOWER}, {_ALPHANUMERIC})) AS n_words,
       coalesce(hit_words, 0) AS n_hit, coalesce(item_count, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM documents LEFT JOIN hits USING (doc_id)
"""

SUBSTRING_DEDUP = f"""
WITH words AS ({_word_windows_sql("documents", "doc_id", _TEXT, _NOT_WHITESPACE, 20)}),
starts AS (
    SELECT doc_id, place, word,
           place <= n - 19 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
               AS is_repeat
    FROM words),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed
    FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY 1
"""

MINHASH_DEDUP = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, run
    FROM ({_word_windows_sql("documents", "doc_id", _LOWER, _NOT_WHITESPACE, 4)})
    WHERE place <= greatest(n - 3, 1)),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY 1),
links AS (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (run) GROUP BY 1, 2)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON member = one)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(member) AS component_id,
       doc_id = component_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY 1
"""
