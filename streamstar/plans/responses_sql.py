"""SQL statements (DuckDB) of the stored-answer jobs, for comparison in tests."""

from streamstar.plans.warehouse_sql import WAREHOUSE_CTES

# Answers with their outcome, plus typed fields of the first hit.
ANSWER_CTES = r"""
valid AS (
  SELECT title, fetched_at, status,
    CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS body
  FROM search_responses
),
answers AS (
  SELECT title, fetched_at, status, body,
    coalesce(json_type(body) = 'OBJECT'
      AND json_type(body, '$.count') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND json_type(body, '$.results') = 'ARRAY', false) AS readable
  FROM valid
),
outcomes AS (
  SELECT *,
    CASE WHEN status <> 200 THEN 'http_error'
         WHEN NOT readable THEN 'unparsable'
         WHEN CAST(json_extract(body, '$.count') AS DOUBLE) = 0
              OR json_array_length(body, '$.results') = 0 THEN 'empty'
         ELSE 'ok' END AS outcome
  FROM answers
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY fetched_at DESC) AS rn FROM outcomes
  ) WHERE rn = 1
),
first_hit AS (
  SELECT title, CASE WHEN status = 200 AND readable
                       AND CAST(json_extract(body, '$.count') AS DOUBLE) > 0
                       AND json_array_length(body, '$.results') > 0
                     THEN json_extract(body, '$.results[0]') END AS h
  FROM latest
),
first_typed AS (
  SELECT title,
    CASE WHEN json_type(h, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(h, '$.id') AS BIGINT) END AS id,
    CASE WHEN json_type(h, '$.slug') = 'VARCHAR' THEN json_extract_string(h, '$.slug') END AS slug,
    CASE WHEN json_type(h, '$.released') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(h, '$.released'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(json_extract_string(h, '$.released') AS DATE) END AS released,
    CASE WHEN json_type(h, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(CAST(json_extract(h, '$.rating') AS DOUBLE) AS DECIMAL(10,4)) END AS rating,
    CASE WHEN json_type(h, '$.ratings_count') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(h, '$.ratings_count') AS INTEGER) END AS ratings_count
  FROM first_hit
),
hit_per_title AS (
  SELECT * FROM first_typed WHERE id IS NOT NULL AND slug IS NOT NULL
)
"""

SCAN_SEARCH_RESPONSES_SQL = "WITH " + ANSWER_CTES + """
SELECT title, fetched_at, status, outcome,
  CASE WHEN outcome IN ('ok', 'empty') THEN CAST(json_array_length(body, '$.results') AS INTEGER) END
    AS hit_count
FROM outcomes
"""

SEARCH_RESPONSE_HITS_SQL = "WITH " + ANSWER_CTES + r""",
elements AS (
  SELECT title, fetched_at, CAST(g.i + 1 AS INTEGER) AS position,
    json_extract(body, '$.results[' || g.i || ']') AS h
  FROM answers, generate_series(0, CAST(json_array_length(body, '$.results') AS BIGINT) - 1) AS g(i)
  WHERE status = 200 AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
)
SELECT title, fetched_at, position,
  CASE WHEN json_type(h, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(h, '$.id') AS BIGINT) END AS id,
  CASE WHEN json_type(h, '$.slug') = 'VARCHAR' THEN json_extract_string(h, '$.slug') END AS slug,
  CASE WHEN json_type(h, '$.name') = 'VARCHAR' THEN json_extract_string(h, '$.name') END AS name,
  CASE WHEN json_type(h, '$.released') = 'VARCHAR'
            AND regexp_full_match(json_extract_string(h, '$.released'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(json_extract_string(h, '$.released') AS DATE) END AS released,
  CASE WHEN json_type(h, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(CAST(json_extract(h, '$.rating') AS DOUBLE) AS DECIMAL(10,4)) END AS rating,
  CASE WHEN json_type(h, '$.ratings_count') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(h, '$.ratings_count') AS INTEGER) END AS ratings_count
FROM elements
"""

FIRST_HIT_PER_TITLE_SQL = "WITH " + ANSWER_CTES + """
SELECT f.title, CAST(h.id AS VARCHAR) AS game_id, h.slug AS game_slug
FROM (SELECT DISTINCT title FROM search_responses) f
LEFT JOIN hit_per_title h USING (title)
"""

DIM_GAMES_FROM_RESPONSES_SQL = WAREHOUSE_CTES + ", " + ANSWER_CTES + """
SELECT game_id, game_slug, game_title, release_date, rating, rating_count FROM (
  SELECT CAST(h.id AS VARCHAR) AS game_id, h.slug AS game_slug, t.game_title,
    h.released AS release_date, h.rating, h.ratings_count AS rating_count,
    row_number() OVER (PARTITION BY h.id ORDER BY t.game_title DESC) AS rn
  FROM titles t JOIN hit_per_title h ON h.title = t.game_title
) WHERE rn = 1
"""
