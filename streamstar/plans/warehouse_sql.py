"""SQL statements of the warehouse tables and reports, for DuckDB.

They state, over the raw input tables registered as views under their own
names (``stream_rows``, ``game_catalog``, ...), what each warehouse job
returns. The tests run them in DuckDB and compare with the Spark plans, which
are written independently. Explicit ``NULLS FIRST``/``LAST`` and casts keep
DuckDB's defaults (NULLs last, HUGEINT sums) from differing from Spark's.
"""

# Common table expressions: staging, the four warehouse tables and helpers.
WAREHOUSE_CTES = r"""
WITH staging AS (
  SELECT * FROM stream_rows
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(stream_time,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
         THEN try_strptime(substr(stream_time, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time_id
  FROM staging
),
broadcasters AS (
  SELECT broadcaster_id, broadcaster_name, broadcaster_followers,
    CASE WHEN broadcaster_language = '-1' THEN NULL ELSE lower(broadcaster_language) END
      AS broadcaster_language,
    (partner_status IS DISTINCT FROM '-1') AS partner_status
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY broadcaster_id
      ORDER BY broadcaster_followers DESC NULLS FIRST, partner_status DESC NULLS FIRST,
               broadcaster_name ASC NULLS LAST, broadcaster_language ASC NULLS LAST) AS rn
    FROM staging
    WHERE broadcaster_id IS NOT NULL AND broadcaster_name IS NOT NULL
  ) WHERE rn = 1
),
time_dim AS (
  SELECT time_id,
    CAST(hour(time_id) AS INTEGER) AS hour,
    CAST(day(time_id) AS INTEGER) AS day,
    CAST(weekofyear(time_id) AS INTEGER) AS week,
    CAST(month(time_id) AS INTEGER) AS month,
    CAST(year(time_id) AS INTEGER) AS year,
    CAST(dayofweek(time_id) AS INTEGER) AS weekday
  FROM (SELECT DISTINCT time_id FROM parsed WHERE time_id IS NOT NULL)
),
usable AS (
  SELECT * FROM staging WHERE game_title IS NOT NULL AND game_title <> '-1'
),
titles AS (
  SELECT DISTINCT game_title,
    regexp_replace(regexp_replace(lower(game_title), '[ .,;:/]+', '+', 'g'), '^\++|\++$', '', 'g')
      AS match_key
  FROM usable
),
catalog_keyed AS (
  SELECT *,
    regexp_replace(regexp_replace(lower(name), '[ .,;:/]+', '+', 'g'), '^\++|\++$', '', 'g')
      AS match_key
  FROM game_catalog WHERE name IS NOT NULL
),
catalog_hit AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY match_key ORDER BY ratings_count DESC NULLS LAST, id ASC) AS rn
    FROM catalog_keyed
  ) WHERE rn = 1
),
title_hit AS (
  SELECT t.game_title, c.id, c.slug, c.released, c.rating, c.ratings_count
  FROM titles t JOIN catalog_hit c ON c.match_key = t.match_key
  WHERE c.slug IS NOT NULL
),
games AS (
  SELECT game_id, game_slug, game_title, release_date, rating, rating_count FROM (
    SELECT CAST(id AS VARCHAR) AS game_id, slug AS game_slug, game_title,
      released AS release_date, CAST(rating AS DECIMAL(10,4)) AS rating,
      CAST(ratings_count AS INTEGER) AS rating_count,
      row_number() OVER (PARTITION BY id ORDER BY game_title DESC) AS rn
    FROM title_hit
  ) WHERE rn = 1
),
qualifying AS (
  SELECT stream_id, views, time_id, game_title, broadcaster_id, broadcaster_name,
    delay_setting, playback_bitrate, source_resolution
  FROM parsed
  WHERE stream_id IS NOT NULL AND broadcaster_id IS NOT NULL AND broadcaster_name IS NOT NULL
    AND game_title IS NOT NULL AND game_title <> '-1' AND time_id IS NOT NULL
),
best_stream AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY stream_id
      ORDER BY views DESC NULLS FIRST, time_id ASC NULLS LAST, game_title ASC NULLS LAST,
               broadcaster_id ASC NULLS LAST, delay_setting ASC NULLS LAST,
               playback_bitrate ASC NULLS LAST, source_resolution ASC NULLS LAST) AS rn
    FROM qualifying
  ) WHERE rn = 1
),
streams AS (
  SELECT b.stream_id, b.broadcaster_id, g.game_id, b.time_id, b.views, b.delay_setting,
    b.playback_bitrate, b.source_resolution
  FROM best_stream b
  JOIN (SELECT game_title, min(game_id) AS game_id FROM games GROUP BY game_title) g
    ON g.game_title = b.game_title
)
"""

DIM_BROADCASTERS_SQL = WAREHOUSE_CTES + "SELECT * FROM broadcasters"
DIM_TIME_SQL = WAREHOUSE_CTES + "SELECT * FROM time_dim"
DIM_GAMES_FROM_CATALOG_SQL = WAREHOUSE_CTES + "SELECT * FROM games"
FACT_STREAMS_SQL = WAREHOUSE_CTES + "SELECT * FROM streams"

TOP_BROADCASTERS_SQL = WAREHOUSE_CTES + """
SELECT b.broadcaster_name, t.year, t.month, CAST(sum(s.views) AS BIGINT) AS views
FROM streams s JOIN broadcasters b USING (broadcaster_id) JOIN time_dim t USING (time_id)
GROUP BY b.broadcaster_name, t.year, t.month
ORDER BY views DESC NULLS FIRST, broadcaster_name, year, month
LIMIT 10
"""

TOP_GAMES_SQL = WAREHOUSE_CTES + """
SELECT g.game_title, t.year, t.month, CAST(count(s.stream_id) AS BIGINT) AS streams
FROM streams s JOIN games g USING (game_id) JOIN time_dim t USING (time_id)
GROUP BY g.game_title, t.year, t.month
ORDER BY streams DESC, game_title, year, month
LIMIT 10
"""

TOP_BROADCASTERS_BY_DAY_SQL = WAREHOUSE_CTES + """
SELECT day, CAST(rank AS INTEGER) AS rank, broadcaster_name, views FROM (
  SELECT day, broadcaster_name, views,
    row_number() OVER (PARTITION BY day ORDER BY views DESC NULLS FIRST, broadcaster_name) AS rank
  FROM (
    SELECT CAST(t.time_id AS DATE) AS day, b.broadcaster_name, CAST(sum(s.views) AS BIGINT) AS views
    FROM streams s JOIN broadcasters b USING (broadcaster_id) JOIN time_dim t USING (time_id)
    GROUP BY 1, 2
  )
) WHERE rank <= 10
"""

TOP_BROADCASTERS_IN_MONTH_SQL = WAREHOUSE_CTES + """
SELECT b.broadcaster_name, CAST(sum(s.views) AS BIGINT) AS views
FROM streams s JOIN broadcasters b USING (broadcaster_id) JOIN time_dim t USING (time_id)
WHERE t.year = 2015 AND t.month = 2
GROUP BY b.broadcaster_name
ORDER BY views DESC NULLS FIRST, broadcaster_name
LIMIT 10
"""

TOP_GAMES_IN_MONTH_SQL = WAREHOUSE_CTES + """
SELECT g.game_title, CAST(count(*) AS BIGINT) AS streams
FROM streams s JOIN games g USING (game_id) JOIN time_dim t USING (time_id)
WHERE t.year = 2015 AND t.month = 2
GROUP BY g.game_title
ORDER BY streams DESC, game_title
LIMIT 10
"""

STREAMS_BY_WEEKDAY_HOUR_SQL = WAREHOUSE_CTES + """
SELECT t.weekday, t.hour, CAST(count(*) AS BIGINT) AS n_streams,
  CAST(sum(s.views) AS BIGINT) AS total_views
FROM streams s JOIN time_dim t USING (time_id)
GROUP BY t.weekday, t.hour
"""

VIEWS_BY_LANGUAGE_SQL = WAREHOUSE_CTES + """
SELECT b.broadcaster_language, CAST(count(*) AS BIGINT) AS n_streams,
  CAST(count(DISTINCT s.broadcaster_id) AS BIGINT) AS n_broadcasters,
  CAST(sum(s.views) AS BIGINT) AS total_views
FROM streams s JOIN broadcasters b USING (broadcaster_id)
GROUP BY b.broadcaster_language
"""

GAME_PERIOD_MEASURES_SQL = WAREHOUSE_CTES + """
, joined AS (
  SELECT g.game_title, CAST(t.time_id AS DATE) AS day, s.stream_id, s.views,
    s.broadcaster_id, b.broadcaster_followers
  FROM streams s JOIN games g USING (game_id) JOIN broadcasters b USING (broadcaster_id)
    JOIN time_dim t USING (time_id)
  WHERE t.time_id >= TIMESTAMP '2015-02-01 00:00:00' AND t.time_id < TIMESTAMP '2015-02-15 00:00:00'
),
per_stream AS (
  SELECT game_title, day, CAST(count(*) AS BIGINT) AS n_streams,
    CAST(sum(views) AS BIGINT) AS sum_views, CAST(avg(views) AS DOUBLE) AS avg_views
  FROM joined GROUP BY game_title, day
),
per_channel AS (
  SELECT game_title, day, CAST(sum(broadcaster_followers) AS BIGINT) AS sum_followers,
    CAST(avg(broadcaster_followers) AS DOUBLE) AS avg_followers
  FROM (SELECT DISTINCT game_title, day, broadcaster_id, broadcaster_followers FROM joined)
  GROUP BY game_title, day
)
SELECT p.game_title, p.day, p.n_streams, p.sum_views, p.avg_views, c.sum_followers, c.avg_followers
FROM per_stream p JOIN per_channel c USING (game_title, day)
"""

BROADCASTER_PERIOD_MEASURES_SQL = WAREHOUSE_CTES + """
SELECT s.broadcaster_id, CAST(t.time_id AS DATE) AS day, b.broadcaster_name,
  b.broadcaster_followers, CAST(count(*) AS BIGINT) AS n_streams,
  CAST(sum(s.views) AS BIGINT) AS sum_views, CAST(avg(s.views) AS DOUBLE) AS avg_views
FROM streams s JOIN broadcasters b USING (broadcaster_id) JOIN time_dim t USING (time_id)
WHERE t.time_id >= TIMESTAMP '2015-02-01 00:00:00' AND t.time_id < TIMESTAMP '2015-02-15 00:00:00'
GROUP BY s.broadcaster_id, CAST(t.time_id AS DATE), b.broadcaster_name, b.broadcaster_followers
"""

PARTNER_PROSPECTS_SQL = WAREHOUSE_CTES + """
SELECT partner_status, CAST(rank AS INTEGER) AS rank, broadcaster_id, broadcaster_name,
  total_views, broadcaster_followers FROM (
  SELECT b.partner_status, b.broadcaster_id, b.broadcaster_name, v.total_views,
    b.broadcaster_followers,
    row_number() OVER (PARTITION BY b.partner_status
      ORDER BY v.total_views DESC NULLS LAST, b.broadcaster_followers DESC NULLS LAST,
               b.broadcaster_id ASC) AS rank
  FROM broadcasters b
  LEFT JOIN (SELECT broadcaster_id, CAST(sum(views) AS BIGINT) AS total_views
             FROM streams GROUP BY broadcaster_id) v USING (broadcaster_id)
) WHERE rank <= 10
"""

_TRENDS_BY_LIST = """
, per_value AS (
  SELECT DISTINCT s.stream_id, s.views, s.game_id, v.value
  FROM streams s
  JOIN (SELECT CAST(id AS VARCHAR) AS game_id,
          CASE WHEN len({col}) > 0 THEN {col} ELSE [NULL::VARCHAR] END AS vals
        FROM game_catalog) c USING (game_id)
  CROSS JOIN unnest(c.vals) AS v(value)
)
SELECT value AS {out}, CAST(count(*) AS BIGINT) AS n_streams,
  CAST(sum(views) AS BIGINT) AS total_views, CAST(count(DISTINCT game_id) AS BIGINT) AS n_games
FROM per_value GROUP BY value
"""

GAME_TRENDS_BY_GENRE_SQL = WAREHOUSE_CTES + _TRENDS_BY_LIST.format(col="genres", out="genre")
GAME_TRENDS_BY_PUBLISHER_SQL = WAREHOUSE_CTES + _TRENDS_BY_LIST.format(col="publishers", out="publisher")

GAME_TRENDS_BY_RELEASE_YEAR_SQL = WAREHOUSE_CTES + """
SELECT CAST(year(g.release_date) AS INTEGER) AS release_year, CAST(count(*) AS BIGINT) AS n_streams,
  CAST(sum(s.views) AS BIGINT) AS total_views, CAST(count(DISTINCT s.game_id) AS BIGINT) AS n_games
FROM streams s JOIN games g USING (game_id)
GROUP BY 1
"""

DISTINCT_TITLES_SQL = WAREHOUSE_CTES + """
SELECT game_title, CAST(count(*) AS BIGINT) AS n_rows FROM usable GROUP BY game_title
"""

TITLE_SEARCH_KEYS_SQL = WAREHOUSE_CTES + """
SELECT game_title, regexp_replace(lower(game_title), '[ .,;:/]+', '+', 'g') AS search_key
FROM titles
"""

TITLE_TO_GAME_MAP_SQL = WAREHOUSE_CTES + """
SELECT game_title, CAST(id AS VARCHAR) AS game_id FROM title_hit
"""

UNMATCHED_TITLES_SQL = WAREHOUSE_CTES + """
SELECT t.game_title, t.match_key AS search_key, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT u.stream_id) AS BIGINT) AS n_streams
FROM titles t JOIN usable u USING (game_title)
WHERE t.game_title NOT IN (SELECT game_title FROM title_hit)
GROUP BY t.game_title, t.match_key
"""

UNPARSABLE_STREAM_TIMES_SQL = WAREHOUSE_CTES + """
SELECT stream_time, CAST(count(*) AS BIGINT) AS n_rows
FROM parsed WHERE stream_time IS NOT NULL AND time_id IS NULL
GROUP BY stream_time
"""

DROPPED_ROWS_REPORT_SQL = WAREHOUSE_CTES + """
SELECT reason, CAST(count(*) AS BIGINT) AS n_rows FROM (
  SELECT CASE
    WHEN stream_id IS NULL THEN 'no_stream_id'
    WHEN game_title IS NULL OR game_title = '-1' THEN 'no_title'
    WHEN broadcaster_id IS NULL OR broadcaster_name IS NULL THEN 'no_broadcaster'
    WHEN time_id IS NULL THEN 'no_time' END AS reason
  FROM parsed
) WHERE reason IS NOT NULL GROUP BY reason
"""

LOST_STREAMS_REPORT_SQL = WAREHOUSE_CTES + """
SELECT b.stream_id, b.game_title,
  CASE WHEN EXISTS (SELECT 1 FROM title_hit h JOIN games g ON g.game_id = CAST(h.id AS VARCHAR)
                    WHERE h.game_title = b.game_title)
       THEN 'other_spelling' ELSE 'no_game' END AS reason
FROM best_stream b
WHERE b.game_title NOT IN (SELECT game_title FROM games)
"""

REDELIVERED_FILES_SQL = r"""
WITH files AS (
  SELECT source_file, count(*) AS n_rows FROM stream_rows GROUP BY source_file
),
rowsets AS (
  SELECT source_file, list(r ORDER BY r) AS content FROM (
    SELECT source_file, to_json(struct_pack(stream_id, views, stream_time, game_title,
      broadcaster_id, broadcaster_name, delay_setting, broadcaster_followers, partner_status,
      broadcaster_language, broadcaster_total_views, stream_language, broadcaster_created_time,
      playback_bitrate, source_resolution, empty_col))::VARCHAR AS r
    FROM stream_rows
  ) GROUP BY source_file
)
SELECT a.source_file, min(b.source_file) AS copy_of, CAST(f.n_rows AS BIGINT) AS n_rows
FROM rowsets a JOIN rowsets b ON a.content = b.content AND a.source_file <> b.source_file
JOIN files f ON f.source_file = a.source_file
GROUP BY a.source_file, f.n_rows
"""

BROADCASTER_RENAMES_SQL = """
SELECT broadcaster_id, list_sort(list(DISTINCT broadcaster_name)) AS names,
  CAST(count(DISTINCT broadcaster_name) AS INTEGER) AS n_names
FROM stream_rows WHERE broadcaster_id IS NOT NULL AND broadcaster_name IS NOT NULL
GROUP BY broadcaster_id HAVING count(DISTINCT broadcaster_name) >= 2
"""

NAMESAKE_BROADCASTERS_SQL = """
SELECT broadcaster_name, list_sort(list(DISTINCT broadcaster_id)) AS ids,
  CAST(count(DISTINCT broadcaster_id) AS INTEGER) AS n_ids
FROM stream_rows WHERE broadcaster_id IS NOT NULL AND broadcaster_name IS NOT NULL
GROUP BY broadcaster_name HAVING count(DISTINCT broadcaster_id) >= 2
"""

GAME_SWITCHES_SQL = """
SELECT stream_id, list_sort(list(DISTINCT game_title)) AS titles,
  CAST(count(DISTINCT game_title) AS INTEGER) AS n_titles
FROM stream_rows WHERE stream_id IS NOT NULL AND game_title IS NOT NULL AND game_title <> '-1'
GROUP BY stream_id HAVING count(DISTINCT game_title) >= 2
"""

TITLE_SPELLING_VARIANTS_SQL = WAREHOUSE_CTES + """
SELECT CAST(h.id AS VARCHAR) AS game_id, h.game_title, CAST(count(*) AS BIGINT) AS n_rows,
  (h.game_title = g.game_title) AS is_stored
FROM title_hit h JOIN usable u ON u.game_title = h.game_title
JOIN games g ON g.game_id = CAST(h.id AS VARCHAR)
GROUP BY h.id, h.game_title, g.game_title
"""
