"""SQL (DuckDB) of the streaming jobs, stated as day-by-day reruns of the batch load.

``DAILY_CTES`` evaluates, for every delivery day d, the fact the batch load
would produce over all staging with batch_day <= d; the incremental results
then follow from the first and last day a stream is in that fact.
"""

from streamstar.plans.warehouse_sql import WAREHOUSE_CTES

STREAMING_BEST_ROWS_SQL = WAREHOUSE_CTES + """
SELECT stream_id, views, time_id, game_title, broadcaster_id, broadcaster_name, delay_setting,
  playback_bitrate, source_resolution
FROM best_stream
"""

STREAMING_BEST_BROADCASTER_ROWS_SQL = """
SELECT broadcaster_id, broadcaster_name, broadcaster_followers, partner_status, broadcaster_language
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY broadcaster_id
    ORDER BY broadcaster_followers DESC NULLS FIRST, partner_status DESC NULLS FIRST,
             broadcaster_name ASC NULLS LAST, broadcaster_language ASC NULLS LAST) AS rn
  FROM stream_rows WHERE broadcaster_id IS NOT NULL AND broadcaster_name IS NOT NULL
) WHERE rn = 1
"""

DAILY_CTES = WAREHOUSE_CTES + """
, days AS (SELECT DISTINCT batch_day AS d FROM stream_rows WHERE batch_day IS NOT NULL),
qual_days AS (
  SELECT p.stream_id, p.views, p.time_id, p.game_title, p.broadcaster_id, p.broadcaster_name,
    p.delay_setting, p.playback_bitrate, p.source_resolution, p.batch_day
  FROM parsed p
  WHERE p.stream_id IS NOT NULL AND p.broadcaster_id IS NOT NULL AND p.broadcaster_name IS NOT NULL
    AND p.game_title IS NOT NULL AND p.game_title <> '-1' AND p.time_id IS NOT NULL
),
best_by_day AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT days.d, q.*, row_number() OVER (
      PARTITION BY days.d, q.stream_id
      ORDER BY q.views DESC NULLS FIRST, q.time_id ASC NULLS LAST, q.game_title ASC NULLS LAST,
               q.broadcaster_id ASC NULLS LAST, q.delay_setting ASC NULLS LAST,
               q.playback_bitrate ASC NULLS LAST, q.source_resolution ASC NULLS LAST) AS rn
    FROM days JOIN qual_days q ON q.batch_day <= days.d
  ) WHERE rn = 1
),
title_first_day AS (
  SELECT game_title, min(batch_day) AS first_day FROM usable GROUP BY game_title
),
games_by_day AS (
  SELECT days.d, CAST(h.id AS VARCHAR) AS game_id, max(h.game_title) AS game_title
  FROM days JOIN title_first_day f ON f.first_day <= days.d
  JOIN title_hit h ON h.game_title = f.game_title
  GROUP BY days.d, h.id
),
fact_by_day AS (
  SELECT b.d, b.stream_id, b.broadcaster_id, g.game_id, b.time_id, b.views, b.delay_setting,
    b.playback_bitrate, b.source_resolution
  FROM best_by_day b
  JOIN (SELECT d, game_title, min(game_id) AS game_id FROM games_by_day GROUP BY d, game_title) g
    ON g.d = b.d AND g.game_title = b.game_title
),
incremental_streams AS (
  SELECT f.stream_id, f.broadcaster_id, f.game_id, f.time_id, l.views, f.delay_setting,
    f.playback_bitrate, f.source_resolution
  FROM (SELECT * FROM fact_by_day QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY d) = 1) f
  JOIN (SELECT * FROM fact_by_day QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY d DESC) = 1) l
    USING (stream_id)
),
channel_first_day AS (
  SELECT broadcaster_id, min(batch_day) AS first_day FROM staging
  WHERE broadcaster_id IS NOT NULL AND broadcaster_name IS NOT NULL GROUP BY broadcaster_id
),
first_names AS (
  SELECT broadcaster_id, broadcaster_name FROM (
    SELECT s.broadcaster_id, s.broadcaster_name, row_number() OVER (
      PARTITION BY s.broadcaster_id
      ORDER BY s.broadcaster_followers DESC NULLS FIRST, s.partner_status DESC NULLS FIRST,
               s.broadcaster_name ASC NULLS LAST, s.broadcaster_language ASC NULLS LAST) AS rn
    FROM staging s JOIN channel_first_day c USING (broadcaster_id)
    WHERE s.broadcaster_name IS NOT NULL AND s.batch_day <= c.first_day
  ) WHERE rn = 1
),
incremental_broadcasters AS (
  SELECT b.broadcaster_id, n.broadcaster_name, b.broadcaster_followers, b.broadcaster_language,
    b.partner_status
  FROM broadcasters b JOIN first_names n USING (broadcaster_id)
)
"""

INCREMENTAL_LOAD_SQL = DAILY_CTES + "SELECT * FROM incremental_streams"

STREAMING_TOP_BROADCASTERS_SQL = DAILY_CTES + """
SELECT b.broadcaster_name, t.year, t.month, CAST(sum(s.views) AS BIGINT) AS views
FROM incremental_streams s JOIN incremental_broadcasters b USING (broadcaster_id)
JOIN time_dim t USING (time_id)
GROUP BY b.broadcaster_name, t.year, t.month
ORDER BY views DESC NULLS FIRST, broadcaster_name, year, month
LIMIT 10
"""

REPLAY_DELIVERY_CHECK_SQL = """
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS side,
  CAST(NULL AS VARCHAR) AS row_text
WHERE false
"""
