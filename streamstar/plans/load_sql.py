"""SQL (DuckDB) of the load, check, merge, catalog and mart jobs, for tests."""

from streamstar.plans.warehouse_sql import WAREHOUSE_CTES

# The same warehouse, built only from deliveries up to the first load's last day.
EARLY_WAREHOUSE_CTES = WAREHOUSE_CTES.replace(
    "SELECT * FROM stream_rows", "SELECT * FROM stream_rows WHERE batch_day <= DATE '2015-02-14'")

LOAD_WAREHOUSE_SQL = WAREHOUSE_CTES + """
SELECT 'broadcasters' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM broadcasters
UNION ALL SELECT 'time', CAST(count(*) AS BIGINT) FROM time_dim
UNION ALL SELECT 'games', CAST(count(*) AS BIGINT) FROM games
UNION ALL SELECT 'streams', CAST(count(*) AS BIGINT) FROM streams
"""

_PK_VIOLATIONS = """
, pk AS (
  SELECT 'broadcasters' AS table_name, CAST(broadcaster_id AS VARCHAR) AS key_text, count(*) AS n_rows
    FROM broadcasters GROUP BY broadcaster_id HAVING broadcaster_id IS NULL OR count(*) > 1
  UNION ALL SELECT 'time', strftime(time_id, '%Y-%m-%d %H:%M:%S'), count(*)
    FROM time_dim GROUP BY time_id HAVING time_id IS NULL OR count(*) > 1
  UNION ALL SELECT 'games', game_id, count(*)
    FROM games GROUP BY game_id HAVING game_id IS NULL OR count(*) > 1
  UNION ALL SELECT 'streams', CAST(stream_id AS VARCHAR), count(*)
    FROM streams GROUP BY stream_id HAVING stream_id IS NULL OR count(*) > 1
)
"""

CHECK_PRIMARY_KEY_SQL = WAREHOUSE_CTES + _PK_VIOLATIONS + """
SELECT table_name, key_text, CAST(n_rows AS BIGINT) AS n_rows FROM pk
"""

_NOT_NULL = """
, nn AS (
  SELECT 'broadcasters' AS table_name, 'broadcaster_id' AS column_name, count(*) FILTER (WHERE broadcaster_id IS NULL) AS n_null FROM broadcasters
  UNION ALL SELECT 'broadcasters', 'broadcaster_name', count(*) FILTER (WHERE broadcaster_name IS NULL) FROM broadcasters
  UNION ALL SELECT 'games', 'game_id', count(*) FILTER (WHERE game_id IS NULL) FROM games
  UNION ALL SELECT 'games', 'game_slug', count(*) FILTER (WHERE game_slug IS NULL) FROM games
  UNION ALL SELECT 'games', 'game_title', count(*) FILTER (WHERE game_title IS NULL) FROM games
  UNION ALL SELECT 'time', 'time_id', count(*) FILTER (WHERE time_id IS NULL) FROM time_dim
  UNION ALL SELECT 'time', 'hour', count(*) FILTER (WHERE hour IS NULL) FROM time_dim
  UNION ALL SELECT 'time', 'day', count(*) FILTER (WHERE day IS NULL) FROM time_dim
  UNION ALL SELECT 'time', 'week', count(*) FILTER (WHERE week IS NULL) FROM time_dim
  UNION ALL SELECT 'time', 'month', count(*) FILTER (WHERE month IS NULL) FROM time_dim
  UNION ALL SELECT 'time', 'year', count(*) FILTER (WHERE year IS NULL) FROM time_dim
  UNION ALL SELECT 'time', 'weekday', count(*) FILTER (WHERE weekday IS NULL) FROM time_dim
  UNION ALL SELECT 'streams', 'stream_id', count(*) FILTER (WHERE stream_id IS NULL) FROM streams
)
"""

CHECK_NOT_NULL_SQL = WAREHOUSE_CTES + _NOT_NULL + """
SELECT table_name, column_name, CAST(n_null AS BIGINT) AS n_null FROM nn
"""

_FOREIGN_KEYS = """
, fk AS (
  SELECT 'broadcaster_id' AS column_name, stream_id, CAST(broadcaster_id AS VARCHAR) AS key_text
    FROM streams WHERE broadcaster_id IS NOT NULL
      AND broadcaster_id NOT IN (SELECT broadcaster_id FROM broadcasters WHERE broadcaster_id IS NOT NULL)
  UNION ALL SELECT 'game_id', stream_id, game_id FROM streams
    WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games WHERE game_id IS NOT NULL)
  UNION ALL SELECT 'time_id', stream_id, strftime(time_id, '%Y-%m-%d %H:%M:%S') FROM streams
    WHERE time_id IS NOT NULL AND time_id NOT IN (SELECT time_id FROM time_dim WHERE time_id IS NOT NULL)
)
"""

CHECK_FOREIGN_KEYS_SQL = WAREHOUSE_CTES + _FOREIGN_KEYS + """
SELECT column_name, stream_id, key_text FROM fk
"""

AUDIT_AND_PUBLISH_SQL = WAREHOUSE_CTES + _PK_VIOLATIONS + _NOT_NULL + _FOREIGN_KEYS + """
SELECT table_name, 'primary_key' AS check_name,
  CASE table_name WHEN 'broadcasters' THEN 'broadcaster_id' WHEN 'time' THEN 'time_id'
                  WHEN 'games' THEN 'game_id' ELSE 'stream_id' END AS column_name,
  CAST(sum(n_rows) AS BIGINT) AS n_violations
FROM pk GROUP BY table_name
UNION ALL
SELECT table_name, 'not_null', column_name, CAST(n_null AS BIGINT) FROM nn WHERE n_null > 0
UNION ALL
SELECT 'streams', 'foreign_key', column_name, CAST(count(*) AS BIGINT) FROM fk GROUP BY column_name
"""

REFRESH_MARTS_SQL = WAREHOUSE_CTES + """
SELECT 'broadcaster_views' AS mart, b.broadcaster_name AS name, t.year, t.month,
  CAST(sum(s.views) AS BIGINT) AS value
FROM streams s JOIN broadcasters b USING (broadcaster_id) JOIN time_dim t USING (time_id)
GROUP BY b.broadcaster_name, t.year, t.month
UNION ALL
SELECT 'game_streams', g.game_title, t.year, t.month, CAST(count(*) AS BIGINT)
FROM streams s JOIN games g USING (game_id) JOIN time_dim t USING (time_id)
GROUP BY g.game_title, t.year, t.month
"""

UPSERT_BROADCASTERS_SQL = f"""
WITH tgt AS ({EARLY_WAREHOUSE_CTES} SELECT * FROM broadcasters),
src AS ({WAREHOUSE_CTES} SELECT * FROM broadcasters)
SELECT coalesce(t.broadcaster_id, s.broadcaster_id) AS broadcaster_id,
  CASE WHEN t.broadcaster_id IS NOT NULL THEN t.broadcaster_name ELSE s.broadcaster_name END AS broadcaster_name,
  CASE WHEN s.broadcaster_id IS NOT NULL THEN s.broadcaster_followers ELSE t.broadcaster_followers END AS broadcaster_followers,
  CASE WHEN s.broadcaster_id IS NOT NULL THEN s.broadcaster_language ELSE t.broadcaster_language END AS broadcaster_language,
  CASE WHEN s.broadcaster_id IS NOT NULL THEN s.partner_status ELSE t.partner_status END AS partner_status
FROM tgt t FULL OUTER JOIN src s ON s.broadcaster_id = t.broadcaster_id
"""

UPSERT_STREAM_VIEWS_SQL = f"""
WITH tgt AS ({EARLY_WAREHOUSE_CTES} SELECT * FROM streams),
src AS ({WAREHOUSE_CTES} SELECT * FROM streams)
SELECT coalesce(t.stream_id, s.stream_id) AS stream_id,
  CASE WHEN t.stream_id IS NOT NULL THEN t.broadcaster_id ELSE s.broadcaster_id END AS broadcaster_id,
  CASE WHEN t.stream_id IS NOT NULL THEN t.game_id ELSE s.game_id END AS game_id,
  CASE WHEN t.stream_id IS NOT NULL THEN t.time_id ELSE s.time_id END AS time_id,
  CASE WHEN s.stream_id IS NOT NULL THEN s.views ELSE t.views END AS views,
  CASE WHEN t.stream_id IS NOT NULL THEN t.delay_setting ELSE s.delay_setting END AS delay_setting,
  CASE WHEN t.stream_id IS NOT NULL THEN t.playback_bitrate ELSE s.playback_bitrate END AS playback_bitrate,
  CASE WHEN t.stream_id IS NOT NULL THEN t.source_resolution ELSE s.source_resolution END AS source_resolution
FROM tgt t FULL OUTER JOIN src s ON s.stream_id = t.stream_id
"""

INSERT_NEW_TIMES_SQL = f"""
WITH tgt AS ({EARLY_WAREHOUSE_CTES} SELECT * FROM time_dim),
later AS ({WAREHOUSE_CTES.replace("SELECT * FROM stream_rows", "SELECT * FROM stream_rows WHERE batch_day > DATE '2015-02-14'")}
          SELECT * FROM time_dim)
SELECT * FROM tgt
UNION ALL
SELECT * FROM later WHERE time_id NOT IN (SELECT time_id FROM tgt)
"""

UPSERT_GAMES_REPLACE_SQL = f"""
WITH tgt AS ({EARLY_WAREHOUSE_CTES} SELECT * FROM games),
src AS ({WAREHOUSE_CTES} SELECT * FROM games)
SELECT * FROM src
UNION ALL
SELECT * FROM tgt WHERE game_id NOT IN (SELECT game_id FROM src)
"""

_LATEST_CHANGES = """
latest AS (
  SELECT * EXCLUDE (rn, changed_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY changed_at DESC, ratings_count DESC NULLS LAST, name ASC NULLS LAST) AS rn
    FROM catalog_changes
  ) WHERE rn = 1
),
refreshed AS (
  SELECT * FROM latest
  UNION ALL
  SELECT * FROM game_catalog WHERE id NOT IN (SELECT id FROM latest)
)
"""

CATALOG_REFRESH_SQL = "WITH " + _LATEST_CHANGES + "SELECT * FROM refreshed"

GAMES_AFTER_CATALOG_REFRESH_SQL = f"""
WITH old AS ({WAREHOUSE_CTES} SELECT * FROM games),
new AS (WITH {_LATEST_CHANGES.strip()}
        {WAREHOUSE_CTES.replace("WITH staging AS", ", staging AS", 1).replace("FROM game_catalog WHERE name", "FROM refreshed WHERE name")}
        SELECT * FROM games)
SELECT * FROM new
UNION ALL
SELECT * FROM old WHERE game_id NOT IN (SELECT game_id FROM new)
"""
