"""Every job with a SQL statement of its result, compared on the small data folder.

The SQL runs in DuckDB over the input tables; the jobs run on Spark. The two
are written independently, so agreement checks the Spark plans against the
stated semantics, including NULL ordering and byte-order ties.
"""

import os

import pytest

from streamstar import jobs
from streamstar.plans import load_sql, responses_sql, streaming_sql, warehouse_sql
from tests.oracle import compare

CASES = {
    "dim_broadcasters": warehouse_sql.DIM_BROADCASTERS_SQL,
    "dim_time": warehouse_sql.DIM_TIME_SQL,
    "dim_games_from_catalog": warehouse_sql.DIM_GAMES_FROM_CATALOG_SQL,
    "fact_streams": warehouse_sql.FACT_STREAMS_SQL,
    "top_broadcasters": warehouse_sql.TOP_BROADCASTERS_SQL,
    "top_games": warehouse_sql.TOP_GAMES_SQL,
    "top_broadcasters_by_day": warehouse_sql.TOP_BROADCASTERS_BY_DAY_SQL,
    "top_broadcasters_in_month": warehouse_sql.TOP_BROADCASTERS_IN_MONTH_SQL,
    "top_games_in_month": warehouse_sql.TOP_GAMES_IN_MONTH_SQL,
    "streams_by_weekday_hour": warehouse_sql.STREAMS_BY_WEEKDAY_HOUR_SQL,
    "views_by_language": warehouse_sql.VIEWS_BY_LANGUAGE_SQL,
    "game_period_measures": warehouse_sql.GAME_PERIOD_MEASURES_SQL,
    "broadcaster_period_measures": warehouse_sql.BROADCASTER_PERIOD_MEASURES_SQL,
    "partner_prospects": warehouse_sql.PARTNER_PROSPECTS_SQL,
    "game_trends_by_genre": warehouse_sql.GAME_TRENDS_BY_GENRE_SQL,
    "game_trends_by_publisher": warehouse_sql.GAME_TRENDS_BY_PUBLISHER_SQL,
    "game_trends_by_release_year": warehouse_sql.GAME_TRENDS_BY_RELEASE_YEAR_SQL,
    "distinct_titles": warehouse_sql.DISTINCT_TITLES_SQL,
    "title_search_keys": warehouse_sql.TITLE_SEARCH_KEYS_SQL,
    "title_to_game_map": warehouse_sql.TITLE_TO_GAME_MAP_SQL,
    "unmatched_titles": warehouse_sql.UNMATCHED_TITLES_SQL,
    "title_spelling_variants": warehouse_sql.TITLE_SPELLING_VARIANTS_SQL,
    "unparsable_stream_times": warehouse_sql.UNPARSABLE_STREAM_TIMES_SQL,
    "dropped_rows_report": warehouse_sql.DROPPED_ROWS_REPORT_SQL,
    "lost_streams_report": warehouse_sql.LOST_STREAMS_REPORT_SQL,
    "redelivered_files": warehouse_sql.REDELIVERED_FILES_SQL,
    "broadcaster_renames": warehouse_sql.BROADCASTER_RENAMES_SQL,
    "namesake_broadcasters": warehouse_sql.NAMESAKE_BROADCASTERS_SQL,
    "game_switches": warehouse_sql.GAME_SWITCHES_SQL,
    "scan_search_responses": responses_sql.SCAN_SEARCH_RESPONSES_SQL,
    "search_response_hits": responses_sql.SEARCH_RESPONSE_HITS_SQL,
    "first_hit_per_title": responses_sql.FIRST_HIT_PER_TITLE_SQL,
    "dim_games_from_responses": responses_sql.DIM_GAMES_FROM_RESPONSES_SQL,
    "load_warehouse": load_sql.LOAD_WAREHOUSE_SQL,
    "check_primary_key": load_sql.CHECK_PRIMARY_KEY_SQL,
    "check_not_null": load_sql.CHECK_NOT_NULL_SQL,
    "check_foreign_keys": load_sql.CHECK_FOREIGN_KEYS_SQL,
    "audit_and_publish": load_sql.AUDIT_AND_PUBLISH_SQL,
    "refresh_marts": load_sql.REFRESH_MARTS_SQL,
    "upsert_broadcasters": load_sql.UPSERT_BROADCASTERS_SQL,
    "upsert_stream_views": load_sql.UPSERT_STREAM_VIEWS_SQL,
    "insert_new_times": load_sql.INSERT_NEW_TIMES_SQL,
    "upsert_games_replace": load_sql.UPSERT_GAMES_REPLACE_SQL,
    "catalog_refresh": load_sql.CATALOG_REFRESH_SQL,
    "games_after_catalog_refresh": load_sql.GAMES_AFTER_CATALOG_REFRESH_SQL,
    "streaming_best_rows": streaming_sql.STREAMING_BEST_ROWS_SQL,
    "streaming_best_broadcaster_rows": streaming_sql.STREAMING_BEST_BROADCASTER_ROWS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, small_dir, name):
    ok, msg = compare(getattr(jobs, name)(spark, small_dir), small_dir, CASES[name])
    assert ok, msg


@pytest.mark.parametrize("name", ["fact_streams", "dim_broadcasters", "top_broadcasters",
                                  "dropped_rows_report", "scan_search_responses", "redelivered_files",
                                  "lost_streams_report"])
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    """The odd folder holds NULLs, repeated rows and repeated keys everywhere."""
    odd = os.path.join(data_root, "odd")
    ok, msg = compare(getattr(jobs, name)(spark, odd), odd, CASES[name])
    assert ok, msg
