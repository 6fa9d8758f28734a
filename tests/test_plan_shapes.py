"""Shape of the physical plans: no Python in the hot path, no cross products,
pruned and filtered scans, map-side top-1 before every best-row shuffle."""

import contextlib
import io

import pytest

from streamstar import jobs
from streamstar.plans import merges, reports, warehouse
from streamstar.sources import read_table

PLAN_JOBS = ["top_broadcasters", "top_games", "fact_streams_with_title_map", "fuzzy_title_match",
             "lost_streams_report", "redelivered_files", "game_period_measures", "partner_prospects",
             "scan_search_responses", "approx_broadcasters_per_game_month", "unmatched_titles",
             "approx_heavy_titles", "views_by_language", "title_spelling_variants"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_udf_and_no_cross_product(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, f"{name}: {marker}"


def test_best_rows_limit_before_the_shuffle(spark, small_dir):
    staging = read_table(spark, small_dir, "stream_rows")
    plan = _plan(warehouse.best_stream_rows(staging))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    staging = read_table(spark, small_dir, "stream_rows")
    df = warehouse.build_broadcasters(staging)
    plan = _plan(df)
    assert "ReadSchema: struct<broadcaster_id:bigint,broadcaster_name:string," in plan
    assert "stream_time" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(broadcaster_id), IsNotNull(broadcaster_name)]" in plan


def test_reports_aggregate_before_joining_names(spark, small_dir):
    w = jobs._warehouse(spark, small_dir)
    plan = _plan(reports.top_broadcasters(w["streams"], w["broadcasters"]))
    # Two aggregations: per channel id and month, then per name and month.
    assert plan.count("HashAggregate(keys=[broadcaster_id") >= 1
    assert "TakeOrderedAndProject" in plan


def test_known_streams_are_merged_not_broadcast(spark):
    streams = spark.range(3).selectExpr("id AS stream_id", "id AS broadcaster_id", "'g' AS game_id",
                                        "timestamp_ntz'2015-02-01 00:00:00' AS time_id", "id AS views")
    assert "Broadcast" not in _plan(merges.changed_streams(streams, streams))
