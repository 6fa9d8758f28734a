"""Start times are wall-clock values: no session time zone may shift them."""

import pytest

from streamstar import jobs
from streamstar.plans import warehouse_sql
from tests.oracle import compare


@pytest.mark.parametrize("name,sql", [
    ("top_broadcasters_in_month", warehouse_sql.TOP_BROADCASTERS_IN_MONTH_SQL),
    ("game_period_measures", warehouse_sql.GAME_PERIOD_MEASURES_SQL),
    ("dim_time", warehouse_sql.DIM_TIME_SQL),
])
def test_results_do_not_depend_on_the_session_time_zone(spark, small_dir, name, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ok, msg = compare(getattr(jobs, name)(spark, small_dir), small_dir, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ok, msg
