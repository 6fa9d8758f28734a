"""Approximate answers held to their error bounds against exact counts."""

import os

import pytest

from streamstar import jobs
from streamstar.plans import warehouse_sql
from tests.oracle import duckdb_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_titles_within_five_percent(spark, folder):
    estimate = jobs.approx_distinct_titles(spark, folder).first().n_titles_estimate
    exact = len(duckdb_rows(folder, warehouse_sql.DISTINCT_TITLES_SQL)[1])
    assert abs(estimate - exact) <= 0.05 * exact


def test_broadcasters_per_game_month_within_five_percent(spark, folder):
    got = {(r.game_title, r.year, r.month): r.n_broadcasters_estimate
           for r in jobs.approx_broadcasters_per_game_month(spark, folder).collect()}
    _, rows = duckdb_rows(folder, warehouse_sql.WAREHOUSE_CTES + """
        SELECT g.game_title, t.year, t.month, count(DISTINCT s.broadcaster_id)
        FROM streams s JOIN games g USING (game_id) JOIN time_dim t USING (time_id) GROUP BY ALL""")
    exact = {(a, b, c): n for a, b, c, n in rows}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_titles_bounds(spark, folder):
    got = {r.game_title: r.share_estimate for r in jobs.approx_heavy_titles(spark, folder).collect()}
    _, rows = duckdb_rows(folder, """
        SELECT game_title, count(*) * 1.0 / sum(count(*)) OVER () FROM stream_rows
        WHERE game_title IS NOT NULL AND game_title <> '-1' GROUP BY game_title""")
    share = {t: float(s) for t, s in rows}
    assert {t for t, s in share.items() if s >= 0.01} <= set(got)
    assert not {t for t, s in share.items() if s < 0.009} & set(got)
    assert all(abs(got[t] - share[t]) <= 0.1 * share[t] for t in got)
