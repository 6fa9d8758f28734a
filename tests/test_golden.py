"""A hand-worked two-day example through the whole warehouse."""

import datetime as dt

from streamstar.plans import enrichment, merges, reports, warehouse
from tests.fixtures import GOLDEN_DAY_1, GOLDEN_DAY_2, catalog, stream_rows


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_golden_day_one(spark):
    staging = stream_rows(spark, GOLDEN_DAY_1)
    w = warehouse.build_warehouse(staging, catalog(spark))
    assert _rows(w["broadcasters"]) == [
        (100, "ana", 55, "en", True), (200, "bo", None, None, True),
        (300, "cy_new", 6, "fr", False), (500, "di", 2, "es", False)]
    assert _rows(w["games"], ["game_id", "game_slug", "game_title"]) == [
        ("11", "star-forge-origins", "Star Forge: Origins"), ("22", "moon-miner", "Moon Miner")]
    assert _rows(w["time"]) == [
        (dt.datetime(2014, 12, 29, 23, 59, 59), 23, 29, 1, 12, 2014, 1),
        (dt.datetime(2015, 2, 1, 3, 14, 15), 3, 1, 5, 2, 2015, 0),
        (dt.datetime(2015, 2, 1, 6, 0, 0), 6, 1, 5, 2, 2015, 0),
        (dt.datetime(2015, 2, 2, 13, 0, 0), 13, 2, 6, 2, 2015, 1),
        (dt.datetime(2016, 1, 1, 0, 0, 0), 0, 1, 53, 1, 2016, 5)]
    assert _rows(w["streams"], ["stream_id", "broadcaster_id", "game_id", "time_id", "views"]) == [
        (1, 100, "11", dt.datetime(2015, 2, 1, 3, 14, 15), 25),
        (2, 200, "22", dt.datetime(2016, 1, 1, 0, 0, 0), None),
        (5, 500, "11", dt.datetime(2015, 2, 1, 6, 0, 0), 3)]
    top_b = [tuple(r) for r in reports.top_broadcasters(w["streams"], w["broadcasters"]).collect()]
    assert top_b == [("bo", 2016, 1, None), ("ana", 2015, 2, 25), ("di", 2015, 2, 3)]
    top_g = [tuple(r) for r in reports.top_games(w["streams"], w["games"]).collect()]
    assert top_g == [("Star Forge: Origins", 2015, 2, 2), ("Moon Miner", 2016, 1, 1)]


def test_golden_day_two_upserts(spark):
    day1 = stream_rows(spark, GOLDEN_DAY_1)
    both = stream_rows(spark, GOLDEN_DAY_1 + GOLDEN_DAY_2)
    cat = catalog(spark)
    target = warehouse.build_broadcasters(day1)
    merged = merges.merge_broadcasters(target, warehouse.build_broadcasters(both))
    changed = set(_rows(merged)) - set(_rows(target))
    assert changed == {(100, "ana", 70, "pt", False)}

    old_streams = warehouse.build_streams(day1, enrichment.build_games_from_catalog(day1, cat))
    new_streams = merges.merge_streams(
        old_streams, warehouse.build_streams(both, enrichment.build_games_from_catalog(both, cat)))
    diff = set(_rows(new_streams)) - set(_rows(old_streams))
    assert len(diff) == 1
    (stream,) = diff
    assert stream[0] == 1 and stream[2] == "11" and stream[4] == 60


def test_reload_changes_nothing(spark):
    staging = stream_rows(spark, GOLDEN_DAY_1 + GOLDEN_DAY_2)
    once = warehouse.build_warehouse(staging, catalog(spark))
    twice = warehouse.build_warehouse(staging.unionByName(staging), catalog(spark))
    for table in once:
        assert _rows(once[table]) == _rows(twice[table])
