"""Loading and withdrawing deliveries against the batch load of the remaining rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from streamstar import jobs
from streamstar.operators import TableStore
from streamstar.plans.history import DeliveryHistory
from streamstar.plans.load import LoadCheckError
from streamstar.plans.warehouse import build_warehouse
from tests.fixtures import GOLDEN_DAY_1, GOLDEN_DAY_2, catalog, row, stream_rows


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def assert_same_warehouse(tables, expected):
    for name, frame in expected.items():
        assert rows_of(tables[name].select(*frame.columns)) == rows_of(frame), name


def differences(before, after):
    before, after = ({r.stream_id: r for r in frame.collect()} for frame in (before, after))
    out = []
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        if old != new:
            out.append((key, "removed" if new is None else "added" if old is None else "changed", old and old.views,
                        new and new.views, old and old.game_id, new and new.game_id))
    return sorted(out, key=repr)


def test_withdrawn_day_leaves_the_warehouse_of_the_other_days(spark, data_root, scratch):
    data = os.path.join(data_root, "odd")
    rows = spark.read.parquet(f"{data}/stream_rows.parquet")
    games = spark.read.parquet(f"{data}/game_catalog.parquet")
    day = jobs.WITHDRAWN_DAY
    others = rows.where(f"NOT batch_day <=> DATE'{day}'")
    before, after = build_warehouse(rows, games), build_warehouse(others, games)
    expected = differences(before["streams"], after["streams"])
    assert expected
    history = DeliveryHistory(TableStore(spark, f"{scratch}/history"), games)
    # In two loads, the withdrawn day in the first.
    history.load(rows.where("batch_day <= DATE'2015-02-12'"))
    history.load(rows.where("NOT coalesce(batch_day <= DATE'2015-02-12', false)"))
    assert_same_warehouse(history.tables(), before)
    assert rows_of(history.withdraw(day)) == expected
    assert_same_warehouse(history.tables(), after)
    assert history.staging().count() == others.count()
    assert history.withdraw(day).count() == 0
    history.load(rows.where(f"batch_day = DATE'{day}'"))
    assert_same_warehouse(history.tables(), before)


def test_a_withdrawn_title_gives_its_game_to_another_spelling(spark, scratch):
    games = catalog(spark)
    history = DeliveryHistory(TableStore(spark, f"{scratch}/history-titles"), games)
    # "Moon Miner" wins the game over "MOON MINER" until its only delivery goes.
    history.load(stream_rows(spark, [row(1, 4, 5, "2015-02-01T06:00:00Z", "MOON MINER", 100, "ana", 1, "-1", "en")]))
    history.load(stream_rows(spark, [row(2, 2, 40, "2015-02-02T00:00:00Z", "Moon Miner", 200, "bo", 9, "-1", "de")]))
    assert rows_of(history.withdraw(dt.date(2015, 2, 2))) == [
        (2, "removed", 40, None, "22", None), (4, "added", None, 5, None, "22")]


def test_a_repeated_load_counts_once_and_a_failed_one_changes_nothing(spark, scratch, monkeypatch):
    games = catalog(spark)
    history = DeliveryHistory(TableStore(spark, f"{scratch}/history-repeat"), games)
    first, second = stream_rows(spark, GOLDEN_DAY_1), stream_rows(spark, GOLDEN_DAY_2)
    history.load(first, "monday")
    assert history.load(first, "monday").count() == 0
    assert history.staging().count() == first.count()
    before = {name: rows_of(frame) for name, frame in history.tables().items()}
    with monkeypatch.context() as failing:
        failing.setattr("streamstar.plans.history.check_summary", lambda tables: spark.createDataFrame(
            [("streams", "primary_key", "stream_id", 1)], "table_name string, check_name string, column_name string, n_violations long"))
        with pytest.raises(LoadCheckError):
            history.load(second, "tuesday")
    assert {name: rows_of(frame) for name, frame in history.tables().items()} == before
    history.load(second, "tuesday")
    assert_same_warehouse(history.tables(), build_warehouse(first.unionByName(second), games))
    assert history.load(second.limit(0)) is None
