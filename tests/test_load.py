"""The batch load: writes, checks, audited publish, marts and SQL views."""

import tempfile

import pytest
from pyspark.sql import functions as F

from streamstar import schemas
from streamstar.operators import TableStore
from streamstar.plans import load
from tests.fixtures import GOLDEN_DAY_1, GOLDEN_DAY_2, catalog, stream_rows


def test_init_warehouse_creates_typed_empty_tables(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    load.init_warehouse(store)
    for table, schema in [("broadcasters", schemas.BROADCASTERS), ("time", schemas.TIME),
                          ("games", schemas.GAMES), ("streams", schemas.STREAMS)]:
        df = store.read(table)
        assert df.count() == 0
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schema]


def test_load_counts_checks_and_views(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    history = stream_rows(spark, GOLDEN_DAY_1 + GOLDEN_DAY_2)
    counts = dict(load.load_warehouse(store, history, catalog(spark)).collect())
    assert counts == {"broadcasters": 4, "time": 5, "games": 2, "streams": 3}
    load.register_views(store, prefix="wh_")
    top = spark.sql("""
        SELECT b.broadcaster_name, t.year, t.month, sum(s.views) AS views
        FROM wh_streams s JOIN wh_broadcasters b USING (broadcaster_id) JOIN wh_time t USING (time_id)
        GROUP BY 1, 2, 3 ORDER BY views DESC NULLS FIRST, 1, 2, 3 LIMIT 10""").collect()
    # One load over both days: the channel takes its best row's name.
    assert [tuple(r) for r in top] == [("bo", 2016, 1, None), ("ana_tv", 2015, 2, 60), ("di", 2015, 2, 3)]


def test_failed_audit_leaves_readers_on_the_live_version(spark, monkeypatch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    good = stream_rows(spark, GOLDEN_DAY_1)
    assert load.audit_and_publish(store, good, catalog(spark)).count() == 0
    live = {t: store.current_version(t) for t in load.TABLES}
    # A candidate with a repeated broadcaster key must not be published.
    real = load.build_broadcasters
    monkeypatch.setattr(load, "build_broadcasters", lambda s: real(s).unionByName(real(s)))
    failures = load.audit_and_publish(store, stream_rows(spark, GOLDEN_DAY_1 + GOLDEN_DAY_2),
                                      catalog(spark))
    assert [tuple(r) for r in failures.collect()] == [("broadcasters", "primary_key", "broadcaster_id", 8)]
    assert {t: store.current_version(t) for t in load.TABLES} == live
    fresh = TableStore(spark, store.root)
    assert {t: fresh.current_version(t) for t in load.TABLES} == live


def test_load_raises_when_a_check_fails(spark, monkeypatch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    history = stream_rows(spark, GOLDEN_DAY_1)
    real = load.build_broadcasters
    monkeypatch.setattr(load, "build_broadcasters", lambda s: real(s).unionByName(real(s)))
    with pytest.raises(load.LoadCheckError, match="broadcasters"):
        load.load_warehouse(store, history, catalog(spark))


def test_rerunning_a_load_stages_nothing_twice_and_changes_no_table(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    day1 = stream_rows(spark, GOLDEN_DAY_1)
    both = stream_rows(spark, GOLDEN_DAY_1 + GOLDEN_DAY_2)
    load.load_warehouse(store, day1, catalog(spark))
    load.load_warehouse(store, both, catalog(spark))
    first = {t: sorted(map(tuple, store.read(t).collect())) for t in load.TABLES}
    load.load_warehouse(store, both, catalog(spark))
    assert store.read_appended("staging").count() == len(GOLDEN_DAY_1) + len(GOLDEN_DAY_2)
    assert {t: sorted(map(tuple, store.read(t).collect())) for t in load.TABLES} == first


def test_manifest_survives_an_uncommitted_publish(spark):
    import os

    root = tempfile.mkdtemp(prefix="wh-")
    store = TableStore(spark, root)
    version = store.write("t", spark.createDataFrame([(1,)], "x int"))
    # Leftovers of a manifest write that died before committing.
    os.makedirs(os.path.join(root, "_manifest", "seq=1", "_temporary"))
    fresh = TableStore(spark, root)
    assert fresh.current_version("t") == version
    newer = fresh.write("t", spark.createDataFrame([(2,)], "x int"))
    assert TableStore(spark, root).current_version("t") == newer


def test_readers_keep_the_last_good_tables_when_checks_fail(spark, monkeypatch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    load.load_warehouse(store, stream_rows(spark, GOLDEN_DAY_1), catalog(spark))
    live = {t: store.current_version(t) for t in load.TABLES}
    real = load.build_broadcasters
    monkeypatch.setattr(load, "build_broadcasters", lambda s: real(s).unionByName(real(s)))
    with pytest.raises(load.LoadCheckError):
        load.load_warehouse(store, stream_rows(spark, GOLDEN_DAY_1 + GOLDEN_DAY_2), catalog(spark))
    assert {t: store.current_version(t) for t in load.TABLES} == live


def test_new_rows_of_a_known_file_are_staged(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    rows = stream_rows(spark, GOLDEN_DAY_1)
    load.stage_new_rows(store, rows.limit(1))
    load.stage_new_rows(store, rows)
    load.stage_new_rows(store, rows)
    staged = store.read_appended("staging").select(*rows.columns)
    assert staged.exceptAll(rows).isEmpty() and rows.exceptAll(staged).isEmpty()


def test_staging_is_written_without_sorting_and_keeps_folders_it_has(spark):
    import os

    rows, both = stream_rows(spark, GOLDEN_DAY_1), stream_rows(spark, GOLDEN_DAY_1 + GOLDEN_DAY_2)
    plain, by_day = (TableStore(spark, tempfile.mkdtemp(prefix="wh-")) for _ in range(2))
    by_day.append("staging", rows, partition_by=["batch_day"])
    load.stage_new_rows(plain, rows)
    for store, has_folders in ((plain, False), (by_day, True)):
        load.stage_new_rows(store, both)
        assert any(f.startswith("batch_day=") for f in os.listdir(f"{store.root}/staging/rows")) == has_folders
        staged = store.read_appended("staging").select(*both.columns)
        assert staged.exceptAll(both).isEmpty() and both.exceptAll(staged).isEmpty()


def test_summary_counts_streams_without_a_dimension_row(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    load.load_warehouse(store, stream_rows(spark, GOLDEN_DAY_1 + GOLDEN_DAY_2), catalog(spark))
    tables = load.read_tables(store)
    tables["time"] = tables["time"].limit(0)
    found = [tuple(r) for r in load.check_summary(tables).collect()]
    assert found == [("streams", "foreign_key", "time_id", tables["streams"].count())]


def test_init_warehouse_twice_in_a_process(spark):
    for _ in range(2):
        load.init_warehouse(TableStore(spark, tempfile.mkdtemp(prefix="wh-")))


def test_a_month_without_streams_leaves_the_marts(spark):
    path = tempfile.mkdtemp(prefix="marts-") + "/marts"
    broadcasters = spark.createDataFrame([(1, "a")], "broadcaster_id long, broadcaster_name string")
    games = spark.createDataFrame([(7, "g")], "game_id long, game_title string")

    def state(day):
        streams = spark.createDataFrame([(5, 3, 1, 7, day)], "stream_id long, views long, broadcaster_id long, game_id long, day string")
        streams = streams.withColumn("time_id", F.col("day").cast("timestamp_ntz")).drop("day")
        return {"streams": streams, "broadcasters": broadcasters, "games": games}

    old, new = state("2014-12-31 23:00:00"), state("2015-02-01 00:00:00")
    load.refresh_marts(spark, path, None, old)
    load.refresh_marts(spark, path, old, new)
    assert {(r.year, r.month) for r in load.read_marts(spark, path).collect()} == {(2015, 2)}
