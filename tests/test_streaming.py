"""Streaming loads: batch equivalence, restarts and replays.

Deliveries are written as Parquet files, one per day, into a landing folder
that the streams read. The rows are made up for the test.
"""

import datetime as dt
import os
import tempfile

import pytest

from streamstar.operators import TableStore
from streamstar.plans import enrichment, merges, staging, warehouse
from streamstar.plans.load import marts
from streamstar.sources.delivery import read_delivery_lines
from streamstar.streaming import best_rows, incremental
from streamstar.streaming.deliveries import DeliveryIngest
from streamstar.streaming.incremental import IncrementalWarehouse, replay_differences
from tests.fixtures import GOLDEN_CATALOG, GOLDEN_DAY_1, GOLDEN_DAY_2, catalog, row, stream_rows
from tests.test_delivery_files import GOOD, _delivery, _field
from tests.test_plan_shapes import _plan

EXTRA_DAY_3 = [
    row(3, 6, 4, "2015-02-03T10:00:00Z", "Moon Miner", 600, "eve", 9, "-1", "EN"),
    row(3, 1, 80, "2015-02-01T03:14:15Z", "Star Forge: Origins", 100, "ana", 71, "True", "pt"),
    row(3, 3, 9, "2014-12-29T23:59:59Z", "Moon Miner", 300, "cy", 8, "-1", "fr"),
]


def _land(spark, folder, rows, name):
    stream_rows(spark, rows).coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, name))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _daily_reruns(spark, days, cat):
    """The incremental result by brute force: rerun the batch load after every
    day and apply the upsert rules of each table."""
    tables, seen = None, []
    for day in days:
        seen += day
        staged = stream_rows(spark, seen)
        games = enrichment.build_games_from_catalog(staged, cat)
        new = {"broadcasters": warehouse.build_broadcasters(staged),
               "time": warehouse.build_time(staged), "games": games,
               "streams": warehouse.build_streams(staged, games)}
        if tables is None:
            tables = new
        else:
            tables = {"broadcasters": merges.merge_broadcasters(tables["broadcasters"], new["broadcasters"]),
                      "time": merges.merge_times(tables["time"], new["time"]),
                      "games": merges.merge_games(tables["games"], new["games"]),
                      "streams": merges.merge_streams(tables["streams"], new["streams"])}
        tables = {k: spark.createDataFrame(v.collect(), v.schema) for k, v in tables.items()}
    return tables


def test_best_row_state_is_order_and_batch_independent(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="state-"))
    _land(spark, landing, GOLDEN_DAY_2, "day2")
    _land(spark, landing, EXTRA_DAY_3, "day3")
    state = best_rows.stream_state(store)
    best_rows.run_best_rows(spark, landing, store, state, max_files_per_trigger=1)
    _land(spark, landing, GOLDEN_DAY_1, "day1")
    # A new run over the same checkpoint picks up only the new file.
    resumed = TableStore(spark, store.root)
    got = best_rows.run_best_rows(spark, landing, resumed, best_rows.stream_state(resumed))
    want = warehouse.best_stream_rows(stream_rows(spark, GOLDEN_DAY_1 + GOLDEN_DAY_2 + EXTRA_DAY_3))
    assert _rows(got) == _rows(want.select(*got.columns))


def test_incremental_load_equals_daily_reruns_and_survives_restart(spark):
    cat = catalog(spark)
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="warehouse-")
    _land(spark, landing, GOLDEN_DAY_1, "day1")
    IncrementalWarehouse(TableStore(spark, root), cat).run(spark, landing)
    # A stop after day one; a fresh process resumes with days two and three.
    _land(spark, landing, GOLDEN_DAY_2 + EXTRA_DAY_3, "day2-3")
    engine = IncrementalWarehouse(TableStore(spark, root), cat)
    engine.run(spark, landing)
    got = engine.tables()
    want = _daily_reruns(spark, [GOLDEN_DAY_1, GOLDEN_DAY_2, EXTRA_DAY_3], cat)
    for table in ("broadcasters", "time", "games", "streams"):
        assert _rows(got[table]) == _rows(want[table].select(*got[table].columns)), table
    streams = {r.stream_id: r for r in got["streams"].collect()}
    assert streams[1].game_id == "11" and streams[1].views == 80
    channels = {r.broadcaster_id: r for r in got["broadcasters"].collect()}
    assert channels[100].broadcaster_name == "ana" and channels[100].broadcaster_followers == 71

    # Feeding day two again changes no table.
    before = {t: spark.createDataFrame(df.collect(), df.schema) for t, df in got.items()}
    replay = tempfile.mkdtemp(prefix="replay-")
    _land(spark, replay, GOLDEN_DAY_2, "again")
    engine.run(spark, replay, source_name="replay")
    assert replay_differences(before, engine.tables()).count() == 0
    # The replayed rows are staged a second time; nothing staged before is lost.
    staged = engine.staging()
    assert staged.count() == len(GOLDEN_DAY_1) + 2 * len(GOLDEN_DAY_2) + len(EXTRA_DAY_3)


def test_changes_are_recorded_and_a_failed_day_is_never_seen(spark, monkeypatch):
    cat = catalog(spark)
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="warehouse-")
    days = [GOLDEN_DAY_1, GOLDEN_DAY_2, EXTRA_DAY_3]
    engine = lambda: IncrementalWarehouse(TableStore(spark, root), cat, record_changes=True)
    _land(spark, landing, days[0], "day1")
    engine().run(spark, landing)
    before = {t: _rows(df) for t, df in engine().tables().items()}
    _land(spark, landing, days[1] + days[2], "day2-3")
    with monkeypatch.context() as failing:
        failing.setattr(merges, "merge_streams", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            engine().run(spark, landing)
    assert {t: _rows(df) for t, df in engine().tables().items()} == before

    loaded = engine()
    loaded.run(spark, landing)
    # By hand: the streams after a rerun of each day, compared with those before it.
    want, known = [], {}
    for k in range(3):
        for r in _daily_reruns(spark, days[:k + 1], cat)["streams"].collect():
            if r.stream_id not in known or known[r.stream_id] != r.views:
                change = "updated" if r.stream_id in known else "inserted"
                want.append((dt.date(2015, 2, k + 1), r.stream_id, change, r.broadcaster_id, r.game_id, r.time_id,
                             known.get(r.stream_id), r.views))
                known[r.stream_id] = r.views
    assert {r[2] for r in want} == {"inserted", "updated"}
    assert sorted(map(repr, map(tuple, loaded.store.read("stream_changes").collect()))) == sorted(map(repr, want))
    tables = loaded.tables()
    assert sorted(map(repr, loaded.store.read("marts").collect())) == sorted(map(repr, marts(tables).collect()))


def test_a_day_upserts_only_streams_whose_best_row_it_brought(spark, monkeypatch):
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="warehouse-")
    days, upserted, merge = [GOLDEN_DAY_1, GOLDEN_DAY_2, EXTRA_DAY_3], [], merges.merge_streams

    def watched(old, source):
        upserted.append(sorted(r.stream_id for r in source.collect()))
        return merge(old, source)

    monkeypatch.setattr(merges, "merge_streams", watched)
    # Also when the state is put together before each load.
    monkeypatch.setattr(incremental, "MAX_PARTS", 0)
    for k, rows in enumerate([days[0] + days[1], days[2]]):
        _land(spark, landing, rows, f"part{k}")
        engine = IncrementalWarehouse(TableStore(spark, root), catalog(spark))
        engine.run(spark, landing)
    monkeypatch.undo()
    # On day three, stream 1 has more views than before and stream 6 is new; stream 3 has no better row.
    best = lambda upto: {r.stream_id: r.views for r in warehouse.best_stream_rows(stream_rows(spark, sum(days[:upto], []))).collect()}
    changed = {s for s, views in best(3).items() if best(2).get(s, -1) != views}
    assert len(upserted) == 2 and set(upserted[1]) <= changed < set(best(3))
    want = _daily_reruns(spark, days, catalog(spark))
    for table, got in engine.tables().items():
        assert _rows(got) == _rows(want[table].select(*got.columns)), table


def test_games_listed_later_appear_with_their_streams(spark):
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="warehouse-")
    _land(spark, landing, GOLDEN_DAY_1, "day1")
    first = IncrementalWarehouse(TableStore(spark, root), catalog(spark, GOLDEN_CATALOG[:1]))
    first.run(spark, landing)
    assert [r.game_id for r in first.tables()["games"].collect()] == ["11"]
    # Day two brings no new title, but the catalog now lists one seen on day one.
    _land(spark, landing, GOLDEN_DAY_2, "day2")
    second = IncrementalWarehouse(TableStore(spark, root), catalog(spark))
    second.run(spark, landing)
    assert sorted(r.game_id for r in second.tables()["games"].collect()) == ["11", "22"]
    assert {r.stream_id: r.game_id for r in second.tables()["streams"].collect()}[2] == "22"


def test_delivery_ingest_loads_each_file_once(spark):
    first = {"2015-02-01/a.tsv": [GOOD, GOOD], "2015-02-01/b.tsv": [GOOD, _field(1, "zz")]}
    folder = _delivery(first)
    root = tempfile.mkdtemp(prefix="ingest-")
    DeliveryIngest(root, folder).run(spark, max_files_per_trigger=1)
    path = os.path.join(folder, "2015-02-02", "c.tsv")
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as f:
        f.write(GOOD + "\n")
    ingest = DeliveryIngest(root, folder)
    ingest.run(spark)
    got = sorted((r.source_file, r.line_no) for r in ingest.staging(spark).collect())
    assert got == [("2015-02-01/a.tsv", 1), ("2015-02-01/a.tsv", 2), ("2015-02-02/c.tsv", 1)]
    batch, _ = staging.stage_files(read_delivery_lines(spark, folder))
    assert _rows(ingest.staging(spark)) == _rows(batch.select(*ingest.staging(spark).columns))
    assert [tuple(r) for r in ingest.quarantine(spark).select("source_file", "line_no", "reason")
            .collect()] == [("2015-02-01/b.tsv", 2, "bad_views")]


def test_replay_differences_counts_copies_in_one_pass(spark):
    one = spark.createDataFrame([(1, None)], "k int, v string")
    before = {t: one for t in incremental.WAREHOUSE_TABLES}
    after = before | {"time": one.unionByName(one).unionByName(one)}
    found = replay_differences(before, after)
    # Rows of both sides are brought together once for each table, not once for each side.
    assert _plan(found).count("Exchange hashpartitioning") <= len(before)
    assert [tuple(r) for r in found.collect()] == [("time", "after", "1\t")] * 2


def test_replay_differences_reports_changed_rows(spark):
    before = {t: spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
              for t in ("broadcasters", "time", "games", "streams")}
    after = dict(before)
    after["games"] = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    got = sorted(tuple(r) for r in replay_differences(before, after).collect())
    assert got == [("games", "after", "2\tb"), ("games", "before", "2\t")]
