"""The stream from delivered files to the warehouse, and the learned title matcher.

All delivered lines and titles written here are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from streamstar import jobs
from streamstar.functions import match_key
from streamstar.operators import TableStore
from streamstar.plans import learned_titles
from streamstar.plans.warehouse import build_warehouse
from streamstar.schemas import STAGING_COLUMNS
from streamstar.streaming.files import FileWarehouse
from tests.fixtures import GOLDEN_DAY_1, GOLDEN_DAY_2, catalog, stream_rows


def deliver(folder, name, rows, extra=()):
    """Write rows as a file with '|' between fields and a header line."""
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    lines = ["|".join(STAGING_COLUMNS), *("|".join("" if v is None else str(v) for v in r[:16]) for r in rows), *extra]
    with open(path, "w", encoding="utf-8") as file:
        file.write("".join(line + "\n" for line in lines))


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_files_become_a_warehouse_as_they_arrive(spark, scratch, monkeypatch):
    folder, games = tempfile.mkdtemp(dir=scratch), catalog(spark)
    store = TableStore(spark, f"{scratch}/file-warehouse")
    load = lambda: jobs.warehouse_from_files(spark, folder, games, delimiter="|", header=True, store=store)
    deliver(folder, "2015-02-01/obs.txt", GOLDEN_DAY_1, ["", "1|2|3", "1|zz" + "|" * 14])
    deliver(folder, "2015-02-01/_note", [], ["not a row"])
    first = build_warehouse(stream_rows(spark, GOLDEN_DAY_1), games)
    assert rows_of(load()) == rows_of(first["streams"])
    assert rows_of(load()) == rows_of(first["streams"])

    deliver(folder, "2015-02-02/obs.txt", GOLDEN_DAY_2)
    # The load stops after its tables are published but before the stream has noted it.
    apply = FileWarehouse.apply_batch

    def stopped(self, batch, batch_id):
        apply(self, batch, batch_id)
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopping:
        stopping.setattr(FileWarehouse, "apply_batch", stopped)
        with pytest.raises(Exception, match="stopped"):
            load()
    both = build_warehouse(stream_rows(spark, GOLDEN_DAY_1 + GOLDEN_DAY_2), games)
    load()
    files = FileWarehouse(store, games, folder)
    for name, frame in both.items():
        assert rows_of(files.history.tables()[name]) == rows_of(frame), name
    assert files.history.staging().count() == len(GOLDEN_DAY_1 + GOLDEN_DAY_2)
    bad = {(r.source_file, r.line_no, r.reason) for r in files.quarantine().collect()}
    n = len(GOLDEN_DAY_1)
    assert bad == {("2015-02-01/obs.txt", n + 1, "blank"), ("2015-02-01/obs.txt", n + 2, "field_count"),
                   ("2015-02-01/obs.txt", n + 3, "bad_views")}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_title_candidates_equal_a_search_of_all_names(spark, small_dir):
    games = learned_titles.games_by_name(spark.read.parquet(f"{small_dir}/game_catalog.parquet"))
    names = [r.name_key for r in games.collect()]
    titles = [n + "s" for n in names[:15]] + ["the+of", "the", "", "+".join(names[:2]), names[3][2:], "+".join(reversed(names[4].split("+")))]
    words = lambda key: set(key.split("+")) - {""}
    expected = {(t, n) for t in titles for n in names
                if distance(t, n) <= 2 or (words(t) and len(words(t) & words(n)) * 2 >= len(words(t)))}
    got = learned_titles.candidate_pairs(spark.createDataFrame([(t,) for t in titles], "title_key string"), games)
    assert {tuple(r) for r in got.collect()} == expected


def test_learned_titles_agree_with_close_names(spark, data_root):
    folder = os.path.join(data_root, "odd")
    keys = {r.id: r.k for r in spark.read.parquet(f"{folder}/game_catalog.parquet").selectExpr("string(id) AS id", "name").select(
        "id", match_key("name").alias("k")).collect()}
    title_key = lambda frame: {r.game_title: (r.k, keys[r.game_id], r) for r in frame.select("*", match_key("game_title").alias("k")).collect()}
    got = title_key(jobs.learned_title_match(spark, folder))
    searched = {r.title for r in jobs.first_hit_per_title(spark, folder).collect() if r.game_id in keys}
    close = {t: k for t, (_, k, _) in title_key(jobs.fuzzy_title_match(spark, folder)).items() if t not in searched}
    assert not searched & got.keys()
    assert sum(t in got and got[t][1] == k for t, k in close.items()) >= 0.8 * len(close) > 0
    for title, name, row in got.values():
        assert 0.5 <= row.score <= 1
        assert distance(title, name) <= 2 or len(set(title.split("+")) & set(name.split("+"))) * 2 >= len(set(title.split("+")))


def test_without_examples_no_title_is_matched(spark, scratch):
    store = TableStore(spark, f"{scratch}/no-title-model")
    answers = spark.createDataFrame([], "title string, game_id string")
    assert learned_titles.learn_title_model(store, answers, catalog(spark)) is None
    titles = spark.createDataFrame([("Moon Miners",)], "game_title string")
    assert learned_titles.match_titles(store, titles, catalog(spark)).count() == 0
