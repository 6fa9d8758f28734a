"""The stored title index against matching every title with the whole catalog."""

from __future__ import annotations

import os

import pytest

from streamstar import jobs
from streamstar.operators import TableStore
from streamstar.plans import enrichment
from streamstar.plans.catalog import refresh_catalog
from streamstar.plans.title_index import TitleIndex
from tests.fixtures import GOLDEN_CATALOG, catalog


def matched(rows, games):
    """Title to (game, distance), matched without an index."""
    found = {r.game_title: (r.game_id, r.distance) for r in enrichment.fuzzy_title_match(rows, games).collect()}
    return found | {r.game_title: (r.game_id, 0) for r in enrichment.title_to_game_map(rows, games).collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_matches_equal_matching_everything_again(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    read = lambda name: spark.read.parquet(f"{data}/{name}.parquet")
    rows = read("stream_rows").select("game_title", "stream_id").cache()
    old = matched(rows, read("game_catalog"))
    new = matched(rows, refresh_catalog(read("game_catalog"), read("catalog_changes")))
    got = {r.game_title: tuple(r)[1:] for r in jobs.title_matches_after_refresh(spark, data).collect()}
    nothing = (None, None)
    assert got == {t: (*old.get(t, nothing), *new.get(t, nothing)) for t in old.keys() | new.keys()}


def test_only_titles_near_a_changed_game_are_matched_again(spark, scratch):
    index = TitleIndex(TableStore(spark, f"{scratch}/title-index"))
    titles = spark.createDataFrame([("Moon Miner",), ("Moon Miners",), ("Star Forge: Origins",), ("Star Mine",)], "game_title string")
    index.build(titles, catalog(spark))
    assert {tuple(r) for r in index.matches().collect()} == {
        ("Moon Miner", "22", 0), ("Moon Miners", "22", 1), ("Star Forge: Origins", "11", 0)}
    assert index.refresh(catalog(spark)) == 0
    # Moon Miner is renamed and a game called Star Mines is new.
    renamed = [GOLDEN_CATALOG[0], (22, "sun-miner", "Sunlit Miner", None, None, 3, [], None),
               (33, "star-mines", "Star Mines", None, None, 1, [], None)]
    assert index.refresh(catalog(spark, renamed)) == 3
    assert {tuple(r) for r in index.matches().collect()} == {("Star Forge: Origins", "11", 0), ("Star Mine", "33", 1)}
