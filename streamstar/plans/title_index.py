"""A stored index of catalog names and the stored match of every title.

Matching titles by edit distance needs each catalog name cut into segments. The
index keeps these segments, the games behind each name, and the match that
every title found. When the catalog changes, only changed games are cut again,
and only titles within reach of a changed game's old or new name are matched
again; every other title keeps its match.

A title matches the game of an equally spelled name (distance 0), chosen as in
``enrichment.catalog_hits``; failing that, the nearest name within two edits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamstar.functions import match_key
from streamstar.operators import TableStore, best_row, segment_join, target_segments
from streamstar.plans.enrichment import DEFAULT_MAX_DISTANCE, catalog_hit_order, fuzzy_hit_order

GAMES, SEGMENTS, MATCHES = "title_index_games", "title_index_segments", "title_matches"


def _named_games(catalog: DataFrame) -> DataFrame:
    """What matching needs of the catalog: name key, id, whether it has a slug, ratings."""
    return (catalog.where("name IS NOT NULL")
            .select(match_key("name").alias("name_key"), "id", F.col("slug").isNotNull().alias("has_slug"), "ratings_count"))


class TitleIndex:
    """Index and matches in ``store``, published together."""

    def __init__(self, store: TableStore, max_distance: int = DEFAULT_MAX_DISTANCE):
        self.store = store
        self.max_distance = max_distance

    def _segments(self, names: DataFrame) -> DataFrame:
        return target_segments(names.select("name_key").distinct(), [], "name_key", self.max_distance)

    def _match(self, titles: DataFrame, games: DataFrame, segments: DataFrame) -> DataFrame:
        """(game_title, title_key, game_id, distance) for titles with a match, else NULLs."""
        keys = titles.select("title_key").distinct()
        near = (segment_join(keys, [], "title_key", segments, "name_key", self.max_distance)
                .join(games, "name_key").select("title_key", "distance", "id", "has_slug", "ratings_count"))
        # The best equally spelled game decides, even if it lacks a slug and so gives no match.
        equal = best_row(near.where("distance = 0"), ["title_key"], catalog_hit_order()).where("has_slug")
        close = best_row(near.where("has_slug"), ["title_key"], fuzzy_hit_order())
        found = (close.join(equal.select("title_key", F.col("id").alias("equal_id")), "title_key", "left")
                 .select("title_key", F.coalesce("equal_id", "id").cast("string").alias("game_id"),
                         F.when(F.col("equal_id").isNotNull(), 0).otherwise(F.col("distance")).cast("int").alias("distance")))
        return titles.join(found, "title_key", "left").select("game_title", "title_key", "game_id", "distance")

    def matches(self) -> DataFrame:
        """(game_title, game_id, distance) of every title that has a match."""
        return self.store.read(MATCHES).where("game_id IS NOT NULL").select("game_title", "game_id", "distance")

    def build(self, titles: DataFrame, catalog: DataFrame) -> None:
        """Index the whole ``catalog`` and match every title (``game_title``)."""
        store = self.store
        versions = {GAMES: store.write(GAMES, _named_games(catalog), publish=False)}
        games = store.read(GAMES, versions[GAMES])
        versions[SEGMENTS] = store.write(SEGMENTS, self._segments(games), publish=False)
        keyed = titles.select("game_title", match_key("game_title").alias("title_key"))
        matched = self._match(keyed, games, store.read(SEGMENTS, versions[SEGMENTS]))
        versions[MATCHES] = store.write(MATCHES, matched, publish=False)
        store.publish_many(versions)

    def refresh(self, catalog: DataFrame) -> int:
        """Follow a changed ``catalog``; returns how many titles were matched again."""
        store = self.store
        before, old_segments, matches = (store.read(t) for t in (GAMES, SEGMENTS, MATCHES))
        versions = {GAMES: store.write(GAMES, _named_games(catalog), publish=False)}
        games = store.read(GAMES, versions[GAMES])
        changed = games.exceptAll(before).unionByName(before.exceptAll(games)).select("name_key").distinct()
        changed = store.read("changed_names", store.write("changed_names", changed, publish=False))
        present = changed.join(games, "name_key", "left_semi")
        segments = old_segments.join(changed, "name_key", "left_anti").unionByName(self._segments(present))
        versions[SEGMENTS] = store.write(SEGMENTS, segments, publish=False)

        affected = segment_join(matches.select("title_key").distinct(), [], "title_key", self._segments(changed), "name_key",
                                self.max_distance).select("title_key").distinct()
        again = matches.join(affected, "title_key", "left_semi").select("game_title", "title_key")
        again = store.read("affected_titles", store.write("affected_titles", again, publish=False))
        rematched = self._match(again, games, store.read(SEGMENTS, versions[SEGMENTS]))
        kept = matches.join(again.select("game_title"), "game_title", "left_anti")
        versions[MATCHES] = store.write(MATCHES, kept.unionByName(rematched), publish=False)
        store.publish_many(versions)
        return again.count()
