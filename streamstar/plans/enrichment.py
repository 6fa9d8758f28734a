"""Title enrichment: matching free-text staging titles to catalog games.

Every distinct usable title is resolved once, never once per row. A title and
a catalog name match when their keys agree (lower-cased, separator runs
collapsed to '+', outer '+' stripped). Among the catalog rows sharing a key,
the hit is the one with the most ratings (NULL last), then the smallest id;
a hit without a slug gives no game, with no fallback to another candidate.

The games table stores the staging spelling as ``game_title``. When several
spellings hit one game, the row keeps the greatest spelling in byte order, so
streams stored under the other spellings miss the fact join; the title map
(``title_to_game_map``) keeps every spelling for plans that want them all.

Titles the exact key misses can be matched by edit distance between keys
(``fuzzy_title_match``), through an exact partition-filter join rather than a
cross product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamstar.functions import match_key, search_key, usable_title
from streamstar.operators import best_row, edit_distance_join
from streamstar.plans.warehouse import best_stream_rows, streams_from_best_rows



def catalog_hit_order() -> list:
    """Among catalog rows sharing a key: most ratings (NULL last), smallest id."""
    return [F.desc_nulls_last("ratings_count"), F.asc_nulls_last("id")]


def fuzzy_hit_order() -> list:
    """Among close catalog rows: nearest, then most ratings, then smallest id."""
    return [F.asc("distance"), F.desc_nulls_last("ratings_count"), F.asc_nulls_last("id")]

DEFAULT_MAX_DISTANCE = 2


def usable_title_rows(staging: DataFrame) -> DataFrame:
    return staging.where(usable_title("game_title"))


def distinct_titles(staging: DataFrame) -> DataFrame:
    """(game_title, n_rows): every distinct usable title and its row count."""
    return (usable_title_rows(staging).groupBy("game_title")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def title_search_keys(staging: DataFrame) -> DataFrame:
    """(game_title, search_key) for every distinct usable title."""
    titles = usable_title_rows(staging).select("game_title").distinct()
    return titles.select("game_title", search_key("game_title").alias("search_key"))


def catalog_hits(catalog: DataFrame) -> DataFrame:
    """The hit of every catalog key: most ratings, then smallest id."""
    rows = (catalog.where(F.col("name").isNotNull())
            .select("id", "slug", "name", "released", "rating", "ratings_count",
                    match_key("name").alias("match_key")))
    return best_row(rows, ["match_key"], catalog_hit_order())


def title_hits(titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Titles (a ``game_title`` column) joined to their catalog hit, slug present."""
    return hits_of_titles(titles, catalog_hits(catalog))


def hits_of_titles(titles: DataFrame, hits: DataFrame) -> DataFrame:
    """As ``title_hits``, from the ``catalog_hits`` of the catalog."""
    keyed = titles.select("game_title").withColumn("match_key", match_key("game_title"))
    return keyed.join(hits, "match_key", "inner").where(F.col("slug").isNotNull())


def games_from_title_pairs(pairs: DataFrame) -> DataFrame:
    """Games rows from (game_title, catalog row) pairs; greatest title per id."""
    rows = pairs.select(
        F.col("id").cast("string").alias("game_id"),
        F.col("slug").alias("game_slug"),
        "game_title",
        F.col("released").alias("release_date"),
        F.col("rating").cast("decimal(10,4)").alias("rating"),
        F.col("ratings_count").cast("int").alias("rating_count"))
    return best_row(rows, ["game_id"], [F.desc("game_title")])


def usable_titles(staging: DataFrame) -> DataFrame:
    return usable_title_rows(staging).select("game_title").distinct()


def build_games_from_catalog(staging: DataFrame, catalog: DataFrame) -> DataFrame:
    """The games dimension from exact search-key matches."""
    return games_from_title_pairs(title_hits(usable_titles(staging), catalog))


def title_to_game_map(staging: DataFrame, catalog: DataFrame) -> DataFrame:
    """(game_title, game_id) for every usable title with an exact hit."""
    return (title_hits(usable_titles(staging), catalog)
            .select("game_title", F.col("id").cast("string").alias("game_id")))


def unmatched_titles(staging: DataFrame, catalog: DataFrame) -> DataFrame:
    """Usable titles without an exact hit, with their volume."""
    volume = (usable_title_rows(staging).groupBy("game_title")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.countDistinct("stream_id").alias("n_streams")))
    matched = title_hits(volume.select("game_title"), catalog).select("game_title")
    return (volume.join(matched, "game_title", "left_anti")
            .select("game_title", match_key("game_title").alias("search_key"),
                    "n_rows", "n_streams"))


def fuzzy_title_pairs(staging: DataFrame, catalog: DataFrame,
                      max_distance: int = DEFAULT_MAX_DISTANCE) -> DataFrame:
    """Unmatched titles with their nearest catalog row (catalog columns kept)."""
    titles = (unmatched_titles(staging, catalog).select("game_title", "search_key"))
    title_keys = titles.select(F.col("search_key").alias("title_key")).distinct()
    games = (catalog.where(F.col("slug").isNotNull() & F.col("name").isNotNull())
             .select("id", "slug", "released", "rating", "ratings_count",
                     match_key("name").alias("catalog_key")))
    catalog_keys = games.select("catalog_key").distinct()
    close = edit_distance_join(title_keys, [], "title_key",
                               catalog_keys.select(F.col("catalog_key").alias("target_key")),
                               [], "target_key", max_distance)
    pairs = (titles.join(close.select(F.col("title_key").alias("search_key"),
                                      F.col("target_key").alias("catalog_key"), "distance"),
                         "search_key", "inner")
             .join(games, "catalog_key", "inner"))
    return best_row(pairs, ["game_title"], fuzzy_hit_order())


def fuzzy_title_match(staging: DataFrame, catalog: DataFrame,
                      max_distance: int = DEFAULT_MAX_DISTANCE) -> DataFrame:
    """(game_title, game_id, distance) for titles matched by edit distance."""
    return (fuzzy_title_pairs(staging, catalog, max_distance)
            .select("game_title", F.col("id").cast("string").alias("game_id"),
                    F.col("distance").cast("int").alias("distance")))


def all_title_pairs(staging: DataFrame, catalog: DataFrame,
                    max_distance: int = DEFAULT_MAX_DISTANCE) -> DataFrame:
    """Exact hits plus fuzzy hits (the two sets of titles are disjoint)."""
    cols = ["game_title", "id", "slug", "released", "rating", "ratings_count"]
    exact = title_hits(usable_titles(staging), catalog).select(*cols)
    fuzzy = fuzzy_title_pairs(staging, catalog, max_distance).select(*cols)
    return exact.unionByName(fuzzy)


def build_games_with_fuzzy_titles(staging: DataFrame, catalog: DataFrame,
                                  max_distance: int = DEFAULT_MAX_DISTANCE) -> DataFrame:
    """The games dimension from exact and edit-distance matches."""
    return games_from_title_pairs(all_title_pairs(staging, catalog, max_distance))


def build_streams_with_title_map(staging: DataFrame, catalog: DataFrame,
                                 max_distance: int = DEFAULT_MAX_DISTANCE) -> DataFrame:
    """The fact keyed through every spelling's game, exact or fuzzy."""
    title_map = (all_title_pairs(staging, catalog, max_distance)
                 .select("game_title", F.col("id").cast("string").alias("game_id")))
    return streams_from_best_rows(best_stream_rows(staging), title_map)


def title_spelling_variants(staging: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every staging spelling that resolves to a game, with its volume.

    (game_id, game_title, n_rows, is_stored): is_stored is true for the one
    spelling the games table keeps; the rows of the other spellings are what
    the exact-title fact join loses for that game.
    """
    volume = distinct_titles(staging)
    hits = title_hits(volume.select("game_title"), catalog).select(
        F.col("id").cast("string").alias("game_id"), "game_title")
    stored = games_from_title_pairs(title_hits(volume.select("game_title"), catalog)) \
        .select("game_id", F.col("game_title").alias("_stored"))
    return (hits.join(volume, "game_title").join(stored, "game_id")
            .select("game_id", "game_title", F.col("n_rows").cast("bigint"),
                    (F.col("game_title") == F.col("_stored")).alias("is_stored")))
