"""Title matching: exact keys, fuzzy matches against a brute-force search."""

from pyspark.sql import functions as F

from streamstar.functions import match_key
from streamstar.plans import enrichment
from streamstar.sources import read_table
from tests.test_operators import _levenshtein


def test_fuzzy_title_match_equals_brute_force(spark, small_dir):
    staging = read_table(spark, small_dir, "stream_rows")
    catalog = read_table(spark, small_dir, "game_catalog")
    got = {tuple(r) for r in enrichment.fuzzy_title_match(staging, catalog).collect()}

    titles = [(r.game_title, r.search_key) for r in enrichment.unmatched_titles(staging, catalog).collect()]
    games = [(r.id, r.k, r.ratings_count) for r in
             catalog.where("slug is not null and name is not null")
             .select("id", match_key("name").alias("k"), "ratings_count").collect()]
    want = set()
    for title, key in titles:
        scored = [(_levenshtein(key, k), -(rc if rc is not None else -1), rc is None, gid)
                  for gid, k, rc in games]
        close = [s for s in scored if s[0] <= 2]
        if close:
            best = min(close, key=lambda s: (s[0], s[2], s[1], s[3]))
            want.add((title, str(best[3]), best[0]))
    assert got == want
    assert got, "the small data folder should hold some near-miss titles"


def test_title_map_keeps_every_spelling(spark, small_dir):
    staging = read_table(spark, small_dir, "stream_rows")
    catalog = read_table(spark, small_dir, "game_catalog")
    title_map = enrichment.title_to_game_map(staging, catalog)
    games = enrichment.build_games_from_catalog(staging, catalog)
    assert title_map.select("game_id").distinct().count() == games.count()
    assert title_map.count() >= games.count()
    with_map = enrichment.build_streams_with_title_map(staging, catalog)
    exact = enrichment.build_streams_with_title_map(staging, catalog.where(F.lit(False)))
    assert exact.count() == 0
    assert with_map.count() >= enrichment.build_streams_with_title_map(
        staging, catalog, max_distance=0).count()


def _brute_force_fuzzy(spark, staging, catalog):
    titles = [(r.game_title, r.search_key) for r in enrichment.unmatched_titles(staging, catalog).collect()]
    games = [(r.id, r.k, r.ratings_count) for r in
             catalog.where("slug is not null and name is not null")
             .select("id", match_key("name").alias("k"), "ratings_count").collect()]
    pairs = []
    for title, key in titles:
        close = [(_levenshtein(key, k), rc is None, -(rc or 0), gid) for gid, k, rc in games]
        close = [c for c in close if c[0] <= 2]
        if close:
            pairs.append((title, min(close)[3]))
    return pairs


def _duckdb_with_pairs(folder, pairs, sql):
    import glob
    import os

    import duckdb
    import pandas as pd

    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    fuzzy_pairs = pd.DataFrame(pairs, columns=["game_title", "id"]).astype({"id": "int64"})
    con.register("fuzzy_pairs", fuzzy_pairs)
    return con.execute(sql).fetchall()


def test_fuzzy_games_and_fact_equal_brute_force(spark, small_dir):
    from streamstar.plans.warehouse_sql import WAREHOUSE_CTES

    staging = read_table(spark, small_dir, "stream_rows")
    catalog = read_table(spark, small_dir, "game_catalog")
    pairs = _brute_force_fuzzy(spark, staging, catalog)
    all_pairs = WAREHOUSE_CTES + """
        , pairs AS (
          SELECT game_title, id FROM title_hit
          UNION ALL SELECT game_title, id FROM fuzzy_pairs
        )"""
    games_sql = all_pairs + """
        SELECT CAST(c.id AS VARCHAR), c.slug, p.game_title, c.released, c.rating, c.ratings_count
        FROM pairs p JOIN game_catalog c ON c.id = p.id
        QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY p.game_title DESC) = 1"""
    want = sorted(map(tuple, _duckdb_with_pairs(small_dir, pairs, games_sql)))
    got = sorted(tuple(r) for r in enrichment.build_games_with_fuzzy_titles(staging, catalog).collect())
    assert [(g[0], g[1], g[2]) for g in got] == [(w[0], w[1], w[2]) for w in want]

    fact_sql = all_pairs + """
        SELECT b.stream_id, b.broadcaster_id, CAST(p.id AS VARCHAR), b.time_id, b.views,
          b.delay_setting, b.playback_bitrate, b.source_resolution
        FROM best_stream b JOIN pairs p ON p.game_title = b.game_title"""
    want = sorted(map(tuple, _duckdb_with_pairs(small_dir, pairs, fact_sql)))
    got = sorted(tuple(r) for r in enrichment.build_streams_with_title_map(staging, catalog).collect())
    assert got == want
