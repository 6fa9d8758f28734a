"""Jobs: one function per warehouse job, each taking (spark, data_dir).

``data_dir`` is a folder holding the input tables as ``<name>.parquet``
(``stream_rows``, ``raw_lines``, ``game_catalog``, ``catalog_changes``,
``search_responses``). Jobs that write tables write them as versioned Parquet
under a fresh run folder below ``warehouse_root(spark)``; each returns its
result as a DataFrame without collecting it.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamstar.operators import TableStore
from streamstar.plans import (audience, catalog, diagnostics, enrichment, learned_titles, load, merges,
                              monitoring, reports, responses, sketches, staging, warehouse)
from streamstar.plans.history import DeliveryHistory
from streamstar.plans.title_index import TitleIndex
from streamstar.session import new_run_dir
from streamstar.sources import read_table
from streamstar.sources.delivery import read_delivery_lines
from streamstar.streaming import best_rows as streaming_best
from streamstar.streaming.deliveries import DeliveryIngest
from streamstar.streaming.files import FileWarehouse
from streamstar.streaming.incremental import IncrementalWarehouse, replay_differences

log = logging.getLogger("streamstar")

# The example reporting period and month of the packaged jobs.
PERIOD_START = dt.date(2015, 2, 1)
PERIOD_END = dt.date(2015, 2, 15)
REPORT_YEAR, REPORT_MONTH = 2015, 2
TOP_K = 10
# The delivery fed a second time by the replay check.
REPLAY_DAY = dt.date(2015, 2, 10)
# The last delivery day of the first load in the packaged merge jobs.
FIRST_LOAD_LAST_DAY = dt.date(2015, 2, 14)
# The faulty delivery of the packaged withdrawal.
WITHDRAWN_DAY = dt.date(2015, 2, 10)


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_rows")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_catalog")


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_responses")


def _warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return warehouse.build_warehouse(_staging(spark, data_dir), _catalog(spark, data_dir))


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, job))


# --- dimensions and fact -------------------------------------------------------------

def dim_broadcasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the broadcaster dimension built from all staging rows."""
    store = _store(spark, "dim_broadcasters")
    store.write("broadcasters", warehouse.build_broadcasters(_staging(spark, data_dir)))
    return store.read("broadcasters")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension and the start-time texts that did not parse."""
    staging = _staging(spark, data_dir)
    store = _store(spark, "dim_time")
    store.write("time", warehouse.build_time(staging))
    store.write("unparsable_stream_times", diagnostics.unparsable_stream_times(staging))
    return store.read("time")


def dim_games_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the game dimension matched through catalog search keys."""
    staging = _staging(spark, data_dir)
    n_titles = enrichment.usable_titles(staging).count()
    log.info("resolving %d distinct usable titles against the catalog", n_titles)
    store = _store(spark, "dim_games_from_catalog")
    store.write("games", enrichment.build_games_from_catalog(staging, _catalog(spark, data_dir)))
    return store.read("games")


def dim_games_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the game dimension from stored search answers."""
    staging = _staging(spark, data_dir)
    answers = _responses(spark, data_dir)
    missing = (responses.title_answers(staging, answers).where(F.col("id").isNull()).count())
    log.info("%d distinct usable titles have no usable stored answer", missing)
    store = _store(spark, "dim_games_from_responses")
    store.write("games", responses.build_games_from_responses(staging, answers))
    return store.read("games")


def fact_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write games, then the stream fact keyed to them."""
    staging = _staging(spark, data_dir)
    store = _store(spark, "fact_streams")
    store.write("games", enrichment.build_games_from_catalog(staging, _catalog(spark, data_dir)))
    store.write("streams", warehouse.build_streams(staging, store.read("games")))
    return store.read("streams")


# --- reports -------------------------------------------------------------------------

def top_broadcasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten broadcaster-months with the most views over the warehouse."""
    w = _warehouse(spark, data_dir)
    return reports.top_broadcasters(w["streams"], w["broadcasters"], TOP_K)


def top_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten game-months with the most streams over the warehouse."""
    w = _warehouse(spark, data_dir)
    return reports.top_games(w["streams"], w["games"], TOP_K)


def top_broadcasters_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start day, the ten broadcaster names with the most views."""
    w = _warehouse(spark, data_dir)
    return reports.top_broadcasters_by_day(w["streams"], w["broadcasters"], TOP_K)


def top_broadcasters_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten broadcaster names with the most views in the report month."""
    w = _warehouse(spark, data_dir)
    return reports.top_broadcasters_in_month(w["streams"], w["broadcasters"],
                                             REPORT_YEAR, REPORT_MONTH, TOP_K)


def top_games_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten games with the most streams in the report month."""
    w = _warehouse(spark, data_dir)
    return reports.top_games_in_month(w["streams"], w["games"], REPORT_YEAR, REPORT_MONTH, TOP_K)


def streams_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams and views by weekday (Sunday 0) and hour of start."""
    return reports.streams_by_weekday_hour(_warehouse(spark, data_dir)["streams"])


def views_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams, channels and views by the channel's cleaned language."""
    w = _warehouse(spark, data_dir)
    return reports.views_by_language(w["streams"], w["broadcasters"])


def game_period_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game and day of the period: streams, views, followers of its channels."""
    w = _warehouse(spark, data_dir)
    return reports.game_period_measures(w["streams"], w["games"], w["broadcasters"],
                                        PERIOD_START, PERIOD_END)


def broadcaster_period_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and day of the period: streams and views, beside followers."""
    w = _warehouse(spark, data_dir)
    return reports.broadcaster_period_measures(w["streams"], w["broadcasters"],
                                               PERIOD_START, PERIOD_END)


def partner_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top non-partners to approach and partners to watch, by views then followers."""
    w = _warehouse(spark, data_dir)
    return reports.partner_prospects(w["streams"], w["broadcasters"], TOP_K)


def game_trends_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams, views and games per catalog genre."""
    return reports.game_trends_by_list(_warehouse(spark, data_dir)["streams"],
                                       _catalog(spark, data_dir), "genres", "genre")


def game_trends_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams, views and games per catalog publisher."""
    return reports.game_trends_by_list(_warehouse(spark, data_dir)["streams"],
                                       _catalog(spark, data_dir), "publishers", "publisher")


def game_trends_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams, views and games per release year of the game streamed."""
    w = _warehouse(spark, data_dir)
    return reports.game_trends_by_release_year(w["streams"], w["games"])


def audience_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams, views and followers of every game and broadcaster per day, week, month and year."""
    return audience.audience_by_period(_loaded(spark, data_dir, "audience_by_period"))


def companion_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each game the games that the same broadcasters stream most."""
    w = _loaded(spark, data_dir, "companion_games")
    return audience.companion_games(w["streams"], w["games"], k=TOP_K)


def campaign_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each game the broadcasters that stream its companions but not the game."""
    w = _loaded(spark, data_dir, "campaign_targets")
    return audience.campaign_targets(audience.companion_games(w["streams"], w["games"], k=TOP_K), w, TOP_K)


def game_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the broadcasters that took up a game stream it in later weeks."""
    w = _loaded(spark, data_dir, "game_retention")
    return audience.game_retention(w["streams"], w["games"])


# --- deliveries over time --------------------------------------------------------------

def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and distinct values of every column per delivery, beside earlier ones."""
    return monitoring.delivery_profile(_staging(spark, data_dir))


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followers of each channel from delivery to delivery, with their gains."""
    staging_rows = _staging(spark, data_dir)
    return monitoring.follower_growth(staging_rows, warehouse.build_broadcasters(staging_rows))


def partner_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write when each channel gained or lost partner status, beside the warehouse."""
    store, staging_rows = _store(spark, "partner_periods"), _staging(spark, data_dir)
    w = load.read_tables(store, load.write_tables(store, staging_rows, _catalog(spark, data_dir)))
    store.write("partner_periods", monitoring.partner_periods(staging_rows, w["broadcasters"], w["streams"]))
    return store.read("partner_periods")


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered after the start day of their stream, by delay in days."""
    return monitoring.late_rows_report(_staging(spark, data_dir))


# --- enrichment ----------------------------------------------------------------------

def distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct usable titles with their row counts; logs how many there are."""
    titles = enrichment.distinct_titles(_staging(spark, data_dir))
    log.info("staging holds %d distinct usable titles", titles.count())
    return titles


def title_search_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search key of every distinct usable title."""
    return enrichment.title_search_keys(_staging(spark, data_dir))


def title_to_game_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable title with an exact catalog hit, mapped to its game id."""
    return enrichment.title_to_game_map(_staging(spark, data_dir), _catalog(spark, data_dir))


def unmatched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable titles without an exact hit: the work list for fuzzy matching."""
    return enrichment.unmatched_titles(_staging(spark, data_dir), _catalog(spark, data_dir))


def title_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling resolving to a game, and whether it is the stored one."""
    return enrichment.title_spelling_variants(_staging(spark, data_dir), _catalog(spark, data_dir))


def fuzzy_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched titles matched to the nearest catalog game within two edits."""
    return enrichment.fuzzy_title_match(_staging(spark, data_dir), _catalog(spark, data_dir))


def learned_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from stored search answers, then match the unmatched titles never searched."""
    store, cat = _store(spark, "learned_title_match"), _catalog(spark, data_dir)
    answers = responses.first_hit_per_title(_responses(spark, data_dir)).where("game_id IS NOT NULL")
    if learned_titles.learn_title_model(store, answers, cat):
        quality = store.read(learned_titles.QUALITY).first()
        log.info("held-out titles matched with precision %s and recall %s", quality.precision, quality.recall)
    known = answers.join(cat.select(F.col("id").cast("string").alias("game_id")), "game_id", "left_semi")
    titles = enrichment.unmatched_titles(_staging(spark, data_dir), cat).join(
        known.select(F.col("title").alias("game_title")), "game_title", "left_anti")
    return learned_titles.match_titles(store, titles, cat)


def dim_games_with_fuzzy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the game dimension from exact and edit-distance matches."""
    store = _store(spark, "dim_games_with_fuzzy_titles")
    store.write("games", enrichment.build_games_with_fuzzy_titles(
        _staging(spark, data_dir), _catalog(spark, data_dir)))
    return store.read("games")


def fact_streams_with_title_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream fact keyed through every spelling's game, exact or fuzzy."""
    return enrichment.build_streams_with_title_map(_staging(spark, data_dir),
                                                   _catalog(spark, data_dir))


# --- diagnostics ---------------------------------------------------------------------

def unparsable_stream_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start-time texts that do not parse, with their row counts."""
    return diagnostics.unparsable_stream_times(_staging(spark, data_dir))


def dropped_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows the fact cannot use, counted by their first reason."""
    return diagnostics.dropped_rows_report(_staging(spark, data_dir))


def lost_streams_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the fact drops because their best row's title has no stored game."""
    return diagnostics.lost_streams_report(_staging(spark, data_dir), _catalog(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files whose rows exactly copy another delivered file's rows."""
    return diagnostics.redelivered_files(_staging(spark, data_dir))


def broadcaster_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels seen under two or more names."""
    return diagnostics.broadcaster_renames(_staging(spark, data_dir))


def namesake_broadcasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names used by two or more channels."""
    return diagnostics.namesake_broadcasters(_staging(spark, data_dir))


def game_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams observed under two or more usable titles."""
    return diagnostics.game_switches(_staging(spark, data_dir))


# --- stored search answers -----------------------------------------------------------

def scan_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored search answer with its outcome and hit count."""
    return responses.scan_search_responses(_responses(spark, data_dir))


def search_response_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit of every readable stored answer, typed, in the service's order."""
    return responses.search_response_hits(_responses(spark, data_dir))


def first_hit_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per searched title, the first hit of its latest answer (or none)."""
    return responses.first_hit_per_title(_responses(spark, data_dir))


# --- delivered files -----------------------------------------------------------------
# These take the delivery folder itself: every file below it is one delivered file.

def stage_delivery(spark: SparkSession, folder: str, header: bool = False,
                   store: TableStore | None = None) -> DataFrame:
    """File-level load of a delivery folder into staging.

    Accepted files are appended to the ``staging`` table, partitioned by the
    delivery day folder; bad lines of rejected files go to ``quarantine`` with
    their reasons. Returns the staged rows of this delivery.
    """
    store = store or _store(spark, "stage_delivery")
    rows, bad = staging.stage_files(read_delivery_lines(spark, folder, header=header))
    _append_staged(store, rows, bad)
    return _appended(store)


def stage_delivery_row_level(spark: SparkSession, folder: str,
                             store: TableStore | None = None) -> DataFrame:
    """Row-level load: every good line is staged, bad lines are quarantined."""
    store = store or _store(spark, "stage_delivery_row_level")
    rows, bad = staging.stage_lines(read_delivery_lines(spark, folder))
    _append_staged(store, rows, bad)
    return _appended(store)


def _append_staged(store: TableStore, rows: DataFrame, bad: DataFrame) -> None:
    store.append("quarantine", bad)
    store.append("staging", rows.withColumn("delivery_day", F.split("source_file", "/")[0]),
                 partition_by=["delivery_day"])


def _appended(store: TableStore) -> DataFrame:
    return store.read_appended("staging").drop("delivery_day")


def stream_stage_deliveries(spark: SparkSession, folder: str,
                            max_files_per_trigger: int | None = None, root: str | None = None) -> DataFrame:
    """Ingest the files of a delivery folder as a stream; returns staging.

    Run again with the same ``root`` for later arrivals.
    """
    ingest = DeliveryIngest(root or new_run_dir(spark, "stream_stage_deliveries"), folder)
    ingest.run(spark, max_files_per_trigger)
    return ingest.staging(spark)


def warehouse_from_files(spark: SparkSession, folder: str, catalog_rows: DataFrame, delimiter: str = "\t",
                         header: bool = False, store: TableStore | None = None) -> DataFrame:
    """Load every file that has arrived in a delivery folder into the warehouse;
    returns its streams. Run again with the same ``store`` for later arrivals."""
    files = FileWarehouse(store or _store(spark, "warehouse_from_files"), catalog_rows, folder, delimiter, header)
    files.run()
    return files.history.tables()["streams"]


def check_row_types(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every delivered line that does not fit the layout."""
    store = _store(spark, "check_row_types")
    store.write("rejects", staging.check_row_types(read_delivery_lines(spark, folder)))
    return store.read("rejects")


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files a file-level load rejects, with line counts and the first bad line."""
    return staging.rejected_files(read_delivery_lines(spark, folder))


def delivery_load_audit(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Account for every entry of ``manifest`` (source_file, n_lines)."""
    return staging.delivery_load_audit(manifest, read_delivery_lines(spark, folder))


# --- full load, checks, publish, marts ------------------------------------------------

def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_changes")


def _loaded(spark: SparkSession, data_dir: str, job: str) -> dict[str, DataFrame]:
    """Tables written but not checked, so that a report can list what is wrong."""
    store = _store(spark, job)
    return load.read_tables(store, load.write_tables(store, _staging(spark, data_dir), _catalog(spark, data_dir)))


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all history, write and check the four tables; (table_name, n_rows)."""
    store = _store(spark, "load_warehouse")
    counts = load.load_warehouse(store, _staging(spark, data_dir), _catalog(spark, data_dir))
    store.write("load_counts", counts)
    return store.read("load_counts")


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, then list NULL or repeated keys of its tables."""
    return load.primary_key_report(_loaded(spark, data_dir, "check_primary_key"))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, then count NULLs in every required column."""
    return load.not_null_report(_loaded(spark, data_dir, "check_not_null"))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, then list fact keys missing from their dimensions."""
    return load.foreign_key_report(_loaded(spark, data_dir, "check_foreign_keys"))


def audit_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write candidate tables, check them and publish only when clean."""
    store = _store(spark, "audit_and_publish")
    return load.audit_and_publish(store, _staging(spark, data_dir), _catalog(spark, data_dir))


def withdraw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery, take one day out again, and list the streams that
    this removes, changes or adds."""
    history = DeliveryHistory(_store(spark, "withdraw_delivery"), _catalog(spark, data_dir))
    history.load(_staging(spark, data_dir))
    return history.withdraw(WITHDRAWN_DAY)


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marts written after a first load, then refreshed month by month after
    a reload of the whole history; returns the refreshed marts."""
    staging_rows = _staging(spark, data_dir)
    cat = _catalog(spark, data_dir)
    store = _store(spark, "refresh_marts")
    path = f"{store.root}/marts"
    first = load.read_tables(store, load.write_tables(
        store, merges.staging_until(staging_rows, FIRST_LOAD_LAST_DAY), cat))
    load.refresh_marts(spark, path, None, first)
    second = load.read_tables(store, load.write_tables(store, staging_rows, cat))
    load.refresh_marts(spark, path, first, second)
    return load.read_marts(spark, path)


# --- merges ---------------------------------------------------------------------------

def upsert_broadcasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broadcasters loaded up to the first load's last day, then merged with a
    rerun over all staging; the merge is written as a new version."""
    store = _store(spark, "upsert_broadcasters")
    staging_rows = _staging(spark, data_dir)
    store.write("broadcasters", warehouse.build_broadcasters(
        merges.staging_until(staging_rows, FIRST_LOAD_LAST_DAY)))
    store.write("broadcasters", merges.merge_broadcasters(
        store.read("broadcasters"), warehouse.build_broadcasters(staging_rows)))
    return store.read("broadcasters")


def upsert_stream_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams loaded up to the first load's last day, then merged (views only)
    with a rerun over all staging."""
    store = _store(spark, "upsert_stream_views")
    staging_rows, cat = _staging(spark, data_dir), _catalog(spark, data_dir)
    early = merges.staging_until(staging_rows, FIRST_LOAD_LAST_DAY)
    store.write("streams", warehouse.build_streams(early, enrichment.build_games_from_catalog(early, cat)))
    source = warehouse.build_streams(staging_rows, enrichment.build_games_from_catalog(staging_rows, cat))
    store.write("streams", merges.merge_streams(store.read("streams"), source))
    return store.read("streams")


def insert_new_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time rows up to the first load's last day, then only the unseen start
    times of later deliveries appended."""
    store = _store(spark, "insert_new_times")
    staging_rows = _staging(spark, data_dir)
    store.append("time", warehouse.build_time(merges.staging_until(staging_rows, FIRST_LOAD_LAST_DAY)))
    later = warehouse.parsed_times(merges.staging_after(staging_rows, FIRST_LOAD_LAST_DAY))
    current = store.read_appended("time")
    new_rows = warehouse.time_rows(later.join(current.select("time_id"), "time_id", "left_anti"))
    store.append("time", new_rows)
    return store.read_appended("time")


def upsert_games_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games resolved up to the first load's last day, then replaced by id with
    a rerun over all staging."""
    store = _store(spark, "upsert_games_replace")
    staging_rows, cat = _staging(spark, data_dir), _catalog(spark, data_dir)
    store.write("games", enrichment.build_games_from_catalog(
        merges.staging_until(staging_rows, FIRST_LOAD_LAST_DAY), cat))
    store.write("games", merges.merge_games(
        store.read("games"), enrichment.build_games_from_catalog(staging_rows, cat)))
    return store.read("games")


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog refreshed with the change feed as a new version."""
    store = _store(spark, "catalog_refresh")
    store.write("game_catalog", catalog.refresh_catalog(_catalog(spark, data_dir),
                                                        _changes(spark, data_dir)))
    return store.read("game_catalog")


def games_after_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the catalog, then upsert games re-resolved against it."""
    store = _store(spark, "games_after_catalog_refresh")
    staging_rows, cat = _staging(spark, data_dir), _catalog(spark, data_dir)
    store.write("games", enrichment.build_games_from_catalog(staging_rows, cat))
    store.write("game_catalog", catalog.refresh_catalog(cat, _changes(spark, data_dir)))
    refreshed = enrichment.build_games_from_catalog(staging_rows, store.read("game_catalog"))
    store.write("games", merges.merge_games(store.read("games"), refreshed))
    return store.read("games")


def title_matches_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all titles, refresh the catalog, and match again the titles that it
    can affect; returns each title's old and new game."""
    index = TitleIndex(_store(spark, "title_matches_after_refresh"))
    cat = _catalog(spark, data_dir)
    index.build(enrichment.usable_titles(_staging(spark, data_dir)), cat)
    before = index.matches().toDF("game_title", "old_game_id", "old_distance")
    n = index.refresh(catalog.refresh_catalog(cat, _changes(spark, data_dir)))
    log.info("%d titles were matched again after the catalog changed", n)
    return before.join(index.matches().toDF("game_title", "new_game_id", "new_distance"), "game_title", "full")


# --- streaming ------------------------------------------------------------------------

def _landing(data_dir: str) -> str:
    """The staged observations, one file or a folder of files, read as a stream."""
    return f"{data_dir}/stream_rows.parquet"


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries into the warehouse day by day; returns streams."""
    engine = IncrementalWarehouse(_store(spark, "incremental_load"), _catalog(spark, data_dir))
    engine.run(spark, _landing(data_dir))
    return engine.store.read("streams")


def stream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries in day by day; returns the streams that each day inserted or changed."""
    engine = IncrementalWarehouse(_store(spark, "stream_changes"), _catalog(spark, data_dir), record_changes=True)
    engine.run(spark, _landing(data_dir))
    return engine.store.read("stream_changes")


def streaming_top_broadcasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-broadcasters report, refreshed after each streamed delivery."""
    engine = IncrementalWarehouse(_store(spark, "streaming_top_broadcasters"),
                                  _catalog(spark, data_dir), report_k=TOP_K)
    engine.run(spark, _landing(data_dir))
    return engine.store.read("top_broadcasters")


def streaming_best_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold streamed deliveries into the best qualifying row per stream."""
    store = _store(spark, "streaming_best_rows")
    return streaming_best.run_best_rows(spark, _landing(data_dir), store, streaming_best.stream_state(store))


def streaming_best_broadcaster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold streamed deliveries into the best raw row per channel."""
    store = _store(spark, "streaming_best_broadcaster_rows")
    return streaming_best.run_best_rows(spark, _landing(data_dir), store,
                                        streaming_best.broadcaster_state(store))


def replay_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery, feed one day again, and list rows that changed."""
    store = _store(spark, "replay_delivery_check")
    engine = IncrementalWarehouse(store, _catalog(spark, data_dir))
    engine.run(spark, _landing(data_dir))
    # Versions never change once written, so these frames keep the tables before the replay.
    before = engine.tables()
    redelivery = f"{store.root}/redelivery"
    (_staging(spark, data_dir).where(F.col("batch_day") == F.lit(REPLAY_DAY))
     .write.mode("errorifexists").parquet(redelivery))
    engine.run(spark, redelivery, source_name="redelivery")
    after = engine.tables()
    diff = replay_differences(before, after)
    store.write("replay_differences", diff)
    return store.read("replay_differences")


# --- approximate answers ----------------------------------------------------------------

def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct usable titles (HLL sketch)."""
    return sketches.approx_distinct_titles(_staging(spark, data_dir))


def approx_broadcasters_per_game_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct channels per game and month (HLL sketches)."""
    w = _warehouse(spark, data_dir)
    return sketches.approx_broadcasters_per_game_month(w["streams"], w["games"])


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles holding at least one percent of usable rows, with their share."""
    return sketches.approx_heavy_titles(_staging(spark, data_dir))
