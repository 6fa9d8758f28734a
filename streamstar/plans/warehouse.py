"""The star schema: broadcasters, time and games dimensions and the streams fact.

All four tables are re-derived from the whole staging history on every load,
so views and followers are peaks over everything seen, and a reload of the
same history changes nothing. Each builder is a lazy DataFrame plan.

broadcasters
    One row per channel from its best observation over all staging rows,
    whatever their title: most followers (NULL ranks above every number), then
    the greatest raw partner text (NULL first), then name and raw language
    ascending. The language is cleaned and the partner text becomes a flag.
time
    One row per distinct well-formed start time with its calendar parts; not
    a dense calendar.
games
    Each distinct usable staging title is matched to the catalog by search
    key; see ``streamstar.plans.enrichment``.
streams
    The best qualifying observation of each stream: most views (NULL first),
    ties broken by start time, title, broadcaster, delay, bitrate and
    resolution ascending. The stream is kept only when that row's exact title
    is the title of a games row; a losing row never stands in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamstar import schemas
from streamstar.functions import (calendar_parts, clean_language, parse_stream_time,
                                  partner_flag, usable_title)
from streamstar.operators import best_row


def broadcaster_order() -> list:
    """Best observation of a channel first."""
    return [
        F.desc_nulls_first("broadcaster_followers"),
        F.desc_nulls_first("partner_status"),
        F.asc_nulls_last("broadcaster_name"),
        F.asc_nulls_last("broadcaster_language"),
    ]


def stream_order() -> list:
    """Best observation of a stream first."""
    return [
        F.desc_nulls_first("views"),
        F.asc_nulls_last("time_id"),
        F.asc_nulls_last("game_title"),
        F.asc_nulls_last("broadcaster_id"),
        F.asc_nulls_last("delay_setting"),
        F.asc_nulls_last("playback_bitrate"),
        F.asc_nulls_last("source_resolution"),
    ]


BEST_BROADCASTER_COLUMNS = ["broadcaster_id", "broadcaster_name", "broadcaster_followers",
                            "partner_status", "broadcaster_language"]
BEST_STREAM_COLUMNS = ["stream_id", "views", "time_id", "game_title", "broadcaster_id",
                       "broadcaster_name", "delay_setting", "playback_bitrate",
                       "source_resolution"]


def broadcaster_candidates(staging: DataFrame, *extra: str) -> DataFrame:
    """Rows that can describe a channel: id and name present. ``extra`` columns are kept."""
    return (staging.where(F.col("broadcaster_id").isNotNull() & F.col("broadcaster_name").isNotNull())
            .select(*BEST_BROADCASTER_COLUMNS, *extra))


def best_broadcaster_rows(staging: DataFrame) -> DataFrame:
    """Raw best observation per channel (uncleaned)."""
    return best_row(broadcaster_candidates(staging), ["broadcaster_id"], broadcaster_order())


def clean_broadcasters(best_rows: DataFrame) -> DataFrame:
    """Dimension rows from raw best observations."""
    return best_rows.select(
        "broadcaster_id", "broadcaster_name", "broadcaster_followers",
        clean_language("broadcaster_language").alias("broadcaster_language"),
        partner_flag("partner_status").alias("partner_status"))


def build_broadcasters(staging: DataFrame) -> DataFrame:
    return clean_broadcasters(best_broadcaster_rows(staging))


def parsed_times(staging: DataFrame, *extra: str) -> DataFrame:
    """Distinct parsed start times of all staging rows, per value of the ``extra`` columns."""
    return (staging.select(parse_stream_time("stream_time").alias("time_id"), *extra)
            .where(F.col("time_id").isNotNull()).distinct())


def time_rows(times: DataFrame) -> DataFrame:
    """Calendar parts of a column of distinct ``time_id`` values."""
    return times.select("time_id", *calendar_parts("time_id"))


def build_time(staging: DataFrame) -> DataFrame:
    return time_rows(parsed_times(staging))


def qualifying_stream_rows(staging: DataFrame, *extra: str) -> DataFrame:
    """Rows the fact can use: ids, name, usable title and a parsable start. ``extra`` columns are kept."""
    return (staging
            .where(F.col("stream_id").isNotNull() & F.col("broadcaster_id").isNotNull()
                   & F.col("broadcaster_name").isNotNull() & usable_title("game_title"))
            .withColumn("time_id", parse_stream_time("stream_time"))
            .where(F.col("time_id").isNotNull())
            .select(*BEST_STREAM_COLUMNS, *extra))


def best_stream_rows(staging: DataFrame) -> DataFrame:
    """Best qualifying observation per stream, whether or not its title has a game."""
    return best_row(qualifying_stream_rows(staging), ["stream_id"], stream_order())


def title_game_ids(games: DataFrame) -> DataFrame:
    """(game_title, game_id): the smallest game id per stored title."""
    return games.groupBy("game_title").agg(F.min("game_id").alias("game_id"))


def streams_from_best_rows(best_rows: DataFrame, title_map: DataFrame) -> DataFrame:
    """Key best rows to games through a (game_title, game_id) map; unmatched drop."""
    return (best_rows.join(title_map, "game_title", "inner")
            .select(*[f.name for f in schemas.STREAMS.fields]))


def build_streams(staging: DataFrame, games: DataFrame) -> DataFrame:
    return streams_from_best_rows(best_stream_rows(staging), title_game_ids(games))


def build_warehouse(staging: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The four tables as lazy plans over one staging history and catalog."""
    from streamstar.plans.enrichment import build_games_from_catalog

    games = build_games_from_catalog(staging, catalog)
    return {
        "broadcasters": build_broadcasters(staging),
        "time": build_time(staging),
        "games": games,
        "streams": build_streams(staging, games),
    }
