"""Reports over the loaded warehouse.

Two habits keep these cheap at scale:

* The fact's ``time_id`` is a foreign key into ``time`` (the load checks it),
  and the calendar parts stored in ``time`` are a pure function of
  ``time_id``. Reports therefore read year, month, day, weekday and hour from
  ``time_id`` with the same expressions that built ``time`` instead of joining
  a dimension that grows with the data.
* Sums and counts are aggregated per dimension key (broadcaster id, game id)
  before the join that brings in names, so the join sees one row per key and
  period rather than one per stream. Regrouping by name afterwards gives the
  same totals because the measures are decomposable, NULL sums included.

Top-k reports keep NULL sums first where views are ranked (a channel whose
every view count is unknown ranks above any number, the same way the best
observation of a stream treats an unknown view count), and break ties by the group keys ascending in byte
order so the output is deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamstar.functions import calendar_part


def with_calendar(streams: DataFrame, *parts: str) -> DataFrame:
    """Add calendar parts of ``time_id`` (and ``day`` as a date if asked)."""
    cols = []
    for p in parts:
        if p == "date":
            cols.append(F.to_date("time_id").alias("date"))
        else:
            cols.append(calendar_part(p, "time_id"))
    return streams.select("*", *cols)


def _sum_views(col="views"):
    return F.sum(col).cast("bigint")


def top_broadcasters(streams: DataFrame, broadcasters: DataFrame, k: int = 10) -> DataFrame:
    """The k broadcaster-months with the most views; namesakes merge."""
    per_id = (with_calendar(streams, "year", "month")
              .groupBy("broadcaster_id", "year", "month").agg(_sum_views().alias("views")))
    named = per_id.join(broadcasters.select("broadcaster_id", "broadcaster_name"), "broadcaster_id")
    grouped = named.groupBy("broadcaster_name", "year", "month").agg(_sum_views().alias("views"))
    return (grouped.orderBy(F.desc_nulls_first("views"), "broadcaster_name", "year", "month")
            .limit(k))


def top_games(streams: DataFrame, games: DataFrame, k: int = 10) -> DataFrame:
    """The k game-months with the most streams."""
    per_id = (with_calendar(streams, "year", "month")
              .groupBy("game_id", "year", "month").agg(F.count(F.lit(1)).alias("streams")))
    named = per_id.join(games.select("game_id", "game_title"), "game_id")
    grouped = (named.groupBy("game_title", "year", "month")
               .agg(F.sum("streams").cast("bigint").alias("streams")))
    return grouped.orderBy(F.desc("streams"), "game_title", "year", "month").limit(k)


def top_broadcasters_by_day(streams: DataFrame, broadcasters: DataFrame, k: int = 10) -> DataFrame:
    """Per start day, the k broadcaster names with the most views."""
    per_id = (with_calendar(streams, "date")
              .groupBy("broadcaster_id", F.col("date").alias("day"))
              .agg(_sum_views().alias("views")))
    named = per_id.join(broadcasters.select("broadcaster_id", "broadcaster_name"), "broadcaster_id")
    grouped = named.groupBy("day", "broadcaster_name").agg(_sum_views().alias("views"))
    window = Window.partitionBy("day").orderBy(F.desc_nulls_first("views"), "broadcaster_name")
    return (grouped.withColumn("rank", F.row_number().over(window).cast("int"))
            .where(F.col("rank") <= k)
            .select("day", "rank", "broadcaster_name", "views"))


def _ntz(moment: dt.datetime):
    """A TIMESTAMP_NTZ literal, built from text so no time zone is applied."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _month_filter(year: int, month: int):
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return (F.col("time_id") >= _ntz(start)) & (F.col("time_id") < _ntz(end))


def top_broadcasters_in_month(streams: DataFrame, broadcasters: DataFrame,
                              year: int, month: int, k: int = 10) -> DataFrame:
    per_id = (streams.where(_month_filter(year, month))
              .groupBy("broadcaster_id").agg(_sum_views().alias("views")))
    named = per_id.join(broadcasters.select("broadcaster_id", "broadcaster_name"), "broadcaster_id")
    grouped = named.groupBy("broadcaster_name").agg(_sum_views().alias("views"))
    return grouped.orderBy(F.desc_nulls_first("views"), "broadcaster_name").limit(k)


def top_games_in_month(streams: DataFrame, games: DataFrame,
                       year: int, month: int, k: int = 10) -> DataFrame:
    per_id = (streams.where(_month_filter(year, month))
              .groupBy("game_id").agg(F.count(F.lit(1)).alias("streams")))
    named = per_id.join(games.select("game_id", "game_title"), "game_id")
    grouped = named.groupBy("game_title").agg(F.sum("streams").cast("bigint").alias("streams"))
    return grouped.orderBy(F.desc("streams"), "game_title").limit(k)


def streams_by_weekday_hour(streams: DataFrame) -> DataFrame:
    return (with_calendar(streams, "weekday", "hour").groupBy("weekday", "hour")
            .agg(F.count(F.lit(1)).alias("n_streams"), _sum_views().alias("total_views")))


def views_by_language(streams: DataFrame, broadcasters: DataFrame) -> DataFrame:
    per_id = (streams.groupBy("broadcaster_id")
              .agg(F.count(F.lit(1)).alias("n_streams"), _sum_views().alias("views")))
    joined = per_id.join(broadcasters.select("broadcaster_id", "broadcaster_language"),
                         "broadcaster_id")
    return (joined.groupBy("broadcaster_language")
            .agg(F.sum("n_streams").cast("bigint").alias("n_streams"),
                 F.count(F.lit(1)).cast("bigint").alias("n_broadcasters"),
                 _sum_views().alias("total_views")))


def _period(streams: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end, dt.time())
    return streams.where((F.col("time_id") >= _ntz(lo)) & (F.col("time_id") < _ntz(hi)))


def _grain_start(grain: str) -> Column:
    """First day of the ``day``, ``week``, ``month``, ``quarter`` or ``year`` of ``time_id``, as ``day``."""
    return F.date_trunc(grain, "time_id").cast("date").alias("day")


def game_period_measures(streams: DataFrame, games: DataFrame, broadcasters: DataFrame,
                         start: dt.date, end: dt.date, grain: str = "day") -> DataFrame:
    """Per game title and day (or other ``grain``) in [start, end): streams, views, and
    the followers of its distinct broadcasters (each channel counted once)."""
    per_channel = (_period(streams, start, end)
                   .groupBy("game_id", _grain_start(grain), "broadcaster_id")
                   .agg(F.count(F.lit(1)).alias("n"), _sum_views().alias("sv"),
                        F.count("views").alias("nv")))
    joined = (per_channel.join(games.select("game_id", "game_title"), "game_id")
              .join(broadcasters.select("broadcaster_id", "broadcaster_followers"), "broadcaster_id"))
    # One row per (title, day, channel): a channel under two game ids of one
    # title must still count its followers once.
    per_title_channel = (joined.groupBy("game_title", "day", "broadcaster_id")
                         .agg(F.sum("n").alias("n"), F.sum("sv").alias("sv"), F.sum("nv").alias("nv"),
                              F.first("broadcaster_followers").alias("followers")))
    out = (per_title_channel.groupBy("game_title", "day")
           .agg(F.sum("n").cast("bigint").alias("n_streams"),
                F.sum("sv").cast("bigint").alias("sum_views"),
                F.sum("nv").alias("nv"),
                F.sum("followers").cast("bigint").alias("sum_followers"),
                F.avg("followers").cast("double").alias("avg_followers")))
    return out.select("game_title", "day", "n_streams", "sum_views",
                      F.when(F.col("nv") > 0, F.col("sum_views") / F.col("nv")).cast("double").alias("avg_views"),
                      "sum_followers", "avg_followers")


def broadcaster_period_measures(streams: DataFrame, broadcasters: DataFrame,
                                start: dt.date, end: dt.date, grain: str = "day") -> DataFrame:
    """Per channel and day (or other ``grain``) in [start, end): streams and views, beside followers."""
    per_id = (_period(streams, start, end)
              .groupBy("broadcaster_id", _grain_start(grain))
              .agg(F.count(F.lit(1)).cast("bigint").alias("n_streams"),
                   _sum_views().alias("sum_views"),
                   F.avg("views").cast("double").alias("avg_views")))
    return (per_id.join(broadcasters.select("broadcaster_id", "broadcaster_name",
                                            "broadcaster_followers"), "broadcaster_id")
            .select("broadcaster_id", "day", "broadcaster_name", "broadcaster_followers",
                    "n_streams", "sum_views", "avg_views"))


def partner_prospects(streams: DataFrame, broadcasters: DataFrame, k: int = 10) -> DataFrame:
    """Top k non-partners to approach and partners to watch."""
    totals = streams.groupBy("broadcaster_id").agg(_sum_views().alias("total_views"))
    rows = broadcasters.join(totals, "broadcaster_id", "left")
    window = Window.partitionBy("partner_status").orderBy(
        F.desc_nulls_last("total_views"), F.desc_nulls_last("broadcaster_followers"),
        F.asc("broadcaster_id"))
    return (rows.withColumn("rank", F.row_number().over(window).cast("int"))
            .where(F.col("rank") <= k)
            .select("partner_status", "rank", "broadcaster_id", "broadcaster_name",
                    "total_views", "broadcaster_followers"))


def _game_totals(streams: DataFrame) -> DataFrame:
    return (streams.groupBy("game_id")
            .agg(F.count(F.lit(1)).alias("n_streams"), _sum_views().alias("views")))


def game_trends_by_list(streams: DataFrame, catalog: DataFrame, attribute: str, out_name: str) -> DataFrame:
    """Streams and views under each distinct value of a catalog list column
    (genres, publishers); a game with no values counts under NULL."""
    per_game = _game_totals(streams)
    lists = catalog.select(F.col("id").cast("string").alias("game_id"),
                           F.array_distinct(attribute).alias("_values"))
    joined = per_game.join(lists, "game_id")
    exploded = joined.select(
        "game_id", "n_streams", "views",
        F.explode(F.when(F.size("_values") > 0, F.col("_values"))
                  .otherwise(F.array(F.lit(None).cast("string")))).alias(out_name))
    return (exploded.groupBy(out_name)
            .agg(F.sum("n_streams").cast("bigint").alias("n_streams"),
                 _sum_views().alias("total_views"),
                 F.countDistinct("game_id").cast("bigint").alias("n_games")))


def game_trends_by_release_year(streams: DataFrame, games: DataFrame) -> DataFrame:
    per_game = _game_totals(streams)
    joined = per_game.join(games.select("game_id", F.year("release_date").cast("int")
                                        .alias("release_year")), "game_id")
    return (joined.groupBy("release_year")
            .agg(F.sum("n_streams").cast("bigint").alias("n_streams"),
                 _sum_views().alias("total_views"),
                 F.countDistinct("game_id").cast("bigint").alias("n_games")))


def monthly_broadcaster_views(streams: DataFrame, broadcasters: DataFrame) -> DataFrame:
    """(name, year, month, value): views per broadcaster name and month."""
    per_id = (with_calendar(streams, "year", "month")
              .groupBy("broadcaster_id", "year", "month").agg(_sum_views().alias("views")))
    named = per_id.join(broadcasters.select("broadcaster_id", "broadcaster_name"), "broadcaster_id")
    return (named.groupBy(F.col("broadcaster_name").alias("name"), "year", "month")
            .agg(_sum_views().alias("value")))


def monthly_game_streams(streams: DataFrame, games: DataFrame) -> DataFrame:
    """(name, year, month, value): streams per game title and month."""
    per_id = (with_calendar(streams, "year", "month")
              .groupBy("game_id", "year", "month").agg(F.count(F.lit(1)).alias("n")))
    named = per_id.join(games.select("game_id", "game_title"), "game_id")
    return (named.groupBy(F.col("game_title").alias("name"), "year", "month")
            .agg(F.sum("n").cast("bigint").alias("value")))
