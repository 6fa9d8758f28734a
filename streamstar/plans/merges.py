"""Merging a later load into existing warehouse tables.

Each table has its own conflict rule:

* broadcasters: new channels are inserted; known channels take followers,
  language and partner flag from the later load, even when NULL, and keep
  the name they were first inserted with.
* streams: new streams are inserted with all columns; known streams take
  only views, so the game, broadcaster, start time and stream settings stay
  as first inserted. Since every load re-ranks the whole history, views are
  peaks and never fall.
* time: only unseen start times are inserted.
* games: whole rows are replaced by game id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamstar.operators import insert_ignore, upsert_columns, upsert_replace
from streamstar.plans.warehouse import time_rows

BROADCASTER_REFRESHED = ["broadcaster_followers", "broadcaster_language", "partner_status"]
STREAM_REFRESHED = ["views"]


def merge_broadcasters(target: DataFrame, source: DataFrame) -> DataFrame:
    return upsert_columns(target, source, "broadcaster_id", BROADCASTER_REFRESHED)


def merge_streams(target: DataFrame, source: DataFrame) -> DataFrame:
    return upsert_columns(target, source, "stream_id", STREAM_REFRESHED)


def changed_streams(before: DataFrame, after: DataFrame) -> DataFrame:
    """Streams that a merge inserted, or updated with other views (NULL equals NULL)."""
    known = before.select("stream_id", F.col("views").alias("views_before"), F.lit(True).alias("_known"))
    rows = after.join(known.hint("merge"), "stream_id", "left")
    return (rows.where(F.col("_known").isNull() | ~F.col("views").eqNullSafe(F.col("views_before")))
            .select("stream_id", F.when(F.col("_known"), "updated").otherwise("inserted").alias("change"),
                    "broadcaster_id", "game_id", "time_id", "views_before", F.col("views").alias("views_after")))


def merge_times(target: DataFrame, new_times: DataFrame) -> DataFrame:
    """``new_times`` holds a ``time_id`` column, repeats allowed."""
    return insert_ignore(target, time_rows(new_times.select("time_id").distinct()), "time_id")


def merge_games(target: DataFrame, source: DataFrame) -> DataFrame:
    return upsert_replace(target, source, "game_id")


def staging_until(staging: DataFrame, last_day: dt.date) -> DataFrame:
    return staging.where(F.col("batch_day") <= F.lit(last_day))


def staging_after(staging: DataFrame, last_day: dt.date) -> DataFrame:
    return staging.where(F.col("batch_day") > F.lit(last_day))
