"""Watching the deliveries: column profiles, follower growth, partner status and late rows.

These reports read staged rows as they were delivered, before or beside the
warehouse. Each passes over them once and aggregates before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamstar.functions import parse_stream_time, partner_flag
from streamstar.operators import best_row
from streamstar.plans.warehouse import broadcaster_candidates, broadcaster_order
from streamstar.schemas import STAGING_COLUMNS


def delivery_profile(staging: DataFrame) -> DataFrame:
    """Fill and variety of every staging column per delivery day, beside all earlier days.

    A field is missing if it is NULL or unknown (-1 as a number or text).
    ``n_distinct`` is exact: values are counted per day and column first, so a
    frequent value costs one row per task and a rare one a single row.
    """
    fields = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                 for c in STAGING_COLUMNS]))
    values = (staging.select("batch_day", fields.alias("field")).select("batch_day", "field.*")
              .groupBy("batch_day", "column_name", "value").agg(F.count("*").alias("n")))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias
    daily = values.groupBy("batch_day", "column_name").agg(
        F.sum("n").alias("n_rows"), total(F.col("value").isNull())("n_null"), total(F.col("value") == "-1")("n_unknown"),
        F.count("value").alias("n_distinct"))
    earlier = Window.partitionBy("column_name").orderBy("batch_day").rowsBetween(Window.unboundedPreceding, -1)
    missing = F.col("n_null") + F.col("n_unknown")
    return daily.select("*", (missing / F.col("n_rows")).alias("missing_share"),
                        (F.sum(missing).over(earlier) / F.sum("n_rows").over(earlier)).alias("missing_share_before"))


def follower_growth(staging: DataFrame, broadcasters: DataFrame, days: int = 7) -> DataFrame:
    """Followers of each channel per delivery day, with its gain since the last
    day and since the latest day at least ``days`` earlier."""
    known = staging.where("broadcaster_id IS NOT NULL AND batch_day IS NOT NULL AND broadcaster_followers >= 0")
    daily = known.groupBy("broadcaster_id", "batch_day").agg(F.max("broadcaster_followers").alias("followers"))
    in_order = Window.partitionBy("broadcaster_id").orderBy("batch_day")
    number = F.unix_date("batch_day")
    long_ago = Window.partitionBy("broadcaster_id").orderBy(number).rangeBetween(Window.unboundedPreceding, -days)
    grown = daily.select("*", (F.col("followers") - F.lag("followers").over(in_order)).alias("gain"),
                         (F.col("followers") - F.last("followers").over(long_ago)).alias(f"gain_{days}d"))
    names = broadcasters.select("broadcaster_id", "broadcaster_name", "partner_status")
    return grown.join(names, "broadcaster_id", "left").select(
        "broadcaster_id", "batch_day", "broadcaster_name", "partner_status", "followers", "gain", f"gain_{days}d")


def partner_periods(staging: DataFrame, broadcasters: DataFrame, streams: DataFrame) -> DataFrame:
    """When each channel gained or lost partner status, with its streams in each period.

    A period is a run of delivery days with the same status; it lasts until the
    day before the next one, the last is open. Streams from before the first
    delivery count in the first period.
    """
    rows = broadcaster_candidates(staging.where("batch_day IS NOT NULL"), "batch_day")
    in_order = Window.partitionBy("broadcaster_id").orderBy("batch_day")
    status = best_row(rows, ["broadcaster_id", "batch_day"], broadcaster_order()).select(
        "broadcaster_id", "batch_day", partner_flag("partner_status").alias("partner_status"))
    starts = (status.withColumn("before", F.lag("partner_status").over(in_order)).where("NOT partner_status <=> before")
              .select("broadcaster_id", "partner_status", F.col("batch_day").alias("valid_from"),
                      F.date_sub(F.lead("batch_day").over(in_order), 1).alias("valid_to"), F.col("before").isNull().alias("first")))
    # The fact is summed up by day first, so a busy channel brings one row for each day.
    daily = streams.groupBy("broadcaster_id", F.to_date("time_id").alias("day")).agg(
        F.count("*").alias("n"), F.sum("views").alias("views"), F.count("views").alias("n_views"))
    inside = ((starts.broadcaster_id == daily.broadcaster_id) & (F.col("first") | (F.col("day") >= F.col("valid_from")))
              & (F.col("valid_to").isNull() | (F.col("day") <= F.col("valid_to"))))
    periods = (starts.join(daily, inside, "left")
               .groupBy(starts.broadcaster_id, "valid_from", "valid_to", "partner_status")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_streams"), F.sum("views").alias("sum_views"),
                    F.try_divide(F.sum("views"), F.sum("n_views")).alias("avg_views")))
    return periods.join(broadcasters.select("broadcaster_id", "broadcaster_name"), "broadcaster_id").select(
        "broadcaster_id", "valid_from", "valid_to", "broadcaster_name", "partner_status", "n_streams", "sum_views", "avg_views")


def late_rows_report(staging: DataFrame) -> DataFrame:
    """Rows delivered after the day on which their stream started, by delay in days.

    A stream may have very many rows: they are counted per stream and delivery
    day before its start is known.
    """
    start = F.to_date(F.min(parse_stream_time("stream_time")))
    daily = (staging.where("stream_id IS NOT NULL").groupBy("stream_id", "batch_day")
             .agg(start.alias("start"), F.count("*").alias("n")))
    delay = F.datediff("batch_day", F.min("start").over(Window.partitionBy("stream_id")))
    return (daily.select("stream_id", "n", delay.alias("delay_days")).where("delay_days >= 1")
            .groupBy("delay_days").agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_streams")))
