"""Schemas of the staging, dimension, fact and catalog tables."""

from pyspark.sql import types as T

# The staging layout: sixteen positional fields of a delivered line, in order.
STAGING_FIELDS = [
    ("stream_id", T.LongType()),
    ("views", T.LongType()),
    ("stream_time", T.StringType()),
    ("game_title", T.StringType()),
    ("broadcaster_id", T.LongType()),
    ("broadcaster_name", T.StringType()),
    ("delay_setting", T.IntegerType()),
    ("broadcaster_followers", T.LongType()),
    ("partner_status", T.StringType()),
    ("broadcaster_language", T.StringType()),
    ("broadcaster_total_views", T.LongType()),
    ("stream_language", T.StringType()),
    ("broadcaster_created_time", T.StringType()),
    ("playback_bitrate", T.LongType()),
    ("source_resolution", T.StringType()),
    ("empty_col", T.StringType()),
]
STAGING_COLUMNS = [name for name, _ in STAGING_FIELDS]
STAGING = T.StructType([T.StructField(n, t, True) for n, t in STAGING_FIELDS])

BROADCASTERS = T.StructType([
    T.StructField("broadcaster_id", T.LongType()),
    T.StructField("broadcaster_name", T.StringType()),
    T.StructField("broadcaster_followers", T.LongType()),
    T.StructField("broadcaster_language", T.StringType()),
    T.StructField("partner_status", T.BooleanType()),
])

TIME = T.StructType([
    T.StructField("time_id", T.TimestampNTZType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
])

GAMES = T.StructType([
    T.StructField("game_id", T.StringType()),
    T.StructField("game_slug", T.StringType()),
    T.StructField("game_title", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("rating", T.DecimalType(10, 4)),
    T.StructField("rating_count", T.IntegerType()),
])

STREAMS = T.StructType([
    T.StructField("stream_id", T.LongType()),
    T.StructField("broadcaster_id", T.LongType()),
    T.StructField("game_id", T.StringType()),
    T.StructField("time_id", T.TimestampNTZType()),
    T.StructField("views", T.LongType()),
    T.StructField("delay_setting", T.IntegerType()),
    T.StructField("playback_bitrate", T.LongType()),
    T.StructField("source_resolution", T.StringType()),
])

CATALOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("slug", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("released", T.DateType()),
    T.StructField("rating", T.DecimalType(10, 4)),
    T.StructField("ratings_count", T.IntegerType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("publishers", T.ArrayType(T.StringType())),
])

# Table keys and the columns that must be filled, per warehouse table.
KEYS = {
    "broadcasters": "broadcaster_id",
    "time": "time_id",
    "games": "game_id",
    "streams": "stream_id",
}
REQUIRED = {
    "broadcasters": ["broadcaster_id", "broadcaster_name"],
    "games": ["game_id", "game_slug", "game_title"],
    "time": ["time_id", "hour", "day", "week", "month", "year", "weekday"],
    "streams": ["stream_id"],
}
# Foreign keys of the stream fact: column -> dimension table.
FACT_REFERENCES = {
    "broadcaster_id": "broadcasters",
    "game_id": "games",
    "time_id": "time",
}
