"""Small hand-made inputs shared by the tests.

The broadcast rows, channel names and game names below are made up for the
tests; they follow the staging layout, not any real delivery.
"""

import datetime as dt
from decimal import Decimal

from streamstar import schemas

STREAM_ROWS_DDL = ", ".join(
    [f"{f.name} {f.dataType.simpleString()}" for f in schemas.STAGING.fields]
    + ["batch_day date", "source_file string"])

CATALOG_DDL = ("id bigint, slug string, name string, released date, rating decimal(10,4), "
               "ratings_count int, genres array<string>, publishers array<string>")


def row(batch, stream, views, time, title, channel, name, followers, partner, language,
        delay=0, bitrate=2500, resolution="1280x720"):
    day = dt.date(2015, 2, batch)
    return (stream, views, time, title, channel, name, delay, followers, partner, language,
            900, "en", "2012-01-01T00:00:00Z", bitrate, resolution, None, day, f"{day}/obs.tsv")


# Two delivery days. Day 1 builds the warehouse, day 2 updates it.
GOLDEN_DAY_1 = [
    row(1, 1, 10, "2015-02-01T03:14:15Z", "Star Forge: Origins", 100, "ana", 50, "-1", "EN"),
    row(1, 1, 25, "2015-02-01T03:14:15Z", "Star Forge: Origins", 100, "ana", 55, "-1", "EN"),
    row(1, 1, 99, "2015-02-01T03:14:15Z", "-1", 100, "ana", 55, "True", "EN"),
    row(1, 2, None, "2016-01-01T00:00:00Z", "Moon Miner", 200, "bo", None, None, "-1"),
    row(1, 2, 40, "2016-01-01T00:00:00Z", "Moon Miner", 200, "bo", 900, "-1", "de"),
    row(1, 3, 7, "2014-12-29T23:59:59Z", "Moon Miner", 300, "cy", 5, "-1", "fr"),
    row(1, 3, 8, "2014-12-29T23:59:59Z", "Unlisted", 300, "cy_new", 6, "-1", "fr"),
    row(1, 4, 5, "2015-02-01T06:00:00Z", "MOON MINER", 100, "ana", 1, "-1", "en"),
    row(1, None, 1, "2015-02-02T13:00:00Z", "Moon Miner", 400, None, 1, "-1", "en"),
    row(1, 5, 3, "2015-02-01T06:00:00Z", "Star Forge: Origins", 500, "di", 2, "-1", "ES"),
]
GOLDEN_DAY_2 = [
    row(2, 1, 60, "2015-02-01T03:14:15Z", "Moon Miner", 100, "ana_tv", 70, "-1", "pt"),
    row(2, 5, 1, "2015-02-01T06:00:00Z", "Star Forge: Origins", 500, "di", 1, "-1", "ES"),
]

GOLDEN_CATALOG = [
    (11, "star-forge-origins", "Star Forge Origins", dt.date(2001, 2, 3), Decimal("4.5"), 10,
     ["Action"], ["Nova"]),
    (22, "moon-miner", "Moon Miner", None, None, 3, [], None),
]


def stream_rows(spark, rows):
    return spark.createDataFrame(rows, STREAM_ROWS_DDL)


def catalog(spark, rows=GOLDEN_CATALOG):
    return spark.createDataFrame(rows, CATALOG_DDL)
