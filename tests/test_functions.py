"""Column expressions: search keys, start-time parsing, calendar parts, cleaning."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamstar.functions import (calendar_parts, clean_language, match_key, parse_stream_time,
                                  partner_flag, search_key, usable_title)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("title,key", [
    ("Star Forge: Origins", "star+forge+origins"),
    ("A.B.C.", "a+b+c+"),
    ("Red/Blue", "red+blue"),
    ("Salt & Iron", "salt+&+iron"),
    ("Half-Moon's  Edge!", "half-moon's+edge!"),
    (" Lead,;: trail ", "+lead+trail+"),
    ("Café Número 2", "café+número+2"),
])
def test_search_key(spark, title, key):
    assert _one(spark, search_key, title) == key


@pytest.mark.parametrize("title,key", [
    ("A.B.C.", "a+b+c"),
    ("  Moon Miner ", "moon+miner"),
    ("MOON: MINER", "moon+miner"),
    ("...", ""),
])
def test_match_key_strips_outer_plus(spark, title, key):
    assert _one(spark, match_key, title) == key


@pytest.mark.parametrize("text,expected", [
    ("2015-02-01T03:14:15Z", dt.datetime(2015, 2, 1, 3, 14, 15)),
    ("2015-02-01T03:14:15", dt.datetime(2015, 2, 1, 3, 14, 15)),
    ("2015-03-29T02:30:00Z", dt.datetime(2015, 3, 29, 2, 30, 0)),
    ("2016-02-29T23:59:59Z", dt.datetime(2016, 2, 29, 23, 59, 59)),
    ("2015-02-30T03:14:15Z", None),
    ("2015-02-01T24:00:00Z", None),
    ("2015-02-01 03:14:15", None),
    ("2015-02-01T03:14:15.000Z", None),
    ("2015-02-01T03:14:15+00:00", None),
    ("2015-02-01", None),
    ("01/02/2015 15:08:42", None),
    ("NaN", None),
    ("", None),
    (None, None),
])
def test_parse_stream_time(spark, text, expected):
    assert _one(spark, parse_stream_time, text) == expected


@pytest.mark.parametrize("ts,parts", [
    # (hour, day, ISO week, month, year, weekday with Sunday 0)
    (dt.datetime(2014, 12, 29, 23, 59, 59), (23, 29, 1, 12, 2014, 1)),
    (dt.datetime(2015, 2, 1, 3, 14, 15), (3, 1, 5, 2, 2015, 0)),
    (dt.datetime(2015, 2, 2, 13, 0, 0), (13, 2, 6, 2, 2015, 1)),
    (dt.datetime(2016, 1, 1, 0, 0, 0), (0, 1, 53, 1, 2016, 5)),
    (dt.datetime(2015, 2, 7, 12, 0, 0), (12, 7, 6, 2, 2015, 6)),
])
def test_calendar_parts(spark, ts, parts):
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    assert tuple(df.select(*calendar_parts("t")).first()) == parts


@pytest.mark.parametrize("raw,clean", [("EN", "en"), ("-1", None), (None, None), (" EN", " en"),
                                       ("zh-TW", "zh-tw")])
def test_clean_language(spark, raw, clean):
    assert _one(spark, clean_language, raw) == clean


@pytest.mark.parametrize("raw,flag", [("-1", False), ("True", True), ("False", True), (None, True),
                                      ("-1 ", True)])
def test_partner_flag(spark, raw, flag):
    assert _one(spark, partner_flag, raw) is flag


@pytest.mark.parametrize("title,ok", [("Moon Miner", True), ("-1", False), (None, False), ("-1 ", True)])
def test_usable_title(spark, title, ok):
    assert bool(_one(spark, usable_title, title)) is ok
