"""Inputs that nearly have the accepted form, and tables of several files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from streamstar import jobs
from streamstar.functions.json_hits import parse_answer, parse_hit
from streamstar.functions.times import parse_stream_time
from streamstar.plans.sketches import approx_distinct_titles
from streamstar.plans.staging import delivery_load_audit
from streamstar.sources.delivery import read_delivery_lines


def test_line_breaks_after_a_time_or_an_integer_are_not_accepted(spark):
    from streamstar.functions.staging_fields import INTEGER_TEXT
    rows = spark.createDataFrame([("2015-02-01T00:00:00Z\n", "7\r"), ("2015-02-01T00:00:00\r", "7\n"), ("2015-02-01T00:00:00Z", "7")], "t string, i string")
    got = rows.select(parse_stream_time("t").isNotNull().alias("t"), F.col("i").rlike(INTEGER_TEXT).alias("i")).collect()
    assert [(r.t, r.i) for r in got] == [(False, False), (False, False), (True, True)]


def test_a_rating_out_of_range_is_null(spark):
    hit = spark.createDataFrame([('{"id": 1, "slug": "a", "rating": 12345678.5}',)], "h string").select(parse_hit(F.col("h")).alias("h")).first().h
    assert (hit.id, hit.rating) == (1, None)


def test_only_a_json_object_by_itself_is_an_answer(spark):
    # Answer bodies made up for the test.
    good = ['{"count": 1, "results": []}', ' {"count": 2.0, "next": null, "results": [{"id": 1}]}\n']
    bad = ['{"count": 1, "results": []} xyz', '{"count": 1, "results": []}, {"count": 1, "results": []}',
           "{'count': 1, 'results': []}", '{"count": "NaN", "results": []}', '[{"count": 1, "results": []}]', "", "7", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(good + bad)], "i int, body string")
    answer = parse_answer(F.col("body"))
    usable = rows.where(answer.getField("count").isNotNull() & answer.getField("results").isNotNull())
    assert sorted(r.i for r in usable.collect()) == [0, 1]


def test_slug_and_name_are_text_only(spark):
    hits = spark.createDataFrame([('{"id": 1, "slug": 123, "name": {"a": 1}}',), ('{"id": 2, "slug": "123", "name": "b"}',)], "h string")
    got = sorted((r.h.id, r.h.slug, r.h.name) for r in hits.select(parse_hit(F.col("h")).alias("h")).collect())
    assert got == [(1, None, None), (2, "123", "b")]


def test_a_missing_file_has_no_loaded_lines(spark):
    good = "\t".join(["1"] * 16)
    lines = spark.createDataFrame([("d/a.tsv", 1, good), ("d/a.tsv", 2, good), ("d/b.tsv", 1, "x")], "source_file string, line_no long, line string")
    listed = spark.createDataFrame([("d/a.tsv", 2), ("d/b.tsv", 1), ("d/gone.tsv", 9), ("d/_DONE", 1)], "source_file string, n_lines long")
    got = {r.source_file: (r.status, r.n_loaded) for r in delivery_load_audit(listed, lines).collect()}
    assert got == {"d/a.tsv": ("accepted", 2), "d/b.tsv": ("rejected", 0), "d/gone.tsv": ("accepted", 0), "d/_DONE": ("ignored", 0)}


def test_the_empty_title_counts(spark):
    assert approx_distinct_titles(spark.createDataFrame([("",), ("a",)], "game_title string")).first()[0] == 2


def test_file_names_are_given_as_delivered(spark, scratch, monkeypatch):
    names = ["day 1/a b%20c.tsv", "day 1/x+y.tsv"]
    os.makedirs(f"{scratch}/named/day 1")
    for name in names:
        with open(f"{scratch}/named/{name}", "w") as file:
            file.write("line\n")
    for folder in (f"{scratch}/named", f"file://{scratch}/named/"):
        assert sorted(r.source_file for r in read_delivery_lines(spark, folder).collect()) == names


def test_streams_read_a_table_of_several_files(spark, scratch, small_dir):
    folder = f"{scratch}/parts"
    spark.read.parquet(f"{small_dir}/stream_rows.parquet").repartition(3).write.parquet(f"{folder}/stream_rows.parquet")
    one, many = jobs.streaming_best_rows(spark, small_dir), jobs.streaming_best_rows(spark, folder)
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty() and not one.isEmpty()
