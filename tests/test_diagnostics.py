"""Diagnostics on hand-built staging rows (made up for the test)."""

from streamstar.plans import diagnostics
from tests.fixtures import row, stream_rows


def _file(rows, name):
    return [r[:-1] + (name,) for r in rows]


def test_redelivered_files_compares_multisets(spark):
    base = [row(1, 1, 10, "2015-02-01T00:00:00Z", "Moon Miner", 100, "ana", 5, "-1", "EN"),
            row(1, 1, 10, "2015-02-01T00:00:00Z", "Moon Miner", 100, "ana", 5, "-1", "EN"),
            row(1, 2, None, None, None, None, None, None, None, None)]
    changed = [base[0], base[1], row(1, 2, None, None, None, None, None, None, None, "EN")]
    fewer = [base[0], base[2]]
    rows = (_file(base, "d1/a.tsv") + _file(list(reversed(base)), "d2/b-redelivered.tsv")
            + _file(base, "d3/c.tsv") + _file(changed, "d1/d.tsv") + _file(fewer, "d1/e.tsv"))
    got = sorted(map(tuple, diagnostics.redelivered_files(stream_rows(spark, rows)).collect()))
    assert got == [("d1/a.tsv", "d2/b-redelivered.tsv", 3), ("d2/b-redelivered.tsv", "d1/a.tsv", 3),
                   ("d3/c.tsv", "d1/a.tsv", 3)]


def test_dropped_rows_first_reason(spark):
    rows = [row(1, None, 1, "2015-02-01T00:00:00Z", "-1", None, None, 1, "-1", "EN"),
            row(1, 1, 1, "2015-02-01T00:00:00Z", "-1", None, None, 1, "-1", "EN"),
            row(1, 1, 1, "2015-02-01T00:00:00Z", "Moon", 5, None, 1, "-1", "EN"),
            row(1, 1, 1, "bad", "Moon", 5, "x", 1, "-1", "EN"),
            row(1, 1, 1, "2015-02-01T00:00:00Z", "Moon", 5, "x", 1, "-1", "EN")]
    got = sorted(map(tuple, diagnostics.dropped_rows_report(stream_rows(spark, rows)).collect()))
    assert got == [("no_broadcaster", 1), ("no_stream_id", 1), ("no_time", 1), ("no_title", 1)]


def test_renames_namesakes_switches(spark):
    rows = [row(1, 1, 1, "2015-02-01T00:00:00Z", "B", 5, "zed", 1, "-1", "EN"),
            row(1, 1, 1, "2015-02-01T00:00:00Z", "A", 5, "amy", 1, "-1", "EN"),
            row(1, 1, 1, "2015-02-01T00:00:00Z", "-1", 6, "amy", 1, "-1", "EN"),
            row(1, 2, 1, "2015-02-01T00:00:00Z", "A", 6, "Amy", 1, "-1", "EN")]
    staging = stream_rows(spark, rows)
    renames = sorted(tuple(r) for r in diagnostics.broadcaster_renames(staging).collect())
    assert renames == [(5, ["amy", "zed"], 2), (6, ["Amy", "amy"], 2)]
    assert [tuple(r) for r in diagnostics.namesake_broadcasters(staging).collect()] == [("amy", [5, 6], 2)]
    assert [tuple(r) for r in diagnostics.game_switches(staging).collect()] == [(1, ["A", "B"], 2)]


def test_redelivered_files_is_exact_even_when_fingerprints_collide(spark, monkeypatch):
    from pyspark.sql import functions as F

    # Every row hashes alike, so files of equal length share a fingerprint and
    # only the exact row comparison can tell them apart.
    monkeypatch.setattr(diagnostics, "_row_hashes", lambda: (F.lit(7).cast("long"), F.lit(7)))
    a = [row(1, 1, 10, "2015-02-01T00:00:00Z", "Moon Miner", 100, "ana", 5, "-1", "EN"),
         row(1, 2, 11, "2015-02-01T00:00:00Z", "Moon Miner", 100, "ana", 5, "-1", "EN")]
    b = [a[1], a[0]]
    c = [a[0], a[0]]
    d = [a[1], a[1]]
    rows = _file(a, "a") + _file(b, "b") + _file(c, "c") + _file(d, "d")
    got = sorted(map(tuple, diagnostics.redelivered_files(stream_rows(spark, rows)).collect()))
    assert got == [("a", "b", 2), ("b", "a", 2)]


def test_rows_of_other_files_are_not_shuffled_to_find_copies(spark):
    rows = stream_rows(spark, _file([row(1, 1, 10, "2015-02-01T00:00:00Z", "Moon", 5, "ana", 5, "-1", "EN")], "a"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = diagnostics._rows_of_files(rows, rows.select("source_file"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning" not in plan
