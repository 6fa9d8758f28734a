"""Delivered text files: layout checks, file- and row-level loads, headers.

Every line written here is made up for the test; several are deliberately
malformed.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from streamstar.functions.staging_fields import reject_reason
from streamstar.plans import staging
from streamstar.schemas import STAGING_COLUMNS
from streamstar.sources.delivery import read_delivery_lines

GOOD = "1\t25\t2015-02-01T03:14:15Z\tMoon Miner\t100\tana\t0\t55\t-1\tEN\t900\ten\t2012-01-01T00:00:00Z\t2500\t1280x720\t"


def _field(i, value, line=GOOD):
    fields = line.split("\t")
    fields[i] = value
    return "\t".join(fields)


def _delivery(files: dict[str, list[str]]) -> str:
    folder = tempfile.mkdtemp(prefix="delivery-")
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    return folder


def test_reasons_and_line_numbers(spark):
    folder = _delivery({
        "2015-02-01/a.tsv": [GOOD, _field(3, 'Quote " and back\\slash'), _field(1, " 7 ")],
        "2015-02-01/b.tsv": [GOOD, "", _field(1, "zz"), GOOD + "\textra", "\t".join(["1"] * 15)],
        "2015-02-02/c.tsv": [_field(6, "3000000000"), _field(0, "99999999999999999999"), GOOD + "\r"],
        "2015-02-02/.hidden": ["junk"],
        "2015-02-02/_SUCCESS": [""],
    })
    lines = read_delivery_lines(spark, folder)
    assert sorted((r.source_file, r.line_no) for r in lines.collect()) == sorted(
        [("2015-02-01/a.tsv", i) for i in (1, 2, 3)] + [("2015-02-01/b.tsv", i) for i in range(1, 6)]
        + [("2015-02-02/c.tsv", i) for i in (1, 2, 3)])
    bad = sorted(map(tuple, staging.check_row_types(lines).collect()))
    assert bad == [("2015-02-01/b.tsv", 2, "blank"), ("2015-02-01/b.tsv", 3, "bad_views"),
                   ("2015-02-01/b.tsv", 4, "field_count"), ("2015-02-01/b.tsv", 5, "field_count"),
                   ("2015-02-02/c.tsv", 1, "bad_delay_setting"), ("2015-02-02/c.tsv", 2, "bad_stream_id")]
    rejected = sorted(map(tuple, staging.rejected_files(lines).collect()))
    assert rejected == [("2015-02-01/b.tsv", 5, 4, 2), ("2015-02-02/c.tsv", 3, 2, 1)]

    rows, quarantine = staging.stage_files(lines)
    staged = rows.orderBy("line_no").collect()
    assert [r.source_file for r in staged] == ["2015-02-01/a.tsv"] * 3
    assert staged[1].game_title == 'Quote " and back\\slash'
    assert staged[2].views == 7
    assert staged[0].empty_col is None and staged[0].views == 25
    assert quarantine.count() == 6

    row_rows, _ = staging.stage_lines(lines)
    kept = {(r.source_file, r.line_no) for r in row_rows.collect()}
    assert ("2015-02-01/b.tsv", 1) in kept and ("2015-02-02/c.tsv", 3) in kept
    cr = [r for r in row_rows.collect() if r.source_file == "2015-02-02/c.tsv"][0]
    assert cr.empty_col == "\r"


def test_header_skips_exactly_the_first_line(spark):
    header = "\t".join(STAGING_COLUMNS)
    folder = _delivery({"d/a.tsv": [header, GOOD, GOOD], "d/b.tsv": [header, GOOD, header]})
    lines = read_delivery_lines(spark, folder, header=True)
    assert sorted((r.source_file, r.line_no) for r in lines.collect()) == [
        ("d/a.tsv", 1), ("d/a.tsv", 2), ("d/b.tsv", 1), ("d/b.tsv", 2)]
    rows, _ = staging.stage_files(lines)
    assert sorted((r.source_file, r.line_no) for r in rows.collect()) == [("d/a.tsv", 1), ("d/a.tsv", 2)]


def test_line_numbers_survive_many_splits(spark):
    """A file read by several tasks still gets consecutive line numbers."""
    lines_in = [_field(1, str(i)) for i in range(1, 4001)]
    folder = _delivery({"big/a.tsv": lines_in, "big/b.tsv": lines_in[:10]})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = read_delivery_lines(spark, folder)
        got = {(r.source_file, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 4010
    assert all(got[("big/a.tsv", i)] == lines_in[i - 1] for i in range(1, 4001))


def test_stage_delivery_job_appends_staging_and_quarantine(spark):
    import glob

    from streamstar import jobs
    from streamstar.operators import TableStore

    folder = _delivery({"2015-02-01/a.tsv": [GOOD, GOOD], "2015-02-02/b.tsv": [GOOD, _field(1, "zz")]})
    root = tempfile.mkdtemp(prefix="stage-")
    store = TableStore(spark, root)
    staged = jobs.stage_delivery(spark, folder, store=store)
    assert sorted((r.source_file, r.line_no) for r in staged.collect()) == [
        ("2015-02-01/a.tsv", 1), ("2015-02-01/a.tsv", 2)]
    assert glob.glob(os.path.join(root, "staging", "rows", "delivery_day=2015-02-01", "*.parquet"))
    quarantine = store.read_appended("quarantine")
    assert [(r.source_file, r.line_no, r.reason) for r in quarantine.collect()] == [
        ("2015-02-02/b.tsv", 2, "bad_views")]


@pytest.mark.parametrize("index,value,reason", [
    (6, "2147483647", None), (6, "2147483648", "bad_delay_setting"), (6, "-2147483648", None),
    (0, "9223372036854775807", None), (0, "9223372036854775808", "bad_stream_id"),
    (1, "+5", None), (1, " 7 ", None), (1, "7.0", "bad_views"), (1, "", None),
    (1, "   ", "bad_views"), (1, "1e3", "bad_views"), (13, "0x10", "bad_playback_bitrate"),
    (3, "", None), (2, "anything at all", None),
])
def test_integer_field_boundaries(spark, index, value, reason):
    line = _field(index, value)
    got = spark.createDataFrame([(line,)], "line string").select(
        reject_reason(F.col("line")).alias("r")).first().r
    assert got == reason
