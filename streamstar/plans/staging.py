"""Staging of delivered files.

The default load is file by file: a file holding any bad line contributes
nothing (it is quarantined with its bad lines and reasons) and every other
file contributes all its lines. The row-level load instead keeps every good
line, even from a file with bad ones. Both read the delivery once; the bad
files are found by an aggregation over the rejected lines, which are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamstar.functions.staging_fields import DELIMITER, reject_reason, typed_fields

STAGED_COLUMNS_TAIL = ["source_file", "line_no"]


def classify_lines(lines: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Lines with their reject reason (NULL for good lines)."""
    return lines.withColumn("reason", reject_reason(F.col("line"), delimiter))


def check_row_types(lines: DataFrame) -> DataFrame:
    """(source_file, line_no, reason) for every bad line."""
    return (classify_lines(lines).where(F.col("reason").isNotNull())
            .select("source_file", "line_no", "reason"))


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files holding at least one bad line, with line counts."""
    per_file = (classify_lines(lines).groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("n_lines"),
                     F.count("reason").alias("n_bad"),
                     F.min(F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("first_bad_line")))
    return per_file.where(F.col("n_bad") > 0).select(
        "source_file", F.col("n_lines").cast("bigint"), F.col("n_bad").cast("bigint"),
        F.col("first_bad_line").cast("bigint"))


def staged_rows(lines: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Typed staging rows of (good) lines, with source_file and line_no."""
    return lines.select(*typed_fields(F.col("line"), delimiter), *STAGED_COLUMNS_TAIL)


def stage_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """File-level load: (staged rows of accepted files, quarantined bad lines)."""
    classified = classify_lines(lines)
    bad = classified.where(F.col("reason").isNotNull())
    bad_files = bad.select("source_file").distinct()
    accepted = classified.join(bad_files, "source_file", "left_anti")
    return staged_rows(accepted), bad.select("source_file", "line_no", "line", "reason")


def stage_lines(lines: DataFrame, delimiter: str = DELIMITER) -> tuple[DataFrame, DataFrame]:
    """Row-level load: (staged rows of every good line, quarantined bad lines)."""
    classified = classify_lines(lines, delimiter)
    good = classified.where(F.col("reason").isNull())
    bad = classified.where(F.col("reason").isNotNull())
    return staged_rows(good, delimiter), bad.select("source_file", "line_no", "line", "reason")


def delivery_load_audit(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Every delivered entry: accepted, rejected or ignored, with line counts.

    ``manifest`` lists the delivered entries as (source_file, n_lines); entries
    whose file name starts with '.' or '_' are never read and count as ignored.
    ``n_loaded`` counts the lines that staging takes from the files as they
    arrived, so an accepted entry whose file is missing shows none.
    """
    name = F.element_at(F.split(F.col("source_file"), "/"), -1)
    read = classify_lines(lines).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_n_read"), (F.count("reason") > 0).alias("_rejected"))
    audit = manifest.join(read, "source_file", "left")
    status = (F.when(name.startswith(".") | name.startswith("_"), "ignored")
              .when(F.col("_rejected"), "rejected").otherwise("accepted"))
    return audit.select(
        "source_file", status.alias("status"), F.col("n_lines").cast("bigint"),
        F.when(status == "accepted", F.coalesce("_n_read", F.lit(0))).otherwise(0).cast("bigint").alias("n_loaded"))
