"""Input tables, one Parquet dataset per table name inside a data folder.

Readers only name the table; column pruning and filter pushdown happen when a
plan selects and filters, so a job reading three columns of ``stream_rows``
scans only those three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
