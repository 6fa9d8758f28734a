"""Constraint checks as queries that return the violations.

Parquet tables enforce neither keys nor NOT NULL, so each constraint is a
query: an empty result means the constraint holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or repeated: (table_name, key_text, n_rows)."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col(key).isNull() | (F.col("n_rows") > 1))
            .select(F.lit(table_name).alias("table_name"),
                    F.col(key).cast("string").alias("key_text"),
                    F.col("n_rows").cast("bigint").alias("n_rows")))


def not_null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per column: (table_name, column_name, n_null), zeros included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in columns]))
    return (counts.select(stacked.alias("s"))
            .select(F.lit(table_name).alias("table_name"), "s.column_name", "s.n_null"))


def orphan_keys(fact: DataFrame, dim: DataFrame, column: str, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose non-NULL ``column`` is missing from ``dim``."""
    dim_key = dim_key or column
    keys = dim.select(F.col(dim_key).alias(column)).where(F.col(column).isNotNull())
    return fact.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
