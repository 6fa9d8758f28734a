"""Keyed merges on immutable tables.

Plain Parquet has no MERGE, so each merge computes the merged table as a
DataFrame; the caller writes it as a new version (see ``TableStore``). The
source must hold one row per key.

* ``upsert_replace``: new keys are inserted, known keys take the whole source row.
* ``upsert_columns``: new keys are inserted, known keys take only the listed
  columns from the source, even when the source value is NULL.
* ``insert_ignore``: only unseen keys are inserted; duplicates inside the
  source collapse to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_list(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def upsert_replace(target: DataFrame, source: DataFrame, key) -> DataFrame:
    keys = _as_list(key)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def upsert_columns(target: DataFrame, source: DataFrame, key, columns: list[str]) -> DataFrame:
    keys = _as_list(key)
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    s = source.select(*target.columns).withColumn("_in_source", F.lit(True)).alias("s")
    joined = t.join(s, keys, "full_outer")
    out = []
    for name in target.columns:
        if name in keys:
            out.append(F.col(name))
        elif name in columns:
            out.append(F.when(F.col("s._in_source"), F.col(f"s.{name}"))
                       .otherwise(F.col(f"t.{name}")).alias(name))
        else:
            out.append(F.when(F.col("t._in_target"), F.col(f"t.{name}"))
                       .otherwise(F.col(f"s.{name}")).alias(name))
    return joined.select(*out)


def insert_ignore(target: DataFrame, source: DataFrame, key) -> DataFrame:
    keys = _as_list(key)
    new_rows = (source.select(*target.columns).dropDuplicates(keys)
                .join(target.select(*keys), keys, "left_anti"))
    return target.unionByName(new_rows)
