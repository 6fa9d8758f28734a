"""Best row per key.

``best_row`` keeps, for every key, the single row that sorts first under a
total order given as Spark sort expressions (``F.desc_nulls_first(...)`` and
so on). It is written as ``row_number() == 1`` over a window, which Spark
plans as a ``WindowGroupLimit`` on both sides of the shuffle: every map task
keeps only its local best row per key before anything is exchanged, so a key
holding a third of all rows costs one row per map task in the shuffle, not a
third of the data in one reducer.

Because the order is total, the operator is associative: the best row of a
union equals the best row of the per-part best rows. The incremental loads
rely on that to fold each delivery into a small state table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_row(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys`` value: the first under ``order``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_best_rank", F.row_number().over(window))
            .where(F.col("_best_rank") == 1)
            .drop("_best_rank"))
