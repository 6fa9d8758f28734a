"""A fixed-size filter over 64-bit hashes, built by Spark and sent to every task.

The filter holds one bit for each remainder by a power of two: about ten for each
key, within ``FEWEST_BITS`` and ``MOST_BITS``, so it never takes more than 32 MiB. A set bit may be a false alarm; an unset
bit never is. Joins use it to leave out rows that cannot match before they are
shuffled, and stay exact because the join itself still runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Logarithms of the smallest and largest number of bits.
FEWEST_BITS, MOST_BITS = 20, 28


def broadcast_bitmap(keys: DataFrame, key: Column) -> Broadcast:
    """Bitmap of the values of ``key``, as an array of 64-bit words.

    ``keys`` is read twice, so it is best stored.
    """
    bits = min(MOST_BITS, max(FEWEST_BITS, (8 * keys.count()).bit_length()))
    slot = F.pmod(key, F.lit(1 << bits))
    words = (keys.select(slot.alias("slot")).where("slot IS NOT NULL")
             .groupBy(F.shiftright("slot", 6).cast("int").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, CAST(slot % 64 AS INT)))").alias("bits")).toArrow())
    bitmap = np.zeros(1 << (bits - 6), dtype=np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which 64-bit hashes may be among the keys."""
    slot = hashes & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) != 0


def maybe_in(bitmap: Broadcast):
    """Column function that drops most 64-bit keys that are not in the bitmap."""
    @arrow_udf("boolean")
    def test(keys: pa.Array) -> pa.Array:
        return pa.array(in_bitmap(bitmap.value, keys.to_numpy().view(np.uint64)))

    return test
