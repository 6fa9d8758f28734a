"""Shuffle a stored table uniformly into shards of exactly equal size.

How many rows each block of the input sends to each shard is drawn first, from
the multivariate hypergeometric law that a uniform shuffle of all rows follows
(Sanders 1998). Every task can then place its own rows: it permutes them
locally, deals them out by these counts, and knows from the draws how many rows
of earlier blocks stand before its own in every shard. One exchange moves the
rows, and a keyed permutation of each shard's places mixes the blocks.

The draws form a binary tree over the blocks whose nodes have their own random
seeds. A task follows one path of the tree, so the matrix of counts is never
held anywhere, and a repeated task makes the same choices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .text_arrays import scramble

#: Rows of one input block, and of one stretch of a shard that a task writes.
BLOCK_ROWS = 1 << 20
STRETCH_ROWS = 1 << 16
#: Rows from which on numpy draws no hypergeometric numbers.
GENERATOR_ROWS = 1_000_000_000


def _log_odds(trials: int, chance: float, low: int, high: int) -> float:
    """Logarithm of how much likelier ``high`` successes are than ``low``, by the binomial law."""
    at = np.arange(low, high, dtype=np.float64)
    return float(np.log((trials - at) / (at + 1) * (chance / (1 - chance))).sum())


def draw(rng: np.random.Generator, chosen: int, rest: int, n: int) -> int:
    """How many of ``n`` rows drawn from ``chosen + rest`` are among the chosen ones.

    The numpy generator of this law takes fewer than ``GENERATOR_ROWS`` rows. Of
    more, each row is first drawn or not by itself, and the outcome counts only if
    ``n`` rows were drawn in all, which gives the same law. The number drawn from
    the smaller part is proposed, and accepted by the chance that the larger part
    gives what is missing.
    """
    total = chosen + rest
    if total < GENERATOR_ROWS:
        return int(rng.hypergeometric(chosen, rest, n)) if n else 0
    if n in (0, total):
        return chosen if n else 0
    if chosen > rest:
        return n - draw(rng, rest, chosen, n)
    chance = n / total
    likeliest = min(int((rest + 1) * chance), rest)
    while True:
        found = int(rng.binomial(chosen, chance))
        others = n - found
        if 0 <= others <= rest:
            odds = (_log_odds(rest, chance, likeliest, others) if others >= likeliest
                    else -_log_odds(rest, chance, others, likeliest))
            if np.log1p(-rng.random()) <= odds:
                return found


def _deal(rng: np.random.Generator, room: np.ndarray, n: int) -> np.ndarray:
    """Split ``n`` rows over shards that have ``room`` left."""
    dealt, left = np.zeros_like(room), int(room.sum())
    for shard, places in enumerate(room.tolist()):
        left -= places
        dealt[shard] = draw(rng, places, left, n)
        n -= int(dealt[shard])
    return dealt


def block_counts(sizes: np.ndarray, before: np.ndarray, block: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that ``block`` sends to each shard, and rows that earlier blocks send there.

    ``before`` has the number of rows before each block, and all rows at its end.
    """
    low, high, room, ahead = 0, len(before) - 1, sizes.copy(), np.zeros_like(sizes)
    while high - low > 1:
        middle = (low + high) // 2
        left = _deal(np.random.default_rng([seed, low, high]), room, int(before[middle] - before[low]))
        if block < middle:
            room, high = left, middle
        else:
            room, ahead, low = room - left, ahead + left, middle
    return room, ahead


def permuted(places: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A one-to-one mix of the numbers below ``size``, by a small Feistel network."""
    half = np.ceil(np.log2(np.maximum(size, 4)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    result, open_ = places.astype(np.uint64), np.arange(len(places))
    while len(open_):
        left, right = result[open_] >> half[open_], result[open_] & mask[open_]
        for turn in range(4):
            left, right = right, left ^ (scramble(scramble(right + np.uint64(turn << 40)) ^ key[open_]) & mask[open_])
        result[open_] = (left << half[open_]) | right
        open_ = open_[result[open_] >= size[open_].astype(np.uint64)]
    return result.astype(np.int64)


def shuffle_into_shards(spark: SparkSession, path: str, n_shards: int, seed: int = 0) -> DataFrame:
    """All rows of the Parquet table at ``path`` with their ``shard`` and ``slot``.

    Every order of the rows is equally likely. Shard sizes differ by at most one
    row, and slots number each shard's rows from 0 without a gap. The input is a
    stored table because a row is known by its place in its file, which stays
    the same when a task runs again. Columns of the table that are called
    ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    rows = spark.read.parquet(path)
    block = F.expr(f"_metadata.row_index DIV {BLOCK_ROWS}")
    blocks = (rows.groupBy(F.col("_metadata.file_path").alias("file"), block.alias("block")).count()
              .orderBy("file", "block").collect())
    before = np.concatenate(([0], np.cumsum([r["count"] for r in blocks], dtype=np.int64)))
    total = int(before[-1])
    sizes = np.array([total // n_shards + (k < total % n_shards) for k in range(n_shards)], dtype=np.int64)
    shared = spark.sparkContext.broadcast((before, {(r["file"], r["block"]): k for k, r in enumerate(blocks)}))

    latest: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]] = {}

    def plan(file: str, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Shard of every row of a block, and its place there before the last mix."""
        if (file, block) in latest:
            return latest[file, block]
        before, index = shared.value
        at = index[file, block]
        counts, ahead = block_counts(sizes, before, at, seed)
        order = np.random.default_rng([seed, at]).permutation(int(counts.sum()))
        shard, place = np.empty(len(order), dtype=np.int32), np.empty(len(order), dtype=np.int64)
        shard[order] = np.repeat(np.arange(n_shards), counts)
        place[order] = np.concatenate([a + np.arange(n) for a, n in zip(ahead, counts)])
        latest.clear()
        latest[file, block] = shard, place
        return shard, place

    @arrow_udf("struct<shard:int, slot:bigint>")
    def place(files: pa.Array, row_index: pa.Array) -> pa.Array:
        names = files.dictionary_encode()
        file, row = names.indices.to_numpy(), row_index.to_numpy()
        shard, slot = np.empty(len(row), dtype=np.int32), np.empty(len(row), dtype=np.int64)
        for f, b in np.unique(np.stack([file, row // BLOCK_ROWS]), axis=1).T.tolist():
            here = (file == f) & (row // BLOCK_ROWS == b)
            shards, places = plan(names.dictionary[f].as_py(), b)
            shard[here], slot[here] = shards[row[here] % BLOCK_ROWS], places[row[here] % BLOCK_ROWS]
        slot = permuted(slot, sizes[shard], scramble((shard + np.int64(seed << 20) + 1).astype(np.uint64)))
        return pa.StructArray.from_arrays([pa.array(shard), pa.array(slot)], ["shard", "slot"])

    target = place(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return (rows.withColumn("__target", target)
            .withColumns({"shard": F.col("__target.shard"), "slot": F.col("__target.slot")}).drop("__target")
            .repartition("shard", F.expr(f"slot DIV {STRETCH_ROWS}")).sortWithinPartitions("shard", "slot"))
