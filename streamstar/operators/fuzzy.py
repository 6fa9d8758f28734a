"""Edit-distance join without a cross product.

``edit_distance_join`` returns every (query, target) pair whose keys are
within Levenshtein distance ``k`` (insert, delete and substitute cost 1,
counted in characters). It never compares all pairs: it uses the partition
filter of Pass-Join (Li, Deng, Wang, Feng: "Pass-Join: A Partition-based
Method for Similarity Joins", PVLDB 5(3), 2011).

Every target key of length L >= k+1 is cut into k+1 even segments. If a query
key is within distance k, at most k segments are touched by the edits, so at
least one segment occurs unchanged in the query, shifted by at most k
characters. Each query therefore emits, for each possible target length
(|q|-k .. |q|+k), each segment number and each start within the shift window,
the substring that segment would have to be. That gives at most
(2k+1)(k+1)(2k+1) probe rows per query, an equi-join on
(length, segment number, text) finds the candidates, and ``levenshtein`` with
a threshold verifies them. Targets shorter than k+1 characters have empty
segments and are joined on length alone. The result is exact: no candidate
cap, no sampling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _segment(length, i, k):
    """(start, size) of segment ``i`` of a string of ``length`` characters."""
    parts = k + 1
    extra = (length % F.lit(parts)).cast("int")
    base = ((length - extra) / F.lit(parts)).cast("int")
    short_parts = F.lit(parts) - extra
    size = F.when(i < short_parts, base).otherwise(base + 1)
    start = i * base + F.greatest(F.lit(0), i - short_parts)
    return start, size


def target_segments(targets: DataFrame, target_id: list[str], target_key: str, k: int) -> DataFrame:
    """Every target once per segment, as ``edit_distance_join`` looks it up.

    Targets of at most ``k`` characters have one empty segment numbered -1. The
    result can be stored and used again for many queries.
    """
    t_cols = list(dict.fromkeys([*target_id, target_key]))
    length, part = F.char_length(target_key), F.col("_part")
    parts = F.when(length > k, F.sequence(F.lit(0), F.lit(k))).otherwise(F.array(F.lit(-1)))
    start, size = _segment(F.col("_len"), part, k)
    return (targets.select(*t_cols, length.alias("_len"), F.explode(parts).alias("_part")).where(F.col(target_key).isNotNull())
            .select(*t_cols, "_len", "_part", F.when(part >= 0, F.substring(F.col(target_key), start + 1, size)).otherwise("").alias("_seg")))


def segment_join(queries: DataFrame, query_id: list[str], query_key: str,
                 segments: DataFrame, target_key: str, k: int) -> DataFrame:
    """All queries within distance ``k`` of the targets whose ``target_segments`` are given."""
    q_cols = list(dict.fromkeys([*query_id, query_key]))
    t_cols = [c for c in segments.columns if c not in ("_len", "_part", "_seg")]
    q = (queries.select(*q_cols).where(F.col(query_key).isNotNull()).withColumn("_qlen", F.char_length(query_key)))
    q_len = (q.withColumn("_len", F.explode(F.sequence(F.col("_qlen") - k, F.col("_qlen") + k))))
    q_seg = (q_len.where(F.col("_len") >= k + 1)
             .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(k)))))
    start, size = _segment(F.col("_len"), F.col("_part"), k)
    lo = F.greatest(F.lit(0), start - k)
    hi = F.least(F.col("_qlen") - size, start + k)
    q_seg = (q_seg.withColumn("_pos", F.explode(
                 F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))))
             .withColumn("_seg", F.substring(F.col(query_key), F.col("_pos") + 1, size))
             .select(*q_cols, "_len", "_part", "_seg")
             .dropDuplicates([*q_cols, "_len", "_part", "_seg"]))
    # Every query of a compatible length is a candidate for a short target.
    q_short = q_len.where((F.col("_len") >= 0) & (F.col("_len") <= k)).select(
        *q_cols, "_len", F.lit(-1).alias("_part"), F.lit("").alias("_seg"))
    cols = [*q_cols, *t_cols]
    pairs = q_seg.unionByName(q_short).join(segments, ["_len", "_part", "_seg"], "inner").select(*cols)
    return (pairs.withColumn("distance", F.levenshtein(F.col(query_key), F.col(target_key), k))
            .where(F.col("distance") >= 0)
            .dropDuplicates(cols))


def edit_distance_join(queries: DataFrame, query_id: list[str], query_key: str,
                       targets: DataFrame, target_id: list[str], target_key: str,
                       k: int) -> DataFrame:
    """All pairs within distance ``k``.

    Returns ``query_id`` columns, ``query_key``, ``target_id`` columns,
    ``target_key`` and ``distance``; one row per distinct (query, target)
    pair. The id lists may be empty when the keys themselves are the ids.
    Query and target column names must not overlap.
    """
    return segment_join(queries, query_id, query_key, target_segments(targets, target_id, target_key, k), target_key, k)
