"""Approximate answers: sizes and heavy hitters without exact distinct counts.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg`` with
2^14 buckets, a relative standard error near 0.8%). Small groups stay in the
sketch's coupon-list mode, where the estimate is practically exact, so even a
group of four broadcasters is counted right; large groups keep a bounded
buffer of a few kilobytes however many rows they hold. Sketches merge
map-side before the shuffle and can be stored and unioned later
(``hll_union_agg``) to roll months up without rescanning.

Heavy titles need per-title counts, which a grouped count gives exactly at the
cost of one partial aggregation (the number of distinct titles is tiny next to
the number of rows); shares are divided by the total row count taken as a
scalar subquery, so no row ever waits on a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamstar.functions import calendar_part, usable_title

SKETCH_LG_K = 14
HEAVY_SHARE = 0.01


def approx_distinct(col):
    """Estimated number of distinct non-NULL values of ``col`` (DOUBLE)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K)).cast("double")


def approx_distinct_titles(staging: DataFrame) -> DataFrame:
    """One row: estimated number of distinct usable titles, the empty one included."""
    return (staging.where(usable_title("game_title"))
            .agg(approx_distinct(F.xxhash64("game_title")).alias("n_titles_estimate")))


def approx_broadcasters_per_game_month(streams: DataFrame, games: DataFrame) -> DataFrame:
    """Estimated distinct broadcasters per game title and month of start."""
    rows = (streams.select("game_id", "broadcaster_id",
                           calendar_part("year", "time_id"), calendar_part("month", "time_id"))
            .join(games.select("game_id", "game_title"), "game_id"))
    return (rows.groupBy("game_title", "year", "month")
            .agg(approx_distinct("broadcaster_id").alias("n_broadcasters_estimate")))


def approx_heavy_titles(staging: DataFrame, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Titles carrying at least ``min_share`` of usable rows, with their share."""
    usable = staging.where(usable_title("game_title")).select("game_title")
    total = usable.select(F.count(F.lit(1))).scalar()
    counts = usable.groupBy("game_title").agg(F.count(F.lit(1)).alias("n"))
    return (counts.select("game_title", (F.col("n") / total).cast("double").alias("share_estimate"))
            .where(F.col("share_estimate") >= F.lit(min_share)))
