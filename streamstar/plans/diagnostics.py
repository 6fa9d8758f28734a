"""Diagnostics: what the load drops, merges or sees twice, made visible.

None of these change the warehouse; they explain it. Each is a single
aggregation over staging (or over the fact's best rows), so each costs one
scan and a small, pre-aggregated shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamstar import schemas
from streamstar.functions import parse_stream_time, usable_title
from streamstar.plans.enrichment import build_games_from_catalog, title_hits
from streamstar.plans.warehouse import best_stream_rows


def unparsable_stream_times(staging: DataFrame) -> DataFrame:
    """(stream_time, n_rows) for every non-NULL start text that does not parse."""
    return (staging.where(F.col("stream_time").isNotNull()
                          & parse_stream_time("stream_time").isNull())
            .groupBy("stream_time").agg(F.count(F.lit(1)).alias("n_rows")))


def dropped_rows_report(staging: DataFrame) -> DataFrame:
    """(reason, n_rows): staging rows the fact cannot use, by first reason."""
    reason = (F.when(F.col("stream_id").isNull(), "no_stream_id")
              .when(~usable_title("game_title"), "no_title")
              .when(F.col("broadcaster_id").isNull() | F.col("broadcaster_name").isNull(),
                    "no_broadcaster")
              .when(parse_stream_time("stream_time").isNull(), "no_time"))
    return (staging.select(reason.alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")))


def lost_streams_report(staging: DataFrame, catalog: DataFrame) -> DataFrame:
    """Streams whose best row's title is not a games title, and why."""
    games = build_games_from_catalog(staging, catalog)
    lost = (best_stream_rows(staging).select("stream_id", "game_title")
            .join(games.select("game_title"), "game_title", "left_anti"))
    lost_titles = lost.select("game_title").distinct()
    hit_titles = (title_hits(lost_titles, catalog)
                  .join(games.select(F.col("game_id").alias("hit_id")),
                        F.col("id").cast("string") == F.col("hit_id"), "left_semi")
                  .select("game_title", F.lit("other_spelling").alias("reason")))
    return (lost.join(hit_titles, "game_title", "left")
            .select("stream_id", "game_title",
                    F.coalesce("reason", F.lit("no_game")).alias("reason")))


def _row_fingerprint() -> F.Column:
    """A 64-bit hash of the sixteen staging fields that also tells NULL from
    every value, via a bitmask of NULL positions."""
    cols = schemas.STAGING_COLUMNS
    null_mask = sum((F.col(c).isNull().cast("long") * F.lit(1 << i) for i, c in enumerate(cols)),
                    F.lit(0).cast("long"))
    return F.xxhash64(*cols, null_mask)


def _row_hashes() -> tuple[F.Column, F.Column]:
    """Two independent 64- and 32-bit hashes of a staging row."""
    first = _row_fingerprint()
    return first, F.hash(*schemas.STAGING_COLUMNS, first)


def _rows_of_files(staging: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of the given files. Every task gets the names of these few files, so
    that the rows of all others are left out where they are read, not shuffled."""
    return staging.join(F.broadcast(files.select("source_file")), "source_file", "left_semi")


def redelivered_files(staging: DataFrame) -> DataFrame:
    """Files whose rows (as a multiset over the sixteen fields) equal another file's.

    Each file gets an order-independent fingerprint (row count and two sums of
    independent 64-bit row hashes), computed with one partial aggregation.
    Files sharing a fingerprint are then compared exactly, row multiset
    against row multiset, with the smallest file of the group as the
    representative, so no file group is expanded into all its pairs and no
    file is paired with all rows of another. Fingerprint groups and the row
    counts of their files are stored in the session's checkpoint folder, so
    staging is read once for each.
    """
    cols = schemas.STAGING_COLUMNS
    h1, h2 = _row_hashes()
    rows = staging.select("source_file", *cols).withColumn("_h1", h1).withColumn("_h2", h2)
    prints = (rows.groupBy("source_file")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.sum(F.col("_h1").cast("decimal(38,0)")).alias("_s1"),
                   F.sum(F.col("_h2").cast("decimal(38,0)")).alias("_s2")))
    groups = (prints.groupBy("n_rows", "_s1", "_s2")
              .agg(F.min("source_file").alias("_rep"), F.count(F.lit(1)).alias("_n_files"))
              .where(F.col("_n_files") > 1))
    members = (prints.join(groups, ["n_rows", "_s1", "_s2"])
               .select("source_file", "_rep", "n_rows").checkpoint())

    # Exact check of each member against its representative, keyed by
    # (representative, row): every distinct row of a member must occur in the
    # representative with the same multiplicity, and both must hold the same
    # number of distinct rows. No member is ever paired with all rows of its
    # representative, so a large group of copies spreads over many tasks.
    row_text = F.to_json(F.struct(*[F.col(c).alias(str(i)) for i, c in enumerate(cols)]), {"ignoreNullFields": "false"})
    counted = (_rows_of_files(staging, members)
               .groupBy("source_file", row_text.alias("_row")).agg(F.count(F.lit(1)).alias("_c"))
               .join(members.select("source_file", "_rep"), "source_file").checkpoint())
    rep_rows = (counted.where(F.col("source_file") == F.col("_rep"))
                .select("_rep", "_row", F.col("_c").alias("_rep_c")))
    rep_width = rep_rows.groupBy("_rep").agg(F.count(F.lit(1)).alias("_rep_distinct"))
    checked = (counted.where(F.col("source_file") != F.col("_rep"))
               .join(rep_rows, ["_rep", "_row"], "left")
               .groupBy("source_file", "_rep")
               .agg(F.count(F.lit(1)).alias("_distinct"),
                    F.count_if(F.col("_rep_c").isNull() | (F.col("_rep_c") != F.col("_c"))).alias("_bad"))
               .join(rep_width, "_rep"))
    copies = checked.where((F.col("_bad") == 0) & (F.col("_distinct") == F.col("_rep_distinct"))) \
        .select("source_file")
    equal = (members.join(copies, "source_file", "left_semi")
             .unionByName(members.where(F.col("source_file") == F.col("_rep"))
                          .join(copies.join(members, "source_file").select("_rep").distinct(),
                                "_rep", "left_semi")))
    # Within a verified group, the representative is a copy of the next file,
    # every other file a copy of the representative.
    second = (equal.where(F.col("source_file") != F.col("_rep"))
              .groupBy("_rep").agg(F.min("source_file").alias("_second")))
    return (equal.join(second, "_rep")
            .select("source_file",
                    F.when(F.col("source_file") == F.col("_rep"), F.col("_second"))
                    .otherwise(F.col("_rep")).alias("copy_of"),
                    F.col("n_rows").cast("bigint").alias("n_rows")))


def _distinct_values_per_key(pairs: DataFrame, key: str, value: str, out: str, count: str) -> DataFrame:
    return (pairs.distinct().groupBy(key)
            .agg(F.array_sort(F.collect_list(value)).alias(out))
            .withColumn(count, F.size(out).cast("int"))
            .where(F.col(count) >= 2))


def broadcaster_renames(staging: DataFrame) -> DataFrame:
    """Channels seen under two or more names, with the sorted names."""
    pairs = (staging.where(F.col("broadcaster_id").isNotNull() & F.col("broadcaster_name").isNotNull())
             .select("broadcaster_id", "broadcaster_name"))
    return _distinct_values_per_key(pairs, "broadcaster_id", "broadcaster_name", "names", "n_names")


def namesake_broadcasters(staging: DataFrame) -> DataFrame:
    """Names used by two or more channel ids, with the sorted ids."""
    pairs = (staging.where(F.col("broadcaster_id").isNotNull() & F.col("broadcaster_name").isNotNull())
             .select("broadcaster_name", "broadcaster_id"))
    return _distinct_values_per_key(pairs, "broadcaster_name", "broadcaster_id", "ids", "n_ids")


def game_switches(staging: DataFrame) -> DataFrame:
    """Streams observed under two or more usable titles."""
    pairs = (staging.where(F.col("stream_id").isNotNull() & usable_title("game_title"))
             .select("stream_id", "game_title"))
    return _distinct_values_per_key(pairs, "stream_id", "game_title", "titles", "n_titles")
