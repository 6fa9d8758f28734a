"""Loading the warehouse one daily delivery at a time.

Deliveries arrive as Parquet files of staging rows. A streaming query hands
each micro-batch to ``IncrementalWarehouse.apply_batch``, which stages the
batch and then applies its delivery days in date order. After day d the
tables equal what upserting from a rerun of the batch load over all staging
up to d would give:

* broadcasters: new channels inserted; known ones take followers, language
  and partner flag from their best row so far and keep their first name;
* time: new start times appended (the table only ever gains rows);
* games: the games of all titles seen so far replace rows by game id;
* streams: new streams inserted with all columns, known ones take only views.

With ``record_changes`` each day also writes which streams it inserted or
changed, and the monthly marts follow from these: only months with a change are
summed up again. Both are published together with the day.

The rerun is never done over the raw history. Small state tables stand in for it:
the best rows of streams and of channels, and the titles seen. What each day of a
batch adds to them is found in one pass over the batch. Channels and streams are
then upserted only from the best rows that their day brought.

Progress is durable on two levels. The streaming checkpoint records which
files each batch covered, so a restarted query only reads new files. Within a
batch every table is written as a new version and published after the day's
writes, so a crash leaves the previous day's tables in place; replaying a
day, or a whole batch, changes nothing because every step is idempotent.
A fingerprint of the catalog is published with the tables: after a change of
the catalog, the next day matches all titles seen so far again.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamstar.functions import calendar_parts, usable_title
from streamstar.operators import TableStore, best_row
from streamstar.plans import merges
from streamstar.plans.load import MART_COLUMNS, marts, run_concurrently, touched_months_of
from streamstar.plans.enrichment import catalog_hits, games_from_title_pairs, hits_of_titles
from streamstar.plans.reports import top_broadcasters
from streamstar.plans.warehouse import (broadcaster_candidates, broadcaster_order, clean_broadcasters, parsed_times,
                                        qualifying_stream_rows, stream_order, streams_from_best_rows, title_game_ids)
from streamstar.streaming.best_rows import staging_stream

WAREHOUSE_TABLES = ["broadcasters", "time", "games", "streams"]


def _done(value) -> Future:
    future = Future()
    future.set_result(value)
    return future


def catalog_fingerprint(catalog: DataFrame) -> DataFrame:
    """One row that differs when the catalog's rows do, in whatever order they come."""
    text = F.to_json(F.struct(*catalog.columns))
    total = lambda digest: F.coalesce(F.sum(digest.cast("decimal(20,0)")), F.lit(0)).cast("string")
    return catalog.agg(F.count("*").alias("n_rows"), total(F.xxhash64(text)).alias("digest"),
                       total(F.xxhash64(F.lit("again"), text)).alias("second_digest"))


#: A state table of more parts than this is written anew as one before a batch.
MAX_PARTS = 100


@dataclass
class Gains:
    """What each delivery day of a batch adds to a state table."""

    rows: DataFrame     # with the day's number in ``step``
    base: str           # version before the batch
    version: str        # of ``rows``, one folder for each step
    steps: list[int]    # those that add anything

    def until(self, step: int) -> str:
        """Version of the table after the day."""
        return ",".join([self.base, *(f"{self.version}/step={s}" for s in self.steps if s <= step)])


class IncrementalWarehouse:
    """Warehouse tables plus the state that lets them be upserted day by day."""

    def __init__(self, store: TableStore, catalog: DataFrame, report_k: int | None = None,
                 record_changes: bool = False):
        self.store = store
        self.catalog = catalog
        self.report_k = report_k
        self.record_changes = record_changes

    # -- state ---------------------------------------------------------------------
    # The state tables only gain rows. What each day adds is found for all days of a
    # batch at once, so the history is shuffled once for a batch, not for each day.
    # Tables that grow with the history are merged, never broadcast: they would be
    # sent through the driver.

    def _known(self, table: str, keys: list[str], order: list | None) -> DataFrame | None:
        version = self.store.current_version(table)
        if version is None:
            return None
        known = self.store.read(table, version)
        if version.count(",") < MAX_PARTS:
            return known
        self._bases[table] = self.store.write(table, best_row(known, keys, order) if order else known, publish=False)
        return self.store.read(table, self._bases[table])

    def _write_gains(self, table: str, rows: DataFrame) -> Gains:
        store = self.store
        base = self._bases.get(table) or store.current_version(table) or store.write(
            table, rows.drop("step").limit(0), publish=False)
        version = store.write(table, rows.hint("rebalance", "step"), publish=False, partition_by=["step"])
        written = store.spark.read.schema(rows.schema).parquet(store.path(table, version))
        return Gains(written, base, version, sorted(r.step for r in written.select("step").distinct().collect()))

    def _better_rows(self, table: str, candidates: DataFrame, key: str, order: list) -> Gains:
        """Each day's best row per key where it is better than all rows of earlier days."""
        rows = best_row(candidates, [key, "step"], order)
        known = self._known(table, [key], order)
        if known is not None:
            rows = rows.unionByName(known.withColumn("step", F.lit(-1)))
        better = Window.partitionBy(key).orderBy(*order, "step").rowsBetween(Window.unboundedPreceding, -1)
        return self._write_gains(table, rows.withColumn("_earliest", F.min("step").over(better))
                                 .where("step >= 0 AND (_earliest IS NULL OR step < _earliest)").drop("_earliest"))

    def _new_values(self, table: str, values: DataFrame, key: str) -> DataFrame:
        """Values not known before the batch, with the first day that has them."""
        first = values.groupBy(key).agg(F.min("step").alias("step"))
        known = self._known(table, [key], None)
        return first if known is None else first.join(known.select(key).hint("merge"), key, "left_anti")

    def _fold_state(self, rows: DataFrame) -> dict[str, Gains]:
        """What the days add to each state table; ``rows`` have their day's number in ``step``."""
        self._bases = {}
        titles = rows.where(usable_title("game_title")).select("game_title", "step")

        def new_times():
            times = self._new_values("time", parsed_times(rows, "step"), "time_id")
            return times.select("time_id", *calendar_parts("time_id"), "step")

        return run_concurrently({
            "best_broadcaster_rows": lambda: self._better_rows(
                "best_broadcaster_rows", broadcaster_candidates(rows, "step"), "broadcaster_id", broadcaster_order()),
            "best_stream_rows": lambda: self._better_rows(
                "best_stream_rows", qualifying_stream_rows(rows, "step"), "stream_id", stream_order()),
            "titles": lambda: self._write_gains("titles", self._new_values("titles", titles, "game_title")),
            "time": lambda: self._write_gains("time", new_times()),
        })

    # -- tables after one day --------------------------------------------------------
    # Each takes the version before the day and returns the one after it.

    def _merge_broadcasters(self, state: dict[str, Gains], step: int, before: str | None) -> str:
        source = clean_broadcasters(state["best_broadcaster_rows"].rows.where(F.col("step") == step))
        return self.store.write("broadcasters", source if before is None else merges.merge_broadcasters(
            self.store.read("broadcasters", before), source), publish=False)

    def _merge_games(self, state: dict[str, Gains], step: int, before: str | None, new_catalog: bool) -> str:
        # Games change only with a title seen for the first time or another catalog.
        if before is not None and not new_catalog and step not in state["titles"].steps:
            return before
        titles = self.store.read("titles", state["titles"].until(step))
        source = games_from_title_pairs(hits_of_titles(titles, self._catalog_hits))
        return self.store.write("games", source if before is None else merges.merge_games(
            self.store.read("games", before), source), publish=False)

    def _merge_streams(self, state: dict[str, Gains], step: int, before: str | None, new_catalog: bool, games: str) -> str:
        # With the same catalog a game's title only gives way to a greater one, so no title
        # seen before gains a game, and streams that keep their best row stay as they are.
        best = state["best_stream_rows"].rows.where(F.col("step") == step)
        if new_catalog:
            best = best_row(self.store.read("best_stream_rows", state["best_stream_rows"].until(step)),
                            ["stream_id"], stream_order())
        source = streams_from_best_rows(best, title_game_ids(self.store.read("games", games)).hint("merge"))
        return self.store.write("streams", source if before is None else merges.merge_streams(
            self.store.read("streams", before), source), publish=False)

    def _write_changes(self, before: dict[str, str | None], after: dict[str, str], day: dt.date | None) -> dict[str, str]:
        """Streams that the day inserted or changed, and the marts of the months they touch."""
        store, new = self.store, {t: self.store.read(t, after[t]) for t in ("streams", "games", "broadcasters")}
        old = store.read("streams", before["streams"]) if before["streams"] else new["streams"].limit(0)
        changes = merges.changed_streams(old, new["streams"]).select(F.lit(day).cast("date").alias("batch_day"), "*")
        part = store.write("stream_changes", changes, publish=False)
        listed = f"{before['stream_changes']},{part}" if before["stream_changes"] else part
        months = touched_months_of(store.read("stream_changes", part))
        if before["games"] and before["games"] != after["games"]:
            titles = lambda games: games.select("game_id", "game_title")
            retitled = titles(new["games"]).exceptAll(titles(store.read("games", before["games"]))).select("game_id")
            months = months.unionByName(touched_months_of(new["streams"].join(retitled, "game_id", "left_semi")))
        months = months.distinct()
        rows = marts(new).join(months, ["year", "month"], "left_semi")
        if before["marts"]:
            rows = store.read("marts", before["marts"]).join(months, ["year", "month"], "left_anti").unionByName(rows.select(*MART_COLUMNS))
        return {"stream_changes": listed, "marts": store.write("marts", rows.select(*MART_COLUMNS), publish=False)}

    def _fingerprint_version(self, published: str | None) -> str:
        """Version of the stored fingerprint: the published one while the catalog is the same."""
        now = catalog_fingerprint(self.catalog).collect()
        if published and self.store.read("catalog_fingerprint", published).collect() == now:
            return published
        rows = self.store.spark.createDataFrame(now, "n_rows bigint, digest string, second_digest string")
        return self.store.write("catalog_fingerprint", rows.coalesce(1), publish=False)

    def apply_days(self, rows: DataFrame, names: dict[int, dt.date | None]) -> None:
        """Apply delivery days in order, publishing every table after each day.

        ``rows`` have the number of their day, from 0, in ``step``; ``names`` are
        the dates of these numbers, under which changes are recorded.

        Each table goes through the days in a thread of its own, so the games of
        later days are merged while the streams of earlier ones are written. A day
        is published, state and tables together, when all its tables are there. After
        a failed day none is: the batch is replayed from the last published day.
        """
        published = self.store.versions()
        tables = {t: published.get(t) for t in ("broadcasters", "games", "streams", "top_broadcasters",
                                                "catalog_fingerprint", "stream_changes", "marts")}
        fingerprint = self._fingerprint_version(tables["catalog_fingerprint"])
        self._catalog_hits = self.store.read("catalog_hits", self.store.write(
            "catalog_hits", catalog_hits(self.catalog), publish=False))
        state = self._fold_state(rows)
        with ThreadPoolExecutor(1) as channels, ThreadPoolExecutor(1) as games, ThreadPoolExecutor(1) as streams:
            days, last = [], {t: _done(tables[t]) for t in ("broadcasters", "games", "streams")}
            for step in sorted(names):
                new_catalog = not days and fingerprint != tables["catalog_fingerprint"]
                b, g, s = last["broadcasters"], last["games"], last["streams"]
                g_after = games.submit(lambda k, g, new: self._merge_games(state, k, g.result(), new), step, g, new_catalog)
                last = {"games": g_after,
                        "broadcasters": channels.submit(lambda k, b: self._merge_broadcasters(state, k, b.result()), step, b),
                        "streams": streams.submit(lambda k, s, new, g: self._merge_streams(state, k, s.result(), new, g.result()),
                                                  step, s, new_catalog, g_after)}
                days.append((step, last))
            for step, merged in days:
                after = {**tables, **{t: version.result() for t, version in merged.items()}, "catalog_fingerprint": fingerprint}
                if self.report_k:
                    report = top_broadcasters(self.store.read("streams", after["streams"]),
                                              self.store.read("broadcasters", after["broadcasters"]), self.report_k)
                    after["top_broadcasters"] = self.store.write("top_broadcasters", report, publish=False)
                if self.record_changes:
                    after |= self._write_changes(tables, after, names[step])
                versions = {**{t: gains.until(step) for t, gains in state.items()}, **after}
                self.store.publish_many({t: v for t, v in versions.items() if v is not None})
                tables = after

    def apply_day(self, day_rows: DataFrame) -> None:
        """Fold one delivery day into the state and upsert the tables."""
        self.apply_days(day_rows.withColumn("step", F.lit(0)), {0: None})

    # -- one micro-batch -----------------------------------------------------------
    def apply_batch(self, batch: DataFrame, batch_id: int, source_name: str = "deliveries") -> None:
        """Stage the batch, then apply its delivery days in date order.

        Staged rows are kept per (source, batch id): a batch that runs again
        replaces its own rows, and batches of different sources never collide.
        """
        staged = batch.withColumn("source", F.lit(source_name)).withColumn("batch_id", F.lit(batch_id))
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source", "batch_id").parquet(f"{self.store.root}/staging/rows"))
        rows = (self.store.spark.read.parquet(f"{self.store.root}/staging/rows")
                .where((F.col("source") == source_name) & (F.col("batch_id") == batch_id))
                .drop("source", "batch_id"))
        days = [r.batch_day for r in rows.select("batch_day").distinct().orderBy("batch_day").collect()]
        dated = [day for day in days if day is not None]
        first = dated[0] if dated else dt.date.min
        # Rows without a day belong to none.
        self.apply_days(rows.where(F.col("batch_day").isNotNull()).withColumn("step", F.date_diff("batch_day", F.lit(first))),
                        {(day - first).days: day for day in dated} or {0: None})

    def staging(self) -> DataFrame:
        """Every staged row, from every source and batch."""
        return self.store.spark.read.parquet(f"{self.store.root}/staging/rows")

    def run(self, spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
            source_name: str = "deliveries") -> None:
        """Process every file available under ``source`` and stop.

        Each source gets its own checkpoint (``source_name``); a later run with
        the same name resumes with the files not yet processed.
        """
        query = (staging_stream(spark, source, max_files_per_trigger).writeStream
                 .foreachBatch(lambda batch, batch_id: self.apply_batch(batch, batch_id, source_name))
                 .option("checkpointLocation", f"{self.store.root}/_checkpoints/{source_name}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.store.read(t) for t in WAREHOUSE_TABLES}


def replay_differences(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows that differ between two states of the warehouse tables.

    (table_name, side, row_text): each row present on one side only (as a
    multiset), rendered as its columns' text joined by tabs, NULL as empty.
    """
    out = None
    for table in WAREHOUSE_TABLES:
        columns = before[table].columns
        text = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
        # Equal rows of both sides cancel out; what is left over belongs to one side.
        left_over = (before[table].withColumn("_n", F.lit(1)).unionByName(after[table].withColumn("_n", F.lit(-1)))
                     .groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0"))
        diff = (left_over.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("_n"))))
                .select(F.lit(table).alias("table_name"), F.when(F.col("_n") > 0, "before").otherwise("after").alias("side"),
                        text.alias("row_text")))
        out = diff if out is None else out.unionByName(diff)
    return out
