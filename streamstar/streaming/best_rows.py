"""Best-row state maintained as deliveries stream in.

Picking the best row under a total order is associative: the best row of
(state + new rows) equals the best row of all rows seen. So each micro-batch
folds its candidate rows into a state table with one ``best_row`` pass and
writes the result as a new version of that table. The result does not depend
on how deliveries are grouped into batches or in which order they arrive, and
replaying a delivery leaves the state unchanged, which is what makes a
restart after a failure safe: the streaming checkpoint records which files
were processed, and a batch that is run again folds the same rows again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streamstar import schemas
from streamstar.operators import TableStore, best_row
from streamstar.plans.warehouse import (BEST_BROADCASTER_COLUMNS, BEST_STREAM_COLUMNS,
                                        broadcaster_candidates, broadcaster_order,
                                        qualifying_stream_rows, stream_order)

STAGING_ROW_SCHEMA = ", ".join(
    [f"{f.name} {f.dataType.simpleString()}" for f in schemas.STAGING.fields]
    + ["batch_day date", "source_file string"])


def staging_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Staging rows (the stream_rows layout) arriving as Parquet files anywhere
    below the folder ``source``."""
    reader = spark.readStream.schema(STAGING_ROW_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


class BestRowState:
    """A best-row-per-key table folded batch by batch."""

    def __init__(self, store: TableStore, table: str, keys: list[str], columns: list[str],
                 order: Callable[[], list], candidates: Callable[[DataFrame], DataFrame]):
        self.store, self.table, self.keys = store, table, keys
        self.columns, self.order, self.candidates = columns, order, candidates

    def current(self) -> DataFrame | None:
        return self.store.read(self.table) if self.store.exists(self.table) else None

    def fold(self, rows: DataFrame, publish: bool = True, base_version: str | None = None) -> str:
        """Fold staging ``rows`` into the state; returns the new version.

        ``base_version`` names the state to fold into (default: the published one).
        """
        new = self.candidates(rows).select(*self.columns)
        old = self.store.read(self.table, base_version) if base_version else self.current()
        merged = new if old is None else old.select(*self.columns).unionByName(new)
        return self.store.write(self.table, best_row(merged, self.keys, self.order()), publish)


def stream_state(store: TableStore) -> BestRowState:
    """Best qualifying observation per stream (no game match required)."""
    return BestRowState(store, "best_stream_rows", ["stream_id"], BEST_STREAM_COLUMNS,
                        stream_order, qualifying_stream_rows)


def broadcaster_state(store: TableStore) -> BestRowState:
    """Best raw observation per channel."""
    return BestRowState(store, "best_broadcaster_rows", ["broadcaster_id"],
                        BEST_BROADCASTER_COLUMNS, broadcaster_order, broadcaster_candidates)


def run_best_rows(spark: SparkSession, source: str, store: TableStore, state: BestRowState,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold every delivery under ``source`` into ``state`` and return the table.

    Runs until all available files are processed (``availableNow``); the
    checkpoint under the store lets a later run resume with new files only.
    """
    def fold(batch: DataFrame, batch_id: int) -> None:
        state.fold(batch)

    query = (staging_stream(spark, source, max_files_per_trigger).writeStream
             .foreachBatch(fold)
             .option("checkpointLocation", f"{store.root}/_checkpoints/{state.table}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read(state.table)
