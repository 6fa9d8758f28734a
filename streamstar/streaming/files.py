"""From delivered text files to a checked warehouse, in one restartable stream.

Every run takes up the files that have arrived since the last one. Their good
lines are staged and the warehouse tables brought up to date; bad lines go to
``quarantine`` with file, line number and reason. The tables of a micro-batch
are published together after they pass their checks.

The stream's checkpoint remembers which files a batch holds. A batch that runs
again after a stop replaces what it wrote, so no line is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamstar.functions.staging_fields import DELIMITER
from streamstar.operators import TableStore
from streamstar.plans.history import DeliveryHistory
from streamstar.plans.staging import stage_lines
from streamstar.sources.delivery import delivery_text, number_lines


class FileWarehouse:
    """Loads the files below ``folder``, one folder for each delivery day, into ``store``."""

    def __init__(self, store: TableStore, catalog: DataFrame, folder: str, delimiter: str = DELIMITER, header: bool = False):
        self.store = store
        self.history = DeliveryHistory(store, catalog)
        self.folder, self.delimiter, self.header = folder, delimiter, header

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Load the raw lines of one micro-batch of files."""
        # Line numbers are counted in two passes that must see the same partitions.
        batch.persist()
        try:
            rows, bad = stage_lines(number_lines(batch, self.folder, self.header), self.delimiter)
            self.store.replace_parts("quarantine", bad.withColumn("batch", F.lit(batch_id)), "batch")
            day = F.get(F.split("source_file", "/"), 0).try_cast("date")
            self.history.load(rows.withColumn("batch_day", day), f"files{batch_id}")
        finally:
            batch.unpersist()

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Load every file available now, then stop."""
        lines = delivery_text(self.store.spark, self.folder, streaming=True, max_files_per_trigger=max_files_per_trigger)
        (lines.writeStream.foreachBatch(self.apply_batch)
         .option("checkpointLocation", f"{self.store.root}/_checkpoints/files")
         .trigger(availableNow=True).start().awaitTermination())

    def quarantine(self) -> DataFrame:
        """All bad lines: source_file, line_no, line and reason."""
        return self.store.read_appended("quarantine").drop("batch")
