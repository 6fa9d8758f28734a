"""Ingesting delivery files as they arrive.

A file stream over the delivery folder hands each micro-batch of new files to
``DeliveryIngest.apply_batch``. Every file is judged on its own by the
file-level staging rules (sixteen fields, integer fields that fit, no blank
line): accepted files are appended to ``staging`` and the bad lines of
rejected files to ``quarantine``, each with its reason. Both writes replace
the partition of the batch id, so a batch that runs again after a failure
rewrites its own rows instead of adding them twice; the streaming checkpoint
makes sure a file that was committed is never read again, across restarts.

A batch takes files up to ``BATCH_BYTES`` unless a number of files is given: each
batch has a fixed cost, so many small files are loaded together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamstar.plans.staging import stage_files
from streamstar.sources.delivery import delivery_text, number_lines

#: Size of the files that one batch takes.
BATCH_BYTES = 256 << 20


class DeliveryIngest:
    def __init__(self, root: str, folder: str):
        self.root = root.rstrip("/")
        self.folder = folder

    def _write(self, table: str, df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(f"{self.root}/{table}"))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows, bad = stage_files(number_lines(batch, self.folder))
            self._write("staging", rows, batch_id)
            self._write("quarantine", bad, batch_id)
        finally:
            batch.unpersist()

    def run(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> None:
        """Ingest every file available now, then stop."""
        stream = delivery_text(spark, self.folder, streaming=True,
                               max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=BATCH_BYTES)
        (stream.writeStream.foreachBatch(self.apply_batch)
         .option("checkpointLocation", f"{self.root}/_checkpoints/deliveries")
         .trigger(availableNow=True).start().awaitTermination())

    def staging(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/staging").drop("batch_id")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/quarantine").drop("batch_id")
