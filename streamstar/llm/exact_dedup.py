"""Exact deduplication as a stream with lasting keyed state.

Documents arrive as a stream. For each distinct text, known by its SHA-256, the
state keeps the largest document id, where that document's content lies (file
and row), and how many documents have the text. State lives on disk in RocksDB
and never expires, so later deliveries are compared with everything seen
before. Spark combines rows of one text within each task before they reach the
state, so a text that makes up a third of all rows is no burden.

A matching digest is only a hit. Every hit is then read again at its location
and compared byte by byte with the document that stays; texts that turn out to
differ are grouped by their full content instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .bitmap import broadcast_bitmap, maybe_in

_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


_LANDED = "doc_id bigint, file string, row bigint, digest string, text_sha256 string"


def normalised(text: Column) -> Column:
    """What texts are compared by: A-Z in lower case, null as the empty text."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(text, F.lit("")), upper, upper.lower())


def _digest(text: Column) -> Column:
    return F.sha2(normalised(text), 256)


def _fold(spark: SparkSession, landing: str, state: str, files_per_batch: int) -> DataFrame:
    """Stream the rows at ``landing`` into the state; returns the newest state of each digest."""
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/changes/batch={batch_id}")

    before = {key: spark.conf.get(key, None) for key in _STATE_CONF}
    for key, value in _STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        seen = (spark.readStream.schema(spark.read.parquet(landing).schema)
                .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
        (seen.groupBy("digest")
         .agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "file", "row")).alias("kept"))
         .writeStream.outputMode("update").foreachBatch(append)
         .option("checkpointLocation", f"{state}/stream").trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    changes = spark.read.schema("digest string, group_size bigint, kept struct<doc_id:bigint, file:string, row:bigint>, "
                                "batch bigint").parquet(f"{state}/changes")
    newest = changes.groupBy("digest").agg(F.max_by(F.struct("group_size", "kept"), "batch").alias("state"))
    return newest.select("digest", "state.group_size", "state.kept")


def _not_landed(located: DataFrame, landing: str) -> DataFrame:
    """Rows of files that no earlier call has landed."""
    spark = located.sparkSession
    spark.createDataFrame([], _LANDED).write.mode("ignore").parquet(landing)
    return located.join(spark.read.schema(_LANDED).parquet(landing).select("file").distinct(), "file", "left_anti")


def deduplicate(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digest=_digest,
                files_per_batch: int = 1000, state: str | None = None) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest id.

    ``docs`` must be read from stored files, as content is located by file and
    row. Texts are equal when identical after lower-casing A-Z; null counts as
    empty. One row for each row of ``docs``: ``doc_id``, ``file`` and ``row``
    (its location), ``keep_id``, ``group_size``, ``kept``, ``text_sha256``. Of
    rows that also share the id, the last by location stays; null ids rank
    lowest. An empty table gives an empty result.

    ``state`` names a shared folder that outlives the call. A later call with the
    same folder is given all files delivered so far and takes in only the new
    ones, which are compared with everything seen before. Without it, a call
    starts from nothing.
    """
    spark = docs.sparkSession
    folder = state or f"{checkpoint_dir(spark)}/exact-dedup-{uuid.uuid4().hex[:12]}"
    landing = f"{folder}/landing"
    located = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col("_metadata.file_path").alias("file"),
                          F.col("_metadata.row_index").alias("row"), F.col(text).alias("text"))
    fresh = _not_landed(located, landing) if state else located
    (fresh.select("doc_id", "file", "row", digest(F.col("text")).alias("digest"),
                  _digest(F.col("text")).alias("text_sha256")).write.mode("append").parquet(landing))
    rows, groups = spark.read.parquet(landing), _fold(spark, landing, folder, files_per_batch)

    hits = rows.join(groups.where("group_size > 1"), "digest").select("file", "row", "digest", "kept").checkpoint()
    place = F.xxhash64("file", "row")
    content = located.where(maybe_in(broadcast_bitmap(hits, place))(place)).select(
        "file", "row", normalised(F.col("text")).alias("content"))
    members = hits.join(content, ["file", "row"])
    stays = members.where("file = kept.file AND row = kept.row").select("digest", F.col("content").alias("kept_content"))
    differ = members.join(stays, "digest").where("content != kept_content").select("digest").distinct().checkpoint()
    if differ.isEmpty():
        by, found = "digest", groups
    else:
        by, found = "text_sha256", rows.groupBy("text_sha256").agg(
            F.count("*").alias("group_size"), F.max(F.struct("doc_id", "file", "row")).alias("kept"))
    return rows.join(found, by).select(
        "doc_id", "file", "row", F.col("kept.doc_id").alias("keep_id"), "group_size",
        F.expr("file = kept.file AND row = kept.row").alias("kept"), "text_sha256")
