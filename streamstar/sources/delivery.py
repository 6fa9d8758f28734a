"""Delivered text files: one line per row, tab-separated, no quoting.

``read_delivery_lines`` reads every file below a delivery folder (any
extension, any depth) except entries whose name starts with '.' or '_'
(hidden files and markers such as ``_SUCCESS``), and numbers each file's
lines from 1. Lines are split on '\\n' only, so a carriage return before it
stays part of the line text, and files stay splittable: large files are read
by many tasks.

Line numbers come without a shuffle of the lines. Each input split is read
sequentially into a contiguous run of one Spark partition, so
``monotonically_increasing_id`` is consecutive within a split; the lines before
a split are the sum of the line counts of the earlier splits of the same file,
found from one small aggregate (one row per split). Files are expected to be
complete lines ended by '\\n' (a final unterminated line still counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def _root(spark: SparkSession, folder: str) -> str:
    """Absolute path of ``folder`` on its file system, without scheme and host."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.makeQualified(path).toUri().getPath().rstrip("/")


def _plain_path(uri):
    """Path of a file as it was named: Spark reports it encoded as in an address."""
    return F.url_decode(F.regexp_replace(F.regexp_replace(uri, _SCHEME, ""), r"\+", "%2B"))


def delivery_text(spark: SparkSession, folder: str, streaming: bool = False,
                  max_files_per_trigger: int | None = None,
                  max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Raw lines of the readable files below ``folder`` with their file metadata.

    With ``streaming`` the folder is read as a file stream: files are picked
    up once, as they arrive, at most ``max_files_per_trigger`` or about
    ``max_bytes_per_trigger`` per batch.
    """
    reader = spark.readStream if streaming else spark.read
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif streaming and max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    raw = (reader.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
           .select(F.col("value").alias("line"),
                   _plain_path(F.col("_metadata.file_path")).alias("_path"),
                   F.col("_metadata.file_name").alias("_name"),
                   F.col("_metadata.file_block_start").alias("_block")))
    return raw.where(~F.col("_name").startswith(".") & ~F.col("_name").startswith("_"))


def number_lines(raw: DataFrame, folder: str, header: bool = False) -> DataFrame:
    """(source_file, line_no, line) from the output of ``delivery_text``.

    ``source_file`` is the path relative to ``folder``. With ``header`` the
    first line of every file is dropped and the rest keep their numbers minus
    one, so numbering starts at 1 after the header.
    """
    root = _root(raw.sparkSession, folder)
    raw = raw.withColumn("_row_id", F.monotonically_increasing_id())
    blocks = (raw.groupBy("_path", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first_id")))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    lines = (raw.join(blocks.select("_path", "_block", "_first_id", "_offset"), ["_path", "_block"])
             .select(F.substring(F.col("_path"), len(root) + 2, 1 << 30).alias("source_file"),
                     (F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1).alias("line_no"),
                     "line"))
    if header:
        lines = (lines.where(F.col("line_no") > 1)
                 .withColumn("line_no", F.col("line_no") - 1))
    return lines


def read_delivery_lines(spark: SparkSession, folder: str, header: bool = False) -> DataFrame:
    """(source_file, line_no, line) for every line of every readable file."""
    return number_lines(delivery_text(spark, folder), folder, header)
