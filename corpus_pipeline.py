"""Clean a corpus of documents and turn it into tokens.

Each stage reads the table that the stage before wrote, and drops what it finds
fault with:

1. texts in no known language;
2. all but one of equal texts;
3. all but one of each group of near copies;
4. texts that hold passages of the benchmark;
5. what is left is encoded as tokens.

All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamstar.llm.byte_bpe import decoded, encode
from streamstar.llm.decontaminate import find_benchmark_text
from streamstar.llm.exact_dedup import deduplicate
from streamstar.llm.language_id import UNKNOWN, language, learn_prototypes
from streamstar.llm.shingle_join import group_similar
from streamstar.session import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter; the languages are learned from the corpus's own labels.

    Without any label no language is known, and all texts with a letter stay.
    """
    prototypes = learn_prototypes(docs.where(F.col("lang") != UNKNOWN))
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language(prototypes)("text").getField("lang") != UNKNOWN)


def drop_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the largest id of each group of equal texts."""
    copies = deduplicate(docs).where("NOT kept").select(
        F.col("file").alias("_file"), F.col("row").alias("_row"))
    located = docs.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    return located.join(copies, ["_file", "_row"], "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar texts; of equal ids, one row."""
    located = docs.withColumns({"_file": F.xxhash64("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_file", "_row")
    copies = group_similar(located.select(key.alias("key"), "text"), "key").where("doc_id != component_id").select(
        "doc_id._file", "doc_id._row")
    return located.join(copies, ["_file", "_row"], "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that hold a passage of the benchmark table beside the documents."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = find_benchmark_text(docs, benchmark).where("n_hit > 0").select(F.col("text_key").alias("_key")).distinct()
    return docs.withColumn("_key", F.sha2("text", 256)).join(leaks, "_key", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokens of each text, and whether they decode to the same bytes."""
    tokens = encode(docs).select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2(decoded()("ids"), 256).alias("decoded_sha256"))
    return tokens


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_equal_texts),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``; each result is stored."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, start=1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
