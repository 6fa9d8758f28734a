"""The text operators applied to stored tables, one function per job.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds ``documents``
and, where a job needs them, ``benchmark``, ``labels`` and ``embeddings`` as
``<table>.parquet``, and returns one row per document (or per embedding).
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from .byte_bpe import decoded, encode
from .decontaminate import find_benchmark_text
from .exact_dedup import deduplicate
from .hmm_lm import score_texts
from .language_id import language, learn_prototypes
from .near_vectors import group_near_vectors
from .repeated_lines import delete_repeated_lines
from .sharding import shuffle_into_shards
from .shingle_join import group_similar
from .token_counts import token_count
from .toxicity import learn_toxicity, toxicity

TOKEN_LIMIT = 4096
SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _remainder(folds: int) -> Column:
    """Fold of a document: a checksum of its id, so it never depends on row order."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``TOKEN_LIMIT``."""
    docs = _table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count()(F.col("text")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    predict = language(learn_prototypes(docs.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return group_similar(_table(spark, data_dir, "documents"))


def find_leaked_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of the benchmark, and of which items."""
    found = find_benchmark_text(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in a uniformly random order over ``SHARDS`` equal shards."""
    placed = shuffle_into_shards(spark, f"{data_dir}/documents.parquet", SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


@arrow_udf(StringType())
def _sha256_of_ids(ids: pa.Array) -> pa.Array:
    """Digest of tokens written as little-endian unsigned 32-bit integers."""
    return pa.array([hashlib.sha256(row.values.to_numpy().astype("<u4").tobytes()).hexdigest() for row in ids])


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE tokens of every document, decoded again, as digests."""
    tokens = encode(_table(spark, data_dir, "documents"))
    return tokens.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), _sha256_of_ids("ids").alias("ids_sha256"),
        F.sha2(decoded()("ids"), 256).alias("decoded_sha256"))


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    found = deduplicate(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six of seven."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder(7) == 2, F.lit(False))
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def delete_repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier one has."""
    return delete_repeated_lines(_table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document to be toxic, learned from four of five labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    machine = learn_toxicity(docs.where(~held_out), labels=_table(spark, data_dir, "labels"))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(machine)("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def group_near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all embeddings that share a label."""
    return group_near_vectors(_table(spark, data_dir, "embeddings"))
