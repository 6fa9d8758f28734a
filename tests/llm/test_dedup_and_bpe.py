"""Exact deduplication against plain grouping, and BPE against the vocabulary's library."""

from __future__ import annotations

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from streamstar.llm import byte_bpe
from streamstar.llm.byte_bpe import PATTERN, decoded, encode
from streamstar.llm.exact_dedup import deduplicate, normalised

from .plain import LOWER


def check_groups(spark, path, **options):
    rows = deduplicate(spark.read.parquet(path), **options).collect()
    texts = spark.read.parquet(path).select("doc_id", "text", "_metadata.file_path", "_metadata.row_index").collect()
    groups, of = {}, {}
    for doc_id, text, file, row in texts:
        of[file, row] = key = (text or "").translate(LOWER)
        groups.setdefault(key, []).append((doc_id is not None, doc_id, file, row))
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[of[r.file, r.row]]
        best = max(group)
        assert (r.keep_id, r.group_size, r.kept) == (best[1], len(group), best[2:] == (r.file, r.row))


def test_dedup_equals_grouping_also_when_digests_collide(spark, scratch):
    rng = random.Random(4)
    texts = [None, "", "A b", "a B", "É", "é", "long " * 50_000] + [f"Text {rng.randrange(40)}" for _ in range(200)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(5, "a b", "y"), (5, "a b", "y"), (None, "a b", "z"), (None, "alone", "z")]
    path = f"{scratch}/to-deduplicate"
    spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(4).write.parquet(path)
    check_groups(spark, path)
    # A made-up digest of two values: nearly every hit is a collision.
    check_groups(spark, path, files_per_batch=2, digest=lambda t: F.left(F.sha2(normalised(t), 256), F.lit(0)))


def test_a_later_delivery_is_compared_with_earlier_ones(spark, scratch):
    path, state = f"{scratch}/deliveries", f"{scratch}/dedup-state"
    deliver = lambda rows: spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.mode("append").parquet(path)
    deliver([(1, "one"), (2, "two"), (3, "ONE"), (4, None)])
    check_groups(spark, path, state=state)
    landed = lambda: {r[0] for r in spark.read.parquet(f"{state}/landing").select("_metadata.file_path").collect()}
    before = landed()
    deliver([(5, "One"), (6, "six"), (0, "two"), (7, "")])
    check_groups(spark, path, state=state)
    assert before < landed() and spark.read.parquet(f"{state}/landing").count() == 8
    check_groups(spark, path, state=state)
    assert spark.read.parquet(f"{state}/landing").count() == 8


def test_dedup_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/nothing-to-deduplicate")
    assert deduplicate(spark.read.parquet(f"{scratch}/nothing-to-deduplicate")).count() == 0


@pytest.mark.parametrize("common", [byte_bpe.COMMON_PIECES, 6])
def test_tokens_equal_the_library_and_decode_to_the_text(spark, monkeypatch, common):
    monkeypatch.setattr(byte_bpe, "COMMON_PIECES", common)
    rng = random.Random(8)
    marks = [" ", "  ", "\n", " \n", "\t", " ", "a", "it's", "Zoë", "12", "...", "日本", "<|endoftext|>", " ", "x ",
             "\x85", "\u1680", "\u2003", "\u2028", "\u3000", "\u200b", "\x1c", "“", "é", "\x7f"]
    texts = ["", " ", "   ", "a", " a", "y" * 5000] + ["".join(rng.choice(marks) for _ in range(rng.randrange(60))) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (9999, None), (0, ""), (None, "no id")], "doc_id long, text string")
    got = encode(docs.withColumn("ids", F.lit(1))).withColumn("back", decoded()("ids")).collect()
    path = byte_bpe.os.path.join(byte_bpe.os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_bpe._ranks(path), special_tokens={})
    assert len(got) == len(texts) + 3
    for r in got:
        text = "no id" if r.doc_id is None else "" if r.doc_id == 9999 else texts[r.doc_id]
        assert list(r.ids) == library.encode_ordinary(text) and bytes(r.back).decode() == text
    assert encode(docs.limit(0)).count() == 0
    empty = encode(docs.where("text = ''")).withColumn("back", decoded()("ids")).collect()
    assert {(*r.ids, bytes(r.back)) for r in empty} == {(b"",)}
