"""Token counts, language profiles and sharding on small tables."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamstar.llm.language_id import language, learn_prototypes
from streamstar.llm import sharding
from streamstar.llm.sharding import block_counts, draw, permuted, shuffle_into_shards
from streamstar.llm.token_counts import token_count

ODD = ["", " ", "a", "  two  spaces ", "x" * 200_000, "naïve café▁x <s> \u0000 ﬁ", "\n\n a\r\n", "日本語のテキスト" * 5000]


@pytest.mark.parametrize("file", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_equal_whole_texts(spark, file):
    rng = random.Random(1)
    words = ["Hello", "world", "it's", " ", "don't", "über", "x1", "...", "\n", "a"]
    texts = ODD + [" ".join(rng.choice(words) for _ in range(n)) for n in (3, 60_000)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    if file.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        expected = [len(x) for x in SentencePieceProcessor(model_file=path).encode(texts)]
    else:
        from tokenizers import Tokenizer
        expected = [len(x.ids) for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    rows = spark.createDataFrame([*enumerate(texts), (99, None)], "i int, text string")
    got = rows.select("i", token_count(path)(F.col("text")).alias("n")).orderBy("i").collect()
    assert [r.n for r in got] == expected + [0]


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    # Made-up languages: each has its own syllables.
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "ö"], "cc": ["è", "que", "la"]}
    text = lambda k, n: " ".join("".join(rng.choice(syllables[k]) for _ in range(rng.randrange(1, 4))) for _ in range(n))
    train = [(text(k, 50), k) for k in syllables for _ in range(20)] + [(None, "aa"), ("la la", None), ("", "bb")]
    learned = learn_prototypes(spark.createDataFrame(train, "text string, lang string"))
    assert sorted(learned) == ["aa", "bb", "cc"]
    tests = [(text(k, n), k) for k in syllables for n in (8, 3000)] + [(None, "und"), ("", "und"), ("12 - 3", "und"), ("語" * 9, None)]
    got = spark.createDataFrame(tests, "text string, lang string").select("lang", language(learned)(F.col("text")).alias("p")).collect()
    assert all(r.p.lang == r.lang or r.lang is None for r in got) and all(0 <= r.p.score <= 1 for r in got)
    nothing = language(learn_prototypes(spark.createDataFrame([], "text string, lang string")))
    assert spark.createDataFrame([("abc",)], "text string").select(nothing(F.col("text")).lang).first()[0] == "und"


def test_shards_are_equal_gapless_and_repeatable(spark, scratch):
    path = f"{scratch}/to-shard"
    spark.range(1003).select("id", F.lit("x").alias("shard"), F.when(F.col("id") > 5, "t").alias("text")).repartition(5).write.parquet(path)
    rows = shuffle_into_shards(spark, path, 7, seed=3).collect()
    assert sorted(r.id for r in rows) == list(range(1003))
    shards = [sorted(r.slot for r in rows if r.shard == k) for k in range(7)]
    assert all(s == list(range(len(s))) for s in shards) and {len(s) for s in shards} == {143, 144}
    assert sorted(rows) == sorted(shuffle_into_shards(spark, path, 7, seed=3).collect())
    spark.range(0).write.parquet(f"{path}-empty")
    assert shuffle_into_shards(spark, f"{path}-empty", 7).count() == 0


@pytest.mark.parametrize("chosen, rest, n", [(5, 9, 6), (9, 5, 6), (3, 3, 5), (1, 12, 12), (4, 0, 2), (0, 4, 2)])
def test_large_draws_follow_the_law_of_small_ones(monkeypatch, chosen, rest, n):
    monkeypatch.setattr(sharding, "GENERATOR_ROWS", 0)
    rng = np.random.default_rng(5)
    counts = np.bincount([draw(rng, chosen, rest, n) for _ in range(20_000)], minlength=n + 1)
    law = [math.comb(chosen, k) * math.comb(rest, n - k) / math.comb(chosen + rest, n) for k in range(n + 1)]
    assert np.abs(counts / 20_000 - law).max() < 0.015
    assert (counts[np.array(law) == 0] == 0).all()


def test_draws_beyond_the_generators_range():
    rng = np.random.default_rng(6)
    chosen, rest, n = 10 ** 11, 23 * 10 ** 11, 12 * 10 ** 11
    spread = math.sqrt(n * (1 / 24) * (23 / 24) * 0.5)
    found = [(draw(rng, chosen, rest, n) - n / 24) / spread for _ in range(200)]
    assert abs(np.mean(found)) < 0.3 and 0.8 < np.std(found) < 1.2


def test_every_order_is_equally_likely():
    sizes, before = np.array([2, 2]), np.array([0, 1, 3, 4])
    together = 0
    for seed in range(4000):
        rows = [block_counts(sizes, before, b, seed) for b in range(3)]
        assert (sum(r[0] for r in rows) == sizes).all()
        assert all((rows[b + 1][1] == rows[b][1] + rows[b][0]).all() for b in range(2))
        together += (rows[0][0] == rows[2][0]).all()
    assert abs(together / 4000 - 1 / 3) < 0.03
    size = np.full(1000, 1000)
    assert sorted(permuted(np.arange(1000), size, size.astype(np.uint64))) == list(range(1000))
