"""The corpus pipeline on a small corpus with one case for every stage."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, drop_near_copies, keep_known_languages, run


def test_every_stage_drops_its_case_and_keeps_the_rest(spark, scratch):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choice("abcdeilnorst") for _ in range(rng.randrange(2, 8))) for _ in range(n))
    docs = [(i, text(60), "en", "s", 1) for i in range(40)]
    near = docs[3][1].split()
    near[30] = "changed"
    leak = text(30)
    docs += [(100, docs[0][1].upper(), "en", "s", 1), (101, " ".join(near), "en", "s", 1), (102, f"{docs[5][1]} {leak} end", "en", "s", 1),
             (103, None, "en", "s", 1), (104, "12 34", None, None, None), (105, text(30) + leak, None, None, None)]
    folder = f"{scratch}/corpus"
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert sorted(r.doc_id for r in run(spark, folder).collect()) == [*range(1, 40), 100]
    assert len(STAGES) == 5


def test_texts_stay_when_no_language_is_labelled(spark):
    texts = ["some words", "été", "日本", "12 34", "", None]
    for label in (None, "und"):
        docs = spark.createDataFrame([(i, t, label) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
        assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == [0, 1, 2]


def test_near_copies_are_told_apart_by_row(spark, scratch):
    words = [f"word{i}" for i in range(200)]
    near = lambda k: " ".join([*words[:-1], f"end{k}"])
    docs = [(1, near(1)), (2, near(2)), (2, "a text of its own"), (3, " ".join(words[::-1]) + " x"), (3, " ".join(words[::-1]) + " y")]
    path = f"{scratch}/shared-ids"
    spark.createDataFrame(docs, "doc_id long, text string").repartition(2).write.parquet(path)
    kept = drop_near_copies(spark, spark.read.parquet(path), "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 2, 3] and "a text of its own" in [r.text for r in kept]
