"""Toxicity on held-out texts, with insults written in ways never seen in training."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from streamstar.llm import toxicity as tox


def test_table_equals_the_kernel():
    words = [b"blarg", b"blxarg", b"green", b"b", b"aaaaaa"]
    kernel = tox._kernel(words, words)
    assert np.allclose(kernel, kernel.T) and np.linalg.eigvalsh(kernel).min() > -1e-9
    assert kernel[0, 1] > 2 * kernel[0, 2]
    weights = np.array([1.0, -2, 3, 0.5, 0.1])
    assert np.allclose(tox._weigh(*tox._triples(words), tox._profile(words, weights)), kernel @ weights)


def test_insults_are_found_when_disguised(spark):
    rng = random.Random(9)
    syllables = ["ta", "re", "mo", "li", "sen", "dor", "ku", "pi", "van", "est"]
    clean = lambda n: " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(n))
    # Made-up insults.
    insults = ["blargwub", "fnorgle", "zwackhud"]
    toxic = lambda word: f"{clean(rng.randrange(5, 40))} {word} {clean(9)}"
    train = [(clean(40), 0) for _ in range(300)] + [(toxic(rng.choice(insults)), 1) for _ in range(90)]
    train += [(None, 1), ("", 0), ("x", None), (clean(9), 7)]
    machine = tox.learn_toxicity(spark.createDataFrame(train, "text string, toxic int"))
    bad = ["fnorgle", "FNORGLE!", "f.n.o.r.g.l.e", "fnorxgle", "b l a r g w u b", "zwackhud", "blarg-wub", "bl4rgwub", "fnor gle"[:4] + "gle"]
    tests = [(toxic(w), 1) for w in bad] + [(clean(n), 0) for n in (1, 30, 400, 30_000)] + [(None, 0), ("", 0), ("...", 0), ("語" * 5000, 0)]
    rows = spark.createDataFrame(tests, "text string, toxic int")
    got = rows.select("text", "toxic", tox.toxicity(machine)(F.col("text")).alias("p")).collect()
    assert [(r.text, r.toxic) for r in got if (r.p >= 0.5) != r.toxic or not 0 <= r.p <= 1] == []
    one_kind = tox.learn_toxicity(spark.createDataFrame([("a b", 0)], "text string, toxic int"))
    assert rows.select(tox.toxicity(one_kind)("text").alias("p")).where("p >= 0.5").count() == 0


def test_labels_may_stand_in_a_table_of_their_own(spark):
    # Made-up insult.
    docs = spark.createDataFrame([(i, f"green field {i} {'blargwub' if i % 3 == 0 else 'river'}") for i in range(60)] + [(60, None)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(50)] + [(60, 1), (70, 1), (3, None)], "doc_id long, toxic int")
    apart, joined = tox.learn_toxicity(docs, labels=labels), tox.learn_toxicity(docs.join(labels, "doc_id"))
    assert np.allclose(apart.table, joined.table) and (apart.slope, apart.offset) == (joined.slope, joined.offset)
