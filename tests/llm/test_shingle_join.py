"""Similar groups against all pairs compared one by one."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from streamstar.llm.bitmap import broadcast_bitmap, in_bitmap
from streamstar.llm.components import connected_components
from streamstar.llm.shingle_join import _sketch, group_similar

from .plain import space_words


def brute_force(docs):
    sets = []
    for _, text in docs:
        words = space_words(text)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(docs)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    groups = {}
    for i, (doc_id, _) in enumerate(docs):
        groups.setdefault(find(i), []).append(doc_id)
    return sorted(((d, len(s), min((x for x in groups[find(i)] if x is not None), default=None))
                   for i, ((d, _), s) in enumerate(zip(docs, sets))), key=str)


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_groups_equal_all_pairs(spark):
    rng = random.Random(11)
    word = lambda: f"w{int(rng.paretovariate(0.4)) % 500}"
    texts = [[word() for _ in range(rng.randrange(1, 120))] for _ in range(60)]
    for base in texts[:20]:
        current = base
        for _ in range(rng.randrange(8)):  # chains: each copy is close to the last, not to the first
            current = edited(rng, current, max(1, len(current) // 40))
            texts.append(current)
    passage = [word() for _ in range(40)]
    texts += [passage + [word() for _ in range(12)] for _ in range(40)]
    rng.shuffle(texts)
    docs = [(i, rng.choice([" ", "\n", "\t "]).join(t)) for i, t in enumerate(texts)]
    docs += [(1000, None), (1001, ""), (1002, " \n"), (1003, docs[0][1].upper()), (None, docs[1][1]),
             (None, "only this one has these words"), (1004, "a b"), (1005, "A  b"), (1006, "a b c"),
             (1007, "x" * 3_000_000)]
    got = group_similar(spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, size string"))
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()), key=str) == brute_force(docs)


def test_empty_table(spark):
    assert group_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_sketches_tell_sets_apart_that_share_half():
    grams = np.random.default_rng(5).integers(0, 1 << 63, 1800, dtype=np.uint64) * np.uint64(2)
    one, half, close = grams[:1200], grams[600:], grams[50:1250]
    distance = lambda other: int(np.bitwise_count((_sketch(one) ^ _sketch(other)).view(np.uint64)).sum())
    # Sets of 1200 that overlap in 75 % of their union differ in at most 342 n-grams.
    assert 342 < distance(half) <= 1200 and distance(close) <= 100


def test_bitmap_grows_with_its_keys(spark):
    bitmap = broadcast_bitmap(spark.range(3_000_000), F.xxhash64("id"))
    others = np.random.default_rng(6).integers(0, 1 << 63, 100_000, dtype=np.uint64)
    assert in_bitmap(bitmap.value, others).mean() < 0.15
