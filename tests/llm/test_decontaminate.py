"""Benchmark passages against a search of every window at every position."""

from __future__ import annotations

import random

from streamstar.llm.decontaminate import find_benchmark_text

from .plain import plain_words


def brute_force(docs, items):
    out = []
    for doc_id, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for item_id, item in items:
            target = plain_words(item)
            size = min(10, len(target))
            windows = {tuple(target[i:i + size]) for i in range(len(target) - size + 1)} if target else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows and item_id is not None:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_hits_equal_a_search_of_every_window(spark):
    rng = random.Random(5)
    vocabulary = ["Über", "the", "a", "b2", "c", "naïve", "Dog", "x", "of", "ran"]
    sentence = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, sentence(rng.choice([3, 9, 10, 11, 25, 60]))) for i in range(30)]
    items += [(100, items[3][1]), (101, None), (102, ""), (None, sentence(12)), (103, "  -- ")]
    docs = [(i, " ".join([sentence(rng.randrange(30)), rng.choice(items)[1] or "", sentence(5)]))
            for i in range(60)]
    docs += [(1, docs[0][1]), (None, docs[2][1]), (900, None), (901, ""), (902, items[4][1].upper()),
             (903, sentence(3000)), (903, sentence(3000))]
    got = find_benchmark_text(
        spark.createDataFrame([(d, t, "k", 1) for d, t in docs], "doc_id long, text string, key string, n_words int"),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got), key=str) == brute_force(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in find_benchmark_text(docs, none).collect()] == [(3, 0)]
    assert find_benchmark_text(docs.limit(0), none).count() == 0
