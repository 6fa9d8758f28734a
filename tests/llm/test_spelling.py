"""Word counts and spelling groups against a search of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

from streamstar.llm import spelling


def is_near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def brute_force(counts, ratio):
    rows, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if is_near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
        rows[word] = (n, len(near))
    def root(word):
        return root(forms[word]) if forms[word] else word
    return {(w, forms[w], root(w), n, k, counts.get(forms[w])) for w, (n, k) in rows.items()}


def test_words_are_counted_over_whole_texts(spark):
    long = "Wörterbuch×x " * 400_000
    texts = ["ABCDEFG abcdefgĀabcdefg1abcdeFG", None, "", "short", long, "語" * 20 + "ÀBCDEFG Àbcdefg àbcdefg", "rareword"]
    expected = Counter()
    for text in texts:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        expected.update(re.findall("[a-zÀ-ÿ]+", lowered))
    expected = {w: n for w, n in expected.items() if len(w) >= 7 and n >= 2}
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == expected


def test_groups_equal_a_search_of_all_pairs(spark):
    rng = random.Random(5)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(7, 11)))
        counts[word] = rng.choice([3, 40, 500, 6000])
        for _ in range(8):
            i, letter = rng.randrange(len(word)), rng.choice("abÀé")
            word = rng.choice([word[:i] + letter + word[i + 1:], word[:i] + letter + word[i:], word[:i] + word[i + 1:]])
            counts.setdefault(word, rng.choice([2, 3, 30, 30, 300]))
    counts["a" * 3000], counts["a" * 3001] = 2, 20
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(3)
    got = [tuple(r) for r in spelling.group_spellings(words, form_ratio=10).collect()]
    assert len(got) == len(counts) and set(got) == brute_force(counts, 10)


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    words = spark.createDataFrame([(f"{a}{b}rstuvw", 5 + i) for i, (a, b) in enumerate(
        (a, b) for a in "abcdefgh" for b in "abcdefgh")], "word string, n bigint")
    expected = set(spelling.group_spellings(words).collect())
    monkeypatch.setattr(spelling, "FILTER_BLOCKS", 2)
    assert set(spelling.group_spellings(words).collect()) == expected


def test_an_empty_vocabulary_gives_no_groups(spark):
    docs = spark.createDataFrame([(None,), ("",), ("one two",)], "text string")
    assert spelling.group_spellings(spelling.count_words(docs)).count() == 0
