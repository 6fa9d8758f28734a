"""The language model against sums over all state paths, and on unseen texts."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from streamstar.llm import hmm_lm
from streamstar.llm.hmm_lm import CLASSES, STATES, Chain, forward, score_texts

from .plain import space_words


def random_chain(rng):
    rows = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.random(shape) + 0.01)
    return Chain(rows(STATES), rows(STATES, STATES), rows(STATES, CLASSES))


def test_forward_equals_the_sum_over_all_paths(monkeypatch):
    rng = np.random.default_rng(1)
    chain, classes, starts = random_chain(rng), np.array([5, 9, -1, 700, 3, 3]), np.array([0, 1, 5, 6])
    expected = []
    for low, high in itertools.pairwise(starts):
        total = 0
        for path in itertools.product(range(STATES), repeat=int(high - low)):
            p = chain.start[path[0]]
            for t, state in enumerate(path):
                p *= (chain.move[path[t - 1], state] if t else 1) * (1 if classes[low + t] < 0 else chain.emit[state, classes[low + t]])
            total += p
        expected.append(math.log10(total))
    for segment in (256, 3, 1):
        monkeypatch.setattr(hmm_lm, "_SEGMENT", segment)
        assert np.allclose(forward(chain, classes, starts), expected)


def test_training_never_lowers_the_likelihood():
    rng = np.random.default_rng(2)
    chain, classes = random_chain(rng), rng.integers(0, 40, 900) % 23
    starts, last = np.array([0, 200, 210, 211, 450, 700, 900]), -np.inf
    for _ in range(6):
        now = forward(chain, classes, starts).sum()
        assert now >= last - 1e-3
        total, last = np.zeros(STATES * (1 + STATES + CLASSES)), now
        hmm_lm._expected(chain)(total, classes, starts)
        start, move, emit = np.split(total, [STATES, STATES + STATES ** 2])
        assert start.sum() == pytest.approx(6, rel=1e-3) and emit.sum() == pytest.approx(900, rel=1e-3)
        assert move.sum() == pytest.approx(894, rel=1e-3)
        rows = lambda x: (x + 1e-12) / (x + 1e-12).sum(axis=-1, keepdims=True)
        chain = Chain(rows(start), rows(move.reshape(STATES, STATES)), rows(emit.reshape(STATES, CLASSES)))


def test_scores_of_unseen_texts(spark):
    rng = random.Random(7)
    # Made-up languages with words of their own.
    text = lambda k, n: " ".join(f"{k}{min(int(rng.paretovariate(0.7)), 400)}" for _ in range(n))
    train = [text(k, 80) for k in "abc" for _ in range(60)] + [None, "", "A1 a1\n"]
    tests = [text(k, n) for k in "abc" for n in (1, 90, 2000)] + [None, "", " ", "new words only", train[0]]
    counts = Counter(w for t in train for w in [*space_words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    got = score_texts(spark.createDataFrame([*enumerate(tests), (None, "a1")], "doc_id long, text string"),
                      spark.createDataFrame([(t,) for t in train], "text string")).collect()
    assert len(got) == len(tests) + 1
    for r in got:
        words = [*space_words("a1" if r.doc_id is None else tests[r.doc_id]), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        assert r.score < 0 and (r.score > r.base_score + 0.2 * len(words) or len(words) < 50)
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(nothing, nothing).count() == 0


def test_words_of_one_class_keep_their_own_states(spark):
    # Made-up languages. Each has 20 classes of its own and shares 200 with the others, always with words of its own.
    rng, words = random.Random(9), {}
    for k in "abc":
        made = [f"{k}{i}" for i in range(60_000)]
        data = " ".join(made).encode()
        tokens, _ = hmm_lm._tokens(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)]))
        words[k] = dict(zip(hmm_lm._class_of(tokens[:-1]).tolist(), made))
    common = sorted(set.intersection(*(set(w) for w in words.values())))
    shared = {k: [words[k][c] for c in common[:200]] for k in "abc"}
    own = {k: [words[k][c] for c in common[200 + 20 * i:220 + 20 * i]] for i, k in enumerate("abc")}
    train = spark.createDataFrame([(" ".join(rng.choice(rng.choice([own, shared])[k]) for _ in range(100)),)
                                   for k in "abc" for _ in range(100)], "text string")
    tests = spark.createDataFrame([(i, " ".join(rng.choice(shared[k]) for _ in range(100))) for i, k in enumerate("abc")],
                                  "doc_id long, text string")
    for r in score_texts(tests, train).collect():
        assert r.score > r.base_score + 0.3 * r.n_tokens
    _, states, table = hmm_lm.train(train, np.ones(CLASSES))
    rows = table.toPandas()
    emitted = states.emissions(rows["word"].to_numpy(), rows["n"].to_numpy(), rows[hmm_lm._STATE_COLUMNS].to_numpy().T)
    assert np.allclose(emitted.sum(axis=1), 1) and (emitted > 0).all()
