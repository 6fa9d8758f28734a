"""Groups of near vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from streamstar.llm import near_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, cell string"


def brute_force(rows, cosine):
    """Links and smallest linked id of each row, by its position."""
    def unit(v):
        if v is None or not len(v) or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        return np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float))
    units = [unit(v) for _, v, _, _ in rows]
    links = [[j for j in range(len(rows)) if i != j and rows[i][2] is not None and rows[i][2] == rows[j][2]
              and units[i] is not None and units[j] is not None and len(units[i]) == len(units[j])
              and units[i] @ units[j] >= cosine] for i in range(len(rows))]
    out = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        out.append((rows[i][0], len(links[i]), min(rows[j][0] for j in seen)))
    return sorted(out)


def near(rng, centre, noise):
    return (centre + rng.standard_normal(len(centre)) * noise / np.sqrt(len(centre))).tolist()


def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 20)
    rng = np.random.default_rng(4)
    vectors = [(rng.standard_normal(32).tolist(), int(rng.integers(3))) for _ in range(300)]
    # Tight, wide and chained groups of near copies, and one vector many times over.
    for noise, size in ((0.02, 150), (0.12, 80), (0.28, 60), (0.2, 5), (0.2, 2)):
        centre = rng.standard_normal(32)
        centre /= np.linalg.norm(centre)
        vectors += [(near(rng, centre, noise), 1) for _ in range(size)]
    vectors += [(vectors[0][0], 2)] * 70 + [([2 * x for x in vectors[0][0]], 2)]
    step = np.linalg.qr(rng.standard_normal((32, 2)))[0]
    vectors += [((np.cos(a) * step[:, 0] + np.sin(a) * step[:, 1]).tolist(), 0) for a in np.arange(0, 3, 0.3)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 0.0], [1.0, 0.1]]
    vectors += [(v, 1) for v in odd] + [(vectors[0][0], None)] * 2
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(i, v, label, "x") for i, (v, label) in zip(ids, vectors)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = near_vectors.group_near_vectors(table, 0.93).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == brute_force(rows, 0.93)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_pairs_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(6)
    rows = []
    for k in range(1500):
        a, b = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        rows += [(2 * k, a.tolist(), 1, ""), (2 * k + 1, (0.931 * a + np.sqrt(1 - 0.931 ** 2) * b).tolist(), 1, "")]
    got = near_vectors.group_near_vectors(spark.createDataFrame(rows, SCHEMA), 0.93)
    assert got.where("n_links = 1").count() >= 0.99 * len(rows)


def test_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0], 1, ""), (1, [0.0, 1.0], 1, ""), (5, [0.0, 2.0], 1, ""), (None, [1.0, 0.0], 2, "")]
    got = near_vectors.group_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.vec_id or 0, r.n_links, r.component_id) for r in got), key=str) == [(0, 0, None), (1, 0, 1), (1, 1, 1), (5, 1, 1)]
    assert near_vectors.group_near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
