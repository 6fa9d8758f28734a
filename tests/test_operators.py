"""Generic operators against direct, brute-force statements of their results."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamstar.operators import (best_row, edit_distance_join, insert_ignore, not_null_counts,
                                  orphan_keys, primary_key_violations, upsert_columns,
                                  upsert_replace)


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _python_best(rows):
    """Most v (NULL first), then smallest s (NULL last), per key."""
    best = {}
    for k, v, s in rows:
        rank = (v is not None, -(v or 0), s is None, s or "")
        if k not in best or rank < best[k][0]:
            best[k] = (rank, (k, v, s))
    return sorted(r for _, r in best.values())


rows_strategy = st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.integers(0, 5)),
                                   st.one_of(st.none(), st.sampled_from(["a", "b", "ab", "B", "é"]))),
                         min_size=1, max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_best_row_matches_python_and_ignores_order(spark, rows):
    # Ties on (v, s) are identical rows here, so the expected answer is unique.
    df = spark.createDataFrame(rows, "k int, v int, s string")
    order = [F.desc_nulls_first("v"), F.asc_nulls_last("s")]
    got = sorted(tuple(r) for r in best_row(df, ["k"], order).collect())
    assert got == _python_best(rows)
    shuffled = spark.createDataFrame(list(reversed(rows)), "k int, v int, s string").repartition(3)
    assert sorted(tuple(r) for r in best_row(shuffled, ["k"], order).collect()) == got


def test_best_row_is_associative(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 20), rng.choice([None, *range(10)]), rng.choice([None, "x", "y", "z"]))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "k int, v int, s string")
    order = [F.desc_nulls_first("v"), F.asc_nulls_last("s")]
    whole = best_row(df, ["k"], order)
    parts = best_row(best_row(df.where("k % 2 = 0 or v > 4"), ["k"], order)
                     .unionByName(best_row(df.where("not (k % 2 = 0 or v > 4) or v is null"), ["k"], order)),
                     ["k"], order)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, parts.collect()))


def test_upsert_columns_replaces_even_with_null(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id int, name string, n int")
    source = spark.createDataFrame([(2, "B", None), (3, "c", 30)], "id int, name string, n int")
    got = sorted(map(tuple, upsert_columns(target, source, "id", ["n"]).collect()))
    assert got == [(1, "a", 10), (2, "b", None), (3, "c", 30)]
    again = upsert_columns(upsert_columns(target, source, "id", ["n"]), source, "id", ["n"])
    assert sorted(map(tuple, again.collect())) == got


def test_upsert_replace_and_insert_ignore(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "c")], "id int, v string")
    assert sorted(map(tuple, upsert_replace(target, source, "id").collect())) == \
        [(1, "a"), (2, "B"), (3, "c")]
    dupes = spark.createDataFrame([(2, "x"), (3, "c"), (3, "c")], "id int, v string")
    assert sorted(map(tuple, insert_ignore(target, dupes, "id").collect())) == \
        [(1, "a"), (2, "b"), (3, "c")]


def test_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, None)], "id int, name string")
    pk = sorted(map(tuple, primary_key_violations(df, "id", "t").collect()), key=str)
    assert pk == sorted([("t", "1", 2), ("t", None, 1)], key=str)
    nn = sorted(map(tuple, not_null_counts(df, "t", ["id", "name"]).collect()))
    assert nn == [("t", "id", 1), ("t", "name", 1)]
    dim = spark.createDataFrame([(1,)], "id int")
    assert sorted(r.name for r in orphan_keys(df, dim, "id").collect()) == [None]


def test_edit_distance_join_equals_brute_force(spark):
    rng = random.Random(11)
    alphabet = "ab+cé"
    words = {"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(160)}
    words |= {"", "a", "ab", "moon+miner", "moon+minr", "mon+miner", "star+forge", "stars+forge"}
    queries = sorted(words)[::2] + ["moon+miners", "x"]
    targets = sorted(words)[1::2] + ["moon+miner"]
    for k in (1, 2):
        q = spark.createDataFrame([(w,) for w in queries], "qk string")
        t = spark.createDataFrame([(w,) for w in targets], "tk string")
        got = {(r.qk, r.tk, r.distance) for r in edit_distance_join(q, [], "qk", t, [], "tk", k).collect()}
        want = {(a, b, _levenshtein(a, b)) for a in set(queries) for b in set(targets)
                if _levenshtein(a, b) <= k}
        assert got == want
