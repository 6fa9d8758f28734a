"""Deleted lines against a search of all earlier runs."""

from __future__ import annotations

import random

from streamstar.llm.repeated_lines import delete_repeated_lines


def brute_force(docs, min_words):
    seen, out = {}, {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        lines = [(k, line.strip(" \t\r")) for k, line in enumerate((text or "").split("\n")) if line.strip(" \t\r")]
        deleted = set()
        for i in range(len(lines)):
            m = words = 0
            while words < min_words and i + m < len(lines):
                words += len(lines[i + m][1].split())
                m += 1
            if words >= min_words:
                run = tuple(x for _, x in lines[i:i + m])
                first = seen.setdefault(run, (doc_id, i))
                if first != (doc_id, i) and not (first[0] == doc_id and i < first[1] + m):
                    deleted.update(k for k, _ in lines[i:i + m])
        out[doc_id] = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in deleted)
    return out


def test_later_copies_go_and_the_first_stays(spark, scratch):
    rng = random.Random(3)
    pool = [" ".join(rng.choice("abcdefgh") for _ in range(rng.choice([1, 2, 3, 12]))) for _ in range(40)]
    runs = [[rng.choice(pool) for _ in range(rng.randrange(1, 14))] for _ in range(12)]
    docs = []
    for i in range(150):
        lines = [f"own {i} {k}" for k in range(rng.randrange(4))]
        for _ in range(rng.randrange(4)):
            lines += rng.choice(runs) + [rng.choice(["", "  ", f"own line {rng.random()}", " " + rng.choice(pool) + "\r"])]
        docs.append((i, "\n".join(lines)))
    docs += [(500, None), (501, ""), (502, docs[4][1]), (503, docs[4][1]), (504, "\n".join(["a a a"] * 9)), (505, "w " * 100_000)]
    path = f"{scratch}/lines"
    spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, line string").repartition(3).write.parquet(path)
    got = {r.doc_id: r.text for r in delete_repeated_lines(spark.read.parquet(path), min_words=10).collect()}
    assert got == brute_force(docs, 10)
    got = {r.doc_id: r.text for r in delete_repeated_lines(spark.read.parquet(path)).collect()}
    assert got == brute_force(docs, 1)
    once = f"{scratch}/no-repeats"
    spark.createDataFrame([(1, "a\nb"), (None, "c")], "doc_id long, text string").write.parquet(once)
    assert sorted(r.text for r in delete_repeated_lines(spark.read.parquet(once)).collect()) == ["a\nb", "c"]
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{once}-empty")
    assert delete_repeated_lines(spark.read.parquet(f"{once}-empty")).count() == 0


def test_letters_count_as_words_where_words_are_not_spaced(spark, scratch):
    long, short = "今天天气很好我们去公园散步", "你好，世界"
    path = f"{scratch}/unspaced"
    spark.createDataFrame([(1, f"{long}\nown\n{short}"), (2, f"{long}\nother\n{short}")],
                          "doc_id long, text string").write.parquet(path)
    got = {r.doc_id: r.text for r in delete_repeated_lines(spark.read.parquet(path), min_words=10).collect()}
    assert got == {1: f"{long}\nown\n{short}", 2: f"other\n{short}"}


def test_runs_are_as_long_as_their_copies(spark, scratch):
    passage = [f"line {k} of a passage" for k in range(11)]
    docs = {1: ["own 1", *passage, "end 1"],
            2: ["own 2", passage[0], "", *passage[1:], "end 2"],
            3: [*passage[3:8], "own 3", "end 1", "end 1"],
            4: ["same"] * 6}
    path = f"{scratch}/passages"
    spark.createDataFrame([(i, "\n".join(lines)) for i, lines in docs.items()], "doc_id long, text string").write.parquet(path)
    got = {r.doc_id: (r.text, r.n_deleted, [tuple(run) for run in r.runs])
           for r in delete_repeated_lines(spark.read.parquet(path)).collect()}
    assert got == {1: ("\n".join(docs[1]), 0, []),
                   2: ("own 2\n\nend 2", 11, [(1, 11, 1, 1)]),
                   3: ("own 3", 7, [(0, 5, 1, 4), (6, 1, 1, 12), (7, 1, 1, 12)]),
                   # Equal lines repeat themselves: both runs are copies of the first four.
                   4: ("same", 5, [(1, 4, 4, 0), (2, 4, 4, 0)])}
