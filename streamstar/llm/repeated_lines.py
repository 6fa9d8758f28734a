"""Delete later copies of line runs that repeat within or across documents.

A corpus is read as sequences of line ids, one per document. Prefix doubling
(Karp, Miller, Rosenberg; the step that builds suffix arrays, Manber and Myers)
gives every start of a run the class of its first 1, 2, 4, ... lines: two
starts share a class exactly if they lie in one interval of the suffix array
whose common prefix is that long. A run of any length in between is known by
the classes of the two runs that cover it. Only lines that occur twice take
part, so each doubling handles fewer rows than the one before.

Everything is a DataFrame expression, join or grouping; no group is gathered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Letters of scripts that put no space between words.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
#: A word: one such letter, or anything else between white space and East Asian punctuation.
_WORD = rf"[{_UNSPACED}]|[^\s{_UNSPACED}\u3000-\u303F\uFF01-\uFF0F\uFF1A-\uFF20]+"

_ROW = ["file", "row"]


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Every line that is not blank: its place in the text and among such lines, size and digest."""
    lines = F.expr("""filter(transform(split(text, '\\n'), (line, i) -> struct(i AS at, trim(' \\t\\r' FROM line) AS line)),
                             x -> x.line != '')""")
    # Any line has the one word that is asked for at least, so words are counted only for more.
    words = F.greatest(F.regexp_count("x.line", F.lit(_WORD)), F.lit(1)) if min_words > 1 else F.lit(1)
    return docs.select("doc_id", *_ROW, F.posexplode(lines).alias("i", "x")).select(
        "doc_id", *_ROW, "i", "x.at", words.alias("words"), F.md5("x.line").alias("line"))


def _classes(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose ``key`` occurs at least twice, with the ``first`` of them and ``class``, one number for each such key."""
    names = rows.groupBy(*key).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", *_ROW, "i", "at")).alias("first")).where("n > 1")
    return rows.join(names.select(*key, "first", F.xxhash64("first.file", "first.row", "first.i").alias("class")), key).drop(*key)


def _run_starts(docs: DataFrame, min_words: int) -> DataFrame:
    """Repeated lines. From each on, ``m`` repeated lines have ``min_words`` words, or null if they never do."""
    repeated = _classes(_lines(docs, min_words), ["line"])
    if min_words <= 1:
        return repeated.withColumn("m", F.lit(1)).drop("words")
    order = Window.partitionBy(*_ROW).orderBy("i")
    ahead = Window.partitionBy(*_ROW, "stretch").orderBy("before").rangeBetween(0, min_words - 1)
    return (repeated.withColumn("stretch", F.col("i") - F.row_number().over(order))
            .withColumn("before", F.sum("words").over(order) - F.col("words"))
            .withColumn("m", F.count("*").over(ahead).cast("int"))
            .withColumn("enough", F.max(F.col("before") + F.col("words")).over(ahead) >= F.col("before") + min_words)
            .withColumn("m", F.when(F.col("enough"), F.col("m"))).drop("words", "stretch", "before", "enough"))


def _levels(starts: DataFrame) -> list[DataFrame]:
    """Starts of repeated runs of 1, 2, 4, ... lines, as long as any run repeats."""
    levels, length = [], 1
    level = starts.checkpoint()
    while not levels or not level.isEmpty():
        levels.append(level)
        behind = Window.partitionBy(*_ROW).orderBy("i").rangeBetween(length, length)
        pairs = level.drop("first").withColumnRenamed("class", "head").withColumn("tail", F.first("head").over(behind))
        level, length = _classes(pairs.where("tail IS NOT NULL"), ["head", "tail"]).checkpoint(), 2 * length
    return levels


def _enough_words(levels: list[DataFrame]) -> DataFrame:
    """Lines of every run of ``m`` lines that repeats an earlier one beside it."""
    runs = []
    for k, level in enumerate(levels):
        # Runs of length to 2 * length - 1 lines: covered by two of ``length``.
        length = 1 << k
        tail = level.select(*_ROW, F.col("i").alias("j"), F.col("class").alias("tail"))
        covered = (level.drop("first").where(F.col("m").between(length, 2 * length - 1))
                   .withColumn("j", F.col("i") + F.col("m") - length).join(tail, [*_ROW, "j"]))
        runs.append(_classes(covered.select("*", F.col("m").alias("lines"), F.col("class").alias("head")).drop("class"),
                             ["lines", "head", "tail"])
                    .where("NOT (file = first.file AND row = first.row AND i < first.i + m)").select(*_ROW, "i", "m"))
    return reduce(DataFrame.unionByName, runs).select(*_ROW, F.explode(F.expr("sequence(i, i + m - 1)")).alias("i")).distinct()


def _longest_copies(levels: list[DataFrame]) -> DataFrame:
    """Every line with an earlier copy, with the longest run of 1, 2, 4, ... lines from it on that has one."""
    later = [level.where("NOT (file = first.file AND row = first.row AND i = first.i)")
             .select(*_ROW, "i", F.struct(F.lit(1 << k).alias("lines"), "at", "first").alias("run"))
             for k, level in enumerate(levels)]
    return reduce(DataFrame.unionByName, later).groupBy(*_ROW, "i").agg(F.max("run").alias("run"))


def _joined(copies: DataFrame) -> DataFrame:
    """``deleted`` lines of each row, and its ``runs``: copies that follow each other here and there are one."""
    order = Window.partitionBy(*_ROW).orderBy("i")
    place = F.struct("run.first.file", "run.first.row", (F.col("run.first.i") - F.col("i")).alias("shift"))
    goes_on = F.lag(place).over(order).eqNullSafe(place) & (F.lag("i").over(order) == F.col("i") - 1)
    runs = (copies.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("number", F.sum("new").over(order))
            .groupBy(*_ROW, "number").agg(
                F.min("i").alias("i"), F.max(F.col("i") + F.col("run.lines")).alias("end"),
                F.min_by("run", "i").alias("run"), F.collect_list("run.at").alias("lines")))
    # A run within the one before it says nothing new.
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    run = F.struct(F.col("run.at").alias("line"), (F.col("end") - F.col("i")).alias("n_lines"),
                   F.col("run.first.doc_id").alias("copy_of"), F.col("run.first.at").alias("copy_line"))
    return (runs.withColumn("run", F.when(F.coalesce(F.col("end") > reached, F.lit(True)), run))
            .groupBy(*_ROW).agg(F.flatten(F.collect_list("lines")).alias("deleted"), F.sort_array(F.collect_list("run")).alias("runs")))


def delete_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          min_words: int = 1) -> DataFrame:
    """Documents without the line runs that an earlier document, or part of it, has.

    A run counts from ``min_words`` words on, by default from a single line on;
    where words are not spaced, as in Chinese, each letter counts as one. White
    space around lines and blank lines between them do not matter. Of equal runs the first stays, by
    document id and then by place; null ids come first. ``docs`` must be read
    from stored files, as rows are known by file and row.

    One row for each row of ``docs``: ``doc_id``, ``text`` without the copies
    (null stays null), ``n_lines`` before, ``n_deleted``, and ``runs``: where the
    deleted lines come from. Each run names its first ``line`` (from 0), its
    ``n_lines`` that are not blank, and the document and line where the same
    lines stand in one piece earlier (``copy_of``, ``copy_line``).
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    levels = _levels(_run_starts(docs, min_words))
    copies = _longest_copies(levels)
    if min_words > 1:
        copies = copies.join(_enough_words(levels), [*_ROW, "i"], "left_semi")
    return docs.join(_joined(copies), _ROW, "left").select(
        "doc_id",
        F.when(F.col("deleted").isNull(), F.col("text")).otherwise(F.expr(
            "array_join(filter(split(text, '\\n'), (line, i) -> NOT array_contains(deleted, i)), '\\n')")).alias("text"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("deleted"), F.lit(0)).alias("n_deleted"), F.coalesce("runs", F.array()).alias("runs"))
