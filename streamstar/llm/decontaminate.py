"""Find passages of a benchmark inside training documents.

Both sides are fingerprinted by winnowing (Schleimer, Wilkerson, Aiken, SIGMOD
2003): of every ``WINDOW_WORDS - GRAM_WORDS + 1`` consecutive word grams the
one with the smallest hash is kept. Any shared run of ``WINDOW_WORDS`` words
then shares a fingerprint, whatever surrounds it. Fingerprints are joined, and
each meeting is extended word by word in both directions; what reaches the
window length is a hit, so nothing depends on the fingerprint alone.

Only document fingerprints that pass a small bitmap of the benchmark's
fingerprints are shuffled, together with the words around them that the
extension needs, so documents themselves never move.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bitmap import broadcast_bitmap, in_bitmap
from .text_arrays import ALPHANUMERIC, gram_hashes, slices, text_buffer, word_hashes

WINDOW_WORDS = 10
GRAM_WORDS = 5
_REACH = WINDOW_WORDS - GRAM_WORDS
_AROUND = WINDOW_WORDS + _REACH

_PRINTS = "array<struct<print:bigint, position:int, size:int, around:array<bigint>>>"
_PRINT_TYPE = pa.list_(pa.struct([("print", pa.int64()), ("position", pa.int32()),
                                  ("size", pa.int32()), ("around", pa.list_(pa.int64()))]))


def _winnow(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the word grams that winnowing keeps."""
    grams = gram_hashes(words, GRAM_WORDS)
    if not len(grams):
        return np.zeros(0, dtype=np.int64), grams
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    whole = text[:len(grams)] == text[GRAM_WORDS - 1:]
    ranked = np.where(whole, grams, np.uint64(0xFFFFFFFFFFFFFFFF))
    ranked = np.concatenate([ranked, np.full(_REACH, 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)])
    lowest = np.lib.stride_tricks.sliding_window_view(ranked, _REACH + 1).argmin(axis=1)
    kept = np.zeros(len(ranked), dtype=bool)
    kept[np.arange(len(lowest)) + lowest] = True
    positions = np.flatnonzero(kept[:len(grams)] & whole)
    return positions, grams[positions]


def _surroundings(words: np.ndarray, starts: np.ndarray, text: np.ndarray,
                  positions: np.ndarray, outside: int) -> np.ndarray:
    """Word hashes from ``_REACH`` before each position on; ``outside`` beyond its text."""
    at = positions[:, None] + np.arange(-_REACH, WINDOW_WORDS)[None, :]
    within = (at >= starts[text][:, None]) & (at < starts[text + 1][:, None])
    return np.where(within, words[np.clip(at, 0, len(words) - 1)], np.uint64(outside))


def _prints_column(n_texts: int, text: np.ndarray, prints: np.ndarray, position: np.ndarray,
                   size: np.ndarray, around: np.ndarray) -> pa.Array:
    """One list of fingerprints for each text; rows must be ordered by text."""
    offsets = np.searchsorted(text, np.arange(n_texts + 1)).astype(np.int32)
    lists = pa.ListArray.from_arrays(
        pa.array(np.arange(len(text) + 1, dtype=np.int32) * _AROUND), pa.array(around.view(np.int64).ravel()))
    rows = pa.StructArray.from_arrays(
        [pa.array(prints.view(np.int64)), pa.array(position.astype(np.int32)),
         pa.array(size.astype(np.int32)), lists], fields=list(_PRINT_TYPE.value_type))
    return pa.ListArray.from_arrays(pa.array(offsets), rows)


def _fingerprints(texts: pa.Array, short_sizes: list[int] | None,
                  bitmap: np.ndarray | None) -> Iterator[tuple[int, int, np.ndarray, pa.Array]]:
    """For row ranges of a batch: number of words and fingerprints of each text.

    Without a bitmap the texts are benchmark items: one shorter than a window
    has a single fingerprint, all of its words. Documents are searched for such
    items at every position, for each size that occurs.
    """
    data, offsets = text_buffer(texts)
    for first, last in slices(offsets):
        words, starts = word_hashes(data, offsets[first:last + 1], ALPHANUMERIC)
        lengths = np.diff(starts)
        owner = np.repeat(np.arange(last - first), lengths)
        position, prints = _winnow(words, starts)
        found = [(position, prints, np.full(len(position), WINDOW_WORDS))]
        if bitmap is None:
            long_enough = lengths[owner[position]] >= WINDOW_WORDS
            found = [tuple(x[long_enough] for x in found[0])]
            for size in range(1, WINDOW_WORDS):
                at = starts[:-1][lengths == size]
                if len(at):
                    found.append((at, gram_hashes(words, size)[at], np.full(len(at), size)))
        else:
            for size in short_sizes or []:
                grams = gram_hashes(words, size)
                at = np.flatnonzero(owner[:len(grams)] == owner[size - 1:]) if len(grams) else position[:0]
                found.append((at, grams[at], np.full(len(at), size)))
            found = [tuple(x[in_bitmap(bitmap, prints)] for x in (at, prints, size))
                     for at, prints, size in found]
        at, prints, size = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(at, kind="stable")
        at, prints, size = at[order], prints[order], size[order]
        text = owner[at] if len(at) else at
        around = (_surroundings(words, starts, text, at, outside=int(bitmap is None)) if len(at)
                  else np.zeros((0, _AROUND), dtype=np.uint64))
        yield first, last, lengths, _prints_column(
            last - first, text, prints, at - starts[text] if len(at) else at, size, around)


def _fingerprint_table(table: DataFrame, short_sizes: list[int] | None = None, bitmap=None) -> DataFrame:
    """``key``, ``text`` of ``table`` to ``key``, ``n_words``, ``prints``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value if bitmap else None
        for batch in batches:
            for first, last, lengths, prints in _fingerprints(batch["text"], short_sizes, bits):
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(first, last - first) for c in kept), pa.array(lengths), prints],
                    names=[*kept, "n_words", "prints"])

    kept = [c for c in table.columns if c != "text"]
    fields = ", ".join(f"{c} {table.schema[c].dataType.simpleString()}" for c in kept)
    return table.mapInArrow(run, f"{fields}, n_words bigint, prints {_PRINTS}")


def _extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend each meeting of two fingerprints over the words both sides share."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ours, theirs = (np.asarray(batch[c].flatten()).reshape(-1, _AROUND)
                        for c in ("around", "item_around"))
        same = ours == theirs
        right = np.cumprod(same[:, _REACH:], axis=1).sum(axis=1)
        left = np.cumprod(same[:, _REACH - 1::-1], axis=1).sum(axis=1)
        size, position = np.asarray(batch["size"]), np.asarray(batch["position"])
        short = size < WINDOW_WORDS
        hit = np.where(short, right >= size, left + right >= WINDOW_WORDS)
        begin = np.where(short, position, position - left)
        end = np.where(short, position + size, position + right)
        yield pa.RecordBatch.from_arrays(
            [batch["key"], batch["item_key"], pa.array(begin.astype(np.int32)),
             pa.array(end.astype(np.int32))],
            names=["key", "item_key", "begin", "end"]).filter(pa.array(hit))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                        text: str = "text", item_id: str = "item_id",
                        item_text: str = "text") -> DataFrame:
    """Words of each document that stand in a passage of the benchmark.

    A passage is any ``WINDOW_WORDS`` consecutive words of an item, or all
    words of a shorter one; case of A-Z and ASCII signs between words do not
    count. One row for each row of ``docs``:

    * ``doc_id``, and ``text_key``, the SHA-256 of the text;
    * ``n_words`` and ``n_hit``, how many words it has and how many are hit;
    * ``spans``: hit stretches as (begin, end) word positions, which may overlap;
    * ``item_ids``: the items with a passage in it, sorted as text.

    Rows without text have no words. Repeated rows each get the same result,
    items without text or id find nothing, and an empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"),
                             F.col(item_text).alias("text"), F.sha2(item_text, 256).alias("item_key"))
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL")
    members = items.select("item_key", "item_id").distinct()
    prints = (_fingerprint_table(items.select("item_key", "text").dropDuplicates(["item_key"]))
              .select("item_key", F.explode("prints").alias("p"))
              .select("item_key", F.col("p.print").alias("print"), F.col("p.size").alias("size"),
                      F.col("p.around").alias("item_around")).checkpoint())
    short_sizes = [r["size"] for r in prints.select("size").distinct().collect()
                   if r["size"] < WINDOW_WORDS]
    bitmap = broadcast_bitmap(prints, F.col("print"))

    read = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.sha2(text, 256).alias("key"))
    found = _fingerprint_table(read, short_sizes, bitmap).checkpoint()
    anchors = (found.where(F.size("prints") > 0).select("key", "prints").dropDuplicates(["key"])
               .select("key", F.explode("prints").alias("p"))
               .select("key", F.col("p.print").alias("print"), F.col("p.size").alias("size"),
                       F.col("p.position").alias("position"), F.col("p.around").alias("around")))
    spans = (anchors.join(prints, ["print", "size"])
             .select("key", "item_key", "size", "position", "around", "item_around")
             .mapInArrow(_extend, "key string, item_key string, begin int, end int"))
    hits = (spans.groupBy("key", "item_key").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
            .checkpoint())
    stretches = hits.groupBy("key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
    found_items = (hits.select("key", "item_key").join(members, "item_key").groupBy("key")
                   .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    n_hit = F.expr("""aggregate(spans, named_struct('n', 0L, 'last', 0),
        (seen, s) -> named_struct('n', seen.n + greatest(0, s.end - greatest(s.begin, seen.last)),
                                  'last', greatest(seen.last, s.end)), seen -> seen.n)""")
    result = stretches.join(found_items, "key").withColumn("n_hit", n_hit)
    return (found.select("doc_id", "key", "n_words").join(result, "key", "left")
            .select("doc_id", F.col("key").alias("text_key"), "n_words",
                    F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("spans", F.expr("CAST(array() AS array<struct<begin:int, end:int>>)")).alias("spans"),
                    F.coalesce("item_ids", F.expr("CAST(array() AS array<string>)")).alias("item_ids")))
