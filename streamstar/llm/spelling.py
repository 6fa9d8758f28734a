"""Spelling variants: words one letter apart, grouped under their common form.

A word is a run of Latin letters, A-Z lower-cased. Two words are near when one
inserted, deleted or replaced letter turns one into the other. Comparing all
words with each other is out of the question, and so is a join on every
possible edit, so the edits are tried against filters first:

1. Each length has a blocked Bloom filter of its words: every word sets a few
   bits in one 64-bit block. The filters go to all tasks; their total size is
   bounded by ``FILTER_BLOCKS``, whatever the vocabulary.
2. Every task makes the edits of its words as arrays of hashes: a changed
   letter changes a polynomial hash by one term, so no text is built. Deleting
   a letter stands for inserting it the other way round, and a letter is only
   replaced by greater ones, so each pair is tried once.
3. Only edits that the filter lets pass are shuffled, to a join with the
   vocabulary that removes its false alarms. A fuller filter causes more of
   them and never changes the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_arrays import scramble

MIN_LETTERS = 7
MIN_COUNT = 2
FORM_RATIO = 10
#: 64-bit blocks of all filters together: 64 MiB.
FILTER_BLOCKS = 1 << 23
BITS_A_WORD = 24
#: Different words that one task counts before it hands them on.
HELD_WORDS = 300_000
#: Edits hashed at a time.
EDITS_AT_ONCE = 1 << 20
PIECE_CHARS = 1 << 22

_NO_LETTER = re.compile("[^A-Za-zÀ-ÿ]")
#: Latin-1 letters with A-Z lower-cased; a space for everything else.
_FOLDED = bytes(c if 97 <= c <= 122 or c >= 192 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_VALUES = scramble(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def letter_runs(text: str | None) -> Iterator[list[bytes]]:
    """Letter runs of a text as lower-cased Latin-1, in lists of bounded size."""
    begin, text = 0, text or ""
    while begin < len(text):
        cut = _NO_LETTER.search(text, begin + PIECE_CHARS)
        end = cut.start() if cut else len(text)
        yield text[begin:end].encode("latin-1", "replace").translate(_FOLDED).split()
        begin = end


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word``, ``n``: the words of all texts with their number of occurrences.

    Shorter and rarer words are left out; null and empty texts have no words.
    Needs a column ``text``; others are ignored.
    """
    def batch_of(found: Counter) -> pa.RecordBatch:
        kept = [(w.decode("latin-1"), n) for w, n in found.items() if len(w) >= min_letters]
        return pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                for runs in letter_runs(text.as_py()):
                    found.update(runs)
                    if len(found) > HELD_WORDS:
                        yield batch_of(found)
                        found = Counter()
        yield batch_of(found)

    partial = docs.select("text").mapInArrow(count, "word string, n bigint")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and Latin-1 letters (one row a word) of the words of each length."""
    encoded = [w.encode("latin-1") for w in words.to_pylist()]
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, EDITS_AT_ONCE // int(length))
        for k in range(0, len(rows), step):
            part = rows[k:k + step]
            letters = np.frombuffer(b"".join(encoded[r] for r in part), np.uint8)
            yield part, letters.reshape(len(part), length)


def _powers(length: int) -> np.ndarray:
    steps = np.full(length, _BASE, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _place(sums: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block and bits of each word, given the sum of its letters' values."""
    hashes = scramble(sums)
    bits = np.zeros_like(hashes)
    for k in range(5):
        bits |= np.uint64(1) << ((hashes >> np.uint64(6 * k)) & np.uint64(63))
    return (hashes >> np.uint64(32)) & np.uint64(n_blocks - 1), bits


def _filter_sizes(words: DataFrame) -> dict[int, int]:
    """Number of blocks, a power of two, of the filter of each word length."""
    counts = {r.length: r.n for r in words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    blocks_a_word = min(BITS_A_WORD / 64, FILTER_BLOCKS / 2 / max(1, sum(counts.values())))
    return {length: 1 << int(np.ceil(np.log2(max(1, n * blocks_a_word)))) for length, n in counts.items()}


def _bloom_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """Blocks of the filter of each word length."""
    sizes = _filter_sizes(words)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch["word"]):
                length = letters.shape[1]
                block, bits = _place((_VALUES[letters] * _powers(length)).sum(axis=1, dtype=np.uint64), sizes[length])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(block), length, np.int32)), pa.array(block.view(np.int64)),
                     pa.array(bits.view(np.int64))], ["length", "block", "bits"])

    filled = (words.select("word").mapInArrow(place, "length int, block bigint, bits bigint")
              .groupBy("length", "block").agg(F.expr("bit_or(bits)").alias("bits")).toArrow())
    filters = {length: np.zeros(size, np.uint64) for length, size in sizes.items()}
    lengths, blocks = filled["length"].to_numpy(), filled["block"].to_numpy()
    bits = filled["bits"].to_numpy().view(np.uint64)
    for length, blocks_of in filters.items():
        rows = lengths == length
        blocks_of[blocks[rows]] = bits[rows]
    return filters


def _passing(filters: dict[int, np.ndarray], length: int, sums: np.ndarray) -> np.ndarray:
    """Which edited words, given by the sums of their letters, may be in the vocabulary."""
    blocks = filters.get(length)
    if blocks is None:
        return np.zeros(sums.shape, bool)
    block, bits = _place(sums, len(blocks))
    return blocks[block] & bits == bits


def _edits(letters: np.ndarray, alphabet: np.ndarray,
           filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and letters of the edits of equally long words that pass the filters."""
    n, length = letters.shape
    powers = _powers(length)
    terms = _VALUES[letters] * powers
    total = terms.sum(axis=1, dtype=np.uint64)
    before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
    # Deleting any letter of a double one gives the same word: only the first is tried.
    shorter = before + (total[:, None] - before - terms) * _BASE_INVERSE
    first = np.ones(letters.shape, bool)
    first[:, 1:] = letters[:, 1:] != letters[:, :-1]
    row, at = np.nonzero(first & _passing(filters, length - 1, shorter))
    if len(row):
        keep = np.arange(length) != at[:, None]
        yield row, letters[row][keep].reshape(len(row), length - 1)
    step = max(1, EDITS_AT_ONCE // (n * len(alphabet)))
    for k in range(0, length, step):
        old = letters[:, k:k + step, None]
        sums = total[:, None, None] + (_VALUES[alphabet] - _VALUES[old]) * powers[k:k + step, None]
        row, at, new = np.nonzero((alphabet > old) & _passing(filters, length, sums))
        if len(row):
            edited = letters[row]
            edited[np.arange(len(row)), at + k] = alphabet[new]
            yield row, edited


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near``, ``near_n``: every pair of near words, both ways."""
    filters = _bloom_filters(words)
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(r.letter.encode("latin-1")[0] for r in letters if r.letter), np.uint8)
    shared = words.sparkSession.sparkContext.broadcast(filters)

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, letters in _by_length(batch["word"]):
                step = max(1, EDITS_AT_ONCE // (letters.shape[1] * len(alphabet)))
                for k in range(0, len(rows), step):
                    for row, edited in _edits(letters[k:k + step], alphabet, shared.value):
                        text = np.ascontiguousarray(edited).tobytes().decode("latin-1")
                        length = edited.shape[1]
                        near = [text[i:i + length] for i in range(0, len(text), length)]
                        found = batch.take(pa.array(rows[k + row]))
                        yield pa.RecordBatch.from_arrays([*found.columns, pa.array(near, pa.string())],
                                                         ["word", "n", "near"])

    edits = words.select("word", "n").mapInArrow(probe, "word string, n bigint, near string")
    real = edits.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    ways = F.array(F.struct("word", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return real.select(F.explode(ways).alias("way")).select("way.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word``, ``form`` to ``word``, ``root``: follow forms to the last by doubling steps.

    Each form is much more frequent than its word, so no chain is a circle.
    """
    up = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = up.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        stepped = up.join(further, "root", "left").checkpoint()
        if not stepped.where("_further IS NOT NULL").limit(1).count():
            return up
        up = stepped.select("word", F.coalesce("_further", "root").alias("root"))


def group_spellings(words: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """Group the words of a vocabulary (``word``, ``n``) by spelling.

    Words must be unique and made of Latin-1 letters, as ``count_words`` gives
    them. A word's ``form`` is its near word with the most occurrences, equal
    ones in code-point order, if it has at least ``form_ratio`` times as many
    as the word; else null. ``root`` follows forms to the last and is the word
    itself without one. Also returned: ``n``, the number of near words
    ``n_near`` and the form's occurrences ``form_n``. An empty vocabulary gives
    an empty result.
    """
    words = words.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= form_ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, -F.col("best.order")).alias("form_n")).checkpoint()
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
