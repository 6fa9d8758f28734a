"""Words of many texts as flat numpy arrays.

Functions that run inside Arrow tasks read a batch of texts as one byte buffer
and hash all of its words at once, so no Python code runs per word. Texts are
taken in slices of a bounded number of bytes: a batch holding a few very long
texts needs no more memory than one holding many short ones.

A word is a run of bytes of a given class, compared after lower-casing A-Z
only. It is known by a 64-bit hash: a polynomial over random byte values whose
result is scrambled, so that equal words always agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table of 256 flags that is False for the separators in ``ranges``."""
    table = np.ones(256, dtype=bool)
    for first, last in ranges:
        table[first:last + 1] = False
    return table


#: Anything but ASCII white space makes a word.
NON_SPACE = byte_class((0x09, 0x0D), (0x20, 0x20))
#: Letters, digits and every non-ASCII byte make a word; ASCII signs do not.
ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
ALPHANUMERIC[ord("A"):ord("Z") + 1] = True


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = _byte_values()
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(length: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``length`` of each."""
    if len(_powers[0]) < length:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(length, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data, offsets


def slices(offsets: np.ndarray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` each, or of one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def _cuts(data: np.ndarray, begin: int, end: int, is_word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about SLICE_BYTES that cut no word."""
    while begin < end:
        cut = min(begin + SLICE_BYTES, end)
        while cut < end and is_word[data[cut]]:
            ahead = np.flatnonzero(~is_word[data[cut:cut + 4096]])
            cut = min(end, cut + (int(ahead[0]) if len(ahead) else 4096))
        yield begin, cut
        begin = cut


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words before each text.

    ``offsets`` bound the texts within ``data``; the second array has one more
    entry than there are texts.
    """
    hashes, begins = [], []
    for low, high in _cuts(data, int(offsets[0]), int(offsets[-1]), is_word):
        piece = data[low:high]
        inside = is_word[piece]
        fresh = np.zeros(len(piece) + 1, dtype=bool)
        fresh[offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high)] - low] = True
        fresh[0] = fresh[-1] = True
        begin = np.flatnonzero(inside & (fresh[:-1] | ~np.concatenate(([False], inside[:-1]))))
        end = np.flatnonzero(inside & (fresh[1:] | ~np.concatenate((inside[1:], [False])))) + 1
        powers, inverses = _power_tables(len(piece))
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[piece] * powers[:len(piece)], out=sums[1:])
        hashes.append(scramble((sums[end] - sums[begin]) * inverses[begin]))
        begins.append(begin + low)
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, whatever text they stand in."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:k + n]
    return scramble(total)
