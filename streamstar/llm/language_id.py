"""Tell the language of a text with hyperdimensional letter profiles.

Every letter has a fixed random vector of plus and minus ones. Three letters in
a row are bound into one vector by multiplying them, each shifted by its place,
and a text is the sum of its letter triples (Joshi, Halseth, Kanerva 2016). A
language's prototype is the sum over all of its training texts; a text belongs
to the prototype with the largest cosine.

Learning needs one pass and sends one vector per language and task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .text_arrays import scramble, slices, text_buffer

DIMENSIONS = 1024
UNKNOWN = "und"

_SLICE_BYTES = 1 << 20
_MANY = 1 << 22
#: Kinds of letter triples whose vectors are worked on at a time, which bounds memory.
_KINDS = 4096


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _distinct(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and the place of each value among them; all are below ``limit``."""
    if limit > _MANY:
        return np.unique(values, return_inverse=True)
    present = np.zeros(limit, dtype=bool)
    present[values] = True
    found = np.flatnonzero(present)
    place = np.zeros(limit, dtype=np.int32)
    place[found] = np.arange(len(found), dtype=np.int32)
    return found, place[values]


def _letter_vectors(codes: np.ndarray) -> np.ndarray:
    """A random vector of plus and minus ones for each code point, always the same."""
    seeds = codes.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64)
    bits = np.unpackbits(scramble(scramble(seeds)).view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def _triples(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For row ranges: text and kind of every letter triple, the kinds' vectors, texts with letters.

    Case is ignored; whatever lies between two words counts as one gap, and
    each text starts and ends with one.
    """
    data, offsets = text_buffer(pc.utf8_lower(texts.cast(pa.large_string())))
    for first, last in slices(offsets, _SLICE_BYTES):
        raw = data[offsets[first]:offsets[last]]
        codes = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
        begins = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))[offsets[first:last + 1] - offsets[first]]
        letters = _letters()[codes]
        codes = np.insert(np.where(letters, codes, 0), begins, 0)
        owner = np.repeat(np.arange(last - first + 1), np.append(np.diff(begins), 0) + 1)
        kept = np.append(True, (codes[1:] != 0) | (codes[:-1] != 0) | (owner[1:] != owner[:-1]))
        codes, owner = codes[kept], owner[kept]
        alphabet, letter = _distinct(codes, 0x110000)
        size = len(alphabet)
        letter = letter.astype(np.int64)
        kinds, kind = _distinct((letter[:-2] * size + letter[1:-1]) * size + letter[2:], size ** 3)
        # The last letter of a triple may be the gap in front of the next text.
        within = (owner[1:-1] == owner[:-2]) & (codes[1:-1] != 0)
        vectors = _letter_vectors(alphabet)
        first_letter, second_letter = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
        bound = np.empty((len(kinds), DIMENSIONS), dtype=np.int8)
        for low in range(0, len(kinds), _KINDS):
            some = kinds[low:low + _KINDS]
            bound[low:low + _KINDS] = first_letter[some // size ** 2] * second_letter[some // size % size] * vectors[some % size]
        has_letter = np.zeros(last - first + 1, dtype=bool)
        has_letter[owner[codes != 0]] = True
        yield first, last, owner[:-2][within], kind[within], bound, has_letter[:-1]


def _weighted_sum(counts: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """For each row of ``counts``, the sum of the kinds' vectors, each as often as it occurs."""
    total = np.zeros((len(counts), DIMENSIONS), dtype=np.float32)
    for low in range(0, len(bound), _KINDS):
        total += counts[:, low:low + _KINDS].astype(np.float32) @ bound[low:low + _KINDS].astype(np.float32)
    return total


def learn_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Prototype vector of each language from all rows with a text and a language.

    The result holds one vector per distinct language name.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch["lang"].dictionary_encode()
            index = names.indices.to_numpy()
            for first, last, owner, kind, bound, _ in _triples(batch["text"]):
                of = index[first:last][owner]
                for k in np.unique(of).tolist():
                    counts = np.bincount(kind[of == k], minlength=len(bound))
                    name = names.dictionary[k].as_py()
                    sums[name] = sums.get(name, 0) + _weighted_sum(counts[None], bound)[0].astype(np.float64)
        for name, vector in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(vector)],
                names=["lang", "at", "value"])

    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    total = (known.mapInArrow(run, "lang string, at int, value double")
             .groupBy("lang", "at").agg(F.sum("value").alias("value")).toPandas())
    return {name: rows.sort_values("at")["value"].to_numpy() for name, rows in total.groupby("lang")}


def language(prototypes: dict[str, np.ndarray]):
    """Column function from a text to struct(lang, score).

    ``lang`` is the language with the nearest prototype and ``score`` the
    cosine, from 0 to 1. Null texts and texts without a letter, and all texts
    when no language was learned, give ``und`` and 0.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] / (np.linalg.norm(prototypes[n]) or 1) for n in names], dtype=np.float32)
    matrix = matrix.reshape(len(names), DIMENSIONS)

    @arrow_udf("struct<lang:string, score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        best = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        for first, last, owner, kind, bound, has_letter in _triples(texts) if names else ():
            block = max(1, _MANY // max(1, len(bound)))
            limits = np.searchsorted(owner, np.arange(0, last - first + block, block))
            for step, (low, high) in enumerate(zip(limits[:-1], limits[1:])):
                rows = min(block, last - first - step * block)
                counts = np.bincount((owner[low:high] - step * block) * len(bound) + kind[low:high],
                                     minlength=rows * len(bound)).reshape(rows, len(bound))
                vectors = _weighted_sum(counts, bound)
                norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
                cosines = vectors @ matrix.T / norms[:, None]
                at = slice(first + step * block, first + step * block + rows)
                known = has_letter[step * block:step * block + rows]
                best[at] = np.where(known, cosines.argmax(axis=1), -1)
                scores[at] = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0)
        return pa.StructArray.from_arrays(
            [pa.array([names[k] if k >= 0 else UNKNOWN for k in best.tolist()]), pa.array(scores)], ["lang", "score"])

    return predict
