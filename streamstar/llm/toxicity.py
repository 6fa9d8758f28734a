"""Score texts for toxicity with a subsequence string kernel.

Two words are similar when they share letters in the same order, even with
other letters in between (Lodhi et al. 2002): here triples of letters within a
short reach, each worth less the more it is stretched. An insult therefore
stays recognisable with a letter inserted, a sign between its letters, digits
for letters, or its letters set apart by spaces.

A linear support vector machine works on the similarities to a fixed set of
landmark words (Nyström). Labels belong to whole texts, so each toxic text is
represented by its most toxic word, chosen anew after every fit, and each clean
text by its own worst word (Andrews et al. 2002). As the kernel is a sum over
letter triples, the fitted machine folds into one table of triple weights, and
scoring reads only that table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: At most this many labelled texts of each kind train the machine.
MAX_TEXTS = 3000
LANDMARKS = 400
ROUNDS = 6

_SYMBOLS = 64
_REACH = 5
_DECAY = 0.6
_GAPS = [(a, b, _DECAY ** (b - 2)) for b in range(2, _REACH + 1) for a in range(1, b)]
_LONGEST = 24

_LOOKS_LIKE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ013457$@", b"abcdefghijklmnopqrstuvwxyzoieastsa")
_SIGNS = b"!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~"
_SPACED_LETTERS = re.compile(rb"(?<![^ ])(?:[a-z] ){2,}[a-z](?![^ ])")


def _symbols() -> np.ndarray:
    table = 27 + np.arange(256) % (_SYMBOLS - 27)
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    table[ord(" ")] = 0
    return table.astype(np.int32)


_SYMBOL = _symbols()


def words_of(text: str | None) -> set[bytes]:
    """Distinct words as they look: lower case, without signs, long ones in overlapping parts."""
    plain = (text or "").encode().translate(_LOOKS_LIKE, _SIGNS)
    found = set(plain.split())
    for run in _SPACED_LETTERS.findall(plain):
        found.add(run.replace(b" ", b""))
    for word in [w for w in found if len(w) > _LONGEST]:
        found.remove(word)
        found.update(word[k:k + _LONGEST] for k in range(0, len(word) - _LONGEST // 2, _LONGEST // 2))
    return found


def _triples(words: list[bytes]):
    """For each kind of gap: letter triples of all words, their weight, and their word."""
    padding = b" " * _REACH
    letters = _SYMBOL[np.frombuffer(padding.join([*words, b""]), dtype=np.uint8)]
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.concatenate(([0], np.cumsum(lengths + _REACH)[:-1]))
    letters = np.concatenate((letters, np.zeros(_REACH, dtype=np.int32)))
    n = len(letters) - _REACH
    codes = lambda a, b: (letters[:n] * _SYMBOLS + letters[a:a + n]) * _SYMBOLS + letters[b:b + n]
    whole = lambda a, b: (letters[:n] > 0) & (letters[a:a + n] > 0) & (letters[b:b + n] > 0)
    return starts, _sizes(lengths), [(codes(a, b), whole(a, b), weight) for a, b, weight in _GAPS]


def _sizes(lengths: np.ndarray) -> np.ndarray:
    """Norm of a word of each length whose triples all differ."""
    squares = sum(np.maximum(lengths - b, 0) * weight ** 2 for _, b, weight in _GAPS)
    return np.sqrt(np.maximum(squares, 1.0))


def _kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Similarity of every word to every landmark."""
    result = np.empty((len(words), len(landmarks)))
    starts, sizes, gaps = _triples(words)
    for column, landmark in enumerate(landmarks):
        result[:, column] = _weigh(starts, sizes, gaps, _profile([landmark], np.ones(1)))
    return result


def _profile(words: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Triple weights whose sum over a word equals its weighted similarity to ``words``."""
    table = np.zeros(_SYMBOLS ** 3)
    starts, sizes, gaps = _triples(words)
    of = np.searchsorted(starts, np.arange(len(gaps[0][0])), side="right") - 1
    for codes, whole, weight in gaps:
        np.add.at(table, codes[whole], (weight * weights / sizes)[of[whole]])
    return table


def _weigh(starts, sizes, gaps, table: np.ndarray) -> np.ndarray:
    total = sum(weight * table[codes] for codes, _, weight in gaps)
    return np.add.reduceat(total, starts) / sizes


@dataclass
class Toxicity:
    """Weight of every letter triple, and how a text's worst word becomes a probability."""

    table: np.ndarray
    slope: float
    offset: float

    def worst(self, texts: list[set[bytes]]) -> np.ndarray:
        """Highest word score of each text; minus one for a text without words."""
        place = {w: k for k, w in enumerate(set().union(*texts))}
        result = np.full(len(texts), -1.0)
        if place:
            words = list(place)
            scores = np.concatenate([_weigh(*_triples(words[k:k + 100_000]), self.table) for k in range(0, len(words), 100_000)])
            for k, text in enumerate(texts):
                if text:
                    result[k] = scores[[place[w] for w in text]].max()
        return result

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -50, 50)))


def _fit_machine(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 0.05) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps (Chapelle 2007)."""
    features = np.hstack([features, np.ones((len(features), 1))])
    ridge = penalty * np.eye(features.shape[1])
    ridge[-1, -1] = 1e-6
    solution, inside = np.zeros(features.shape[1]), np.ones(len(labels), dtype=bool)
    for _ in range(20):
        used = features[inside] * weights[inside, None]
        solution = np.linalg.solve(ridge + used.T @ features[inside], used.T @ labels[inside])
        now = labels * (features @ solution) < 1
        if (now == inside).all():
            break
        inside = now
    return solution


def _fit_curve(worst: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Logistic curve from worst-word scores to probabilities, for a population with ``share`` toxic."""
    weights = np.where(toxic, share / max(toxic.mean(), 1e-9), (1 - share) / max(1 - toxic.mean(), 1e-9))
    points, solution = np.stack([worst, np.ones(len(worst))], axis=1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(points @ solution, -30, 30)))
        slope = points.T @ (weights * (toxic - chance)) - 0.01 * solution
        bend = (points * (weights * chance * (1 - chance))[:, None]).T @ points + 0.01 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        solution = solution + step * min(1, 5 / max(np.abs(step).max(), 1e-9))
    return float(solution[0]), float(solution[1])


def learn_toxicity(texts: DataFrame, text: str = "text", toxic: str = "toxic",
                   labels: DataFrame | None = None, key: str = "doc_id") -> Toxicity:
    """Fit the machine on labelled texts (1 toxic, 0 clean; others are ignored).

    ``toxic`` is a column of ``texts``, or of ``labels`` if that is given; both
    tables then have the column ``key``.

    It sees at most ``MAX_TEXTS`` texts of each kind, picked by a hash of their
    content, so the fit needs the same memory for any number of labels. With
    labels of one kind only, every text gets the same low or high score.
    """
    # Texts are matched and counted by their digests; only the chosen texts are moved.
    texts = texts.where(F.col(text).isNotNull()).withColumns(
        {"_order": F.xxhash64(text), "_digest": F.unhex(F.md5(text))})
    marks = texts if labels is None else texts.select(key, "_order", "_digest").join(labels.select(key, toxic), key)
    known = marks.select("_order", "_digest", F.col(toxic).cast("int").alias("toxic")).where("toxic IN (0, 1)").distinct()
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Toxicity(np.zeros(_SYMBOLS ** 3), 0.0, 5.0 if 1 in sizes else -5.0)
    chosen = []
    for kind in (0, 1):
        first = known.where(F.col("toxic") == kind).orderBy("_order", "_digest").limit(MAX_TEXTS).select("_order", "_digest")
        found = (texts.select("_order", "_digest", F.col(text).alias("text")).join(F.broadcast(first), ["_order", "_digest"])
                 .dropDuplicates(["_order", "_digest"]).orderBy("_order", "_digest"))
        chosen.append([words_of(r["text"]) for r in found.toLocalIterator()])
    clean, bad = ([words for words in group if words] for group in chosen)
    if not clean or not bad:
        return Toxicity(np.zeros(_SYMBOLS ** 3), 0.0, -5.0)

    # First witnesses: the word of each toxic text that marks toxic texts best.
    count = lambda group: _frequencies(group)
    in_clean, in_bad = count(clean), count(bad)
    letters_clean, letters_bad = (_frequencies([_parts(t) for t in group]) for group in (clean, bad))
    ratio = lambda w, good, poor: np.log((poor.get(w, 0) + 0.1) / len(bad)) - np.log((good.get(w, 0) + 0.1) / len(clean))
    strength = {w: ratio(w, in_clean, in_bad) + max((ratio(p, letters_clean, letters_bad) for p in _parts({w})), default=0)
                for w in in_bad}
    witness = [max(text, key=lambda w: (strength[w], w)) for text in bad]
    order = sorted(set(witness), key=lambda w: (-strength[w], w))
    landmarks = order[:LANDMARKS // 2]
    landmarks += sorted(in_clean.keys() - set(landmarks), key=lambda w: (-in_clean[w], w))[:LANDMARKS - len(landmarks)]
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])

    against = set(sorted(in_clean, key=lambda w: (-in_clean[w], w))[:5000])
    machine = None
    for _ in range(ROUNDS):
        # A text whose worst word is as common in clean texts is likely mislabelled.
        telling = {w for w in witness if in_bad[w] * len(clean) > 3 * in_clean.get(w, 0) * len(bad)} or set(witness)
        good, poor = sorted(against - telling), sorted(telling)
        labels = np.concatenate([-np.ones(len(good)), np.ones(len(poor))])
        weights = np.concatenate([np.ones(len(good)), np.full(len(poor), max(1.0, len(good) / len(poor) / 4))])
        solution = _fit_machine(_kernel(good + poor, landmarks) @ root, labels, weights)
        machine = Toxicity(_profile(landmarks, root @ solution[:-1]), 1.0, 0.0)
        words = list(in_clean.keys() | in_bad.keys())
        score = dict(zip(words, _weigh(*_triples(words), machine.table).tolist()))
        witness = [max(text, key=lambda w: (score[w], w)) for text in bad]
        against.update(max(text, key=lambda w: (score[w], w)) for text in clean)
    worst = np.concatenate([machine.worst(clean), machine.worst(bad)])
    toxic_rows = np.arange(len(worst)) >= len(clean)
    machine.slope, machine.offset = _fit_curve(worst, toxic_rows, sizes[1] / (sizes[0] + sizes[1]))
    return machine


def _parts(words: set[bytes]) -> set[bytes]:
    """All runs of five letters."""
    return {w[k:k + 5] for w in words for k in range(len(w) - 4)}


def _frequencies(texts: list[set[bytes]]) -> dict[bytes, int]:
    found: dict[bytes, int] = {}
    for text in texts:
        for word in text:
            found[word] = found.get(word, 0) + 1
    return found


def toxicity(machine: Toxicity):
    """Column function from a text to its probability of being toxic; null counts as empty."""
    table = machine.table.astype(np.float32)
    slim = Toxicity(table, machine.slope, machine.offset)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = []
        for low in range(0, len(texts), 1000):
            parts.append(slim.probability(slim.worst([words_of(t.as_py()) for t in texts[low:low + 1000]])))
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score
