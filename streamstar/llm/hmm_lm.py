"""Score texts with a hidden Markov language model learned from the corpus.

Latent states switch from word to word and each prefers other words, so a text
gains probability by staying with the words of its own language or topic.

States are trained with Baum-Welch: every pass reads all training texts, each
task sums its expected counts, and Spark adds these up. The first passes find
the states by a fixed number of word classes, which fit in memory however large
the vocabulary grows. The last pass counts for every word how often each state
emits it, in a table that stays distributed; there a class only helps out where
a word is rare. A text's probability is
computed exactly with the scaled forward recursion. Long texts are cut into
segments whose transfer matrices are multiplied, which changes nothing but the
order of the sums.

Training differs: it takes each segment as a text of its own. The move across a
cut is not counted, and the start probabilities are learned from the segments of
long texts as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_arrays import NON_SPACE, scramble, slices, text_buffer, word_hashes
from .text_blocks import into_blocks, per_block, texts_of, with_facts

STATES = 6
CLASSES = 1 << 13
PASSES = 4

#: Hash of the end of a text, which counts as a word.
END = int(scramble(np.array([1], dtype=np.uint64)).view(np.int64)[0])

#: A word's class weighs as much as so many of its own occurrences.
CLASS_WEIGHT = 1.0

_SEGMENT = 256
_FREQUENT = 256
_STATE_COLUMNS = [f"state_{s}" for s in range(STATES)]


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with one end after each text, and where each text starts."""
    words, starts = word_hashes(data, offsets, NON_SPACE)
    return np.insert(words.view(np.int64), starts[1:], END), starts + np.arange(len(starts))


def _batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        data, offsets = text_buffer(batch["text"])
        for first, last in slices(offsets, 4 << 20):
            yield _tokens(data, offsets[first:last + 1])


def _class_of(words: np.ndarray) -> np.ndarray:
    return (words & (CLASSES - 1)).astype(np.int64)


def _segments(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into segments, longest first: start, length and text of each."""
    lengths = np.diff(starts)
    parts = -(-lengths // _SEGMENT)
    text = np.repeat(np.arange(len(lengths)), parts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    size = np.minimum(_SEGMENT, lengths[text] - within * _SEGMENT)
    order = np.argsort(-size, kind="stable")
    return (starts[text] + within * _SEGMENT)[order], size[order], text[order]


@dataclass
class Chain:
    """Start, transition and emission probabilities of the states, by class or by word."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over all texts, ends included."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            words, _ = _tokens(data, offsets)
            word, n = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _summed(docs: DataFrame, function, size: int) -> np.ndarray:
    """Sum over all texts of a vector that ``function`` adds to for each batch of tokens."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for tokens, starts in _batches(batches):
            if len(tokens):
                function(total, _class_of(tokens), starts)
        at = np.flatnonzero(total)
        for low in range(0, len(at), 10_000):
            part = at[low:low + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], names=["at", "value"])

    sums = docs.select("text").mapInArrow(run, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(size)
    result[sums["at"].to_numpy()] = sums["value"].to_numpy()
    return result


def _first_guess(docs: DataFrame, class_sizes: np.ndarray) -> Chain:
    """States around frequent classes that least often share a text."""
    frequent = np.argsort(-class_sizes, kind="stable")[:_FREQUENT]
    column = np.full(CLASSES, _FREQUENT)
    column[frequent] = np.arange(_FREQUENT)

    def together(total: np.ndarray, classes: np.ndarray, starts: np.ndarray) -> None:
        text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        holds = np.zeros((len(starts) - 1, _FREQUENT + 1), dtype=np.float32)
        holds[text, column[classes]] = 1
        total += (holds[:, :-1].T @ holds[:, :-1]).ravel()

    shared = _summed(docs, together, _FREQUENT ** 2).reshape(_FREQUENT, _FREQUENT)
    profile = shared / np.maximum(np.linalg.norm(shared, axis=1, keepdims=True), 1e-9)
    anchors = [0]
    while len(anchors) < STATES:
        anchors.append(int((profile @ profile[anchors].T).max(axis=1).argmin()))
    nearest = (profile @ profile[anchors].T).argmax(axis=1)
    emit = np.tile(class_sizes + 1e-3, (STATES, 1))
    emit[:, frequent] *= np.where(np.arange(STATES)[:, None] == nearest, 4.0, 0.5)
    move = np.full((STATES, STATES), 0.1 / (STATES - 1))
    np.fill_diagonal(move, 0.9)
    return Chain(np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=1, keepdims=True))


def _expected(chain: Chain):
    """Expected counts of starts, moves and emissions (forward-backward), one segment a sequence.

    Emissions are counted by class, or by ``kinds`` if given.
    """
    emit, move = chain.emit.T.astype(np.float32), chain.move.astype(np.float32)

    def add(total: np.ndarray, classes: np.ndarray, starts: np.ndarray, kinds: np.ndarray | None = None) -> None:
        begin, size, _ = _segments(starts)
        steps, n = int(size[0]), len(size)
        alive = np.searchsorted(-size, -np.arange(steps), side="left")  # segments longer than each step
        at = [begin[:alive[t]] + t for t in range(steps)]
        ahead = np.zeros((steps, n, STATES), dtype=np.float32)
        now = np.tile(chain.start.astype(np.float32), (n, 1))
        for t in range(steps):
            now = now[:alive[t]] * emit[classes[at[t]]]
            now /= now.sum(axis=1, keepdims=True)
            ahead[t, :alive[t]] = now
            now = now @ move
        moves, back = np.zeros((STATES, STATES)), np.ones((n, STATES), dtype=np.float32)
        emitted = total[STATES + STATES ** 2:].reshape(STATES, -1)
        for t in range(steps - 1, -1, -1):
            k = alive[t]
            seen = ahead[t, :k] * back[:k]
            norm = seen.sum(axis=1, keepdims=True)
            seen /= norm
            ahead[t, :k], before = seen, ahead[t - 1, :k].copy() if t else None
            if t:
                later = emit[classes[at[t]]] * back[:k]
                later /= np.maximum(((before @ move) * later).sum(axis=1, keepdims=True), 1e-30)
                moves += before.T @ later
                back[:k] = later @ move.T
        total[:STATES] += ahead[0].sum(axis=0)
        total[STATES:STATES + STATES ** 2] += (moves * move).ravel()
        flat = (classes if kinds is None else kinds)[np.concatenate(at)]
        for state in range(STATES):
            weight = np.concatenate([ahead[t, :alive[t], state] for t in range(steps)])
            emitted[state] += np.bincount(flat, weights=weight, minlength=emitted.shape[1])

    return add


def _chain(start: np.ndarray, move: np.ndarray, emit: np.ndarray, class_sizes: np.ndarray) -> Chain:
    """Probabilities from expected counts."""
    prior = (class_sizes + 1e-3) / (class_sizes + 1e-3).sum()
    start, move, emit = start + 1, move + 1, emit + 10 * prior
    return Chain(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))


def _count_states(docs: DataFrame, chain: Chain) -> DataFrame:
    """Expected counts of each state, summed over all texts.

    ``part`` 0 has a row for each ``word`` with its count ``n``; part 1 has the
    starts, and the parts from 2 on the moves from each state.
    """
    expected = _expected(chain)
    names = ["part", "word", "n", *_STATE_COLUMNS]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves = np.zeros((1 + STATES, STATES))
        for tokens, starts in _batches(batches):
            if len(tokens):
                word, kinds, n = np.unique(tokens, return_inverse=True, return_counts=True)
                total = np.zeros(STATES * (1 + STATES + len(word)))
                expected(total, _class_of(tokens), starts, kinds)
                moves += total[:moves.size].reshape(moves.shape)
                emitted = total[moves.size:].reshape(STATES, -1)
                for low in range(0, len(word), 10_000):
                    part = slice(low, low + 10_000)
                    columns = [np.zeros(len(word[part]), dtype=np.int32), word[part], n[part], *emitted[:, part]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)
        none = np.zeros(1 + STATES, dtype=np.int64)
        columns = [np.arange(1, 2 + STATES, dtype=np.int32), none, none, *moves.T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=names)

    schema = ", ".join(["part int, word bigint, n bigint", *(f"{c} double" for c in _STATE_COLUMNS)])
    return docs.select("text").mapInArrow(run, schema).groupBy("part", "word").agg(
        F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in _STATE_COLUMNS))


@dataclass
class WordStates:
    """What turns a word's expected state counts into emission probabilities."""

    by_class: np.ndarray
    totals: np.ndarray

    def emissions(self, word: np.ndarray, n: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of each word in each state: one row a state. Over all words a state's sum is 1."""
        share = (counts + CLASS_WEIGHT * self.by_class[:, _class_of(word)]) / (n + CLASS_WEIGHT)
        return share * n / self.totals[:, None]


def train(docs: DataFrame, class_sizes: np.ndarray) -> tuple[Chain, WordStates, DataFrame]:
    """Baum-Welch over all texts of ``docs``, ``PASSES`` times, the last time by word.

    The table has ``word``, ``n`` and the expected count of each state.
    """
    chain = _first_guess(docs, class_sizes)
    for _ in range(PASSES - 1):
        counts = _summed(docs, _expected(chain), STATES * (1 + STATES + CLASSES))
        start, move, emit = np.split(counts, [STATES, STATES + STATES ** 2])
        chain = _chain(start, move.reshape(STATES, STATES), emit.reshape(STATES, CLASSES), class_sizes)
    counted = _count_states(docs, chain).checkpoint()
    words = counted.where("part = 0").drop("part")
    moves = np.zeros((1 + STATES, STATES))
    for row in counted.where("part > 0").collect():
        moves[row.part - 1] = [row[c] for c in _STATE_COLUMNS]
    # A state's total over all words, summed by class: own counts, and the part that the class adds.
    own = F.col("n") / (F.col("n") + CLASS_WEIGHT)
    sums = words.groupBy(F.col("word").bitwiseAND(CLASSES - 1).alias("class")).agg(
        F.sum(own * CLASS_WEIGHT).alias("added"), *(F.sum(c).alias(c) for c in _STATE_COLUMNS),
        *(F.sum(own * F.col(c)).alias(f"own_{c}") for c in _STATE_COLUMNS)).toPandas()
    at, emit = sums["class"].to_numpy(dtype=np.int64), np.zeros((STATES, CLASSES))
    emit[:, at] = sums[_STATE_COLUMNS].to_numpy(dtype=float).T
    chain = _chain(moves[0], moves[1:], emit, class_sizes)
    by_class = chain.emit * (emit.sum(axis=1, keepdims=True) + 10)
    by_class /= by_class.sum(axis=0)
    totals = (sums[[f"own_{c}" for c in _STATE_COLUMNS]].to_numpy(dtype=float).sum(axis=0)
              + by_class[:, at] @ sums["added"].to_numpy(dtype=float))
    return chain, WordStates(by_class, np.maximum(totals, 1e-30)), words


def forward(chain: Chain, classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Log10 probability of each text's class sequence; class -1 says nothing about the state.

    Classes are columns of ``chain.emit``, which may stand for single words.
    """
    emit = np.vstack([chain.emit.T, np.ones(STATES)])
    begin, size, text = _segments(starts)
    steps, n = int(size[0]), len(size)
    alive = np.searchsorted(-size, -np.arange(steps), side="left")
    # transfer[s, i, j]: probability of a segment that is entered in state i and left towards state j.
    transfer, logs = np.tile(np.eye(STATES), (n, 1, 1)), np.zeros(n)
    for t in range(steps):
        k = alive[t]
        now = transfer[:k] * emit[classes[begin[:k] + t]][:, None, :]
        scale = now.max(axis=(1, 2))
        logs[:k] += np.log10(scale)
        transfer[:k] = ((now / scale[:, None, None]).reshape(-1, STATES) @ chain.move).reshape(k, STATES, STATES)
    result, state = np.zeros(len(starts) - 1), np.tile(chain.start, (len(starts) - 1, 1))
    order = np.lexsort((text, begin - starts[text]))
    turn = (begin - starts[text])[order] // _SEGMENT
    for part in np.split(order, np.flatnonzero(np.diff(turn)) + 1):
        now = np.einsum("ni,nij->nj", state[text[part]], transfer[part])
        scale = now.sum(axis=1)
        state[text[part]] = now / scale[:, None]
        result[text[part]] += logs[part] + np.log10(scale)
    return result


def score_texts(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text, by the model and by word frequency alone.

    Words are separated by white space and compared after lower-casing A-Z; the
    end of a text is one more word. A word that ``training`` lacks is the event
    "a new word": the model gives it the share of words seen just once
    (Good-Turing), the baseline that of a count of zero.

    One row for each row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score``, ``score``. Null counts as empty. Without
    training texts every word is new.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    training = training.select(F.col(text).alias("text"))
    sizes = (count_words(training).groupBy(F.col("word").bitwiseAND(CLASSES - 1).alias("class"))
             .agg(F.sum("n").alias("n"), F.count("*").alias("v"), F.count_if(F.col("n") == 1).alias("once")).toPandas())
    total, distinct, once = (int(sizes[c].sum()) for c in ("n", "v", "once"))
    class_sizes = np.zeros(CLASSES)
    class_sizes[sizes["class"].to_numpy(dtype=np.int64)] = sizes["n"].to_numpy()
    chain, states, words_of_states = train(training, class_sizes)
    new = (once + 1) / (total + 2)

    def distinct_words(block: pa.Table) -> pa.Table:
        found = np.unique(np.concatenate([np.unique(t) for t, _ in _of_block(block)]))
        return pa.table({"block": np.full(len(found), block["block"][0].as_py(), dtype=np.int32), "word": found})

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["word"].to_numpy())
        word, n = known["word"].to_numpy()[order], known["n"].to_numpy()[order]
        counted = np.stack([known[c].to_numpy()[order] for c in _STATE_COLUMNS])
        by_word = Chain(chain.start, chain.move, states.emissions(word, n, counted))
        columns = []
        for tokens, starts in _of_block(block):
            at = np.searchsorted(word, tokens)
            count = n[at]
            seen = count > 0
            per_text = lambda values: np.add.reduceat(values, starts[:-1])
            own = np.where(seen, np.log10(1 - new), np.log10(new))
            columns.append((np.diff(starts), per_text(seen.astype(np.int64)),
                            per_text(np.log10((count + 1) / (total + distinct + 1))),
                            per_text(own) + forward(by_word, np.where(seen, at, -1), starts)))
        n_tokens, n_known, base, model = (np.concatenate(c) for c in zip(*columns))
        return pa.table({"doc_id": block["doc_id"], "n_tokens": n_tokens, "n_known": n_known,
                         "train_tokens": np.full(len(base), total), "base_score": base, "score": model})

    blocks = into_blocks(docs)
    words = per_block(blocks, distinct_words, "block int, word bigint")
    facts = words.join(words_of_states, "word", "left").select(
        "block", "word", F.coalesce("n", F.lit(0)).alias("n"),
        *(F.coalesce(c, F.lit(0)).cast("float").alias(c) for c in _STATE_COLUMNS))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_facts(blocks, facts, score, f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, "
                                            "base_score double, score double")


def _of_block(block: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of a block's texts, a few megabytes at a time."""
    waiting, size = [], 0
    for text in texts_of(block):
        waiting.append(text)
        size += len(text)
        if size >= 4 << 20:
            yield _joined(waiting)
            waiting, size = [], 0
    if waiting:
        yield _joined(waiting)


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.cumsum([0, *map(len, texts)])
    return _tokens(np.frombuffer(b"".join(texts), dtype=np.uint8), offsets)
