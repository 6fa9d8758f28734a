"""Count the tokens of texts without keeping any token.

Texts reach the tokenizer in batches of about equal bytes, whatever mix of
short and long ones a task holds. A long text is cut where no token can span
the cut, so the counts of its pieces add up to the count of the whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf

BATCH_CHARS = 1 << 19
PIECE_CHARS = 1 << 14

#: A single space between two letters: tokenizers of both kinds start a token here.
_BOUNDARY = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")


@lru_cache(maxsize=4)
def _load(model_path: str) -> tuple[Callable[[list[str]], list[int]], int | None]:
    """A function from texts to token counts, and where a piece starts after a cut.

    A piece starts behind the space where the library itself puts a space in
    front of every text, and at the space where it does not. None: never cut.
    """
    if model_path.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(model_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(x.ids) for x in tokenizer.encode_batch(texts, add_special_tokens=False)], 0
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    spans_words = any(re.search("[^▁]▁", model.id_to_piece(i)) for i in range(model.vocab_size()))
    adds_space = model.encode("a b", out_type=str) == model.encode("a", out_type=str) + model.encode("b", out_type=str)
    return (lambda texts: [len(x) for x in model.encode(texts, num_threads=1)],
            1 if adds_space and not spans_words else None)


def _pieces(text: str, skip: int | None) -> Iterator[str]:
    """Cut a long text at safe boundaries, about ``PIECE_CHARS`` apart."""
    begin = 0
    while skip is not None and len(text) - begin > PIECE_CHARS:
        cut = _BOUNDARY.search(text, begin + PIECE_CHARS)
        if not cut:
            break
        yield text[begin:cut.start()]
        begin = cut.start() + skip
    yield text[begin:]


def count_batch(texts: pa.Array, model_path: str) -> np.ndarray:
    """Number of tokens of each text; null counts as empty."""
    encode, skip = _load(model_path)
    counts = np.zeros(len(texts), dtype=np.int64)
    batch, owners, chars = [], [], 0

    def flush() -> None:
        if batch:
            np.add.at(counts, owners, encode(batch))
        batch.clear()
        owners.clear()

    for row, text in enumerate(texts):
        for piece in _pieces(text.as_py() or "", skip):
            if chars + len(piece) > BATCH_CHARS:
                flush()
                chars = 0
            batch.append(piece)
            owners.append(row)
            chars += len(piece)
    flush()
    return counts


def token_count(model_path: str | None = None, model_file: str = "piece_bpe_32k.model"):
    """Column function from a text to its number of tokens.

    ``model_path`` names a ``.model`` file of sentencepiece or a ``.json`` file
    of tokenizers that every executor can read; by default ``model_file`` in
    the folder ``TOKENIZER_DIR``. Begin, end and other added tokens are not
    counted. Null and empty texts have none.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], model_file)

    @arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(count_batch(texts, path))

    return count
