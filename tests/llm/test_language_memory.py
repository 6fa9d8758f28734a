"""Memory that learning and telling languages takes for texts with very many kinds of letter triples."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from streamstar.llm import language_id


def test_vectors_of_letter_triples_are_made_in_parts():
    letters = [chr(c) for c in range(ord("a"), ord("z") + 1)] + [chr(c) for c in range(0x3B1, 0x3C1)]
    texts = pa.array(["".join(random.Random(4).choices(letters, k=300_000))])
    language_id._letters()
    tracemalloc.start()
    try:
        _, _, _, kind, bound, _ = next(language_id._triples(texts))
        assert tracemalloc.get_traced_memory()[1] < 2 * bound.nbytes
    finally:
        tracemalloc.stop()
    counts = np.bincount(kind, minlength=len(bound))
    some = np.arange(0, language_id.DIMENSIONS, 100)
    assert (language_id._weighted_sum(counts[None], bound)[0, some] == counts @ bound[:, some].astype(np.int64)).all()
