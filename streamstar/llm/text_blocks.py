"""Documents in blocks, so that facts about words travel once per block.

Looking something up for every word of a corpus by a join would shuffle every
occurrence. Instead documents are gathered in blocks of a bounded number of
bytes; only the distinct words of each block are joined, and come back to the
block. A word that fills the corpus occurs once per block there, so no key of
the join is hot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 24 << 20


def into_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``text`` to ``block``, ``doc_id``, ``packed``, partitioned by ``block``.

    The block follows from the row's content, so that a repeated task agrees.
    Texts are packed to move less; null counts as empty.
    """
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            packed = pa.array([compress(x.as_py().encode()) if x.is_valid else compress(b"") for x in batch["text"]],
                              pa.binary())
            yield pa.RecordBatch.from_arrays([batch["block"], batch["doc_id"], packed], ["block", "doc_id", "packed"])

    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + total // block_bytes)).cast("int")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select(block.alias("block"), "doc_id", "text")
            .mapInArrow(pack, f"block int, doc_id {kind}, packed binary").repartition("block"))


def texts_of(block: pa.Table) -> Iterator[bytes]:
    """UTF-8 texts of a block, in its row order."""
    unpack = zstandard.ZstdDecompressor().decompress
    for packed in block["packed"]:
        yield unpack(packed.as_py())


def per_block(blocks: DataFrame, function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``function`` to each block as a whole."""
    return blocks.groupBy("block").applyInArrow(function, schema)


def with_facts(blocks: DataFrame, facts: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table],
               schema: str) -> DataFrame:
    """Apply ``function`` to each block together with the ``facts`` that carry its number."""
    return blocks.groupBy("block").cogroup(facts.groupBy("block")).applyInArrow(function, schema)
