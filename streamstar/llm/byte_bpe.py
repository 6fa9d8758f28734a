"""Encode texts as byte-level BPE tokens, and decode them, over a large corpus.

Texts are cut in front of every space that a word follows, where no match of
the split pattern ever continues. The distinct pieces of each block of
documents are shuffled by content, every distinct piece of the corpus is
encoded once, and its tokens go back to the blocks and are put in place. Pieces
travel in packed parcels, one for each block and bucket of pieces; the tokens
come back in the order of the parcel, so neither texts nor numbers of pieces
are sent again. A bounded list of common pieces, taken from a sample, goes to all
tasks instead: it saves shuffling them for each block and changes no result.
Decoding joins tokens with the table of token bytes, whose size is that of the
vocabulary.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .text_arrays import text_buffer
from .text_blocks import per_block, with_facts

#: How this vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text that one task puts together at a time.
BLOCK_BYTES = 14 << 20
#: Bytes of text for each bucket of pieces. More buckets than ``MAX_BUCKETS``
#: would leave a parcel too few pieces to be worth packing.
BUCKET_BYTES = 16 << 20
MAX_BUCKETS = 1 << 12
#: Common pieces known to all tasks, and the bytes of text they are taken from.
COMMON_PIECES = 1 << 18
SAMPLE_BYTES = 32 << 20

#: White space outside ASCII, in UTF-8: U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
_WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


@lru_cache(maxsize=2)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> pa.Array:
    """The bytes of every token, at its rank."""
    ranks = _ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.large_binary())


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before each space that a word follows.

    ``offsets`` bound the texts within the UTF-8 bytes ``data``. Returns all pieces
    in order, and the number of pieces before each text and in all.
    """
    data = data[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    begins = np.zeros(len(data) + 1, dtype=bool)
    spaces = np.flatnonzero(data == 0x20)
    ahead = np.concatenate((data, np.zeros(3, np.uint8)))
    begins[spaces[ahead[spaces + 1] > 0x20]] = True
    wide = spaces[ahead[spaces + 1] > 0x7F]
    for space in _WIDE_SPACES:
        same = np.all([ahead[wide + 1 + k] == byte for k, byte in enumerate(space)], axis=0)
        begins[wide[same]] = False
    # A space at the end of a text has no word behind it, whatever the next text begins with.
    begins[offsets[1:][np.diff(offsets) > 0] - 1] = False
    begins[offsets] = begins[-1] = True
    bounds = np.flatnonzero(begins)
    found = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return found, np.searchsorted(bounds, offsets)


def _text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _into_packed_blocks(docs: DataFrame, total: int) -> DataFrame:
    """``doc_id``, ``text`` to blocks of about ``BLOCK_BYTES``, partitioned by ``block``.

    Texts that come from one batch into one block are packed together, which
    takes less room than packing each alone. The block follows from the row's
    content, so that a repeated task agrees; null counts as empty.
    """
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + total // BLOCK_BYTES)).cast("int")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=5).compress
        for batch in batches:
            numbers = batch["block"].to_numpy()
            for number in np.unique(numbers):
                rows = pa.array(np.flatnonzero(numbers == number))
                texts = [x.as_py().encode() if x.is_valid else b"" for x in batch["text"].take(rows)]
                ids = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), batch["doc_id"].take(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int32()), ids, pa.array([list(map(len, texts))], pa.list_(pa.int64())),
                     pa.array([compress(b"".join(texts))], pa.binary())], ["block", "doc_ids", "sizes", "packed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select(block.alias("block"), "doc_id", "text")
            .mapInArrow(pack, f"block int, doc_ids array<{kind}>, sizes array<bigint>, packed binary").repartition("block"))


def _pieces_of(block: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Pieces of a block's texts, in the order of its ids."""
    unpack = zstandard.ZstdDecompressor().decompress
    data = b"".join(unpack(packed.as_py()) for packed in block["packed"] if packed.as_py())
    sizes = block["sizes"].combine_chunks().flatten().to_numpy()
    return pieces(np.frombuffer(data, np.uint8), np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))))


def _common_pieces(docs: DataFrame, total: int) -> pa.Array:
    """Frequent pieces of a sample of about ``SAMPLE_BYTES`` of text, in order."""
    sample = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(1 + total // SAMPLE_BYTES)) == 0)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pieces(*text_buffer(batch["text"]))[0].value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.binary()), found.field("counts")], ["piece", "n"])

    counts = sample.mapInArrow(count, "piece binary, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))
    # Long pieces are rare; leaving them out bounds what is sent to all tasks.
    best = counts.where(F.length("piece") <= 32).orderBy(F.desc("n"), "piece").limit(COMMON_PIECES)
    return best.select("piece").toArrow()["piece"].cast(pa.large_binary()).combine_chunks()


def _rare_pieces(distinct: pa.Array, common: pa.Array, n_buckets: int) -> tuple[pa.Array, np.ndarray]:
    """Those of ``distinct`` that are not common, bucket by bucket, and where each bucket begins.

    The order does not depend on that of ``distinct``.
    """
    rare = distinct.filter(pc.invert(pc.is_in(distinct, value_set=common))).sort()
    bucket = np.fromiter(map(crc32, rare.to_pylist()), np.int64, len(rare)) % n_buckets
    order = np.argsort(bucket, kind="stable")
    return rare.take(pa.array(order)), np.searchsorted(bucket[order], np.arange(n_buckets + 1))


_PARCEL = "block int, bucket int, sizes binary, packed binary"


def _parcels(rows: Iterable[tuple[int, int, np.ndarray, bytes]]) -> pa.Table:
    """Rows of block, bucket, the size of each entry, and all entries in one."""
    compress = zstandard.ZstdCompressor(level=5).compress
    blocks, buckets, sizes, packed = [], [], [], []
    for block, bucket, size, content in rows:
        blocks.append(block)
        buckets.append(bucket)
        sizes.append(compress(size.astype("<u4").tobytes()))
        packed.append(compress(content))
    return pa.table({"block": pa.array(blocks, pa.int32()), "bucket": pa.array(buckets, pa.int32()),
                     "sizes": pa.array(sizes, pa.binary()), "packed": pa.array(packed, pa.binary())})


def _opened(parcels: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, bytes]]:
    """The rows that ``_parcels`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    for block, bucket, sizes, packed in zip(*(parcels[name] for name in ("block", "bucket", "sizes", "packed"))):
        content = unpack(packed.as_py())
        yield block.as_py(), bucket.as_py(), np.frombuffer(unpack(sizes.as_py()), "<u4").astype(np.int64), content


def _rare_parcels(block: pa.Table, common: pa.Array, n_buckets: int) -> pa.Table:
    """The rare pieces of a block, one parcel for each bucket that has any."""
    rare, begins = _rare_pieces(_pieces_of(block)[0].unique(), common, n_buckets)
    number = block["block"][0].as_py()
    data, offsets = text_buffer(rare)
    return _parcels((number, bucket, np.diff(offsets[begins[bucket]:begins[bucket + 1] + 1]),
                     data[offsets[begins[bucket]]:offsets[begins[bucket + 1]]].tobytes())
                    for bucket in np.flatnonzero(np.diff(begins)).tolist())


def _encoded_parcels(batches: Iterable[pa.RecordBatch], encoding: tiktoken.Encoding) -> Iterator[pa.RecordBatch]:
    """Parcels of pieces to parcels of their tokens; those of one bucket come one after another."""
    kind = np.min_scalar_type(encoding.n_vocab)
    current, known = None, {}

    def rows(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, bytes]]:
        nonlocal current, known
        for block, bucket, sizes, content in _opened(batch):
            if bucket != current:
                current, known = bucket, {}
            ends = np.cumsum(sizes)
            words = [content[begin:end] for begin, end in zip((ends - sizes).tolist(), ends.tolist())]
            for word in words:
                if word not in known:
                    known[word] = encoding.encode_ordinary(word.decode())
            ids = [known[word] for word in words]
            yield (block, bucket, np.fromiter(map(len, ids), np.int64, len(ids)),
                   np.fromiter(chain.from_iterable(ids), kind).tobytes())

    for batch in batches:
        yield from _parcels(rows(batch)).to_batches()


def _assemble(block: pa.Table, known: pa.Table, common: pa.Array, common_ids: pa.Array, n_buckets: int,
              n_vocab: int) -> pa.Table:
    """Put the tokens of each document's pieces in their order."""
    found, bounds = _pieces_of(block)
    found = found.dictionary_encode()
    rare, _ = _rare_pieces(found.dictionary, common, n_buckets)
    sizes, values = [common_ids.value_lengths().to_numpy()], [common_ids.flatten().to_numpy()]
    for _, _, size, content in _opened(known.sort_by("bucket")):
        sizes.append(size)
        values.append(np.frombuffer(content, np.min_scalar_type(n_vocab)).astype(np.int32))
    begins = np.concatenate(([0], np.cumsum(np.concatenate(sizes)))).astype(np.int32)
    tokens = pa.ListArray.from_arrays(pa.array(begins), pa.array(np.concatenate(values)))
    place = pc.index_in(found.dictionary, value_set=pa.concat_arrays([common, rare]))
    in_order = tokens.take(place.take(found.indices))
    ids = pa.ListArray.from_arrays(in_order.offsets.take(pa.array(bounds)), in_order.values)
    return pa.table({"doc_id": block["doc_ids"].combine_chunks().flatten(), "ids": ids})


def encode(docs: DataFrame, ranks_path: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every text, as the vocabulary's own library would give them.

    ``ranks_path`` is a ``.tiktoken`` file that every executor can read, by
    default ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``. Returns ``doc_id``
    and ``ids`` for each row; null counts as empty and has no tokens. Texts of
    special tokens are ordinary text.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    total = _text_bytes(docs)
    n_buckets = min(1 + total // BUCKET_BYTES, MAX_BUCKETS)
    common = _common_pieces(docs, total)
    encoding = _encoding(path)
    n_vocab = encoding.n_vocab
    shared = docs.sparkSession.sparkContext.broadcast((common, pa.array(
        [encoding.encode_ordinary(piece.decode()) for piece in common.to_pylist()], pa.list_(pa.int32()))))

    blocks = _into_packed_blocks(docs, total)
    known = (per_block(blocks, lambda block: _rare_parcels(block, shared.value[0], n_buckets), _PARCEL)
             .repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(lambda batches: _encoded_parcels(batches, _encoding(path)), _PARCEL))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_facts(blocks, known, lambda block, facts: _assemble(block, facts, *shared.value, n_buckets, n_vocab),
                      f"doc_id {kind}, ids array<int>")


def decoded(ranks_path: str | None = None):
    """Column function from tokens back to the bytes of the text."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        # The bytes of all tokens lie one after another, so a text is what lies between its first and last.
        tokens = _token_bytes(path).take(ids.values)
        _, begins, content = tokens.buffers()
        begins, content = np.frombuffer(begins, np.int64), memoryview(content or b"")
        bounds = begins[ids.offsets.to_numpy()].tolist()
        return pa.array([content[begin:end].tobytes() if valid else None for begin, end, valid
                         in zip(bounds, bounds[1:], ids.is_valid().to_pylist())], pa.binary())

    return decode
