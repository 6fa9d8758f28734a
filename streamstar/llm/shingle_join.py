"""Group documents whose sets of word n-grams are similar (Jaccard).

An exact set-similarity join with prefix filtering (Chaudhuri et al. 2006; Xiao
et al., PPJoin+, 2008). Each document's n-grams are ordered from rare to
frequent; two sets that are similar enough must share one of the first few, so
only those prefixes are joined. Candidates then pass filters on length, on the
position of the first shared n-gram and on parity sketches of the sets, and are
verified once on their full sets. A sketch holds for each of ``SKETCH_BITS`` bins
whether the number of n-grams in it is odd. Sketches differ in no more bits than
the sets do in n-grams, and in nearly as many while the sets differ in fewer
n-grams than there are bins, so few other pairs are left.

Groups of thousands of near copies never turn into all their pairs. Every n-gram
first offers one random document to the others that hold it, each document is
compared with the closest of those it is offered, and links join them into
components. After a few such rounds only pairs between different components can
still matter, and all of these are checked. No link that connects two components
is lost, whatever the group size.

N-grams are compared by 64-bit hashes and whole sets by 128-bit digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bitmap import broadcast_bitmap, in_bitmap, maybe_in
from .components import connected_components
from .shuffle_files import settled
from .text_arrays import NON_SPACE, gram_hashes, slices, text_buffer, word_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 75

#: N-gram frequencies are counted in this many shared counters.
COUNTERS = 1 << 18
#: Bins of a set's sketch.
SKETCH_BITS = 2048
#: Rounds that compare each set with one partner before all open pairs are listed.
PARTNER_ROUNDS = 2


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; few words make one n-gram."""
    data, offsets = text_buffer(texts)
    for first, last in slices(offsets):
        words, starts = word_hashes(data, offsets[first:last + 1], NON_SPACE)
        grams = gram_hashes(words, SHINGLE_WORDS)
        for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if end - begin < SHINGLE_WORDS:
                yield gram_hashes(words[begin:end], end - begin) if end > begin else words[:0]
                continue
            found = np.sort(grams[begin:end - SHINGLE_WORDS + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold an n-gram of each counter."""
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        for shingles in _shingle_sets(batch["text"]):
            np.add.at(counts, shingles & np.uint64(COUNTERS - 1), 1)
    used = np.flatnonzero(counts)
    for at in np.split(used, range(10_000, len(used), 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(counts[at])], names=["counter", "n"])


def _frequency_classes(docs: DataFrame) -> Broadcast:
    """Per counter, the logarithm of its count in small steps: the order of n-grams."""
    totals = (docs.select("text").mapInArrow(_count, "counter int, n bigint")
              .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    classes = np.zeros(COUNTERS, dtype=np.uint8)
    classes[totals["counter"].to_numpy()] = np.minimum(255, 6 * np.log2(totals["n"].to_numpy()))
    return docs.sparkSession.sparkContext.broadcast(classes)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _handle(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "little", signed=True)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity of the number of n-grams in each bin, as 64-bit words."""
    odd = np.bincount((shingles >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _prefixes(docs: DataFrame, classes: Broadcast) -> DataFrame:
    """Digest, size, sketch and rare-first prefix of every document's set.

    Further copies of a set within a task have no prefix: one stands for all.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[bytes] = set()
        for batch in batches:
            digests, sizes, sketches, prefixes = [], [], [], []
            for shingles in _shingle_sets(batch["text"]):
                size = len(shingles)
                digest = _digest(shingles) if size else None
                digests.append(digest)
                sizes.append(size)
                if not size or digest in known:
                    sketches.append(None)
                    prefixes.append(None)
                    continue
                known.add(digest)
                order = np.argsort(classes.value[shingles & np.uint64(COUNTERS - 1)], kind="stable")
                needed = -(-size * MIN_PERCENT // 100)
                prefixes.append(shingles[order[:size - needed + 1]].view(np.int64))
                sketches.append(_sketch(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(digests, pa.binary()),
                 pa.array([d and _handle(d) for d in digests], pa.int64()), pa.array(sizes, pa.int32()),
                 pa.array(sketches, pa.list_(pa.int64())), pa.array(prefixes, pa.list_(pa.int64()))],
                names=["doc_id", "digest", "handle", "size", "sketch", "prefix"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, digest binary, handle bigint, size int, "
                                "sketch array<bigint>, prefix array<bigint>")


def _sets(docs: DataFrame, wanted: Broadcast) -> DataFrame:
    """Full sets of the documents whose handle passes the bitmap."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[bytes] = set()
        for batch in batches:
            digests, sets = [], []
            for shingles in _shingle_sets(batch["text"]):
                digest = _digest(shingles) if len(shingles) else None
                if digest is None or digest in known:
                    continue
                if in_bitmap(wanted.value, np.array([_handle(digest)]).view(np.uint64))[0]:
                    known.add(digest)
                    digests.append(digest)
                    sets.append(shingles.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_handle(d) for d in digests], pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(sets, pa.list_(pa.int64()))], names=["handle", "digest", "shingles"])

    return (docs.select("text").mapInArrow(run, "handle bigint, digest binary, shingles array<bigint>")
            .repartition("handle").dropDuplicates(["handle", "digest"]))


def _may_be_similar(overlap: str) -> str:
    """Condition that at most ``overlap`` shared n-grams can still be enough."""
    return f"(100 + {MIN_PERCENT}) * ({overlap}) >= {MIN_PERCENT} * (CAST(size_a AS BIGINT) + size_b)"


_LENGTHS = f"100 * least(size_a, size_b) >= {MIN_PERCENT} * greatest(size_a, size_b)"
_POSITIONS = _may_be_similar("least(size_a - at_a, size_b - at_b)")
_DISTANCE = "aggregate(zip_with(sketch_a, sketch_b, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)"
_SPREAD = _may_be_similar("(size_a + size_b - distance) / 2")


def _end(table: DataFrame, end: str, on: tuple[str, ...] = ("handle",)) -> DataFrame:
    """``table`` as one end of a pair: ``handle`` becomes ``end``, the rest gets a suffix."""
    return table.select(*(F.col(c).alias(end if c == "handle" else c if c in on else f"{c}_{end}")
                          for c in table.columns))


def _filtered(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Candidate handles ``a``, ``b`` that pass the filters, and the least ``distance`` of their sets."""
    return settled(pairs.join(_end(sketches, "a"), "a").join(_end(sketches, "b"), "b").where(_LENGTHS)
                   .withColumn("distance", F.expr(_DISTANCE)).where(_SPREAD)
                   .select("a", "b", "distance").distinct())


def _verify(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs of handles whose full sets are similar, as digests ``a``, ``b``."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("handle"))
    sets = _sets(docs, broadcast_bitmap(ends, F.col("handle")))
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    total = F.size("shingles_a") + F.size("shingles_b") - shared
    return settled(pairs.select("a", "b").join(_end(sets, "a"), "a").join(_end(sets, "b"), "b")
                   .where(100 * shared >= MIN_PERCENT * total)
                   .select(F.col("digest_a").alias("a"), F.col("digest_b").alias("b")))


def _closest(pairs: DataFrame) -> DataFrame:
    """The closest partner ``b`` of each ``a``."""
    return pairs.groupBy("a").agg(F.min_by("b", F.struct("distance", "b")).alias("b"))


def _labelled(shared: DataFrame, digests: DataFrame, components: DataFrame | None) -> DataFrame:
    """``shared`` with a 64-bit label of each set's component; a set without links is its own."""
    if components is None:
        return shared.withColumn("component", F.col("handle"))
    labels = digests.join(components, digests.digest == components.node, "left").select(
        "handle", F.xxhash64(F.coalesce("component", "digest")).alias("component"))
    return shared.join(labels, "handle")


def _grown(components: DataFrame | None, links: DataFrame) -> DataFrame:
    """Components after further links."""
    if components is not None:
        links = links.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b")))
    return connected_components(links)


def _one_of_each(prefixes: DataFrame) -> DataFrame:
    """The rows with a prefix, without most copies of sets that several tasks have."""
    rows = prefixes.where("prefix IS NOT NULL")
    place = F.xxhash64("place")
    first = rows.groupBy("digest").agg(F.min("place").alias("place")).checkpoint()
    return rows.where(maybe_in(broadcast_bitmap(first, place))(place))


def _shared(prefixes: DataFrame) -> DataFrame:
    """Prefix n-grams that two or more different sets have, with their place in each.

    Groups are counted before they are shuffled, so no n-gram is too frequent
    for a task. Copies of a set may count too: the n-grams that only they hold
    pair nothing. The bitmap leaves out most of the others before the join.
    """
    rows = prefixes.select("handle", "size", F.posexplode("prefix").alias("at", "shingle"))
    common = rows.groupBy("shingle").count().where("count > 1").select("shingle").checkpoint()
    maybe_common = maybe_in(broadcast_bitmap(common, F.col("shingle")))
    return settled(rows.where(maybe_common("shingle")).join(common, "shingle", "left_semi").distinct())


def _partners(rows: DataFrame, turn: int) -> DataFrame:
    """Candidates of each set: for each of its n-grams a random set that has it too, if of another component."""
    offered = rows.groupBy("shingle").agg(F.min_by(
        F.struct("handle", "component", "size"), F.xxhash64(F.lit(turn), "shingle", "handle")).alias("offer"))
    return (_end(rows, "a", on=("shingle",)).join(_end(offered.select("shingle", "offer.*"), "b", on=("shingle",)), "shingle")
            .where("component_a != component_b").where(_LENGTHS).select("a", "b").distinct())


def _across(rows: DataFrame) -> DataFrame:
    """All candidates whose ends lie in different components.

    The position filter holds for the first n-gram that two similar sets share,
    so a pair is kept if any of its shared n-grams passes. Components are paired
    only where the bounds of their sizes and positions leave room for such a pair, and
    only sets with an n-gram of such components are shuffled to be paired.
    """
    rows = rows.checkpoint()
    groups = rows.groupBy("shingle", "component").agg(
        F.min("size").alias("least"), F.max("size").alias("most"), F.max(F.col("size") - F.col("at")).alias("left"))
    crossing = (_end(groups, "a", on=("shingle",)).join(_end(groups, "b", on=("shingle",)), "shingle")
                .where("component_a < component_b")
                .where(f"100 * least(most_a, most_b) >= {MIN_PERCENT} * greatest(least_a, least_b)")
                .where(f"(100 + {MIN_PERCENT}) * least(left_a, left_b) >= {MIN_PERCENT} * (CAST(least_a AS BIGINT) + least_b)")
                .select("shingle", "component_a", "component_b").checkpoint())
    rows = rows.where(maybe_in(broadcast_bitmap(crossing, F.col("shingle")))("shingle"))
    return (crossing.join(_end(rows, "a", on=("shingle",)), ["shingle", "component_a"])
            .join(_end(rows, "b", on=("shingle",)), ["shingle", "component_b"])
            .where(_LENGTHS).where(_POSITIONS).select("a", "b").distinct())


def group_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents connected by similar sets of word n-grams.

    Two documents are linked when their sets of distinct ``SHINGLE_WORDS``-word
    n-grams overlap in at least ``MIN_PERCENT`` percent of their union; words
    are separated by white space and compared after lower-casing A-Z. A shorter
    document has all its words as its only n-gram.

    One row for each row of ``docs``: ``doc_id``; ``n_shingles``, the size of
    its set; ``component_id``, the smallest id that links lead to. Documents
    without words are linked with nothing. A null id names no group: such a row
    gets the smallest id of its group, or null.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = _prefixes(docs, _frequency_classes(docs)).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    different = _one_of_each(found)
    shared = _shared(different)
    sketches = (shared.select("handle").distinct().join(different, "handle")
                .select("handle", "digest", "size", "sketch").dropDuplicates(["digest"]).checkpoint())
    found = found.drop("prefix", "sketch", "place")
    digests, sketches = sketches.select("handle", "digest"), sketches.drop("digest")

    components = None
    for turn in range(PARTNER_ROUNDS):
        offered = _partners(_labelled(shared, digests, components), turn)
        chosen = _closest(_filtered(offered, sketches)).checkpoint()
        components = _grown(components, _verify(chosen, docs))
    open_pairs = _across(_labelled(shared, digests, components))
    components = _grown(components, _verify(_filtered(open_pairs, sketches), docs))

    rows = (found.join(components, found.digest == components.node, "left")
            .select("doc_id", F.col("size").cast("bigint").alias("n_shingles"),
                    F.coalesce("component", "digest").alias("component")))
    smallest = rows.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return rows.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
