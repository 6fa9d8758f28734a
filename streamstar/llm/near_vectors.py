"""Groups of nearly equal embeddings, found through short binary codes.

Vectors are compared by cosine, and only within their label. Comparing all of a
label is avoided in three steps:

1. **Cells.** Vectors whose direction falls into the same fine region, and that
   lie within half the linking angle of their common centre, form one cell of
   at most about ``CELL_VECTORS`` vectors. By the triangle inequality all
   vectors of a cell are linked, so a large group of near copies becomes a few
   cells and its pairs are never listed. Most vectors are a cell of their own.
2. **Candidates.** Every vector is hashed by the nearest axis under random
   rotations, in as many tables as it takes to bring a pair at the threshold
   together with probability ``RECALL``. Cells that share a bucket are compared.
3. **Codes.** A cell's centre is stored as the signs of its coordinates after a
   random rotation, with the factor that makes the inner product estimated from
   them unbiased. The estimate and its error bound rule out most candidates;
   only the others are computed exactly, first between centres and, if the
   cells' radii leave it open, between their vectors.

No link below the threshold is ever reported.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from streamstar.session import checkpoint_dir

from .components import connected_components
from .text_arrays import scramble

RECALL = 0.999
CELL_VECTORS = 1024
#: Vectors that one task groups into cells at a time.
SLICE_VECTORS = 20_000
#: Rotations of a code: it has this many bits for each dimension.
CODE_ROTATIONS = 4
#: Width of the error bound in standard deviations.
CONFIDENCE = 5.0
#: Angles are compared with this tolerance before an exact comparison is skipped.
ROUNDING = 1e-5
ROWS_AT_ONCE = 1024


@lru_cache(maxsize=16)
def _rotations(dim: int, count: int, seed: int) -> np.ndarray:
    """``count`` random rotations side by side: dim x (count * dim)."""
    rng = np.random.default_rng([seed, dim])
    return np.hstack([np.linalg.qr(rng.standard_normal((dim, dim)))[0] for _ in range(count)]).astype(np.float32)


def _nearest_axes(units: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Number of the signed axis nearest to each vector, under each of ``count`` rotations."""
    n, dim = units.shape
    axes = np.empty((n, count), np.uint64)
    for k in range(0, n, ROWS_AT_ONCE):
        turned = (units[k:k + ROWS_AT_ONCE].astype(np.float32) @ _rotations(dim, count, seed)).reshape(-1, count, dim)
        axis = np.abs(turned).argmax(axis=2)
        positive = np.take_along_axis(turned, axis[:, :, None], axis=2)[:, :, 0] > 0
        axes[k:k + ROWS_AT_ONCE] = axis * 2 + positive
    return axes


def _combined(axes: np.ndarray, start: int = 0) -> np.ndarray:
    """One 64-bit value for each row of axis numbers."""
    value = np.full(len(axes), start, np.uint64)
    for k in range(axes.shape[1]):
        value = scramble(value * np.uint64(0x9E3779B97F4A7C15) + axes[:, k] + np.uint64(1))
    return value


@lru_cache(maxsize=16)
def _same_axis(dim: int, cosine: float) -> float:
    """Probability that two vectors at ``cosine`` share their nearest axis."""
    rng = np.random.default_rng(dim)
    first, other = rng.standard_normal((2, 20_000, dim))
    first /= np.linalg.norm(first, axis=1)[:, None]
    other -= (other * first).sum(axis=1)[:, None] * first
    other /= np.maximum(np.linalg.norm(other, axis=1)[:, None], 1e-12)
    second = cosine * first + np.sqrt(1 - cosine ** 2) * other
    return float((_nearest_axes(first, 1, 0) == _nearest_axes(second, 1, 0)).mean())


def _bucket_plan(dim: int, n: int, cosine: float) -> tuple[int, int]:
    """Axes per table, so that buckets of ``n`` vectors stay small, and number of tables."""
    width = max(1, int(np.ceil(np.log(max(n, 2)) / np.log(2 * dim))))
    together = min(0.999, _same_axis(dim, cosine) ** width)
    return width, int(np.ceil(np.log(1 - RECALL) / np.log(1 - together)))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long lists as rows in double precision."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1)[:, None]
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _same_length(vectors: pa.Array) -> Iterator[np.ndarray]:
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for dim in np.unique(lengths):
        yield np.flatnonzero(lengths == dim)


def _region(width: int):
    """Fine region of a vector's direction; near copies often share it."""
    @arrow_udf("bigint")
    def region(vectors: pa.Array) -> pa.Array:
        found = np.zeros(len(vectors), np.int64)
        for rows in _same_length(vectors):
            units = _units(_matrix(vectors.take(pa.array(rows))))
            found[rows] = _combined(_nearest_axes(units, width, 1)).view(np.int64)
        return pa.array(found)

    return region


def _codes(centres: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Sign code of each unit vector and its inner product with the vector."""
    turned = centres.astype(np.float32) @ _rotations(centres.shape[1], CODE_ROTATIONS, 2)
    factor = np.abs(turned).sum(axis=1) / (np.sqrt(turned.shape[1]) * np.sqrt(CODE_ROTATIONS))
    return [row.tobytes() for row in np.packbits(turned > 0, axis=1)], factor.astype(np.float64)


def _estimate(queries: np.ndarray, codes: list[bytes], factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased inner products of unit vectors with coded ones, and the spread of their error."""
    dim = queries.shape[1]
    bits = CODE_ROTATIONS * dim
    signs = np.unpackbits(np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1), axis=1)[:, :bits]
    back = (signs.astype(np.float32) * 2 - 1) @ _rotations(dim, CODE_ROTATIONS, 2).T
    product = (back * queries).sum(axis=1) / (np.sqrt(bits) * np.sqrt(CODE_ROTATIONS))
    return product / factor, np.sqrt(np.maximum(0, 1 - factor ** 2)) / (factor * np.sqrt(max(1, bits - 1)))


def _least_angle(estimate: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Smallest angle that the estimate allows.

    The error of the estimate shrinks with the sine of the angle a, so it is
    cos(a) + e * sin(a) with e within the confidence bound.
    """
    bound = CONFIDENCE * spread
    return np.arccos(np.clip(estimate / np.sqrt(1 + bound ** 2), -1, 1)) - np.arctan(bound)


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values, kind))


def _cells_of(rows: pa.Table, first_cell: int, angle: float, plan: tuple[int, int]) -> pa.Table:
    """Cells of equally long vectors, numbered from ``first_cell``."""
    rows = rows.combine_chunks()
    sort = [rows["label"].combine_chunks().dictionary_encode().indices.to_numpy(), rows["region"].to_numpy(), rows["part"].to_numpy()]
    order = np.lexsort(sort)
    rows = rows.take(pa.array(order))
    values = _matrix(rows["embedding"].combine_chunks())
    units, (n, dim) = _units(values), values.shape
    fresh = np.ones(n, bool)
    fresh[1:] = np.any([column[order][1:] != column[order][:-1] for column in sort], axis=0)
    group = np.cumsum(fresh) - 1
    centres = np.add.reduceat(units, np.flatnonzero(fresh), axis=0)
    centres /= np.maximum(np.linalg.norm(centres, axis=1), 1e-12)[:, None]
    off_centre = np.arccos(np.clip((units * centres[group]).sum(axis=1), -1, 1))
    # A vector too far from the centre becomes a cell of its own.
    member = np.where(off_centre <= angle / 2 - ROUNDING, group, n + np.arange(n))
    order = np.argsort(member, kind="stable")
    _, begin, size = np.unique(member[order], return_index=True, return_counts=True)
    lead, single = order[begin], (size == 1)[:, None]
    middle = np.where(single, units[lead], centres[group[lead]])
    radius = np.where(size == 1, 0, np.maximum.reduceat(off_centre[order], begin))
    width, tables = plan
    axes = _nearest_axes(units[order], width * tables, 3)
    keys = np.stack([_combined(axes[:, k * width:(k + 1) * width], k) for k in range(tables)], axis=1).view(np.int64)
    number = np.repeat(np.arange(len(begin)), size * tables)
    buckets = np.unique(np.rec.fromarrays([number, keys.ravel()], names="cell,key"))
    codes, factor = _codes(middle)
    kind = rows.schema.field("embedding").type.value_type
    dims = np.full(len(begin), dim)
    return pa.table({
        "cell": pa.array(first_cell + np.arange(len(begin))), "label": rows["label"].take(pa.array(lead)),
        "dim": pa.array(dims, pa.int32()),
        "ids": pa.ListArray.from_arrays(pa.array(np.append(begin, n), pa.int32()),
                                        rows["vec_id"].take(pa.array(order)).combine_chunks()),
        "vectors": _lists(values[order].ravel(), size * dim, kind),
        "centre": _lists(np.where(single, values[lead], middle).ravel(), dims, kind),
        "radius": pa.array(radius), "code": pa.array(codes, pa.binary()), "factor": pa.array(factor),
        "buckets": _lists(buckets["key"], np.bincount(buckets["cell"], minlength=len(begin)), pa.int64())})


def _cells(vectors: DataFrame, cosine: float) -> DataFrame:
    """All cells: their vectors and ids, centre, radius, code and buckets."""
    sizes = {r.dim: r.n for r in vectors.groupBy("label", "dim").agg(F.count("*").alias("n"))
             .groupBy("dim").agg(F.max("n").alias("n")).collect()}
    total = vectors.count()
    plans = {dim: _bucket_plan(dim, n, cosine) for dim, n in sizes.items()}
    region = _region(1 + max((width for width, _ in plans.values()), default=1))
    placed = vectors.withColumn("region", region("embedding"))
    group = ["label", "dim", "region"]
    large = (placed.groupBy(*group).agg(F.count("*").alias("n")).where(F.col("n") > CELL_VECTORS)
             .select(*group, F.ceil(F.col("n") / CELL_VECTORS).alias("parts")))
    placed = (placed.join(large, group, "left")
              .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.coalesce("parts", F.lit(1))))
              .withColumn("slice", F.pmod(F.xxhash64(*group, "part"), F.lit(1 + total // SLICE_VECTORS))))
    angle = float(np.arccos(cosine))

    def build(rows: pa.Table) -> pa.Table:
        first, built = rows["slice"][0].as_py() << 36, []
        for dim in rows["dim"].unique().to_pylist():
            built.append(_cells_of(rows.filter(pc.equal(rows["dim"], dim)), first, angle, plans[dim]))
            first += len(built[-1])
        return pa.concat_tables(built)

    kind = vectors.schema["embedding"].dataType.simpleString()
    return placed.select("slice", "vec_id", *group, "part", "embedding").groupBy("slice").applyInArrow(
        build, f"cell bigint, label string, dim int, ids array<{vectors.schema['vec_id'].dataType.simpleString()}>, "
               f"vectors {kind}, centre {kind}, radius double, code binary, factor double, buckets array<bigint>")


def _may_link(angle: float):
    """Whether the code of one centre leaves a link with another cell possible."""
    @arrow_udf("boolean")
    def test(centre: pa.Array, code: pa.Array, factor: pa.Array, radii: pa.Array) -> pa.Array:
        possible = np.zeros(len(centre), bool)
        for all_rows in _same_length(centre):
            for k in range(0, len(all_rows), ROWS_AT_ONCE):
                rows = pa.array(all_rows[k:k + ROWS_AT_ONCE])
                estimate, spread = _estimate(_units(_matrix(centre.take(rows))), code.take(rows).to_pylist(),
                                             factor.take(rows).to_numpy())
                reach = angle + radii.take(rows).to_numpy() + ROUNDING
                possible[all_rows[k:k + ROWS_AT_ONCE]] = _least_angle(estimate, spread) <= reach
        return pa.array(possible)

    return test


@arrow_udf(DoubleType())
def _cosine(first: pa.Array, second: pa.Array) -> pa.Array:
    found = np.zeros(len(first))
    for rows in _same_length(first):
        a, b = (_units(_matrix(x.take(pa.array(rows)))) for x in (first, second))
        found[rows] = (a * b).sum(axis=1)
    return pa.array(found)


def _links_between(cosine: float):
    """For two cells, the number of links of each vector of either one."""
    @arrow_udf("struct<a array<int>, b array<int>>")
    def count(dims: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        found = []
        for dim, a, b in zip(dims.to_pylist(), first, second):
            a, b = (_units(x.values.to_numpy().astype(np.float64).reshape(-1, dim)) for x in (a, b))
            linked = a @ b.T >= cosine
            found.append({"a": linked.sum(axis=1), "b": linked.sum(axis=0)})
        return pa.array(found, pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))]))

    return count


def _near_cells(cells: DataFrame, angle: float) -> DataFrame:
    """Pairs of cells that share a bucket and may hold links, with the cosine of their centres."""
    bucketed = cells.select("cell", "label", "dim", F.explode("buckets").alias("bucket"))
    a, b = bucketed.withColumnRenamed("cell", "a"), bucketed.withColumnRenamed("cell", "b")
    pairs = a.join(b, ["label", "dim", "bucket"]).where("a < b").select("a", "b").distinct()
    coded = cells.select(F.col("cell").alias("b"), "code", "factor", F.col("radius").alias("b_radius"),
                         F.size("ids").alias("b_size"))
    centred = cells.select(F.col("cell").alias("a"), F.col("centre").alias("a_centre"),
                           F.col("radius").alias("a_radius"), F.size("ids").alias("a_size"))
    radii = F.col("a_radius") + F.col("b_radius")
    possible = pairs.join(coded, "b").join(centred, "a").where(_may_link(angle)("a_centre", "code", "factor", radii))
    exact = possible.join(cells.select(F.col("cell").alias("b"), F.col("centre").alias("b_centre")), "b")
    return exact.select("a", "b", "a_size", "b_size", radii.alias("radii"), _cosine("a_centre", "b_centre").alias("cosine"))


def group_near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    Needs ``vec_id``, ``embedding`` (array of float or double) and ``label``;
    other columns are ignored. Returns for every row ``vec_id``, ``n_links`` (other
    rows linked directly), ``component_id`` (smallest ``vec_id`` reachable by
    links) and ``kept`` (whether that is its own). Rows without a label, and
    vectors that are null, empty, zero or hold null or non-finite components,
    are linked with nothing. Repeated ids are rows of their own.
    """
    angle = float(np.arccos(cosine))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "embedding", F.col("label").cast("string").alias("label"), usable.alias("usable"))
    path = f"{checkpoint_dir(vectors.sparkSession)}/near-vectors-{uuid.uuid4().hex}"
    _cells(rows.where("usable").select("vec_id", "label", F.size("embedding").alias("dim"), "embedding"), cosine).write.parquet(path)
    cells = vectors.sparkSession.read.parquet(path)

    pairs = _near_cells(cells, angle).checkpoint()
    between = F.acos(F.least(F.greatest("cosine", F.lit(-1.0)), F.lit(1.0)))
    all_linked = F.when(F.col("radii") == 0, F.col("cosine") >= cosine).otherwise(between + F.col("radii") <= angle - ROUNDING)
    open_pair = (F.col("radii") > 0) & ~all_linked & (between - F.col("radii") <= angle + ROUNDING)
    members = cells.select("cell", "dim", "vectors")
    compared = (pairs.where(open_pair).select("a", "b").join(members.toDF("a", "dim", "a_vectors"), "a")
                .join(members.select("cell", "vectors").toDF("b", "b_vectors"), "b")
                .select("a", "b", _links_between(cosine)("dim", "a_vectors", "b_vectors").alias("n"))
                .where(F.exists("n.a", lambda x: x > 0)).checkpoint())
    linked = pairs.where(all_linked)

    def both(frame: DataFrame, a_value: str, b_value: str) -> DataFrame:
        sides = F.array(F.struct(F.col("a").alias("cell"), F.expr(a_value).alias("n")),
                        F.struct(F.col("b").alias("cell"), F.expr(b_value).alias("n")))
        return frame.select(F.explode(sides).alias("side")).select("side.*")

    of_cell = both(linked, "b_size", "a_size").groupBy("cell").agg(F.sum("n").alias("of_cell"))
    of_vector = (both(compared, "n.a", "n.b").select("cell", F.posexplode("n").alias("place", "n"))
                 .groupBy("cell", "place").agg(F.sum("n").alias("of_vector")))
    component = connected_components(linked.select("a", "b").unionByName(compared.select("a", "b")))
    smallest = cells.select("cell", F.array_min("ids").alias("lowest"))
    lowest = (component.join(smallest, component.node == smallest.cell).groupBy("component")
              .agg(F.min("lowest").alias("component_id")))
    of_component = component.join(lowest, "component").select(F.col("node").alias("cell"), "component_id")
    n_links = F.size("ids") - 1 + F.coalesce("of_cell", F.lit(0)) + F.coalesce("of_vector", F.lit(0))
    found = (cells.select("cell", "ids", F.array_min("ids").alias("lowest"), F.posexplode("ids").alias("place", "vec_id"))
             .join(of_cell, "cell", "left").join(of_component, "cell", "left").join(of_vector, ["cell", "place"], "left")
             .select("vec_id", n_links.cast("bigint").alias("n_links"), F.coalesce("component_id", "lowest").alias("component_id")))
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
