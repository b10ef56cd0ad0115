"""Whitening of embeddings with exact cross-products from bit-sliced counts.

Entries become integers on a fixed grid.  The distinct vectors are cut into
bit planes: one bit of one dimension, packed over the rows into 64-bit words.
The sum of the products of two dimensions is then the weighted number of
common bits of their planes, an exact integer that tasks count for their
blocks of rows and Spark adds up.  Centring happens in integers too, so large
offsets cost no precision; only the small covariance matrix goes to
floating-point numbers, for its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import stored
from sluice.tables import read_table

#: Steps of the grid in one unit, and the grid number of 0.
STEPS, ORIGIN = 64, 1_000_000
#: Entries further from 0 than this are moved to it, which keeps grid numbers within 53 bits.
FURTHEST = float(1 << 45)
COMPONENTS = 16
#: Vectors whose planes are counted at a time.
BLOCK = 1 << 15


def on_grid(vector: Column) -> Column:
    """The grid numbers of a vector; null if it is null or an entry is null, infinite or not a number."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    inside = lambda c: F.least(F.greatest(c, F.lit(-FURTHEST)), F.lit(FURTHEST))
    return F.when(usable, F.transform(entries, lambda c: F.floor(inside(c) * STEPS) + ORIGIN))


def _blocks(batches: Iterator[pa.RecordBatch], dims: int, rows: int = BLOCK) -> Iterator[np.ndarray]:
    """The vectors of the batches as matrices of a bounded number of rows."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)["x"].flatten().to_numpy().reshape(-1, dims)


def _exact(values) -> pa.Array:
    return pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))


def _extents(dims: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in _blocks(batches, dims):
            # sums of the two halves of each number stay within 64 bits
            total = (x >> 26).sum(axis=0).astype(object) * (1 << 26) + (x & ((1 << 26) - 1)).sum(axis=0).astype(object)
            yield pa.record_batch({"dim": np.arange(dims), "n": np.full(dims, len(x)), "total": _exact(total),
                                   "low": x.min(axis=0), "high": x.max(axis=0)})
    return run


def bit_planes(shifted: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The bits of non-negative numbers, dimension by dimension from the lowest up, packed over the rows."""
    padded = np.zeros((-(-len(shifted) // 64) * 64, shifted.shape[1]), np.int64)
    padded[:len(shifted)] = shifted
    planes = [np.packbits((padded[:, d] >> b) & 1 == 1) for d, n in enumerate(bits) for b in range(n)]
    return np.array(planes).view(np.uint64)


def cross_products(shifted: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Exact sums of the products of all pairs of dimensions, from the common bits of their planes.

    ``bits`` says how many bits each dimension needs, one at least.
    """
    planes = bit_planes(shifted, bits)
    common = np.zeros((len(planes), len(planes)), np.int64)
    for p in range(len(planes)):
        common[p, p:] = np.bitwise_count(planes[p:] & planes[p]).sum(axis=1, dtype=np.int64)
    common = np.triu(common, 1).T + common
    weights = np.array([1 << b for n in bits for b in range(n)], object)
    first = np.concatenate(([0], np.cumsum(bits)[:-1]))
    return np.add.reduceat(np.add.reduceat(common * weights * weights[:, None], first, axis=0), first, axis=1)


def _products(low: np.ndarray, bits: np.ndarray):
    dims = len(low)
    rows, columns = np.triu_indices(dims)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in _blocks(batches, dims):
            yield pa.record_batch({"i": rows, "j": columns, "product": _exact(cross_products(x - low, bits)[rows, columns])})
    return run


@dataclass
class Whitening:
    """Statistics of the distinct vectors: their number, sums per dimension, and the components."""
    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, exact; as Python integers where 64 bits could be too few."""
        furthest = max(abs(int(v)) for v in (x.min(), x.max())) * self.n + max(abs(s) for s in self.sums)
        kind = np.int64 if furthest < 1 << 63 else object
        return x.astype(kind) * self.n - self.sums.astype(kind)

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype(float) @ self.axes / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, dims: int, components: int = COMPONENTS) -> Whitening:
    """Fit on distinct grid vectors (column ``x``), all of length ``dims``.

    Directions in which the vectors do not vary are no components, so there
    may be fewer than asked for, and none for a single vector or an empty table.
    """
    extents = vectors.mapInArrow(_extents(dims), "dim long, n long, total decimal(38,0), low long, high long")
    found = extents.groupBy("dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("low").alias("low"),
                                       F.max("high").alias("high")).orderBy("dim").collect()
    if not found:
        return Whitening(0, np.zeros(dims, object), np.zeros((dims, 0)), np.zeros(0), np.zeros(0))
    n, low = found[0].n, np.array([r.low for r in found])
    bits = np.array([max(1, (r.high - r.low).bit_length()) for r in found])
    products = (vectors.mapInArrow(_products(low, bits), "i long, j long, product decimal(38,0)")
                .groupBy("i", "j").agg(F.sum("product").alias("product")).collect())
    sums = np.array([int(r.total) for r in found], object)
    shifted = sums - n * low.astype(object)
    covariance = np.zeros((dims, dims))
    for r in products:
        # one division of exact integers
        covariance[r.i, r.j] = covariance[r.j, r.i] = (n * int(r.product) - shifted[r.i] * shifted[r.j]) / (n * n)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > variances.max() * dims * np.finfo(float).eps]
    return Whitening(n, sums, axes[:, order], variances[order], variances[order] / np.trace(covariance))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity matrix."""
    dims, k = fitted.axes.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in _blocks(batches, dims):
            white = fitted.whiten(fitted.centred(x))
            yield pa.record_batch({"cell": np.arange(k * k), "product": (white.T @ white).ravel()})

    cells = vectors.mapInArrow(run, "cell long, product double").groupBy("cell").agg(F.sum("product").alias("product"))
    return max((abs(r.product / fitted.n - (r.cell // k == r.cell % k)) for r in cells.collect()), default=0.0)


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id",
                      vector_column: str = "embedding") -> DataFrame:
    """Whiten vectors: uncorrelated components of variance 1, in the order of falling variance.

    Statistics are those of the distinct vectors, so copies have no weight.
    Returns a row per vector and component: the id, ``component`` (from 1),
    ``n`` (distinct vectors), ``deviation`` (the sum of (n * x - sum)^2 over
    the dimensions; null beyond 64 bits), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error``.

    Left out are null and empty vectors, those with a null or non-finite entry
    and those whose length is not the commonest one (the largest of several).
    An empty table, or one whose vectors are all equal, gives no rows.  Rows
    with equal ids each keep their own; other columns are ignored.
    """
    rows = embeddings.select(F.col(id_column).alias("id"), on_grid(F.col(vector_column)).alias("x")).where("size(x) > 0")
    lengths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = lengths.dims if lengths else 1
    rows = rows.where(F.size("x") == dims)
    vectors = stored(rows.select("x").distinct(), "vectors")
    fitted = fit_whitening(vectors, dims, components)
    k = len(fitted.variances)
    error = identity_error(vectors, fitted) if k else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                centred = fitted.centred(part["x"].flatten().to_numpy().reshape(-1, dims))
                small = (centred.astype(float) ** 2).sum(axis=1) < 9e18
                squares = (np.where(small[:, None], centred, 0) ** 2).sum(axis=1).astype(np.int64)
                deviation = pa.array(squares, mask=~small)
                each = pa.array(np.repeat(np.arange(len(part)), k))
                yield pa.record_batch({
                    "id": part["id"].take(each), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(part)),
                    "n": np.full(len(each), fitted.n), "deviation": deviation.take(each),
                    "whitened": fitted.whiten(centred).ravel(), "explained": np.tile(fitted.explained, len(part)),
                    "identity_error": np.full(len(each), error)})

    kind = embeddings.schema[id_column].dataType.simpleString()
    made = (rows if k else rows.limit(0)).mapInArrow(
        run, f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    return made.withColumnRenamed("id", id_column)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings to 16 components."""
    return whiten_embeddings(read_table(spark, data_dir, "embeddings"))
