"""Whiten embeddings: exact covariance from bit planes, then its eigenvectors.

Entries are rounded to whole numbers. Within a block of rows every dimension
is shifted to start at 0 and cut into bit planes, and the rows of a plane are
packed into 64-bit words. ANDing two planes and counting the bits gives the
product of two dimensions for 64 rows at a time; the counts, weighted by the
planes' values, add up to exact cross-products. They are centred as whole
numbers, so that only the eigenvectors are subject to rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries of a block that one step works on.
BLOCK_ENTRIES = 1 << 18
#: Rounded entries lie below this.
LARGEST = 2**40


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` vectors: exact sums, and components by falling variance, one a column."""

    n: int
    scale: float
    sums: tuple[int, ...]
    total_variance: float
    variances: np.ndarray
    components: np.ndarray

    @property
    def n_dims(self) -> int:
        return len(self.sums)


def _blocks(batches: Iterable[pa.RecordBatch], n_dims: int, scale: float) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and rounded entries (dimension by row) of the usable vectors."""
    size = max(64, BLOCK_ENTRIES // max(n_dims, 1) // 64 * 64)
    for batch in batches if n_dims else ():
        usable = pc.equal(pc.list_value_length(batch.column("vector")), n_dims)
        batch = batch.filter(pc.fill_null(usable, False))
        for start in range(0, batch.num_rows, size):
            part = batch.slice(start, size)
            entries = part.column("vector").flatten().to_numpy(zero_copy_only=False)
            entries = entries.astype(np.float64).reshape(part.num_rows, n_dims)
            fits = (np.abs(entries) * scale < LARGEST - 1).all(axis=1)  # never true of NaN
            yield part.column("id").filter(pa.array(fits)), np.floor(entries[fits] * scale).astype(np.int64).T


def _exact(x: np.ndarray, factor: int) -> np.ndarray:
    """``x`` for sums of products with factors up to this: machine integers if those stay below 2**62."""
    return x if int(np.abs(x).max(initial=1)) * factor * len(x) < 2**62 else x.astype(object)


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums of ``x[i] * x[j]`` over the columns of whole numbers, as Python integers.

    The shifted values take as many planes as the largest one has bits.
    """
    n_dims, n_rows = x.shape
    low = x.min(axis=1)
    shifted = (x - low[:, None]).astype(np.uint64)
    n_bits = max(1, int(shifted.max()).bit_length())
    planes = (shifted[:, None, :] >> np.arange(n_bits, dtype=np.uint64)[None, :, None]) & np.uint64(1)
    packed = np.packbits(planes.astype(bool), axis=2)
    packed = np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8))).view(np.uint64)

    number = np.int64 if 2 * n_bits + n_rows.bit_length() < 63 else object
    value = np.array([1 << bit for bit in range(n_bits)], dtype=number)
    products = np.zeros((n_dims, n_dims), dtype=object)
    for i in range(n_dims):
        counts = np.bitwise_count(packed[i][:, None, None] & packed[None, i:]).sum(axis=3, dtype=np.int64)
        products[i, i:] = products[i:, i] = value @ (counts.astype(number) @ value)
    low, sums = low.astype(object), shifted.sum(axis=1).astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + n_rows * np.outer(low, low)


def _summed(embeddings: DataFrame, column: str, sums_of: Callable[[Iterable[pa.RecordBatch]], np.ndarray | None], kind: str) -> np.ndarray | None:
    """Add up one square matrix a task, entry by entry; as large as the square of the dimension."""

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sums_of(batches)
        if found is not None:
            i, j = np.triu_indices(len(found))
            values = pa.array(found[i, j].tolist(), pa.decimal128(38, 0) if kind != "double" else pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["i", "j", "value"])

    vectors = embeddings.select(F.lit(0).alias("id"), F.col(column).alias("vector"))
    rows = vectors.mapInArrow(entries, f"i int, j int, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    if not rows:
        return None
    size = max(r["j"] for r in rows) + 1
    matrix = np.zeros((size, size), dtype=float if kind == "double" else object)
    for i, j, value in rows:
        matrix[i, j] = matrix[j, i] = value if kind == "double" else int(value)
    return matrix


def fit_whitening(embeddings: DataFrame, column: str = "embedding", scale: float = 64.0, max_components: int = 32) -> Whitening:
    """Fit on every usable vector; without any, the result has no dimensions.

    Entries are rounded down to multiples of ``1 / scale``. A vector is usable
    unless it is null, holds a null, NaN or infinity, or has another length
    than most vectors (the longer one on a tie), or an entry of
    ``LARGEST / scale`` or more. Repeated rows count each. Components without
    variance cannot be whitened and are left out.
    """
    lengths = embeddings.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("length")).count()
    common = lengths.where("length > 0").orderBy(F.desc("count"), F.desc("length")).first()
    n_dims = common["length"] if common else 0

    def scatter(batches: Iterable[pa.RecordBatch]) -> np.ndarray | None:
        total = None
        for _, x in _blocks(batches, n_dims, scale):
            if x.shape[1]:
                # A last dimension of ones makes the sums and the row count part of the products.
                found = cross_products(np.vstack([x, np.ones(x.shape[1], np.int64)]))
                total = found if total is None else total + found
        return total

    products = _summed(embeddings, column, scatter, "decimal(38,0)")
    if products is None:
        return Whitening(0, scale, (), 0.0, np.empty(0), np.empty((0, 0)))
    n, sums = products[-1, -1], products[-1, :-1]
    centred = n * products[:-1, :-1] - np.outer(sums, sums)
    covariance = (centred / (n * n)).astype(float)  # each a quotient of whole numbers, rounded once
    variances, components = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:max_components]
    order = order[variances[order] > max(variances.max(), 0) * 1e-12]
    return Whitening(n, scale, tuple(sums), float(np.trace(covariance)), variances[order], components[:, order])


def _whitened(x: np.ndarray, model: Whitening) -> np.ndarray:
    """One row a vector: centred, projected on the components, each scaled to variance 1."""
    mean = np.array([s / model.n for s in model.sums])
    return (x - mean[:, None]).T @ model.components / np.sqrt(model.variances)


def identity_error(embeddings: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity; 0 without components."""
    if not len(model.variances):
        return 0.0

    def moments(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((len(model.variances) + 1,) * 2)
        for _, x in _blocks(batches, model.n_dims, model.scale):
            z = np.column_stack([_whitened(x, model), np.ones(x.shape[1])])
            total += z.T @ z
        return total

    found = _summed(embeddings, column, moments, "double") / model.n
    covariance = found[:-1, :-1] - np.outer(found[-1, :-1], found[-1, :-1])
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))


def whiten(embeddings: DataFrame, model: Whitening, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``id_column``, ``deviation`` and ``whitened`` of every usable vector.

    ``deviation`` is the sum over the dimensions of ``(n * x - sum)**2``, the
    squared distance from the mean times ``n**2`` in whole numbers, as
    ``decimal(38,0)`` (null if it has more digits). Unusable vectors have no row.
    """
    vectors = embeddings.select(F.col(id_column).alias("id"), F.col(column).alias("vector"))
    squared_sums, largest_sum = sum(s * s for s in model.sums), max(map(abs, model.sums), default=0)

    def result(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = np.array(model.sums, dtype=object), model.n
        for ids, x in _blocks(batches, model.n_dims, model.scale):
            exact = _exact(x, int(np.abs(x).max(initial=0)))
            squares = (exact * exact).sum(axis=0).tolist()
            exact = _exact(x, largest_sum)
            with_sums = (sums.astype(exact.dtype) @ exact).tolist()
            deviation = [n * n * q - 2 * n * p + squared_sums for q, p in zip(squares, with_sums, strict=True)]
            z = _whitened(x, model)
            ends = pa.array(np.arange(len(z) + 1, dtype=np.int32) * z.shape[1])
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array([d if d < 10**38 else None for d in deviation], pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(ends, pa.array(z.ravel())),
                ],
                ["id", "deviation", "whitened"],
            )

    found = vectors.mapInArrow(result, f"id {dict(vectors.dtypes)['id']}, deviation decimal(38,0), whitened array<double>")
    return found.withColumnRenamed("id", id_column)
