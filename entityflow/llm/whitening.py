"""Whitening of embeddings with exact covariances.

Embeddings are turned into whole numbers first, so that every sum over them is exact, whatever the
order in which tasks finish. Cross-products come from bit slices: the numbers of one dimension,
shifted to begin at zero, are cut into bit planes, and each plane packs one bit of 64 rows into a
word. The product of two dimensions is then a weighted count of the bits that two planes share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow.context import ship_package
from entityflow.llm.vectors import finite_vectors, matrix

SCALE, ORIGIN = 1024, 100_000
#: Rows whose bits are packed at a time: 256 words for each plane, which stay in a core's cache.
_ROWS = 16_384
_WHOLE = pa.decimal128(38, 0)
_LARGEST = 2.0**61


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """``floor(1024 * c) + 100000`` of each part ``c``; parts beyond 2**61 after scaling count as 2**61."""
    return np.clip(np.floor(SCALE * vectors), -_LARGEST, _LARGEST).astype(np.int64) + ORIGIN


def _wide_enough(bits: int) -> type:
    """The number type that holds sums of so many bits: machine words, or Python's own integers."""
    return np.int64 if bits < 63 else object


def bit_planes(numbers: np.ndarray, n_bits: int) -> np.ndarray:
    """Numbers from 0 as words of 64 rows each: dimension, bit, word. Missing rows count as 0."""
    rows = np.zeros((-(-len(numbers) // 64) * 64, numbers.shape[1]), np.uint64)
    rows[: len(numbers)] = numbers
    bits = np.stack([(rows >> np.uint64(b)).astype(np.uint8) & 1 for b in range(n_bits)])
    return np.ascontiguousarray(np.packbits(bits.transpose(2, 0, 1), axis=2)).view(np.uint64)


def cross_products(planes: np.ndarray, kind: type = np.int64) -> np.ndarray:
    """Sums over all rows of the product of every two dimensions (upper triangle), from shared bits."""
    width, n_bits, _ = planes.shape
    weights = np.array([1 << b for b in range(n_bits)], dtype=kind)
    products = np.zeros((width, width), dtype=kind)
    for i in range(width):
        for b in range(n_bits):
            shared = np.bitwise_count(planes[i:] & planes[i, b]).sum(axis=2, dtype=np.int64)
            products[i, i:] += (shared.astype(kind) @ weights) * weights[b]
    return products


@dataclass
class Whitening:
    """``n`` vectors were fitted, with ``sums`` per dimension; ``components`` are rows, by falling eigenvalue."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float

    def deviations(self, numbers: np.ndarray) -> np.ndarray:
        """``n * x - sums``: how far each vector is from the mean, times ``n``, exactly."""
        largest = self.n * int(np.abs(numbers).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = _wide_enough(2 * largest.bit_length() + len(self.sums).bit_length())
        return numbers.astype(kind) * self.n - np.array(self.sums, dtype=kind)

    def project(self, deviations: np.ndarray) -> np.ndarray:
        """Whitened components of vectors, from their deviations; not a number where nothing varies."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.eigenvalues > 0, 1 / np.sqrt(self.eigenvalues), np.nan)
        return (deviations.astype(float) / self.n) @ self.components.T * scale


def _summed(vectors: DataFrame, partial, schema: str, keys: list[str], *sums) -> list:
    """What tasks found in their batches (rows of ``schema``), put together by ``keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from partial(whole_numbers(matrix(b.column(0))[k : k + _ROWS]) for b in batches for k in range(0, b.num_rows, _ROWS))

    return vectors.select("embedding").mapInArrow(run, schema).groupBy(*keys).agg(*sums).orderBy(*keys).collect()


def _table(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])


def _wholes(numbers) -> pa.Array:
    return pa.array([Decimal(int(x)) for x in numbers], _WHOLE)


def fit(vectors: DataFrame, n_components: int = 8) -> Whitening | None:
    """Components of all rows of :func:`finite_vectors`; None without rows.

    Two passes: the range and sum of each dimension, then the cross-products. A task sends one
    number for every two dimensions, however many rows it read.
    """

    def ranges(parts) -> Iterator[pa.RecordBatch]:
        for x in parts:
            total = x.astype(_wide_enough(int(np.abs(x).max()).bit_length() + len(x).bit_length())).sum(0)
            yield _table(dim=pa.array(range(x.shape[1]), pa.int32()), n=pa.array([len(x)] * x.shape[1], pa.int64()), low=pa.array(x.min(0)), high=pa.array(x.max(0)), total=_wholes(total))

    dims = _summed(vectors, ranges, "dim int, n long, low long, high long, total decimal(38,0)", ["dim"],
                   F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("total").alias("total"))
    if not dims:
        return None
    n, lows, sums = dims[0]["n"], [d["low"] for d in dims], [int(d["total"]) for d in dims]
    n_bits = max(1, max(d["high"] - d["low"] for d in dims).bit_length())
    kind = _wide_enough(2 * n_bits + n.bit_length())

    def products(parts) -> Iterator[pa.RecordBatch]:
        total = sum(cross_products(bit_planes((x - np.array(lows)).astype(np.uint64), n_bits), kind) for x in parts)
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(lows))
            yield _table(i=pa.array(i, pa.int32()), j=pa.array(j, pa.int32()), product=_wholes(total[i, j]))

    covariance = np.zeros((len(dims), len(dims)))
    shifted = [s - n * low for s, low in zip(sums, lows, strict=True)]
    for i, j, product in _summed(vectors, products, "i int, j int, product decimal(38,0)", ["i", "j"], F.sum("product")):
        covariance[i, j] = covariance[j, i] = (n * int(product) - shifted[i] * shifted[j]) / n**2  # whole numbers, rounded once
    values, components = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:n_components]
    trace = float(np.trace(covariance))
    values = np.where(values[order] > 1e-12 * trace, values[order], 0.0)
    return Whitening(n, sums, values, components.T[order], trace)


def identity_error(vectors: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, at most; components that do not vary are left out."""
    varying = np.flatnonzero(model.eigenvalues > 0)
    if not len(varying):
        return None

    def moments(parts) -> Iterator[pa.RecordBatch]:
        for x in parts:
            w = np.column_stack([np.ones(len(x)), model.project(model.deviations(x))[:, varying]])
            i, j = np.indices((w.shape[1],) * 2).reshape(2, -1)
            yield _table(i=pa.array(i, pa.int32()), j=pa.array(j, pa.int32()), total=pa.array((w.T @ w).ravel()))

    found = np.array([r[2] for r in _summed(vectors, moments, "i int, j int, total double", ["i", "j"], F.sum("total"))]) / model.n
    found = found.reshape(len(varying) + 1, -1)
    return float(np.abs(found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:]) - np.eye(len(varying))).max())


def whiten(vectors: DataFrame, n_components: int = 8) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``, one row per vector and component.

    Every usable row is fitted and returned, repeated rows and rows without an id too; see
    :func:`finite_vectors` for those left out. ``deviation`` is the exact squared distance from the
    mean, in units of 1/n. A component along which nothing varies has null in ``whitened``. Only the
    columns ``vec_id`` and ``embedding`` are read; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = finite_vectors(vectors)
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    model = fit(usable, n_components)
    if model is None:
        return spark.createDataFrame([], schema)
    error = identity_error(usable, model)
    explained = model.eigenvalues / model.trace if model.trace > 0 else np.full(len(model.eigenvalues), np.nan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.eigenvalues)
        for whole in batches:
            for batch in (whole.slice(s, _ROWS) for s in range(0, whole.num_rows, _ROWS)):
                far = model.deviations(whole_numbers(matrix(batch.column("embedding"))))
                squares = (far**2).sum(1)
                exact = pa.array(squares).cast(_WHOLE) if squares.dtype == np.int64 else _wholes(squares)
                row = pa.array(np.repeat(np.arange(len(far)), k))
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(far))),
                    pa.array(np.full(len(row), model.n)), exact.take(row), pa.array(model.project(far).ravel(), from_pandas=True),
                    pa.array(np.tile(explained, len(far)), from_pandas=True), pa.array([error] * len(row), pa.float64()),
                ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(run, schema)
