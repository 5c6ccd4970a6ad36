"""Whitens embeddings along their principal components.

The covariance comes from exact cross-products.  In every block of rows a
dimension's values, less the block's smallest one, are cut into bit planes, and each plane is packed across
the rows into 64-bit words.  The number of set bits in the AND of two planes,
weighted by both planes' powers of two, adds up to the dimensions' cross-product.
Blocks are summed as whole numbers by Spark; only dimensions^2 sums reach the
caller, who centres them, still as whole numbers, before the eigenvectors are found.

Repeated vectors count once in the covariance, so that copies don't pull the
components; all of them are whitened.

Odd rows: null vectors and those with null, NaN or infinite entries are dropped, and
so are vectors of another length than the most frequent one (among equals the
longest).  A component without variance has null `whitened`; an exact `deviation`
beyond a long is null.  Repeated ids stay apart; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.llm.vectors import matrix, whole_vectors

COMPONENTS = 16
SCALE = 64
ORIGIN = 1_000_000
WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def bit_planes(y: np.ndarray, bits: int) -> np.ndarray:
    """Whole numbers from 0 to 2^bits - 1 (rows x dimensions) -> planes (bits x dimensions x words of 64 rows)."""
    rows = -(-len(y) // 64) * 64
    planes = np.zeros((bits, y.shape[1], rows // 8), np.uint8)
    for p in range(bits):
        packed = np.packbits((y.T >> p) & 1 == 1, axis=1)
        planes[p, :, : packed.shape[1]] = packed
    return planes.view(np.uint64)


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and cross-products of the columns of x, as Python integers of any size."""
    low = x.min(axis=0)
    y = x - low
    bits = max(1, int(y.max()).bit_length())
    planes = bit_planes(y, bits)
    powers = np.array([1 << p for p in range(bits)], object)
    sums = powers @ np.bitwise_count(planes).sum(axis=2, dtype=np.int64).astype(object)
    dims = x.shape[1]
    cross = np.zeros((dims, dims), object)
    for i in range(dims):
        for p in range(bits):
            common = np.bitwise_count(planes[p, i] & planes[:, i:]).sum(axis=2, dtype=np.int64)
            cross[i, i:] += (powers[p] * powers) @ common.astype(object)
    cross = cross + np.triu(cross, 1).T
    low, n = low.astype(object), len(x)
    shifted = cross + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)
    return sums + n * low, shifted


def _block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = matrix(batch.column("x"))
            sums, cross = cross_products(x)
            i, j = np.triu_indices(x.shape[1])
            none = np.full(x.shape[1], -1)
            values = [str(v) for v in (*cross[i, j], *sums, len(x))]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([i, np.arange(x.shape[1]), [-1]]), pa.int32()),
                    pa.array(np.concatenate([j, none, [-1]]), pa.int32()),
                    pa.array(values),
                ],
                ["i", "j", "value"],
            )


@dataclass
class Basis:
    """Components of n vectors with these sums: columns of `vectors`, by falling variance."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(x: DataFrame, components: int = COMPONENTS) -> Basis | None:
    """The principal components of the vectors in column x, each different one counted once; None without any."""
    totals = x.select("x").distinct().mapInArrow(_block_sums, "i int, j int, value string")
    found = {
        (r.i, r.j): int(r.value)
        for r in totals.groupBy("i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    }
    if not found:
        return None
    n = found[-1, -1]
    dims = max(i for i, _ in found) + 1
    sums = [found[i, -1] for i in range(dims)]
    # The division of two integers rounds once, however large they are.
    centred = [[n * found[min(i, j), max(i, j)] - sums[i] * sums[j] for j in range(dims)] for i in range(dims)]
    covariance = np.array([[c / n**2 for c in row] for row in centred])
    trace = sum(centred[i][i] for i in range(dims)) / n**2
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    # What rounding leaves of a variance of nothing.
    values = np.where(values > dims * np.finfo(float).eps * trace, values, 0.0)
    some = values > 0
    scaled = vectors[:, some] / np.sqrt(values[some])
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(some.sum())).max(initial=0.0)
    return Basis(n, np.array(sums), vectors, values, values / trace if trace else values, float(error))


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, origin: int = ORIGIN) -> DataFrame:
    """A row for each complete vector and component, with the vector's whitened place on it.

    n is the number of different vectors, deviation the sum of (n * x - sums)^2 over
    the dimensions, explained the component's share of all variance, and identity_error
    the largest difference between the whitened covariance and the identity.
    """
    whole = whole_vectors(vectors, scale, origin)
    lengths = whole.groupBy(F.size("x").alias("size")).count().where("size > 0")
    usual = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    whole = whole.where(F.size("x") == (usual["size"] if usual else 0))
    basis = fit(whole, components) if usual else None

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0 or basis is None:
                continue
            moved = basis.n * matrix(batch.column("x")) - basis.sums
            # Exact for all that a long can hold: a long double has 64 bits or more for its digits.
            deviation = (moved.astype(np.longdouble) ** 2).sum(axis=1)
            fits = deviation < 2.0**63
            deviation = np.where(fits, deviation, 0).astype(np.int64)
            some = basis.variances > 0
            places = moved @ basis.vectors / basis.n / np.sqrt(np.where(some, basis.variances, 1.0))
            rows, m = places.shape
            constant = lambda v, t: pa.array(np.full(rows * m, v), t)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), m))),
                    pa.array(np.tile(np.arange(1, m + 1), rows), pa.int32()),
                    constant(basis.n, pa.int64()),
                    pa.array(np.repeat(deviation, m), mask=np.repeat(~fits, m)),
                    pa.array(places.ravel(), mask=np.tile(~some, rows)),
                    pa.array(np.tile(basis.explained, rows)),
                    constant(basis.identity_error, pa.float64()),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return whole.mapInArrow(project, WHITENED)
