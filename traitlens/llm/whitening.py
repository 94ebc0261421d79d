"""Whitening of embeddings: uncorrelated leading components, each with variance 1.

Entries are first turned into whole numbers, so that sums and means are exact in
any order. One scan adds up the vectors, a second one their centred products; both
send one partial result per task. Only the covariance matrix, whose size depends
on the width of the vectors alone, reaches the driver. There it is made
tridiagonal, its leading eigenvalues are bisected by Sturm counts and their
eigenvectors found by inverse iteration. A last scan projects every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.llm.arrow_batches import with_arrays, with_fields

# Whole numbers to a unit of the vectors' entries, and what is added to each.
UNITS = 1024
SHIFT = 100_000
# Entries count as this many whole numbers away from 0 at most.
LARGEST = 1 << 40
# Eigenvalues closer than this share of the largest one form a cluster.
CLUSTER = 1e-3


def whole_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows with vectors of one width and their entries as whole numbers, width by width.

    Null and empty vectors and those with null, infinite or NaN entries are left out.
    """
    widths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        entries = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        entries = entries.astype(np.float64).reshape(-1, width)
        sound = np.isfinite(entries).all(axis=1)
        scaled = np.clip(np.floor(entries[sound] * UNITS), -LARGEST, LARGEST)
        yield rows[sound], scaled.astype(np.int64) + SHIFT


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, next diagonal and basis of a symmetric matrix, by Householder reflections."""
    reduced, basis = matrix.copy(), np.eye(len(matrix))
    for at in range(len(matrix) - 2):
        mirror = reduced[at + 1 :, at].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        reduced[at + 1 :] -= 2 * np.outer(mirror, mirror @ reduced[at + 1 :])
        reduced[:, at + 1 :] -= 2 * np.outer(reduced[:, at + 1 :] @ mirror, mirror)
        basis[:, at + 1 :] -= 2 * np.outer(basis[:, at + 1 :] @ mirror, mirror)
    return np.diag(reduced).copy(), np.diag(reduced, 1).copy(), basis


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, largest first.

    The number of negative pivots of the shifted matrix (a Sturm count) is the number
    of eigenvalues below the shift; all wanted eigenvalues are bisected at once.
    """
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    wanted = len(diagonal) - np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        below, pivot = np.zeros(count, int), np.ones(count)
        for entry, square in zip(diagonal, np.append(0, beside**2)):
            pivot = entry - middle - square / pivot
            pivot[np.abs(pivot) < tiny] = -tiny
            below += pivot < 0
        low = np.where(below < wanted, middle, low)
        high = np.where(below < wanted, high, middle)


def _solved(
    diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, smallest: float
) -> np.ndarray:
    """Solve a nearly singular tridiagonal system by elimination with row exchanges.

    Pivots below ``smallest`` are replaced by it.
    """
    size = len(diagonal)
    # Three entries of each row from its diagonal on.
    rows = np.zeros((size, 3))
    rows[:, 0], rows[:-1, 1] = diagonal, beside
    right = right.copy()
    for at in range(size - 1):
        following = np.array([beside[at], rows[at + 1, 0], rows[at + 1, 1]])
        if abs(following[0]) > abs(rows[at, 0]):
            rows[at], following = following, rows[at].copy()
            right[[at, at + 1]] = right[[at + 1, at]]
        if abs(rows[at, 0]) < smallest:
            rows[at, 0] = smallest
        factor = following[0] / rows[at, 0]
        rows[at + 1] = [*(following[1:] - factor * rows[at, 1:]), 0]
        right[at + 1] -= factor * right[at]
    if abs(rows[-1, 0]) < smallest:
        rows[-1, 0] = smallest
    solution = np.zeros(size + 2)
    for at in range(size - 1, -1, -1):
        known = rows[at, 1:] @ solution[at + 1 : at + 3]
        solution[at] = (right[at] - known) / rows[at, 0]
    return solution[:size]


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (rows) of a tridiagonal matrix by inverse iteration.

    Vectors of close eigenvalues are made orthogonal to each other in every step.
    """
    start = np.random.default_rng(1)
    found: list[np.ndarray] = []
    largest = np.abs(values).max(initial=0)
    for at, value in enumerate(values):
        cluster = [found[i] for i in range(at) if abs(values[i] - value) <= CLUSTER * largest]
        vector = start.normal(size=len(diagonal))
        for _ in range(5):
            vector = _solved(diagonal - value, beside, vector, np.finfo(float).eps * largest)
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                for other in cluster:
                    vector -= (other @ vector) * other
        found.append(vector / np.linalg.norm(vector))
    return np.array(found).reshape(-1, len(diagonal))


@dataclass
class Whitening:
    """Means and scaled components of a set of vectors.

    ``sums`` holds exact sums of the whole-number entries of ``n`` vectors.
    ``explained`` is each component's share of the variance, ``identity_error`` the
    largest difference between the covariance of the whitened vectors and the identity.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def width(self) -> int:
        return len(self.sums)


def _centred(vectors: np.ndarray, sums: list[int], n: int) -> np.ndarray:
    whole = np.array([total // n for total in sums])
    return (vectors - whole) - np.array([total % n / n for total in sums])


def _sums(vectors: DataFrame, column: str) -> tuple[int, list[int]]:
    """Number and sums of the vectors that have the most common width, the larger one on ties."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for rows, entries in whole_vectors(batch.column(0)):
                counted = np.column_stack([np.ones(len(rows), np.int64), entries]).sum(axis=0)
                width = entries.shape[1]
                totals[width] = totals.get(width, 0) + counted
        for width, total in totals.items():
            yield pa.RecordBatch.from_pydict(
                {"width": np.full(width + 1, width), "place": np.arange(width + 1), "total": total}
            )

    partial = vectors.select(column).mapInArrow(add_up, "width long, place long, total long")
    by_width: dict[int, dict[int, int]] = {}
    for row in partial.groupBy("width", "place").agg(F.sum("total").alias("total")).collect():
        by_width.setdefault(row.width, {})[row.place] = row.total
    if not by_width:
        return 0, []
    width = max(by_width, key=lambda x: (by_width[x][0], x))
    return by_width[width][0], [by_width[width][place] for place in range(1, width + 1)]


def _covariance(vectors: DataFrame, column: str, sums: list[int], n: int) -> np.ndarray:
    width = len(sums)
    types = "place long, products array<double>"

    def matrix_rows(matrix: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(places), pa.array(list(matrix), pa.list_(pa.float64()))],
            names=["place", "products"],
        )

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for batch in batches:
            for _, entries in whole_vectors(batch.column(0)):
                if entries.shape[1] == width:
                    centred = _centred(entries, sums, n)
                    products += centred.T @ centred
        yield matrix_rows(products, np.arange(width))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            products = batch.column(1).flatten().to_numpy().reshape(-1, width)
            for place, row in zip(batch.column(0).to_pylist(), products):
                totals[place] = totals.get(place, 0) + row
        if totals:
            yield matrix_rows(np.array(list(totals.values())), np.array(list(totals)))

    partial = vectors.select(column).mapInArrow(multiply, types)
    rows = partial.repartition("place").mapInArrow(add_up, types).collect()
    products = np.array([row.products for row in sorted(rows, key=lambda row: row.place)])
    return (products + products.T) / (2 * n)


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening:
    """Find the leading components of the vectors in ``column``.

    Null and empty vectors and those with null, infinite or NaN entries take no part,
    nor do vectors of another than the most common width. Repeated vectors count each
    time. There are fewer components if the vectors vary in fewer directions: none for
    an empty table, a single vector or equal vectors.
    """
    n, sums = _sums(vectors, column)
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    covariance = _covariance(vectors, column, sums, n)
    diagonal, beside, basis = tridiagonalise(covariance)
    variances = leading_eigenvalues(diagonal, beside, min(components, len(sums)))
    noise = len(sums) * np.finfo(float).eps * np.abs(covariance).max()
    variances = variances[variances > noise]
    found = eigenvectors(diagonal, beside, variances) @ basis.T
    scaled = found / np.sqrt(variances)[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(found))).max(initial=0)
    return Whitening(n, sums, found, variances, variances / np.trace(covariance), float(error))


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add each vector's ``whitened`` components and its ``deviation``; drop vectors that took no part.

    ``deviation`` is the exact squared distance between the vector and the mean, in
    whole numbers and times ``n`` squared; null if it has more than 38 digits.
    """
    vectors = vectors.drop("whitened", "deviation")
    place = vectors.columns.index(column)
    n, width = model.n, model.width
    scaled = (model.components / np.sqrt(model.variances)[:, None]).T
    broadcast = vectors.sparkSession.sparkContext.broadcast((model.sums, scaled))

    def deviations(entries: np.ndarray, sums: list[int]) -> list[Decimal | None]:
        near = entries - np.array([total // n for total in sums])
        if np.abs(near).max(initial=0) >= 1 << 26:
            near = near.astype(object)
        rests = [total % n for total in sums]
        high, low = (near @ np.array(part) for part in zip(*(divmod(x, 1 << 24) for x in rests)))
        squares, rest = (near * near).sum(axis=1), sum(x * x for x in rests)
        exact = (
            n * n * int(square) - 2 * n * ((int(h) << 24) + int(l)) + rest
            for square, h, l in zip(squares, high, low)
        )
        return [Decimal(x) if x < 10**38 else None for x in exact]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, scaled = broadcast.value
        for batch in batches:
            for rows, entries in whole_vectors(batch.column(place)):
                if entries.shape[1] == width:
                    projected = _centred(entries, sums, n) @ scaled
                    yield with_arrays(
                        batch.take(pa.array(rows)),
                        whitened=pa.array(list(projected), pa.list_(pa.float64())),
                        deviation=pa.array(deviations(entries, sums), pa.decimal128(38, 0)),
                    )

    return vectors.mapInArrow(
        project, with_fields(vectors, "whitened array<double>", "deviation decimal(38,0)")
    )
