"""Whiten embeddings along the leading directions of their covariance.

Spark adds up the counts, sums and products of all vectors as exact whole
numbers, so the covariance is the same however the rows are dealt.  Its leading
eigenvalues are found by spectrum slicing.  The signs of the pivots in an
LDL' factorisation of the shifted covariance tell how many eigenvalues lie above
the shift.  These counts close in on one eigenvalue at a time, Rayleigh quotient
iteration then converges to it within a few steps, and two more counts prove
its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
STEPS_PER_UNIT = 1024        # entries are counted in steps of 1/1024
MOST_STEPS = float(1 << 52)  # larger entries count as this many
ROWS_AT_ONCE = 4096
_EXACT = float(1 << 53)      # whole numbers up to here are exact as doubles


class Whitening(NamedTuple):
    """Leading eigenvectors (one in each row) of the covariance of ``n`` vectors."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    trace: float


def count_above(main: np.ndarray, side: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix lie above ``shift``: its positive pivots."""
    above, pivot = 0, 1.0
    tiny = np.finfo(float).tiny
    for a, b in zip(main.tolist(), [0.0, *side.tolist()], strict=True):
        pivot = a - shift - b * b / pivot or -tiny
        above += pivot > 0
    return above


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Main and side diagonal of a matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        u = a[k + 1:, k].copy()
        u[0] += np.copysign(np.linalg.norm(u), u[0])
        size = np.linalg.norm(u)
        if size > 0:
            u /= size
            a[k + 1:] -= 2 * np.outer(u, u @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def _iterate(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, orthogonal to the vectors already found."""
    size = np.abs(matrix).max()
    vector = np.cos(np.arange(1, len(matrix) + 1) ** 2)
    value = shift
    for step in range(40):
        try:
            new = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:   # the shift is an eigenvalue to the last bit
            new = np.linalg.solve(matrix - (value + 1e-14 * size) * np.eye(len(matrix)), vector)
        for _ in range(2):
            new = new / np.linalg.norm(new)
            new -= found.T @ (found @ new)
        vector = new / np.linalg.norm(new)
        if step < 2:   # first steps keep the shift, to settle on the nearest eigenvalue
            continue
        before, value = value, float(vector @ matrix @ vector)
        if step > 3 and abs(value - before) <= 1e-15 * size:
            break
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    Equal eigenvalues get any orthogonal vectors of their space.  Values that are
    zero to double precision are left out.  The entry largest in size of each
    vector is positive.
    """
    main, side = tridiagonal(matrix)
    reach = float(np.abs(matrix).sum(1).max()) if len(matrix) else 0.0   # no eigenvalue is larger
    close = 1e-13 * reach
    values, vectors = [], np.zeros((0, len(matrix)))
    for number in range(1, min(most, len(matrix)) + 1):
        low, high = close, reach * (1 + 1e-9)
        if reach == 0 or count_above(main, side, low) < number:
            break
        below_low, above_high = count_above(main, side, low), 0
        while True:
            middle = (low + high) / 2
            if (below_low, above_high) == (number, number - 1) or high - low <= close:
                value, vector = _iterate(matrix, middle, vectors)
                proven = count_above(main, side, value - close) >= number > count_above(main, side, value + close)
                if proven or high - low <= close:
                    break
            count = count_above(main, side, middle)
            if count >= number:
                low, below_low = middle, count
            else:
                high, above_high = middle, count
        values.append(value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), vectors


def _steps(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(places of the usable vectors, their entries in whole steps)."""
    lengths = pa.compute.fill_null(pa.compute.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    right = np.flatnonzero(lengths == size)
    flat = vectors.take(pa.array(right)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(right), size)
    real = np.isfinite(flat).all(1)   # a null entry has become NaN
    return right[real], np.clip(np.floor(flat[real] * STEPS_PER_UNIT), -MOST_STEPS, MOST_STEPS)


def _products(size: int) -> Callable:
    """Exact sums over a task: count, sums and products of all entries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                _, x = _steps(batch.column("vector").slice(at, ROWS_AT_ONCE), size)
                x = np.column_stack([np.ones(len(x)), x])
                if len(x) and np.abs(x).max() ** 2 * len(x) < _EXACT:
                    total += (x.T @ x).astype(np.int64).astype(object)
                elif len(x):
                    wide = x.astype(np.int64).astype(object)
                    total += wide.T @ wide
        i, j = np.triu_indices(size + 1)
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j].tolist(), pa.decimal128(38, 0))], names=["i", "j", "total"])

    return run


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn from all vectors of a table.

    Entries count in whole steps of 1/1024, rounded down.  Vectors that are
    null or hold null or non-finite entries are left out, and so are those of
    another length than the commonest (the longer, if two are equally common).
    """
    usable = vectors.select(F.col(column).alias("vector"))
    lengths = usable.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count()
    size = lengths.orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    if not size:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    d = size[0]["size"]
    sums = usable.mapInArrow(_products(d), "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    table = np.zeros((d + 1, d + 1), object)
    for i, j, total in sums.collect():   # one row for each two dimensions
        table[i, j] = table[j, i] = int(total)
    n, s = table[0, 0], table[0, 1:]
    if n == 0:
        return Whitening(0, [0] * d, np.zeros((0, d)), np.zeros(0), 0.0)
    covariance = ((n * table[1:, 1:] - np.outer(s, s)) / (n * n)).astype(float)   # exact up to this division
    values, found = leading_eigenpairs(covariance, components)
    return Whitening(n, s.tolist(), found, values, float(np.trace(covariance)))


def _projected(model: Whitening, x: np.ndarray) -> np.ndarray:
    centred = x - np.array([s / model.n for s in model.sums])
    return centred @ model.vectors.T / np.sqrt(model.values)


def _spread(model: Whitening, x: np.ndarray) -> pa.Array:
    """Squared distance from the mean, times the squared count: a whole number."""
    largest = model.n * (np.abs(x).max(initial=0) + 1) + max(map(abs, model.sums))
    whole = np.int64 if largest ** 2 * max(x.shape[1], 1) < 2 ** 63 else object
    apart = x.astype(np.int64).astype(whole) * model.n - np.array(model.sums, whole)
    return pa.array((apart * apart).sum(1).tolist(), pa.decimal128(38, 0))


def _whiten(model: Whitening) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows if model.n else 0, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                kept, x = _steps(rows.column("vector"), len(model.sums))
                white = pa.array(list(_projected(model, x)), pa.list_(pa.float64()))
                yield pa.record_batch([rows.column("id").take(pa.array(kept)), _spread(model, x), white], names=["id", "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Each usable vector in whitened coordinates: uncorrelated, with variance 1.

    Vectors are left out as in ``fit_whitening``.  Repeated rows each get a row,
    other columns are ignored, and an empty table gives an empty result.

    Result: the key, deviation (sum over dimensions of (n * x - sum)^2, exact)
    and whitened (one number for each component).
    """
    kind = vectors.schema[key].dataType.simpleString()
    return (vectors.select(F.col(key).alias("id"), F.col(column).alias("vector"))
            .mapInArrow(_whiten(model), f"id {kind}, deviation decimal(38,0), whitened array<double>").withColumnRenamed("id", key))


def _second_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((1, 1))
    for batch in batches:
        if batch.num_rows:
            rows = np.stack(batch.column("whitened").to_numpy(zero_copy_only=False))
            rows = np.column_stack([np.ones(len(rows)), rows])
            total = total + rows.T @ rows
    i, j = np.indices(total.shape)
    yield pa.record_batch([pa.array(x.ravel()) for x in (i, j, total)], names=["i", "j", "total"])


def identity_error(whitened: DataFrame) -> float:
    """Largest entry, in size, of the covariance of whitened vectors minus the identity; 0 without components."""
    sums = whitened.select("whitened").mapInArrow(_second_moments, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    table = np.zeros((1 + max((r["i"] for r in sums), default=0),) * 2)
    for i, j, total in sums:
        table[i, j] = total
    if len(table) < 2:
        return 0.0
    mean = table[0, 1:] / table[0, 0]
    return float(np.abs(table[1:, 1:] / table[0, 0] - np.outer(mean, mean) - np.eye(len(mean))).max())
