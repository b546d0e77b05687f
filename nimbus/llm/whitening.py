"""Whitening of embeddings by the leading eigenvectors of their covariance.

Spark adds up the covariance and projects the vectors; only matrices of the
size dimensions x dimensions reach the driver.  Eigenvalues are found by
slicing the spectrum: the signs of the pivots of a shifted matrix tell how many
eigenvalues lie above the shift.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.batches import map_batches
from nimbus.sources.tables import read_table

# Partial matrices are added up in this many groups first.
GROUPS = 64
# Eigenvalues below this share of the largest count as zero: rounding hides their directions.
NEGLIGIBLE = 1e-11


class Spectrum:
    """Counts eigenvalues of a symmetric matrix on either side of a shift."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.diagonal, self.beside = _tridiagonal(matrix)
        reach = np.abs(np.append(self.beside, 0)) + np.abs(np.append(0, self.beside))
        self.low, self.high = float((self.diagonal - reach).min()), float((self.diagonal + reach).max())
        self.norm = max(abs(self.low), abs(self.high)) or 1.0
        self.low, self.high = self.low - 1e-12 * self.norm, self.high + 1e-12 * self.norm

    def above(self, shifts: np.ndarray) -> np.ndarray:
        """How many eigenvalues exceed each shift: the positive pivots of LDL' of the shifted matrix."""
        count = np.zeros(len(shifts), dtype=int)
        pivot, least = np.ones(len(shifts)), np.finfo(float).eps * self.norm * 1e-3
        for value, link in zip(self.diagonal, np.append(0, self.beside)):
            pivot = value - shifts - link * link / pivot
            pivot = np.where(np.abs(pivot) < least, -least, pivot)
            count += pivot > 0
        return count

    def leading(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
        number = np.arange(1, k + 1)
        low, high = np.full(k, self.low), np.full(k, self.high)
        narrow = lambda: (high - low) <= 4 * np.finfo(float).eps * self.norm
        while not np.all(narrow() | ((self.above(low) == number) & (self.above(high) == number - 1))):
            self._halve(low, high, number)
        values, vectors = np.zeros(k), np.zeros((len(self.matrix), 0))
        for j in range(k):
            while (found := self._iterate(low[j], high[j], j + 1, vectors)) is None:
                if high[j] - low[j] <= np.finfo(float).eps * self.norm:
                    raise ArithmeticError(f"eigenvalue {j + 1} near {high[j]} is not confirmed")
                for _ in range(4):
                    self._halve(low[j : j + 1], high[j : j + 1], number[j : j + 1])
            values[j] = found[0]
            vectors = np.column_stack([vectors, found[1]])
        return values, vectors

    def _halve(self, low: np.ndarray, high: np.ndarray, number: np.ndarray) -> None:
        middle = (low + high) / 2
        upper = self.above(middle) >= number
        low[upper], high[~upper] = middle[upper], middle[~upper]

    def _iterate(self, low: float, high: float, number: int, found: np.ndarray) -> tuple[float, np.ndarray] | None:
        """Rayleigh quotient iteration from the middle of an interval; None unless counts confirm the eigenvalue's number."""
        vector = np.random.default_rng(number).standard_normal(len(self.matrix))
        shift, tolerance = (low + high) / 2, 1e-13 * len(self.matrix) * self.norm
        close = False
        for step in range(14):
            try:
                vector = np.linalg.solve(self.matrix - shift * np.eye(len(vector)), vector)
            except np.linalg.LinAlgError:
                shift += np.finfo(float).eps * self.norm
                continue
            for _ in range(2):
                vector = vector - found @ (found.T @ vector)
                vector = vector / np.linalg.norm(vector)
            value = float(vector @ self.matrix @ vector)
            was_close, close = close, np.linalg.norm(self.matrix @ vector - value * vector) <= tolerance
            if close and was_close:
                around = self.above(np.array([value - 2 * tolerance, value + 2 * tolerance]))
                return (value, vector) if around[1] < number <= around[0] else None
            # fixed shifts first, until the quotient belongs to this interval
            if step and low <= value <= high:
                shift = value
        return None


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and neighbouring diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = matrix.astype(float).copy()
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        if size:
            x /= size
            a[k + 1 :, k:] -= 2 * np.outer(x, x @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ x, x)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(vectors: DataFrame, width: int) -> tuple[int, list[int]]:
    """The number of vectors and their exact sum in each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, [0] * width
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            # two halves, neither of which overflows
            high, low = (x >> 32).sum(axis=0).tolist(), (x & 0xFFFFFFFF).sum(axis=0).tolist()
            n, total = n + len(x), [t + (h << 32) + l for t, h, l in zip(total, high, low)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(width), pa.int32()), pa.array([n] * width, pa.int64()), pa.array(total, pa.decimal128(38, 0))], names=["dimension", "n", "total"]
        )

    parts = vectors.transform(map_batches, add, "dimension int, n bigint, total decimal(38,0)")
    rows = parts.groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dimension").collect()
    return rows[0]["n"], [int(r["total"]) for r in rows]


def _products(vectors: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the outer product of ``of(x)`` with itself."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            y = of(_matrix(batch.column("x"), width))
            total = total + y.T @ y
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["line", "products"])

    def add(group: pa.Table) -> pa.Table:
        lines = np.stack(group.column("products").to_numpy())
        return pa.table({"line": group.column("line")[:1], "products": pa.array([lines.sum(axis=0)])})

    schema = "line int, products array<double>"
    parts = vectors.transform(map_batches, multiply, schema).withColumn("part", F.spark_partition_id() % GROUPS)
    some = parts.groupBy("line", "part").applyInArrow(add, schema)
    rows = some.groupBy("line").applyInArrow(add, schema).collect()
    return np.array([r["products"] for r in sorted(rows, key=lambda r: r["line"])])


def whitened(vectors: DataFrame, components: int = 32) -> DataFrame:
    """``vectors`` (vec_id, x: array of bigint) along the leading components of their covariance, scaled to variance 1.

    Returns per vector and component: ``vec_id``, ``component`` (from 1, by
    falling variance), ``n`` (vectors in all), ``deviation`` (the exact sum of
    ``(n * x - sum)^2`` over the dimensions, a decimal), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of ``whitened``, measured over
    all vectors, is from the identity).

    Vectors that are null, empty or hold null take no part, nor do those of
    another length than most (the longer of equally frequent ones).  Repeated
    rows count each time.  There are fewer components where the vectors span
    fewer dimensions, and none for equal vectors.
    """
    schema = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    vectors = vectors.where(F.coalesce(F.size("x"), F.lit(0)) > 0).where(F.forall("x", lambda v: v.isNotNull())).select(F.col("vec_id").cast("long"), F.col("x").cast("array<bigint>"))
    lengths = vectors.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = lengths["width"]
    vectors = vectors.where(F.size("x") == width)
    n, total = _sums(vectors, width)

    # integers next to the mean keep all products exact; what they miss is taken off after
    centre = np.array([round(t / n) for t in total])
    rest = np.array([(t - n * int(c)) / n for t, c in zip(total, centre)])
    covariance = _products(vectors, width, lambda x: (x - centre).astype(float)) / n - np.outer(rest, rest)
    values, axes = Spectrum(covariance).leading(min(components, width))
    real = values > NEGLIGIBLE * max(values[0], 0)
    values, axes = values[real], axes[:, real]
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled, explained = axes / np.sqrt(values), values / np.trace(covariance)

    project = lambda x: ((x - centre) - rest) @ scaled
    sums = _products(vectors, width, lambda x: np.column_stack([project(x), np.ones(len(x))])) / n
    error = float(np.abs(sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) - np.eye(len(values))).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            columns = [
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, n)),
                _deviations(x, n, total).take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(project(x).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(x) * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.transform(map_batches, rows, schema)


def _deviations(x: np.ndarray, n: int, total: list[int]) -> pa.Array:
    """The sum of ``(n * x - total)^2`` of each row, exactly."""
    largest = n * float(np.abs(x).max(initial=0)) + max(abs(t) for t in total)
    spread = np.abs(n * x.astype(float) - np.array(total, dtype=float)).max(initial=0)
    if largest < 2**62 and spread * spread * x.shape[1] < 2**62:
        off = n * x - np.array(total)
        return pa.array((off * off).sum(axis=1)).cast(pa.decimal128(38, 0))
    off = x.astype(object) * n - np.array(total, dtype=object)
    return pa.array((off * off).sum(axis=1).tolist(), pa.decimal128(38, 0))


def whole_steps(vector: Column, steps: int = 64, base: int = 1_000_000) -> Column:
    """``floor(steps * x) + base`` of each component; null for a vector that is null or has a null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * steps) + base))


def whitened_embeddings(spark, data_dir: str) -> DataFrame:
    """All ``embeddings`` in steps of 1/64, whitened along their 32 leading components."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whole_steps(F.col("embedding")).alias("x"))
    return whitened(vectors).withColumn("deviation", F.col("deviation").try_cast("bigint"))
