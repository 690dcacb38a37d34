"""Whitening: vectors on their leading principal components, each with variance 1.

The components are found by subspace iteration, without ever forming the
covariance matrix. Each pass over the table multiplies the covariance by a few
columns: every task sums Xᵀ(XQ) over its centred rows. Between two looks at
the result, a Chebyshev polynomial of the covariance is applied, one pass for
each degree. It stays small on the spectrum below the columns' least
eigenvalue and grows fast above, so the wanted directions take over. Then the
columns are made orthogonal, the small problem in their space is solved
(Rayleigh-Ritz), and the passes end once every wanted pair is certified: its
residual is at the limit of double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeform.llm.storage import stored
from lakeform.llm.vectors import matrix, usable_vectors, whole_numbers

COMPONENTS = 32
SCALE = 64
SHIFT = 1_000_000
#: Degree of the polynomial between two looks at the result.
DEGREE = 8
#: Largest residual of a component, as a share of the largest eigenvalue.
PRECISION = 1e-13
#: Least eigenvalue of a component, as a share of the largest; below, there is only rounding.
LEAST = 1e-11


def _numbers(batch: pa.RecordBatch) -> np.ndarray:
    return whole_numbers(matrix(batch.column("vector")), SCALE) + SHIFT


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, 0
    for batch in batches:
        if batch.num_rows:
            n, total = n + batch.num_rows, total + _numbers(batch).sum(0)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total)), pa.int32()), pa.array(np.append(n, total))], ["at", "total"])


def _times_covariance(rows: DataFrame, n: int, mean: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The covariance of ``rows`` times ``columns``, in one pass; what comes back has the size of ``columns``."""
    width, many = columns.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, many))
        for batch in batches:
            if batch.num_rows:
                centred = _numbers(batch) - mean
                total += centred.T @ (centred @ columns)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width), pa.int32()), *[pa.array(total[:, k].copy()) for k in range(many)]], ["at", *names])

    names = [f"c{k}" for k in range(many)]
    summed = rows.mapInArrow(run, "at int, " + ", ".join(f"{c} double" for c in names)).groupBy("at").agg(*[F.sum(c).alias(c) for c in names])
    out = np.zeros((width, many))
    for r in summed.collect():
        out[r[0]] = r[1:]
    return out / n


def principal_components(times_covariance, width: int, components: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Leading eigenvalues, falling, and unit eigenvectors of a covariance known by its product with columns.

    Half as many columns again as wanted go along, which sets the wanted
    eigenvalues apart from those that the polynomial damps.
    """
    many = min(width, components + max(8, components // 2))
    basis = np.linalg.qr(np.random.default_rng(11).standard_normal((width, many)))[0]
    wanted, last = min(components, width), np.inf
    while True:
        product = times_covariance(basis)
        small = basis.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, product = basis @ turn, product @ turn
        if values[0] <= 0:
            return values[:0], basis[:, :0]
        residual = np.sqrt(((product - basis * values)[:, :wanted] ** 2).sum(0)).max() / values[0]
        # Rounding may keep the residual just above the aim; then it no longer falls.
        if residual <= PRECISION or residual <= 100 * PRECISION and residual > last / 2:
            kept = values[:wanted] > LEAST * values[0]
            return values[:wanted][kept], basis[:, :wanted][:, kept]
        last = residual
        half = max(values[-1], LEAST * values[0]) / 2
        shrink = half / (values[0] - half) if values[0] > 2 * half else 1.0
        before, now, ratio = basis, (product - half * basis) * (shrink / half), 2 / shrink
        for _ in range(1, DEGREE):
            after = 1 / (ratio - shrink)
            before, now = now, (times_covariance(now) - half * now) * (2 * after / half) - shrink * after * before
            shrink = after
        length = np.sqrt((now**2).sum(0))
        basis = np.linalg.qr(now / np.where(length > 0, length, 1))[0]


def _projected(n: int, sums: np.ndarray, vectors: np.ndarray, values: np.ndarray, explained: np.ndarray):
    """One row for each vector and component."""
    many = len(values)
    scaled = vectors / np.sqrt(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, 1024):
                batch = whole.slice(lo, 1024)
                numbers = _numbers(batch)
                white = (numbers - sums / n) @ scaled
                apart = n * numbers - sums
                if np.abs(apart).max() < (2**62 / len(sums)) ** 0.5:
                    deviation = (apart**2).sum(1).tolist()
                else:
                    deviation = [x if x < 2**63 else None for x in (sum(v * v for v in row) for row in apart.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(np.repeat(np.arange(len(numbers)), many))), pa.array(np.tile(np.arange(1, many + 1), len(numbers)), pa.int32()),
                     pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(len(numbers)), many))), pa.array(white.reshape(-1)), pa.array(np.tile(explained, len(numbers)))],
                    ["id", "component", "deviation", "whitened", "explained"],
                )

    return run


def whitened(df: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error), one row per usable vector and component.

    A vector's entry c counts as floor(64 * c) + 1000000. ``whitened`` is the
    vector's distance from the mean along the component, divided by the
    component's standard deviation, and ``explained`` the component's share of
    the whole variance. ``deviation`` is the squared distance of n times the
    vector from the sum of all n vectors (NULL where it exceeds 64 bits), and
    ``identity_error`` the largest difference between the covariance of the
    result and the identity matrix, measured in a pass of its own.

    Rows without a usable vector (see ``usable_vectors``) are left out.
    Repeated rows each count. Components without variance can't be whitened
    and are left out, so equal vectors, a single one or an empty table give an
    empty result. Components of equal variance are numbered in any order.
    """
    rows = stored(usable_vectors(df, vector_col, id=id_col), "vectors")
    vectors, kind = rows.select("vector"), rows.schema["id"].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("component", T.IntegerType()), T.StructField("deviation", T.LongType()),
                           T.StructField("whitened", T.DoubleType()), T.StructField("explained", T.DoubleType())])
    total = {r.at: r.total for r in vectors.mapInArrow(_sums, "at int, total long").groupBy("at").agg(F.sum("total").alias("total")).collect()}
    n = total.pop(-1, 0)
    sums = np.array([total[k] for k in range(len(total))], np.int64)

    def times(columns: np.ndarray) -> np.ndarray:
        return _times_covariance(vectors, n, sums / n, columns)

    values, basis = principal_components(times, len(sums), components) if n else (np.zeros(0), np.zeros((0, 0)))
    if not len(values):
        found, error = rows.sparkSession.createDataFrame([], schema), 0.0
    else:
        spread = vectors.mapInArrow(_squares(sums / n), "total double").agg(F.sum("total")).first()[0] / n
        white = basis / np.sqrt(values)
        error = float(np.abs(white.T @ times(white) - np.eye(len(values))).max())
        found = rows.mapInArrow(_projected(n, sums, basis, values, values / spread), schema)
    return found.select(
        F.col("id").alias(id_col), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error")
    )


def _squares(mean: np.ndarray):
    """The squared distances from the mean, summed over a task's rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([sum(float(((_numbers(b) - mean) ** 2).sum()) for b in batches if b.num_rows)], pa.float64())], ["total"])

    return run


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ``embeddings`` table on its 32 leading components."""
    return whitened(spark.read.parquet(f"{root}/embeddings.parquet"))
