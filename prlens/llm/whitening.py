"""Whiten vectors: turn them so that their dimensions are uncorrelated with variance one.

The covariance is summed where the vectors lie; only sums of one row per
dimension reach Spark's driver. Its eigenvectors are found in single precision
and then corrected by the iteration of Ogita and Aishima, which consists of
matrix products in higher precision and doubles the number of right digits each
time. The correction divides by differences of eigenvalues, so eigenvalues that
are too close together form a cluster: their vectors are told apart by solving
the small problem that the cluster spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prlens.llm.frames import stored

HIGH = np.longdouble
ROUNDS = 12  # of the correction; three or four are usual
PARTS = 32  # rows that the last step of a sum has to add


@dataclass
class Whitening:
    """What a whitening has learned from ``count`` vectors.

    ``components`` has a unit vector per column, by falling variance.
    """

    count: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def refined(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and vectors of a symmetric matrix, from approximate vectors.

    Both arguments are in the precision wanted; the values fall.
    """
    size, one = len(matrix), np.eye(len(matrix), dtype=HIGH)
    norm = np.abs(matrix).sum(axis=1).max()
    least = np.finfo(HIGH).eps * size
    before = np.inf
    for _ in range(ROUNDS):
        residual = one - vectors.T @ vectors
        product = vectors.T @ (matrix @ vectors)
        values = np.diag(product) / (1 - np.diag(residual))
        wrong = np.abs(product - np.diag(values)).sum(axis=1).max() + norm * np.abs(residual).sum(axis=1).max()
        order = np.argsort(-values)
        cluster = np.cumsum(np.concatenate([[0], values[order][:-1] - values[order][1:] > 2 * wrong]))
        group = np.empty(size, np.int64)
        group[order] = cluster
        together = group[:, None] == group[None, :]
        gap = np.where(together, 1, values[None, :] - values[:, None])
        change = np.where(together, residual / 2, (product + values[None, :] * residual) / gap)
        vectors = vectors + vectors @ change
        for number in np.flatnonzero(np.bincount(cluster) > 1):
            inside = np.flatnonzero(group == number)
            part = vectors[:, inside]
            # Without their common value, the differences fill single precision again.
            small = part.T @ (matrix @ part) - values[inside].mean() * (part.T @ part)
            scale = np.abs(small).max()
            if scale > least * norm:
                vectors[:, inside] = part @ np.linalg.eigh((small / scale).astype(np.float64))[1].astype(HIGH)
        error = np.abs(change).max()
        if wrong <= least * norm or (error <= 1e-14 and error >= before / 2):
            break
        before = error
    vectors = vectors / np.sqrt((vectors * vectors).sum(axis=0))
    values = (vectors * (matrix @ vectors)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _moments(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Sum of the products of all pairs of dimensions, measured from ``centre``."""
    width = len(centre)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            off = (_matrix(batch.column(0), width) - centre).astype(np.float64)
            total += off.T @ off
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["total"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * width)
        for batch in batches:
            for row in range(batch.num_rows):
                total += batch.column(0)[row].values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["total"])

    parts = vectors.mapInArrow(products, "total array<double>").repartition(PARTS).mapInArrow(added, "total array<double>")
    total = np.zeros(width * width, HIGH)
    for row in parts.toLocalIterator():
        total += np.array(row.total)
    return total.reshape(width, width)


def fit(vectors: DataFrame, column: str = "vector") -> Whitening | None:
    """Learn a whitening from the different vectors of a table; each counts once.

    Null vectors take no part; all others must have one length and no null
    entries. Returns None if there are no vectors. Whole numbers are summed exactly.
    """
    fitted = stored(vectors.select(F.col(column).alias("vector")).where("vector IS NOT NULL").distinct(), "whitening")
    count = fitted.count()
    if not count:
        return None
    sums = [r.total for r in fitted.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()]
    if not sums:
        return None
    mean = np.array(sums, HIGH) / count
    # Measured from a number nearby, whole numbers stay whole and their products exact.
    centre = np.rint(mean).astype(np.float64)
    off = mean - centre
    covariance = _moments(fitted, centre) / count - np.outer(off, off)
    _, start = np.linalg.eigh(covariance.astype(np.float32))
    values, components = refined(covariance, start.astype(HIGH))
    varied = values > values[0] * np.finfo(np.float64).eps * len(values)
    values, components = values[varied], components[:, varied]
    scaled = components / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0)
    return Whitening(count, sums, components.astype(np.float64), values.astype(np.float64), float(np.trace(covariance)), float(error))


def whitened(rows: DataFrame, learned: Whitening, most: int | None = None, column: str = "vector") -> DataFrame:
    """Replace ``column`` by its whitened form, of the ``most`` components with the largest variance.

    Directions in which the fitted vectors do not vary have no component. A
    null vector stays null; all other columns are kept.
    """
    mean = np.array(learned.sums, HIGH) / learned.count
    centre = np.rint(mean).astype(np.float64)
    off = (mean - centre).astype(np.float64)
    turn = (learned.components / np.sqrt(learned.variances))[:, :most]
    at = rows.columns.index(column)

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(at)
            flat = ((_matrix(vectors, len(centre)) - centre) - off) @ turn
            steps = np.concatenate([[0], np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False))]) * turn.shape[1]
            result = pa.ListArray.from_arrays(pa.array(steps.astype(np.int32)), pa.array(flat.ravel()), mask=vectors.is_null())
            yield batch.set_column(at, column, result)

    schema = rows.withColumn(column, F.lit(None).cast("array<double>")).schema
    return rows.mapInArrow(turned, schema)


def whitening_report(rows: DataFrame, most: int = 16) -> DataFrame:
    """A row per vector and component of ``vec_id, vector``, with how far the vector lies from the mean.

    ``vector`` holds whole numbers. ``deviation`` is the squared distance from
    the mean of the ``n`` different vectors, times n squared, exactly;
    ``explained`` is a component's share of the variance and
    ``identity_error`` how far the whitened covariance is from the identity.
    Null vectors are left out.
    """
    learned = fit(rows)
    if learned is None:
        learned = Whitening(0, [], np.empty((0, 0)), np.empty(0), 1.0, 0.0)
        rows = rows.limit(0)
    sums = F.array(*map(F.lit, learned.sums)).cast("array<long>")
    off = F.zip_with("vector", sums, lambda x, s: (x * learned.count - s) * (x * learned.count - s))
    shares = F.array(*[F.lit(float(v / learned.total_variance)) for v in learned.variances[:most]]).cast("array<double>")
    source = rows.where("vector IS NOT NULL").select("vec_id", F.aggregate(off, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"), "vector")
    return (whitened(source, learned, most)
            .select("vec_id", "deviation", F.posexplode("vector").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(learned.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(learned.identity_error).alias("identity_error")))
