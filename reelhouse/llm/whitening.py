"""Whitening of vectors by shifted CholeskyQR.

The rows, less their mean, form a tall matrix X. One pass over the cluster adds up its
Gram matrix, whose Cholesky factor R gives nearly orthonormal rows X R^-1. Repeating
this on the rows so obtained, and multiplying the factors, gives the R of X = QR to
double precision, where one Gram matrix alone would square the condition number
(Fukaya et al., "Shifted Cholesky QR for Computing the QR Factorization of
Ill-Conditioned Matrices", 2020). The singular vectors of the small R are the
principal components. Only matrices of dimension by dimension leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from reelhouse.llm.blocks import stored
from reelhouse.llm.vectors import lists, matrix

_EPS = float(np.finfo(np.float64).eps)
# A direction whose spread is a smaller part of the largest one is taken for rounding.
_LEAST_SPREAD = 1e-8


@dataclass
class Whitening:
    """Components of the rows it was fitted on, by falling variance.

    ``components`` has one unit vector per row, ``variance`` its share of the
    covariance, ``total`` the trace of the covariance, ``rows`` the number of rows and
    ``sums`` their exact sums. ``error`` is the largest entry by which the covariance
    of the whitened rows differs from the identity matrix.
    """

    rows: int
    sums: list[int]
    components: np.ndarray
    variance: np.ndarray
    total: float
    error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened rows: less the mean, on the components, over the standard deviation."""
        return (x - np.array(self.sums) / self.rows) @ (self.components / np.sqrt(self.variance)[:, None]).T


def _gram(rows: DataFrame, vector: str, mean: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """The Gram matrix of the centred rows after a triangular solve with each factor."""
    width = len(mean)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = (matrix(batch.column(0), width) - mean).T
            for r in factors:
                x = np.linalg.solve(r.T, x)
            total += x @ x.T
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width), pa.int32()), lists(total)], names=["line", "part"])

    parts = rows.select(vector).mapInArrow(add, "line int, part array<double>").select("line", F.posexplode("part").alias("at", "x"))
    found = parts.groupBy("line", "at").agg(F.sum("x").alias("x")).toArrow()
    out = np.zeros((width, width))
    out[found["line"].to_numpy(), found["at"].to_numpy()] = found["x"].to_numpy()
    return out


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor; a matrix that isn't positive definite gets a shift of rounding size."""
    unit = np.eye(len(gram))
    try:
        return np.linalg.cholesky(gram + shift * unit).T
    except np.linalg.LinAlgError:
        return np.linalg.cholesky(gram + max(shift, 100 * len(gram) * _EPS * np.trace(gram)) * unit).T


def fit_whitening(rows: DataFrame, vector: str, count: int | None = None, passes: int = 3) -> Whitening | None:
    """Fits the first ``count`` components to a column of whole numbers (arrays of longs of one length).

    Directions in which the rows don't vary beyond rounding give no component. Without
    rows, or if none differs from the others, there is nothing to fit: None.
    """
    each = rows.select(F.posexplode(vector).alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum"), F.count("x").alias("n"))
    totals = each.orderBy("at").collect()
    if not totals:
        return None
    n, sums = totals[0]["n"], [t["sum"] for t in totals]
    mean, factors, whole = np.array(sums) / n, [], np.eye(len(sums))
    for k in range(passes):
        gram = _gram(rows, vector, mean, factors)
        if k == 0:
            total = np.trace(gram)
            if total == 0:
                return None
        shift = 11 * (n * len(sums) + len(sums) ** 2) * _EPS / 2 * np.linalg.norm(gram, 2) if k == 0 else 0.0
        factors.append(_factor(gram, shift))
        whole = factors[-1] @ whole
    _, size, components = np.linalg.svd(whole)
    size, components = size[:count], components[:count]
    real = size > size[0] * _LEAST_SPREAD
    fitted = Whitening(n, sums, components[real], size[real] ** 2 / n, total / n)
    scaled = _gram_of_whitened(rows, vector, fitted) / n
    fitted.error = float(np.abs(scaled - np.eye(len(scaled))).max())
    return fitted


def _gram_of_whitened(rows: DataFrame, vector: str, fitted: Whitening) -> np.ndarray:
    whitened = whiten(rows.select(vector), vector, fitted)
    return _gram(whitened, "whitened", np.zeros(len(fitted.variance)), [])


def whiten(rows: DataFrame, vector: str, fitted: Whitening) -> DataFrame:
    """Adds ``whitened``, an array of doubles with one entry per component; an earlier column of that name is replaced."""
    width = len(fitted.sums)
    rows = rows.drop("whitened")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = lists(fitted.project(matrix(batch.column(vector), width)))
            yield pa.RecordBatch.from_arrays([*batch.columns, out], names=[*batch.schema.names, "whitened"])

    return rows.mapInArrow(project, StructType([*rows.schema.fields, StructField("whitened", ArrayType(DoubleType()))]))


def whole_numbers(rows: DataFrame, vector: str, scale: int, offset: int) -> DataFrame:
    """Turns each entry c of a vector into the whole number floor(scale * c) + offset."""
    return rows.withColumn(vector, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long")))


def distinct_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Each vector once, stored, since several passes read it."""
    return stored(rows.select(vector).distinct(), "distinct-vectors")
