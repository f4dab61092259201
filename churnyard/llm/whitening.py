"""Whitening of embeddings by eigenvectors refined in mixed precision.

The covariance of all vectors is summed up in the tasks; only the matrix, whose size depends on the
vectors' length alone, reaches the driver. Its eigenvectors are first computed in single precision and then
corrected by matrix products in extended precision (the iteration of Ogita and Aishima), which
doubles the right digits each time. Where eigenvalues lie too close together for such a step, the
vectors of the cluster are separated by a small eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnyard.llm.storage import RunFolder
from churnyard.llm.vectors import matrix, usable

# Whole numbers up to this size stay exact in the products below.
_LARGEST = 1 << 52


def _orthogonal(x: np.ndarray) -> np.ndarray:
    """Columns that are nearly orthogonal unit vectors, made so to full precision."""
    return x + x @ (np.eye(x.shape[1]) - x.T @ x) / 2


def refined_eigenvectors(a: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, right to double precision."""
    scale = np.abs(a).max(initial=0.0) or 1.0
    x = np.linalg.eigh((a / scale).astype(np.float32))[1].astype(np.longdouble)
    a = a.astype(np.longdouble) / np.longdouble(scale)
    same = np.eye(len(a), dtype=np.longdouble)
    for _ in range(rounds):
        r = same - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(-values)
        x, values, r, s = x[:, order], values[order], r[np.ix_(order, order)], s[np.ix_(order, order)]
        # Eigenvalues nearer to each other than this can't be told apart safely yet.
        near = 100 * (np.linalg.norm((s - np.diag(values)).astype(float)) + np.linalg.norm(r.astype(float)))
        cluster = np.cumsum(np.append(False, values[:-1] - values[1:] > near))
        apart = cluster[:, None] != cluster[None, :]
        gaps = np.where(apart, values[None, :] - values[:, None], 1)
        step = np.where(apart, (s + values[None, :] * r) / gaps, r / 2)
        x = x + x @ step
        for number in np.flatnonzero(np.bincount(cluster) > 1):
            own = x[:, cluster == number]
            small = own.T @ a @ own
            small = small - np.trace(small) / len(small) * np.eye(len(small))
            size = np.abs(small).max()
            if size:
                turn = np.linalg.eigh((small / size).astype(float))[1][:, ::-1]
                x[:, cluster == number] = own @ _orthogonal(turn.astype(np.longdouble))
        if np.abs(step).max(initial=0) < 1e-17:
            break
    x = _orthogonal(x)
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values)
    x = x[:, order] * np.where(x[np.abs(x[:, order]).argmax(axis=0), order] < 0, -1, 1)
    return (values[order] * scale).astype(float), x.astype(float)


def _whole(column: pa.Array, width: int, scale: int, offset: int) -> np.ndarray:
    return np.clip(np.floor(scale * matrix(column, width)), -_LARGEST, _LARGEST).astype(np.int64) + offset


def _summed(parts: DataFrame) -> DataFrame:
    """Add up arrays of numbers, place by place: (row, at, value)."""
    return parts.select("row", F.posexplode("sums").alias("at", "value")).groupBy("row", "at").agg(F.sum("value").alias("value"))


def whiten(
    vectors: DataFrame, folder: RunFolder, components: int = 8, scale: int = 1024, offset: int = 100_000,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """Project all vectors on the main components of their covariance, each to variance 1.

    An entry c becomes the whole number x = floor(scale * c) + offset first. Null vectors and vectors with null or
    non-finite entries are left out; shorter vectors count as ending in zeros. Repeated rows count each time.
    Returns one row per vector and component, numbered from 1 by falling variance: id, component, n (the
    number of vectors), deviation (the sum of the squares of n * x - S, where S is the sum of x over all vectors; null
    beyond 64 bits), whitened, explained (the component's share of the variance) and identity_error (the
    largest difference of the covariance of ``whitened`` from the identity matrix). Directions without
    variance give no component, so equal vectors, a single one or none give no row. Entries beyond
    2**52 / scale count as that large.
    """
    spark = folder.spark
    known = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("x")).where(usable(F.col("x")))
    size = known.agg(F.count("*").alias("n"), F.max(F.size("x")).alias("width")).first()
    n, width = size.n, size.width or 0
    empty = spark.createDataFrame([], "id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if not n or not width:
        return empty

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(width, dtype=np.int64)
        for batch in batches:
            sums += _whole(batch.column("x"), width, scale, offset).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([sums.tolist()])], names=["row", "sums"])

    totals = np.zeros(width, dtype=np.int64)
    for row in _summed(known.mapInArrow(add_up, "row long, sums array<long>")).collect():  # one number a dimension
        totals[row["at"]] = row["value"]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for batch in batches:
            centred = (n * _whole(batch.column("x"), width, scale, offset) - totals) / n
            products += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(products.tolist())], names=["row", "sums"])

    covariance = np.zeros((width, width))
    for row in _summed(known.mapInArrow(multiply, "row long, sums array<double>")).collect():  # width * width numbers
        covariance[row["row"], row["at"]] = row["value"] / n
    variances, directions = refined_eigenvectors((covariance + covariance.T) / 2)
    kept = min(components, int((variances > variances[0] * width * 1e-15).sum()))
    if not kept:
        return empty
    factors = directions[:, :kept] / np.sqrt(variances[:kept])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * _whole(batch.column("x"), width, scale, offset) - totals
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2**63 * (1 - 1e-12)
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            yield pa.RecordBatch.from_arrays([batch.column("id"), deviation, pa.array((apart / n @ factors).tolist(), pa.list_(pa.float64()))], names=["id", "deviation", "w"])

    whitened = folder.keep(known.mapInArrow(project, "id long, deviation long, w array<double>"))
    pairs = [(i, j) for i in range(kept) for j in range(i, kept)]
    found = whitened.agg(*[F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs]).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))
    shares = F.array(*[F.lit(float(v / np.trace(covariance))) for v in variances[:kept]])
    return whitened.select("id", "deviation", F.posexplode("w").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
