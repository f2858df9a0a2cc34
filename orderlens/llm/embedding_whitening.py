"""Whitened coordinates of embedding vectors on their main components.

Vectors are first put on a grid: each entry ``c`` becomes the whole number
``floor(256 * c)``. The components are the unit eigenvectors of the covariance
of the distinct grid vectors, in falling order of their eigenvalues. A vector's
whitened coordinate is its centred projection on a component over the root of
the eigenvalue, so that all coordinates vary alike and independently.

Spark adds up the distinct vectors' sums and then their centred products. Only
one matrix of dimensions by dimensions reaches the Spark driver. Its
eigenvectors are computed in single precision and then corrected in double
precision by the matrix-multiplication iterations of Ogita and Aishima, each of
which doubles the number of right digits. Eigenvalues too close to tell apart
form a cluster. The matrix is then solved again within the cluster's subspace,
in double precision, which separates what can be separated.

Vectors that are null or hold null, NaN or infinite entries are left out, and so
are those whose length is not the most frequent one. Repeated rows all get
coordinates, but their vector counts once in the fit. Components without any
variance are left out, so equal vectors alone give no rows, and neither does an
empty table. ``deviation`` is null where it exceeds a 64-bit integer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import table_path
from orderlens.sources.workspace import staged

GRID = 256
COMPONENTS = 4


def on_grid(vector: Column) -> Column:
    """The vector as whole numbers; null when an entry is missing or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID)))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The column x of a batch, one row per vector."""
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors and sums per dimension, in two halves of 32 bits so that none overflows."""
    n, high, low = 0, 0, 0
    for batch in batches:
        x = _matrix(batch)
        n, high, low = n + len(x), high + (x >> 32).sum(0), low + (x & 0xFFFFFFFF).sum(0)
    if n:
        at = np.arange(len(high))
        yield pa.RecordBatch.from_pydict({"at": at, "n": np.full(len(at), n), "high": high, "low": low})


def _products(mean: np.ndarray, onto: np.ndarray):
    """Sums of products of all pairs of centred coordinates along the columns of ``onto``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((onto.shape[1], onto.shape[1]))
        for batch in batches:
            y = (_matrix(batch) - mean) @ onto
            total += y.T @ y
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "product": total.ravel()})

    return add


def covariance(vectors: DataFrame, n: int, mean: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """Covariance of the column x of ``vectors`` along the columns of ``onto``."""
    partial = vectors.mapInArrow(_products(mean, onto), "at long, product double")
    total = np.zeros(onto.shape[1] ** 2)
    for at, product in partial.groupBy("at").agg(F.sum("product")).collect():
        total[at] = product / n
    return total.reshape(onto.shape[1], -1)


def _clusters(values: np.ndarray, distance: float) -> list[np.ndarray]:
    """Positions of eigenvalues that follow each other within ``distance``."""
    order = np.argsort(values)
    return np.split(order, np.flatnonzero(np.diff(values[order]) > distance) + 1)


def refined_eigenvectors(matrix: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its eigenvectors as columns.

    They start in single precision. A step measures how far the vectors are
    from orthogonal (``gram``) and from making the matrix diagonal (``turned``)
    and removes both errors to first order.
    """
    scale = np.abs(matrix).max() or 1.0
    a = matrix / scale
    vectors = np.linalg.eigh(a.astype(np.float32))[1].astype(float)
    size = np.linalg.norm(a, 2)
    last = np.inf
    for _ in range(steps):
        gram = np.eye(len(a)) - vectors.T @ vectors
        turned = vectors.T @ a @ vectors
        # Equal halves let rounding errors turn close vectors, but not bend them together.
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(gram))
        doubt = 2 * (np.linalg.norm(turned - np.diag(values), 2) + size * np.linalg.norm(gram, 2))
        # Below this gap rounding errors alone would turn two vectors visibly.
        doubt = max(doubt, 1e-7 * size)
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > doubt
        fix = np.where(apart, (turned + values[None, :] * gram) / np.where(apart, gap, 1), gram / 2)
        vectors = vectors + vectors @ fix
        for cluster in _clusters(values, doubt):
            if len(cluster) > 1:
                inside = vectors[:, cluster]
                middle = values[cluster].mean()
                within = inside.T @ (a @ inside - middle * inside)
                vectors[:, cluster] = inside @ np.linalg.eigh((within + within.T) / 2)[1]
        change = np.abs(fix).max()
        if change >= last / 2 and change < 1e-12:
            break
        last = change
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """Mean, scaled components and exact sums of the distinct vectors of a corpus."""

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: list[float]
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct values of the column x; None without any variance."""
    distinct = staged(vectors.select("x").distinct(), "distinct_vectors")
    length = distinct.groupBy(F.size("x").alias("d")).count().where("d > 0").orderBy(F.desc("count"), F.desc("d")).first()
    if length is None:
        return None
    fitted = distinct.where(F.size("x") == length.d)
    totals = fitted.mapInArrow(_sums, "at long, n long, high long, low long").groupBy("at")
    rows = totals.agg(F.sum("n"), F.sum("high"), F.sum("low")).orderBy("at").collect()
    n, sums = rows[0][1], [(high << 32) + low for _, _, high, low in rows]
    mean = np.array([s / n for s in sums])
    spread = covariance(fitted, n, mean, np.eye(length.d))
    values, directions = refined_eigenvectors(spread)
    kept = np.flatnonzero(values > values[0] * length.d * np.finfo(float).eps)[:components]
    if values[0] <= 0 or not len(kept):
        return None
    scaled = directions[:, kept] / np.sqrt(values[kept])
    error = np.abs(covariance(fitted, n, mean, scaled) - np.eye(len(kept))).max()
    return Whitening(n, sums, scaled, (values[kept] / np.trace(spread)).tolist(), float(error))


def _projected(model: Whitening):
    def deviations(x: np.ndarray) -> list[int | None]:
        largest = np.abs(x).max(initial=0) * float(model.n) + max(abs(s) for s in model.sums)
        exact = np.int64 if largest**2 * x.shape[1] < 2**62 else object
        off = x.astype(exact) * model.n - np.array(model.sums, exact)
        return [int(d) if d < 2**63 else None for d in (off * off).sum(1)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            whitened = pa.array(((x - model.mean) @ model.directions).tolist(), pa.list_(pa.float64()))
            columns = [batch.column("id"), pa.array(deviations(x), pa.int64()), whitened]
            yield pa.RecordBatch.from_arrays(columns, ["id", "deviation", "whitened"])

    return project


def whitened_coordinates(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """One row per usable vector and component: id, component (from 1), n
    (distinct vectors fitted on), deviation (squared distance of n times the
    vector from the sums), whitened, explained (share of the variance) and
    identity_error (how far the coordinates' covariance is from the identity)."""
    grid = vectors.select(F.col(id_column).alias("id"), on_grid(F.col(vector_column)).alias("x")).where("x is not null")
    model = fit_whitening(grid, components)
    id_type = vectors.schema[id_column].dataType.simpleString()
    columns = f"{id_column} {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], columns)
    projected = grid.where(F.size("x") == len(model.sums)).mapInArrow(
        _projected(model), f"id {id_type}, deviation long, whitened array<double>"
    )
    explained = F.array(*[F.lit(e) for e in model.explained])
    return projected.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(id_column),
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Whitened coordinates of all embeddings of a folder of tables."""
    return whitened_coordinates(spark.read.parquet(table_path(tables, "embeddings")))
