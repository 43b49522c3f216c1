"""Whitening of embeddings: uncorrelated components of equal variance, the strongest first.

Spark gathers the covariance, one matrix however many rows there are. Its
eigenvectors come from a fast solver in single precision and are then corrected
by matrix multiplications in a higher one (Ogita and Aishima, 2018). Each round
about squares the error. Where eigenvalues lie so close together that a round
can't tell their vectors apart, a small problem within the cluster is solved on
its own, shifted so that their differences count (the same authors, 2019).

Embeddings are put on a grid of 1/256 first, so that equal vectors are found
exactly. Each distinct one counts once: a vector that is stored a million times
doesn't bend the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.texts import read_table, stored
from fieldwork.llm.vectors import matrix, usable_vectors

GRID = 256
COMPONENTS = 4
#: Rounds of refinement; three or four are usual.
MAX_ROUNDS = 30


def _clusters(values: np.ndarray, distance: float) -> list[np.ndarray]:
    """Positions of values that a chain of steps of at most ``distance`` connects."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > distance) + 1
    return [c for c in np.split(order, cuts) if len(c) > 1]


def refined_eigenvectors(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision.

    The entry of largest size in each vector is positive.
    """
    scale = float(np.abs(symmetric).max(initial=0.0)) or 1.0
    a = symmetric.astype(np.longdouble) / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    norm, last = np.sqrt((a * a).sum()), np.inf
    for _ in range(MAX_ROUNDS):
        off = np.eye(len(a)) - x.T @ x  # how far the vectors are from orthonormal
        s = x.T @ a @ x
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(off))
        error = s - np.diag(values)
        # Below the floor, rounding alone would turn the vectors of two values into each other.
        alike = max(2 * (np.sqrt((error * error).sum()) + norm * np.sqrt((off * off).sum())), 1e-8 * norm)
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > alike
        change = np.where(apart, (s + values[None, :] * off) / np.where(apart, gaps, 1), off / 2)
        x = x + x @ change
        for cluster in _clusters(values, alike):
            part = x[:, cluster]
            small = part.T @ a @ part - values[cluster].mean() * (part.T @ part)
            size = np.abs(small).max()
            if size > 0:
                x[:, cluster] = part @ np.linalg.eigh((small / size).astype(np.float64))[1]
        largest = np.abs(change).max(initial=0)
        # What still moves without growing smaller is rounding.
        if largest < np.finfo(np.float64).eps / 8 or last / 2 < largest < 1e-8:
            break
        last = largest
    x = x / np.sqrt((x * x).sum(axis=0))
    values = ((x * (a @ x)).sum(axis=0) * scale).astype(np.float64)
    order = np.argsort(-values, kind="stable")
    x = x[:, order].astype(np.float64)
    return values[order], x * np.where(x[np.abs(x).argmax(axis=0), np.arange(len(a))] < 0, -1, 1)


def covariance(points: DataFrame, mean: np.ndarray, n: int, onto: np.ndarray | None = None) -> np.ndarray:
    """The covariance of column ``x`` (arrays), with divisor ``n``; of its projections where ``onto`` has columns.

    Every task sends one matrix, so what is shuffled and collected depends on
    the length of the vectors, not on their number.
    """
    size = len(mean) if onto is None else onto.shape[1]
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = matrix(batch.column(0)) - mean
            centred = centred if onto is None else centred @ onto
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([*map(pa.array, upper), pa.array(total[upper])], ["i", "j", "product"])

    found = points.select("x").mapInArrow(products, "i long, j long, product double")
    out = np.zeros((size, size))
    for i, j, product in found.groupBy("i", "j").agg(F.sum("product")).collect():
        out[i, j] = out[j, i] = product / n
    return out


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening. ``onto`` projects centred grid vectors; ``explained`` is each component's share of variance.

    ``identity_error`` is how far the covariance of the whitened vectors is from
    the identity, as measured on them.
    """

    n: int
    sums: list[int]
    onto: np.ndarray
    explained: list[float]
    identity_error: float


def fit_whitening(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct arrays of column ``x``; None if there are none.

    Components without variance are left out, since they can't be scaled.
    """
    distinct = stored(points.select("x").distinct())
    first = distinct.first()
    if first is None:
        return None
    n, *sums = distinct.agg(F.count("x"), *(F.sum(F.col("x")[i]) for i in range(len(first["x"])))).first()
    mean = np.array(sums) / n
    of_all = covariance(distinct, mean, n)
    values, vectors = refined_eigenvectors(of_all)
    values = values[:components]
    values = values[values > len(mean) * np.finfo(np.float64).eps * values.max()]
    onto = vectors[:, : len(values)] / np.sqrt(values)
    error = np.abs(covariance(distinct, mean, n, onto) - np.eye(len(values))).max(initial=0)
    return Whitening(n, sums, onto, (values / np.trace(of_all)).tolist(), float(error))


def whiten(points: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened``, the array of components, of each row.

    ``deviation`` is the exact squared distance from the mean, times n squared;
    null where a long can't hold it.
    """
    n, sums, onto = fitted.n, np.array(fitted.sums), fitted.onto

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"))
            fits = ((x.astype(np.float64) * n - sums) ** 2).sum(axis=1) < 2.0**62
            deviation = ((x * n - sums) ** 2).sum(axis=1)
            whitened = (x - sums / n) @ onto
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(x) + 1, dtype=np.int32) * onto.shape[1]), pa.array(whitened.ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(deviation, mask=~fits), lists], ["vec_id", "deviation", "whitened"]
            )

    kind = points.schema["vec_id"].dataType.simpleString()
    return points.select("vec_id", "x").mapInArrow(project, f"vec_id {kind}, deviation long, whitened array<double>")


def on_grid(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole steps of the grid, rounded down."""
    return vectors.select("vec_id", F.transform("vector", lambda e: F.floor(e * GRID)).alias("x"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest four whitened components of every embedding, one row for each.

    Rows without a usable vector (see ``usable_vectors``) have no components.
    Repeated rows get equal ones. An empty table gives an empty result.
    """
    points = on_grid(usable_vectors(read_table(spark, data_dir, "embeddings")))
    fitted = fit_whitening(points)
    if fitted is None:
        fitted = Whitening(0, [], np.zeros((0, 0)), [], 0.0)
        points = points.where("false")
    explained = F.array(*map(F.lit, fitted.explained)).cast("array<double>")
    return (
        whiten(points, fitted)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(fitted.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("at")).alias("explained"),
            F.lit(fitted.identity_error).alias("identity_error"),
        )
    )
