"""Whitening embeddings: uncorrelated components of variance one.

Spark sums the covariance of the distinct vectors.  Its eigenvectors are found in
single precision, which is fast, and then corrected with a few matrix products in
extended precision (the iteration of Ogita and Aishima), which at least doubles the
number of right digits each time.  Where eigenvalues are too close for single
precision to tell their vectors apart, the small problem within their shared space is
solved on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwatch.llm.common import stage

# Components kept, those of greatest variance first.
COMPONENTS = 16
# Share of all variance below which a component is taken for rounding error.
NO_VARIANCE = 1e-12
# Corrections of the eigenvectors at most; two or three are usual.
CORRECTIONS = 20
EPS = np.finfo(float).eps


class Whitening(NamedTuple):
    """A fitted transform: ``n`` distinct vectors with the exact ``sums`` of their entries,
    the ``axes`` to project centred vectors on, each component's share of all variance,
    and how far the covariance of the whitened vectors is from the identity at most."""

    n: int
    sums: list
    axes: np.ndarray
    explained: list[float]
    identity_error: float


def usable(column: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def centred(n: int, sums: list) -> Callable[[pa.Array], np.ndarray]:
    """A function from an array of vectors to the rows of a matrix less the mean.

    The whole part of the mean goes first, so that no digit is lost where the entries
    are large beside their spread.
    """
    whole = [round(s / n) for s in sums]
    rest = [(s - n * w) / n for s, w in zip(sums, whole)]

    def rows(vectors: pa.Array) -> np.ndarray:
        entries = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), len(sums))
        return (entries - np.array(whole)).astype(float) - np.array(rest)

    return rows


def covariance(vectors: DataFrame, n: int, sums: list, axes: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the column ``vector``, or of its projections on ``axes``.

    Every task sums its own products, and Spark adds these up per entry of the matrix,
    whose size the vectors' length bounds.
    """
    size = len(sums) if axes is None else axes.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = centred(n, sums), np.zeros((size, size))
        for batch in batches:
            part = rows(batch["vector"])
            part = part if axes is None else part @ axes
            total += part.T @ part
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, total)], ["i", "j", "part"])

    sums_of = vectors.select("vector").mapInArrow(products, "i bigint, j bigint, part double").groupBy("i", "j")
    out = np.zeros((size, size))
    for i, j, total in sums_of.agg(F.sum("part")).collect():
        out[i, j] = total / n
    return out


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors of a symmetric matrix."""
    scale = np.abs(matrix).max() or 1.0
    a = matrix.astype(np.longdouble) / scale
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    for _ in range(CORRECTIONS):
        skew = np.eye(len(a)) - x.T @ x
        found = x.T @ (a @ x)
        found = (found + found.T) / 2
        values = np.diag(found) / (1 - np.diag(skew))
        # Eigenvalues closer than this cannot be told apart, or not yet.
        off = np.linalg.norm(found - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(skew)
        close = max(2 * off, EPS)
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > close
        step = np.where(apart, (found + values[None, :] * skew) / np.where(apart, gaps, 1), skew / 2)
        x = x + x @ step
        # The error left is the square of this step.
        right = np.abs(step).max() < np.sqrt(EPS) / 16
        for cluster in np.split(np.arange(len(a)), np.flatnonzero(-np.diff(values) > close) + 1):
            # Less their middle, close eigenvalues fill the whole range of precision.
            if len(cluster) == 1:
                continue
            own = x[:, cluster]
            inner = own.T @ (a @ own - values[cluster].mean() * own)
            if np.abs(inner).max() > EPS:
                right = False
                x[:, cluster] = own @ np.linalg.eigh(((inner + inner.T) / 2).astype(float))[1][:, ::-1]
        if right:
            break
    values = np.diag(x.T @ (a @ x)) * scale
    order = np.argsort(-values)
    return values[order].astype(float), x[:, order].astype(float)


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening:
    """The whitening transform of the distinct vectors in ``column``.

    Vectors are arrays of whole numbers or doubles.  Those that are null or hold a null
    or an infinite entry take no part, nor do those of another length than most.  Directions
    without variance give no component, so that few or equal vectors, or none, have
    fewer components or none.
    """
    fit = stage(vectors.filter(usable(column)).select(F.col(column).alias("vector")).distinct(), "distinct-vectors")
    lengths = fit.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    length, n = lengths.first() or (0, 0)
    fit = fit.filter(F.size("vector") == length)
    entries = fit.select(F.posexplode("vector").alias("at", "entry")).groupBy("at").agg(F.sum("entry"))
    sums = [total for _, total in sorted(entries.collect())]
    if not sums:
        return Whitening(n, [], np.zeros((0, 0)), [], 0.0)
    matrix = covariance(fit, n, sums)
    values, directions = eigenvectors(matrix)
    kept = min(components, int((values > NO_VARIANCE * matrix.trace()).sum()))
    axes = directions[:, :kept] / np.sqrt(values[:kept])
    error = np.abs(covariance(fit, n, sums, axes) - np.eye(kept)).max(initial=0.0)
    return Whitening(n, sums, axes, (values[:kept] / matrix.trace()).tolist(), float(error))


def whitened(column: str, fitted: Whitening) -> Column:
    """The components of each vector under ``fitted``; null for one that cannot take part."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rows = centred(fitted.n, fitted.sums)
        for vectors in batches:
            there = vectors.drop_null()
            values = rows(there) @ fitted.axes
            sizes = np.where(vectors.is_valid().to_numpy(zero_copy_only=False), fitted.axes.shape[1], 0)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            mask = vectors.is_null()
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()), mask=mask)

    fits = usable(column) & (F.size(column) == len(fitted.sums))
    return F.arrow_udf(apply, returnType="array<double>")(F.when(fits, F.col(column)))
