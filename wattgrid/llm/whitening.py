"""Whitening of embeddings by spectral divide and conquer.

The covariance is summed up on the executors.  Its spectrum is split on the
driver, where it is a matrix as wide as a vector: the polar factor of the
shifted matrix, found by dynamically weighted Halley steps, projects onto the
components above the shift, and both invariant subspaces are split again.  The
few leading components then go to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.sources.store import materialize

COMPONENTS = 16
STEPS = 64                  # whole steps to a unit of an entry
ORIGIN = 1_000_000
PARTIALS = 16               # partial sums that reach the driver


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal factor of a symmetric matrix, by QR-based weighted Halley steps."""
    size = len(a)
    x, low = a / np.linalg.norm(a), 1e-15
    for _ in range(30):
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        root = np.sqrt(1 + d)
        p = root + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * root))
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(size)]))
        after = q / r * x + (p - q / r) / np.sqrt(r) * basis[:size] @ basis[size:].T
        after = (after + after.T) / 2
        low = min(1.0, low * (p + q * low ** 2) / (1 + r * low ** 2))
        done = np.linalg.norm(after - x) < 1e-14 * size
        x = after
        if done:
            break
    return x


def split_spectrum(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors (columns) of a symmetric matrix."""
    size, scale = len(a), np.linalg.norm(a)
    if size == 1 or np.linalg.norm(a - np.diag(np.diag(a))) <= 1e-15 * scale:
        return np.diag(a).copy(), np.eye(size)
    best = None
    # A shift close to an eigenvalue leaves no clean projector; then the next one is tried.
    for shift in [np.median(np.diag(a)), np.trace(a) / size, *np.quantile(np.diag(a), [0.3, 0.7, 0.15, 0.85])]:
        projector = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < size:
            continue
        start = projector @ np.random.default_rng(0).standard_normal((size, rank))
        basis, _ = np.linalg.qr(projector @ np.linalg.qr(start)[0], mode="complete")
        turned = basis.T @ a @ basis
        left = np.linalg.norm(turned[rank:, :rank])
        if best is None or left < best[0]:
            best = left, rank, basis, turned
        if left <= 1e-13 * scale:
            break
    if best is None:  # all eigenvalues are equal within rounding
        return np.diag(a).copy(), np.eye(size)
    _, rank, basis, turned = best
    parts = [split_spectrum((part + part.T) / 2) for part in (turned[:rank, :rank], turned[rank:, rank:])]
    vectors = np.hstack([basis[:, :rank] @ parts[0][1], basis[:, rank:] @ parts[1][1]])
    return np.concatenate([parts[0][0], parts[1][0]]), vectors


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum_rows(rows: DataFrame, width: int, kind: str, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``of(x)``, an array of ``width`` numbers, over all batches of ``x``.

    Tasks send one partial sum each; 16 tasks add these up for the driver.
    """
    dtype = {"long": np.int64, "double": np.float64}[kind]

    def add(value: Callable[[pa.RecordBatch], np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(width, dtype)
            for batch in batches:
                if batch.num_rows:
                    total += value(batch)
            yield pa.record_batch({"total": pa.array([total.tolist()], pa.list_(pa.from_numpy_dtype(dtype)))})
        return run

    schema = f"total array<{kind}>"
    partial = rows.select("x").mapInArrow(add(lambda batch: of(_matrix(batch.column("x")))), schema)
    found = partial.repartition(PARTIALS).mapInArrow(
        add(lambda batch: _matrix(batch.column("total")).sum(axis=0)), schema).collect()
    return np.sum([np.array(r["total"], dtype) for r in found], axis=0, dtype=dtype)


@dataclass(frozen=True)
class Whitening:
    """What was fitted: rows, sums and leading components of the fit list."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    scaled: np.ndarray          # components over their deviations, as columns
    identity_error: float


def whole_steps(vectors: DataFrame) -> DataFrame:
    """The usable rows of ``vectors`` with their entries as whole steps ``x``.

    Left out are null and empty vectors and those with a null or non-finite
    entry.
    """
    number = F.transform("embedding", lambda v: v.cast("double"))
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(usable & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(number, lambda v: F.floor(v * STEPS) + ORIGIN).alias("x"))


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct ``x`` once; None where there are no rows."""
    fit = materialize(rows.select("x").distinct(), "fit-list")
    n, width = fit.count(), fit.select(F.size("x").alias("d")).first()
    if width is None:
        return None
    width = width["d"]
    sums = _sum_rows(fit, width, "long", lambda x: x.sum(axis=0))
    centre = sums / n

    def products(turn: np.ndarray) -> np.ndarray:
        def of(x: np.ndarray) -> np.ndarray:
            turned = (x - centre) @ turn
            return (turned.T @ turned).ravel()
        size = turn.shape[1]
        return _sum_rows(fit, size * size, "double", of).reshape(size, size) / n

    covariance = products(np.eye(width))
    values, vectors = split_spectrum(covariance)
    order = np.argsort(-values, kind="stable")
    # Directions without variance cannot be scaled to one.
    order = [i for i in order if values[i] > 1e-12 * max(values.max(), 0)][:components]
    scaled = vectors[:, order] / np.sqrt(values[order])
    error = np.abs(products(scaled) - np.eye(len(order))).max() if order else 0.0
    return Whitening(n, sums, values[order], values[order] / np.trace(covariance), scaled, float(error))


def _whiten(fitted: Whitening):
    count = len(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            white = (x - fitted.sums / fitted.n) @ fitted.scaled
            apart = fitted.n * x - fitted.sums
            size = (apart.astype(np.float64) ** 2).sum(axis=1)
            deviation = pa.array((apart ** 2).sum(axis=1), mask=size > 9.2e18)
            each = pa.array(np.repeat(np.arange(batch.num_rows), count))
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").take(each),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                "deviation": deviation.take(each), "whitened": pa.array(white.ravel()),
                "explained": pa.array(np.tile(fitted.explained, batch.num_rows))})
    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Coordinates of every usable vector on the leading whitened components.

    Returns a row for each vector and component: ``vec_id``, ``component``
    (from 1, by falling variance), ``n`` (distinct vectors fitted on),
    ``deviation`` (exact squared distance from the mean, times n squared, in
    whole steps; null beyond 64 bits), ``whitened``, ``explained`` (share of
    the whole variance) and ``identity_error`` (how far the whitened covariance
    is from the identity).

    Defined results: rows without a usable vector are left out, repeated rows
    are whitened each, and an empty table or one whose vectors are all alike
    gives an empty result.  All vectors must have the same length.
    """
    rows = whole_steps(vectors)
    fitted = fit_whitening(rows, components)
    schema = "vec_id long, component int, deviation long, whitened double, explained double"
    if fitted is None or not len(fitted.variances):
        found, n, error = vectors.sparkSession.createDataFrame([], schema), 0, 0.0
    else:
        found, n, error = rows.mapInArrow(_whiten(fitted), schema), fitted.n, fitted.identity_error
    return found.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
                        F.lit(error).alias("identity_error"))
