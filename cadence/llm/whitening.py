"""Whitening of vectors with the leading eigenvectors of their covariance.

The eigenvectors come from Chebyshev-filtered subspace iteration.  A block ``Q`` of trial vectors,
somewhat wider than the number of components, is multiplied by a polynomial of the covariance:
its recurrence needs one pass over the centred rows per degree (the sum of ``x (x Q)``), stays
small on the unwanted part of the spectrum and grows steeply above it.  QR and a Rayleigh-Ritz step
then give eigenvalue estimates.  This repeats until the residual of every wanted eigenvector
certifies it.  Only sums of the size of ``Q`` reach the driver, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import matrix, rows
from cadence.llm.components import stored

DEGREE = 16
PROBES = 6
TOLERANCE = 1e-12
ITERATIONS = 60


class _Centred:
    """Stored whole-number vectors, centred exactly: ``n * x - sum``, before any rounding."""

    def __init__(self, vectors: DataFrame):
        self.vectors = vectors
        size = vectors.agg(F.count("*").alias("n"), F.max(F.size("x")).alias("width")).first()
        self.n, self.width = size["n"], size["width"] or 0
        width = self.width
        self.sums = self._total(lambda x: matrix(x, width).sum(0), (width,), "long") if width else np.zeros(0, np.int64)

    def _total(self, of_batch: Callable, shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
        """The sum over all rows of an array that ``of_batch`` makes of each batch."""
        def part(batches):
            total = sum((of_batch(b.column(0)) for b in batches if len(b)), np.zeros(shape, np.int64 if kind == "long" else float))
            yield rows(cell=np.arange(total.size), value=total.ravel())

        cells = self.vectors.select("x").mapInArrow(part, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value")).collect()
        out = np.zeros(int(np.prod(shape)), np.int64 if kind == "long" else float)
        for cell, value in cells:
            out[cell] = value
        return out.reshape(shape)

    def differences(self) -> Callable:
        """A function from a column of vectors to ``n * x - sum``, in whole numbers."""
        n, width, sums = self.n, self.width, self.sums
        return lambda column: matrix(column, width) * n - sums

    def times(self, block: np.ndarray) -> np.ndarray:
        """The covariance (divisor ``n``) times a block of vectors, in one pass over the rows."""
        n, centre = self.n, self.differences()

        def product(column):
            x = centre(column) / n
            return x.T @ (x @ block)

        return self._total(product, block.shape) / n

    def variance(self) -> float:
        """The covariance's trace."""
        n, centre = self.n, self.differences()
        return float(self._total(lambda column: np.array([((centre(column) / n) ** 2).sum()]), (1,))[0]) / n

    def moments(self, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean and covariance of the rows projected on ``axes``."""
        n, centre = self.n, self.differences()

        def both(column):
            y = (centre(column) / n) @ axes
            return np.vstack([y.sum(0), y.T @ y])

        total = self._total(both, (axes.shape[1] + 1, axes.shape[1])) / n
        return total[0], total[1:] - np.outer(total[0], total[0])


def _least_eigenvalue(data: _Centred, start: np.ndarray) -> float:
    """A lower bound of the spectrum, from a few Lanczos steps and their last residual."""
    q, before, beta, diagonal, off = start / np.linalg.norm(start), np.zeros_like(start), 0.0, [], []
    for _ in range(min(PROBES, data.width)):
        w = data.times(q[:, None])[:, 0] - beta * before
        diagonal.append(float(w @ q))
        w -= diagonal[-1] * q
        beta = float(np.linalg.norm(w))
        off.append(beta)
        if beta <= 1e-12 * max(diagonal):
            break
        before, q = q, w / beta
    ritz = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(off[:-1], 1) + np.diag(off[:-1], -1))
    return max(0.0, float(ritz[0]) - off[-1])


def leading_eigenvectors(data: _Centred, components: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors (as columns), certified by residuals.

    There are fewer than ``components`` if the rows span fewer dimensions.
    """
    block = min(data.width, components + max(8, components // 2))
    random = np.random.default_rng(seed)
    low = _least_eigenvalue(data, random.standard_normal(data.width))
    basis = np.linalg.qr(random.standard_normal((data.width, block)))[0]
    best = np.inf
    for _ in range(ITERATIONS):
        image = data.times(basis)
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        wanted = np.flatnonzero(values[:components] > 1e-12 * max(values[0], 0.0))
        worst = np.linalg.norm(image[:, wanted] - basis[:, wanted] * values[wanted], axis=0).max(initial=0.0)
        # rounding in the sums sets a floor: stop there too, if it is far below what single precision could tell
        if worst <= TOLERANCE * values[0] or not len(wanted) or best <= 1e-10 * values[0] and worst > best / 2:
            return values[wanted], basis[:, wanted]
        best = min(best, worst)
        cut = max(float(values[-1]), low + 1e-6 * values[0])
        centre, half = (cut + low) / 2, (cut - low) / 2
        scale = half / (values[0] - centre)  # keeps the largest eigenvalue's factor near one
        before, now, factor = basis, (image - centre * basis) * (scale / half), scale
        # as many degrees as the last wanted eigenvector needs at the rate at which it now outgrows the rest
        rate = float(np.arccosh(max((values[wanted[-1]] - centre) / half, 1.0)))
        degree = int(np.clip(np.log(worst / values[0] / TOLERANCE) / max(rate, 1e-9) + 1, 2, DEGREE))
        for _ in range(degree - 1):
            following = 1 / (2 / scale - factor)
            before, now = now, (data.times(now) - centre * now) * (2 * following / half) - factor * following * before
            factor = following
        basis = np.linalg.qr(now)[0]
    raise ArithmeticError(f"eigenvectors not certified after {ITERATIONS} iterations: residual {worst}")


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project centred vectors of whole numbers on their leading eigenvectors, each scaled to variance one.

    Returns a row per vector and component: the id, ``component`` (from 1, by falling eigenvalue),
    ``n`` (vectors that took part), ``deviation`` (the exact sum of ``(n * x - sum)**2`` over the
    dimensions), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of all ``whitened`` values is from the identity, at
    most).  Vectors that are null or hold a null are left out; a shorter vector counts as filled up
    with zeros.  Ids may repeat or be null: every row is projected.  Dimensions without variance
    have no component, so a single vector, or equal ones, give no rows.  ``n * x`` must fit in 64 bits.
    """
    spark = vectors.sparkSession
    x = F.col(vector_col)
    kept = vectors.where(x.isNotNull() & F.forall(x, lambda c: c.isNotNull())).select(
        F.col(id_col).alias("id"), x.cast("array<long>").alias("x"))
    kept = stored(kept, spark, "vectors")
    data = _Centred(kept)
    made = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    schema = f"`{id_col}` {kept.schema['id'].dataType.simpleString()}, {made}"
    values, axes = leading_eigenvectors(data, components) if data.width else (np.zeros(0), None)
    if not len(values):
        return spark.createDataFrame([], schema)
    axes = axes / np.sqrt(values)
    error = float(np.abs(data.moments(axes)[1] - np.eye(len(values))).max(initial=0.0))
    explained = (values / data.variance()).tolist()
    n, centre = data.n, data.differences()

    def project(batches):
        for batch in batches:
            apart = centre(batch.column(1))
            most = int(np.abs(apart).max(initial=0))
            if most * most * apart.shape[1] < 1 << 63:
                deviation = pa.array((apart * apart).sum(1)).cast(pa.decimal128(38, 0))
            else:
                deviation = pa.array([Decimal(x) for x in (apart.astype(object) ** 2).sum(1)], pa.decimal128(38, 0))
            projected = (apart / n) @ axes
            ends = np.arange(len(batch) + 1, dtype=np.int32) * projected.shape[1]
            yield rows(id=batch.column(0), deviation=deviation, whitened=pa.ListArray.from_arrays(ends, projected.ravel()))

    id_type = kept.schema["id"].dataType.simpleString()
    return (kept.mapInArrow(project, f"id {id_type}, deviation decimal(38,0), whitened array<double>")
            .select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.element_at(F.lit(explained), F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error")))
