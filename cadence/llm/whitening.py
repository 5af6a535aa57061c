"""Whitening of embeddings along their widest directions.

The directions are the leading eigenvectors of the covariance V of all distinct vectors,
found by Chebyshev-filtered subspace iteration.  V is never formed: a pass over the stored
vectors gives V Q for a thin block Q, as the sum over partitions of X'(X Q) with centred X.
A polynomial in V, built from such passes by a three-term recurrence, damps everything below
the block's smallest variance; an orthogonal basis and a Rayleigh-Ritz step follow.  The result
is certified when every direction fits its variance and fresh random vectors find none wider.

Vectors lie on a grid of whole numbers, so their sums are exact in whatever order tasks end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.stored import stored

#: Largest residual of a direction, against the greatest variance.
_PRECISION = 1e-12
#: Directions with less than this share of the greatest variance count as flat.
_FLAT = 1e-9
_ROUNDS = 200


@dataclass(frozen=True)
class Whitening:
    """``directions`` has one column per component; ``sums`` are those of the ``n`` distinct vectors."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def on_grid(vector: Column, steps: int = 64, shift: int = 1_000_000) -> Column:
    """A vector as whole numbers: entries rounded down to ``1 / steps``; null if any entry is null or not finite."""
    entry = lambda c: c.cast("double")
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(entry(c)) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(steps * entry(c)) + F.lit(shift).cast("long")))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over all rows, entry by entry; only the sum reaches the driver."""
    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                more = part(_matrix(batch)).ravel()
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_pydict({"entry": np.arange(len(total)), "value": total})

    sums = rows.mapInArrow(in_task, f"entry long, value {kind}").groupBy("entry").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("entry")["value"].to_numpy()


def _damp(times: Callable, block: np.ndarray, degree: int, cut: float, top: float) -> np.ndarray:
    """Apply a Chebyshev polynomial of the covariance that stays small on variances up to ``cut``."""
    half = cut / 2
    if half <= _FLAT * top:
        return times(block)
    scale = half / (top - half)
    further = 2 / scale
    before, now = block, (times(block) - half * block) * (scale / half)
    for _ in range(degree - 1):
        next_scale = 1 / (further - scale)
        before, now = now, (times(now) - half * now) * (2 * next_scale / half) - scale * next_scale * before
        scale = next_scale
    return now


def _widest(times: Callable, dimensions: int, components: int, degree: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances and directions of the leading ``components``, the widest first."""
    random = np.random.default_rng(seed)
    width = min(dimensions, 2 * components + 4)
    basis = lambda block: np.linalg.qr(block)[0]
    block, confirmed = basis(random.standard_normal((dimensions, width))), None
    for _ in range(_ROUNDS):
        image = times(block)
        inner = block.T @ image
        variances, turn = np.linalg.eigh((inner + inner.T) / 2)
        variances, turn = np.maximum(variances[::-1], 0), turn[:, ::-1]
        block, image = block @ turn, image @ turn
        found, top = variances[:components], variances[0]
        misfit = np.linalg.norm(image - block * variances, axis=0)[:components]
        settled = np.all(misfit <= _PRECISION * top)
        if width == dimensions or top == 0 or (
                settled and confirmed is not None and np.allclose(found, confirmed, rtol=0, atol=1e3 * _PRECISION * top)):
            return found, block[:, :components]
        cut = variances[-1]
        if settled:  # look for anything missed, with new vectors beside the directions found
            confirmed = found
            block[:, components:] = random.standard_normal((dimensions, width - components))
            block = basis(block)
        block = basis(_damp(times, block, degree, cut, top))
    raise RuntimeError(f"the leading directions did not settle in {_ROUNDS} rounds")


def fit_whitening(vectors: DataFrame, components: int = 16, degree: int = 10, seed: int = 7) -> Whitening | None:
    """Fit on the distinct vectors in column ``x`` (arrays of whole numbers); None if there are none.

    Each vector counts once, however often it is repeated.  Null vectors are left out, and so are
    those of another length than most (of equally common lengths, the greatest counts).  There are
    fewer components than asked for where the vectors vary in fewer directions.  The vectors are
    written once to the shared folder and read by every pass; a task holds one batch of them.
    """
    lengths = vectors.where("size(x) > 0").groupBy(F.size("x").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if usual is None:
        return None
    rows = stored(vectors.where(F.size("x") == usual["length"]).select("x").distinct(), "whitening-vectors")
    sums = _total(rows, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    sums, n = sums[:-1], int(sums[-1])
    centred = _centred(sums, n)
    times = lambda block: _total(rows, lambda x: (c := centred(x)).T @ (c @ block)).reshape(block.shape) / n
    total_variance = float(_total(rows, lambda x: np.square(centred(x)).sum(keepdims=True))[0]) / n
    variances, directions = _widest(times, len(sums), min(components, len(sums)), degree, seed)
    wide = variances > _FLAT * variances[0]
    variances, directions = variances[wide], directions[:, wide]
    error = 0.0
    if len(variances):
        scaled = directions / np.sqrt(variances)
        covariance = _total(rows, lambda x: (w := centred(x) @ scaled).T @ w).reshape(2 * [len(variances)]) / n
        error = float(np.abs(covariance - np.eye(len(variances))).max())
    return Whitening(n, sums, directions, variances, total_variance, error)


def _centred(sums: np.ndarray, n: int) -> Callable[[np.ndarray], np.ndarray]:
    """Subtracts the mean, first its whole part, so that no digits are lost."""
    whole, rest = sums // n, (sums % n) / n
    return lambda x: (x - whole).astype(np.float64) - rest


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``vec_id``, ``x`` and ``whitened`` for each row of ``vectors`` that has a vector of the fitted length.

    ``whitened`` holds one number per component, with mean 0 and variance 1 over the fitted vectors.
    """
    centred, scaled = _centred(fit.sums, fit.n), fit.directions / np.sqrt(fit.variances)
    components = scaled.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = centred(_matrix(batch)) @ scaled
                ends = np.arange(batch.num_rows + 1, dtype=np.int32) * components
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id"), "x": batch.column("x"),
                    "whitened": pa.ListArray.from_arrays(ends, values.ravel())})

    return (vectors.where(F.size("x") == len(fit.sums)).select(F.col("vec_id").cast("long").alias("vec_id"), "x")
            .mapInArrow(project, "vec_id long, x array<long>, whitened array<double>"))
