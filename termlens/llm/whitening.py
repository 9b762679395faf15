"""Whitening of embeddings by shifted CholeskyQR.

The distinct vectors are centred and orthogonalised: a pass over them gathers
their Gram matrix, whose Cholesky factor is divided out by a triangular solve
in the next pass. The first factors are shifted, so that nearly dependent
dimensions don't stop the factorisation; further passes make up for the
shift. The product of all factors is the R of a QR decomposition, and its
singular values and vectors are the components. Unlike an eigendecomposition of
the covariance, this doesn't square the condition number.

Only sums of the size of the Gram matrix, dimensions times dimensions, leave a
task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termlens.llm.storage import written

#: Vectors handled at once.
SLICE = 2048
#: Passes after which the rows count as orthogonal; three or four are usual.
MOST_PASSES = 10
#: Components of a smaller share of the largest variance are rounding noise.
LEAST_VARIANCE = 1e-20


@dataclass(frozen=True)
class Whitening:
    """Mean, components and variances of ``n`` distinct vectors.

    ``sums`` are the sums of each dimension, exact for whole numbers. The mean
    is ``whole + rest``. ``axes`` has a component in each column, by falling
    ``variances``, of which ``total`` is the sum over all dimensions.
    ``identity_error`` is the largest entry of the difference between the
    covariance of the whitened vectors and the identity.
    """

    n: int
    sums: np.ndarray
    whole: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole).astype(np.float64) - self.rest

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.axes / np.sqrt(self.variances))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum, over all slices of the column ``v``, of the array that ``part`` makes of a slice."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                own = part(_matrix(batch.column("v").slice(at, SLICE)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

    sums = vectors.select("v").mapInArrow(run, f"at bigint, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    return sums.column("value").to_numpy()[np.argsort(sums.column("at").to_numpy())]


def _solved(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """X with X @ upper = rows, by substitution."""
    out = np.empty_like(rows)
    for j in range(len(upper)):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """The first ``components`` principal components of the distinct vectors in column ``v``.

    ``v`` is an array of longs or doubles without nulls, of one length. Repeated
    vectors count once. Fewer components come back if the vectors vary in fewer
    directions, none if all are equal. Without vectors, or without dimensions,
    there is no model. Further columns are ignored.
    """
    fit_list = written(vectors.select("v").distinct(), "distinct-vectors")
    n = fit_list.count()
    kind = fit_list.schema["v"].dataType.elementType.simpleString()
    sums = _total(fit_list, lambda x: x.sum(axis=0), kind) if n else np.zeros(0)
    if not len(sums):
        return None
    whole = np.floor_divide(sums, n)
    mean = Whitening(n, sums, whole, (sums - n * whole) / n, np.zeros((len(sums), 0)), np.zeros(0), 0.0)

    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        rows = mean.centred(x)
        for factor in factors:
            rows = _solved(rows, factor)
        return rows.T @ rows

    size, tiny = len(sums), np.finfo(np.float64).eps
    while True:
        found = _total(fit_list, gram).reshape(size, size)
        spread, directions = np.linalg.eigh(found)
        if not spread[-1] > 0:
            return mean
        orthogonal = (np.abs(spread - 1) < 1e-10) | (np.abs(spread) < tiny)
        if factors and orthogonal.all() or len(factors) == MOST_PASSES:
            break
        shift = 11 * size * (size + 1) * tiny * spread[-1] if spread[0] < 1e-8 * spread[-1] or not factors else 0.0
        factors.append(np.linalg.cholesky(found + shift * np.eye(size)).T)
    upper = np.sqrt(np.maximum(spread, 0))[:, None] * directions.T  # what is left to be divided out
    for factor in reversed(factors):
        upper = upper @ factor
    _, lengths, axes = np.linalg.svd(upper)
    variances = lengths ** 2 / n
    kept = min(components, int((variances > LEAST_VARIANCE * variances[0]).sum()))
    model = Whitening(n, sums, whole, mean.rest, axes[:kept].T, variances[:kept], float(variances.sum()))
    covariance = _total(fit_list, lambda x: (w := model.apply(x)).T @ w).reshape(kept, kept) / n
    return Whitening(**vars(model) | {"identity_error": float(np.abs(covariance - np.eye(kept)).max())})


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``: the coordinates of ``v`` along the components, each of variance one.

    A column of that name is replaced; all others are kept.
    """
    kept = [c for c in vectors.columns if c != "whitened"]
    out = vectors.select(*kept).schema.add("whitened", T.ArrayType(T.DoubleType()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                own = model.apply(_matrix(part.column("v")))
                lists = np.arange(len(own) + 1, dtype=np.int32) * own.shape[1]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(pa.array(lists), pa.array(own.ravel()))], names=out.names)

    return vectors.select(*kept).mapInArrow(run, out)
