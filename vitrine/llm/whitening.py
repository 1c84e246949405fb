"""Whitening of vectors: their principal components, each scaled to variance 1.

The leading eigenvectors of the covariance V come from subspace iteration.  A
block of vectors Q is multiplied by V without forming V: every task computes
its rows' share of Xᵀ(XQ), with X centred first, and Spark adds the shares up.
Each round applies a Chebyshev polynomial of V to Q, by the three-term
recurrence, one such pass per degree.  The polynomial stays small on the
eigenvalues that are not wanted and grows fast above them.  QR and
Rayleigh-Ritz then give the block's best eigenvectors.  The rounds end once the
residuals certify the wanted ones.

To know where the unwanted eigenvalues end below, a Lanczos vector goes along
in the passes of the first round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.config import written

BLOCK_BYTES = 1 << 22
# A residual this small against the largest eigenvalue is what double precision gives.
CERTIFIED = 1e-13
ACCEPTED = 1e-10


@dataclass
class Whitening:
    """What ``fit`` learned: the number of vectors, their sums, and the components by falling variance."""

    n: int
    sums: list[int] | list[float]
    components: np.ndarray  # one column each, of length 1
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows of ``vectors`` whose vector is whole: not NULL or empty, without NULL, NaN or infinite entries.

    Vectors of another length than most others have no place in a common
    covariance and go too (of equally frequent lengths, the smallest counts).
    """
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = vectors.where(finite & (F.size(column) > 0))
    sizes = whole.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return whole.where(F.size(column) == (sizes["size"] if sizes else 0))


def _in_blocks(vectors: DataFrame, column: str) -> DataFrame:
    """The vectors as blocks of doubles, written once, so that a pass reads plain bytes."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
                step = max(1, BLOCK_BYTES // (8 * rows.shape[1]))
                blocks = [rows[at:at + step] for at in range(0, len(rows), step)]
                yield pa.record_batch({"rows": [len(b) for b in blocks],
                                       "block": pa.array([b.tobytes() for b in blocks], pa.binary())})

    doubles = vectors.select(F.col(column).cast("array<double>").alias("x"))
    return written(doubles.mapInArrow(of_batches, "rows long, block binary"), "vector-blocks")


def _added_up(blocks: DataFrame, share: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``share(rows)`` over all blocks; each task adds up its own before Spark adds up the tasks'."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for n, block in zip(batch.column("rows").to_pylist(), batch.column("block")):
                total += share(np.frombuffer(block.as_buffer(), np.float64).reshape(n, -1))
        yield pa.record_batch({"at": np.arange(total.size), "value": total.ravel()})

    sums = (blocks.mapInArrow(of_batches, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
            .toPandas())
    out = np.zeros(int(np.prod(shape)))
    out[sums["at"]] = sums["value"]
    return out.reshape(shape)


def _covariance_times(blocks: DataFrame, mean: np.ndarray, n: int, q: np.ndarray) -> np.ndarray:
    """V q in one pass over the vectors."""
    def share(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ (centred @ q)

    return _added_up(blocks, share, q.shape) / n


def _rayleigh_ritz(q: np.ndarray, vq: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ritz values (falling), their vectors and V times those, within the span of the orthonormal ``q``."""
    small = q.T @ vq
    values, turn = np.linalg.eigh((small + small.T) / 2)
    turn = turn[:, ::-1]
    return values[::-1], q @ turn, vq @ turn


class Lanczos:
    """Estimates where a spectrum begins, from the products of one vector after another."""

    def __init__(self, start: np.ndarray):
        self.before, self.vector = np.zeros_like(start), start / np.linalg.norm(start)
        self.diagonal: list[float] = []
        self.beside: list[float] = [0.0]

    def step(self, product: np.ndarray) -> None:
        """Take the matrix times ``vector`` and move on to the next vector."""
        self.diagonal.append(float(np.vdot(self.vector, product)))
        rest = product - self.diagonal[-1] * self.vector - self.beside[-1] * self.before
        self.beside.append(float(np.linalg.norm(rest)))
        self.before, self.vector = self.vector, rest / max(self.beside[-1], 1e-300)

    def lowest(self) -> float:
        """The smallest Ritz value less its residual; 0 at least."""
        if not self.diagonal:
            return 0.0
        inner = self.beside[1:-1]
        values, vectors = np.linalg.eigh(np.diag(self.diagonal) + np.diag(inner, 1) + np.diag(inner, -1))
        return max(0.0, values[0] - self.beside[-1] * abs(vectors[-1, 0]))


def _components(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, block: int,
                degree: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their vectors of the matrix that ``times`` multiplies by."""
    rnd = np.random.default_rng(7)
    q = np.linalg.qr(rnd.standard_normal((size, min(size, block))))[0]
    beside, low, best = Lanczos(rnd.standard_normal((size, 1))), 0.0, np.inf
    vq = times(q)
    while True:
        values, q, vq = _rayleigh_ritz(q, vq)
        residual = np.linalg.norm(vq[:, :wanted] - q[:, :wanted] * values[:wanted], axis=0).max()
        stalled = residual > best / 2
        if residual <= CERTIFIED * values[0] or (stalled and best <= ACCEPTED * values[0]):
            return values[:wanted], q[:, :wanted]
        best = min(best, residual)
        if stalled:  # eigenvalues too close to the wanted ones fill the block: make room for all of them
            q = np.linalg.qr(np.hstack([q, rnd.standard_normal((size, min(size, 2 * q.shape[1]) - q.shape[1]))]))[0]
            vq, best = times(q), np.inf
            continue
        # The unwanted eigenvalues, from low to high, are mapped to [-1, 1].  The polynomials are scaled to be 1
        # at the largest eigenvalue, so that they do not overflow.
        centre, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-12 * values[0])
        first = scale = half / (values[0] - centre)
        before, now = q, (vq - centre * q) * (scale / half)
        for _ in range(degree - 1):
            if low:
                product = times(now)
            else:
                both = times(np.hstack([now, beside.vector]))
                product = both[:, :-1]
                beside.step(both[:, -1:])
            following = 1 / (2 / first - scale)
            before, now = now, (product - centre * now) * (2 * following / half) - before * (scale * following)
            scale = following
        low = low or beside.lowest()
        q = np.linalg.qr(now)[0]
        vq = times(q)


def fit(vectors: DataFrame, column: str = "vector", components: int = 8, block: int = 40,
        degree: int = 4) -> Whitening:
    """Learn the whitening of all ``usable`` vectors of ``vectors``.

    Components without variance cannot be scaled to 1 and are left out, so
    there can be fewer than asked for; a table without usable vectors gives
    none.  ``block`` vectors are iterated together, more than are wanted, since
    the components come the faster the further the others lie below them.
    """
    whole = usable(vectors, column)
    places = whole.select(F.posexplode(column).alias("at", "value"))
    totals = places.groupBy("at").agg(F.sum("value").alias("sum"), F.count("value").alias("n")).orderBy("at").collect()
    if not totals:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    n, sums = totals[0]["n"], [row["sum"] for row in totals]
    mean = np.array([s / n for s in sums])
    blocks = _in_blocks(whole, column)
    total = float(_added_up(blocks, lambda x: np.array([((x - mean) ** 2).sum()]), (1,))[0]) / n
    if not total:
        return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    values, found = _components(lambda q: _covariance_times(blocks, mean, n, q), len(sums),
                                min(components, len(sums)), block, degree)
    real = values > 1e-12 * values[0]
    return Whitening(n, sums, found[:, real], values[real], total)


def whiten(vectors: DataFrame, model: Whitening, column: str = "vector", into: str = "whitened") -> DataFrame:
    """``vectors`` with an array of their whitened components in ``into``; NULL where the vector is not usable."""
    scaled = model.components / np.sqrt(model.variances)
    mean, size = model.mean if model.n else np.zeros(0), len(model.sums)

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(into)
            rows = np.array([len(v) == size if v.is_valid else False for v in x], bool)
            whole = x.filter(pa.array(rows))
            w = (whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), size) - mean) @ scaled
            ends = np.append(0, np.cumsum(np.where(rows, w.shape[1], 0))).astype(np.int32)
            out = pa.ListArray.from_arrays(pa.array(ends), pa.array(w.ravel()), mask=pa.array(~rows))
            columns = {name: batch.column(name) for name in batch.schema.names if name != into}
            yield pa.record_batch({**columns, into: out})

    finite = F.forall(column, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.select(*[c for c in vectors.columns if c != into],
                          F.when(finite, F.col(column).cast("array<double>")).alias(into))
    return rows.mapInArrow(of_batches, rows.schema)


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity (0.0 without vectors)."""
    rows = whitened.select(column).where(F.col(column).isNotNull() & (F.size(column) > 0))

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                w = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                w = np.hstack([w, np.ones((len(w), 1))])
                total = w.T @ w + (0 if total is None else total)
        if total is not None:
            yield pa.record_batch({"at": np.arange(total.size), "value": total.ravel()})

    sums = (rows.mapInArrow(of_batches, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
            .orderBy("at").toPandas()["value"].to_numpy())
    if not sums.size:
        return 0.0
    side = int(np.sqrt(sums.size))
    products = sums.reshape(side, side)
    # Whitened vectors are centred already; what is left of their mean is rounding.
    mean = products[:-1, -1] / products[-1, -1]
    covariance = products[:-1, :-1] / products[-1, -1] - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(side - 1)).max())
