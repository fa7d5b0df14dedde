"""Whiten embeddings along their strongest directions.

Embeddings usually share a few strong directions that drown all others in a
dot product. Whitening projects the centred vectors on the eigenvectors of their
covariance and scales each projection to unit variance.

The eigenvectors come from a Chebyshev-filtered subspace iteration. The
covariance matrix is never formed: a block of directions Q is multiplied by it in
passes over the stored vectors, each task summing Xc'(Xc Q) over its own. A
polynomial of such products damps everything below the block's smallest
eigenvalue, so the block turns towards the strongest directions; QR and a
Rayleigh-Ritz step then read eigenvectors from it. This repeats until what is left
over, V q - e q, certifies every direction.

Vectors are put on a grid first, so equal ones are recognised and sums are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import stored_table

STEPS, OFFSET = 64, 1_000_000  # the grid: floor(entry * STEPS) + OFFSET
LARGEST = float(1 << 30)  # larger entries count as infinite, as their sums would not fit
COMPONENTS = 16
GUARD = 3  # columns in the block for each component wanted
DEGREE = 20  # products in one polynomial, at most
SPREAD = 1e12  # the most that one polynomial may favour the first direction over the last one wanted
ROUNDS = 60
PRECISION, ROUNDING = 1e-11, 2e-15
VALUES = 1 << 20  # numbers of a batch that are multiplied together


def on_grid(vector: Column) -> Column:
    """The vector as integers on the grid; null if it is null, empty or holds null, NaN or infinite entries."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    grid = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    return F.when(usable & (F.size(vector) > 0), grid)


def _matrices(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """A column of equally long lists as matrices of a bounded size."""
    rows = max(1, VALUES // width)
    for at in range(0, len(column), rows):
        yield column.slice(at, rows).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``measure`` (matrix of vectors to matrix) over all vectors.

    Tasks send one matrix each, and these are added up in a shuffle, so the
    driver receives a single one.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in _matrices(batch.column(0), width):
                total = measure(x) if total is None else total + measure(x)
        if total is not None:
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "value"])

    tasks = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    sums = vectors.coalesce(tasks).mapInArrow(part, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return sums.sort_values("place")["value"].to_numpy()


@dataclass(frozen=True)
class Whitening:
    """Directions and variances of ``n`` different vectors on the grid."""

    n: int
    sums: np.ndarray  # exact, per dimension
    axes: np.ndarray  # one unit column per component, strongest first
    variances: np.ndarray
    total: float  # variance of all dimensions together

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x - sums / n, rounded once."""
        whole, rest = np.divmod(self.sums, self.n)
        return (x - whole) - rest / self.n

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Exact sum over dimensions of (n x - sums)^2 for each vector."""
        whole, rest = np.divmod(self.sums, self.n)
        apart = x - whole
        kind = pa.decimal128(38, 0)
        if len(x) and (self.n * (np.abs(apart).max() + 1.0)) ** 2 * x.shape[1] >= 2.0**63:
            long = ((apart.astype(object) * self.n - rest) ** 2).sum(axis=1)
            return pa.array([Decimal(v) for v in long], kind)
        return pa.array(((apart * self.n - rest) ** 2).sum(axis=1)).cast(kind)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.axes / np.sqrt(self.variances))


def strongest_directions(product: Callable[[np.ndarray], np.ndarray], width: int, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix without negative ones, and their unit eigenvectors.

    ``product`` multiplies a block of columns by the matrix. Directions whose
    eigenvalue is zero but for rounding are left out. Equal eigenvalues get any
    orthonormal directions of their common space.
    """
    block = min(width, GUARD * count)
    count = min(count, width)
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, block)))[0]
    before = np.inf
    for _ in range(ROUNDS):
        image = product(q)
        values, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        values, turn = np.maximum(values[::-1], 0), turn[:, ::-1]
        q, image = q @ turn, image @ turn
        some = int((values[:count] > 1e-12 * values[0]).sum())
        if not some:
            return np.zeros(0), np.zeros((width, 0))
        left = np.linalg.norm(image - q * values, axis=0)[:some]
        apart = np.abs(values[:some, None] - values) + np.where(np.eye(some, block, dtype=bool), np.inf, 0)
        worst = float((left / np.maximum(PRECISION * apart.min(axis=1), ROUNDING * values[0])).max())
        # Rounding in the sums sets a floor, below which another round doesn't help.
        if worst <= 1 or worst > before / 2 and left.max() <= 1e-12 * values[0]:
            return values[:some], q[:, :some]
        before = worst
        q = np.linalg.qr(_filtered(product, q, values, some, worst))[0]
    raise RuntimeError(f"directions are not certain after {ROUNDS} rounds")


def _filtered(product: Callable[[np.ndarray], np.ndarray], q: np.ndarray, values: np.ndarray, wanted: int, error: float) -> np.ndarray:
    """A Chebyshev polynomial of the matrix, small on [0, smallest value of the block], times the block.

    Its degree is what brings ``error`` below 1, within the limits above.
    """
    half = max(values[-1], 1e-9 * values[0]) / 2
    growth = np.arccosh(np.maximum(values[[0, wanted - 1]] / half - 1, 1))
    enough = np.log(10 * error) / max(growth[1], 1e-9)
    degree = int(np.clip(min(enough, np.log(SPREAD) / max(growth[0] - growth[1], 1e-9)), 1, DEGREE))
    scale = half / max(values[0] - half, half)  # keeps the strongest direction near length 1
    step = scale
    last, now = q, (product(q) / half - q) * scale
    for _ in range(degree - 1):
        following = 1 / (2 / scale - step)
        last, now = now, 2 * following * (product(now) / half - now) - step * following * last
        step = following
    return now / np.linalg.norm(now, axis=0)


def learn_whitening(vectors: DataFrame, width: int, components: int = COMPONENTS) -> Whitening | None:
    """Directions of a table whose only column holds different vectors of ``width`` integers.

    None if there is no vector. Fewer components come back where the vectors
    vary in fewer directions; none if all are equal.
    """
    n = vectors.count()
    if not n:
        return None
    sums = _summed(vectors, width, lambda x: x.sum(axis=0), "long").astype(np.int64)
    centre = Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    total = float(_summed(vectors, width, lambda x: (centre.centred(x) ** 2).sum(axis=0)).sum()) / n

    def product(q: np.ndarray) -> np.ndarray:
        def measure(x: np.ndarray) -> np.ndarray:
            apart = centre.centred(x)
            return apart.T @ (apart @ q)

        return _summed(vectors, width, measure).reshape(q.shape) / n

    variances, axes = strongest_directions(product, width, components)
    return Whitening(n, sums, axes, variances, total)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    k = len(model.variances)
    if not k:
        return 0.0

    def measure(x: np.ndarray) -> np.ndarray:
        w = model.whitened(x)
        return w.T @ w

    return float(np.abs(_summed(vectors, len(model.sums), measure).reshape(k, k) / model.n - np.eye(k)).max())


def whiten(embeddings: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` per vector and component.

    Every different vector counts once in the statistics, however often it is
    repeated; each of its rows gets a result. Left out are vectors that are null
    or empty, that hold null, NaN or infinite entries, and those not as long as
    most are (of equally frequent lengths the larger). ``deviation`` is the exact
    squared distance from the mean, times n^2. Directions without variance are no
    components, so equal vectors alone, like an empty table, give no rows.
    """
    grid = embeddings.select(F.col(vec_id).alias("vec_id"), on_grid(F.col(embedding)).alias("x")).where(F.col("x").isNotNull())
    lengths = grid.groupBy(F.size("x").alias("width")).count().agg(F.max_by("width", F.struct("count", "width"))).first()
    width = lengths[0] or 1
    grid = grid.where(F.size("x") == width)
    vectors = stored_table(grid.select("x").distinct())
    model = learn_whitening(vectors, width, components)
    kind = "vec_id " + grid.schema["vec_id"].dataType.simpleString() + ", deviation decimal(38,0), whitened array<double>"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for x in _matrices(batch.column(1), width) if model else ():
                whitened = pa.array(list(model.whitened(x)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(x)), model.deviation(x), whitened], ["vec_id", "deviation", "whitened"])
                at += len(x)

    error = identity_error(vectors, model) if model else 0.0
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances]) if model and len(model.variances) else F.array(F.lit(0.0))
    each = grid.mapInArrow(rows, kind).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
