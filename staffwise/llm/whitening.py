"""Whitening of embeddings along their leading principal components.

The components come from a subspace iteration. Each step multiplies the covariance
of all vectors with a few columns, which is one pass of Spark tasks that add up
X'(XQ) over their centred rows; the covariance itself is never built. A Chebyshev
recurrence over such passes damps the part of the spectrum that is not wanted. The
columns are then made orthogonal, rotated to the best approximations in their span
(Rayleigh-Ritz), and the iteration ends when their residuals are down to rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.storage import Workspace, ship_package

#: Entries become whole numbers: floor(SCALE * entry) + OFFSET.
SCALE = 1024
OFFSET = 100_000
#: Greater entries have no exact whole number; their vectors take no part.
LARGEST = float(2**40)

#: Values held in one stored tile of vectors.
TILE_VALUES = 1 << 16
#: Columns iterated on besides the wanted ones; more of them need fewer passes.
SPARE_COLUMNS = 16
#: Passes between two rotations, at most.
MOST_DEGREE = 12
#: Residuals that count as rounding, and those that must be reached, relative to the greatest eigenvalue.
ROUNDING, CERTIFIED = 5e-15, 1e-12

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, "
          "explained double, identity_error double")


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """The vectors of ``vectors`` (vec_id, embedding) in whitened principal coordinates.

    Entries are first made whole numbers (see ``SCALE`` and ``OFFSET``). Returns one row
    per vector and component: vec_id; component, from 1 by falling variance; n, the
    number of vectors; deviation, the exact sum over dimensions of (n*x - column sum)^2;
    whitened, the centred vector's coordinate divided by the component's standard
    deviation; explained, the component's share of the variance; and identity_error,
    how far the covariance of the whitened vectors is from the identity.

    Vectors that are null or empty, hold null or non-finite entries or entries beyond
    ``LARGEST``, or have another length than most, take no part. Repeated rows and null
    ids count like any other row. Components without variance are left out, so an empty
    table, a single vector or equal vectors give no rows. A deviation beyond 64 bits is null.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    space = Workspace(spark, "whitening")
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter(
        f"size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < {LARGEST})")
    usual = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], RESULT)
    tiles = space.keep(usable.filter(F.size("embedding") == usual["size"]).mapInArrow(as_tiles, "ids array<long>, tile binary"), "tiles")
    size = usual["size"]

    sums = add_up(tiles, lambda x: np.append(x.sum(0), len(x))[:, None], size, pa.int64())[:, 0]
    sums, n = sums[:-1], int(sums[-1])
    means = sums / n

    def covariance_times(columns: np.ndarray) -> tuple[np.ndarray, float]:
        """The covariance times ``columns``, and the total variance."""
        def partial(x: np.ndarray) -> np.ndarray:
            centred = x - means
            squares = np.full((1, columns.shape[1]), (centred**2).sum())
            return np.concatenate([centred.T @ (centred @ columns), squares])

        summed = add_up(tiles, partial, size, pa.float64()) / n
        return summed[:-1], float(summed[-1, 0])

    values, basis, variance = leading_components(covariance_times, size, components)
    varied = values > 1e-12 * max(variance, 1e-300)
    values, basis = values[varied], basis[:, varied]
    if not len(values):
        return spark.createDataFrame([], RESULT)
    scaled = basis / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance_times(scaled)[0] - np.eye(len(values))).max())
    count = len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, tile in zip(batch.column(0), batch.column(1)):
                x = read_tile(tile, size)
                away = n * x - sums
                rough = (away.astype(np.float64)**2).sum(1)
                rows = len(x)
                yield pa.RecordBatch.from_arrays([
                    ids.values.take(pa.array(np.repeat(np.arange(rows), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * count, n)),
                    pa.array(np.repeat((away**2).sum(1), count), mask=np.repeat(rough > 9.2e18, count)),
                    pa.array(((x - means) @ scaled).ravel()),
                    pa.array(np.tile(values / variance, rows)),
                    pa.array(np.full(rows * count, error)),
                ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return tiles.mapInArrow(project, RESULT)


def as_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as whole numbers, many to a row: their ids, and their values without the offset as bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
        rows = max(1, TILE_VALUES // values.shape[1])
        for at in range(0, batch.num_rows, rows):
            whole = np.floor(SCALE * values[at:at + rows].astype(np.float64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array([batch.column(0).slice(at, rows).to_pylist()], pa.list_(pa.int64())), pa.array([whole.tobytes()], pa.binary())], names=["ids", "tile"])


def read_tile(tile: pa.Scalar, size: int) -> np.ndarray:
    return np.frombuffer(tile.as_buffer(), np.int64).reshape(-1, size) + OFFSET


def add_up(tiles: DataFrame, partial: Callable[[np.ndarray], np.ndarray], size: int, kind: pa.DataType) -> np.ndarray:
    """The sum of ``partial`` over all tiles, a matrix. Tasks add up their own tiles, and Spark the
    tasks' sums, row by row of the matrix, so the driver gets one matrix whatever the number of tasks."""
    columns = partial(np.zeros((1, size), np.int64)).shape[1]
    names = [f"c{k}" for k in range(columns)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for tile in batch.column(0):
                total = total + partial(read_tile(tile, size))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), *[pa.array(x, kind) for x in total.T]], names=["row", *names])

    spark_kind = "long" if kind == pa.int64() else "double"
    schema = ", ".join(["row int", *[f"{name} {spark_kind}" for name in names]])
    summed = tiles.select("tile").mapInArrow(run, schema).groupBy("row").agg(*[F.sum(name).alias(name) for name in names]).toArrow().sort_by("row")
    return np.column_stack([summed.column(name).to_numpy() for name in names])


def lower_edge(times: Callable[[np.ndarray], tuple[np.ndarray, float]], size: int, steps: int = 6) -> float:
    """A number that the smallest eigenvalue is hardly below, from a few steps of the Lanczos recurrence."""
    vector = np.random.default_rng(2).normal(size=(size, 1))
    vector /= np.linalg.norm(vector)
    before, beta, diagonal, beside = np.zeros_like(vector), 0.0, [], []
    for _ in range(steps):
        new = times(vector)[0] - beta * before
        diagonal.append(float((new * vector).sum()))
        new -= diagonal[-1] * vector
        beta = float(np.linalg.norm(new))
        beside.append(beta)
        if beta <= 1e-12 * abs(diagonal[0]):
            break
        before, vector = vector, new / beta
    small = np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1)
    return max(0.0, float(np.linalg.eigvalsh(small)[0]) - beside[-1])


def leading_components(times: Callable[[np.ndarray], tuple[np.ndarray, float]], size: int,
                       count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``count`` greatest eigenvalues, their unit eigenvectors and the sum of all eigenvalues of a
    symmetric positive matrix of ``size`` rows, known by its products with columns."""
    count = min(count, size)
    width = min(size, count + SPARE_COLUMNS)
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(size, width)))[0] if width < size else np.eye(size)
    low = lower_edge(times, size) if width < size else 0.0
    last = np.inf
    while True:
        product, total = times(basis)
        values, turn = np.linalg.eigh((basis.T @ product + product.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, product = basis @ turn, product @ turn
        top = max(float(values[0]), 1e-300)
        residual = float(np.linalg.norm(product - basis * values, axis=0)[:count].max()) / top
        if width == size or residual <= ROUNDING or residual <= CERTIFIED and residual > last / 2:
            signs = np.where(basis[np.abs(basis).argmax(0), np.arange(width)] < 0, -1, 1)
            return np.maximum(values[:count], 0), (basis * signs)[:, :count], total
        last = residual
        basis = np.linalg.qr(filtered(times, basis, product, low, values, count))[0]


def filtered(times: Callable[[np.ndarray], tuple[np.ndarray, float]], basis: np.ndarray, product: np.ndarray,
             low: float, values: np.ndarray, count: int) -> np.ndarray:
    """A Chebyshev polynomial of the matrix, times ``basis``: at most 1 between ``low`` and the values that
    are not wanted, growing fast above. ``product`` is the first product, known already."""
    low = min(low, 0.9 * float(values[count - 1]))
    # A little below the last wanted value, so that equal values around it still win over smaller ones.
    high = min(float(values[-1]), low + 0.95 * (float(values[count - 1]) - low))
    high = max(high, low + 1e-3 * float(values[count - 1]), 1e-300)
    middle, half = (high + low) / 2, (high - low) / 2
    reach = (float(values[0]) - middle) / half
    # Beyond this degree the greatest component would drown the others in rounding.
    degree = int(np.clip(16 / np.arccosh(max(reach, 1.01)), 2, MOST_DEGREE))
    shrink = first = 1 / reach
    before, now = basis, (product - middle * basis) * (first / half)
    for _ in range(degree - 1):
        new_shrink = 1 / (2 / first - shrink)
        before, now = now, 2 * (times(now)[0] - middle * now) * (new_shrink / half) - shrink * new_shrink * before
        shrink = new_shrink
    return now
