"""Whiten embeddings: give their principal components mean zero and variance one.

Vectors are put on a fixed-point grid first, so that equality, sums and deviations are exact. The covariance of the
distinct vectors is split by spectral divide and conquer: the orthogonal polar factor of the covariance less a shift has
eigenvalue 1 where the covariance lies above the shift and -1 below. It gives projectors onto two invariant subspaces,
which are split in turn until single components remain. The polar factor comes from the dynamically weighted Halley
iteration in its QR form, which needs no eigenvalues and no inverse.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm.workspace import stored

GRID = 64  # steps per unit
GRID_START = 1_000_000
LARGEST = 2.0 ** 31  # entries from here on don't fit the grid
COMPONENTS = 16
MERGED_PARTS = 16
ROWS_TOGETHER = 2048
EPSILON = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix."""
    x, low = matrix / np.linalg.norm(matrix), EPSILON / 4  # singular values lie between ``low`` and 1
    identity = np.eye(len(matrix))
    while abs(1 - low) > 4 * EPSILON:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        root = np.sqrt(1 + d)
        a = root + np.sqrt(max(0, 8 - 4 * d + 8 * (2 - square) / (square * root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, identity]))[0]
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:len(x)] @ q[len(x):].T
        x = (x + x.T) / 2
        low = min(1.0, low * (a + b * square) / (1 + c * square))
    return x @ (3 * identity - x @ x) / 2  # one Newton step removes what rounding has left


def split(matrix: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first vectors, as many as returned, span the upper invariant subspace."""
    size, diagonal = len(matrix), np.diag(matrix)
    mean = diagonal.mean()
    spread = np.linalg.norm(matrix - mean * np.eye(size)) / np.sqrt(size)
    # The median halves most spectra. Near the mean there are always eigenvalues on both sides, and one of these
    # shifts is not an eigenvalue itself.
    steps = np.arange(size + 1) * (-1) ** np.arange(size + 1) / (2 * size * np.sqrt(size))
    for shift in (np.median(diagonal), *(mean + spread * steps)):
        upper = (np.eye(size) + polar_factor(matrix - shift * np.eye(size))) / 2
        rank = round(np.trace(upper))
        if 0 < rank < size and np.abs(upper @ upper - upper).max() < 1e-10:
            break
    start = np.linalg.qr(upper @ rng.standard_normal((size, rank)))[0]
    return np.linalg.qr(upper @ start, mode="complete")[0], rank


def principal_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    tiny, rng = len(covariance) * EPSILON * np.linalg.norm(covariance), np.random.default_rng(0)

    def solve(matrix: np.ndarray, wanted: int) -> np.ndarray:
        size = len(matrix)
        if size == 1 or np.linalg.norm(matrix - np.diag(matrix).mean() * np.eye(size)) <= tiny:
            return np.eye(size)[:, :wanted]  # all eigenvalues are equal
        basis, rank = split(matrix, rng)
        found = []
        for part in (basis[:, :rank], basis[:, rank:]):
            if wanted > 0:
                inner = part.T @ matrix @ part
                found.append(part @ solve((inner + inner.T) / 2, wanted))
                wanted -= found[-1].shape[1]
        return np.hstack(found)

    vectors = solve(covariance, wanted)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def on_grid(vector: Column) -> Column:
    """Each entry as a whole number of grid steps; null for vectors that are null or hold entries that don't fit."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return F.when(fits, F.transform(vector, lambda x: F.floor(x * GRID) + GRID_START))


def matrices(column: pa.Array) -> Iterator[np.ndarray]:
    """The column's vectors as rows of matrices of a bounded size."""
    for start in range(0, len(column), ROWS_TOGETHER):
        part = column.slice(start, ROWS_TOGETHER)
        yield part.flatten().to_numpy().reshape(len(part), -1)


def add_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: type) -> np.ndarray:
    """The sum of ``measure`` over all vectors. Tasks add up their share; the driver gets 16 sums of this shape."""

    def total(parts: Iterator[np.ndarray]) -> pa.RecordBatch:
        found = np.zeros(shape, kind)
        for part in parts:
            found += part
        return pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], names=["part"])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield total(measure(rows) for batch in batches for rows in matrices(batch.column(0)))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield total(np.frombuffer(part, kind).reshape(shape) for batch in batches for part in batch.column(0).to_pylist())

    parts = vectors.mapInArrow(measured, "part binary").repartition(MERGED_PARTS).mapInArrow(merged, "part binary").collect()
    return sum((np.frombuffer(row["part"], kind).reshape(shape) for row in parts), np.zeros(shape, kind))


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component, at most ``components`` of them: vec_id, component, n, deviation, whitened,
    explained, identity_error.

    Mean and components are fitted on each distinct vector once; there are ``n``. ``deviation`` is the exact squared
    distance from the mean, times n squared, or null if no long holds it. ``explained`` is the component's share of the
    variance, and ``identity_error`` tells how far the covariance of the whitened distinct vectors is from the identity.

    Vectors that are null or hold null, non-finite or huge entries (2^31 or more) are left out, and so are those of
    another length than most. Repeated rows return once each, also without an id. Components without variance aren't
    returned: a single distinct vector gives no rows, and neither does an empty table. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("vec_id"), on_grid(F.col(vector_col).cast("array<double>")).alias("x"))
    common = rows.where(F.size("x") > 0).groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = (f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n bigint, deviation bigint, "
              "whitened double, explained double, identity_error double")
    if common is None:
        return spark.createDataFrame([], schema)
    size = common["size"]
    rows = rows.where(F.size("x") == size)
    distinct = stored(rows.select("x").distinct(), "whitening-fit")
    n, *sums = add_up(distinct, lambda x: np.r_[len(x), x.sum(axis=0)], (size + 1,), np.int64).tolist()
    mean = np.array([total / n for total in sums])  # Python's division of whole numbers rounds once

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = add_up(distinct, products, (size, size), np.float64) / n
    values, directions = principal_components(covariance, min(components, size))
    solid = values > size * EPSILON * np.trace(covariance)
    if not solid.any():
        return spark.createDataFrame([], schema)
    values, directions = values[solid], directions[:, solid]
    projection = directions / np.sqrt(values)

    def second_moments(x: np.ndarray) -> np.ndarray:
        white = np.c_[np.ones(len(x)), (x - mean) @ projection]
        return white.T @ white

    moments = add_up(distinct, second_moments, (len(values) + 1,) * 2, np.float64) / n
    white_covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    identity_error = float(np.abs(white_covariance - np.eye(len(values))).max())
    # One matrix of size x components goes to every task.
    shared = spark.sparkContext.broadcast((mean, np.array(sums), projection))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, sums, projection = shared.value
        for batch in batches:
            done = 0
            for x in matrices(batch.column(1)):
                distance = n * n * ((x - mean) ** 2).sum(axis=1)
                # Whole numbers wrap around, so the result is exact whenever it fits.
                deviation = ((n * x - sums) ** 2).sum(axis=1)
                white = (x - mean) @ projection
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(x)), pa.array(deviation, mask=distance > 2.0 ** 63 * (1 - 1e-9)),
                     pa.FixedSizeListArray.from_arrays(pa.array(white.ravel()), white.shape[1]).cast(pa.list_(pa.float64()))],
                    names=["vec_id", "deviation", "whitened"])
                done += len(x)

    kind = rows.schema["vec_id"].dataType.simpleString()
    projected = rows.mapInArrow(project, f"vec_id {kind}, deviation bigint, whitened array<double>")
    shares = F.array(*(F.lit(float(value)) for value in values / np.trace(covariance)))
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(identity_error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of all embeddings."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
