"""Nearest-neighbour regression: mean target of the k nearest training rows.

Exact search by pivot partitioning. A bounded number of training rows serve as
pivots, and every training row belongs to the cell of its nearest pivot. A
request first searches the cells nearest to it until they hold k rows; the k-th
distance found is its reach. By the triangle inequality a cell can be skipped
if its pivot is further away than the reach plus the cell's radius, and so can
the rows of a cell whose distance to the pivot differs from the request's by
more than the reach. Only what remains is compared, in NumPy blocks. Cells with
many rows or many requests are split, so every task holds blocks of bounded
size. Distances are rounded to 10 decimals, then the smaller key wins.

Cell variant (approximate). Training rows are snapped to a grid over the
standardised features and pre-aggregated per cell (count, target sum,
centroid). The same exact search then runs over cell centroids, taking
cells in order of distance until k rows are covered. Hot cells cost one row
however many listings fall in them, and the error is bounded by the cell
width.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.sources.publish import stored_step

MAX_BLOCK_ROWS = 50_000
MAX_PIVOTS = 1024
DISTANCE_DECIMALS = 10
# Distances computed in different ways may differ by rounding; bounds leave this much room.
SLACK = 1e-9
TILE = 64
CHUNK = 4096


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each of the others, summed feature by feature."""
    total = np.zeros((len(rows), len(others)))
    for a, b in zip(rows.T, others.T):
        step = a[:, None] - b[None, :]
        step *= step
        total += step
    return total


@dataclass
class Cells:
    """The pivots with the number of points in their cells and the largest distance of one from its pivot."""

    pivots: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray

    def distances(self, rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Distances to all pivots, for a bounded number of rows at a time."""
        for start in range(0, len(rows), 1024):
            part = slice(start, start + 1024)
            yield part, np.sqrt(squared_distances(rows[part], self.pivots))

    def nearest(self, distances: np.ndarray, k: int) -> np.ndarray:
        """Which cells each row visits first: the nearest ones that together hold k points."""
        order = np.argsort(distances, axis=1, kind="stable")
        held = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
        visited = np.zeros(distances.shape, bool)
        np.put_along_axis(visited, order, held < k, axis=1)
        return visited

    def within(self, distances: np.ndarray, reach: np.ndarray, between: np.ndarray) -> np.ndarray:
        """Which cells may hold a point within each row's reach; ``between`` has the distances between pivots."""
        own = distances.argmin(axis=1)
        room = reach[:, None] + SLACK * (1 + distances)
        # No point of another cell lies on the near side of the plane halfway between the two pivots.
        ahead = distances ** 2 - distances.min(axis=1)[:, None] ** 2
        return (distances - self.radii <= room) & (ahead <= 2 * between[own] * np.where(between[own] > 0, room, 0))


def place_points(points: DataFrame, feature_cols: list[str], k: int) -> tuple[DataFrame, Cells]:
    """The stored points with their cell and distance to its pivot, and the cells.

    Of equal points only the k with the smallest keys can be among anyone's k nearest, so the others are left out.
    """
    points = points.select("_key", "_weight", "_sum", *feature_cols).dropna(subset=feature_cols)
    wanted = min(MAX_PIVOTS, math.ceil(math.sqrt(points.count()) / 2))
    chosen = points.orderBy(F.xxhash64("_key"), "_key").limit(wanted).select(*feature_cols).toPandas()
    pivots = np.unique(chosen.to_numpy(float), axis=0)
    cells = Cells(pivots, np.zeros(len(pivots)), np.zeros(len(pivots)))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            cell, radius = np.zeros(len(frame), np.int32), np.zeros(len(frame))
            for part, distances in cells.distances(frame[feature_cols].to_numpy(float)):
                cell[part], radius[part] = distances.argmin(axis=1), distances.min(axis=1)
            yield frame.assign(_cell=cell, _radius=radius)

    turn = F.row_number().over(Window.partitionBy(*feature_cols).orderBy("_key"))
    kinds = T.StructType([*points.schema, T.StructField("_cell", T.IntegerType()), T.StructField("_radius", T.DoubleType())])
    placed = stored_step(points.withColumn("_turn", turn).where(F.col("_turn") <= k).drop("_turn").mapInPandas(place, kinds), "neighbour-cells")
    # One row per pivot.
    for row in placed.groupBy("_cell").agg(F.count("*").alias("n"), F.max("_radius").alias("radius")).collect():
        cells.sizes[row["_cell"]], cells.radii[row["_cell"]] = row["n"], row["radius"]
    return placed, cells


def compare_block(asked: pd.DataFrame, near: pd.DataFrame, feature_cols: list[str], k: int) -> pd.DataFrame:
    """Per request of a block, the points of one cell that cover its k nearest rows within reach.

    Points are taken by their distance to the pivot, outwards from the requests' own, until no more can be near enough.
    """
    near, asked = near.sort_values("_radius"), asked.sort_values("_radius")
    points, radii = near[feature_cols].to_numpy(float), near["_radius"].to_numpy()
    values = [near[name].to_numpy() for name in ("_key", "_weight", "_sum")]
    frames = []
    for start in range(0, len(asked), TILE):
        tile = asked.iloc[start:start + TILE]
        rows, own, reach = tile[feature_cols].to_numpy(float), tile["_radius"].to_numpy(), tile["_reach"].to_numpy()
        best = [np.full((len(tile), 0), np.inf), *(np.zeros((len(tile), 0), v.dtype) for v in values)]
        left = right = int(np.searchsorted(radii, np.median(own)))
        while True:
            room = reach + SLACK * (1 + own)
            low, high = np.searchsorted(radii, (own - room).min()), np.searchsorted(radii, (own + room).max(), "right")
            further = max(min(left, low), left - CHUNK // 2), min(max(right, high), right + CHUNK // 2)
            if further == (left, right):
                break
            for part in (slice(further[0], left), slice(right, further[1])):
                if part.start < part.stop:
                    distances = squared_distances(rows, points[part])
                    columns = _near_columns(distances, k)
                    found = [np.take_along_axis(distances, columns, axis=1), *(v[part][columns] for v in values)]
                    best = _keep_best(*(np.concatenate(pair, axis=1) for pair in zip(best, found)), k)
            left, right = further
            short = (np.cumsum(best[2], axis=1) < k).sum(axis=1)  # this many points don't cover k rows yet
            full = np.flatnonzero(short < best[0].shape[1])
            reach = reach.copy()
            reach[full] = np.minimum(reach[full], np.sqrt(best[0][full, short[full]] + 10.0 ** -DISTANCE_DECIMALS))
        before = np.cumsum(best[2], axis=1) - best[2]
        row, column = np.nonzero((before < k) & np.isfinite(best[0]))
        ids = tile["request_id"].to_numpy()
        frames.append(pd.DataFrame(dict(zip(_CANDIDATE_SCHEMA.names, [ids[row], *(b[row, column] for b in best), 0]))))
        # One more row per request, at no finite distance, counts the comparisons.
        frames.append(pd.DataFrame(dict(zip(_CANDIDATE_SCHEMA.names, [ids, np.inf, 0, 1.0, 0.0, right - left]))))
    return pd.concat(frames) if frames else pd.DataFrame(columns=_CANDIDATE_SCHEMA.names)


def _near_columns(d: np.ndarray, k: int) -> np.ndarray:
    """Column indices, per row, of the k smallest distances and anything tied with the k-th."""
    kk = min(k, d.shape[1])
    kth = np.partition(d, kk - 1, axis=1)[:, kk - 1 : kk]
    inside = d <= kth + 10.0 ** -DISTANCE_DECIMALS
    width = int(inside.sum(axis=1).max())
    if width >= d.shape[1]:
        return np.broadcast_to(np.arange(d.shape[1]), d.shape)
    return np.argpartition(np.where(inside, d, np.inf), width - 1, axis=1)[:, :width]


def _keep_best(all_d, all_key, all_w, all_s, k):
    """Per row, the entries ordered by (distance, key) that are needed to cover k rows.

    Every entry stands for at least one row, so the k smallest distances
    always suffice; ``np.partition`` finds the k-th distance in linear time
    and only entries at or near it are rounded and sorted.
    """
    kk = min(k, all_d.shape[1])
    kth = np.partition(all_d, kk - 1, axis=1)[:, kk - 1 : kk]
    # Distances equal to 10 decimals are ties (then the smaller key wins), so
    # ulp-level rounding differences cannot reorder equidistant rows; keep
    # every entry that could round to the k-th distance.
    inside = all_d <= kth + 10.0 ** -DISTANCE_DECIMALS
    width = int(inside.sum(axis=1).max())
    masked = np.where(inside, all_d, np.inf)
    cols = np.argpartition(masked, width - 1, axis=1)[:, :width] if width < all_d.shape[1] else None
    if cols is not None:
        all_d, all_key = np.take_along_axis(all_d, cols, 1), np.take_along_axis(all_key, cols, 1)
        all_w, all_s = np.take_along_axis(all_w, cols, 1), np.take_along_axis(all_s, cols, 1)
    all_d = np.round(all_d, DISTANCE_DECIMALS)
    order = np.lexsort((all_key, all_d), axis=1)
    all_d = np.take_along_axis(all_d, order, axis=1)
    all_key = np.take_along_axis(all_key, order, axis=1)
    all_w = np.take_along_axis(all_w, order, axis=1)
    all_s = np.take_along_axis(all_s, order, axis=1)
    before = np.cumsum(all_w, axis=1) - all_w
    keep = int(max(1, (before < k).sum(axis=1).max()))
    return all_d[:, :keep], all_key[:, :keep], all_w[:, :keep], all_s[:, :keep]


_CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("_key", T.LongType()),
        T.StructField("_weight", T.DoubleType()),
        T.StructField("_sum", T.DoubleType()),
        T.StructField("_compared", T.LongType()),
    ]
)


def compare_in_cells(pairs: DataFrame, placed: DataFrame, feature_cols: list[str], k: int, block_rows: int) -> DataFrame:
    """Search the cells that each request is paired with; cells with many requests or points are split into blocks."""

    def blocks_per_cell(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("_cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))

    # One row per pivot.
    sizes = F.broadcast(blocks_per_cell(pairs, "_requests").join(blocks_per_cell(placed, "_points"), "_cell"))
    keys = ["_cell", "_request_block", "_point_block"]
    # Comparing costs more than the bytes suggest, so the blocks are spread over every core of the cluster.
    context = placed.sparkSession.sparkContext
    tasks = max(context.defaultParallelism, int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def dealt(df: DataFrame, key: str, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        return df.join(sizes, "_cell").withColumns({
            own: F.pmod(F.xxhash64(key), F.col(own_blocks)).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1)),
        }).drop("_requests", "_points").repartition(tasks, *keys).groupBy(*keys)

    def search(asked: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        return compare_block(asked, near, feature_cols, k)

    return (
        dealt(pairs, "request_id", "_request_block", "_requests", "_point_block", "_points")
        .cogroup(dealt(placed, "_key", "_point_block", "_points", "_request_block", "_requests"))
        .applyInPandas(search, _CANDIDATE_SCHEMA)
    )


def pair_with_cells(requests: DataFrame, cells: Cells, feature_cols: list[str],
                    choose: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """One row per request and cell that ``choose`` picks from its distances to the pivots and its reach."""

    def pair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            reach = frame["_reach"].to_numpy()
            for part, distances in cells.distances(frame[feature_cols].to_numpy(float)):
                row, cell = np.nonzero(choose(distances, reach[part]))
                yield frame[part].iloc[row].assign(_cell=cell.astype(np.int32), _radius=distances[row, cell])

    kinds = T.StructType([*requests.schema, T.StructField("_cell", T.IntegerType()), T.StructField("_radius", T.DoubleType())])
    return requests.mapInPandas(pair, kinds)


def _weighted_knn_mean(
    points: DataFrame, requests: DataFrame, feature_cols: list[str], k: int, block_rows: int
) -> DataFrame:
    """Mean target over the k nearest rows, where each point stands for ``_weight`` rows summing to ``_sum``."""
    reqs = requests.select(F.col("request_id").cast("long"), *[F.col(c).cast("double") for c in feature_cols]).dropna()
    if points.isEmpty():
        return reqs.select("request_id", F.lit(0.0).alias("prediction"), F.lit(0).cast("long").alias("compared")).limit(0)
    placed, cells = place_points(points, feature_cols, k)
    between = np.sqrt(squared_distances(cells.pivots, cells.pivots))
    first_pairs = pair_with_cells(reqs.withColumn("_reach", F.lit(math.inf)), cells, feature_cols, lambda d, _: cells.nearest(d, k))
    first = stored_step(compare_in_cells(first_pairs, placed, feature_cols, k, block_rows), "neighbours-nearby")
    # Every point stands for at least one row, so the k nearest points cover k rows.
    kth = F.get(F.sort_array(F.collect_list("distance")), F.lit(k - 1))
    reach = first.groupBy("request_id").agg(F.coalesce(F.sqrt(kth + 10.0 ** -DISTANCE_DECIMALS), F.lit(math.inf)).alias("_reach"))
    further = pair_with_cells(
        reqs.join(reach, "request_id"), cells, feature_cols,
        lambda d, reach: cells.within(d, reach, between) & ~cells.nearest(d, k))
    cands = first.unionByName(compare_in_cells(further, placed, feature_cols, k, block_rows))
    w = Window.partitionBy("request_id").orderBy("distance", "_key")
    before = F.sum("_weight").over(w.rowsBetween(Window.unboundedPreceding, -1))
    taken = F.greatest(F.least(F.col("_weight"), F.lit(float(k)) - F.coalesce(before, F.lit(0.0))), F.lit(0.0))
    return (
        cands.select("request_id", "_weight", "_sum", "_compared", F.when(F.col("distance") < math.inf, taken).alias("_take"))
        .groupBy("request_id")
        .agg(
            (F.sum(F.col("_take") * F.col("_sum") / F.col("_weight")) / F.sum("_take")).alias("prediction"),
            F.sum("_compared").alias("compared"),
        )
    )


def knn_regress(
    train: DataFrame,
    requests: DataFrame,
    feature_cols: list[str],
    target_col: str,
    key_col: str = "id",
    k: int = 5,
    block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Exact k-nearest-neighbour mean of ``target_col`` for every request (ties: smaller key).

    ``compared`` tells how many training rows the request was compared with. Training rows and requests without one
    of the features take no part, and without training rows there are no predictions.
    """
    points = train.select(
        F.col(key_col).cast("long").alias("_key"),
        F.lit(1.0).alias("_weight"),
        F.col(target_col).cast("double").alias("_sum"),
        *[F.col(c).cast("double") for c in feature_cols],
    )
    return _weighted_knn_mean(points, requests, feature_cols, k, block_rows)


def grid_cells(train: DataFrame, feature_cols: list[str], target_col: str, cell_width: float) -> DataFrame:
    """Training rows pre-aggregated per grid cell: count, target sum and centroid."""
    cell = F.xxhash64(*[F.floor(F.col(c).cast("double") / F.lit(cell_width)) for c in feature_cols])
    return (
        train.groupBy(cell.alias("_key"))
        .agg(
            F.count(F.lit(1)).cast("double").alias("_weight"),
            F.sum(F.col(target_col).cast("double")).alias("_sum"),
            *[F.avg(F.col(c).cast("double")).alias(c) for c in feature_cols],
        )
    )


def cell_knn_regress(
    train: DataFrame,
    requests: DataFrame,
    feature_cols: list[str],
    target_col: str,
    k: int = 5,
    cell_width: float = 0.25,
    block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Approximate k-nearest-neighbour mean using grid-cell centroids instead of single rows."""
    return _weighted_knn_mean(grid_cells(train, feature_cols, target_col, cell_width), requests, feature_cols, k, block_rows)
