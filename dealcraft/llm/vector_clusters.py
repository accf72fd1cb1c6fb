"""Cluster vectors around centroids, comparing most of them by short approximations only.

The vectors lie in a VA-file: beside its full components, each vector has a cell of six bits
per dimension, and its distance from the middle of its cells. Cells are equally wide, from
the mean and deviation of the dimension over all vectors; outliers fall into the outermost.

A round looks up, per dimension and cell, the squared distance to every centroid. The sums
are those from the cells' middle. How far the vector itself lies from there bounds by how
much it can favour one centroid over another, which gives an interval per centroid. Only
where intervals overlap are full vectors compared, and only with the centroids in question.
The outcome is that of comparing everything.

New centroids are exact means. Each task adds up its own vectors, so Spark shuffles a few
sums per task and never a vector, however large a cluster is. Parquet files and checkpoints
can't fetch single rows, so cells and full vectors share a row.

Vectors that are null, of another size, or with components that are null or not finite are
left out. With fewer vectors than clusters, each starts one. Equal vectors share a cluster;
an equal distance goes to the smaller number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcraft.llm.vectors import (
    binary_rows,
    group_sums,
    means,
    rows_from,
    usable,
    whole_numbers,
)

CELLS = 1 << 6
#: Deviations from the mean that the cells of a dimension span.
SPREAD = 6
FILED = "vec_id long, cells binary, error double, vector binary"


@dataclass(frozen=True)
class Grid:
    """Where the cells of each dimension begin, and how wide they are."""

    start: np.ndarray
    width: np.ndarray

    @classmethod
    def over(cls, vectors: DataFrame, size: int, scale: int) -> Grid:
        """Cells that fit the components of all vectors."""
        component = F.floor(F.col("component").cast("double") * scale)
        spread = vectors.select(F.posexplode("vector").alias("place", "component")).groupBy("place")
        mean, deviation = np.zeros(size), np.zeros(size)
        for row in spread.agg(F.avg(component).alias("mean"), F.stddev_pop(component).alias("sd")).collect():
            mean[row.place], deviation[row.place] = row.mean, row.sd
        return cls(mean - deviation * SPREAD / 2, np.maximum(deviation * SPREAD / CELLS, 1.0))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors - self.start) // self.width, 0, CELLS - 1).astype(np.uint8)

    def middles(self) -> np.ndarray:
        """The middle of every cell: a row per dimension."""
        return self.start[:, None] + (np.arange(CELLS) + 0.5) * self.width[:, None]


class Centroids:
    """Finds the nearest centroid of many vectors at once."""

    def __init__(self, points: np.ndarray, grid: Grid):
        self.points = points
        self.tables = ((grid.middles()[:, :, None] - points.T[:, None, :]) ** 2).astype(np.float32)
        self.apart = np.sqrt(((points[:, None] - points[None]) ** 2).sum(2, dtype=np.float64))

    def candidates(self, cells: np.ndarray, error: np.ndarray) -> np.ndarray:
        """Which centroids may be the nearest, by their distance intervals."""
        about = np.zeros((len(cells), len(self.points)), np.float32)
        for place, table in enumerate(self.tables):
            about += table[cells[:, place]]
        best = about.argmin(1)
        least = about[np.arange(len(best)), best][:, None]
        rounding = 1e-5 * (about + least)
        return about - least <= 2 * error[:, None] * self.apart[best] + rounding

    def nearest(self, batch: pa.RecordBatch, distances: bool) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid of each filed vector, and its squared distance if asked for."""
        size = self.points.shape[1]
        possible = self.candidates(
            rows_from(batch["cells"], size, np.uint8), batch["error"].to_numpy(zero_copy_only=False)
        )
        unclear = np.flatnonzero(distances | (possible.sum(1) > 1))
        exact = np.where(possible, 0, np.iinfo(np.int64).max)
        row, number = np.nonzero(possible[unclear])
        vectors = rows_from(batch["vector"].take(pa.array(unclear)), size, np.int32)
        exact[unclear[row], number] = ((vectors[row] - self.points[number]) ** 2).sum(1)
        cluster = exact.argmin(1)
        return cluster, exact[np.arange(len(cluster)), cluster]


def _filed(vectors: DataFrame, grid: Grid, size: int, scale: int) -> DataFrame:
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        middles = grid.middles()
        for batch in batches:
            whole = whole_numbers(batch["vector"], size, scale)
            cells = grid.cells(whole)
            error = np.sqrt(((whole - middles[np.arange(size), cells]) ** 2).sum(1))
            columns = [batch["vec_id"], binary_rows(cells), pa.array(error), binary_rows(whole)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cells", "error", "vector"])

    return vectors.mapInArrow(file, FILED)


def _moved(filed: DataFrame, points: np.ndarray, grid: Grid) -> np.ndarray:
    """The centroids after one round: the means of the vectors nearest to each."""
    clusters, size = points.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, sums = Centroids(points, grid), np.zeros((clusters, size + 1), np.int64)
        for batch in batches:
            cluster, _ = centroids.nearest(batch, distances=False)
            sums += group_sums(rows_from(batch["vector"], size, np.int32), cluster, clusters)
        used = np.flatnonzero(sums[:, 0])
        columns = [pa.array(used, pa.int32()), pa.array(list(sums[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "sums"])

    parts = filed.mapInArrow(add_up, "cluster int, sums array<long>")
    total = parts.select("cluster", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place")
    sums = np.zeros((clusters, size + 1), np.int64)
    for row in total.agg(F.sum("part").alias("total")).collect():  # one row per cluster and dimension
        sums[row.cluster, row.place] = row.total
    return means(sums, points)


def cluster_vectors(
    vectors: DataFrame,
    key: str,
    vector: str,
    clusters: int = 40,
    rounds: int = 5,
    size: int = 64,
    scale: int = 256,
    seed: int = 2,
) -> DataFrame:
    """Per usable vector: vec_id, cluster, distance (squared), and figures of its cluster.

    Those are cluster_inertia (the sum of its distances), inertia (that of all clusters) and
    centroid_sha256 (a digest of the centroid). Components are taken as ``floor(scale * x)``.
    The first centroids are the vectors whose hashes of seed and key are smallest.
    """
    vectors = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    vectors = vectors.where(usable(F.col("vector")) & (F.size("vector") == size))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    points = whole_numbers(np.array([r.vector for r in first]), size, scale).astype(np.int64)

    grid = Grid.over(vectors, size, scale)
    filed = _filed(vectors, grid, size, scale).checkpoint()
    for _ in range(rounds):
        points = _moved(filed, points, grid)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(points, grid)
        for batch in batches:
            cluster, distance = centroids.nearest(batch, distances=True)
            columns = [batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    placed = filed.mapInArrow(assign, "vec_id long, cluster int, distance long").checkpoint()
    inertia = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points.tolist()]
    figures = placed.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return placed.join(F.broadcast(figures), "cluster").select(  # one row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
