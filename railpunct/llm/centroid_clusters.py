"""Clusters vectors around centroids with a vector-approximation file.

Every vector is kept as one small cell number per dimension. For the centroids
of a round, lookup tables give each cell's smallest and largest squared
distance, and their sums enclose the vector's distance from every centroid.
Only where these intervals leave more than one centroid open is the vector
itself read.

Components are whole numbers, so a cell can be as narrow as one of them. A
vector whose cells all are is told exactly by its cells and is not stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpunct.session import materialize

CELL_BITS = 6
CELLS = 1 << CELL_BITS
SPREAD = 8
"""Standard deviations that the inner cells of a dimension cover; the outer two take the tails."""
SAMPLE = 4096
"""Vectors from which the cells' widths are chosen. They change the work, never the result."""
SCALE = 64
LARGEST = 1 << 26
"""Components beyond this size count as this size, so that squared distances fit in 64 bits."""


class Cells:
    """The cells of every dimension: lowest and highest component of each."""

    def __init__(self, sample: np.ndarray):
        width = np.maximum(1, np.ceil(SPREAD * sample.std(axis=0) / CELLS)).astype(np.int64)
        first = np.round(sample.mean(axis=0)).astype(np.int64) - width * CELLS // 2
        self.low = first[:, None] + width[:, None] * np.arange(CELLS)
        self.high = self.low + width[:, None] - 1
        self.first, self.width = first, width
        self.low[:, 0], self.high[:, -1] = -LARGEST, LARGEST
        self.narrow = self.low == self.high

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each component."""
        return np.clip((vectors - self.first) // self.width, 0, CELLS - 1).astype(np.uint8)

    def told_by(self, cells: np.ndarray) -> np.ndarray:
        """Whether all cells of a vector hold one component only."""
        return self.narrow[np.arange(cells.shape[1]), cells].all(axis=1)


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def _tables(cells: Cells, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest squared distance by dimension, cell and centroid."""
    below = cells.low[:, :, None] - centroids.T[:, None, :]
    above = centroids.T[:, None, :] - cells.high[:, :, None]
    return np.maximum(np.maximum(below, above), 0) ** 2, np.maximum(np.abs(below), np.abs(above)) ** 2


def _rows(batches: Iterator[pa.RecordBatch], cells: Cells) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """(batch, cells, components as far as the cells tell them, rows whose vector is stored)."""
    dims = len(cells.low)
    for batch in batches:
        if len(batch):
            packed = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(-1, dims)
            stored = np.flatnonzero(batch.column("vector").is_valid().to_numpy(zero_copy_only=False))
            yield batch, packed, cells.low[np.arange(dims), packed], stored


def _vectors(batch: pa.RecordBatch, rows: np.ndarray, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("vector").take(pa.array(rows)).to_pylist()), np.int32).reshape(-1, dims).astype(np.int64)


def _nearest(batch: pa.RecordBatch, packed: np.ndarray, stored: np.ndarray, tables: tuple[np.ndarray, np.ndarray], centroids: np.ndarray) -> np.ndarray:
    """The number of each vector's nearest centroid; of equally near ones, the smallest."""
    least = np.zeros((len(packed), len(centroids)), np.int64)
    most = least.copy()
    for d in range(packed.shape[1]):
        least += tables[0][d, packed[:, d]]
        most += tables[1][d, packed[:, d]]
    nearest = least.argmin(axis=1)
    open_ones = (least <= most.min(axis=1)[:, None]).sum(axis=1) > 1
    unclear = stored[open_ones[stored]]
    if len(unclear):
        nearest[unclear] = _distances(_vectors(batch, unclear, packed.shape[1]), centroids).argmin(axis=1)
    return nearest


def _sums(cells: Cells, centroids: np.ndarray):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, k, dims = _tables(cells, centroids), len(centroids), len(cells.low)
        sums, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for batch, packed, known, stored in _rows(batches, cells):
            nearest = _nearest(batch, packed, stored, tables, centroids)
            known[stored] = _vectors(batch, stored, dims)
            counts += np.bincount(nearest, minlength=k)
            for cluster in range(k):
                sums[cluster] += known[nearest == cluster].sum(axis=0)
        # One row per cluster and dimension, and one for the number of vectors.
        totals = np.column_stack([sums, counts]).ravel()
        at = np.arange(len(totals))
        yield pa.RecordBatch.from_arrays([pa.array(at // (dims + 1)), pa.array(at % (dims + 1)), pa.array(totals)], ["cluster", "dimension", "total"])

    return add_up


def _assignments(cells: Cells, centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables(cells, centroids)
        for batch, packed, known, stored in _rows(batches, cells):
            nearest = _nearest(batch, packed, stored, tables, centroids)
            known[stored] = _vectors(batch, stored, packed.shape[1])
            distance = ((known - centroids[nearest]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(nearest, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    return assign


def _whole_numbers(column: pa.Array, dims: int) -> np.ndarray:
    components = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    return np.floor(np.clip(components, -LARGEST / SCALE, LARGEST / SCALE) * SCALE).astype(np.int64)


def _approximations(cells: Cells):
    dims = len(cells.low)

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = _whole_numbers(batch.column("vector"), dims)
                packed = cells.of(vectors)
                full = [None if told else v.tobytes() for told, v in zip(cells.told_by(packed), vectors.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array([c.tobytes() for c in packed], pa.binary()), pa.array(full, pa.binary())], ["id", "cells", "vector"]
                )

    return approximate


def cluster_vectors(vectors: DataFrame, id_column: str, vector_column: str, dims: int, clusters: int = 16, rounds: int = 3, seed: str = "1") -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every vector of ``dims`` components.

    A component x counts as floor(64 * x). The first centroids are the vectors
    with the smallest SHA-256 of ``<seed>:<id>``. Each round gives every vector
    to its nearest centroid (squared distance; the smaller number of equally
    near ones) and moves the centroids to the floor of their vectors' mean; a
    centroid without vectors stays. Distances are those after the last round.

    Vectors of another length and those with null or non-finite components are
    left out, other columns ignored. Rows that repeat are vectors of their own.
    A null id counts as empty text. With fewer vectors than ``clusters`` each
    begins as a centroid; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where(
        (F.size("vector") == dims) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    sample = rows.orderBy(order, "vector").limit(max(SAMPLE, clusters)).select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        return spark.createDataFrame([], "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    sample = _whole_numbers(sample, dims)
    cells, centroids = Cells(sample), sample[:clusters]
    index = materialize(rows.mapInArrow(_approximations(cells), "id long, cells binary, vector binary"))
    for _ in range(rounds):
        totals = index.mapInArrow(_sums(cells, centroids), "cluster long, dimension long, total long")
        # clusters * (dims + 1) exact sums, whatever the number of vectors
        found = totals.groupBy("cluster", "dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
        sums = {(r["cluster"], r["dimension"]): int(r["total"]) for r in found}
        centroids = np.array([
            [sums[k, d] // sums[k, dims] for d in range(dims)] if sums[k, dims] else old.tolist() for k, old in enumerate(centroids)
        ])
    assigned = materialize(index.mapInArrow(_assignments(cells, centroids), "id long, cluster int, distance long"))
    inertia = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def per_cluster(values: list) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)

    return assigned.select(
        "id", "cluster", "distance",
        per_cluster([inertia.get(k, 0) for k in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        per_cluster(names).alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings of 64 components in 16 clusters."""
    return cluster_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), "vec_id", "embedding", dims=64).withColumnRenamed("id", "vec_id")
