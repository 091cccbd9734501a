"""Clusters of vectors by Lloyd's method, sharded by dimension.

A vector is cut into blocks of columns, and a task works on one block of many
vectors: it knows only its slice of the centroids and gives exact partial
distances.  Adding up the blocks of a vector gives its distances, and thus its
cluster, which goes back to the blocks, where each slice of the centroids
moves to the mean of its vectors.  No task ever holds whole vectors, so
neither their length nor the number of clusters is limited by its memory.

Vectors travel in chunks of bounded size.  The driver sees centroids only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.scratch import saved

CHUNK_ROWS = 4096
BLOCK_COLUMNS = 16
# Squared distances of scaled components within this bound fit into 64 bits.
LARGEST = 1 << 27


@dataclass(frozen=True)
class Clustering:
    """``assigned`` holds ``vec_id``, ``cluster`` and squared ``distance``; ``centroids`` a row for each cluster."""

    assigned: DataFrame
    centroids: np.ndarray


def lists(matrix: np.ndarray) -> pa.Array:
    """A list column with one row, which holds the matrix."""
    return pa.ListArray.from_arrays(pa.array([0, matrix.size], pa.int32()), pa.array(matrix.reshape(-1)))


def whole_numbers(vectors: DataFrame, vector_col: str, dims: int, scale: int) -> DataFrame:
    """``vec_id`` and ``components``, floor(``scale`` * x), of vectors that are complete and finite."""
    components = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(scale * x))
    fits = F.forall(F.col(vector_col).cast("array<double>"), lambda x: F.coalesce(F.abs(scale * x) < LARGEST, F.lit(False)))
    return vectors.where((F.size(vector_col) == dims) & fits).select("vec_id", components.alias("components"))


def cut_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk and block of columns; the first block carries the ids."""
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            rows = batch.slice(start, CHUNK_ROWS)
            matrix = rows.column("components").flatten().to_numpy().reshape(rows.num_rows, -1).astype(np.int32)
            ids = rows.column("vec_id")
            for first in range(0, matrix.shape[1], BLOCK_COLUMNS):
                own_ids = ids if first == 0 else ids[:0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk]), pa.array([first // BLOCK_COLUMNS], pa.int32()),
                     pa.ListArray.from_arrays(pa.array([0, len(own_ids)], pa.int32()), own_ids),
                     lists(matrix[:, first:first + BLOCK_COLUMNS])], names=["chunk", "block", "ids", "slice"])
            chunk += 1


def slices(batch: pa.RecordBatch, dims: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Row number, first column and matrix of each chunk's block."""
    for row, (block, values) in enumerate(zip(batch.column("block").to_pylist(), batch.column("slice"))):
        first = block * BLOCK_COLUMNS
        yield row, first, values.values.to_numpy().reshape(-1, min(BLOCK_COLUMNS, dims - first)).astype(np.int64)


def partial_distances(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Squared distances of each block to its slice of every centroid."""
    def run(batches):
        for batch in batches:
            for row, first, own in slices(batch, centroids.shape[1]):
                centre = centroids[:, first:first + own.shape[1]]
                squares = (own ** 2).sum(1)[:, None] - 2 * own @ centre.T + (centre ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([batch.column("chunk")[row:row + 1], lists(squares)],
                                                 names=["chunk", "distances"])
    return run


def nearest(clusters: int) -> Callable[[pa.Table], pa.Table]:
    """Add up the blocks of a chunk and take each vector's nearest cluster, the first of equals."""
    def run(blocks: pa.Table) -> pa.Table:
        total = sum(values.values.to_numpy() for values in blocks.column("distances")).reshape(-1, clusters)
        cluster = total.argmin(1)
        return pa.table({"chunk": blocks.column("chunk")[:1], "clusters": lists(cluster.astype(np.int32)),
                         "distances": lists(total[np.arange(len(total)), cluster])})
    return run


def column_sums(dims: int, clusters: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The sum of each column of a task's blocks over the vectors of each cluster, and their number."""
    def run(batches):
        sums, members = np.zeros((clusters, dims), np.int64), np.zeros((clusters, dims), np.int64)
        for batch in batches:
            for row, first, own in slices(batch, dims):
                chosen = batch.column("clusters")[row].values.to_numpy() == np.arange(clusters)[:, None]
                sums[:, first:first + own.shape[1]] += chosen.astype(np.int64) @ own
                members[:, first:first + own.shape[1]] += chosen.sum(1)[:, None]
        cluster, column = np.nonzero(members)
        yield pa.RecordBatch.from_arrays([pa.array(cluster.astype(np.int32)), pa.array(column.astype(np.int32)),
                                          pa.array(sums[cluster, column]), pa.array(members[cluster, column])],
                                         names=["cluster", "column", "total", "members"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 16, dims: int = 64, rounds: int = 3, scale: int = 64,
                    seed: int = 1, vector_col: str = "embedding") -> Clustering:
    """Assign vectors to ``clusters`` centroids after ``rounds`` rounds of Lloyd's method, in whole numbers.

    Components become floor(``scale`` * x).  Vectors that are null, of other
    length than ``dims``, or hold a null, non-finite or huge component
    (``scale`` * x beyond 2**27) are left out.  The first centroids are the
    vectors whose ids come first by the SHA-256 of "seed:id"; there are fewer
    than ``clusters`` where there are fewer vectors.  Equally near centroids:
    the lower number wins.  A centroid without vectors stays where it is.
    Repeated rows count as often as they occur.
    """
    kept = whole_numbers(vectors, vector_col, dims, scale)
    blocks = saved(kept.mapInArrow(cut_into_blocks, "chunk long, block int, ids array<{}>, slice array<int>".format(
        vectors.schema["vec_id"].dataType.simpleString())), "vector-blocks", "block")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "components").limit(clusters).collect()
    centroids = np.array([row.components for row in first], np.int64).reshape(-1, dims)

    def assign(purpose: str) -> DataFrame:
        partial = blocks.select("chunk", "block", "slice").mapInArrow(
            partial_distances(centroids), "chunk long, distances array<long>")
        return saved(partial.groupBy("chunk").applyInArrow(
            nearest(len(centroids)), "chunk long, clusters array<int>, distances array<long>"), purpose)

    for _ in range(rounds):
        moved = (blocks.select("chunk", "block", "slice").join(assign("clusters").select("chunk", "clusters"), "chunk")
                 .mapInArrow(column_sums(dims, len(centroids)), "cluster int, column int, total long, members long")
                 .groupBy("cluster", "column").agg(F.sum("total").alias("total"), F.sum("members").alias("members")))
        centroids = centroids.copy()
        for row in moved.collect():
            centroids[row.cluster, row.column] = row.total // row.members
    named = blocks.where("block = 0").select("chunk", "ids").join(assign("assigned"), "chunk")
    rows = named.select(F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), F.col("clusters").alias("cluster"),
                                              F.col("distances").alias("distance"))))
    return Clustering(rows, centroids)
