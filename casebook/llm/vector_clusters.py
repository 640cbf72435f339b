"""k-means on integer vectors, in which every number is exact.

Two centroids are told apart by the sign of one linear form: the normal and the
threshold of the plane halfway between them.  A vector's nearest centroid comes
out of a tournament over these planes, with one sign test for each centroid but
the first, and only the winner's distance is computed.

Every round is one pass over the vectors.  A task adds up its own vectors, Spark
adds up the tasks, and one row for each centroid reaches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.tables import read

SCALE = 1024
# Larger components are left out, so that 64-bit sums of products stay exact.
MAX_COMPONENT = 1 << 26
BLOCK_ROWS = 1 << 14


def integer_vectors(column: pa.Array, size: int, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose vector can be used, and these vectors as ``floor(scale * component)``."""
    lengths = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == size)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64())
    values = pc.fill_null(values, np.nan).to_numpy(zero_copy_only=False).reshape(len(rows), size)
    with np.errstate(over="ignore", invalid="ignore"):
        scaled = np.floor(values * scale)
    fits = (np.abs(scaled) <= MAX_COMPONENT).all(axis=1)
    return rows[fits], scaled[fits].astype(np.int64)


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normals and thresholds for each pair ``(i, j)``: ``normal @ x > threshold`` where ``j`` is nearer."""
    squares = (centroids * centroids).sum(axis=1)
    return 2 * (centroids[None, :, :] - centroids[:, None, :]), squares[None, :] - squares[:, None]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and the squared distance to it; ties go to the smaller number."""
    normals, thresholds = bisectors(centroids)
    winner = np.zeros(len(vectors), np.int64)
    for challenger in range(1, len(centroids)):
        side = np.einsum("nd,nd->n", vectors, normals[winner, challenger]) - thresholds[winner, challenger]
        winner[side > 0] = challenger
    apart = vectors - centroids[winner]
    return winner, np.einsum("nd,nd->n", apart, apart)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(start, BLOCK_ROWS) for start in range(0, len(batch), BLOCK_ROWS))


def first_centroids(vectors: DataFrame, k: int, size: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            rows, scaled = integer_vectors(batch.column("embedding"), size)
            flat = pa.array(scaled.ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, scaled.size + 1, size, dtype=np.int32)), flat)
            yield pa.record_batch([batch.column("vec_id").take(pa.array(rows)), lists], names=["vec_id", "scaled"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    named = vectors.filter("vec_id is not null").select("vec_id", "embedding").mapInArrow(usable, f"vec_id {kind}, scaled array<long>")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = named.orderBy(order, "scaled").limit(k).collect()
    return np.array([row["scaled"] for row in chosen], np.int64).reshape(len(chosen), size)


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """For each cluster that has vectors: how many, the sum of their distances, and their sum."""
    k, size = centroids.shape

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            _, scaled = integer_vectors(batch.column("embedding"), size)
            winner, distance = nearest(scaled, centroids)
            found = np.unique(winner)
            of = [winner == c for c in found]
            columns = [pa.array(found), pa.array([int(m.sum()) for m in of], pa.int64())]
            columns.append(pa.array([int(distance[m].astype(object).sum()) for m in of], pa.decimal128(38, 0)))
            columns.append(pa.array([scaled[m].sum(axis=0) for m in of], pa.list_(pa.int64())))
            yield pa.record_batch(columns, names=["cluster", "n", "distance", "total"])

    parts = vectors.select("embedding").mapInArrow(added, "cluster long, n long, distance decimal(38,0), total array<long>")
    totals = [F.sum(F.get("total", F.lit(i)).cast("decimal(38,0)")).alias(f"t{i}") for i in range(size)]
    rows = parts.groupBy("cluster").agg(F.sum("n"), F.sum("distance"), *totals).collect()
    return {row[0]: (row[1], int(row[2]), [int(x) for x in row[3:]]) for row in rows}


def cluster_vectors(vectors: DataFrame, k: int = 8, size: int = 64, rounds: int = 10, seed: int = 3) -> DataFrame:
    """The nearest of ``k`` centroids for each row of ``vectors(vec_id, embedding)``.

    Components become ``floor(1024 * component)``.  Centroids start as the ``k``
    vectors whose ids hash lowest, and move ``rounds`` times to the mean of their
    vectors, rounded down; one without vectors stays where it is.  Returns
    ``vec_id, cluster, distance`` (squared), the sums of distances over the
    cluster and over all, and a digest of the centroid.

    Vectors of another length, or with a missing, infinite or very large
    component (``MAX_COMPONENT`` after scaling), take no part.  Repeated rows
    count, return and start centroids as often as they occur.  A row without an id is clustered
    but can't start a centroid.  Fewer than ``k`` different vectors give fewer
    clusters, an empty table none.  Other columns are ignored.  The input is
    read once a round, so store it first if it is costly to compute.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    centroids = first_centroids(vectors, k, size, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema)
    for _ in range(rounds):
        for cluster, (n, _, total) in cluster_sums(vectors, centroids).items():
            centroids[cluster] = [x // n for x in total]
    spread = {cluster: distance for cluster, (_, distance, _) in cluster_sums(vectors, centroids).items()}
    inertia = np.array([spread.get(c, 0) for c in range(len(centroids))], np.int64)
    digests = pa.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            rows, scaled = integer_vectors(batch.column("embedding"), size)
            winner, distance = nearest(scaled, centroids)
            of_all = np.full(len(rows), inertia.sum())
            columns = [batch.column("vec_id").take(pa.array(rows)), winner.astype(np.int32), distance, inertia[winner], of_all]
            yield pa.record_batch([*map(pa.array, columns), digests.take(pa.array(winner))], names=[c.split()[0] for c in schema.split(", ")])

    return vectors.select("vec_id", "embedding").mapInArrow(assigned, schema)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``embeddings`` table in eight clusters."""
    return cluster_vectors(read(spark, folder, "embeddings"))
