"""Clustering around centroids, with a Walsh-Hadamard search for the nearest one.

Vectors hold whole numbers and as many components as a power of two. Their
Walsh-Hadamard transform is exact and keeps distances, times that number. Its first
coefficients describe a vector coarsely, the later ones finer. The search adds up
squared differences in that order; what the coefficients to come can add lies between
two bounds that need their lengths only, so that centroids which are certainly farther
than another drop out early. The others are compared in all coefficients."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.vectors import is_usable
from ledgerflow.session import new_run_path

SAFE = 1 << 20  # up to this size of components, 64-bit numbers hold every sum for 64 of them


def transform(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, coefficients in natural order."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), n // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
        half *= 2
    return x


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of coefficients the number of the nearest centroid, the smaller one
    among equals, and the squared distance of the vectors themselves."""
    n = x.shape[1]
    sums = np.zeros((len(x), len(centroids)), x.dtype)
    alive = np.ones(sums.shape, bool)
    done, step = 0, 1
    while done < n:
        row, near = np.nonzero(alive)
        difference = x[row, done:done + step] - centroids[near, done:done + step]
        sums[row, near] += (difference * difference).sum(1)
        done, step = done + step, max(1, done + step)
        if done < n:  # the rest adds (|a| - |b|)^2 at least and (|a| + |b|)^2 at most
            a, b = (np.sqrt((v[:, done:].astype(float) ** 2).sum(1)) for v in (x, centroids))
            known = sums.astype(float)
            most = np.where(alive, known + (a[:, None] + b) ** 2, np.inf).min(1)
            alive &= (known + (a[:, None] - b) ** 2) * (1 - 1e-9) <= most[:, None] * (1 + 1e-9)
    best = np.where(alive, sums, sums.max() + 1).argmin(1)
    return best, sums[np.arange(len(x)), best] // n


def _coefficients(column: pa.Array, size: int) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    return x if not x.size or np.abs(x).max() < SAFE * size else x.astype(object)


def _assigned(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(id, cluster, distance) of each row of (id, coefficients)."""
    size = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_coefficients(batch.column(1), size), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()),
                                              pa.array(distance.tolist(), pa.int64())], ["id", "cluster", "distance"])

    return rows.mapInArrow(assign, f"id {dict(rows.dtypes)['id']}, cluster int, distance long")


def _summed(rows: DataFrame, centroids: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(cluster, place, number of vectors, sum of their coefficients at that place):
    as many rows as the centroids have components."""
    size = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(centroids), np.int64)
        total = np.zeros(centroids.shape, object)
        for batch in batches:
            x = _coefficients(batch.column(1), size)
            cluster, _ = nearest(x, centroids)
            for c in np.unique(cluster):
                count[c] += (cluster == c).sum()
                total[c] += x[cluster == c].sum(0)
        for c in np.flatnonzero(count):
            yield pa.RecordBatch.from_arrays(
                [pa.array([c] * size, pa.int32()), pa.array(range(size), pa.int32()), pa.array([count[c]] * size),
                 pa.array(list(map(str, total[c])))], ["cluster", "place", "n", "total"])

    parts = rows.mapInArrow(add, "cluster int, place int, n long, total string")
    return [tuple(map(int, row)) for row in parts.groupBy("cluster", "place").agg(
        F.sum("n"), F.sum(F.col("total").cast("decimal(38,0)"))).collect()]


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, size: int = 64, order: Column | None = None,
                    vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Per vector: its id, ``cluster``, ``distance`` (squared, to its final centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over its cluster and over
    all), and ``centroid``, whole numbers like the vectors.

    Centroids start as the first ``clusters`` vectors by ``order`` (default: the id).
    In each round every vector goes to its nearest centroid, the smaller number among
    equals, and each centroid with vectors becomes their mean, rounded down; at the end
    vectors are assigned once more. Vectors that are null, hold a null or do not have
    ``size`` components, a power of two, take no part. Repeated rows count each time.
    With fewer vectors than ``clusters`` each starts a cluster."""
    spark = vectors.sparkSession
    if size & (size - 1):
        raise ValueError("the number of components must be a power of two")
    kept = (vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<long>").alias("vector"),
                           (F.col(vec_id) if order is None else order).alias("order"))
            .where((F.size("vector") == size) & F.forall("vector", lambda x: x.isNotNull())))
    start = [r.vector for r in kept.orderBy("order", "id", "vector").limit(clusters).collect()]
    path = new_run_path(spark, "coefficients")
    id_type = dict(kept.dtypes)["id"]

    def coefficients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = transform(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * size, x.ravel())],
                ["id", "coefficients"])

    kept.select("id", "vector").mapInArrow(coefficients, f"id {id_type}, coefficients array<long>").write.parquet(path)
    rows = spark.read.parquet(path)
    centroids = np.array(start, np.int64).reshape(-1, size)
    for _ in range(rounds if start else 0):
        sums, counts = transform(centroids).astype(object) * 0, np.zeros(len(centroids), object)
        for cluster, place, n, total in _summed(rows, transform(centroids)):
            counts[cluster], sums[cluster, place] = n, total
        sums = transform(sums) // size  # transforming twice multiplies by the number of components
        centroids = np.array([total // n if n else old for old, n, total in zip(centroids, counts, sums)], np.int64)

    path = new_run_path(spark, "assigned")
    _assigned(rows, transform(centroids)).write.parquet(path)
    found = spark.read.parquet(path)
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = spark.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), x.tolist()) for c, x in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (found.join(F.broadcast(described), "cluster")  # one row for each cluster
            .select(F.col("id").alias(vec_id), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the embeddings, each component taken in steps of 1/1024. The
    first centroids are drawn by a hash of the ids, so that they are the same each time."""
    usable = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(is_usable("embedding"))
    steps = usable.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    drawn = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found = cluster_vectors(steps, clusters=8, rounds=10, order=drawn)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
