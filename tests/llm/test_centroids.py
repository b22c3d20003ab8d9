"""Clusters against plain rounds over all distances."""

import hashlib
import math

import numpy as np
import pytest

from ledgerflow.llm.centroids import cluster_vectors, embedding_clusters, nearest, transform


def plain_clusters(rows, start, rounds):
    """(id, cluster, distance, cluster_inertia, inertia, centroid) for each (id, vector)."""
    x = np.array([v for _, v in rows], object)
    centroids = [x[k] for k in start]
    for n in range(rounds + 1):
        distances = np.array([[((v - c) ** 2).sum() for c in centroids] for v in x], object)
        best = distances.argmin(1)
        if n < rounds:
            centroids = [sum(x[best == k]) // (best == k).sum() if (best == k).any() else c for k, c in enumerate(centroids)]
    own = distances.min(1)
    return sorted((i, int(c), int(d), int(own[best == c].sum()), int(own.sum()), centroids[c].tolist())
                  for (i, _), c, d in zip(rows, best, own))


def test_search_equals_all_distances():
    rng = np.random.default_rng(0)
    for scale in (2, 1000, 1 << 25):
        x, centroids = rng.integers(-scale, scale, (300, 16)), rng.integers(-scale, scale, (7, 16))
        centroids[5] = centroids[1]  # a tie, for the smaller number
        distances = ((x[:, None] - centroids) ** 2).sum(2)
        kind = object if scale > 1 << 20 else np.int64
        best, distance = nearest(transform(x).astype(kind), transform(centroids))
        assert (best == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_clusters_of_odd_vectors(spark):
    rng = np.random.default_rng(4)
    usable = [(i, rng.integers(-900, 900, 8).tolist()) for i in range(200)] + [(200 + i, [5] * 8) for i in range(100)]
    odd = [(-1, None), (-2, []), (-3, [1, None] * 4), (-4, [1] * 4)]  # these take no part
    df = spark.createDataFrame([(*r, "x") for r in usable + odd], "vec_id long, vector array<long>, cluster string").repartition(5)
    found = sorted(map(tuple, cluster_vectors(df, clusters=6, rounds=4, size=8).collect()))
    assert found == plain_clusters(usable, range(6), 4)
    assert cluster_vectors(df.where("vec_id < 0"), clusters=6, rounds=4, size=8).count() == 0
    assert cluster_vectors(df.where("vec_id in (1, 2)"), clusters=6, rounds=1, size=8).select("cluster").distinct().count() == 2
    with pytest.raises(ValueError):
        cluster_vectors(df, clusters=2, rounds=1, size=6)


def test_embedding_clusters(spark, odd):
    rows = [(r.vec_id, [math.floor(1024 * x) for x in r.embedding])
            for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()
            if r.embedding and len(r.embedding) == 64 and all(x is not None and math.isfinite(x) for x in r.embedding)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    start = sorted(range(len(rows)), key=lambda k: digest(f"3:{rows[k][0]}"))[:8]
    expected = [(*r[:5], digest(",".join(map(str, r[5])))) for r in plain_clusters(rows, start, 10)]
    assert sorted(map(tuple, embedding_clusters(spark, odd).collect())) == expected
