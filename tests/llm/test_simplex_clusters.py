"""Clusters against k-means over all distances, in whole numbers."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import simplex_clusters
from faultline.llm.queries import clustered_vectors

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(rows, width, scale, clusters, rounds):
    """(id, cluster, distance, cluster's and whole inertia, centroid) of every whole vector."""
    kept = [(i, v) for i, v in rows if v is not None and len(v) == width and all(x is not None and np.isfinite(x) for x in v)]
    points = np.array([[int(np.floor(scale * float(x))) for x in v] for _, v in kept])
    order = sorted(range(len(kept)), key=lambda k: hashlib.sha256(f"1:{kept[k][0]}".encode()).hexdigest())
    centroids = points[order[:clusters]].copy()
    for step in range(rounds + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest, least = distances.argmin(axis=1), distances.min(axis=1)
        for c in set(nearest.tolist()) if step < rounds else ():
            centroids[c] = points[nearest == c].sum(axis=0) // (nearest == c).sum()
    return sorted((i, int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), tuple(centroids[c].tolist())) for (i, _), c, d in zip(kept, nearest, least))


def found_in(df):
    return sorted((*r[:3], r.cluster_inertia, r.inertia, tuple(r.centroid)) for r in df.collect())


@pytest.mark.parametrize("kinds", [1, 3, 200])
def test_clusters_equal_brute_force(spark, kinds):
    """Also with vectors that repeat, so that distances tie and pivots coincide."""
    rng = np.random.default_rng(kinds)
    vectors = rng.normal(size=(kinds, 6)).astype(np.float32)[rng.integers(0, kinds, 300)]
    odd = [None, [], [1.0] * 5, [1.0] * 7, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("-inf")] * 6]
    rows = [*enumerate(vectors.tolist()), *enumerate(odd, 1000)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumns({c: F.lit("x") for c in ("id", "vector", "cluster", "distance", "point")})
    assert found_in(simplex_clusters.cluster(df, width=6, scale=8, clusters=5)) == brute_force(rows, 6, 8, 5, 3)


def test_bounds_hold_and_exclude(spark):
    rng = np.random.default_rng(0)
    centers = rng.integers(-500, 500, (12, 20))
    points = (centers[rng.integers(0, 12, 2000)] + rng.integers(-40, 40, (2000, 20))).astype(np.int64)
    simplex = simplex_clusters.Simplex(centers)
    possible = simplex_clusters.possible(simplex.apexes(points), simplex.apexes(centers))
    nearest = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
    assert possible[np.arange(len(points)), nearest].all() and possible.mean() < 0.2


def test_vectors_of_the_tables(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    assert sorted(map(tuple, clustered_vectors(spark, sf0001).collect())) == [(*r[:5], digest(r[5])) for r in brute_force(rows, 64, 64, 16, 3)]


def test_few_rows_and_null_ids(spark):
    assert simplex_clusters.cluster(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, [0.0, 1.0]), (None, [0.0, 1.0]), (3, [5.0, 5.0])]
    found = simplex_clusters.cluster(spark.createDataFrame(rows, SCHEMA), width=2, scale=1).collect()
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in found) == [("3", 0, 0), ("None", 1, 0), ("None", 1, 0)]


def test_components_beyond_exact_distances(spark):
    with pytest.raises(ValueError):
        simplex_clusters.cluster(spark.createDataFrame([(1, [1e30, 0.0])], SCHEMA), width=2)
