"""Integer k-means that compares exactly only with centroids which could be the nearest.

Every vector keeps its distances to a few pivots in the form of an apex: the tip
of a simplex whose base are the pivots. Two vectors are at least as far apart as
their apexes, and at most as far as with one apex turned to the other side of
the base. A centroid whose lower bound exceeds the best upper bound is out; the
others are compared in whole numbers, so no rounding decides a result.

Vectors count if they have the wanted number of components, all finite; others
are left out. Repeated rows and null ids stay, the latter last among the
candidates for a start. Components may lie within ``LARGEST``; a larger one is an
error, as squared distances would not fit a long. No vectors give no rows. Only
the id and the vector are read, so other columns can have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.llm.arrow_text import bound_batches, list_array
from faultline.sources.tables import write_table
from faultline.sources.workspace import run_dir

PIVOTS = 8

# A pivot stands at least this share of its distance off the space of those before it.
CLEARANCE = 0.1

# Share of the distances by which rounded bounds may be wrong.
SLACK = 1e-6

# Scaled components up to which squared distances fit a long.
LARGEST = 2**27

# Vectors worked on at once.
BLOCK = 2048


class Simplex:
    """A base of pivots, chosen among ``points``, and the apexes that other points make over it."""

    def __init__(self, points: np.ndarray, most: int = PIVOTS):
        chosen, axes = [0], np.zeros((0, points.shape[1]))
        for i in range(1, len(points)):
            side = (points[i] - points[0]).astype(float)
            rest = side - axes.T @ (axes @ side)
            clear = np.linalg.norm(rest)
            if len(chosen) < most and clear > CLEARANCE * np.linalg.norm(side):
                chosen.append(i)
                axes = np.vstack([axes, rest / clear])
        self.pivots = points[chosen]
        sides = (self.pivots[1:] - self.pivots[0]).astype(float)
        self.squares = (sides**2).sum(axis=1)
        self.solve = np.linalg.inv(np.linalg.cholesky(sides @ sides.T)).T

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """A row for each point: its place along the base, then its height over it."""
        squares = np.column_stack([((points - pivot) ** 2).sum(axis=1) for pivot in self.pivots]).astype(float)
        along = (squares[:, :1] + self.squares - squares[:, 1:]) / 2 @ self.solve
        height = np.sqrt(np.maximum(squares[:, 0] - (along**2).sum(axis=1), 0))
        return np.column_stack([along, height])


def possible(apexes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each of ``apexes``, which of ``others`` may belong to its nearest point."""
    along = ((apexes[:, None, :-1] - others[None, :, :-1]) ** 2).sum(axis=2)
    lower = np.sqrt(along + (apexes[:, None, -1] - others[None, :, -1]) ** 2)
    upper = np.sqrt(along + (apexes[:, None, -1] + others[None, :, -1]) ** 2)
    slack = SLACK * (np.linalg.norm(apexes, axis=1) + np.linalg.norm(others, axis=1).max())
    return lower <= (upper.min(axis=1) + slack)[:, None]


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each point's nearest centroid, the smaller of equals, and the squared distance."""
    clusters, distances = np.zeros(len(points), np.int32), np.zeros(len(points), np.int64)
    for first in range(0, len(points), BLOCK):
        block = slice(first, first + BLOCK)
        row, centroid = np.nonzero(possible(apexes[block], tops))
        exact = ((points[block][row] - centroids[centroid]) ** 2).sum(axis=1)
        order = np.lexsort((centroid, exact, row))
        best = order[np.unique(row[order], return_index=True)[1]]
        clusters[block], distances[block] = centroid[best], exact[best]
    return clusters, distances


def is_whole(vector: str, width: int) -> Column:
    """Whether a vector has ``width`` components, none of them null or infinite or not a number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) == width) & finite, F.lit(False))


def _scaled(vectors: np.ndarray, width: int, scale: int) -> np.ndarray:
    scaled = np.floor(vectors.astype(float).reshape(-1, width) * scale)
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError("a component is too large for exact distances")
    return scaled.astype(np.int64)


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _first_by_hash(vectors: DataFrame, count: int, seed: int) -> list:
    """``count`` vectors in the order of a hash of their ids."""
    mixed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [r.vector for r in vectors.orderBy(mixed.asc_nulls_last(), "vector").limit(count).collect()]


def cluster(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", width: int = 64, scale: int = 64, clusters: int = 16, rounds: int = 3, seed: int = 1,
) -> DataFrame:
    """``id_col``, ``cluster``, ``distance`` (squared, of scaled vectors) and the cluster's ``centroid`` for every whole vector.

    Also ``cluster_inertia`` and ``inertia``, the distances summed over the cluster and over all.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(is_whole("vector", width))
    starts = _first_by_hash(kept, clusters, seed)
    id_field = T.StructField("id", kept.schema["id"].dataType)
    result = T.StructType([id_field, T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    if not starts:
        sums = [T.StructField(c, T.LongType()) for c in ("cluster_inertia", "inertia")]
        nothing = spark.createDataFrame([], T.StructType([*result.fields, *sums, T.StructField("centroid", T.ArrayType(T.LongType()))]))
        return nothing.withColumnRenamed("id", id_col)
    centroids = _scaled(np.array(starts), width, scale)
    simplex = Simplex(centroids)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _scaled(_matrix(batch.column(1), width), width, scale)
            ends = np.arange(1, len(points) + 1)
            apexes = simplex.apexes(points)
            columns = [batch.column(0), list_array(points.astype(np.int32).ravel(), ends * width), list_array(apexes.ravel(), ends * apexes.shape[1])]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "point", "apex"])

    schema = T.StructType([id_field, T.StructField("point", T.ArrayType(T.IntegerType())), T.StructField("apex", T.ArrayType(T.DoubleType()))])
    points = write_table(kept.mapInArrow(project, schema), f"{run_dir(spark, 'simplex_clusters')}/points")
    for _ in range(rounds):
        for row in _sums(points, simplex, centroids, width).collect():
            centroids[row["cluster"]] = [total // row["n"] for total in row["sums"]]

    assign = _assigner(simplex, centroids, width)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, assign(batch)[1:])], names=result.names)

    labelled = write_table(points.mapInArrow(label, result), f"{run_dir(spark, 'simplex_clusters')}/labelled")
    inertia = {r["cluster"]: r["inertia"] for r in labelled.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [(c, own, sum(inertia.values()), centroids[c].tolist()) for c, own in inertia.items()]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return labelled.join(F.broadcast(facts), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _assigner(simplex: Simplex, centroids: np.ndarray, width: int):
    """A function from stored rows to their points, nearest centroids and distances."""
    tops = simplex.apexes(centroids)

    def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = _matrix(batch.column(1), width).astype(np.int64)
        return points, *nearest(points, _matrix(batch.column(2), tops.shape[1]), centroids, tops)

    return assign


def _sums(points: DataFrame, simplex: Simplex, centroids: np.ndarray, width: int) -> DataFrame:
    """(cluster, n, sums): the number of points nearest to each centroid, and their sum by component."""
    assign = _assigner(simplex, centroids.copy(), width)
    count = len(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            own, clusters, _ = assign(batch)
            np.add.at(sums, clusters, own)
            sizes += np.bincount(clusters, minlength=count)
        met = np.flatnonzero(sizes)
        columns = [pa.array(met.astype(np.int32)), pa.array(sizes[met]), list_array(sums[met].ravel(), np.arange(1, len(met) + 1) * width)]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "n", "sums"])

    partial = points.mapInArrow(add, "cluster int, n long, sums array<long>")
    return partial.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
