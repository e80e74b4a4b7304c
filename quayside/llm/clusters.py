"""Cluster vectors around centroids with exact integer distances.

Vectors are rounded down to a grid, which makes every distance and every mean
exact: the same table gives the same clusters however it is partitioned. Each
vector's distances to a few fixed pivots are stored once. In every round the
difference between those and a centroid's own distances to the pivots can't
exceed the true distance, so most centroids are ruled out without looking at
the vector; only the rest are measured.

A round reads the stored vectors once and sends one sum per centroid and task.

Nulls and odd rows: vectors that are null, of another length, or hold null or
non-finite components are left out. Vectors too large for 64-bit distances keep
their row, but have no cluster. A null id counts as empty text when the first
centroids are drawn; repeated rows count each; of equally near centroids the one
with the smaller number wins. With fewer vectors than clusters, each is a
centroid; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import stored
from quayside.sources.tables import read_table

CLUSTERS, ROUNDS, COMPONENTS, GRID, SEED = 16, 3, 64, 64, 1


def matrix(column: pa.Array, width: int, dtype: type) -> np.ndarray:
    """A column of lists, all of ``width`` items, as rows of numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), width)


def lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances from each row to ``point``."""
    apart = rows - point
    return np.einsum("ij,ij->i", apart, apart)


def grid_vectors(vectors: DataFrame, components: int, grid: int) -> DataFrame:
    """``vec_id, point``: whole vectors in grid steps; ``point`` is null where distances would not fit 64 bits."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(math.inf), F.lit(False)))  # null and NaN are not
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * grid))
    largest = math.isqrt(2**63 // components) // 2 // grid
    small = F.forall("embedding", lambda x: F.abs(x) < largest)
    return vectors.where((F.size("embedding") == components) & finite).select("vec_id", F.when(small, steps).alias("point"))


def nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid and the squared distance to it."""
    between = np.sqrt(np.array([distances(pivots, c) for c in centroids], dtype=np.float64))
    least = np.zeros((len(points), len(centroids)))
    for i in range(len(pivots)):
        np.maximum(least, np.abs(to_pivots[:, i : i + 1] - between[:, i]), out=least)
    best = np.argmin(least, axis=1)
    found = np.empty(len(points), dtype=np.int64)
    for c in np.unique(best):
        found[best == c] = distances(points[best == c], centroids[c])
    # Room for rounding: both distances are right to far more than 9 digits.
    slack = 1e-9 * (1 + to_pivots.max(axis=1, initial=0) + between.max(initial=0))
    for c in range(len(centroids)):
        left = np.flatnonzero(least[:, c] <= np.sqrt(found.astype(np.float64)) + slack)
        there = distances(points[left], centroids[c])
        nearer = (there < found[left]) | (there == found[left]) & (c < best[left])
        found[left[nearer]], best[left[nearer]] = there[nearer], c
    return best, found


def clusters(
    vectors: DataFrame, count: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS, grid: int = GRID, seed: int = SEED
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` for every vector of ``components`` finite numbers.

    Starts from the ``count`` vectors whose ids have the smallest hashes, which
    also are the pivots; then assigns all vectors and moves the centroids,
    ``rounds`` times, and assigns once more.
    """
    spark = vectors.sparkSession
    points = grid_vectors(vectors, components, grid)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.where("point is not null").orderBy(key, "point").select("point").limit(count).collect()
    pivots = centroids = np.array([r["point"] for r in first], dtype=np.int64).reshape(-1, components)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("point"), components, np.int64)
            there = np.sqrt(np.array([distances(rows, p) for p in pivots], dtype=np.float64).reshape(len(pivots), len(rows)).T)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists(rows), lists(np.ascontiguousarray(there))], ["vec_id", "point", "to_pivots"])

    id_type = points.schema["vec_id"].dataType.simpleString()
    table = points.where("point is not null").mapInArrow(measured, f"vec_id {id_type}, point array<long>, to_pivots array<double>")
    table = stored(table, "pivot-distances")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = matrix(batch.column("point"), components, np.int64)
        return rows, *nearest(rows, matrix(batch.column("to_pivots"), len(pivots), np.float64), centroids, pivots)

    for _ in range(rounds):
        centroids = _moved(table, centroids, assigned)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = stored(table.mapInArrow(labelled, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    sums = {r["cluster"]: r["n"] for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("n")).collect()}
    per_cluster = spark.createDataFrame(
        [(c, _long(sums.get(c, 0)), _long(sum(sums.values())), [int(x) for x in centroids[c]]) for c in range(len(centroids))],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    too_large = points.where("point is null").select("vec_id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("long").alias("distance"))
    return found.unionByName(too_large).join(F.broadcast(per_cluster), "cluster", "left").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def _moved(table: DataFrame, centroids: np.ndarray, assigned) -> np.ndarray:
    """The centroids after one round; one without vectors stays."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            rows, cluster, _ = assigned(batch, centroids)
            for c in np.unique(cluster):
                sums[c] += rows[cluster == c].sum(axis=0)
            sizes += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(sizes[used]), lists(sums[used])], ["cluster", "size", "sums"])

    parts = table.mapInArrow(summed, "cluster int, size long, sums array<long>")
    totals = parts.select("cluster", "size", F.posexplode("sums")).groupBy("cluster", "pos").agg(
        F.sum("size").alias("size"), F.sum(F.col("col").cast("decimal(38,0)")).alias("sum")
    )
    moved = centroids.copy()
    for r in totals.collect():  # one row for each centroid and component
        moved[r["cluster"], r["pos"]] = int(r["sum"]) // r["size"]
    return moved


def _long(n) -> int | None:
    """``n`` if it fits 64 bits."""
    return int(n) if n < 2**63 else None


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster, its distance to the centroid, the clusters' inertia, and a digest of each centroid."""
    found = clusters(read_table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
