"""k-means over whole-number vectors that skips distances which can't matter.

Every vector keeps, for each centroid, a lower bound of its distance and the
round in which that distance was last computed. All earlier centroids are kept
too, so a bound is loosened by how far the centroid lies from where it was in
that round, rather than by the length of the path it took since. Only centroids
whose loosened bound doesn't rule them out are measured again, exactly. Bounds
are whole numbers rounded to the safe side, so the result equals that of
measuring everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import scratch_path

LARGEST = 1 << 26  # of a component; squared distances then fit 64 bits
STATE = ("vec_id long, vector array<int>, cluster int, distance long, bounds array<int>, measured array<int>")


def whole_vectors(vectors: DataFrame, dims: int, scale: float) -> DataFrame:
    """``vec_id`` and ``vector``, the floor of ``scale`` times each component of
    ``embedding``, of the rows with ``dims`` finite components. A component
    beyond 2^26 is an error, as distances would overflow."""
    value = F.col("embedding")
    unusable = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    def number(x: Column) -> Column:
        return F.floor(x.cast("double") * F.lit(float(scale)))

    return vectors.where((F.size(value) == dims) & ~unusable).select("vec_id", F.transform(value, lambda x: F.when(
        F.abs(number(x)) <= LARGEST, number(x)).otherwise(F.raise_error(F.lit("vector component too large")))
        .cast("int")).alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose id and seed have the smallest hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r["vector"] for r in vectors.orderBy(order, "vector").limit(k).collect()], "i8")


def root(x: np.ndarray) -> np.ndarray:
    """The whole part of the square root."""
    r = np.sqrt(x.astype("f8")).astype("i8")
    r -= r * r > x
    return r + ((r + 1) ** 2 <= x)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def nearest(vector: np.ndarray, cluster: np.ndarray, bounds: np.ndarray, measured: np.ndarray,
            history: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """New cluster, squared distance, bounds and rounds of measurement.

    ``history`` holds the centroids of every round, the current ones last."""
    now, rows = history[-1], np.arange(len(vector))
    shift = squared(history, now)
    shift = root(shift) + (root(shift) ** 2 < shift)
    own = squared(vector, now[cluster])
    reach = np.maximum(bounds - shift[measured, np.arange(len(now))], 0)
    possible = reach ** 2 <= own[:, None]
    possible[rows, cluster] = False
    distance = np.full(possible.shape, np.iinfo("i8").max)
    distance[rows, cluster] = own
    for j, centroid in enumerate(now):
        some = np.flatnonzero(possible[:, j])
        distance[some, j] = squared(vector[some], centroid)
    possible[rows, cluster] = True
    best = distance.argmin(1)
    return (best, distance[rows, best], np.where(possible, root(distance), bounds),
            np.where(possible, len(history) - 1, measured))


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype("i8")


def _lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype="i4") * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel().astype("i4")))


def assign(state: DataFrame, history: np.ndarray) -> DataFrame:
    """Move every vector of ``state`` to its nearest current centroid."""
    known = state.sparkSession.sparkContext.broadcast(history)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vector, bounds, measured = (_matrix(batch.column(c), batch.num_rows) for c in ("vector", "bounds", "measured"))
                cluster, distance, bounds, measured = nearest(
                    vector, batch.column("cluster").to_numpy(), bounds, measured, known.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"), pa.array(cluster.astype("i4")), pa.array(distance),
                     _lists(bounds), _lists(measured)], names=batch.schema.names)

    return state.mapInArrow(run, STATE)


def means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of each cluster; a cluster without vectors keeps its centroid."""
    sums = [F.sum(F.get("vector", F.lit(i))) for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, count, *total in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
        moved[cluster] = [t // count for t in total]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: float = 64,
                    seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every usable vector
    after ``rounds`` rounds, and the centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Rows without ``dims`` finite components are left out. Repeated rows and
    rows without an id count as vectors of their own. Ties go to the smaller
    cluster. With fewer than ``k`` vectors there are as many clusters as
    vectors. The state of each round is written to the shared folder, so a lost
    executor costs no earlier round; the driver sees only centroids and sums.
    """
    spark, path = vectors.sparkSession, scratch_path(vectors.sparkSession, "clusters")
    usable = whole_vectors(vectors, dims, scale)
    history = first_centroids(usable, k, seed).reshape(1, -1, dims)
    none = F.array_repeat(F.lit(0), history.shape[1])
    state = usable.select("vec_id", "vector", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"),
                          none.alias("bounds"), none.alias("measured"))
    for step in range(rounds + 1):
        assign(state, history).write.parquet(f"{path}/{step}")
        state = spark.read.schema(STATE).parquet(f"{path}/{step}")
        if step < rounds:
            history = np.concatenate([history, means(state, history[-1])[None]])
    return state.select("vec_id", "cluster", "distance"), history[-1]


def describe_clusters(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add ``cluster_inertia`` and ``inertia``, the distances summed over the
    cluster and over all, and ``centroid_sha256``, a hash of the centroid's
    components joined by commas."""
    sums = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(i, sums.get(i, 0), sum(sums.values()), ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())]
    known = assigned.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid string")
    return assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
