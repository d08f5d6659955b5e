"""Cluster vectors around centroids of whole numbers, and skip most of the distances.

Components become integers, so distances and means are exact and every run agrees.
After a rotation to the main axes of a sample, each vector is stored with its leading
coordinates and the length of what they leave.  The squared distance of the leading
coordinates plus the squared difference of those lengths never exceeds the squared
distance of the vectors.  Centroids which that bound rules out are skipped; the others
are compared in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import texts as T
from shelfspark.llm.components import stored
from shelfspark.sources.tables import read_table

#: Coordinates that are stored beside each vector.
LEADING = 16
#: Vectors that fit the rotation, about.  It decides how much is skipped, never the result.
SAMPLE = 5000
#: Integers beyond this could overflow a distance.
LARGEST = 1 << 27
#: Vectors compared at once.
BLOCK = 4096


class Rotation:
    """The main axes of a sample, and the bound they give."""

    def __init__(self, sample: np.ndarray):
        self.mean = sample.mean(0)
        spread = sample - self.mean
        self.axes = np.linalg.eigh(spread.T @ spread)[1][:, ::-1][:, :LEADING]

    def turned(self, whole: np.ndarray) -> np.ndarray:
        """Leading coordinates of each row, and the length of the rest."""
        rows = whole - self.mean
        leading = rows @ self.axes
        rest = np.sqrt(np.maximum((rows**2).sum(1) - (leading**2).sum(1), 0))
        return np.column_stack([leading, rest]).astype(np.float32)

    @staticmethod
    def bounds(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """What each squared distance is at least, with room for rounding."""
        rows, centroids = rows.astype(np.float64), centroids.astype(np.float64)
        squares = (rows**2).sum(1)[:, None] + (centroids**2).sum(1)
        return squares * (1 - 1e-5) - 2 * (rows @ centroids.T) - 1e-3


def nearest(whole: np.ndarray, turned: np.ndarray, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, the first of equals, and its squared distance."""
    least = rotation.bounds(turned, rotation.turned(centroids))
    every = np.arange(len(whole))
    first = least.argmin(1)
    distances = np.full(least.shape, np.iinfo(np.int64).max)
    distances[every, first] = ((whole - centroids[first]) ** 2).sum(1)
    left = least <= distances[every, first][:, None]
    left[every, first] = False
    rows, columns = np.nonzero(left)
    distances[rows, columns] = ((whole[rows] - centroids[columns]) ** 2).sum(1)
    cluster = distances.argmin(1)
    return cluster, distances[every, cluster]


def whole_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """Vectors of ``dims`` usable components as integers: ``vec_id`` and ``whole``."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.where((F.size("embedding") == dims) & usable).select("vec_id", whole.alias("whole"))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(np.int64)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: str = "1"
) -> DataFrame:
    """Assign vectors to the nearest of ``clusters`` centroids after ``rounds`` rounds of moving these to the means.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  A component x
    becomes floor(``scale`` * x).  Centroids start as the vectors whose id, after ``seed`` and
    a colon, has the smallest SHA-256.  Equal distances go to the smaller cluster number, means
    are rounded down, and a centroid without vectors stays where it is.

    Returns per vector ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` (sums of ``distance``) and ``centroid``, an array of integers.  Left out are vectors
    that are null, have another number of components or a null or non-finite one, or whose
    integers reach 2**27.  Repeated rows each count.  A null id counts as an empty one.  With
    fewer vectors than ``clusters`` there are as many centroids as vectors, and an empty
    table gives an empty one.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dims, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    starts = whole.orderBy(order, "whole").limit(clusters).collect()
    centroids = np.array([row["whole"] for row in starts], np.int64).reshape(-1, dims)
    part = F.pmod(F.xxhash64("whole"), F.lit(1 << 30)) <= (1 << 30) * min(1.0, SAMPLE / max(1, whole.count()))
    sample = [row["whole"] for row in whole.where(part).select("whole").collect()]
    rotation = Rotation(np.array([*sample, *centroids.tolist()] or [[0] * dims], np.float64))

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = rotation.turned(_matrix(batch.column("whole"), dims))
            bounds = np.arange(len(turned) + 1) * turned.itemsize * turned.shape[1]
            packed = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(turned), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(turned))]
            )
            yield batch.append_column("turned", packed.cast(pa.binary()))

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    rows = stored(whole.mapInArrow(turn, f"vec_id {id_type}, whole array<int>, turned binary"), "whole_vectors")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for batch in (whole.slice(i, BLOCK) for whole in batches for i in range(0, whole.num_rows, BLOCK)):
            turned = T.flat(batch.column("turned"))[0].view(np.float32).reshape(batch.num_rows, -1)
            yield batch, _matrix(batch.column("whole"), dims), turned

    def moved(centroids: np.ndarray) -> np.ndarray:
        """Means of the vectors nearest to each centroid; a task sends one sum per cluster and component."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), dims + 1), np.int64)
            for _, whole, turned in blocks(batches):
                cluster, _ = nearest(whole, turned, centroids, rotation)
                for k in np.unique(cluster):
                    sums[k, :dims] += whole[cluster == k].sum(0)
                    sums[k, dims] += (cluster == k).sum()
            k, part = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(part), pa.array(sums[k, part])], ["k", "part", "total"])

        totals = rows.select("whole", "turned").mapInArrow(add, "k bigint, part bigint, total bigint")
        sums = np.zeros((len(centroids), dims + 1), np.int64)
        for k, component, total in totals.groupBy("k", "part").agg(F.sum("total")).collect():
            sums[k, component] = total
        counts = sums[:, dims:]
        return np.where(counts > 0, sums[:, :dims] // np.maximum(counts, 1), centroids)

    if len(centroids):
        for _ in range(rounds):
            centroids = moved(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole, turned in blocks(batches):
            cluster, distance = nearest(whole, turned, centroids, rotation)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"],
            )

    assigned = stored(rows.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance bigint"), "clusters")
    sums = {k: total for k, total in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    about = spark.createDataFrame(
        [(k, total, sum(sums.values()), centroids[k].tolist()) for k, total in sums.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>",
    )
    joined = assigned.join(F.broadcast(about), "cluster")  # one row a cluster
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings, with a digest of each centroid."""
    found = cluster_vectors(read_table(spark, sf_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
