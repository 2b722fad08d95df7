"""Centroid clustering of whole-number vectors with a distance matrix that is kept and updated.

Every vector keeps its exact inner products with all centroids. When the centroids move, only the components that changed
are multiplied by their change and added, and the nearest centroid follows from the products and the squared lengths.
Vectors stay where they are; a round sends one partial sum per task and cluster across the network.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecask.plans.tables import read_table, write_and_read

#: Scaled components lie below this, so that inner products of up to 64 of them are exact in 64 bits.
LARGEST = 1 << 28


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """`vec_id` and `vector` (whole numbers floor(scale * x)) of all rows with `width` components that are finite numbers."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    kept = vectors.filter((F.size("embedding") == width) & sound).select("vec_id", scaled.alias("vector"))
    low = F.forall("vector", lambda x: F.abs(x) < LARGEST)
    return kept.withColumn("vector", F.when(low, F.col("vector")).otherwise(
        F.raise_error(F.lit(f"a scaled component is not below {LARGEST}")).cast("array<bigint>")))


def _assign(change: np.ndarray, lengths: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the products of changed components, then find the nearest centroid of every vector."""
    moved = [np.flatnonzero(row) for row in change]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            vectors = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
            products = batch["products"].flatten().to_numpy().reshape(batch.num_rows, -1).copy()
            for centroid, at in enumerate(moved):
                products[:, centroid] += vectors[:, at] @ change[centroid, at]
            squares = np.einsum("ij,ij->i", vectors, vectors)
            distances = squares[:, None] - 2 * products + lengths
            cluster = distances.argmin(axis=1)  # the first of equals
            offsets = pa.array(np.arange(0, products.size + 1, products.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.ListArray.from_arrays(offsets, pa.array(products.ravel())),
                 pa.array(cluster.astype(np.int32)), pa.array(distances[np.arange(len(cluster)), cluster])],
                ["vec_id", "vector", "products", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64,
                    seed: int = 1) -> DataFrame:
    """Assign every vector to one of `clusters` centroids that move `rounds` times to the floor of their vectors' mean.

    `vectors` has `vec_id` and `embedding`; a component x counts as floor(scale * x). Vectors that are null, have another
    number of components than `width`, or hold null or non-finite components take no part; other columns are not read. The
    centroids start as the vectors whose ids have the smallest SHA-256 of `<seed>:<vec_id>`, in that order; there are fewer
    if there are fewer vectors. Vectors without an id are assigned like others and start a centroid only if ids run out.
    Repeated rows count as often as they occur. Equal distances go to the smaller number, and a centroid without vectors
    stays where it is. No vectors give no rows. Scaled components of 2**28 or more raise an error.

    Returns `vec_id`, `cluster`, `distance` (squared), `cluster_inertia` and `inertia` (distances added over the cluster and
    over all) and `centroid_sha256` (of the centroid's components in decimal, joined by commas).
    """
    spark = vectors.sparkSession
    none = F.array_repeat(F.lit(0).cast("bigint"), clusters)
    state = write_and_read(spark, whole_vectors(vectors, width, scale).withColumn("products", none), "clusters")
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = state.select("vector", start.alias("hash")).orderBy(F.asc_nulls_last("hash"), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(len(first), width)
    if len(first) < clusters:
        state = state.withColumn("products", F.slice("products", 1, max(1, len(first))))
    before = np.zeros_like(centroids)
    schema = "vec_id bigint, vector array<bigint>, products array<bigint>, cluster int, distance bigint"
    for last in [False] * rounds + [True]:
        step = _assign(centroids - before, np.einsum("ij,ij->i", centroids, centroids))
        state = write_and_read(spark, state.select("vec_id", "vector", "products").mapInArrow(step, schema), "clusters")
        before, centroids = centroids, centroids.copy()
        if not last:
            sums = [F.sum(F.get("vector", F.lit(at))) for at in range(width)]
            for row in state.groupBy("cluster").agg(F.count("*"), *sums).collect():  # one row per cluster
                centroids[row[0]] = [total // row[1] for total in row[2:]]

    # One row per cluster, so these stay as small as the number of clusters.
    inertia = {row[0]: row[1] for row in state.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    known = spark.createDataFrame([(k, inertia[k], sum(inertia.values()), digests[k]) for k in sorted(inertia)],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return (state.join(F.broadcast(known), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of all embeddings with 64 components."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
