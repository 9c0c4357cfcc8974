"""Clusters of embedding vectors around centroids, computed in whole numbers so that every run gives the same result.

Each round is one pass over the vectors: distances to the centroids, which are literals of the query, then column sums by
cluster. Only the centroids and their sums, one row per cluster, travel to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import scratch_path

CLUSTERS, ROUNDS, DIMENSIONS, SCALE, SEED = 16, 3, 64, 64, 1
LARGEST = 1 << 26  # of a whole-number component; squared distances then fit a long


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """vec_id and vector: each component times scale, rounded down.

    Vectors of another length, or with a component that is null, not finite or beyond LARGEST, are left out.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= LARGEST, F.lit(False)))
    return vectors.where((F.size("embedding") == dimensions) & finite).select("vec_id", scaled.alias("vector"))


def _nearest(centroids: list[list[int]]) -> Column:
    """Squared distance and number of the nearest centroid; of equally near ones the first."""
    def distance(centroid: list[int]) -> Column:
        apart = F.zip_with("vector", F.lit(centroid).cast("array<bigint>"), lambda x, c: x - c)
        return F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d)

    return F.array_min(F.array(*(F.struct(distance(c).alias("distance"), F.lit(k).alias("cluster"))
                                 for k, c in enumerate(centroids))))


def _first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose seeded vec_id has the smallest SHA-256."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [row.vector for row in vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()]


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Centroids after one round: the mean of their vectors, rounded down; those without vectors stay."""
    sums = [F.sum(F.col("vector")[i]) for i in range(len(centroids[0]))]
    found = vectors.select("vector", _nearest(centroids)["cluster"].alias("cluster")).groupBy("cluster").agg(F.count("*"), *sums)
    means = {cluster: [total // n for total in totals] for cluster, n, *totals in found.collect()}
    return [means.get(k, centroid) for k, centroid in enumerate(centroids)]


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """One row per vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid.

    vectors needs vec_id and embedding, an array of numbers; other columns are ignored, and whole_vectors says which rows
    take part. distance is the squared one to the cluster's centroid; cluster_inertia and inertia are its sums over the
    cluster and over all vectors. Repeated rows count each time. A null vec_id is clustered like any other, but only
    becomes a first centroid when there are too few others. Fewer vectors than clusters make fewer clusters.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dimensions, scale)
    centroids = _first_centroids(whole, clusters, seed)
    if not centroids:
        return whole.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "vector centroid")
    for _ in range(rounds):
        centroids = _moved(whole, centroids)
    path = scratch_path(spark, "clustered-vectors")
    whole.select("vec_id", _nearest(centroids).alias("nearest")).select("vec_id", "nearest.*").write.parquet(path)
    placed = spark.read.parquet(path)
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    by_cluster = F.lit([inertia.get(k, 0) for k in range(len(centroids))]).cast("array<bigint>")
    centres = F.array(*(F.lit(c).cast("array<bigint>") for c in centroids))
    return placed.select("vec_id", "cluster", "distance", by_cluster[F.col("cluster")].alias("cluster_inertia"),
                         F.lit(sum(inertia.values())).cast("long").alias("inertia"), centres[F.col("cluster")].alias("centroid"))


def run_cluster_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clusters of all embeddings, with a digest of each vector's centroid."""
    found = cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
