"""Cluster articles by the shape of their daily views over a month, regardless of volume."""

from math import ceil
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.numeric import scale_by_max, squared_distance, l2_normalize
from footfall.plans.scratch import Checkpoint, materialize

_SHAPES_PER_PARTITION = 100_000
_MAX_ATTEMPTS = 5
_INITIAL_MAX_ITERATIONS = 100


class ClusteringError(RuntimeError):
    """Raised when no k-means attempt converges without empty clusters."""


class Clustering(NamedTuple):
    """The result of clustering time series.

    Attributes:
        assignments: ``title, total_views, cluster, distance`` for each title.
        centres: ``cluster, titles, centre`` for each cluster.
    """

    assignments: DataFrame
    centres: DataFrame


def _fit_kmeans(distinct_shapes: Checkpoint, k: int, seed: int) -> KMeansModel:
    """Fit weighted k-means, retrying with a new seed on empty clusters or non-convergence."""
    # Initialization samples per partition, so partition and sort by value for reproducibility.
    points = (
        distinct_shapes.rows.repartition(
            ceil(distinct_shapes.count / _SHAPES_PER_PARTITION), "shape"
        )
        .sortWithinPartitions("shape")
        .select(array_to_vector("shape").alias("features"), "count")
    )
    kmeans = KMeans(k=k, weightCol="count", predictionCol="cluster", initSteps=3)
    for attempt in range(_MAX_ATTEMPTS):
        max_iterations = _INITIAL_MAX_ITERATIONS << attempt
        model = kmeans.setSeed(seed + attempt).setMaxIter(max_iterations).fit(points)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_nonempty == min(k, distinct_shapes.count)
            and model.summary.numIter < max_iterations
        ):
            return model
    raise ClusteringError(
        f"{num_nonempty} of {k} clusters filled in {model.summary.numIter} iterations"
    )


def cluster_series(series: DataFrame, k: int = 8, seed: int = 0) -> Clustering:
    """Cluster time series with positive totals by shape, defined as the L2-normalized series.

    ``centre`` is the cluster centroid (the mean shape of its titles), and ``distance`` is the
    Euclidean distance to it.

    Raises:
        ClusteringError: if k-means does not converge, or yields fewer than ``k`` clusters when
            the number of distinct shapes allows more.
    """
    scaled = series.withColumn("shape", scale_by_max(F.col("daily_views")))
    shapes = materialize(
        scaled.select(
            "title", "total_views", l2_normalize(F.col("shape")).alias("shape")
        )
    )
    distinct_shapes = Checkpoint(shapes.groupBy("shape").count())
    points = shapes.withColumn("features", array_to_vector("shape"))
    if distinct_shapes.count > 1:
        assignments = _fit_kmeans(distinct_shapes, k, seed).transform(points)
    else:
        assignments = points.withColumn("cluster", F.lit(0))
    centroids = materialize(
        assignments.groupBy("cluster").agg(
            F.count("*").alias("titles"),
            vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"),
        )
    )
    distance = F.sqrt(squared_distance(F.col("shape"), F.col("centre"))).alias(
        "distance"
    )
    # Safe to broadcast: there are at most k centroids.
    with_centroids = assignments.join(F.broadcast(centroids), "cluster")
    return Clustering(
        with_centroids.select("title", "total_views", "cluster", distance), centroids
    )
