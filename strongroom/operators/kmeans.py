"""K-means from a given initial assignment, which MLlib's Python API does not support."""

from collections.abc import Sequence
from math import dist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.operators.lineage import materialize

Centroids = list[list[float]]


def refine_clusters(
    df: DataFrame,
    feature_cols: Sequence[str],
    cluster_col: str,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Refine ``cluster_col`` with Lloyd's algorithm until no centroid moves more than ``tolerance``.

    Every update lowers the sum of squared distances, so the algorithm always converges and the
    result is no worse than the initial assignment. Identical points end up in the same cluster.
    Only the centroids are collected to the driver.
    """
    points = materialize(
        df.groupBy(cluster_col, *feature_cols).agg(F.count("*").alias("_weight"))
    )
    centroids = _compute_centroids(points, feature_cols, F.col(cluster_col))
    while centroids:
        previous = centroids
        centroids = _compute_centroids(
            points, feature_cols, _nearest_centroid_index(centroids, feature_cols)
        )
        if (
            len(previous) == len(centroids)
            and max(map(dist, previous, centroids)) <= tolerance
        ):
            break
    return df.withColumn(cluster_col, _nearest_centroid_index(centroids, feature_cols))


def _compute_centroids(
    points: DataFrame, feature_cols: Sequence[str], cluster: Column
) -> Centroids:
    weighted_mean = F.array(
        *[
            F.sum(F.col(name) * F.col("_weight")) / F.sum("_weight")
            for name in feature_cols
        ]
    )
    return [
        centroid
        for _, centroid in sorted(points.groupBy(cluster).agg(weighted_mean).collect())
    ]


def _nearest_centroid_index(
    centroids: Centroids, feature_cols: Sequence[str]
) -> Column:
    def squared_distance(centroid: Column) -> Column:
        return sum(
            (F.col(name) - centroid[axis]) ** 2
            for axis, name in enumerate(feature_cols)
        )

    distances = F.transform(
        F.lit(centroids).cast("array<array<double>>"), squared_distance
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
