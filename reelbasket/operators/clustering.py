"""K-means over one-hot encoded baskets.

Centroids are stored as a table with one row per item, so the vocabulary may be of any size. They
are held as integer counts, so their sums do not depend on aggregation order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbasket.operators.baskets import collapse_duplicate_baskets
from reelbasket.runtime.staging import StagedFrame, stage, stage_table

# Smaller distance improvements are treated as rounding error and do not trigger a reassignment.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Clustering:
    """``assignments``: ``basket``, ``cluster_id`` and the squared ``distance`` to its centroid.

    ``profiles``: ``cluster_id``, its ``size``, and the ``mean`` of each ``item`` that occurs in it.
    """

    assignments: DataFrame
    profiles: DataFrame


def cluster_baskets(baskets: DataFrame, k: int) -> Clustering:
    """Group non-empty baskets into ``k`` clusters, or one per distinct basket if there are fewer.

    Duplicate baskets collapse into one weighted point, identified by ``shape``. All points start in
    one cluster. Each iteration assigns them to the nearest centroid and seeds an empty cluster, if
    any, with the highest-cost point. Every change lowers the total cost, and the loop runs until
    convergence. The result does not depend on row order or partitioning.
    """
    baskets = stage(baskets).frame
    id_columns = {"shape": F.monotonically_increasing_id(), "lot": F.xxhash64("items")}
    points = stage_table(collapse_duplicate_baskets(baskets).withColumns(id_columns))
    clusters = range(max(1, min(k, points.rows)))
    point_items = points.frame.select(
        "shape", "weight", "lot", F.explode("items").alias("item")
    )
    assigned_items = point_items.withColumn("cluster_id", F.lit(0))
    assignments = stage(
        points.frame.withColumn("cluster_id", F.lit(0)),
        sizes=_cluster_weights(clusters),
    )
    sizes = assignments.metrics["sizes"]
    while True:
        centroids = _compute_centroids(assigned_items, clusters)
        assignments = _assign_nearest_cluster(assigned_items, centroids, sizes)
        if not points.rows or (all(sizes) and not assignments.metrics["n_moved"]):
            break
        sizes = assignments.metrics["sizes"]
        cluster_id = F.col("cluster_id")
        if not all(sizes):
            seed_point = assignments.metrics["costliest"]
            empty_cluster = sizes.index(0)
            cluster_id = F.when(
                F.col("shape") == seed_point.shape, empty_cluster
            ).otherwise(cluster_id)
            sizes[seed_point.cluster_id] -= seed_point.weight
            sizes[empty_cluster] += seed_point.weight
        point_clusters = assignments.lookup.select(
            "shape", cluster_id.alias("cluster_id")
        )
        assigned_items = point_items.join(point_clusters, "shape")

    clustered_points = points.frame.join(assignments.lookup, "shape")
    clusters_by_items = stage(
        clustered_points.select("items", "cluster_id", "distance")
    )
    size = F.lit(sizes)[F.col("cluster_id")].cast("long")
    profiles = (
        centroids.frame.select(
            "item", F.posexplode("counts").alias("cluster_id", "count")
        )
        .filter(F.col("count") > 0)
        .select(
            "cluster_id",
            size.alias("size"),
            "item",
            (F.col("count") / size).alias("mean"),
        )
    )
    return Clustering(
        baskets.join(clusters_by_items.lookup, "items").drop("items"), profiles
    )


def _cluster_weights(clusters: range) -> Column:
    """Build an aggregate expression for the total weight of each cluster."""
    weights = (
        F.when(F.col("cluster_id") == cluster, F.col("weight")) for cluster in clusters
    )
    return F.array(*(F.zeroifnull(F.sum(weight)) for weight in weights))


def _compute_centroids(assigned_items: DataFrame, clusters: range) -> StagedFrame:
    """Compute per-cluster ``counts`` of the baskets that contain each ``item``."""
    decimal_counts = [
        F.col("counts")[cluster].cast("decimal(18,0)") for cluster in clusters
    ]
    return stage_table(
        assigned_items.groupBy("item").agg(_cluster_weights(clusters).alias("counts")),
        squares=F.array(*(F.sum(count * count) for count in decimal_counts)),
    )


def _assign_nearest_cluster(
    assigned_items: DataFrame, centroids: StagedFrame, sizes: list[int]
) -> StagedFrame:
    """Find each point's nearest ``cluster_id`` and ``distance``. Ties keep the current cluster."""

    def squared_distance_to(cluster: int) -> Column:
        # |x - m|^2 = |x| + |m|^2 - 2 x.m
        if not (size := sizes[cluster]):
            return F.lit(float("inf"))
        squared_norm = float(centroids.metrics["squares"][cluster]) / size**2
        return F.count("*") + squared_norm - 2 * F.sum(F.col("counts")[cluster]) / size

    clusters = range(len(sizes))
    distances = F.col("distances")
    cluster_id = F.col("cluster_id")
    should_move = F.array_min(distances) < distances[cluster_id] - _TOLERANCE
    nearest = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    assignments = (
        assigned_items.join(centroids.lookup, "item")
        .groupBy("shape", "weight", "lot", "cluster_id")
        .agg(F.array(*map(squared_distance_to, clusters)).alias("distances"))
        .withColumns(
            {
                "moved": should_move,
                "cluster_id": F.when(should_move, nearest).otherwise(cluster_id),
            }
        )
        .withColumn("distance", F.greatest(distances[cluster_id], F.lit(0.0)))
    )
    cost = F.struct(F.col("weight") * F.col("distance"), "lot")
    return stage_table(
        assignments.drop("distances"),
        sizes=_cluster_weights(clusters),
        n_moved=F.count_if("moved"),
        costliest=F.max_by(F.struct("shape", "weight", "cluster_id"), cost),
    )
