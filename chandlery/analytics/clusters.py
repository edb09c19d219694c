"""Cluster pairs with similar spread behaviour so that they can share alert thresholds.

Runs k-means from two deterministic initializations, each made by sorting on one feature and
splitting into equal-sized groups. A k-means iteration never increases the cost, so the result is
at least as good as either initial clustering, and it is the same on every run. Only per-cluster
aggregates are collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, inline, lit, struct
from pyspark.sql.types import StructType

from chandlery.analytics.spreads import compute_log_spreads
from chandlery.functions.arithmetic import repeatable_mean
from chandlery.operators.candles import filter_hourly
from chandlery.operators.ordering import add_row_numbers
from chandlery.session import side_by_side
from chandlery.storage.scratch import materialize

Point = tuple[float, float]

_FEATURE_COLUMNS = ("mean_level", "max_level")
_RESULT_SCHEMA = (
    "asset_pair string, mean_level double, max_level double, cluster_id int, "
    "centre_mean double, centre_max double"
)
# K-means has converged when an iteration reduces the cost by no more than this fraction.
_TOLERANCE = 0.001


@dataclass(frozen=True, order=True)
class _ClusteringResult:
    """A k-means result. Points are assigned to ``anchors``; ``centres`` are the cluster means."""

    cost: float
    anchors: list[Point]
    centres: list[Point]


def compute_pair_features(spreads: DataFrame) -> DataFrame:
    """Compute the mean and maximum hourly log spread of each pair."""
    by_pair = compute_log_spreads(filter_hourly(spreads)).groupBy("asset_pair")
    return by_pair.agg(
        repeatable_mean("level").alias(_FEATURE_COLUMNS[0]),
        F.max("level").alias(_FEATURE_COLUMNS[1]),
    )


def cluster_pairs(features: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add each pair's ``cluster_id`` and centroid. IDs are assigned in ascending centroid order.

    Clusters are never empty, so fewer are returned if there are too few distinct points.
    """
    points = materialize(features, "points")
    num_points = points.count()
    if not num_points:
        return points.to(StructType.fromDDL(_RESULT_SCHEMA))

    def fit_from_feature(feature: str) -> _ClusteringResult:
        return _run_kmeans(
            points,
            _initialize_centroids(points, feature, num_points, num_clusters),
            num_clusters,
        )

    best = min(side_by_side(points.sparkSession, fit_from_feature, _FEATURE_COLUMNS))
    nearest = _nearest_centroid(best.anchors)["cluster"]
    cluster_ids = [sorted(best.centres).index(centroid) for centroid in best.centres]
    return points.withColumns(
        {
            "cluster_id": lit(cluster_ids)[nearest],
            "centre_mean": lit([mean_level for mean_level, _ in best.centres])[nearest],
            "centre_max": lit([max_level for _, max_level in best.centres])[nearest],
        }
    )


def _initialize_centroids(
    points: DataFrame, feature: str, num_points: int, num_groups: int
) -> list[Point]:
    """Sort by one feature, split into near-equal groups (larger first) and return their means."""
    size, remainder = divmod(num_points, num_groups)
    group_ends = [
        size * group + min(group, remainder) for group in range(1, num_groups + 1)
    ]
    group = sum((col("place") > end).cast("int") for end in group_ends)
    numbered = add_row_numbers(points, [feature, "asset_pair"], "place")
    centroids = (
        numbered.groupBy(group).agg(*map(repeatable_mean, _FEATURE_COLUMNS)).collect()
    )
    return sorted((mean_level, max_level) for _, mean_level, max_level in centroids)


def _run_kmeans(
    points: DataFrame, centroids: list[Point], num_clusters: int
) -> _ClusteringResult:
    """Run k-means from the given centroids until the cost converges."""
    while True:
        cluster_stats = sorted(
            points.select(
                *_FEATURE_COLUMNS, inline(array(_nearest_centroid(centroids)))
            )
            .groupBy("cluster")
            .agg(
                count("*").alias("size"),
                F.sum("distance").alias("cost"),
                array(*map(repeatable_mean, _FEATURE_COLUMNS)).alias("centre"),
                F.max(array("distance", *_FEATURE_COLUMNS)).alias("farthest"),
            )
            .collect()
        )
        centroids = [centroids[row.cluster] for row in cluster_stats]
        distance, *farthest_point = max(row.farthest for row in cluster_stats)
        if len(centroids) < num_clusters and distance > 0:
            centroids.append(tuple(farthest_point))
            continue
        new_centroids = [tuple(row.centre) for row in cluster_stats]
        cost = sum(row.cost for row in cluster_stats)
        cost_reduction = sum(
            row.size * math.dist(centroid, row.centre) ** 2
            for row, centroid in zip(cluster_stats, centroids)
        )
        if cost_reduction <= _TOLERANCE * cost or cost == 0:
            return _ClusteringResult(cost - cost_reduction, centroids, new_centroids)
        centroids = new_centroids


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and ``cluster`` index."""
    candidates = []
    for index, centroid in enumerate(centroids):
        distance = sum(
            F.pow(col(feature) - value, 2)
            for feature, value in zip(_FEATURE_COLUMNS, centroid)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(index).alias("cluster"))
        )
    return array_min(array(*candidates))
