"""Cluster series by their daily profile using k-means."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    lit,
    map_from_arrays,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    zip_with,
)

from kpiwatch.functions.numeric import TOLERANCE
from kpiwatch.functions.timegrid import hour_of_day
from kpiwatch.operators.layout import PER_METRIC, Layout
from kpiwatch.operators.series import drop_missing_values
from kpiwatch.runtime import materialize

HOURS = 24

Centroids = dict[int, list[float]]


def day_shapes(points: DataFrame, layout: Layout = PER_METRIC) -> DataFrame:
    """Return each series' ``peak_hour`` and ``shape`` (its standardised hourly means).

    Series with a flat profile or without data for all 24 hours are excluded.
    """
    by_hour = drop_missing_values(points).groupBy(
        *layout.keys, hour_of_day("ts").alias("hour")
    )
    profiles = (
        by_hour.agg(avg("value").alias("mean"))
        .groupBy(*layout.keys)
        .agg(
            sort_array(collect_list(struct("hour", "mean")))["mean"].alias("means"),
            F.max("mean").alias("peak"),
            avg("mean").alias("centre"),
            stddev_pop("mean").alias("spread"),
        )
    )
    is_peak = transform("means", lambda mean: mean >= col("peak") - TOLERANCE)
    shape = transform("means", lambda mean: (mean - col("centre")) / col("spread"))
    return profiles.where(
        (size("means") == HOURS) & (col("spread") > TOLERANCE)
    ).select(
        *layout.keys,
        (array_position(is_peak, True) - 1).cast("int").alias("peak_hour"),
        shape.alias("shape"),
    )


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = 4, convergence_tol: float = 0.001
) -> DataFrame:
    """Return each metric's ``cluster`` and its squared ``distance`` to the cluster's centroid.

    Lloyd's algorithm is initialised by bucketing series on their peak hour and can only improve on
    that assignment. It stops when the fraction of series that would be reassigned is at most
    ``convergence_tol``. Each iteration is one aggregation that collects only a few vectors.
    """
    shapes = materialize(shapes)
    cluster = floor(col("peak_hour") * num_clusters / HOURS).cast("int")
    centroids, _ = _centres(shapes, cluster, lit(False))
    while centroids:
        distances = _distances(centroids)
        nearest = array_min(distances)
        is_closer = (
            nearest["distance"] < _distance_to_cluster(cluster, distances) - TOLERANCE
        )
        next_centroids, reassigned_fraction = _centres(
            shapes, nearest["cluster"], is_closer
        )
        if reassigned_fraction <= convergence_tol:
            break
        cluster = nearest["cluster"]
        centroids = next_centroids
    distance = _distance_to_cluster(cluster, _distances(centroids))
    return shapes.withColumns({"cluster": cluster, "distance": distance}).drop("shape")


def _distance_to_cluster(cluster: Column, distances: Column) -> Column:
    return map_from_arrays(distances["cluster"], distances["distance"])[cluster]


def _distances(centroids: Centroids) -> Column:
    """Return the squared Euclidean distance from ``shape`` to each centroid."""

    def squared_distance(centroid: list[float]) -> Column:
        squared_diffs = zip_with(
            "shape", lit(np.array(centroid)), lambda a, b: (a - b) * (a - b)
        )
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    entries = [
        struct(squared_distance(centroid), lit(cluster_id))
        for cluster_id, centroid in centroids.items()
    ]
    return array(*entries).cast("array<struct<distance: double, cluster: int>>")


def _centres(
    shapes: DataFrame, cluster: Column, is_reassigned: Column
) -> tuple[Centroids, float]:
    """Return each cluster's centroid and the fraction of series where ``is_reassigned`` is true."""
    means = array(*[expr(f"avg(shape[{hour}])") for hour in range(HOURS)])
    aggregates = (
        means.alias("centre"),
        count("*").alias("size"),
        count_if(is_reassigned).alias("moved"),
    )
    rows = (
        shapes.withColumn("cluster", cluster)
        .groupBy("cluster")
        .agg(*aggregates)
        .collect()
    )
    reassigned_fraction = sum(row["moved"] for row in rows) / max(
        1, sum(row["size"] for row in rows)
    )
    return {row["cluster"]: row["centre"] for row in rows}, reassigned_fraction
