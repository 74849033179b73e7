"""K-means clustering of pickup zones and trips."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    floor,
    lit,
    log,
    try_divide,
)

from cabstand.operators.kmeans import (
    fit_initial_centres,
    refine_clusters,
    init_weighted_centres,
    with_nearest_centre,
)
from cabstand.scratch import materialize

_SEGMENT_FEATURES = ("trip_distance", "trip_duration_min", "fare_amount")
_SEGMENT_CELLS_PER_LOG = 20
_SEGMENT_SCHEMA = (
    "segment int, typical_distance double, typical_minutes double, typical_fare double, "
    "trip_count bigint, total_trips bigint"
)


def cluster_zones(valid_trips: DataFrame, k: int = 5, min_trips: int = 20) -> DataFrame:
    """Cluster pickup zones by hourly trip distribution. A cluster's ID is its minimum zone ID."""
    hour_columns = [str(hour) for hour in range(24)]
    counts = array(*hour_columns)
    trip_count = aggregate(counts, lit(0).cast("long"), lambda acc, x: acc + x)
    profiles = materialize(
        valid_trips.groupBy("pulocationid")
        .pivot("pickup_hour", list(range(24)))
        .count()
        .fillna(0)
        .withColumn("trip_count", trip_count)
        .filter(col("trip_count") >= min_trips)
        .withColumn(
            "peak_hour", (array_position(counts, array_max(counts)) - 1).cast("int")
        )
        .withColumns({hour: try_divide(hour, "trip_count") for hour in hour_columns})
    )
    clusters = refine_clusters(
        profiles,
        hour_columns,
        fit_initial_centres(profiles, hour_columns, k),
        k,
        tolerance=1e-12,
    )
    assignments = with_nearest_centre(
        profiles, hour_columns, [cluster.centre for cluster in clusters]
    )
    cluster_ids = assignments.groupBy("cluster").agg(
        F.min("pulocationid").alias("cluster_id")
    )
    return assignments.join(cluster_ids, "cluster").select(
        "pulocationid",
        "trip_count",
        "peak_hour",
        "cluster_id",
        col("distance").alias("centre_distance"),
    )


def segment_trips(
    valid_trips: DataFrame, k: int = 6, tolerance: float = 0.02
) -> DataFrame:
    """Cluster trips into `k` segments by log-transformed distance, duration and fare.

    Initial centres are fitted on a fine grid of weighted cells whose size does not grow with the
    trip count. They are then refined on the full dataset, which usually converges in one pass.
    """
    points = valid_trips.select(
        *(log(feature).alias(feature) for feature in _SEGMENT_FEATURES)
    )
    cell_keys = [
        floor(col(feature) * _SEGMENT_CELLS_PER_LOG) for feature in _SEGMENT_FEATURES
    ]
    grid_cells = materialize(
        points.groupBy(*cell_keys)
        .agg(
            *(avg(feature).alias(feature) for feature in _SEGMENT_FEATURES),
            count("*").alias("trips"),
        )
        .select(*_SEGMENT_FEATURES, "trips")
    )
    initial_centres = init_weighted_centres(grid_cells, _SEGMENT_FEATURES, k, "trips")
    grid_clusters = refine_clusters(
        grid_cells,
        _SEGMENT_FEATURES,
        initial_centres,
        k,
        tolerance * 0.75,
        weight="trips",
    )
    clusters = refine_clusters(
        points,
        _SEGMENT_FEATURES,
        [cluster.centre for cluster in grid_clusters],
        k,
        tolerance,
    )
    total_trips = sum(cluster.size for cluster in clusters)
    segments = [
        (segment_id, *map(math.exp, cluster.centre), cluster.size, total_trips)
        for segment_id, cluster in enumerate(clusters, start=1)
    ]
    return valid_trips.sparkSession.createDataFrame(segments, _SEGMENT_SCHEMA)
