"""k-means with two guarantees that MLlib lacks: non-empty clusters and converged centres."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    expr,
    lit,
    log,
    min_by,
    pmod,
    sqrt,
    try_divide,
    xxhash64,
)

from cabstand.errors import ConvergenceError

Point = tuple[float, ...]

# Above this many dimensions, an unrolled distance expression generates too much code to compile.
_MAX_UNROLLED_AXES = 6


class Cluster(NamedTuple):
    centre: Point
    size: int


def fit_initial_centres(
    points_df: DataFrame, feature_cols: Sequence[str], k: int, seed: int = 1
) -> list[Point]:
    """Return up to `k` centres from MLlib's k-means to initialise `refine_clusters`."""
    if points_df.isEmpty():
        return []
    vectors_df = points_df.select(
        array_to_vector(array(*feature_cols)).alias("features")
    )
    # The block solver fails when there are fewer distinct points than centres.
    kmeans = KMeans(k=k, solver="row", maxIter=50, tol=0.005, seed=seed)
    return [
        tuple(map(float, centre)) for centre in kmeans.fit(vectors_df).clusterCenters()
    ]


def init_weighted_centres(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    weight: str,
    seed: int = 1,
) -> list[Point]:
    """Choose up to `k` centres by weighted k-means++ over all points, which MLlib does not support.

    Each is sampled in proportion to a point's weight times its squared distance to the nearest
    chosen centre, by drawing exponential variates at those rates and taking the minimum.
    """
    centres: list[Point] = []
    for draw in range(k):
        rate = col(weight) * (col("distance") ** 2 if centres else 1)
        uniform = (
            pmod(xxhash64(lit(seed), lit(draw), *feature_cols), 2**52) + 0.5
        ) / 2**52
        sampled_point = min_by(array(*feature_cols), try_divide(-log(uniform), rate))
        (centre,) = (
            with_nearest_centre(points_df, feature_cols, centres)
            .agg(sampled_point)
            .first()
        )
        if centre is None:
            break
        centres.append(tuple(centre))
    return centres


def refine_clusters(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    centres: Sequence[Point],
    k: int,
    tolerance: float,
    max_steps: int = 300,
    weight: str | None = None,
) -> list[Cluster]:
    """Run Lloyd's algorithm until each centre is within `tolerance` of the mean of its points.

    Returns `k` non-empty clusters, or one per distinct point if there are fewer, ordered by
    centre. Each iteration scans the points once and collects at most `k` rows to the driver.
    """
    if not centres:
        return []
    for _ in range(max_steps):
        centres = sorted(centres)
        assigned_df = with_nearest_centre(points_df, feature_cols, centres)
        summaries = sorted(
            _summarise_clusters(assigned_df, feature_cols, weight).collect()
        )
        means = [tuple(cluster.mean) for cluster in summaries]
        splittable = [cluster for cluster in summaries if cluster.low != cluster.high]
        if len(summaries) < k and splittable:
            widest_cluster = max(
                splittable, key=lambda cluster: math.dist(cluster.low, cluster.high)
            )
            means.remove(tuple(widest_cluster.mean))
            means += _split_cluster(widest_cluster)
        elif (
            len(summaries) == len(centres)
            and max(map(math.dist, centres, means)) <= tolerance
        ):
            return [
                Cluster(centre, cluster.size)
                for centre, cluster in zip(centres, summaries)
            ]
        centres = means
    raise ConvergenceError(f"k-means has not settled after {max_steps} steps")


def with_nearest_centre(
    points_df: DataFrame, feature_cols: Sequence[str], centres: Sequence[Point]
) -> DataFrame:
    """Add `cluster`, the index of the nearest centre (the first on ties), and its `distance`."""
    squared_distances = array(
        *(_squared_distance(feature_cols, centre) for centre in centres)
    )
    min_squared = array_min("_squares")
    assignment_cols = {
        "cluster": array_position("_squares", min_squared) - 1,
        "distance": sqrt(min_squared),
    }
    distances_df = points_df.withColumn(
        "_squares", squared_distances.cast("array<double>")
    )
    return distances_df.withColumns(assignment_cols).drop("_squares")


def _squared_distance(feature_cols: Sequence[str], centre: Point) -> Column:
    columns = [f"`{name}`" for name in feature_cols]
    literals = [f"({coord!r}D)" for coord in centre]
    if len(feature_cols) <= _MAX_UNROLLED_AXES:
        diffs = [
            f"({column} - {literal})" for column, literal in zip(columns, literals)
        ]
        return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))
    arrays_sql = f"array({', '.join(columns)}), array({', '.join(literals)})"
    squared_diffs_sql = f"zip_with({arrays_sql}, (a, b) -> (a - b) * (a - b))"
    return expr(
        f"aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)"
    )


def _summarise_clusters(
    assigned_df: DataFrame, feature_cols: Sequence[str], weight: str | None
) -> DataFrame:
    def aggregate_features(sql_template: str) -> Column:
        return expr(
            "array("
            + ", ".join(sql_template.format(f"`{name}`") for name in feature_cols)
            + ")"
        )

    weight_sql = f"`{weight}`" if weight else "1"
    return assigned_df.groupBy("cluster").agg(
        expr(f"sum({weight_sql})").alias("size"),
        aggregate_features(f"sum({{}} * {weight_sql}) / sum({weight_sql})").alias(
            "mean"
        ),
        aggregate_features("min({})").alias("low"),
        aggregate_features("max({})").alias("high"),
    )


def _split_cluster(cluster: Row) -> list[Point]:
    """Return two centres offset slightly to either side of the mean along the widest axis."""
    spans = [high - low for low, high in zip(cluster.low, cluster.high)]
    widest_axis = spans.index(max(spans))
    return [
        tuple(
            coord + offset * (axis == widest_axis)
            for axis, coord in enumerate(cluster.mean)
        )
        for offset in (-max(spans) / 1000, max(spans) / 1000)
    ]
