"""Approximate queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.sinks.stores import output_store
from cabstand.sketches import quantiles, routes
from cabstand.trips.inputs import read_valid_trips


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of fare, distance, duration and speed, by month and overall."""
    return quantiles.monthly_quantiles(read_valid_trips(spark, data_dir))


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store daily route sketches and estimate distinct routes by day, trailing week and to date."""
    daily_sketches = routes.daily_route_sketches(read_valid_trips(spark, data_dir))
    stored_sketches = output_store(spark, output).replace(
        daily_sketches, routes.DAILY_SKETCH_TABLE
    )
    return routes.estimate_distinct_routes(stored_sketches)


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter routes by share of trips for each time of day."""
    return routes.find_frequent_routes(read_valid_trips(spark, data_dir))
