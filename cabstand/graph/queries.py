"""Graph analyses over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.graph import (
    balancing,
    communities,
    components,
    pagerank,
    paths,
    rebalancing,
)
from cabstand.graph.flows import aggregate_route_flows
from cabstand.sources.dataset import Dataset
from cabstand.sources.deliveries import is_in_newest_file
from cabstand.trips.fact import valid_trips
from cabstand.trips.inputs import read_valid_trips


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank centrality in the trip graph."""
    return pagerank.pagerank(aggregate_route_flows(read_valid_trips(spark, data_dir)))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zone-to-zone travel time matrix from shortest paths over frequent routes."""
    return paths.find_fastest_paths(
        paths.build_reliable_legs(read_valid_trips(spark, data_dir))
    )


def empty_cab_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan daily moves of empty cabs from surplus to shortfall zones, minimizing driving time."""
    trips = read_valid_trips(spark, data_dir)
    return rebalancing.rebalance_cabs(
        trips, paths.find_fastest_paths(paths.build_reliable_legs(trips))
    )


def zone_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into strongly connected components over the main routes."""
    return components.find_zone_components(
        aggregate_route_flows(read_valid_trips(spark, data_dir))
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into largely self-contained service areas using community detection."""
    flows = aggregate_route_flows(read_valid_trips(spark, data_dir))
    return communities.detect_communities(flows, Dataset(spark, data_dir).zones())


def route_matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the historical route matrix to the latest file's pickups and dropoffs per zone."""
    trips = Dataset(spark, data_dir).trips()
    return balancing.balance_routes(valid_trips(trips), is_in_newest_file(trips))
