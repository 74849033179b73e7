"""Analytics queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.analytics import demand, fleet, pricing, revenue, travel_times
from cabstand.sources.dataset import Dataset
from cabstand.trips.inputs import read_fact, read_valid_trips


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average demand per pickup zone for each hour of the week."""
    return demand.compute_weekly_profile(read_valid_trips(spark, data_dir))


def zone_daily_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips and fares per pickup zone, with 7-day rolling averages."""
    return demand.compute_daily_rolling_stats(read_valid_trips(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours in which a zone had far more pickups than in previous weeks."""
    return demand.detect_demand_spikes(read_valid_trips(spark, data_dir))


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip statistics from and to each airport, by month and time of day."""
    zones_df = Dataset(spark, data_dir).zones()
    return demand.compute_airport_traffic(read_valid_trips(spark, data_dir), zones_df)


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts between boroughs per time of day, with shares and reverse flows."""
    return demand.compute_borough_flows(read_fact(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly net inflow (dropoffs minus pickups) per zone, with a running total."""
    return fleet.compute_net_flow(read_valid_trips(spark, data_dir))


def zone_cab_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of empty cab arrivals needed to serve every pickup, per zone and date."""
    return fleet.compute_cab_shortfall(read_valid_trips(spark, data_dir))


def concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupied cab time and peak concurrent trips per hour."""
    return fleet.compute_trip_concurrency(read_valid_trips(spark, data_dir))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wait time statistics from a dropoff to the next pickup in the same zone."""
    return fleet.compute_next_pickup_wait(read_valid_trips(spark, data_dir))


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-route trips that start within five minutes of each other and fit in one cab."""
    return fleet.compute_pooling_potential(read_valid_trips(spark, data_dir))


def zone_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones by monthly fare revenue, with month-over-month growth."""
    return revenue.compute_monthly_growth(read_valid_trips(spark, data_dir))


def revenue_change_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly revenue growth into volume, route mix and like-for-like fare factors."""
    return revenue.decompose_revenue_growth(read_fact(spark, data_dir))


def top_routes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by revenue in each pickup borough."""
    return revenue.top_routes(read_fact(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fares, tips and tolls by month, borough and zone, with subtotals."""
    return revenue.rollup(read_fact(spark, data_dir))


def best_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pickup zones by earnings per occupied hour for each shift type."""
    return revenue.rank_pickup_zones(read_valid_trips(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each payment type, by month and pickup borough."""
    return revenue.compute_payment_mix(read_fact(spark, data_dir))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact p50, p90 and p95 travel times per route and time of day."""
    return travel_times.compute_route_quantiles(read_valid_trips(spark, data_dir))


def congestion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly congestion delay relative to the same routes at night."""
    return travel_times.compute_congestion_delay(read_valid_trips(spark, data_dir))


def daily_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's slowdown relative to comparable trips on other dates."""
    return travel_times.compute_daily_slowdown(read_valid_trips(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is far from their route's median fare."""
    return pricing.detect_fare_outliers(read_valid_trips(spark, data_dir))


def tip_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip distribution over tip percentage bands, by payment type and time of day."""
    return pricing.compute_tip_distribution(read_valid_trips(spark, data_dir))


def distance_decile_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost per mile and per minute for each trip distance decile."""
    return pricing.compute_costs_by_distance_decile(read_valid_trips(spark, data_dir))
