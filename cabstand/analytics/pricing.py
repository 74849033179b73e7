"""Fare and tip analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, isnan, lit, when

from cabstand.functions.logic import first_matching_label
from cabstand.functions.numbers import cents
from cabstand.operators.joins import lookup_join
from cabstand.operators.quantiles import cut_points, histogram, median_and_mad
from cabstand.operators.windows import share_of_total
from cabstand.schema import PICKUP, RIDE_KEY, ROUTE
from cabstand.scratch import materialize
from cabstand.trips.features import rounded_tip_percentage

TIP_BAND_LIMITS = (10, 20, 30)


def detect_fare_outliers(
    valid_df: DataFrame,
    min_trips: int = 10,
    mad_threshold: float = 5,
    min_mad_cents: int = 100,
) -> DataFrame:
    """Find trips whose fare is more than `mad_threshold` MADs from their route's median.

    The median and MAD (median absolute deviation) are robust to outliers, unlike the mean and
    standard deviation. `min_mad_cents` prevents small differences from being flagged on flat-fare
    routes, where the MAD is zero.
    """
    fare_cents = cents("fare_amount")
    route_stats_df = materialize(
        median_and_mad(histogram(valid_df, ROUTE, fare_cents), ROUTE, count_as="trips")
        .filter(col("trips") >= min_trips)
        .withColumnsRenamed({"median": "median_cents", "spread": "spread_cents"})
        .drop("trips")
    )
    deviation = fare_cents - col("median_cents")
    trips_df = valid_df.select(*RIDE_KEY, "trip_distance", "fare_amount")
    return (
        lookup_join(trips_df, route_stats_df, ROUTE, spread_by=[PICKUP])
        .filter(
            F.abs(deviation)
            > mad_threshold * greatest("spread_cents", lit(min_mad_cents))
        )
        .withColumn("direction", when(deviation > 0, "high").otherwise("low"))
    )


def compute_tip_distribution(valid_df: DataFrame) -> DataFrame:
    """Compute the trip distribution over tip percentage bands, per payment type and time of day."""
    tip = col("tip_amount")
    bands = {
        "unknown": tip.isNull() | isnan(tip),
        "negative": tip < 0,
        "zero": tip == 0,
    }
    bands |= {f"under_{limit}": col("percentage") < limit for limit in TIP_BAND_LIMITS}
    band = first_matching_label(bands, f"{TIP_BAND_LIMITS[-1]}_plus")
    return (
        valid_df.withColumn("percentage", rounded_tip_percentage())
        .groupBy("payment_type", "time_of_day", band.alias("tip_band"))
        .agg(count("*").alias("trip_count"), avg("fare_amount").alias("avg_fare"))
        .withColumn(
            "band_share", share_of_total("trip_count", "payment_type", "time_of_day")
        )
    )


def compute_costs_by_distance_decile(valid_df: DataFrame) -> DataFrame:
    """Compute unit prices per exact trip distance decile. Equal distances share a decile.

    `ntile` would sort all trips in a single task. Instead, trips are aggregated by distance in one
    scan, and the nine decile boundaries are computed from those aggregates.
    """
    sum_cols = ("fare_amount", "cost_per_mile", "cost_per_minute")
    histogram_df = materialize(
        valid_df.groupBy(col("trip_distance").alias("value")).agg(
            count("*").alias("frequency"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
    distance = col("value")
    trips = F.sum("frequency")
    fares = F.sum("fare_amount")
    decile = sum(
        ((distance > cut).cast("int") for cut in cut_points(histogram_df, 10)), lit(1)
    )
    total_revenue = histogram_df.agg(fares).first()[0]
    return histogram_df.groupBy(decile.alias("decile")).agg(
        trips.alias("trip_count"),
        F.min(distance).alias("min_distance"),
        F.max(distance).alias("max_distance"),
        (F.sum("cost_per_mile") / trips).alias("avg_cost_per_mile"),
        (F.sum("cost_per_minute") / trips).alias("avg_cost_per_minute"),
        (fares / F.sum(distance * col("frequency"))).alias("fare_per_mile"),
        (fares / lit(total_revenue)).alias("revenue_share"),
    )
