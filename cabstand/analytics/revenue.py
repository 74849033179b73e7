"""Revenue analytics. Rankings round to whole cents so that summation order cannot break ties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    grouping,
    isnotnull,
    lit,
    rank,
    row_number,
    when,
)

from cabstand.functions.clock import month_start
from cabstand.functions.logic import first_matching_label
from cabstand.functions.numbers import finite_or_zero
from cabstand.operators.windows import previous_month_value, share_of_total
from cabstand.schema import ROUTE, ROUTE_NAMES


def _with_month(trips_df: DataFrame) -> DataFrame:
    return trips_df.withColumn("month_start", month_start("pickup_date"))


def compute_monthly_growth(valid_df: DataFrame) -> DataFrame:
    """Compute monthly fare revenue, share and rank per zone, with month-over-month comparisons."""
    rank_window = Window.partitionBy("month_start").orderBy(
        F.round("total_revenue", 2).desc()
    )
    previous_revenue = previous_month_value(
        "total_revenue", "month_start", "pulocationid"
    )
    return (
        _with_month(valid_df)
        .groupBy("pulocationid", "month_start")
        .agg(
            count("*").alias("trip_count"), F.sum("fare_amount").alias("total_revenue")
        )
        .withColumns(
            {
                "revenue_share": share_of_total("total_revenue", "month_start"),
                "revenue_rank": rank().over(rank_window),
            }
        )
        .withColumns(
            {
                "growth_ratio": col("total_revenue") / previous_revenue,
                "previous_rank": previous_month_value(
                    "revenue_rank", "month_start", "pulocationid"
                ),
            }
        )
    )


def decompose_revenue_growth(fact_df: DataFrame) -> DataFrame:
    """Decompose monthly fare revenue growth into price, volume and mix, citywide and per borough.

    `volume_factor` is the growth in trip count. `fare_factor` compares actual revenue with the same
    trips priced at their route's mean fare in the previous month. `matched_share` is the fraction
    of trips with such a baseline; the rest use their actual fare. `mix_factor` is the residual:
    the shift between cheaper and more expensive routes.
    """
    area_keys = ("scope", "pickup_borough")
    trips = col("trips")
    revenue = col("revenue")
    previous_fare = col("earlier_fare")
    scopes = explode(lit(["city", "borough"]))
    borough = when(col("scope") == "borough", col("pickup_borough")).alias(
        "pickup_borough"
    )
    monthly_df = (
        _with_month(fact_df)
        .withColumn("scope", scopes)
        .groupBy("month_start", "scope", borough, *ROUTE)
        .agg(count("*").alias("trips"), F.sum("fare_amount").alias("revenue"))
        .withColumn("mean_fare", revenue / trips)
        .withColumn(
            "earlier_fare",
            previous_month_value("mean_fare", "month_start", *area_keys, *ROUTE),
        )
        .groupBy("month_start", *area_keys)
        .agg(
            F.sum(trips).alias("trips"),
            F.sum(revenue).alias("revenue"),
            F.sum(coalesce(trips * previous_fare, revenue)).alias("at_earlier_fares"),
            F.sum(when(previous_fare.isNotNull(), trips).otherwise(0)).alias("matched"),
        )
    )
    previous_revenue = previous_month_value("revenue", "month_start", *area_keys)
    volume_factor = trips / previous_month_value("trips", "month_start", *area_keys)
    return monthly_df.select(
        "month_start",
        *area_keys,
        revenue,
        previous_revenue.alias("previous_revenue"),
        volume_factor.alias("volume_factor"),
        (col("at_earlier_fares") / previous_revenue / volume_factor).alias(
            "mix_factor"
        ),
        (revenue / col("at_earlier_fares")).alias("fare_factor"),
        (col("matched") / trips).alias("matched_share"),
    ).filter(isnotnull("previous_revenue"))


def top_routes(fact_df: DataFrame, places: int = 10) -> DataFrame:
    """Return the top routes per pickup borough by total fares, tips and tolls, including ties."""
    trip_revenue = (
        col("fare_amount")
        + finite_or_zero("tip_amount")
        + finite_or_zero("tolls_amount")
    )
    rank_window = Window.partitionBy("pickup_borough").orderBy(
        F.round("total_revenue", 2).desc()
    )
    return (
        fact_df.groupBy(*ROUTE_NAMES)
        .agg(count("*").alias("trip_count"), F.sum(trip_revenue).alias("total_revenue"))
        .withColumn("revenue_rank", rank().over(rank_window))
        .withColumn("borough_share", share_of_total("total_revenue", "pickup_borough"))
        .filter(col("revenue_rank") <= places)
    )


def rollup(fact_df: DataFrame) -> DataFrame:
    """Roll up fares, tips and tolls by zone, borough, month and overall; `grain` labels the level.

    Trips are pre-aggregated by zone so the rollup does not expand every trip into four rows.
    """
    keys = ("month_start", "pickup_borough", "pickup_zone")
    measures = {
        "trip_count": count("*"),
        "total_fare": F.sum("fare_amount"),
        "total_tips": F.sum(finite_or_zero("tip_amount")),
        "total_tolls": F.sum(finite_or_zero("tolls_amount")),
    }
    levels = dict(
        zip(("total", "month", "borough"), (grouping(key) == 1 for key in keys))
    )
    return (
        _with_month(fact_df)
        .groupBy(*keys)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .rollup(*keys)
        .agg(
            first_matching_label(levels, "zone").alias("grain"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select("grain", *keys, *measures)
    )


def rank_pickup_zones(
    valid_df: DataFrame, places: int = 5, min_trips: int = 50
) -> DataFrame:
    """Return the top pickup zones by fares and tips per occupied hour for each shift type."""
    shift_keys = ("is_weekend", "time_of_day")
    earnings = F.sum(col("fare_amount") + finite_or_zero("tip_amount"))
    occupied_hours = F.sum("trip_duration_min") / 60
    rank_window = Window.partitionBy(*shift_keys).orderBy(
        F.round("earnings_per_hour", 2).desc(), "pulocationid"
    )
    return (
        valid_df.groupBy(*shift_keys, "pulocationid")
        .agg(
            count("*").alias("trip_count"),
            (earnings / occupied_hours).alias("earnings_per_hour"),
        )
        .filter(col("trip_count") >= min_trips)
        .withColumn("zone_rank", row_number().over(rank_window))
        .filter(col("zone_rank") <= places)
        .select(
            *shift_keys, "zone_rank", "pulocationid", "trip_count", "earnings_per_hour"
        )
    )


def compute_payment_mix(fact_df: DataFrame) -> DataFrame:
    """Compute each payment type's share of trips and fares per month and borough.

    Includes the previous month's trip share for comparison.
    """
    keys = ("month_start", "pickup_borough")
    previous_share = previous_month_value(
        "trip_share", "month_start", "pickup_borough", "payment_type"
    )
    return (
        _with_month(fact_df)
        .groupBy(*keys, "payment_type")
        .agg(count("*").alias("trip_count"), F.sum("fare_amount").alias("fares"))
        .withColumn("trip_share", share_of_total("trip_count", *keys))
        .withColumn("fare_share", share_of_total("fares", *keys))
        .withColumn("previous_trip_share", previous_share)
        .drop("fares")
    )
