"""The four reports that the batch job publishes alongside the fact table.

Hourly and daily revenue includes fares only. Route revenue includes fares, tips and tolls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from cabstand.operators.quantiles import approx_median
from cabstand.operators.windows import with_rolling_aggregates
from cabstand.reports.definition import (
    AdditiveReport,
    Report,
    mean_per_trip,
    mean_tip_percentage,
)
from cabstand.schema import ROUTE_NAMES

TRAILING_DAYS = 7


def with_trailing_means(days: DataFrame) -> DataFrame:
    """Add 7-day rolling averages ending on each date. Dates without trips are excluded."""
    avg_exprs = {
        "rolling_7d_avg_revenue": avg("total_revenue"),
        "rolling_7d_avg_trips": avg("trip_count"),
    }
    return with_rolling_aggregates(days, avg_exprs, "pickup_date", TRAILING_DAYS)


HOURLY_STATS = AdditiveReport(
    name="hourly_stats",
    keys=("pickup_date", "pickup_hour", "time_of_day"),
    summed=(
        "fare_amount",
        "trip_distance",
        "trip_duration_min",
        "tip_percentage",
        "speed_mph",
        "passenger_count",
    ),
    measures=lambda: {
        "trip_count": F.sum("trips"),
        "total_revenue": F.sum("fare_amount"),
        "avg_fare": mean_per_trip("fare_amount"),
        "avg_distance": mean_per_trip("trip_distance"),
        "avg_duration_min": mean_per_trip("trip_duration_min"),
        "avg_tip_pct": mean_tip_percentage(),
        "avg_speed_mph": mean_per_trip("speed_mph"),
        "total_passengers": F.sum("passenger_count"),
        "revenue_per_trip": mean_per_trip("fare_amount"),
    },
)

ZONE_REVENUE = AdditiveReport(
    name="zone_revenue",
    keys=ROUTE_NAMES,
    summed=(
        "total_amount_with_tip",
        "trip_distance",
        "trip_duration_min",
        "tip_percentage",
    ),
    measures=lambda: {
        "trip_count": F.sum("trips"),
        "total_revenue": F.sum("total_amount_with_tip"),
        "avg_distance": mean_per_trip("trip_distance"),
        "avg_duration": mean_per_trip("trip_duration_min"),
        "avg_tip_pct": mean_tip_percentage(),
    },
    min_trips=100,
    highest_first="total_revenue",
)

DAILY_SUMMARY = AdditiveReport(
    name="daily_summary",
    keys=("pickup_date", "is_weekend"),
    detail=("pulocationid",),
    summed=("fare_amount", "trip_distance", "trip_duration_min", "tip_percentage"),
    measures=lambda: {
        "trip_count": F.sum("trips"),
        "total_revenue": F.sum("fare_amount"),
        "avg_fare": mean_per_trip("fare_amount"),
        "avg_distance": mean_per_trip("trip_distance"),
        "avg_duration": mean_per_trip("trip_duration_min"),
        "avg_tip_pct": mean_tip_percentage(),
        "unique_pickup_zones": count("pulocationid"),
    },
    across_rows=with_trailing_means,
)

DRIVER_PATTERNS = Report(
    name="driver_patterns",
    keys=("pickup_borough", "time_of_day", "is_weekend", "payment_type"),
    measures=lambda: {
        "trip_count": count("*"),
        "avg_fare": avg("fare_amount"),
        "avg_tip_pct": avg("tip_percentage"),
        "avg_distance": avg("trip_distance"),
        "median_fare": approx_median("fare_amount"),
        "median_tip_pct": approx_median("tip_percentage"),
    },
    min_trips=50,
)

# DRIVER_PATTERNS without the medians, which are not additive.
DRIVER_PATTERN_MEANS = AdditiveReport(
    name=DRIVER_PATTERNS.name,
    keys=DRIVER_PATTERNS.keys,
    summed=("fare_amount", "tip_percentage", "trip_distance"),
    measures=lambda: {
        "trip_count": F.sum("trips"),
        "avg_fare": mean_per_trip("fare_amount"),
        "avg_tip_pct": mean_tip_percentage(),
        "avg_distance": mean_per_trip("trip_distance"),
    },
    min_trips=DRIVER_PATTERNS.min_trips,
)

STANDARD_REPORTS = (HOURLY_STATS, ZONE_REVENUE, DAILY_SUMMARY, DRIVER_PATTERNS)
