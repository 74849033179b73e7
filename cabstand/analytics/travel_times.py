"""Route travel times and congestion delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    percentile,
    sqrt,
    try_divide,
    when,
)

from cabstand.functions.clock import NIGHT
from cabstand.functions.logic import null_as_false
from cabstand.operators.quantiles import exact_quantiles, histogram
from cabstand.schema import ROUTE
from cabstand.scratch import materialize
from cabstand.trips.features import duration_seconds

_TOTAL_COLUMNS = ("trips", "minutes", "miles")


def compute_route_quantiles(valid_df: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p95 trip durations per route and time of day.

    `buffer_ratio` is p95 / p50: the multiple of the median duration needed to arrive on time 95% of
    the time. The duration cap limits each group to at most 18,000 distinct values.
    """
    keys = [*ROUTE, "time_of_day"]
    percentiles = {"p50_seconds": 50, "p90_seconds": 90, "p95_seconds": 95}
    histogram_df = histogram(valid_df, keys, duration_seconds())
    quantiles_df = exact_quantiles(
        histogram_df, keys, percentiles, count_as="trip_count"
    )
    return quantiles_df.withColumn(
        "buffer_ratio", col("p95_seconds") / col("p50_seconds")
    )


def compute_congestion_delay(
    valid_df: DataFrame, min_night_trips: int = 5
) -> DataFrame:
    """Compare actual and free-flow (night pace) travel time per hour, for weekdays and weekends.

    Each route has its own baseline, so hourly changes in route mix are not mistaken for delay.
    Routes with fewer than `min_night_trips` night trips have no baseline and are excluded.
    """

    def sum_at_night(name: str) -> Column:
        night_value = when(col("time_of_day") == NIGHT, col(name))
        return F.sum(night_value).over(Window.partitionBy(*ROUTE))

    night_pace = sum_at_night("minutes") / sum_at_night("miles")
    return (
        _aggregate_driving_totals(
            valid_df, *ROUTE, "is_weekend", "pickup_hour", "time_of_day"
        )
        .withColumns({"night_trips": sum_at_night("trips"), "night_pace": night_pace})
        .filter(col("night_trips") >= min_night_trips)
        .groupBy("is_weekend", "pickup_hour")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("minutes").alias("actual_minutes"),
            F.sum(col("miles") * col("night_pace")).alias("free_minutes"),
        )
        .withColumn("delay_ratio", try_divide("actual_minutes", "free_minutes"))
    )


def compute_daily_slowdown(
    valid_df: DataFrame, min_baseline_trips: int = 10, threshold: float = 1.1
) -> DataFrame:
    """Compare each date's travel time with a baseline of comparable trips on all other dates.

    Comparable trips share the pickup zone, weekend flag and time of day, so a `slowdown` well above
    1 suggests weather or closures rather than a change in trip mix. With fewer than
    `min_baseline_trips` comparable trips, the baseline falls back to the citywide pace, or to the
    observed pace if that is also unavailable.

    A date is flagged `is_slow` if its slowdown exceeds `threshold` by more than three times its
    `standard_error` and its trip count is at least 10% of the trip-weighted median daily count.
    This prevents a few bad timestamps from being reported as a citywide slowdown.
    """
    shift_keys = ("is_weekend", "time_of_day")
    minutes = col("minutes")
    miles = col("miles")

    def leave_one_out_pace(min_trips: int, *keys: str) -> Column:
        trips, duration, distance = (
            F.sum(name).over(Window.partitionBy(*keys)) - col(name)
            for name in _TOTAL_COLUMNS
        )
        return when(trips >= min_trips, try_divide(duration, distance))

    zone_totals_df = materialize(
        _aggregate_driving_totals(valid_df, "pulocationid", *shift_keys, "pickup_date")
    )
    city_df = zone_totals_df.groupBy(*shift_keys, "pickup_date").agg(
        *(F.sum(n).alias(n) for n in _TOTAL_COLUMNS)
    )
    city_df = city_df.select(
        *shift_keys,
        "pickup_date",
        leave_one_out_pace(1, *shift_keys).alias("city_pace"),
    )
    zone_pace = leave_one_out_pace(min_baseline_trips, "pulocationid", *shift_keys)
    pace = col("pace")
    count = col("trip_count")
    slowdown = col("slowdown")
    daily_df = materialize(
        zone_totals_df.join(city_df, [*shift_keys, "pickup_date"])
        .withColumn("pace", coalesce(zone_pace, "city_pace", minutes / miles))
        .groupBy("pickup_date")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum(minutes).alias("actual_minutes"),
            F.sum(miles * pace).alias("usual_minutes"),
            F.sum("minutes_squared").alias("actual_squares"),
            F.sum(col("minute_miles") * pace).alias("products"),
            F.sum(col("miles_squared") * pace * pace).alias("usual_squares"),
        )
        .withColumn("slowdown", try_divide("actual_minutes", "usual_minutes"))
    )
    (median_count,) = daily_df.agg(percentile(count, 0.5, count)).first()
    residual_ss = col("actual_squares") - 2 * slowdown * col("products")
    residual_ss = greatest(
        residual_ss + slowdown * slowdown * col("usual_squares"), lit(0.0)
    )
    std_error = try_divide(
        sqrt(try_divide(residual_ss * count, count - 1)), "usual_minutes"
    )
    is_slow = (slowdown - 3 * std_error > threshold) & (count * 10 >= lit(median_count))
    return daily_df.select(
        *daily_df.columns[:4],
        slowdown,
        F.round(std_error, 6).alias("standard_error"),
        null_as_false(is_slow).alias("is_slow"),
    )


def _aggregate_driving_totals(valid_df: DataFrame, *keys: str) -> DataFrame:
    minutes = col("trip_duration_min")
    miles = col("trip_distance")
    return valid_df.groupBy(*keys).agg(
        F.count("*").alias("trips"),
        F.sum(minutes).alias("minutes"),
        F.sum(miles).alias("miles"),
        F.sum(minutes * minutes).alias("minutes_squared"),
        F.sum(minutes * miles).alias("minute_miles"),
        F.sum(miles * miles).alias("miles_squared"),
    )
