"""Trip demand by time and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    equal_null,
    sort_array,
    try_divide,
    unix_date,
    when,
)

from cabstand.functions.clock import month_start
from cabstand.functions.numbers import or_zero
from cabstand.operators.joins import lookup_join
from cabstand.operators.windows import share_of_total
from cabstand.reports.standard import TRAILING_DAYS
from cabstand.schema import PICKUP
from cabstand.scratch import materialize

DAYS_PER_WEEK = 7


def _count_hourly_pickups(valid_df: DataFrame) -> DataFrame:
    keys = ("pulocationid", "pickup_date", "pickup_day_of_week", "pickup_hour")
    return materialize(valid_df.groupBy(*keys).agg(count("*").alias("trip_count")))


def compute_weekly_profile(valid_df: DataFrame) -> DataFrame:
    """Compute average demand per zone for each hour of the week.

    Averages are per service day (a date with at least one trip citywide), so days when a zone has
    no trips count as zero, while dates missing from the data are excluded.
    """
    hourly_df = _count_hourly_pickups(valid_df)
    service_days_df = hourly_df.groupBy("pickup_day_of_week").agg(
        count_distinct("pickup_date").alias("service_days")
    )
    keys = ("pulocationid", "pickup_day_of_week", "pickup_hour")
    return (
        hourly_df.groupBy(*keys)
        .agg(F.sum("trip_count").alias("trip_count"))
        .join(service_days_df, "pickup_day_of_week")
        .select(
            *keys,
            "trip_count",
            "service_days",
            (col("trip_count") / col("service_days")).alias("avg_trips"),
            share_of_total("trip_count", "pulocationid").alias("zone_share"),
        )
    )


def compute_daily_rolling_stats(valid_df: DataFrame) -> DataFrame:
    """Compute daily trips and fares per zone, with 7-day rolling averages and lagged trip count."""
    zone_window = Window.partitionBy("pulocationid").orderBy(unix_date("pickup_date"))
    rolling_window = zone_window.rangeBetween(1 - TRAILING_DAYS, 0)
    week_lag_window = zone_window.rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    return (
        valid_df.groupBy("pulocationid", "pickup_date")
        .agg(
            count("*").alias("trip_count"), F.sum("fare_amount").alias("total_revenue")
        )
        .withColumns(
            {
                "rolling_7d_avg_revenue": avg("total_revenue").over(rolling_window),
                "rolling_7d_avg_trips": avg("trip_count").over(rolling_window),
                "days_in_window": count("*").over(rolling_window).cast("int"),
                "trips_week_before": or_zero(F.sum("trip_count").over(week_lag_window)),
            }
        )
    )


def detect_demand_spikes(
    valid_df: DataFrame,
    weeks: int = 4,
    min_weeks: int = 2,
    factor: float = 2,
    margin: float = 5,
) -> DataFrame:
    """Find hours in which a zone had at least `factor` times its expected pickups plus `margin`.

    The expected count is the mean for the same hour and weekday over the previous `weeks` weeks,
    excluding dates with no trips citywide. At least `min_weeks` baseline dates are required.
    """

    def lookback_window(*keys: str):
        weekday_window = Window.partitionBy("pickup_day_of_week", *keys)
        return weekday_window.orderBy(unix_date("pickup_date")).rangeBetween(
            -weeks * DAYS_PER_WEEK, -1
        )

    hourly_df = _count_hourly_pickups(valid_df)
    weeks_compared = count("*").over(lookback_window()).cast("int")
    eligible_dates_df = (
        hourly_df.select("pickup_date", "pickup_day_of_week")
        .distinct()
        .select("pickup_date", weeks_compared.alias("weeks_compared"))
        .filter(col("weeks_compared") >= min_weeks)
    )
    lookback_trips = F.sum("trip_count").over(
        lookback_window("pulocationid", "pickup_hour")
    )
    expected_trips = try_divide("earlier_trips", "weeks_compared")
    return (
        hourly_df.withColumn("earlier_trips", or_zero(lookback_trips))
        .join(eligible_dates_df, "pickup_date")
        .filter(col("trip_count") >= factor * expected_trips + margin)
        .select(
            "pulocationid",
            "pickup_date",
            "pickup_hour",
            "trip_count",
            "weeks_compared",
            expected_trips.alias("expected_trips"),
        )
    )


def compute_airport_traffic(valid_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Aggregate trips by airport, direction ('from' or 'to'), month and time of day."""
    airports_df = (
        zones_df.filter(col("service_zone") == "Airports")
        .select("locationid")
        .distinct()
    )
    id_cols = [
        PICKUP,
        "time_of_day",
        "passenger_count",
        "fare_amount",
        "trip_duration_min",
    ]
    location_cols = [col("pulocationid").alias("from"), col("dolocationid").alias("to")]
    endpoints_df = valid_df.unpivot(id_cols, location_cols, "direction", "locationid")
    return (
        lookup_join(endpoints_df, airports_df, ["locationid"], spread_by=[PICKUP])
        .groupBy(
            "locationid",
            "direction",
            month_start(PICKUP).alias("month_start"),
            "time_of_day",
        )
        .agg(
            count("*").alias("trip_count"),
            F.sum("passenger_count").alias("total_passengers"),
            avg("fare_amount").alias("avg_fare"),
            avg("trip_duration_min").alias("avg_duration_min"),
        )
    )


def compute_borough_flows(fact_df: DataFrame) -> DataFrame:
    """Build the borough origin-destination matrix per time of day, with reverse flow counts."""
    borough_cols = ("pickup_borough", "dropoff_borough")
    trips = col("trip_count")
    pair_total = F.sum(trips).over(
        Window.partitionBy("time_of_day", sort_array(array(*borough_cols)))
    )
    reverse_count = when(equal_null(*borough_cols), trips).otherwise(pair_total - trips)
    return (
        fact_df.groupBy("time_of_day", *borough_cols)
        .agg(count("*").alias("trip_count"), F.sum("fare_amount").alias("total_fare"))
        .withColumn(
            "origin_share",
            share_of_total("trip_count", "time_of_day", "pickup_borough"),
        )
        .withColumn("reverse_count", reverse_count)
    )
