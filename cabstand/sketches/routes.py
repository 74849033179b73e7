"""Approximate distinct counts and heavy hitters for routes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    inline,
    lit,
    split,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    xxhash64,
)

from cabstand.operators.windows import with_rolling_aggregates
from cabstand.reports.standard import TRAILING_DAYS
from cabstand.schema import ROUTE

DAILY_SKETCH_TABLE = "daily_route_sketches"

# 2**14 hashes: at most 128 KiB per sketch, exact up to 16,384 routes, then a 0.8% standard error.
_LOG_SKETCH_SIZE = 14


def daily_route_sketches(valid_trips: DataFrame) -> DataFrame:
    """Compute the `trip_count` and a theta sketch of `routes` for each pickup date.

    A theta sketch retains the smallest hashes. A self-union trims it to a fixed size, so the result
    depends only on the set of routes, regardless of input order or duplicates.
    """
    sketch = theta_sketch_agg(xxhash64(*ROUTE), _LOG_SKETCH_SIZE)
    return valid_trips.groupBy("pickup_date").agg(
        count("*").alias("trip_count"),
        theta_union(sketch, sketch, _LOG_SKETCH_SIZE).alias("routes"),
    )


def estimate_distinct_routes(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct routes from the daily sketches alone.

    The cumulative estimate unions one sketch per prior quarter with the quarter-to-date sketch.
    """
    union_agg = theta_union_agg("routes", _LOG_SKETCH_SIZE)
    daily_df = daily_sketches.withColumn("quarter", trunc("pickup_date", "quarter"))
    prior_quarters = Window.orderBy("quarter").rowsBetween(
        Window.unboundedPreceding, -1
    )
    quarterly_df = (
        daily_df.groupBy("quarter")
        .agg(union_agg.alias("routes"))
        .select("quarter", union_agg.over(prior_quarters).alias("earlier_quarters"))
    )
    quarter_to_date = union_agg.over(
        Window.partitionBy("quarter").orderBy("pickup_date")
    )
    cumulative_sketch = theta_union(
        "earlier_quarters", quarter_to_date, _LOG_SKETCH_SIZE
    )
    return (
        with_rolling_aggregates(
            daily_df, {"week": union_agg}, "pickup_date", TRAILING_DAYS
        )
        .join(quarterly_df, "quarter")
        .select(
            "pickup_date",
            "trip_count",
            theta_sketch_estimate("routes").alias("routes_day"),
            theta_sketch_estimate("week").alias("routes_7d"),
            theta_sketch_estimate(cumulative_sketch).alias("routes_to_date"),
        )
    )


def find_frequent_routes(valid_trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all routes with at least `min_share` of the trips for each time of day.

    Routes below half of `min_share` are never returned. The frequent-items sketch has a maximum
    error of 3.5 n / (items tracked). It is sized to keep the error below a quarter of `min_share`,
    and the reporting threshold is three quarters of `min_share`.
    """
    threshold = 0.75 * min_share
    top_k = call_function(
        "approx_top_k",
        concat_ws(" ", *ROUTE),
        lit(math.ceil(2 / min_share)),
        lit(math.ceil(20 / min_share)),
    )
    location_ids = split("item", " ")
    return (
        valid_trips.groupBy("time_of_day")
        .agg(count("*").alias("total_trips"), top_k.alias("frequent"))
        .select("time_of_day", "total_trips", inline("frequent"))
        .filter(col("count") >= threshold * col("total_trips"))
        .select(
            "time_of_day",
            *(
                location_ids[index].cast("long").alias(name)
                for index, name in enumerate(ROUTE)
            ),
            col("count").alias("estimated_trips"),
            "total_trips",
        )
    )
