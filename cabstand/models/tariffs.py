"""Estimate each rate code's tariff and detect its change points from observed fares."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    exp,
    greatest,
    isnotnull,
    lag,
    lit,
    log,
    max_by,
    min_by,
    rint,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from cabstand.operators.joins import lookup_join
from cabstand.operators.quantiles import exact_quantiles, histogram
from cabstand.schema import PICKUP
from cabstand.scratch import materialize

# Variance below this fraction of a column's mean square is treated as floating-point error.
_EPSILON = 1e-12

# Fares below half or above twice their date's median price level would bias the fitted tariff.
_OUTLIER_FACTOR = 2.0

# Log price levels are rounded to thousandths to bound the size of each date's histogram.
_LEVEL_STEPS = 1000
_CENT = 0.01


def fit_tariffs(
    trips_df: DataFrame,
    group_cols: Sequence[str] = ("ratecodeid",),
    min_trips: int = 50,
) -> DataFrame:
    """Fit fare = `base_fare` + `per_mile` * miles + `per_minute` * minutes for each group.

    All groups are fitted by least squares in one pass, from their means and covariances. Duration
    is residualised against distance, so the coefficients stay finite when either feature is
    constant or the two are collinear.
    """
    columns = {
        "miles": "trip_distance",
        "minutes": "trip_duration_min",
        "fare": "fare_amount",
    }
    covariance_pairs = [("miles", "minutes"), ("miles", "fare"), ("minutes", "fare")]
    moments_df = trips_df.groupBy(*group_cols).agg(
        count("*").alias("trip_count"),
        *(avg(column).alias(f"avg_{name}") for name, column in columns.items()),
        *(var_pop(column).alias(f"var_{name}") for name, column in columns.items()),
        *(
            covar_pop(columns[a], columns[b]).alias(f"{a}_{b}")
            for a, b in covariance_pairs
        ),
    )

    def slope_or_zero(covariance: Column, variance: Column, feature: str) -> Column:
        mean_square = col(f"var_{feature}") + col(f"avg_{feature}") ** 2
        return when(variance > _EPSILON * mean_square, covariance / variance).otherwise(
            0.0
        )

    var_miles, cov_miles_minutes, cov_miles_fare = map(
        col, ("var_miles", "miles_minutes", "miles_fare")
    )
    pace, gross_per_mile, per_minute, per_mile = map(
        col, ("pace", "gross_per_mile", "per_minute", "per_mile")
    )
    var_delay = col("var_minutes") - pace * cov_miles_minutes
    cov_delay_fare = col("minutes_fare") - pace * cov_miles_fare
    residual_variance = (
        col("var_fare") - gross_per_mile * cov_miles_fare - per_minute * cov_delay_fare
    )
    avg_metered_fare = per_mile * col("avg_miles") + per_minute * col("avg_minutes")
    return (
        moments_df.filter(col("trip_count") >= min_trips)
        .withColumn("pace", slope_or_zero(cov_miles_minutes, var_miles, "miles"))
        .withColumn("gross_per_mile", slope_or_zero(cov_miles_fare, var_miles, "miles"))
        .withColumn("per_minute", slope_or_zero(cov_delay_fare, var_delay, "minutes"))
        .withColumn("per_mile", gross_per_mile - per_minute * pace)
        .withColumn("base_fare", col("avg_fare") - avg_metered_fare)
        .withColumn("rmse", sqrt(greatest(residual_variance, lit(0.0))))
        .select(
            *group_cols,
            "trip_count",
            "avg_fare",
            "base_fare",
            "per_mile",
            "per_minute",
            "rmse",
        )
    )


def tariff_changes(
    trips_df: DataFrame,
    min_days: int = 7,
    min_explained: float = 0.8,
    min_change: float = 0.02,
) -> DataFrame:
    """Detect change points where a rate code's prices rose or fell by at least `min_change`.

    A change point must explain at least `min_explained` of the variance in daily price levels
    over the `min_days` dates on either side, and more than any other candidate on those dates.
    Trip counts and `price_ratio` cover the full periods between change points.
    """
    date_window = Window.partitionBy("ratecodeid").orderBy("pickup_date")
    before_window = date_window.rowsBetween(-min_days, -1)
    after_window = date_window.rowsBetween(0, min_days - 1)
    full_window = date_window.rowsBetween(-min_days, min_days - 1)
    trips = col("trips")
    log_level = col("log_level")
    explained_share = col("explained_share")

    def weighted_mean(value: Column, window: WindowSpec) -> Column:
        return F.sum(trips * value).over(window) / F.sum(trips).over(window)

    shift = weighted_mean(log_level, after_window) - weighted_mean(
        log_level, before_window
    )
    share_before = F.sum(trips).over(before_window) / F.sum(trips).over(full_window)
    variance = (
        weighted_mean(log_level * log_level, full_window)
        - weighted_mean(log_level, full_window) ** 2
    )
    has_full_window = count("*").over(full_window) == 2 * min_days
    is_candidate = has_full_window & (F.abs(shift) >= math.log1p(min_change))
    r_squared = when(
        is_candidate,
        try_divide(shift * shift * share_before * (1 - share_before), variance),
    )
    neighbour_window = date_window.rowsBetween(1 - min_days, min_days - 1)
    is_local_max = max_by("pickup_date", explained_share).over(neighbour_window) == col(
        "pickup_date"
    )
    periods_df = (
        daily_price_levels(trips_df)
        .withColumn("explained_share", r_squared)
        .withColumn("is_step", is_local_max & (explained_share >= min_explained))
        .withColumn("period", count_if("is_step").over(date_window))
        .groupBy("ratecodeid", "period")
        .agg(
            F.min("pickup_date").alias("pickup_date"),
            F.sum(trips).alias("trips"),
            (F.sum(trips * log_level) / F.sum(trips)).alias("log_level"),
            min_by(explained_share, "pickup_date").alias("explained_share"),
        )
    )
    return periods_df.select(
        "ratecodeid",
        col("pickup_date").alias("changed_on"),
        lag(trips).over(date_window).alias("trips_before"),
        trips.alias("trips_after"),
        exp(log_level - lag(log_level).over(date_window)).alias("price_ratio"),
        explained_share,
    ).filter(isnotnull("trips_before"))


def daily_price_levels(trips_df: DataFrame) -> DataFrame:
    """Return total `trips` and median `log_level`, log(fare / tariff), per known rate code and date.

    Dividing by the tariff controls for the mix of short and long trips. Price changes and bad
    fares would bias a least-squares tariff and reintroduce that effect, so the tariff is refitted
    after dropping each date's outliers and normalising fares to a common price level.
    """
    initial_levels_df = _with_log_price_level(
        trips_df, fit_tariffs(trips_df, min_trips=1)
    )
    medians_df = _daily_medians(initial_levels_df).withColumnRenamed(
        "log_level", "usual_level"
    )
    normalised_df = (
        lookup_join(
            initial_levels_df,
            materialize(medians_df),
            ["ratecodeid", "pickup_date"],
            spread_by=[PICKUP],
        )
        .filter(
            F.abs(col("log_level") - col("usual_level")) <= math.log(_OUTLIER_FACTOR)
        )
        .withColumn("fare_amount", col("fare_amount") * exp(-col("usual_level")))
    )
    return _daily_medians(
        _with_log_price_level(trips_df, fit_tariffs(normalised_df, min_trips=1))
    )


def _with_log_price_level(trips_df: DataFrame, tariffs_df: DataFrame) -> DataFrame:
    expected_fare = (
        col("base_fare")
        + col("per_mile") * col("trip_distance")
        + col("per_minute") * col("trip_duration_min")
    )
    log_level = log("fare_amount") - log(greatest(expected_fare, lit(_CENT)))
    joined_df = lookup_join(
        trips_df, materialize(tariffs_df), ["ratecodeid"], spread_by=[PICKUP]
    )
    return joined_df.withColumn("log_level", log_level)


def _daily_medians(levels_df: DataFrame) -> DataFrame:
    keys = ["ratecodeid", "pickup_date"]
    histogram_df = histogram(
        levels_df, keys, rint(col("log_level") * _LEVEL_STEPS) / _LEVEL_STEPS
    )
    return exact_quantiles(histogram_df, keys, {"log_level": 50}, count_as="trips")
