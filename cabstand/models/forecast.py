"""Forecast a week of hourly pickups per zone with a backtested ensemble of simple rules.

Short-term means track growth, long-term means are more stable, medians are robust to one-off
spikes, and pooled seasonality helps low-volume zones. Each rule is backtested on recent weeks
with a rolling origin, and ensemble weights are fitted per bucket of zones with similar volume.
The baseline is one of the rules, and no data from the forecast week leaks into the weights.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    datediff,
    explode,
    expr,
    floor,
    lit,
    log,
    pmod,
    sequence,
    sort_array,
    sqrt,
    unix_date,
    when,
)

from cabstand.functions.clock import from_epoch_hour, weekend_flag
from cabstand.functions.numbers import or_zero, ratio_or_zero
from cabstand.scratch import materialize

BASELINE_WEEKS = 4
BACKTEST_WEEKS = 4

RULES = (
    "baseline_trips",
    "short_median",
    "long_mean",
    "long_median",
    "mean_at_city_growth",
    "by_hour_of_day",
    "by_city_rhythm",
)

# Long-term rules look back about a quarter. Half-lives of the weighted means are in weeks.
_QUARTER_WEEKS = 12
_HALF_LIFE_WEEKS = {"long": 8, "short": 2}

_HOURS_PER_WEEK = 7 * 24
_CELL_KEYS = ["pulocationid", "day", "hour"]


def forecast_week(trips_df: DataFrame, start: date) -> DataFrame:
    """Return hourly actual, baseline and forecast trips from `start` for each zone with history.

    The baseline is the mean of the same hour of the week over the last four weeks.
    """
    by_zone_hour = trips_df.groupBy("pulocationid", "pickup_date", "pickup_hour")
    return forecast_from_counts(by_zone_hour.agg(count("*").alias("trips")), start)


def forecast_from_counts(hourly_df: DataFrame, start: date) -> DataFrame:
    """Like `forecast_week`, given `trips` per `pulocationid`, `pickup_date` and `pickup_hour`."""
    day_offset = datediff("pickup_date", lit(start))
    counts_df = materialize(
        hourly_df.filter(day_offset < 7).select(
            "pulocationid",
            floor(day_offset / 7).alias("week"),
            pmod(day_offset, lit(7)).alias("day"),
            col("pickup_hour").alias("hour"),
            "trips",
        )
    )
    forecasts_df = materialize(
        _with_rule_forecasts(materialize(_build_forecast_cells(counts_df, start)))
    )
    ensemble = col("baseline_trips")
    for size_bucket, weights in _fit_backtest_weights(forecasts_df).items():
        weighted_sum = sum(
            col(rule) * weight for rule, weight in zip(RULES, weights) if weight
        )
        ensemble = when(col("size") == size_bucket, weighted_sum).otherwise(ensemble)
    base_cols = "pulocationid", "hour_start", "actual_trips", "baseline_trips"
    return forecasts_df.filter("origin = 0").select(
        *base_cols, ensemble.alias("forecast_trips")
    )


def errors(forecast: DataFrame) -> DataFrame:
    """Compute the root mean square error (RMSE) of the forecast and of the baseline."""

    def rmse(col_name: str) -> Column:
        return sqrt(avg((col(col_name) - col("actual_trips")) ** 2))

    return forecast.agg(
        or_zero(F.sum("actual_trips")).alias("actual_trips"),
        rmse("forecast_trips").alias("model_rmse"),
        rmse("baseline_trips").alias("baseline_rmse"),
    )


def fit_ensemble_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return the non-negative weights, summing to 1, that minimise the squared error.

    `gram_matrix` holds the summed products of residuals for each pair of rules. Ties go to the
    ensemble with the fewest rules, then to the earliest rules.
    """
    rule_indices = range(len(gram_matrix))
    scaled = gram_matrix / (np.trace(gram_matrix) or 1)
    best_weights, best_error = None, np.inf
    for subset in (
        list(subset)
        for size in rule_indices
        for subset in combinations(rule_indices, size + 1)
    ):
        regularised = scaled[np.ix_(subset, subset)] + 1e-12 * np.eye(len(subset))
        weights = np.zeros(len(rule_indices))
        weights[subset] = np.linalg.solve(regularised, np.ones(len(subset)))
        weights /= weights.sum()
        if (
            weights.min() >= 0
            and (error := weights @ scaled @ weights) < best_error - 1e-12
        ):
            best_weights, best_error = weights, error
    return best_weights.tolist()


def _build_forecast_cells(counts_df: DataFrame, start: date) -> DataFrame:
    """Build lags and weighted means per zone and hour of the week, as of each `origin` week.

    Only zones with history are included. The weighted means skip days with no trips citywide,
    so that missing data is not treated as zero demand.
    """
    origins = explode(sequence(lit(-BACKTEST_WEEKS), lit(0)))
    age, trips = col("age"), col("trips")
    history_df = counts_df.withColumn("origin", origins).withColumn(
        "age", col("origin") - col("week")
    )
    weights = {
        span: when(age > 0, F.pow(0.5, age / half_life))
        for span, half_life in _HALF_LIFE_WEEKS.items()
    }
    weighted_days = [
        F.sum(weight).alias(f"{span}_days") for span, weight in weights.items()
    ]
    by_origin_day = (
        history_df.select("origin", "age", "day").distinct().groupBy("origin", "day")
    )
    coverage_df = materialize(
        by_origin_day.agg(bool_or(age == 0).alias("is_served"), *weighted_days)
    )
    features = {
        f"ago_{lag}": when(age == lag, trips) for lag in range(_QUARTER_WEEKS + 1)
    }
    features |= {span: trips * weight for span, weight in weights.items()}
    features_df = history_df.groupBy("origin", *_CELL_KEYS).agg(
        *(F.sum(c).alias(name) for name, c in features.items())
    )
    return (
        _build_hourly_grid(
            counts_df.filter("week < 0").select("pulocationid").distinct(), start
        )
        .withColumn("origin", origins)
        .join(features_df, ["origin", *_CELL_KEYS], "left")
        .fillna(0, list(features))
        .join(coverage_df, ["origin", "day"], "left")
        .withColumns({span: ratio_or_zero(span, f"{span}_days") for span in weights})
    )


def _build_hourly_grid(zones_df: DataFrame, start: date) -> DataFrame:
    offset = col("offset")
    offsets = sequence(lit(0), lit(_HOURS_PER_WEEK - 1))
    return zones_df.withColumn("offset", explode(offsets)).select(
        "pulocationid",
        from_epoch_hour(unix_date(lit(start)) * 24 + offset).alias("hour_start"),
        floor(offset / 24).alias("day"),
        pmod(offset, lit(24)).alias("hour"),
    )


def _with_rule_forecasts(cells_df: DataFrame) -> DataFrame:
    """Return each cell's actual trips, forecasts from all `RULES`, and zone `size` bucket."""

    def get_lag_cols(weeks: int) -> list[Column]:
        return [col(f"ago_{i + 1}") for i in range(weeks)]

    def trailing_median(weeks: int) -> Column:
        sorted_lags = sort_array(array(*get_lag_cols(weeks)))
        return (sorted_lags[(weeks - 1) // 2] + sorted_lags[weeks // 2]) / 2

    def rescale(
        source_col: str, target_col: str, *partition_cols: Column | str
    ) -> Column:
        window = Window.partitionBy("pulocationid", "origin", *partition_cols)
        return col(source_col) * ratio_or_zero(
            F.sum(target_col).over(window), F.sum(source_col).over(window)
        )

    hour_keys = ["origin", "day", "hour"]
    city_df = cells_df.groupBy(*hour_keys).agg(
        *(F.sum(span).alias(f"city_{span}") for span in _HALF_LIFE_WEEKS)
    )
    zone_window = Window.partitionBy("pulocationid")
    week_window = Window.partitionBy("pulocationid", "origin")
    weekly_trips = F.sum(when(col("origin") == 0, col("long"))).over(zone_window)
    growth = ratio_or_zero(
        F.sum("city_short").over(week_window), F.sum("city_long").over(week_window)
    )
    base_cols = {
        "size": floor(log(4.0, weekly_trips + 1)),
        "actual_trips": col("ago_0"),
        "baseline_trips": sum(get_lag_cols(BASELINE_WEEKS)) / BASELINE_WEEKS,
        "short_median": trailing_median(BASELINE_WEEKS),
        "quarter_median": trailing_median(_QUARTER_WEEKS),
        "mean_at_city_growth": col("long") * growth,
    }
    seasonal_keys = weekend_flag("hour_start"), "hour"
    rescaled_cols = {
        "long_mean": rescale("long", "short"),
        "long_median": rescale("quarter_median", "short_median"),
        "by_hour_of_day": rescale("city_long", "mean_at_city_growth", *seasonal_keys),
        "by_city_rhythm": rescale("city_long", "mean_at_city_growth"),
    }
    forecasts_df = (
        cells_df.join(city_df, hour_keys)
        .withColumns(base_cols)
        .withColumns(rescaled_cols)
    )
    return forecasts_df.select(
        "origin",
        "pulocationid",
        "hour_start",
        "is_served",
        "size",
        "actual_trips",
        *RULES,
    )


def _fit_backtest_weights(forecasts_df: DataFrame) -> dict[int, list[float]]:
    """Fit ensemble weights per zone size bucket. There are at most 32 buckets to collect."""
    residuals = [f"({rule} - actual_trips)" for rule in RULES]
    products_sql = ", ".join(
        f"sum({left} * {right})" for left in residuals for right in residuals
    )
    backtests_by_size = forecasts_df.filter("origin < 0 AND is_served").groupBy("size")
    return {
        size_bucket: fit_ensemble_weights(np.reshape(sums, (len(RULES), len(RULES))))
        for size_bucket, sums in backtests_by_size.agg(
            expr(f"array({products_sql})")
        ).collect()
    }
