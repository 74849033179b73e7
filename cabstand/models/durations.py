"""Predict trip duration from features available at pickup time."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    lit,
    log,
    percentile_approx,
)

from cabstand.models.linear import LinearScore, fit_linear
from cabstand.schema import PICKUP, ROUTE

_NUMERIC_FEATURES = ("log_miles", "log_miles_squared")
_CATEGORICAL_FEATURES = (*ROUTE, "traffic_hour")

# Fall back to five minutes per mile when there is no training data.
_DEFAULT_SCORE = LinearScore(intercept=math.log(5))

# Distance offset for start and stop overhead, so even the shortest trip has a nonzero duration.
_STARTING_MILES = 0.1
_DISTANCE_CELLS_PER_LOG = 5


@dataclass(frozen=True)
class DurationModel:
    """Linear regression of log(minutes per mile) on distance, pickup and dropoff zones, and hour.

    Residuals are roughly symmetric on the log scale, so predictions estimate the median
    duration, which keeps the absolute error low.
    """

    log_pace: LinearScore

    @classmethod
    def fit(cls, trips_df: DataFrame) -> DurationModel:
        distance_bin = floor(col("log_miles") * _DISTANCE_CELLS_PER_LOG).alias(
            "distance_cell"
        )
        binned_df = (
            _with_features(trips_df)
            .groupBy(*_CATEGORICAL_FEATURES, distance_bin)
            .agg(
                *(avg(name).alias(name) for name in _NUMERIC_FEATURES),
                avg(log("trip_duration_min") - col("log_miles")).alias("label"),
                count("*").alias("weight"),
            )
        )
        regression = LinearRegression(solver="normal", regParam=1e-4)
        return cls(
            fit_linear(binned_df, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES, regression)
            or _DEFAULT_SCORE
        )

    def predict(self, trips_df: DataFrame) -> DataFrame:
        """Return each trip's input columns, `actual_minutes` and `predicted_minutes`."""
        predicted_minutes = exp(col("score") + col("log_miles"))
        return self.log_pace.apply(_with_features(trips_df)).select(
            PICKUP,
            *ROUTE,
            "trip_distance",
            col("trip_duration_min").alias("actual_minutes"),
            predicted_minutes.alias("predicted_minutes"),
        )


def evaluate_predictions(predictions_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of a training-median baseline."""
    median = train_df.agg(percentile_approx("trip_duration_min", 0.5)).first()[0]
    actual = col("actual_minutes")
    return predictions_df.agg(
        count("*").alias("test_trips"),
        avg(F.abs(actual - col("predicted_minutes"))).alias("model_mae"),
        avg(F.abs(actual - lit(median))).alias("baseline_mae"),
    )


def _with_features(trips_df: DataFrame) -> DataFrame:
    log_miles = log(col("trip_distance") + _STARTING_MILES)
    return trips_df.withColumns(
        {
            "log_miles": log_miles,
            "log_miles_squared": log_miles * log_miles,
            "traffic_hour": col("is_weekend") * 24 + col("pickup_hour"),
        }
    )
