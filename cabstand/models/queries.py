"""Run models on a data directory. Those with a test set write results and metrics to `output`."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabstand.models import anomalies, clusters, durations, forecast, tariffs, tips
from cabstand.sinks.stores import output_store
from cabstand.sources.dataset import Dataset
from cabstand.sources.deliveries import is_in_newest_file
from cabstand.trips.fact import valid_trips
from cabstand.trips.inputs import read_valid_trips

log = logging.getLogger(__name__)


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rate code's base fare, price per mile and price per minute by least squares."""
    return tariffs.fit_tariffs(read_valid_trips(spark, data_dir))


def tariff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and magnitude of each step change in a rate code's prices."""
    return tariffs.tariff_changes(read_valid_trips(spark, data_dir))


def duration_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict trip durations for the latest file with a model trained on the earlier files."""
    train_df, test_df = _train_test_split_by_file(spark, data_dir)
    predictions_df = durations.DurationModel.fit(train_df).predict(test_df)
    return _publish(
        predictions_df,
        "duration_predictions",
        lambda df: durations.evaluate_predictions(df, train_df),
        output,
    )


def tip_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict P(tip >= 20%) for card trips in the latest file, training on the earlier files."""
    train_df, test_df = map(tips.card_trips, _train_test_split_by_file(spark, data_dir))
    predictions_df = tips.TipModel.fit(train_df).predict(test_df)
    return _publish(predictions_df, "tip_predictions", tips.quality, output)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: str = "2023-06-24",
) -> DataFrame:
    """Forecast each zone's hourly pickups for the week beginning at `start` from earlier trips."""
    forecast_df = forecast.forecast_week(
        read_valid_trips(spark, data_dir), date.fromisoformat(start)
    )
    return _publish(forecast_df, "demand_forecast", forecast.errors, output)


def zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into five clusters by daily demand profile."""
    return clusters.cluster_zones(read_valid_trips(spark, data_dir))


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips into six market segments by distance, duration and fare."""
    return clusters.segment_trips(read_valid_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's anomaly score within its peer group, with the main reason."""
    zones_df = Dataset(spark, data_dir).zones()
    return anomalies.score_trips(read_valid_trips(spark, data_dir), zones_df)


def _train_test_split_by_file(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    trips_df = Dataset(spark, data_dir).trips()
    valid_df = valid_trips(trips_df)
    is_latest_file = is_in_newest_file(trips_df)
    return valid_df.filter(~is_latest_file), valid_df.filter(is_latest_file)


def _publish(
    result_df: DataFrame,
    table_name: str,
    evaluate: Callable[[DataFrame], DataFrame],
    output: str | None,
) -> DataFrame:
    """Write a model's result and metrics, log the metrics, and return the stored result."""
    store = output_store(result_df.sparkSession, output)
    stored_df = store.replace(result_df, table_name)
    metrics_df = store.replace(evaluate(stored_df), f"{table_name}_scores")
    log.info("%s: %s", table_name, metrics_df.first().asDict())
    return stored_df
