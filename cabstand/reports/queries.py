"""Report queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.reports import standard, summaries
from cabstand.reports.definition import Report
from cabstand.sinks.stores import output_store
from cabstand.trips.inputs import read_fact


def hourly_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return trip counts, fare revenue, passengers and mean metrics per date and hour."""
    return _publish(standard.HOURLY_STATS, spark, data_dir, output)


def zone_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return revenue and mean metrics per route with at least 100 trips."""
    return _publish(standard.ZONE_REVENUE, spark, data_dir, output)


def daily_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return daily revenue, trip and pickup zone counts, and 7-day rolling averages."""
    return _publish(standard.DAILY_SUMMARY, spark, data_dir, output)


def driver_patterns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return fare and tip metrics per borough, time of day, weekend and payment type."""
    return _publish(standard.DRIVER_PATTERNS, spark, data_dir, output)


def month_hour_counts(
    spark: SparkSession, data_dir: str, month: int = 1, regroup: bool = False
) -> DataFrame:
    """Count trips by hour of day for one calendar month."""
    return summaries.trips_by_hour(read_fact(spark, data_dir), month, regroup)


def borough_avg_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fare for each pickup borough."""
    return summaries.mean_fare_by_borough(read_fact(spark, data_dir))


def _publish(
    report: Report, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    report_df = report.rows(read_fact(spark, data_dir))
    return report.in_order(output_store(spark, output).replace(report_df, report.name))
