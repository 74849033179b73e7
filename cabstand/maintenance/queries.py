"""Maintenance queries over a data folder: an initial load followed by incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from cabstand.maintenance import dates, stored_reports
from cabstand.maintenance.fact_table import FactTable
from cabstand.maintenance.lookup import StoredLookup, upsert_lookup
from cabstand.maintenance.report_sync import SyncedReports
from cabstand.schema import PICKUP, ROUTE_NAMES
from cabstand.scratch import materialize
from cabstand.sinks.stores import output_folder
from cabstand.sources.dataset import Dataset
from cabstand.sources.deliveries import (
    list_complete_deliveries,
    list_source_files,
    is_in_delivered_file,
    is_in_newest_file,
)
from cabstand.sources.zone_csv import parse_zone_lines
from cabstand.trips.fact import FACT_TABLE
from cabstand.trips.rules import filter_valid


def hourly_stats_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert newly delivered files into the stored hourly report and return it."""
    return _run_report_upserts(
        stored_reports.StoredHourlyStats, spark, data_dir, output
    )


def daily_summary_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert newly delivered files into the stored daily report and return it."""
    return _run_report_upserts(
        stored_reports.StoredDailySummary, spark, data_dir, output
    )


def zone_revenue_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert newly delivered files into the stored route report and return it."""
    return _run_report_upserts(
        stored_reports.StoredZoneRevenue, spark, data_dir, output
    )


def sink_partitioned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write older files partitioned by date, load the newest file, and flag the rewritten dates."""
    trips = Dataset(spark, data_dir).trips()
    is_newest_file = is_in_newest_file(trips)
    table = dates.open_partitioned_trips(
        spark, f"{output_folder(spark, output)}/valid_trips"
    )
    table.overwrite(filter_valid(trips.filter(~is_newest_file)))
    rewritten_dates = dates.refresh_date_partitions(table, trips, is_newest_file)
    return (
        table.read()
        .groupBy(to_date(PICKUP).alias("pickup_date"))
        .agg(count("*").alias("trip_count"), F.sum("fare_amount").alias("total_fare"))
        .withColumn("rewritten", dates.is_on_dates(col("pickup_date"), rewritten_dates))
    )


def republished_file_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the latest delivery of each file and return revenue by source file and date."""
    dataset = Dataset(spark, data_dir)
    fact = _create_fact_table(dataset, output_folder(spark, output))
    fact.backfill(dataset.deliveries(), dataset.landed_trips(), dataset.zones())
    return _aggregate_revenue(fact.read(), "source_file", "pickup_date")


def report_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the fact table, sync the four stored reports, and return their rows."""
    dataset = Dataset(spark, data_dir)
    folder = output_folder(spark, output)
    fact = _create_fact_table(dataset, folder)
    reports = SyncedReports(spark, fact, folder)
    reports.sync()
    fact.backfill(dataset.deliveries(), dataset.landed_trips(), dataset.zones())
    reports.sync()
    return reports.read()


def fact_table_rollback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll back to before the first republished file and return revenue by version and date."""
    dataset = Dataset(spark, data_dir)
    fact = _create_fact_table(dataset, output_folder(spark, output))
    deliveries = list_complete_deliveries(dataset.deliveries())
    landed_trips = dataset.landed_trips()
    zones = dataset.zones()
    for delivery in deliveries:
        fact.replace_files([delivery], landed_trips, zones)
    initial_files = set(
        list_source_files(dataset.trips().filter(is_in_delivered_file(deliveries)))
    )
    republished_indices = (
        i
        for i, delivery in enumerate(deliveries)
        if delivery.source_file in initial_files
    )
    fact.roll_back(next(republished_indices, 0))
    history = fact.history()
    delivery_ids = lit([max(ids, default=None) for _, _, ids in history]).cast(
        "array<long>"
    )
    snapshots = fact.read_version(0, until=history[-1].number)
    snapshots = snapshots.withColumn("delivery_id", delivery_ids[col("version")])
    return _aggregate_revenue(snapshots, "version", "delivery_id", "pickup_date")


def zone_lookup_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the updated zone CSV into the stored lookup and return it."""
    dataset = Dataset(spark, data_dir)
    lookup = StoredLookup(spark, output_folder(spark, output))
    lookup.create(dataset.zones())
    lookup.merge(dataset.zone_lines())
    return lookup.read()


def zone_relabel_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Relabel the fact table from the updated zone CSV and return trip and fare totals by route."""
    dataset = Dataset(spark, data_dir)
    zones = dataset.zones()
    fact = _create_fact_table(dataset, output_folder(spark, output))
    parsed = parse_zone_lines(dataset.zone_lines())
    fact.relabel(zones, materialize(upsert_lookup(zones, parsed.records)))
    return (
        fact.read()
        .groupBy(*ROUTE_NAMES)
        .agg(count("*").alias("trip_count"), F.sum("fare_amount").alias("total_fare"))
    )


def _create_fact_table(dataset: Dataset, folder: str) -> FactTable:
    fact = FactTable(dataset.spark, f"{folder}/{FACT_TABLE}")
    fact.create(dataset.trips(), dataset.zones())
    return fact


def _aggregate_revenue(fact: DataFrame, *keys: str) -> DataFrame:
    return fact.groupBy(*keys).agg(
        count("*").alias("trip_count"),
        F.sum("fare_amount").alias("total_fare"),
        F.sum("total_amount_with_tip").alias("total_revenue"),
    )


def _run_report_upserts(
    report_cls: type[stored_reports.StoredReport],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    zones = dataset.zones()
    report = report_cls(spark, output_folder(spark, output))
    report.start(dataset.trips(), zones)
    report.catch_up(dataset.deliveries(), dataset.landed_trips(), zones)
    return report.read()
