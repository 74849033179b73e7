"""Data quality queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.plans.warehouse import Warehouse
from cabstand.quality import (
    audit,
    billing,
    editions,
    gate,
    outages,
    profiles,
    rejections,
    repairs,
)
from cabstand.sinks.stores import output_store
from cabstand.sources.dataset import Dataset
from cabstand.trips.inputs import read_fact, read_valid_trips


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count at each stage from raw trips to the fact table."""
    dataset = Dataset(spark, data_dir)
    return audit.count_rows_by_stage(dataset.trips(), dataset.zones())


def location_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag location IDs that are missing from the zone lookup, duplicated in it or unused."""
    dataset = Dataset(spark, data_dir)
    return audit.check_location_ids(dataset.trips(), dataset.zones())


def rejected_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return invalid records, each with the validation rules it fails."""
    return rejections.quarantine(
        Dataset(spark, data_dir).trips(), output_store(spark, output)
    )


def repaired_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected records made valid by imputing distance or passenger count by route."""
    return repairs.repair_trips(Dataset(spark, data_dir).trips())


def rule_failures_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each validation rule, per file and vendor."""
    return rejections.count_failures_by_file(Dataset(spark, data_dir).trips())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and distinct counts, range and mean of each numeric column, per file."""
    return profiles.profile_columns(Dataset(spark, data_dir).trips())


def out_of_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each monthly file by how many months late they arrived."""
    return profiles.count_by_months_late(Dataset(spark, data_dir).trips())


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in fare, distance and duration distributions between consecutive files."""
    return profiles.drift_between_files(read_valid_trips(spark, data_dir))


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent or rebilled trips to one valid record per ride."""
    return billing.deduplicate_rides(Dataset(spark, data_dir).trips())


def refund_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fares before and after full refunds."""
    return billing.net_of_refunds(Dataset(spark, data_dir).trips())


def total_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare billed totals with the sum of their itemized charges, per file and vendor."""
    return billing.check_totals(Dataset(spark, data_dir).trips())


def vendor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which one vendor reported no trips while others did."""
    return outages.find_outages(read_valid_trips(spark, data_dir))


def delivery_quality_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Release valid deliveries, quarantine the rest and return all validation results."""
    dataset = Dataset(spark, data_dir)
    return gate.run_quality_gate(
        dataset.deliveries(), dataset.landed_trips(), output_store(spark, output)
    )


def republished_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides that differ between successive versions of a file."""
    dataset = Dataset(spark, data_dir)
    return editions.diff_file_versions(
        dataset.trips(), dataset.deliveries(), dataset.landed_trips()
    )


def report_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the fact table and the four reports, then reconcile them."""
    warehouse = Warehouse(output_store(spark, output))
    warehouse.publish(read_fact(spark, data_dir))
    return warehouse.reconcile()
