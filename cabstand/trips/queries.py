"""Row-level queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.sinks.stores import output_store
from cabstand.sources.dataset import Dataset
from cabstand.trips import features, rules, zones
from cabstand.trips.fact import FACT_PARTITION, FACT_TABLE, build_fact


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that pass the required-field, distance, fare, passenger and duration rules."""
    return rules.filter_clean(Dataset(spark, data_dir).trips())


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with the pickup's date parts, weekend flag and time of day."""
    return features.with_calendar_features(Dataset(spark, data_dir).trips())


def trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records within the speed and duration caps, with their derived metrics."""
    return features.with_metrics(
        Dataset(spark, data_dir).trips().filter(rules.is_within_caps())
    )


def zone_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all records with pickup and dropoff borough and zone names."""
    dataset = Dataset(spark, data_dir)
    return zones.with_zone_names(dataset.trips(), dataset.zones())


def pickup_zone_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join records to the lookup on pickup zone, broadcasting the lookup if it is small."""
    dataset = Dataset(spark, data_dir)
    return zones.join_pickup_zone(dataset.trips(), dataset.zones())


def pickup_zone_join_large_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join records to the lookup on pickup zone using a salted shuffle join."""
    dataset = Dataset(spark, data_dir)
    return zones.join_pickup_zone(dataset.trips(), dataset.zones(), large_lookup=True)


def trips_cleaned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fact table, partitioned by pickup date, and return it."""
    dataset = Dataset(spark, data_dir)
    fact = build_fact(dataset.trips(), dataset.zones())
    return output_store(spark, output).replace(fact, FACT_TABLE, [FACT_PARTITION])
