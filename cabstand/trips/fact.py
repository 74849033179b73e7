"""The fact table, `trips_cleaned`, from which every standard report is derived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from cabstand import schema
from cabstand.operators.joins import can_broadcast
from cabstand.trips.features import with_calendar_features, with_metrics
from cabstand.trips.rules import DEFAULT_LIMITS, Limits, filter_valid
from cabstand.trips.zones import with_zone_names

FACT_TABLE = "trips_cleaned"
FACT_PARTITION = "pickup_date"


def valid_trips(trips: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return valid trips with calendar features and metrics. `trips` may be a stream."""
    schema.require_columns(
        trips.columns, schema.REQUIRED_TRIP_COLUMNS, "the trips table"
    )
    return with_metrics(with_calendar_features(filter_valid(trips, limits)))


def build_fact(
    trips: DataFrame, zones: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Enrich `valid_trips` with zone names. Runs in one stage if the lookup can be broadcast."""
    schema.require_columns(
        zones.columns, schema.REQUIRED_ZONE_COLUMNS, "the zone lookup"
    )
    return with_zone_names(valid_trips(trips, limits), zones)


def build_fact_by_date(
    trips: DataFrame, zones: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Build the fact table partitioned by date, ready to be written without another shuffle.

    Features and zone names more than double the row size, so they are added after the shuffle,
    unless the lookup is too large to broadcast and its join would undo the date partitioning.
    """
    schema.require_columns(
        zones.columns, schema.REQUIRED_ZONE_COLUMNS, "the zone lookup"
    )
    schema.require_columns(
        trips.columns, schema.REQUIRED_TRIP_COLUMNS, "the trips table"
    )
    if can_broadcast(zones.select(*schema.REQUIRED_ZONE_COLUMNS)):
        return build_fact(rebalance_by_date(trips), zones, limits)
    return rebalance_by_date(build_fact(trips, zones, limits))


def rebalance_by_date(trips: DataFrame) -> DataFrame:
    """Repartition trips by pickup date, splitting skewed dates across multiple tasks."""
    trips_with_date = trips.withColumn("_date", to_date(schema.PICKUP))
    return trips_with_date.hint("rebalance", "_date").drop("_date")
