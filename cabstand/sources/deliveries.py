"""Select trip file deliveries from the delivery log.

The log has one row per fetch, so its size is comparable to a file listing and is independent of the
number of trip records.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, struct

from cabstand import schema

ARRIVAL_ORDER = ("arrived_at", "delivery_id")

# Naming pattern of published trip files. Other files in a landing directory must not be loaded.
TRIP_FILE_PATTERN = "yellow_tripdata_*.parquet"


class Delivery(NamedTuple):
    delivery_id: int
    source_file: str


def is_complete() -> Column:
    return col("status") == "complete"


def is_trip_file() -> Column:
    prefix, suffix = TRIP_FILE_PATTERN.split("*")
    file_name = col("source_file")
    return file_name.startswith(prefix) & file_name.endswith(suffix)


def list_complete_deliveries(deliveries: DataFrame) -> list[Delivery]:
    """Return all complete trip file deliveries, in arrival order."""
    complete_df = deliveries.filter(is_complete() & is_trip_file())
    sorted_rows = sorted(complete_df.select(*ARRIVAL_ORDER, "source_file").collect())
    return [Delivery(row.delivery_id, row.source_file) for row in sorted_rows]


def list_first_deliveries(deliveries: DataFrame) -> list[Delivery]:
    """Return the first complete delivery of each trip file, in arrival order."""
    return _select_delivery_per_file(deliveries, F.min(struct(*ARRIVAL_ORDER)))


def list_latest_deliveries(deliveries: DataFrame) -> list[Delivery]:
    """Return the latest complete delivery of each trip file, in arrival order."""
    return _select_delivery_per_file(deliveries, F.max(struct(*ARRIVAL_ORDER)))


def _select_delivery_per_file(
    deliveries: DataFrame, arrival_agg: Column
) -> list[Delivery]:
    selected_df = (
        deliveries.filter(is_complete() & is_trip_file())
        .groupBy("source_file")
        .agg(arrival_agg.alias("arrival"))
    )
    sorted_rows = sorted(selected_df.collect(), key=lambda row: row.arrival)
    return [Delivery(row.arrival.delivery_id, row.source_file) for row in sorted_rows]


def select_delivered_rows(
    landed_trips: DataFrame, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Return the rows of the given deliveries in the trip schema, with `source_file` populated."""
    ids = [delivery.delivery_id for delivery in deliveries]
    file_name_by_id = map_from_arrays(
        lit(ids).cast("array<long>"),
        lit([delivery.source_file for delivery in deliveries]).cast("array<string>"),
    )
    return landed_trips.filter(col("delivery_id").isin(ids)).select(
        *schema.METER_RECORD.names,
        file_name_by_id[col("delivery_id")].alias("source_file"),
    )


def list_source_files(trips: DataFrame) -> list[str]:
    """Return the distinct source file names in `trips`, in ascending order."""
    return sorted(
        row.source_file for row in trips.select("source_file").distinct().collect()
    )


def is_in_delivered_file(deliveries: Sequence[Delivery]) -> Column:
    """Build a pushdown predicate matching rows from any version of the delivered files."""
    return col("source_file").isin(
        sorted({delivery.source_file for delivery in deliveries})
    )


def is_in_newest_file(trips: DataFrame) -> Column:
    """Build a pushdown predicate matching rows with the maximum `source_file`."""
    latest_file = (
        trips.select("source_file").distinct().agg(F.max("source_file")).first()[0]
    )
    return col("source_file") == latest_file
