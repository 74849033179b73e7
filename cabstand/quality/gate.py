"""Validate each delivered file before it is loaded."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from cabstand.functions.logic import first_matching_label
from cabstand.operators.joins import lookup_join
from cabstand.parallel import run_concurrently
from cabstand.schema import PICKUP
from cabstand.sinks.stores import TableStore
from cabstand.sources.deliveries import is_complete, is_trip_file
from cabstand.trips import rules

VERDICT_TABLE = "delivery_verdicts"
RELEASED_TABLE = "released_trips"
QUARANTINED_TRIPS_TABLE = "held_trips"

MIN_VALID_PERCENT = 80


def validate_deliveries(
    deliveries: DataFrame,
    landed_trips: DataFrame,
    min_valid_percent: float = MIN_VALID_PERCENT,
) -> DataFrame:
    """Return each delivery's row count, valid count and `verdict` ('passed' or failure reason)."""
    counts = landed_trips.groupBy("delivery_id").agg(
        count("*").alias("row_count"), count_if(rules.is_valid()).alias("valid_count")
    )
    failure_conditions = {
        "incomplete": ~is_complete(),
        "misnamed": ~is_trip_file(),
        "empty": col("row_count") == 0,
        "dirty": col("valid_count") * 100 < col("row_count") * min_valid_percent,
    }
    return (
        deliveries.join(counts, "delivery_id", "left")
        .fillna(0, ["row_count", "valid_count"])
        .withColumn("verdict", first_matching_label(failure_conditions, "passed"))
        .select("delivery_id", "source_file", "row_count", "valid_count", "verdict")
    )


def run_quality_gate(
    deliveries: DataFrame,
    landed_trips: DataFrame,
    store: TableStore,
    min_valid_percent: float = MIN_VALID_PERCENT,
) -> DataFrame:
    """Write validation results, release rows from passing deliveries and quarantine the rest."""
    validation_results = store.replace(
        validate_deliveries(deliveries, landed_trips, min_valid_percent), VERDICT_TABLE
    )
    labels = validation_results.select("delivery_id", "source_file", "verdict")
    labeled_trips = lookup_join(
        landed_trips, labels, ["delivery_id"], spread_by=[PICKUP]
    )
    passed = col("verdict") == "passed"
    write_released = partial(
        store.write, labeled_trips.filter(passed).drop("verdict"), RELEASED_TABLE
    )
    write_quarantined = partial(
        store.write,
        labeled_trips.filter(~passed),
        QUARANTINED_TRIPS_TABLE,
        partition_by=["verdict"],
    )
    run_concurrently(store.spark, [write_released, write_quarantined])
    return validation_results
