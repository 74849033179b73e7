"""Trip validation rules, shared by filtering, quarantining and failure counts.

A *clean* record passes the five record rules. A *valid* trip is also within both outlier caps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, isnotnull

from cabstand.functions import built_once
from cabstand.functions.logic import all_of, null_as_false
from cabstand.schema import DROPOFF, PICKUP, ROUTE
from cabstand.trips import features


@dataclass(frozen=True)
class Limits:
    """Upper bounds for a valid trip. All are exclusive except `passengers`."""

    distance_miles: float = 200
    fare: float = 1000
    passengers: int = 6
    speed_mph: float = 100
    duration_minutes: float = 300


DEFAULT_LIMITS = Limits()


def record_rules(limits: Limits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Return field-level validation predicates by rule name. A null result counts as a failure."""
    distance, fare, passengers = map(
        col, ("trip_distance", "fare_amount", "passenger_count")
    )
    not_null_checks = [isnotnull(name) for name in (PICKUP, DROPOFF, *ROUTE)]
    numeric_checks = [
        column.isNotNull() & ~isnan(column) for column in (distance, fare)
    ]
    return {
        "required": all_of(not_null_checks + numeric_checks),
        "distance": (distance > 0) & (distance < limits.distance_miles),
        "fare": (fare > 0) & (fare < limits.fare),
        "passengers": (passengers > 0) & (passengers <= limits.passengers),
        "duration": features.duration_seconds() > 0,
    }


def outlier_rules(limits: Limits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Return predicates, by rule name, that reject odometer errors and meters left running."""
    return {
        "speed_cap": features.speed_mph() < limits.speed_mph,
        "duration_cap": features.duration_minutes() < limits.duration_minutes,
    }


@built_once
def is_clean(limits: Limits = DEFAULT_LIMITS) -> Column:
    return all_of(record_rules(limits).values())


@built_once
def is_within_caps(limits: Limits = DEFAULT_LIMITS) -> Column:
    return all_of(outlier_rules(limits).values())


def is_valid(limits: Limits = DEFAULT_LIMITS) -> Column:
    return is_clean(limits) & is_within_caps(limits)


def is_refund() -> Column:
    """Identify refunds, which repeat the original ride's record with negative amounts."""
    return col("fare_amount") < 0


def rule_failure_flags(limits: Limits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Return a non-null failure flag for each record rule and outlier cap.

    Caps apply only to clean records, so a missing timestamp does not also fail the speed cap.
    """
    flags = {name: ~null_as_false(rule) for name, rule in record_rules(limits).items()}
    clean = null_as_false(is_clean(limits))
    return flags | {
        name: clean & ~null_as_false(rule)
        for name, rule in outlier_rules(limits).items()
    }


def filter_clean(trips: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return the clean records unchanged, without deduplicating."""
    return trips.filter(is_clean(limits))


def filter_valid(trips: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return the valid trips unchanged, without deduplicating."""
    return trips.filter(is_valid(limits))
