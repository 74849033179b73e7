"""Columns derived from a single trip record. All are defined for raw records too."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofweek, hour, month, to_date, year

from cabstand.functions import built_once, clock
from cabstand.functions.numbers import or_zero, ratio_or_zero
from cabstand.schema import DROPOFF, PICKUP


def duration_seconds() -> Column:
    """Return dropoff minus pickup, each truncated to seconds to match most meters' precision."""
    return clock.epoch_second(DROPOFF) - clock.epoch_second(PICKUP)


def duration_minutes() -> Column:
    return duration_seconds() / 60


def speed_mph() -> Column:
    return ratio_or_zero("trip_distance", duration_minutes() / 60)


def tip_percentage() -> Column:
    """Return the tip as a percentage of the fare. Null tips stay null, so averages ignore them."""
    return ratio_or_zero("tip_amount", "fare_amount") * 100


def rounded_tip_percentage() -> Column:
    """Round `tip_percentage` to six decimals, so an exact 20% tip is not 19.999999999999996."""
    return F.round(tip_percentage(), 6)


def with_calendar_features(trips: DataFrame) -> DataFrame:
    """Add the pickup's date parts, weekend flag and time of day."""
    return trips.withColumns(_calendar_columns())


def with_metrics(trips: DataFrame) -> DataFrame:
    """Add duration, speed, unit costs, the total with tip and tolls, and the tip percentage."""
    return trips.withColumns(_metric_columns())


@built_once
def _calendar_columns() -> dict[str, Column]:
    return {
        "pickup_date": to_date(PICKUP),
        "pickup_hour": hour(PICKUP),
        "pickup_day_of_week": dayofweek(PICKUP),
        "pickup_month": month(PICKUP),
        "pickup_year": year(PICKUP),
        "is_weekend": clock.weekend_flag(PICKUP),
        "time_of_day": clock.time_of_day(PICKUP),
    }


@built_once
def _metric_columns() -> dict[str, Column]:
    minutes = duration_minutes()
    total_with_tip = (
        col("fare_amount") + or_zero("tip_amount") + or_zero("tolls_amount")
    )
    return {
        "trip_duration_min": minutes,
        "speed_mph": speed_mph(),
        "cost_per_mile": ratio_or_zero("fare_amount", "trip_distance"),
        "cost_per_minute": ratio_or_zero("fare_amount", minutes),
        "total_amount_with_tip": total_with_tip,
        "tip_percentage": tip_percentage(),
    }
