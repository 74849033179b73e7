"""Detect periods in which one meter vendor reported no trips while others did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, lead, lit

from cabstand.functions.clock import epoch_hour, from_epoch_hour
from cabstand.operators.windows import with_running_totals
from cabstand.schema import PICKUP
from cabstand.scratch import materialize

_HOURS_PER_BLOCK = 1024


def find_outages(valid_trips: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find gaps of at least `min_hours` active hours between a vendor's consecutive pickups.

    An hour is active if any vendor had a pickup in it, so hours with no trips never count toward
    an outage. Each active hour gets a sequential index and a running trip count. An outage is
    then a gap in a vendor's hour indexes, which avoids a vendor-by-hour cross join.
    """
    vendor_hours = materialize(
        valid_trips.groupBy("vendorid", epoch_hour(PICKUP).alias("hour")).agg(
            count("*").alias("trips")
        )
    )
    active_hours = with_running_totals(
        vendor_hours.groupBy("hour").agg(
            lit(1).alias("hours"), F.sum("trips").alias("trips")
        ),
        ["hours", "trips"],
        order="hour",
        block=floor(col("hour") / _HOURS_PER_BLOCK),
    )
    active_hours = materialize(active_hours.withColumnRenamed("hours_before", "number"))

    def lead_by_vendor(name: str) -> Column:
        return lead(name).over(Window.partitionBy("vendorid").orderBy("hour"))

    hour_index = col("number")
    cumulative_trips = col("trips_before") + col("trips")
    outages = (
        vendor_hours.filter(isnotnull("vendorid"))
        .select("vendorid", "hour")
        .join(active_hours, "hour")
        .select(
            "vendorid",
            (hour_index + 1).alias("first"),
            (lead_by_vendor("number") - 1).alias("last"),
            (lead_by_vendor("number") - hour_index - 1).alias("silent_hours"),
            (lead_by_vendor("trips_before") - cumulative_trips).alias("other_trips"),
        )
        .filter(col("silent_hours") >= min_hours)
    )
    for boundary in ("first", "last"):
        hour_starts = active_hours.select(
            hour_index.alias(boundary),
            from_epoch_hour("hour").alias(f"{boundary}_hour"),
        )
        outages = outages.join(hour_starts, boundary)
    return outages.select(
        "vendorid", "first_hour", "last_hour", "silent_hours", "other_trips"
    )
