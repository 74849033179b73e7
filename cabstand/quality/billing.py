"""Billing checks for duplicate rides, refunds and totals that do not match itemized charges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    max_by,
    struct,
    to_date,
    when,
)

from cabstand.functions.logic import all_of, first_matching_label
from cabstand.functions.numbers import cents, or_zero
from cabstand.schema import CHARGES, PICKUP, RIDE_KEY, quoted
from cabstand.trips import rules

# Amounts this large indicate a meter error and cannot be safely converted to cents.
AMOUNT_SANITY_LIMIT = 1e9


def deduplicate_rides(trips: DataFrame) -> DataFrame:
    """Deduplicate valid records by ride, keeping the lowest fare from the latest file.

    Adds `record_count`, the number of valid records for the ride. Uses an aggregation rather than
    a window so that duplicates are combined before the shuffle.
    """
    non_key_cols = [quoted(name) for name in trips.columns if name not in RIDE_KEY]
    sort_key = struct("source_file", -col("fare_amount"))
    return (
        rules.filter_valid(trips)
        .groupBy(*RIDE_KEY)
        .agg(
            max_by(struct(*non_key_cols), sort_key).alias("kept"),
            count("*").alias("record_count"),
        )
        .select(*RIDE_KEY, "kept.*", "record_count")
        .select(*map(quoted, trips.columns), "record_count")
    )


def charges_and_refunds(trips: DataFrame) -> DataFrame:
    """Count valid charges and full refunds per ride and fare amount."""
    is_refund = rules.is_refund()
    return (
        trips.filter(is_refund | rules.is_valid())
        .select(
            *RIDE_KEY,
            F.abs("fare_amount").alias("fare_amount"),
            is_refund.alias("is_refund"),
        )
        .groupBy(*RIDE_KEY, "fare_amount")
        .agg(
            count_if(~col("is_refund")).alias("charges"),
            count_if("is_refund").alias("refunds"),
        )
    )


def net_of_refunds(trips: DataFrame) -> DataFrame:
    """Return daily fares before and after refunds. Each refund cancels at most one charge.

    Cleaning drops refunds because of their negative fares but keeps the original charges, so the
    standard reports show gross fares.
    """
    charge_count = col("charges")
    matched_count = least("charges", "refunds")
    # A refund may be infinite; multiplying it by zero charges would make the daily sum NaN.
    fare = when(charge_count > 0, col("fare_amount")).otherwise(0.0)
    return (
        charges_and_refunds(trips)
        .groupBy(to_date(PICKUP).alias("pickup_date"))
        .agg(
            F.sum(charge_count).alias("charges"),
            F.sum("refunds").alias("refunds"),
            F.sum(matched_count).alias("matched"),
            F.sum(fare * charge_count).alias("gross_fare"),
            F.sum(fare * (charge_count - matched_count)).alias("net_fare"),
        )
    )


def check_totals(trips: DataFrame) -> DataFrame:
    """Count records billed 'equal' to, 'over' or 'under' their charges, per file and vendor.

    Amounts are compared in whole cents. Records with a null total, or with a NaN or out-of-range
    amount, are labeled 'unknown'.
    """
    charges = [or_zero(name) for name in CHARGES]
    is_comparable = all_of(
        F.abs(amount) < AMOUNT_SANITY_LIMIT for amount in ["total_amount", *charges]
    )
    trips_with_diff = trips.withColumn(
        "gap", when(is_comparable, cents("total_amount") - sum(map(cents, charges)))
    )
    diff = col("gap")
    outcome = first_matching_label(
        {"equal": diff == 0, "over": diff > 0, "under": diff < 0}, "unknown"
    )
    return trips_with_diff.groupBy(
        "source_file", "vendorid", outcome.alias("outcome")
    ).agg(count("*").alias("row_count"), F.sum(diff).alias("gap_cents"))
