"""Audit the rows that the batch job drops during validation and adds through join fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from cabstand.functions.logic import first_matching_label
from cabstand.functions.numbers import or_zero
from cabstand.schema import ROUTE
from cabstand.trips import rules
from cabstand.trips.zones import ROLES


def count_rows_by_stage(
    trips: DataFrame, zones: DataFrame, limits: rules.Limits = rules.DEFAULT_LIMITS
) -> DataFrame:
    """Return one row with the row count at each stage from raw trips to the fact table.

    Trips are scanned once and aggregated to counts per route. Fan-out from the zone lookup joins
    is computed by multiplying those counts, without building the fact table.
    """
    route_counts = trips.groupBy(*ROUTE).agg(
        count("*").alias("raw"),
        count_if(rules.is_clean(limits)).alias("clean"),
        count_if(rules.is_valid(limits)).alias("valid"),
    )
    final_count = col("valid")
    for role, join_key in ROLES.items():
        match_counts = zones.groupBy(col("locationid").alias(join_key)).agg(
            count("*").alias(role)
        )
        route_counts = route_counts.join(match_counts, join_key, "left")
        final_count *= coalesce(role, lit(1))
    lookup_size = zones.agg(count("*").alias("listed"))
    return route_counts.unionByName(lookup_size, allowMissingColumns=True).agg(
        _sum_or_zero("raw").alias("raw_rows"),
        _sum_or_zero("clean").alias("cleaned_rows"),
        (_sum_or_zero("raw") - _sum_or_zero("clean")).alias("removed_rows"),
        (_sum_or_zero("clean") - _sum_or_zero("valid")).alias("capped_rows"),
        _sum_or_zero("valid").alias("valid_rows"),
        _sum_or_zero("listed").alias("lookup_rows"),
        _sum_or_zero(final_count).alias("final_rows"),
    )


def _sum_or_zero(count_col: Column | str) -> Column:
    return or_zero(F.sum(count_col))


def check_location_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count lookup entries, pickups and dropoffs per location ID and assign a `finding`."""
    trip_locations = trips.unpivot([], list(ROUTE), "seen_as", "locationid")
    lookup_locations = zones.select(lit("listing").alias("seen_as"), "locationid")
    seen_as = col("seen_as")
    lookup_count = col("listings")
    findings = {
        "missing": isnull("locationid"),
        "unlisted": lookup_count == 0,
        "repeated": lookup_count > 1,
        "unused": col("pickups") + col("dropoffs") == 0,
    }
    return (
        trip_locations.unionByName(lookup_locations)
        .groupBy("locationid")
        .agg(
            count_if(seen_as == "listing").alias("listings"),
            *(
                count_if(seen_as == key).alias(f"{role}s")
                for role, key in ROLES.items()
            ),
        )
        .withColumn("finding", first_matching_label(findings, "ok"))
    )
