"""Join trips to the zone lookup.

Lookup ids are not guaranteed to be unique. A duplicate join key fans out the matching trips;
`cabstand.quality.audit` reports when that happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabstand.operators.joins import lookup_join, salted_join
from cabstand.schema import PICKUP

# Maps each role of the zone dimension to its join key in the trips table.
ROLES = {"pickup": "pulocationid", "dropoff": "dolocationid"}


def join_pickup_and_dropoff(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join the lookup twice, adding its columns as `pickup_<name>` and `dropoff_<name>`."""
    attributes = [name for name in lookup.columns if name != "locationid"]
    joined = trips
    for role, key in ROLES.items():
        renames = {"locationid": key} | {name: f"{role}_{name}" for name in attributes}
        role_lookup = lookup.withColumnsRenamed(renames)
        key_counts = trips.groupBy(key).count()
        joined = lookup_join(joined, role_lookup, [key], "left", [PICKUP], key_counts)
    return joined


def with_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup and dropoff borough and zone names, with nulls for unmatched ids."""
    return join_pickup_and_dropoff(trips, zones.select("locationid", "borough", "zone"))


def join_pickup_zone(
    trips: DataFrame, zones: DataFrame, large_lookup: bool = False
) -> DataFrame:
    """Inner join trips to the lookup on pickup zone, dropping unmatched trips.

    The lookup is broadcast if it passes the size check. `large_lookup` forces a salted join.
    """
    join_fn = salted_join if large_lookup else lookup_join
    pickup_zones = zones.withColumn("pulocationid", col("locationid"))
    return join_fn(trips, pickup_zones, ["pulocationid"], "inner", [PICKUP])
