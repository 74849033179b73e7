"""Detect changes between successive versions of a republished trip file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, lag, lit

from cabstand.functions.logic import first_matching_label
from cabstand.operators.joins import lookup_join
from cabstand.schema import METER_RECORD, PICKUP, RIDE_KEY
from cabstand.scratch import materialize
from cabstand.sources.deliveries import ARRIVAL_ORDER, is_complete


def diff_file_versions(
    trips: DataFrame, deliveries: DataFrame, landed_trips: DataFrame
) -> DataFrame:
    """Return the rides that each complete delivery 'added', 'removed' or 'changed' in its file.

    A file's rows in `trips`, if any, are its baseline version. Records have no primary key, so
    versions are compared as multisets by counting each distinct record on both sides. There is
    no record-to-record join, so duplicates cannot cause fan-out.
    """
    version_pairs = materialize(_version_pairs(trips, deliveries))
    older_id = col("older")
    baseline_pairs = version_pairs.filter(older_id.isNull()).select(
        "source_file", "newer"
    )
    old_versions = version_pairs.select(older_id.alias("delivery_id"), "newer")
    new_versions = version_pairs.select(col("newer").alias("delivery_id"), "newer")
    version_lookup = old_versions.union(new_versions)
    delivered_trips = lookup_join(
        landed_trips, version_lookup, ["delivery_id"], spread_by=[PICKUP]
    )
    baseline_trips = lookup_join(
        trips, baseline_pairs, ["source_file"], spread_by=[PICKUP]
    )

    record_cols = ["newer", *METER_RECORD.names]
    is_new = col("delivery_id") == col("newer")
    old_rows = col("old_rows")
    new_rows = col("new_rows")
    change_kind = first_matching_label(
        {"added": old_rows == 0, "removed": new_rows == 0}, "changed"
    )
    changes = (
        delivered_trips.select(*record_cols, is_new.alias("is_new"))
        .union(baseline_trips.select(*record_cols, lit(False)))
        .groupBy(*record_cols)
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
        .groupBy("newer", *RIDE_KEY)
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            bool_or(col("old") != col("new")).alias("differs"),
        )
        .filter("differs")
    )
    file_names = version_pairs.select("newer", "source_file")
    return lookup_join(changes, file_names, ["newer"], spread_by=[PICKUP]).select(
        col("newer").alias("delivery_id"),
        "source_file",
        *RIDE_KEY,
        change_kind.alias("change_kind"),
        old_rows,
        new_rows,
    )


def _version_pairs(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return consecutive `older` and `newer` delivery IDs. A null `older` refers to `trips`."""
    arrival_window = Window.partitionBy("source_file").orderBy(*ARRIVAL_ORDER)
    loaded_files = (
        trips.select("source_file").distinct().withColumn("is_loaded", lit(True))
    )
    return (
        deliveries.filter(is_complete())
        .withColumn("older", lag("delivery_id").over(arrival_window))
        .join(loaded_files, "source_file", "left")
        .filter(isnotnull("older") | col("is_loaded"))
        .select("source_file", "older", col("delivery_id").alias("newer"))
    )
