"""Store the zone lookup and upsert new versions of its CSV file."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, isnull, lit, max_by, struct
from pyspark.sql.types import StringType, StructField, StructType

from cabstand.functions.logic import first_matching_label
from cabstand.schema import ZONES
from cabstand.sinks.stores import FolderStore
from cabstand.sinks.table import Partitioning, StoredTable
from cabstand.sources.zone_csv import MALFORMED_LINES_TABLE, parse_zone_lines

_NAME_COLUMNS = ("borough", "zone", "service_zone")
_STORED_SCHEMA = StructType([*ZONES, StructField("merge_action", StringType())])


def upsert_lookup(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert records into the lookup and label each row with its `merge_action`.

    The last incoming record for an ID replaces all existing rows for that ID. IDs missing from
    the updates are retained as 'kept', because historical trips still reference them.
    """
    names = struct(*_NAME_COLUMNS)
    latest_df = updates_df.groupBy("locationid").agg(
        max_by(names, "line_no").alias("new")
    )
    existing_by_id = existing_df.groupBy("locationid").agg(
        count("*").alias("listings"), F.min(names).alias("old")
    )
    actions = {
        "inserted": isnull("listings"),
        "unchanged": (col("listings") == 1) & equal_null("old", "new"),
    }
    upserted_df = latest_df.join(existing_by_id, "locationid", "left").select(
        "locationid",
        "new.*",
        first_matching_label(actions, "updated").alias("merge_action"),
    )
    unmatched_df = existing_df.join(updates_df, "locationid", "left_anti")
    return upserted_df.union(unmatched_df.select(*ZONES.names, lit("kept")))


class StoredLookup:
    """The `zones` table in a folder, stored with the malformed lines from the last merged CSV."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = StoredTable(
            spark, f"{folder}/zones", _STORED_SCHEMA, Partitioning.single()
        )
        self._store = FolderStore(spark, folder)

    def create(self, zones: DataFrame) -> None:
        self._table.overwrite(zones.withColumn("merge_action", lit("kept")))

    def merge(self, lines: DataFrame) -> None:
        """Upsert zones from numbered CSV lines. Repeating a merge changes no IDs or names."""
        parsed = parse_zone_lines(lines)
        self._store.write(parsed.malformed, MALFORMED_LINES_TABLE)
        self._table.update(
            f"edition-{uuid.uuid4().hex}",
            self._table.partitions_of(parsed.records),
            lambda existing_df: upsert_lookup(existing_df, parsed.records),
        )

    def read(self) -> DataFrame:
        return self._table.read()
