"""Valid trips partitioned by pickup date, where a new file rewrites only the affected partitions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from cabstand.schema import PICKUP, TRIPS
from cabstand.sinks.table import Partitioning, StoredTable
from cabstand.trips.rules import filter_valid


def open_partitioned_trips(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, TRIPS, Partitioning.by_date(PICKUP))


def refresh_date_partitions(
    table: StoredTable, trips: DataFrame, is_new: Column
) -> list[str]:
    """Merge the valid new rows of `trips` into their date partitions and return the affected dates.

    A new file can contain late-arriving rows for old dates, so writing it alone would overwrite
    those partitions with just the late rows. Existing rows are read from the table rather than from
    older raw files. Stored rows that match `is_new` are replaced, which makes the merge idempotent.
    """
    new_df = filter_valid(trips.filter(is_new)).select(*TRIPS.names)
    dates = table.partitions_of(new_df)
    table.update(
        f"merge-{uuid.uuid4().hex}",
        dates,
        lambda existing_df: existing_df.filter(~is_new).union(new_df),
    )
    return dates


def is_on_dates(date: Column, dates: list[str]) -> Column:
    """Return whether `date` is one of the partition values in `dates`."""
    return date.isin(dates)
