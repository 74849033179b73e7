"""Incremental sessionization of pickups by zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor

from cabstand.functions.clock import epoch_second, from_epoch_second, month_start
from cabstand.schema import PICKUP, TRIPS, empty_frame
from cabstand.scratch import cached
from cabstand.sinks.ledger import Ledger
from cabstand.sinks.table import Partitioning, StoredTable
from cabstand.streaming.job import TripJob
from cabstand.trips.rules import filter_valid

MAX_GAP_SECONDS = 600
MIN_TRIPS = 3


def build_partial_sessions(valid_trips: DataFrame) -> DataFrame:
    """Pre-aggregate trips into one session per zone and `MAX_GAP_SECONDS` time bucket.

    No gap within a bucket can exceed the limit. Even a hot zone yields at most 144 rows a day.
    """
    pickup_epoch = epoch_second(PICKUP)
    return (
        valid_trips.groupBy(
            "pulocationid", floor(pickup_epoch / MAX_GAP_SECONDS).alias("slot")
        )
        .agg(
            from_epoch_second(F.min(pickup_epoch)).alias("first_pickup"),
            from_epoch_second(F.max(pickup_epoch)).alias("last_pickup"),
            count("*").alias("trip_count"),
            F.sum("fare_amount").alias("total_fare"),
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge sessions in the same zone that overlap or are at most `MAX_GAP_SECONDS` apart."""
    zone_window = Window.partitionBy("pulocationid").orderBy(
        epoch_second("first_pickup")
    )
    preceding_window = zone_window.rangeBetween(Window.unboundedPreceding, -1)
    gap = epoch_second("first_pickup") - F.max(epoch_second("last_pickup")).over(
        preceding_window
    )
    return (
        sessions.withColumn("follows_break", gap > MAX_GAP_SECONDS)
        .withColumn("spell", count_if("follows_break").over(zone_window))
        .groupBy("pulocationid", "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trip_count").alias("trip_count"),
            F.sum("total_fare").alias("total_fare"),
        )
        .drop("spell")
    )


class ZoneSessionJob(TripJob):
    """Maintains a table of pickup sessions, partitioned by start month.

    Sessions under `MIN_TRIPS` are stored too, as a late row may still extend or merge them.
    `session_window` cannot do this: it needs a watermark, or else re-emits all history each batch.
    The time range of each partition is recorded after every batch, so the next batch reads only
    the partitions it can affect.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = build_partial_sessions(empty_frame(spark, TRIPS)).schema
        by_month = Partitioning.by_month("first_pickup")
        self._table = StoredTable(spark, f"{folder}/spells", schema, by_month)
        self._spans = Ledger(spark, f"{folder}/spells/_spans")

    def take(self, trips: DataFrame, batch_id: int) -> None:
        if str(batch_id) in self._spans:
            return
        previous_ids = (str(i) for i in reversed(range(batch_id)))
        ranges = next(
            (self._spans.facts(key) for key in previous_ids if key in self._spans), {}
        )
        with cached(build_partial_sessions(filter_valid(trips))) as new_sessions:
            new_ranges = _month_spans(new_sessions)
            months = set(new_ranges).union(
                month
                for month, (stored_start, stored_end) in ranges.items()
                for new_start, new_end in new_ranges.values()
                if max(stored_start, new_start) - min(stored_end, new_end)
                <= MAX_GAP_SECONDS
            )
            self._table.update(
                f"batch-{batch_id}",
                months,
                lambda df: merge_sessions(df.unionByName(new_sessions)),
            )
        unchanged = {
            month: bounds for month, bounds in ranges.items() if month not in months
        }
        self._spans.record(
            str(batch_id), **unchanged, **_month_spans(self._table.read(months))
        )

    def read(self) -> DataFrame:
        return self._table.read().filter(col("trip_count") >= MIN_TRIPS)


def _month_spans(sessions: DataFrame) -> dict[str, list[int]]:
    """Return the earliest and latest pickup, in epoch seconds, for each session start month."""
    ranges = sessions.groupBy(month_start("first_pickup").cast("string")).agg(
        F.min(epoch_second("first_pickup")), F.max(epoch_second("last_pickup"))
    )
    return {month: bounds for month, *bounds in ranges.collect()}
