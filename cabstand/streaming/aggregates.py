"""Streaming reports. Each batch's counts and sums are merged into stored totals, and the report is
recomputed for the affected months. No state is held in memory, so late data is never dropped.
"""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from cabstand.functions.clock import month_start
from cabstand.operators.joins import lookup_join
from cabstand.reports.standard import HOURLY_STATS
from cabstand.schema import PICKUP, ROUTE, TRIPS, empty_frame
from cabstand.scratch import cached
from cabstand.sinks.table import Partitioning, StoredTable
from cabstand.streaming.job import TripJob
from cabstand.trips.fact import build_fact
from cabstand.trips.rules import filter_valid


class LiveReport(TripJob):
    """Maintains the table `name` from totals grouped by `keys`. The first key is a time column."""

    name: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        totals = self._totals_of(empty_frame(spark, TRIPS))
        path = f"{folder}/{self.name}"
        by_month = Partitioning.by_month(self.keys[0])
        self._totals = StoredTable(spark, f"{path}_totals", totals.schema, by_month)
        self._table = StoredTable(spark, path, self._derive(totals).schema, by_month)

    def take(self, trips: DataFrame, batch_id: int) -> None:
        with cached(self._totals_of(trips)) as new_totals:
            months = self._totals.partitions_of(new_totals)
            sums = [
                F.sum(name).alias(name)
                for name in new_totals.columns
                if name not in self.keys
            ]
            self._totals.update(
                f"batch-{batch_id}",
                months,
                lambda existing: existing.union(new_totals)
                .groupBy(*self.keys)
                .agg(*sums),
            )
        if months:
            self._table.overwrite_partitions(self._derive(self._totals.read(months)))

    def read(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def _totals_of(self, trips: DataFrame) -> DataFrame:
        """Aggregate raw trips into additive measures grouped by `keys`."""

    def _derive(self, totals: DataFrame) -> DataFrame:
        """Compute report rows from the totals of entire month partitions."""
        return totals


class LiveHourlyStats(LiveReport):
    """The hourly report, with past hours updated as late data arrives."""

    name = HOURLY_STATS.name
    keys = HOURLY_STATS.keys

    def __init__(self, spark: SparkSession, folder: str, zones: DataFrame) -> None:
        self._zones = zones
        super().__init__(spark, folder)

    def read(self) -> DataFrame:
        return HOURLY_STATS.in_order(super().read())

    def _totals_of(self, trips: DataFrame) -> DataFrame:
        return HOURLY_STATS.totals(build_fact(trips, self._zones))

    def _derive(self, totals: DataFrame) -> DataFrame:
        return HOURLY_STATS.summarise(totals)


class LiveBoroughDemand(LiveReport):
    """Pickups per borough over a one-hour window that slides every 15 minutes."""

    name = "sliding_demand"
    keys = ("window_start", "window_end", "pickup_borough")
    window, slide = "60 minutes", "15 minutes"

    def __init__(self, spark: SparkSession, folder: str, zones: DataFrame) -> None:
        boroughs = zones.select("locationid", "borough")
        self._boroughs = boroughs.toDF("pulocationid", "pickup_borough")
        super().__init__(spark, folder)

    def _totals_of(self, trips: DataFrame) -> DataFrame:
        pickups = lookup_join(
            filter_valid(trips), self._boroughs, ["pulocationid"], "left", [PICKUP]
        )
        aggregates = {
            "trip_count": count("*"),
            "total_passengers": F.sum("passenger_count"),
            "total_fare": F.sum("fare_amount"),
        }
        bounds = [
            col(f"window.{bound}").alias(f"window_{bound}")
            for bound in ("start", "end")
        ]
        return (
            pickups.groupBy(F.window(PICKUP, self.window, self.slide), "pickup_borough")
            .agg(*(expr.alias(name) for name, expr in aggregates.items()))
            .select(*bounds, "pickup_borough", *aggregates)
        )


class LiveTopRoutes(LiveReport):
    """Each month's top routes by total fare."""

    name = "top_routes"
    keys = ("month_start", *ROUTE)
    places = 10

    def _totals_of(self, trips: DataFrame) -> DataFrame:
        return (
            filter_valid(trips)
            .groupBy(month_start(PICKUP).alias("month_start"), *ROUTE)
            .agg(
                count("*").alias("trip_count"), F.sum("fare_amount").alias("total_fare")
            )
        )

    def _derive(self, totals: DataFrame) -> DataFrame:
        by_fare = Window.partitionBy("month_start").orderBy(
            F.round("total_fare", 2).desc(), *ROUTE
        )
        return (
            totals.withColumn("route_rank", row_number().over(by_fare))
            .filter(col("route_rank") <= self.places)
            .select("month_start", "route_rank", *ROUTE, "trip_count", "total_fare")
        )
