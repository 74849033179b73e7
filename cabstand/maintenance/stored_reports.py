"""Reports updated incrementally from new files, without rescanning historical trips.

Each report has a totals table holding the counts and sums for every group, including groups still
below the reporting threshold. A merge has two phases. First, the new files' totals are added
exactly once and committed together with the file names. Then the report rows for the changed
partitions are recomputed. If a run fails between the phases, the next run completes the second.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Collection, Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from cabstand.errors import InputError
from cabstand.functions.clock import month_start
from cabstand.functions.logic import first_matching_label
from cabstand.maintenance.dates import is_on_dates
from cabstand.operators.windows import with_rolling_aggregates
from cabstand.reports import standard
from cabstand.reports.definition import AdditiveReport
from cabstand.schema import FACT, empty_frame
from cabstand.scratch import cached
from cabstand.sinks.ledger import Ledger
from cabstand.sinks.table import Partitioning, StoredTable
from cabstand.sources.deliveries import (
    select_delivered_rows,
    list_source_files,
    list_first_deliveries,
)
from cabstand.trips.fact import build_fact

_INITIAL = "start"


class StoredReport:
    """A report and its totals table, stored in a folder.

    Each row has a `merge_action` relative to the initial load: 'inserted', 'updated' or
    'unchanged'.
    """

    report: ClassVar[AdditiveReport]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        path = f"{folder}/{self.report.name}"
        totals = self._totals_of(empty_frame(spark, FACT), initial=True)
        self._totals = StoredTable(
            spark, f"{path}_totals", totals.schema, self._partitioning()
        )
        self._rows = StoredTable(
            spark, path, self._derive(totals).schema, self._partitioning()
        )
        self._published = Ledger(spark, f"{path}/_published")

    def start(self, trips: DataFrame, zones: DataFrame) -> None:
        """Run the initial load unless it has already completed."""
        if _INITIAL in self._published:
            return
        self._totals.overwrite(self._totals_of(build_fact(trips, zones), initial=True))
        self._rows.overwrite(self._derive(self._totals.read()))
        self._published.record(_INITIAL, files=list_source_files(trips))

    def merge(
        self, files: Sequence[str], trips: DataFrame, zones: DataFrame
    ) -> list[str]:
        """Merge the trips from any of `files` not yet merged, and return those file names."""
        merged_files = self._merged_files()
        new_files = [name for name in files if name not in merged_files]
        if not new_files:
            return []
        fact = build_fact(trips.filter(col("source_file").isin(new_files)), zones)
        with cached(self._totals_of(fact, initial=False)) as new_totals:
            self._totals.update(
                f"merge-{uuid.uuid4().hex}",
                self._totals.partitions_of(new_totals),
                lambda existing_totals: self.report.add_up(
                    existing_totals.unionByName(new_totals)
                ),
                files=new_files,
            )
        self._publish_changes()
        return new_files

    def catch_up(
        self,
        deliveries: DataFrame,
        landed_trips: DataFrame,
        zones: DataFrame,
        files_per_merge: int = 50,
    ) -> list[str]:
        """Merge the newly delivered files in order of arrival, and return their names.

        Totals are additive, so a backlog is processed in batches of `files_per_merge`, with one
        scan and one rewrite per batch. A failure loses at most one batch of work.
        """
        merged_files = self._merged_files()
        pending = [
            d
            for d in list_first_deliveries(deliveries)
            if d.source_file not in merged_files
        ]
        for offset in range(0, len(pending), files_per_merge):
            batch = pending[offset : offset + files_per_merge]
            source_files = [delivery.source_file for delivery in batch]
            self.merge(source_files, select_delivered_rows(landed_trips, batch), zones)
        return [delivery.source_file for delivery in pending]

    def read(self) -> DataFrame:
        return self.report.in_order(self._rows.read())

    def _merged_files(self) -> set[str]:
        """Complete any interrupted merge, then return the source files included in the report."""
        if _INITIAL not in self._published:
            raise InputError(
                f"{self.report.name} has not been started in {self._rows.path}"
            )
        self._totals.recover()
        self._publish_changes()
        entries = map(self._published.facts, self._published.keys())
        return {name for entry in entries for name in entry["files"]}

    def _publish_changes(self) -> None:
        for change_id in set(self._totals.changes.keys()).difference(
            self._published.keys()
        ):
            entry = self._totals.changes.facts(change_id)
            if entry["partitions"]:
                self._rows.overwrite_partitions(
                    self._rows_after_change(entry["partitions"])
                )
            self._published.record(change_id, files=entry["files"])

    def _partitioning(self) -> Partitioning:
        return Partitioning.by_month("pickup_date")

    def _totals_of(self, fact: DataFrame, initial: bool) -> DataFrame:
        initial_trips = col("trips") if initial else lit(0).cast("long")
        return self.report.totals(fact).withColumn("initial_trips", initial_trips)

    def _rows_after_change(self, changed_partitions: Collection[str]) -> DataFrame:
        """Recompute every report partition that depends on the totals in `changed_partitions`."""
        return self._derive(self._totals.read(changed_partitions))

    def _derive(self, totals: DataFrame) -> DataFrame:
        def get_measures() -> dict[str, Column]:
            return self.report.measures() | {"initial_trips": F.sum("initial_trips")}

        report_df = dataclasses.replace(self.report, measures=get_measures).summarise(
            totals
        )
        return self._with_action(report_df).drop("initial_trips")

    def _with_action(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "merge_action", first_matching_label(self._actions(), "unchanged")
        )

    def _actions(self) -> dict[str, Column]:
        initial_trips = col("initial_trips")
        return {
            "inserted": initial_trips < self.report.min_trips,
            "updated": col("trip_count") > initial_trips,
        }


class StoredHourlyStats(StoredReport):
    report = standard.HOURLY_STATS


class StoredZoneRevenue(StoredReport):
    """The stored revenue report by route.

    A route is 'inserted' once it reaches the minimum trip count, and includes its earlier trips.
    """

    report = standard.ZONE_REVENUE

    def _partitioning(self) -> Partitioning:
        return Partitioning.single()


class StoredDailySummary(StoredReport):
    """The stored daily summary report.

    A date is 'rolled' if only its rolling averages changed, due to new trips on preceding days.
    """

    report = standard.DAILY_SUMMARY

    def _rows_after_change(self, changed_partitions: Collection[str]) -> DataFrame:
        # Rolling averages propagate a change into the next month and look back into the prior one.
        stale_months = {
            _shift_month(month, offset)
            for month in changed_partitions
            for offset in (0, 1)
        }
        required_months = stale_months | {
            _shift_month(month, -1) for month in stale_months
        }
        report_df = self._derive(self._totals.read(sorted(required_months)))
        return report_df.filter(
            is_on_dates(month_start("pickup_date"), sorted(stale_months))
        )

    def _with_action(self, df: DataFrame) -> DataFrame:
        aggregates = {"week_gained": bool_or(col("trip_count") > col("initial_trips"))}
        df = with_rolling_aggregates(
            df, aggregates, "pickup_date", standard.TRAILING_DAYS
        )
        return super()._with_action(df).drop("week_gained")

    def _actions(self) -> dict[str, Column]:
        return super()._actions() | {"rolled": col("week_gained")}


def _shift_month(first_day: str, months: int) -> str:
    year, month, _ = first_day.rsplit("-", 2)
    year, month = divmod(int(year) * 12 + int(month) - 1 + months, 12)
    return f"{year:04d}-{month + 1:02d}-01"
