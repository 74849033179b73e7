"""Publish and read the five warehouse tables: the fact table and the four standard reports."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cabstand.functions.numbers import or_zero
from cabstand.parallel import run_concurrently
from cabstand.quality.reconciliation import reconcile
from cabstand.reports.definition import Report
from cabstand.reports.standard import STANDARD_REPORTS
from cabstand.schema import FACT, empty_frame
from cabstand.sinks.stores import TableStore
from cabstand.trips.fact import FACT_PARTITION, FACT_TABLE

TABLES = (FACT_TABLE, *(report.name for report in STANDARD_REPORTS))

Listener = Callable[[str], None]


def _noop_listener(table: str) -> None:
    """Do nothing. The default listener for callers that do not track progress."""


@dataclass(frozen=True)
class Warehouse:
    """The warehouse tables in a store. `names` optionally maps logical to physical table names."""

    store: TableStore
    names: Mapping[str, str] = field(default_factory=dict)

    def publish(
        self,
        fact: DataFrame,
        skip: Collection[str] = (),
        on_stored: Listener = _noop_listener,
        by_date: bool = False,
    ) -> None:
        """Overwrite the tables not in `skip`, calling `on_stored` after each write.

        Set `by_date` if `fact` is already partitioned by date to avoid another shuffle.
        """
        if FACT_TABLE not in skip:
            name = self._stored_name(FACT_TABLE)
            self.store.write(
                fact, name, partition_by=[FACT_PARTITION], arrives_grouped=by_date
            )
            on_stored(FACT_TABLE)
        self.publish_reports(skip, on_stored)

    def publish_reports(
        self, skip: Collection[str] = (), on_stored: Listener = _noop_listener
    ) -> None:
        """Build and write the reports concurrently from the stored fact table.

        Reading the stored table allows column pruning, avoids caching and keeps the reports
        consistent with the fact table, even across a restart.
        """
        fact = self.fact()

        def publish_report(report: Report) -> None:
            self.store.write(report.build(fact), self._stored_name(report.name))
            on_stored(report.name)

        pending_reports = [
            report for report in STANDARD_REPORTS if report.name not in skip
        ]
        run_concurrently(
            self.store.spark,
            (partial(publish_report, report) for report in pending_reports),
        )

    def fact(self) -> DataFrame:
        """Read the stored fact table with its declared schema."""
        return self.store.read(self._stored_name(FACT_TABLE), FACT)

    def report(self, report: Report) -> DataFrame:
        schema = report.build(empty_frame(self.store.spark, FACT)).schema
        return self.store.read(self._stored_name(report.name), schema)

    def reconcile(self) -> DataFrame:
        """Reconcile each stored report against the stored fact table."""
        return reconcile(
            self.fact(), {report: self.report(report) for report in STANDARD_REPORTS}
        )

    def summary(self) -> DataFrame:
        """Return the row count, trip count and revenue of each stored table."""
        summaries = (
            df.agg(lit(name).alias("table_name"), *_summary_aggregates(df))
            for name, df in self
        )
        return reduce(DataFrame.union, summaries)

    def partitions(self) -> DataFrame:
        """Return `summary` metrics per non-empty partition, using the store's metadata."""
        summaries = []
        for table, df in self:
            partition_cols = self.store.partition_columns(
                self._stored_name(table), df.schema
            )
            partition_date = col(partition_cols[0]) if partition_cols else lit(None)
            group_cols = {
                "table_name": lit(table),
                "partition_column": lit(",".join(partition_cols) or None).cast(
                    "string"
                ),
                "partition_date": partition_date.cast("date"),
            }
            summaries.append(
                df.withColumns(group_cols)
                .groupBy(*group_cols)
                .agg(*_summary_aggregates(df))
            )
        return reduce(DataFrame.union, summaries)

    def __iter__(self) -> Iterator[tuple[str, DataFrame]]:
        """Yield the logical name and DataFrame of each stored table."""
        yield FACT_TABLE, self.fact()
        for report in STANDARD_REPORTS:
            yield report.name, self.report(report)

    def _stored_name(self, table: str) -> str:
        return self.names.get(table, table)


def _summary_aggregates(table: DataFrame) -> list[Column]:
    trip_count = col("trip_count")
    revenue = col("total_revenue")
    if "trip_count" not in table.columns:
        trip_count = lit(1)
        revenue = col("fare_amount")
    elif "total_revenue" not in table.columns:
        revenue = col("avg_fare") * trip_count
    return [
        count("*").alias("row_count"),
        or_zero(F.sum(trip_count)).alias("trip_count"),
        or_zero(F.sum(revenue)).alias("revenue"),
    ]
