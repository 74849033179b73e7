"""Report definitions shared by batch, incremental and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, try_divide

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, kw_only=True)
class Report:
    """An aggregate table grouped by `keys`, limited to groups with at least `min_trips` trips."""

    name: str
    keys: tuple[str, ...]
    measures: Callable[[], dict[str, Column]]
    min_trips: int = 1
    highest_first: str | None = None
    across_rows: Transform | None = None

    def build(self, fact_df: DataFrame) -> DataFrame:
        """Build the sorted report from the fact table."""
        return self.in_order(self.rows(fact_df))

    def rows(self, fact_df: DataFrame) -> DataFrame:
        """Compute the unsorted report rows from the fact table."""
        return self.summarise(fact_df)

    def summarise(self, df: DataFrame) -> DataFrame:
        measures = [measure.alias(name) for name, measure in self.measures().items()]
        aggregated_df = df.groupBy(*self.keys).agg(*measures)
        filtered_df = aggregated_df.filter(col("trip_count") >= self.min_trips)
        return self.across_rows(filtered_df) if self.across_rows else filtered_df

    def in_order(self, report_df: DataFrame) -> DataFrame:
        """Sort by `highest_first` descending, if set, then by the keys with nulls first."""
        primary_sort = [desc(self.highest_first)] if self.highest_first else []
        return report_df.orderBy(*primary_sort, *self.keys)


@dataclass(frozen=True, kw_only=True)
class AdditiveReport(Report):
    """A report whose measures are derived from additive partial aggregates (counts and sums).

    Partial aggregates from separate batches can be merged, so the report can be updated
    incrementally without rereading earlier trips. `detail` adds columns to the grain of the
    partial aggregates, which keeps distinct counts exact.
    """

    summed: tuple[str, ...]
    detail: tuple[str, ...] = ()

    @property
    def grain(self) -> tuple[str, ...]:
        return (*self.keys, *self.detail)

    def rows(self, fact_df: DataFrame) -> DataFrame:
        return self.summarise(self.totals(fact_df))

    def totals(self, fact_df: DataFrame) -> DataFrame:
        """Compute `trips`, `trips_with_tip` and the sum of each `summed` column by `grain`."""
        return fact_df.groupBy(*self.grain).agg(
            count("*").alias("trips"),
            count("tip_percentage").alias("trips_with_tip"),
            *(F.sum(name).alias(name) for name in self.summed),
        )

    def add_up(self, totals_df: DataFrame) -> DataFrame:
        """Merge partial aggregates by summing them by `grain`."""
        sum_cols = [name for name in totals_df.columns if name not in self.grain]
        return totals_df.groupBy(*self.grain).agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )


def mean_per_trip(column: str) -> Column:
    """Compute a mean from partial aggregates. `column` must be non-null for every valid trip."""
    return F.sum(column) / F.sum("trips")


def mean_tip_percentage() -> Column:
    """Compute the mean non-null tip percentage from partial aggregates, or null if none exist."""
    return try_divide(F.sum("tip_percentage"), F.sum("trips_with_tip"))
