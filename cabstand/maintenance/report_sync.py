"""Incrementally refresh the four reports, reading only the fact table's changed partitions.

Per-date partial aggregates are stored alongside the reports: counts, sums, and a compressed
histogram for medians. A changed date's aggregates are fully overwritten, so deleted rows no longer
contribute and an interrupted sync is safe to retry.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cabstand.maintenance.dates import is_on_dates
from cabstand.maintenance.fact_table import FactTable
from cabstand.operators.joins import null_safe_join
from cabstand.operators.quantiles import exact_quantiles, histogram, compress_histogram
from cabstand.parallel import run_concurrently
from cabstand.plans.warehouse import Warehouse
from cabstand.reports import standard
from cabstand.reports.definition import AdditiveReport
from cabstand.sinks.stores import FolderStore
from cabstand.sinks.table import Partitioning, StoredTable

_ADDITIVE_REPORTS = (
    standard.HOURLY_STATS,
    standard.ZONE_REVENUE,
    standard.DAILY_SUMMARY,
    standard.DRIVER_PATTERN_MEANS,
)
_PATTERN_KEYS = standard.DRIVER_PATTERNS.keys
_MEDIAN_COLUMNS = {"median_fare": "fare_amount", "median_tip_pct": "tip_percentage"}

# Medians from the compressed histograms have a rank error of at most group size / this value.
_POINTS_PER_DATE = 20_000


class SyncedReports:
    """The four standard reports, stored in a folder and kept in sync with a fact table."""

    def __init__(self, spark: SparkSession, fact: FactTable, folder: str) -> None:
        self._spark = spark
        self._fact = fact
        self._store = FolderStore(spark, folder)

    def sync(self) -> list[str]:
        """Refresh the reports and return the dates read. The first sync reads all dates."""
        version = self._fact.version()
        checkpoints = self._fact.reader_notes(self._store.location)
        synced_version = max(map(int, checkpoints.keys()), default=None)
        if synced_version == version:
            return []
        dates = (
            None
            if synced_version is None
            else self._fact.dates_changed_since(synced_version)
        )
        refresh = partial(self._keep, self._fact.read(dates), dates)
        tasks = [
            partial(refresh, r.name, partial(_compute_daily_totals, r))
            for r in _ADDITIVE_REPORTS
        ]
        tasks.append(partial(refresh, "medians", _build_daily_histograms))
        *totals, histograms = run_concurrently(self._spark, tasks)
        publish = partial(self._publish, histograms)
        run_concurrently(
            self._spark,
            (partial(publish, *pair) for pair in zip(_ADDITIVE_REPORTS, totals)),
        )
        checkpoints.record(str(version))
        return self._fact.dates() if dates is None else dates

    def read(self) -> DataFrame:
        """Return the union of all four reports, with the `report` name and key columns first."""
        warehouse = Warehouse(self._store)
        reports = standard.STANDARD_REPORTS
        report_dfs = (
            warehouse.report(r).select(lit(r.name).alias("report"), "*")
            for r in reports
        )
        df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs
        )
        time_keys = (*standard.HOURLY_STATS.keys, *standard.DAILY_SUMMARY.keys)
        keys = (*time_keys, *standard.ZONE_REVENUE.keys, *_PATTERN_KEYS)
        measures = "trip_count total_revenue avg_fare avg_distance avg_duration_min avg_duration"
        return df.select(
            *dict.fromkeys(["report", *keys, *measures.split(), *df.columns])
        )

    def _keep(
        self,
        fact: DataFrame,
        dates: list[str] | None,
        table_name: str,
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Overwrite the aggregates for `dates` (all dates if None) and return the full table."""
        updates_df = aggregate(fact)
        path = f"{self._store.location}/by_date/{table_name}"
        table = StoredTable(
            self._spark, path, updates_df.schema, Partitioning.by_month("pickup_date")
        )
        if dates is None:
            table.overwrite(updates_df)
        else:
            months = {f"{date.rsplit('-', 1)[0]}-01" for date in dates}
            is_stale = is_on_dates(col("pickup_date"), dates)
            change_id = f"sync-{uuid.uuid4().hex}"
            table.update(
                change_id, months, lambda df: df.filter(~is_stale).union(updates_df)
            )
        return table.read()

    def _publish(
        self, histograms: DataFrame, report: AdditiveReport, totals: DataFrame
    ) -> None:
        report_df = report.summarise(totals)
        if report is standard.DRIVER_PATTERN_MEANS:
            report_df = null_safe_join(
                report_df, _compute_medians(histograms), _PATTERN_KEYS, "left"
            )
        self._store.write(report.in_order(report_df), report.name)


def _compute_daily_totals(report: AdditiveReport, fact: DataFrame) -> DataFrame:
    if "pickup_date" not in report.grain:
        report = replace(report, detail=(*report.detail, "pickup_date"))
    return report.totals(fact)


def _build_daily_histograms(fact: DataFrame) -> DataFrame:
    keys = [*_PATTERN_KEYS, "pickup_date"]
    amounts = fact.unpivot(keys, list(_MEDIAN_COLUMNS.values()), "measure", "amount")
    histograms = histogram(
        amounts.filter("amount IS NOT NULL"), [*keys, "measure"], col("amount")
    )
    return compress_histogram(histograms, [*keys, "measure"], _POINTS_PER_DATE)


def _compute_medians(histograms: DataFrame) -> DataFrame:
    keys = [*_PATTERN_KEYS, "measure"]
    merged = histograms.groupBy(*keys, "value").agg(
        F.sum("frequency").alias("frequency")
    )
    pivot_exprs = (
        F.max(when(col("measure") == column, col("median"))).alias(name)
        for name, column in _MEDIAN_COLUMNS.items()
    )
    medians = exact_quantiles(merged, keys, {"median": 50}, count_as="values")
    return medians.groupBy(*_PATTERN_KEYS).agg(*pivot_exprs)
