"""Reconcile the trip counts in the stored reports against the stored fact table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping_id, isnull, lit, when

from cabstand.functions.numbers import or_zero
from cabstand.reports.definition import Report
from cabstand.scratch import materialize


def reconcile(fact_df: DataFrame, report_dfs: Mapping[Report, DataFrame]) -> DataFrame:
    """Return one row per report comparing reported plus suppressed trips with the fact count.

    Trips are suppressed when their group is below the report's minimum group size.
    The fact table is scanned once, with one grouping set per report.
    """
    keys = list(dict.fromkeys(key for report in report_dfs for key in report.keys))
    groups_df = materialize(
        fact_df.groupingSets([report.keys for report in report_dfs], *keys)
        .agg(
            grouping_id().alias("grouping"),
            count("*").alias("trips"),
            F.sum("fare_amount").alias("fare"),
        )
        .drop(*keys)
    )
    results = []
    for report, df in report_dfs.items():
        grouping = int(
            "".join("0" if key in report.keys else "1" for key in keys), base=2
        )
        results.append(
            _reconcile_report(report, groups_df.filter(col("grouping") == grouping), df)
        )
    return reduce(DataFrame.union, results)


def _reconcile_report(
    report: Report, fact_groups_df: DataFrame, report_df: DataFrame
) -> DataFrame:
    is_suppressed = col("trips") < report.min_trips
    accounted_trips = col("report_trips") + col("hidden_trips")
    return (
        fact_groups_df.unionByName(
            report_df.select("trip_count"), allowMissingColumns=True
        )
        .agg(
            lit(report.name).alias("report"),
            or_zero(F.sum("trips")).alias("fact_trips"),
            count_if(isnull("grouping")).alias("report_rows"),
            or_zero(F.sum("trip_count")).alias("report_trips"),
            count_if(is_suppressed).alias("hidden_groups"),
            or_zero(F.sum(when(is_suppressed, col("trips")))).alias("hidden_trips"),
            or_zero(F.sum(when(is_suppressed, col("fare")))).alias("hidden_fare"),
        )
        .withColumn("balanced", accounted_trips == col("fact_trips"))
    )
