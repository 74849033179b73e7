from __future__ import annotations

import pytest

from cabstand.errors import SettingsError
from cabstand.reports import queries, standard, summaries
from cabstand.trips.inputs import read_fact
from tests.builders import fact_frame, trip
from tests.comparison import (
    assert_at_rank,
    assert_same_rows,
    run_reference_query,
    partition_sizes,
    collect_sorted_rows,
)


def test_rolling_average_uses_calendar_window_and_skips_missing_dates(spark):
    fares = {1: 10.0, 2: 20.0, 7: 60.0, 8: 100.0, 20: 10.0}
    fact = fact_frame(
        spark, [trip(f"2024-01-{d:02d}", fare_amount=f) for d, f in fares.items()]
    )
    daily_rows = standard.DAILY_SUMMARY.build(fact).collect()
    assert [row.rolling_7d_avg_revenue for row in daily_rows] == [10, 15, 30, 60, 10]


def test_reports_exclude_groups_below_minimum_size(spark):
    routes = fact_frame(spark, [trip()] * 100 + [trip(dolocationid=1)] * 99)
    actual = collect_sorted_rows(
        standard.ZONE_REVENUE.build(routes), "dropoff_zone", "total_revenue"
    )
    assert actual == [("Airfield", 2400.0)]
    payments = fact_frame(spark, [trip(payment_type=None)] * 50 + [trip()] * 49)
    actual = collect_sorted_rows(
        standard.DRIVER_PATTERNS.build(payments), "payment_type", "trip_count"
    )
    assert actual == [(None, 50)]


def test_average_tip_ignores_nulls(spark):
    trips = [trip(), trip(tip_amount=None), trip("2023-03-07 13:00", tip_amount=None)]
    hourly_stats = standard.HOURLY_STATS.build(fact_frame(spark, trips))
    assert collect_sorted_rows(
        hourly_stats, "pickup_hour", "total_revenue", "avg_tip_pct"
    ) == [
        (12, 36.0, 25.0),
        (13, 18.0, None),
    ]


def test_payment_patterns_have_exact_means_and_medians_within_rank_tolerance(
    spark, data_dir
):
    patterns = queries.driver_patterns(spark, data_dir).toArrow()
    means = patterns.drop_columns(["median_fare", "median_tip_pct"])
    assert_same_rows(
        means,
        run_reference_query("reports/payment_pattern_means", data_dir),
        ordered=True,
    )

    keys = standard.DRIVER_PATTERNS.keys
    measures = {"median_fare": "fare_amount", "median_tip_pct": "tip_percentage"}
    grouped = run_reference_query("trips/trips_cleaned", data_dir).group_by(list(keys))
    groups = grouped.aggregate(
        [(column, "list") for column in measures.values()]
    ).to_pylist()
    groups_by_key = {tuple(group[key] for key in keys): group for group in groups}
    for pattern in patterns.to_pylist():
        group = groups_by_key[tuple(pattern[key] for key in keys)]
        for median_col, source_col in measures.items():
            values = [
                value for value in group[f"{source_col}_list"] if value is not None
            ]
            assert_at_rank(
                pattern[median_col], values, 0.5, slack=1 + len(values) / 10_000
            )


def test_repartition_by_month_preserves_counts(spark, odd):
    june_counts = queries.month_hour_counts(spark, odd, month=6).toArrow()
    assert june_counts.num_rows > 0
    assert_same_rows(
        queries.month_hour_counts(spark, odd, month=6, regroup=True), june_counts
    )


def test_repartition_by_month_splits_skewed_month_across_partitions(spark, city):
    sizes = partition_sizes(summaries.repartition_by_month(read_fact(spark, city)))
    assert len(sizes) == 12 and max(sizes) < sum(sizes) / 8


def test_rejects_invalid_month(spark):
    with pytest.raises(SettingsError, match="1 to 12"):
        summaries.trips_by_hour(fact_frame(spark, []), month=13)
