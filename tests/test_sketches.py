from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length, theta_sketch_estimate

from cabstand.sketches import quantiles, queries, routes
from tests.comparison import assert_at_rank, run_reference_query, collect_sorted_rows


@pytest.fixture
def valid(data_dir) -> list[dict]:
    return run_reference_query("trips/valid_trips", data_dir).to_pylist()


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir, valid):
    groups = defaultdict(list)
    for row in valid:
        for measure, column in quantiles.MEASURES.items():
            for month in (row["pickup_date"].replace(day=1), None):
                groups[month, measure].append(row[column])
    estimates = queries.approx_trip_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for estimate in estimates:
        values = groups[estimate.month_start, estimate.measure]
        exact_stats = len(values), min(values), max(values)
        assert (
            estimate.trip_count,
            estimate.min_value,
            estimate.max_value,
        ) == exact_stats
        for name, fraction in quantiles.QUANTILES.items():
            assert_at_rank(
                estimate[name], values, fraction, slack=1 + len(values) / 1000
            )


def test_approx_distinct_routes_are_within_tolerance_for_each_window(
    spark, data_dir, valid
):
    routes_by_date = defaultdict(set)
    for row in valid:
        routes_by_date[row["pickup_date"]].add(
            (row["pulocationid"], row["dolocationid"])
        )
    estimates = queries.approx_distinct_routes(spark, data_dir).collect()
    trip_counts = {estimate.pickup_date: estimate.trip_count for estimate in estimates}
    assert trip_counts == Counter(row["pickup_date"] for row in valid)
    for estimate in estimates:
        for name, window in {
            "routes_day": 1,
            "routes_7d": 7,
            "routes_to_date": 10**6,
        }.items():
            days = [
                day
                for day in routes_by_date
                if 0 <= (estimate.pickup_date - day).days < window
            ]
            exact_count = len(set().union(*(routes_by_date[day] for day in days)))
            assert estimate[name] == pytest.approx(exact_count, rel=0.05)


def test_saturated_sketch_has_bounded_size_and_ignores_duplicates(spark):
    trips = spark.range(200_000, numPartitions=4).selectExpr(
        "DATE '2023-03-07' AS pickup_date",
        "id % 1000 AS pulocationid",
        "id div 1000 AS dolocationid",
    )
    measures = theta_sketch_estimate("routes"), length("routes")
    estimate, size = routes.daily_route_sketches(trips).select(*measures).first()
    assert estimate == pytest.approx(200_000, rel=0.05) and size < 129 * 1024
    sketches_with_duplicates = routes.daily_route_sketches(
        trips.union(trips).repartition(3)
    )
    assert sketches_with_duplicates.select(*measures).first() == (estimate, size)


def test_approx_heavy_routes_includes_frequent_and_excludes_rare_routes(
    spark, data_dir, valid
):
    totals = Counter(row["time_of_day"] for row in valid)
    counts = Counter(
        (row["time_of_day"], row["pulocationid"], row["dolocationid"]) for row in valid
    )
    reported = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(queries.approx_heavy_routes(spark, data_dir))
    }
    assert {key for key in counts if counts[key] >= 0.002 * totals[key[0]]} <= set(
        reported
    )
    for key, (estimate, total) in reported.items():
        assert total == totals[key[0]] and counts[key] >= 0.001 * total
        assert abs(estimate - counts[key]) <= 0.001 * total


def test_frequent_route_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    trips = spark.range(200_000, numPartitions=4).selectExpr(
        "'night' AS time_of_day",
        "if(id % 500 = 0, -1, id) AS pulocationid",
        "7 AS dolocationid",
    )
    (route,) = routes.find_frequent_routes(trips).collect()
    assert route.pulocationid == -1 and abs(route.estimated_trips - 400) <= 200
