"""Test analytics with hand-computed cases and query plan checks. Reference SQL covers the rest."""

from __future__ import annotations

import random
import re
from datetime import date, datetime

import pytest

from cabstand import catalog
from cabstand.analytics import demand, fleet, pricing, revenue, travel_times
from tests.builders import fact_frame, trip, valid_frame
from tests.comparison import get_physical_plan, collect_sorted_rows


def test_concurrency_counts_every_overlapping_hour_with_exclusive_end(spark):
    trips = [
        trip("2023-03-07 10:30", seconds=9000),
        trip("2023-03-07 12:10", seconds=600),
    ]
    assert collect_sorted_rows(
        fleet.compute_trip_concurrency(valid_frame(spark, trips))
    ) == [
        (datetime(2023, 3, 7, 10), 1, 1800, 1, datetime(2023, 3, 7, 10, 30)),
        (datetime(2023, 3, 7, 11), 1, 3600, 1, datetime(2023, 3, 7, 11)),
        (datetime(2023, 3, 7, 12), 2, 4200, 2, datetime(2023, 3, 7, 12, 10)),
    ]


def test_next_pickup_wait_crosses_midnight_with_inclusive_one_hour_limit(spark):
    arrivals = [
        trip("2023-03-07 23:00", seconds=duration) for duration in (1799, 1800, 5400)
    ]
    departure = trip("2023-03-08 00:30", pulocationid=2, dolocationid=3)
    assert collect_sorted_rows(
        fleet.compute_next_pickup_wait(valid_frame(spark, [*arrivals, departure]))
    ) == [
        (2, 0, 1, 1, 0.0, 0),
        (2, 23, 2, 1, 3600.0, 3600),
        (3, 0, 1, 0, None, None),
    ]


def test_pooling_counts_pairs_without_materializing_them(spark):
    identical_trips = [trip("2023-03-07 23:58", passenger_count=3)] * 20_000
    boundary_trips = [
        trip("2023-03-08 00:03:00", passenger_count=3),
        trip("2023-03-07 23:52:59", passenger_count=1),
        trip("2023-03-07 23:58:00", passenger_count=4),
    ]
    (route,) = fleet.compute_pooling_potential(
        valid_frame(spark, identical_trips + boundary_trips)
    ).collect()
    assert (route.poolable_count, route.pair_count) == (20_001, 20_001 * 20_000 // 2)


def test_zone_with_zero_net_flow_can_have_cab_shortfall(spark):
    outbound = [trip("2023-03-07 08:00")] * 2
    inbound = [trip("2023-03-07 18:00", pulocationid=2, dolocationid=1)] * 2
    assert collect_sorted_rows(
        fleet.compute_cab_shortfall(valid_frame(spark, outbound + inbound))
    ) == [
        (1, date(2023, 3, 7), 2, 2, 2, 2),
        (2, date(2023, 3, 7), 2, 2, 0, 0),
    ]


def test_daily_slowdown_baseline_excludes_current_day(spark):
    trips = [trip("2023-03-07 12:00")] * 10 + [
        trip("2023-03-08 12:00", seconds=1440)
    ] * 10
    daily_df = travel_times.compute_daily_slowdown(valid_frame(spark, trips))
    assert [
        slowdown
        for _, slowdown in collect_sorted_rows(daily_df, "pickup_date", "slowdown")
    ] == [0.5, 2.0]


def test_daily_slowdown_flags_slow_days_but_not_noisy_or_sparse_days(spark):
    rng = random.Random(1)
    trips = [
        trip(f"2023-03-{day} 12:00", rng.uniform(500, 900) * (1.3 if day == 15 else 1))
        for day in [13, 14, 15, 16, 17] * 150
    ]
    trips += [trip("2023-03-20 12:00", seconds) for seconds in [700] * 18 + [9000] * 2]
    trips += [
        trip("2011-12-30 12:00", 1400, pulocationid=zone) for zone in range(50, 60)
    ]
    days = travel_times.compute_daily_slowdown(valid_frame(spark, trips)).collect()
    assert sum(day.trip_count for day in days) == len(trips)
    assert sorted(day.pickup_date.day for day in days if day.slowdown > 1.2) == [
        15,
        20,
        30,
    ]
    assert [day.pickup_date.day for day in days if day.is_slow] == [15]


def test_demand_spike_baseline_uses_only_dates_with_trips(spark):
    baseline = [trip("2023-02-28 12:00")] * 2 + [
        trip("2023-02-14 03:00", pulocationid=7)
    ]
    current = [trip()] * 7 + [trip(pulocationid=2)] * 4
    assert collect_sorted_rows(
        demand.detect_demand_spikes(valid_frame(spark, baseline + current))
    ) == [(1, date(2023, 3, 7), 12, 7, 2, 1.0)]


def test_congestion_delay_baseline_is_night_pace_on_same_route(spark):
    night_trips = [trip("2023-03-07 02:00", 360)] * 5 + [
        trip("2023-03-07 02:00", dolocationid=9)
    ] * 4
    noon_trips = [trip(seconds=1800, trip_distance=6.0), trip(dolocationid=9)]
    hourly_rows = collect_sorted_rows(
        travel_times.compute_congestion_delay(
            valid_frame(spark, night_trips + noon_trips)
        )
    )
    assert hourly_rows == [(0, 2, 5, 30.0, 30.0, 1.0), (0, 12, 1, 30.0, 12.0, 2.5)]


def test_payment_mix_compares_shares_with_previous_calendar_month(spark):
    payments = [
        ("01", 1, 30.0),
        ("01", None, 10.0),
        ("02", None, 5.0),
        ("04", None, 5.0),
    ]
    trips = [
        trip(f"2023-{m}-09", payment_type=payment_type, fare_amount=fare)
        for m, payment_type, fare in payments
    ]
    assert collect_sorted_rows(
        revenue.compute_payment_mix(fact_frame(spark, trips))
    ) == [
        (date(2023, 1, 1), "Harbour", None, 1, 0.5, 0.25, None),
        (date(2023, 1, 1), "Harbour", 1, 1, 0.5, 0.75, None),
        (date(2023, 2, 1), "Harbour", None, 1, 1.0, 1.0, 0.5),
        (date(2023, 4, 1), "Harbour", None, 1, 1.0, 1.0, None),
    ]


def test_monthly_growth_ranks_ties_equally_and_requires_consecutive_months(spark):
    fares = [
        ("01", 1, 10.0),
        ("01", 2, 10.0),
        ("02", 1, 15.0),
        ("02", 3, 45.0),
        ("03", 2, 8.0),
    ]
    trips = [
        trip(f"2023-{m}-09", pulocationid=zone, fare_amount=fare)
        for m, zone, fare in fares
    ]
    assert collect_sorted_rows(
        revenue.compute_monthly_growth(valid_frame(spark, trips))
    ) == [
        (1, date(2023, 1, 1), 1, 10.0, 0.5, 1, None, None),
        (1, date(2023, 2, 1), 1, 15.0, 0.25, 2, 1.5, 1),
        (2, date(2023, 1, 1), 1, 10.0, 0.5, 1, None, None),
        (2, date(2023, 3, 1), 1, 8.0, 1.0, 1, None, None),
        (3, date(2023, 2, 1), 1, 45.0, 0.75, 1, None, None),
    ]


def test_revenue_growth_decomposes_into_volume_mix_and_fare_factors(spark):
    fares = [("01", 1, 10.0), ("01", 2, 30.0), *[("02", 2, 36.0)] * 3, ("02", 3, 10.0)]
    trips = [
        trip(f"2023-{m}-09", dolocationid=zone, fare_amount=fare)
        for m, zone, fare in fares
    ]
    expected_metrics = 118.0, 40.0, 2.0, 1.25, 1.18, 0.75
    assert collect_sorted_rows(
        revenue.decompose_revenue_growth(fact_frame(spark, trips))
    ) == [
        (date(2023, 2, 1), "borough", "Harbour", *expected_metrics),
        (date(2023, 2, 1), "city", None, *expected_metrics),
    ]


def test_equal_distances_share_a_decile(spark):
    trips = [trip(trip_distance=miles) for miles in [1.0] * 7 + [2.0, 3.0, 3.0]]
    deciles_df = pricing.compute_costs_by_distance_decile(valid_frame(spark, trips))
    assert collect_sorted_rows(deciles_df, "decile", "trip_count") == [
        (1, 7),
        (8, 1),
        (9, 2),
    ]


def test_top_routes_includes_routes_tied_in_cents_at_rank_cutoff(spark):
    fares = {1: [0.1, 0.2], 2: [0.3], 3: [0.29]}
    no_tip_or_tolls = {"tip_amount": None, "tolls_amount": float("nan")}
    trips = [
        trip(dolocationid=zone, fare_amount=fare, **no_tip_or_tolls)
        for zone in fares
        for fare in fares[zone]
    ]
    top_routes_df = revenue.top_routes(fact_frame(spark, trips), places=1)
    assert collect_sorted_rows(top_routes_df, "dropoff_zone", "revenue_rank") == [
        ("Airfield", 1),
        ("Docks", 1),
    ]


@pytest.mark.parametrize("name", catalog.get_topic_queries("analytics"))
def test_plan_prunes_columns_and_avoids_cross_joins_and_python_udfs(spark, odd, name):
    plan = get_physical_plan(catalog.get_topic_queries("analytics")[name](spark, odd))
    assert not re.search(r"Cartesian|NestedLoop|Python|store_and_fwd_flag", plan)
