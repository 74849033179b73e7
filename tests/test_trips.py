from __future__ import annotations

import re
from datetime import date
from math import nan

import pytest

from cabstand.errors import InputError
from cabstand.schema import DROPOFF, FACT, PICKUP, ROUTE_NAMES
from cabstand.trips import features, queries, rules
from cabstand.trips.fact import build_fact
from cabstand.trips.inputs import read_fact
from tests.builders import ZONE_ROWS, fact_frame, frame, trip, zones_frame
from tests.comparison import (
    assert_same_rows,
    run_reference_query,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    ("changes", "broken"),
    [
        ({}, []),
        ({"trip_distance": 0.0}, ["distance"]),
        ({"trip_distance": 0.01}, []),
        ({"trip_distance": 199.99, "seconds": 10_000}, []),
        ({"trip_distance": 200.0}, ["distance"]),
        ({"trip_distance": nan}, ["required", "distance"]),
        ({"fare_amount": -18.0}, ["fare"]),
        ({"fare_amount": 0.0}, ["fare"]),
        ({"fare_amount": 999.99}, []),
        ({"fare_amount": 1000.0}, ["fare"]),
        ({"fare_amount": None}, ["required", "fare"]),
        ({"passenger_count": 0}, ["passengers"]),
        ({"passenger_count": 6}, []),
        ({"passenger_count": 7}, ["passengers"]),
        ({"passenger_count": None}, ["passengers"]),
        ({"pulocationid": None}, ["required"]),
        ({"dolocationid": None}, ["required"]),
        ({PICKUP: None}, ["required", "duration"]),
        ({DROPOFF: None}, ["required", "duration"]),
        ({"seconds": -60}, ["duration"]),
        ({"seconds": 0.9}, ["duration"]),
        ({"at": "2023-03-07 12:00:00.9", "seconds": 0.2, "trip_distance": 0.01}, []),
        ({"seconds": 1800, "trip_distance": 49.5}, []),
        ({"seconds": 1800, "trip_distance": 50.0}, ["speed_cap"]),
        ({"seconds": 17_999}, []),
        ({"seconds": 18_000}, ["duration_cap"]),
        ({"seconds": 18_000, "passenger_count": 0}, ["passengers"]),
        ({"vendorid": None, "payment_type": None, "tip_amount": None}, []),
    ],
    ids=str,
)
def test_validation_rules_at_boundary_values(spark, changes, broken):
    trips = frame(spark, [trip(**changes)])
    failure_flags = rules.rule_failure_flags()
    flagged_row = trips.withColumns(failure_flags).first()
    assert [name for name in failure_flags if flagged_row[name]] == broken
    assert rules.filter_valid(trips).isEmpty() == bool(broken)


def test_validation_limits_are_configurable(spark):
    trips = frame(spark, [trip(passenger_count=8)])
    assert rules.filter_valid(trips).isEmpty()
    assert not rules.filter_valid(trips, rules.Limits(passengers=8)).isEmpty()


def test_derived_features_for_sunday_morning_trip(spark):
    fact = fact_frame(spark, [trip("2023-03-05 09:40")])
    assert fact.dtypes == [
        (field.name, field.dataType.simpleString()) for field in FACT
    ]
    derived = fact.select(*FACT.names[FACT.names.index("pickup_date") :]).first()
    assert derived[:7] == (date(2023, 3, 5), 9, 1, 3, 2023, 1, "morning")
    assert derived[7:13] == (12.0, 15.0, 6.0, 1.5, 24.0, 25.0)
    assert derived[13:] == ("Harbour", "Docks", "Uplands", "Airfield")


def test_time_of_day_buckets_and_weekend_flag(spark):
    trips = frame(spark, [trip(f"2023-03-07 {hour:02d}:59:59") for hour in range(24)])
    expected = (
        ["night"] * 6
        + ["morning"] * 6
        + ["afternoon"] * 5
        + ["evening"] * 5
        + ["night"] * 2
    )
    assert [
        row.time_of_day for row in features.with_calendar_features(trips).collect()
    ] == expected
    friday_to_monday = frame(spark, [trip(f"2023-03-0{day}") for day in (3, 4, 5, 6)])
    flags = [
        row.is_weekend
        for row in features.with_calendar_features(friday_to_monday).collect()
    ]
    assert flags == [0, 1, 1, 0]


def test_null_pickup_defaults_to_weekday_night(spark):
    row = features.with_calendar_features(
        frame(spark, [trip(**{PICKUP: None})])
    ).first()
    assert (row.pickup_date, row.is_weekend, row.time_of_day) == (None, 0, "night")


def test_null_tip_counts_as_zero_in_total_and_yields_null_percentage(spark):
    row = fact_frame(spark, [trip(tip_amount=None, tolls_amount=None)]).first()
    assert (row.total_amount_with_tip, row.tip_percentage) == (18.0, None)


def test_ratio_metrics_handle_zero_denominators(spark):
    trips = frame(spark, [trip(seconds=0, trip_distance=0.0, fare_amount=0.0)])
    ratio_columns = ("speed_mph", "cost_per_mile", "cost_per_minute", "tip_percentage")
    assert collect_sorted_rows(features.with_metrics(trips), *ratio_columns) == [
        (0, 0, 0, 0)
    ]


def test_zone_join_keeps_unmatched_trips_and_fans_out_on_duplicate_keys(spark):
    zones = [*ZONE_ROWS, (1, "Harbour", "Quays", "Core")]
    assert collect_sorted_rows(
        fact_frame(spark, [trip(dolocationid=77)], zones), *ROUTE_NAMES
    ) == [
        ("Harbour", "Docks", None, None),
        ("Harbour", "Quays", None, None),
    ]


def test_missing_required_column_raises_with_column_name(spark):
    trips = frame(spark, [trip()])
    zones = zones_frame(spark)
    with pytest.raises(
        InputError, match="trips table lacks required columns: tip_amount"
    ):
        build_fact(trips.drop("tip_amount"), zones)
    with pytest.raises(InputError, match="zone lookup lacks required columns: borough"):
        build_fact(trips, zones.drop("borough"))


def test_fact_plan_pushes_down_filters_and_avoids_shuffle(spark, city):
    plan = get_physical_plan(
        read_fact(spark, city).select("pickup_zone", "dropoff_zone")
    )
    assert re.search(r"PushedFilters: .*LessThan\(fare_amount,1000.0\)", plan)
    assert len(re.findall(r"\(\d+\) BroadcastHashJoin", plan)) == 2
    assert not re.search(r"\bExchange|Python|store_and_fwd_flag", plan)


def test_lookup_above_broadcast_threshold_produces_same_fact_table(spark, odd, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "1")
    fact = read_fact(spark, odd)
    assert "SortMergeJoin" in get_physical_plan(fact)
    assert_same_rows(fact, run_reference_query("trips/trips_cleaned", odd))


def test_fact_table_is_partitioned_by_pickup_date(spark, odd, tmp_path):
    fact = queries.trips_cleaned(spark, odd, str(tmp_path))
    assert (tmp_path / "trips_cleaned" / "pickup_date=2023-06-24").is_dir()
    plan = get_physical_plan(fact.filter("pickup_date = '2023-06-24'"))
    assert re.search(r"PartitionFilters: .*2023-06-24", plan)
