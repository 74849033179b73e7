from __future__ import annotations

from collections import Counter
from datetime import timedelta
from math import log, nan

import pytest
from pyspark.sql.functions import col

from cabstand import schema
from cabstand.errors import CheckError
from cabstand.quality import (
    billing,
    editions,
    gate,
    outages,
    profiles,
    queries,
    rejections,
    repairs,
)
from cabstand.quality.reconciliation import reconcile
from cabstand.reports.standard import HOURLY_STATS, ZONE_REVENUE
from cabstand.sinks.stores import FolderStore
from cabstand.sources.dataset import Dataset
from cabstand.trips.rules import filter_valid
from tests.builders import (
    TUESDAY_NOON,
    delivery,
    fact_frame,
    file_name,
    frame,
    trip,
    valid_frame,
)
from tests.comparison import assert_same_rows, run_reference_query, collect_sorted_rows


def test_union_of_quarantined_and_valid_rows_equals_input(spark, odd, tmp_path):
    trips = Dataset(spark, odd).trips()
    store = FolderStore(spark, str(tmp_path))
    rejections.quarantine(trips, store)
    quarantined = store.read(rejections.QUARANTINE_TABLE).drop("failed_rules")
    assert_same_rows(quarantined.union(filter_valid(trips)), trips)


def test_quarantine_raises_on_row_count_mismatch(spark, tmp_path):
    class LossyStore(FolderStore):
        def read(self, name, schema=None):
            return super().read(name, schema).distinct()

    with pytest.raises(
        CheckError, match="1 kept and 1 rejected rows do not add up to 3"
    ):
        trips = frame(spark, [trip(), trip(seconds=0), trip(seconds=0)])
        rejections.quarantine(trips, LossyStore(spark, str(tmp_path)))


def test_dedup_keeps_one_unmodified_record_per_trip(spark, odd):
    deduplicated = queries.dedup_trips(spark, odd).toArrow()
    expected = run_reference_query("quality/kept_ride_records", odd)
    assert_same_rows(deduplicated.select(expected.column_names), expected)

    def count_records(table):
        return Counter(map(repr, table.select(schema.TRIPS.names).to_pylist()))

    assert count_records(deduplicated) <= count_records(
        run_reference_query("trips/valid_trips", odd)
    )


def test_full_refund_cancels_one_charge_but_partial_refund_does_not(spark):
    charges = [trip(vendorid=None)] * 3
    refunds = [trip(vendorid=None, fare_amount=fare) for fare in (-18.0, -9.0)]
    (daily_totals,) = collect_sorted_rows(
        billing.net_of_refunds(frame(spark, charges + refunds))
    )
    assert daily_totals == (TUESDAY_NOON.date(), 3, 2, 1, 54.0, 36.0)


def test_outage_counts_only_hours_when_other_vendors_were_active(spark):
    def get_timestamp(hour_offset: int):
        return TUESDAY_NOON + timedelta(hours=hour_offset)

    other_trips = [
        trip(get_timestamp(hour), vendorid=None)
        for hour in (1, 2, 2, 3, 2000, 2001, 2002, 2004)
    ]
    vendor_trips = [trip(get_timestamp(hour), vendorid=6) for hour in (0, 2003, 2050)]
    actual = outages.find_outages(valid_frame(spark, other_trips + vendor_trips))
    assert collect_sorted_rows(actual) == [
        (6, get_timestamp(1), get_timestamp(2002), 6, 7)
    ]


def test_quality_gate_releases_passing_deliveries_and_quarantines_failures(
    spark, tmp_path
):
    delivery_log = [
        delivery(1, file_name("sound"), "2023-08-01"),
        delivery(2, file_name("dirty"), "2023-08-01"),
        delivery(3, file_name("cut"), "2023-08-01", "interrupted"),
    ]
    fares = {1: [9.0, 9.0, 9.0, 9.0, 0.0], 2: [9.0, 9.0, 9.0, 0.0], 3: [9.0]}
    landed = [
        trip(delivery_id=key, fare_amount=fare) for key in fares for fare in fares[key]
    ]
    store = FolderStore(spark, str(tmp_path))
    gate.run_quality_gate(
        frame(spark, delivery_log, schema.DELIVERIES),
        frame(spark, landed, schema.LANDED_TRIPS),
        store,
    )
    assert (
        collect_sorted_rows(store.read(gate.RELEASED_TABLE), "source_file")
        == [(file_name("sound"),)] * 5
    )
    quarantined = collect_sorted_rows(
        store.read(gate.QUARANTINED_TRIPS_TABLE), "delivery_id", "verdict"
    )
    assert quarantined == [(2, "dirty")] * 4 + [(3, "incomplete")]


def test_version_diff_compares_values_and_duplicate_counts_but_ignores_order(spark):
    original = [
        trip(tip_amount=nan, vendorid=None),
        trip(dolocationid=3),
        trip(dolocationid=4),
    ]
    revised = [original[0], original[1], original[1], trip(dolocationid=5)]
    landed = [row | {"delivery_id": 2} for row in reversed(original)]
    landed += [row | {"delivery_id": 3} for row in revised]
    delivery_log = [
        delivery(delivery_id, original[0]["source_file"], "2023-08-01")
        for delivery_id in (2, 3)
    ]
    changes = editions.diff_file_versions(
        frame(spark, original),
        frame(spark, delivery_log, schema.DELIVERIES),
        frame(spark, landed, schema.LANDED_TRIPS),
    )
    assert collect_sorted_rows(
        changes, "delivery_id", "dolocationid", "change_kind"
    ) == [
        (3, 3, "changed"),
        (3, 4, "removed"),
        (3, 5, "added"),
    ]


def test_reconciliation_flags_report_with_mismatched_totals(spark):
    fact = fact_frame(spark, [trip()] * 100 + [trip(dolocationid=1)] * 2)
    tampered = HOURLY_STATS.build(fact).withColumn("trip_count", col("trip_count") - 1)
    actual = reconcile(
        fact, {HOURLY_STATS: tampered, ZONE_REVENUE: ZONE_REVENUE.build(fact)}
    )
    assert collect_sorted_rows(actual) == [
        ("hourly_stats", 102, 1, 101, 0, 0, 0.0, False),
        ("zone_revenue", 102, 1, 100, 1, 2, 36.0, True),
    ]


def test_repair_imputes_most_specific_group_median_and_drops_invalid_trips(spark):
    valid = [
        trip(trip_distance=miles, passenger_count=2)
        for miles in (1.0, 2.0, 2.5, 4.0, 9.0)
    ]
    valid += [
        trip(trip_distance=7.0, dolocationid=3),
        trip(trip_distance=7.0, pulocationid=3),
    ] * 2
    repairable = [
        trip(trip_distance=0.0),
        trip(trip_distance=nan, passenger_count=None),
    ]
    repairable += [
        trip(trip_distance=0.0, dolocationid=9),
        trip(trip_distance=0.0, pulocationid=3),
    ]
    unrepairable = [
        trip(trip_distance=0.0, seconds=30),
        trip(trip_distance=0.0, fare_amount=-5.0),
    ]
    repaired = repairs.repair_trips(frame(spark, valid + repairable + unrepairable))
    assert collect_sorted_rows(
        repaired, "trip_distance", "passenger_count", *repaired.columns[-2:]
    ) == [
        (2.5, 1, "distance", "route"),
        (2.5, 2, "distance,passengers", "route"),
        (4.0, 1, "distance", "zone"),
        (7.0, 1, "distance", "city"),
    ]


def test_drift_compares_smoothed_bin_proportions_with_previous_file(spark):
    trips = [trip(source_file="a")] * 4 + [trip(source_file="b", fare_amount=20.0)] * 4
    drift = profiles.drift_between_files(valid_frame(spark, trips))
    fare_psi = pytest.approx(2 * (5 - 1) / 24 * log(5))
    expected_psi = {"distance": 0, "fare": fare_psi, "minutes": 0}
    assert collect_sorted_rows(drift) == [
        ("b", measure, "a", 4, psi) for measure, psi in expected_psi.items()
    ]
