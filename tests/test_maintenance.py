from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from cabstand import schema
from cabstand.definitions import load_definition, expand_references
from cabstand.errors import InputError
from cabstand.files import HadoopFileSystem
from cabstand.maintenance import dates, queries
from cabstand.maintenance.fact_table import FactTable
from cabstand.maintenance.lookup import StoredLookup
from cabstand.maintenance.report_sync import SyncedReports
from cabstand.maintenance.stored_reports import (
    StoredDailySummary,
    StoredHourlyStats,
    StoredZoneRevenue,
)
from cabstand.reports.standard import DRIVER_PATTERNS, STANDARD_REPORTS
from cabstand.sinks.ledger import Ledger
from cabstand.sinks.stores import FolderStore
from cabstand.sinks.table import StoredTable
from cabstand.sources.deliveries import Delivery
from cabstand.sources.zone_csv import MALFORMED_LINES_TABLE
from cabstand.trips.fact import build_fact
from tests.builders import (
    ZONE_HEADER,
    ZONE_ROWS,
    data_files,
    delivery,
    fact_frame,
    file_name,
    frame,
    trip,
    varied_trips,
    write_data_folder,
    write_file,
    zones_frame,
)
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.costs import measured
from tests.stops import stopping

MARCH, LATE, LATER = map(file_name, ("2023-03", "late", "later"))


def test_late_arriving_row_preserves_existing_rows_in_partition(spark, tmp_path):
    trips = frame(spark, [trip("2023-03-01"), trip(), trip(source_file=LATE)])
    is_new = col("source_file") == LATE
    table = dates.open_partitioned_trips(spark, str(tmp_path))
    table.overwrite(trips.filter(~is_new))
    unaffected_files = data_files(tmp_path / "pickup_date=2023-03-01")
    for _ in range(2):
        assert dates.refresh_date_partitions(table, trips.filter(is_new), is_new) == [
            "2023-03-07"
        ]
    assert_same_rows(table.read(), trips)
    assert unaffected_files and unaffected_files < data_files(tmp_path)


@pytest.mark.parametrize(
    ("rename", "left"), [(1, [(7, MARCH)]), (4, [])], ids=["early", "late"]
)
def test_resumed_backfill_matches_full_build_from_latest_versions(
    spark, tmp_path, rename, left
):
    other_rows = [trip(f"2023-03-0{day}", source_file=LATE) for day in (1, 2)]
    latest_rows = [trip("2023-03-02", fare_amount=20.0), trip("2023-03-04")]
    delivery_log = [delivery(8, MARCH, "2023-08-01"), delivery(7, MARCH, "2023-08-02")]
    landed = [
        trip("2023-03-09", delivery_id=8),
        *(row | {"delivery_id": 7} for row in latest_rows),
    ]
    inputs = frame(spark, delivery_log, schema.DELIVERIES), frame(
        spark, landed, schema.LANDED_TRIPS
    )
    zones, path = zones_frame(spark), str(tmp_path)
    initial_trips = frame(spark, [*other_rows, trip("2023-03-02"), trip("2023-03-03")])
    FactTable(spark, path).create(initial_trips, zones)
    unaffected_files = data_files(tmp_path / "pickup_date=2023-03-01")

    with stopping(HadoopFileSystem, "rename", at_call=rename):
        FactTable(spark, path).backfill(*inputs, zones)
    assert FactTable(spark, path).backfill(*inputs, zones) == left
    assert FactTable(spark, path).backfill(*inputs, zones) == []
    assert_same_rows(
        FactTable(spark, path).read(), fact_frame(spark, other_rows + latest_rows)
    )
    assert unaffected_files and unaffected_files < data_files(tmp_path)
    assert not (tmp_path / "pickup_date=2023-03-03").exists()


def test_rollback_restores_rows_and_lookup_and_excludes_reverted_delivery(
    spark, tmp_path
):
    fact = FactTable(spark, str(tmp_path))
    zones = zones_frame(spark)
    delivery_log = frame(spark, [delivery(1, MARCH, "2023-08-01")], schema.DELIVERIES)
    landed = frame(spark, [trip("2023-03-09", delivery_id=1)], schema.LANDED_TRIPS)
    fact.create(frame(spark, [trip()]), zones)
    fact.relabel(zones, zones_frame(spark, [(1, "Harbour", "Quays", "Core")]))
    fact.backfill(delivery_log, landed, zones)

    assert fact.roll_back(0) == ["2023-03-07", "2023-03-09"]
    assert fact.backfill(delivery_log, landed, zones) == []
    fact.append("batch-0", frame(spark, [trip()]), zones)
    assert_same_rows(fact.read(), fact_frame(spark, [trip()] * 2))
    reverted_rows = collect_sorted_rows(
        fact.read_version(2), "pickup_date", "pickup_zone"
    )
    assert reverted_rows == [(date(2023, 3, 9), "Quays")]
    operations = ["build", "relabel", "backfill", "rollback", "batch"]
    assert fact.history() == [
        (n, op, [1] * (n == 2)) for n, op in enumerate(operations)
    ]


@pytest.mark.parametrize("shared", [0, 300])
def test_audit_scans_rows_shared_across_versions_once(spark, tmp_path, shared):
    # The late file has duplicate rows and a null tip, and is then redelivered empty.
    delivery_log = [delivery(1, LATE, "2023-08-01"), delivery(2, LATE, "2023-08-02")]
    landed = [trip("2023-03-01", delivery_id=1, tip_amount=None, dolocationid=3)] * 2
    zones = [*ZONE_ROWS, *[(3, None, None, None)] * 2, (None, "Marsh", "Reeds", None)]
    folder = write_data_folder(
        tmp_path, varied_trips(shared), zones, deliveries=delivery_log, landed=landed
    )
    audit = queries.fact_table_rollback(spark, folder, str(tmp_path / "output"))
    with measured(spark) as metrics:
        audit.collect()
    stored_row_count = sum(
        pq.read_metadata(file).num_rows for file in data_files(tmp_path / "output")
    )
    assert metrics.read_rows == stored_row_count
    assert_same_rows(
        audit, run_sql(load_definition("maintenance/fact_table_rollback"), folder)
    )


def test_report_sync_removes_deleted_rows_without_scanning_other_partitions(
    spark, tmp_path
):
    unaffected_rows = [
        trip("2023-03-09", source_file=LATE, fare_amount=float(n)) for n in range(1, 60)
    ]
    new_rows = [trip("2023-03-05", delivery_id=1)]
    fact = FactTable(spark, str(tmp_path / "fact"))
    zones = zones_frame(spark)
    fact.create(
        frame(spark, unaffected_rows + [trip()] * 50 + [trip("2023-01-01")]), zones
    )
    reports = SyncedReports(spark, fact, str(tmp_path))
    assert len(reports.sync()) == 3
    fact.replace_files(
        [Delivery(1, MARCH)], frame(spark, new_rows, schema.LANDED_TRIPS), zones
    )

    # Corrupt the unaffected partition so that any attempt to read it fails.
    for file in data_files(tmp_path / "fact" / "pickup_date=2023-03-09"):
        file.write_bytes(b"unreadable")
    with stopping(FolderStore, "_save", at_call=2):
        reports.sync()
    assert (
        reports.sync() == ["2023-01-01", "2023-03-05", "2023-03-07"]
        and reports.sync() == []
    )
    for report in STANDARD_REPORTS:
        stored = spark.read.parquet(str(tmp_path / report.name))
        assert_same_rows(
            stored, report.build(fact_frame(spark, unaffected_rows + new_rows))
        )


def test_backfilled_reports_match_reports_built_from_latest_versions(spark, odd):
    def query_latest_trips(sql: str):
        cte_prefix = "WITH newest AS {{maintenance/newest_trips}} FROM (WITH trips AS (FROM newest) "
        return run_sql(expand_references(f"{cte_prefix}{sql})"), odd)

    keys = ", ".join(DRIVER_PATTERNS.keys)
    medians_sql = (
        f"SELECT {keys}, quantile_disc(fare_amount, 0.5) AS median_fare, "
        "quantile_disc(tip_percentage, 0.5) AS median_tip_pct "
        "FROM {{trips/trips_cleaned}} GROUP BY ALL HAVING count(*) >= 50"
    )
    actual = queries.report_backfill(spark, odd)
    for report, sql in [
        ("hourly_stats", "FROM {{reports/hourly_stats}}"),
        ("zone_revenue", "FROM {{reports/zone_revenue}}"),
        ("daily_summary", "FROM {{reports/daily_summary}}"),
        ("driver_patterns", "FROM {{reports/payment_pattern_means}}"),
        ("driver_patterns", medians_sql),
    ]:
        expected = query_latest_trips(sql)
        assert_same_rows(
            actual.filter(actual.report == report).select(expected.column_names),
            expected,
        )


def test_relabel_removes_join_fanout_but_preserves_source_duplicates(spark, tmp_path):
    old_zones = [*ZONE_ROWS, ZONE_ROWS[0], (2, "Uplands", None, "Airports")]
    new_zones = [
        (1, "Harbour", "Quays", "Core"),
        ZONE_ROWS[1],
        (3, "Marsh", "Reeds", "Outer"),
    ]
    unaffected_trip = trip("2023-03-01", pulocationid=8, dolocationid=8)
    rows = [trip(), trip(), trip(dolocationid=3), unaffected_trip]
    trips = frame(spark, rows).withColumn("booking_fee", lit(2.0))
    old_zones = zones_frame(spark, old_zones)
    new_zones = zones_frame(spark, new_zones)
    path = str(tmp_path)
    FactTable(spark, path).create(trips, old_zones)

    fact = FactTable(spark, path)
    for zones in (new_zones, old_zones):
        assert fact.relabel(old_zones, zones) == ["2023-03-07"]
        assert_same_rows(
            fact.read(), build_fact(trips, zones).select(*fact.read().columns)
        )
    assert "booking_fee" in fact.read().columns
    assert fact.relabel(old_zones, old_zones) == []


def test_extra_columns_are_preserved_when_failure_leaves_no_partitions(spark, tmp_path):
    trips = frame(spark, [trip()]).withColumn("booking_fee", lit(2.0))
    old_zones = zones_frame(spark)
    FactTable(spark, str(tmp_path)).create(trips, old_zones)
    with stopping(HadoopFileSystem, "rename", at_call=3):
        FactTable(spark, str(tmp_path)).relabel(
            old_zones, zones_frame(spark, ZONE_ROWS[1:])
        )
    assert FactTable(spark, str(tmp_path)).relabel(old_zones, old_zones) == [
        "2023-03-07"
    ]
    stored = spark.read.parquet(str(tmp_path))
    assert collect_sorted_rows(stored, "pickup_zone", "booking_fee") == [("Docks", 2.0)]


def test_lookup_upsert_is_idempotent(spark, tmp_path):
    csv_lines = [
        ZONE_HEADER,
        "1,Harbour,First,Core",
        "1,Harbour,Quays,Core",
        "3,Marsh,Reeds,",
        "3,cut",
    ]
    lines_df = frame(spark, enumerate(csv_lines), schema.TEXT_LINES)
    lookup = StoredLookup(spark, str(tmp_path))
    lookup.create(zones_frame(spark))
    for actions in (
        ["updated", "kept", "inserted"],
        ["unchanged", "kept", "unchanged"],
    ):
        lookup.merge(lines_df)
        merged = collect_sorted_rows(
            lookup.read(), "locationid", "zone", "merge_action"
        )
        assert merged == list(zip([1, 2, 3], ["Quays", "Airfield", "Reeds"], actions))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/{MALFORMED_LINES_TABLE}")
    ) == [(4, "3,cut")]


def test_route_threshold_includes_earlier_trips_and_each_file_merges_once(
    spark, tmp_path
):
    report = StoredZoneRevenue(spark, str(tmp_path))
    zones = zones_frame(spark)
    report.start(frame(spark, [trip(dolocationid=77)] * 99), zones)
    assert report.read().isEmpty()
    late_trips = frame(
        spark, [trip(dolocationid=78, source_file=LATE), trip(dolocationid=77)]
    )
    assert report.merge([MARCH, LATE], late_trips, zones) == [LATE]
    assert report.merge([LATE], late_trips, zones) == []
    actual = collect_sorted_rows(
        report.read(), "dropoff_zone", "trip_count", "merge_action"
    )
    assert actual == [(None, 100, "inserted")]


def test_late_trips_update_distinct_counts_and_next_month_rolling_average(
    spark, tmp_path
):
    report = StoredDailySummary(spark, str(tmp_path))
    zones = zones_frame(spark)
    days = ["2023-01-10", "2023-03-31", "2023-04-06", "2023-04-07"]
    report.start(frame(spark, map(trip, days)), zones)
    january_files = data_files(tmp_path / "daily_summary" / "month_start=2023-01-01")
    late_trips = [
        trip("2023-03-31", pulocationid=zone, source_file=LATE) for zone in (1, 2)
    ]
    report.merge([LATE], frame(spark, late_trips), zones)
    columns = (
        "pickup_date",
        "unique_pickup_zones",
        "rolling_7d_avg_trips",
        "merge_action",
    )
    assert collect_sorted_rows(report.read(), *columns) == [
        (date(2023, 1, 10), 1, 1.0, "unchanged"),
        (date(2023, 3, 31), 2, 3.0, "updated"),
        (date(2023, 4, 6), 1, 2.0, "rolled"),
        (date(2023, 4, 7), 1, 1.0, "unchanged"),
    ]
    assert january_files and january_files < data_files(tmp_path)


@pytest.mark.parametrize(
    "stop",
    [
        (Ledger, "hand_over"),
        (StoredTable, "overwrite_partitions"),
        (StoredTable, "_finish", "before", 2),
    ],
    ids=["within the totals", "before the report rows", "at the second file"],
)
def test_interrupted_catch_up_resumes_without_data_loss_or_double_counting(
    spark, tmp_path, stop
):
    delivery_log = [delivery(1, LATE, "2023-08-01"), delivery(2, LATER, "2023-08-02")]
    landed = [trip(delivery_id=1), trip("2023-05-02 09:00", delivery_id=2)]
    inputs = frame(spark, delivery_log, schema.DELIVERIES), frame(
        spark, landed, schema.LANDED_TRIPS
    )
    report = StoredHourlyStats(spark, str(tmp_path))
    zones = zones_frame(spark)
    report.start(frame(spark, [trip()]), zones)
    with stopping(*stop):
        report.catch_up(*inputs, zones, files_per_merge=1)

    restarted = StoredHourlyStats(spark, str(tmp_path))
    restarted.catch_up(*inputs, zones)
    actual = collect_sorted_rows(
        restarted.read(), "pickup_hour", "trip_count", "merge_action"
    )
    assert actual == [(9, 1, "inserted"), (12, 2, "updated")]


def test_merge_into_uninitialized_report_raises(spark, tmp_path):
    with pytest.raises(InputError, match="has not been started"):
        StoredHourlyStats(spark, str(tmp_path)).merge(
            [LATE], frame(spark, []), zones_frame(spark)
        )


@pytest.fixture
def many_trips(spark, tmp_path):
    return spark.read.parquet(
        write_file(tmp_path / "trips.parquet", varied_trips(3000))
    )


@pytest.fixture
def filled(spark, tmp_path, many_trips) -> FactTable:
    fact = FactTable(spark, str(tmp_path / "fact"))
    fact.create(many_trips, zones_frame(spark))
    return fact


def test_append_shuffles_trips_before_enrichment(spark, tmp_path, many_trips):
    fact = FactTable(spark, str(tmp_path / "fact"))
    zones = zones_frame(spark)
    enriched = build_fact(many_trips, zones)
    with measured(spark) as baseline_metrics:
        FolderStore(spark, str(tmp_path)).write(
            enriched, "enriched", partition_by=["pickup_date"]
        )
    with measured(spark) as metrics:
        fact.append("batch-0", many_trips, zones)
    assert metrics.shuffled_bytes < 0.6 * baseline_metrics.shuffled_bytes
    assert_same_rows(fact.read(), enriched)


def test_writes_one_file_per_partition_when_lookup_is_not_broadcast(
    spark, tmp_path, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    fact = FactTable(spark, str(tmp_path))
    zones = zones_frame(spark)
    rows = varied_trips(30)
    fact.create(frame(spark, rows), zones)
    assert len(data_files(tmp_path)) == 3
    fact.relabel(zones, zones_frame(spark, ZONE_ROWS[1:]))
    assert collect_sorted_rows(fact.file_counts(), "files") == [(1,)] * 3
    assert (
        collect_sorted_rows(fact.read(), "pickup_zone", "dropoff_zone")
        == [(None, "Airfield")] * 30
    )


def test_late_file_replacement_and_rollback_do_not_shuffle_existing_rows(spark, filled):
    late_trips = [*varied_trips(3, delivery_id=1), *varied_trips(2, delivery_id=2)]
    landed = frame(spark, late_trips, schema.LANDED_TRIPS)
    zones = zones_frame(spark)
    with measured(spark) as replace_metrics:
        for delivery_id in (1, 2):
            filled.replace_files([Delivery(delivery_id, LATE)], landed, zones)
    with measured(spark) as rollback_metrics:
        filled.roll_back(1)
    assert replace_metrics.written_rows == 5 and rollback_metrics.shuffled_rows == 0
    assert [filled.read_version(n).count() for n in range(4)] == [
        3000,
        3003,
        3002,
        3003,
    ]


def test_report_sync_detects_append_only_backfill(spark, tmp_path, filled):
    existing_files = data_files(tmp_path / "fact")
    reports = SyncedReports(spark, filled, str(tmp_path))
    reports.sync()
    landed = frame(spark, varied_trips(2, delivery_id=1), schema.LANDED_TRIPS)
    filled.replace_files([Delivery(1, LATE)], landed, zones_frame(spark))
    assert existing_files < data_files(tmp_path / "fact")
    assert reports.sync() == ["2023-03-01", "2023-03-02"]
    summary = spark.read.parquet(str(tmp_path / "daily_summary"))
    assert [
        count for _, count in collect_sorted_rows(summary, "pickup_date", "trip_count")
    ] == [1001, 1001, 1000]


def test_relabel_does_not_shuffle_existing_rows(spark, filled, many_trips):
    new_zones = zones_frame(spark, [(1, "Harbour", "Quays", "Core")])
    with measured(spark) as metrics:
        assert len(filled.relabel(zones_frame(spark), new_zones)) == 3
    assert metrics.shuffled_rows < 100
    assert_same_rows(filled.read(), build_fact(many_trips, new_zones))


def test_backfill_rewrites_only_files_with_superseded_rows(spark, filled, many_trips):
    zones = zones_frame(spark)
    colocated_rows = varied_trips(3, source_file=LATER)
    filled.append(
        "batch-0",
        frame(spark, colocated_rows + varied_trips(2, source_file=LATE)),
        zones,
    )
    delivery_log = frame(spark, [delivery(1, LATE, "2023-08-01")], schema.DELIVERIES)
    with measured(spark) as metrics:
        filled.backfill(
            delivery_log,
            frame(spark, [trip(delivery_id=1)], schema.LANDED_TRIPS),
            zones,
        )
    assert metrics.written_rows == 3
    added_trips = frame(spark, [*colocated_rows, trip(source_file=LATE)])
    assert_same_rows(filled.read(), build_fact(many_trips.union(added_trips), zones))
