"""Streaming tests: each job fails after writing its second batch and replays it on restart."""

from __future__ import annotations

import os
from datetime import date, datetime
from functools import partial
from math import nan

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cabstand import schema
from cabstand.reports.standard import HOURLY_STATS
from cabstand.sinks.table import StoredTable
from cabstand.sources.deliveries import Delivery
from cabstand.streaming import records
from cabstand.streaming.aggregates import (
    LiveBoroughDemand,
    LiveHourlyStats,
    LiveTopRoutes,
)
from cabstand.streaming.job import file_stream, trip_stream
from cabstand.streaming.lateness import LatenessRouter
from cabstand.streaming.spells import ZoneSessionJob
from tests.builders import (
    LANDED_STORAGE_SCHEMA,
    data_files,
    delivery,
    fact_frame,
    frame,
    trip,
    varied_trips,
    write_data_folder,
    write_file,
    zones_frame,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.costs import measured
from tests.stops import InjectedFailure


def write_batch_files(folder, batches, file_schema=schema.TRIPS) -> str:
    """Write one file per batch, with modification times increasing by one second per file."""
    for batch_id, rows in enumerate(batches):
        path = write_file(folder / f"{batch_id}.parquet", rows, file_schema)
        os.utime(path, (os.path.getatime(path), os.path.getmtime(path) + batch_id))
    return str(folder)


def run_with_batch_replay(make_job, stream):
    """Fail a job after its second batch is written but not committed, then restart it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failure(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InjectedFailure("made-up stop")

        return original_foreach_batch(writer, process_then_fail)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            make_job().catch_up(stream)
    job = make_job()
    job.catch_up(stream)
    return job


@pytest.fixture
def replayed(spark, tmp_path):
    def run(job_class, *batches, **job_kwargs):
        stream = trip_stream(
            spark, write_batch_files(tmp_path / "landing", batches), files_per_batch=1
        )
        make_job = partial(job_class, spark, str(tmp_path / "job"), **job_kwargs)
        return run_with_batch_replay(make_job, stream).read()

    return run


def test_landed_records_are_appended_once_with_source_file_name(spark, tmp_path):
    files = {
        "a b.parquet": [trip(), trip(), trip(seconds=0)],
        "c.parquet": [trip("2006-01-01")],
    }
    for name, rows in files.items():
        write_file(tmp_path / "landing" / name, rows, schema.METER_RECORD)
        job = records.LiveFact(spark, str(tmp_path / "job"), zones_frame(spark))
        job.catch_up(trip_stream(spark, str(tmp_path / "landing")))
    source_rows = [
        row | {"source_file": name} for name, rows in files.items() for row in rows
    ]
    assert_same_rows(job.read(), fact_frame(spark, source_rows))
    assert (tmp_path / "job" / "trips_cleaned" / "pickup_date=2006-01-01").is_dir()


def test_streamed_table_matches_full_rebuild_after_maintenance(spark, tmp_path):
    def ingest_file(name, rows, file_schema=schema.METER_RECORD):
        write_file(tmp_path / "landing" / name, rows, file_schema)
        job = records.LiveFact(spark, str(tmp_path / "job"), zones)
        job.catch_up(trip_stream(spark, str(tmp_path / "landing")))
        return job.table

    zones = zones_frame(spark)
    renamed_zones = [(1, "Harbour", "Quays", "Core")]
    revised_trips = frame(
        spark, [trip(fare_amount=9.0, delivery_id=1)], schema.LANDED_TRIPS
    )
    ingest_file("a", [trip(), trip("2023-03-01")])
    table = ingest_file("b", [trip()])
    table.relabel(zones, zones_frame(spark, renamed_zones))
    table.replace_files([Delivery(1, "a")], revised_trips, zones)
    drifted = [trip(passenger_count=2.0), trip(passenger_count=1.5)]
    assert ingest_file("c", drifted, LANDED_STORAGE_SCHEMA).compact() == ["2023-03-07"]
    ingest_file("stale/a", [trip()])

    expected = [trip(source_file="a", fare_amount=9.0), trip(source_file="b")]
    expected += [trip(source_file="c", passenger_count=2), trip(source_file="d")]
    assert_same_rows(
        ingest_file("d", [trip()]).read(), fact_frame(spark, expected, renamed_zones)
    )
    assert table.dates() == ["2023-03-07"]


def test_missing_required_column_raises_with_file_name_until_fixed(spark, tmp_path):
    no_fare_schema = StructType(
        [field for field in schema.TRIPS if field.name != "fare_amount"]
    )
    write_file(tmp_path / "landing" / "short.parquet", [trip()], no_fare_schema)
    job = records.LiveFact(spark, str(tmp_path / "job"), zones_frame(spark))
    with pytest.raises(
        StreamingQueryException, match="short.parquet lacks .*: fare_amount"
    ):
        job.catch_up(trip_stream(spark, str(tmp_path / "landing")))
    write_file(tmp_path / "landing" / "short.parquet", [trip()])
    job.catch_up(trip_stream(spark, str(tmp_path / "landing")))
    assert job.read().count() == 1


@pytest.fixture
def partitions_read(monkeypatch) -> list:
    """Record the partitions requested by each StoredTable.read call (None for a full scan)."""
    reads, original_read = [], StoredTable.read

    def read_spy(table, partitions=None):
        reads.append(partitions if partitions is None else sorted(partitions))
        return original_read(table, partitions)

    monkeypatch.setattr(StoredTable, "read", read_spy)
    return reads


@pytest.mark.parametrize(
    ("kind", "fare"), [("DistinctRecords", 18.0), ("RefundMatches", -18.0)]
)
def test_full_records_are_read_only_from_partitions_with_matching_hashes(
    spark, tmp_path, partitions_read, kind, fare
):
    job = getattr(records, kind)(spark, str(tmp_path))
    job.take(frame(spark, [trip(f"2023-03-0{day}") for day in (1, 2, 3)]), 0)
    late = [
        trip(ts, fare_amount=fare)
        for ts in ("2023-03-01", "2023-03-02 09:00", "2023-03-04")
    ]
    job.take(frame(spark, late), 1)
    assert partitions_read == [["2023-03-01", "2023-03-02"], ["2023-03-01"]]


def test_session_job_reads_only_partitions_within_session_gap(
    spark, tmp_path, partitions_read
):
    job = ZoneSessionJob(spark, str(tmp_path))
    job.take(
        frame(spark, map(trip, ["2023-01-15", "2023-02-28 23:55", "2023-04-01"])), 0
    )
    partitions_read.clear()
    job.take(frame(spark, [trip("2023-03-01 00:05")]), 1)
    assert partitions_read == [["2023-02-01", "2023-03-01"]] * 2


def test_far_future_pickup_does_not_close_earlier_hourly_windows(spark, replayed):
    batch1 = [trip(), trip("2041-01-01")]
    batch2 = [trip(tip_amount=None), trip("2023-03-08")]
    actual = replayed(LiveHourlyStats, batch1, batch2, zones=zones_frame(spark))
    assert_same_rows(
        actual, HOURLY_STATS.build(fact_frame(spark, batch1 + batch2)), ordered=True
    )


def test_trip_is_counted_in_four_sliding_windows(spark, replayed, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "1")
    batches = [trip("2023-04-01 00:15:00")], [trip("2023-04-01 00:14:59.9")]
    windows = replayed(LiveBoroughDemand, *batches, zones=zones_frame(spark))
    assert collect_sorted_rows(
        windows, "window_start", "pickup_borough", "trip_count"
    ) == [
        (datetime(2023, 3, 31, 23, 15), "Harbour", 1),
        (datetime(2023, 3, 31, 23, 30), "Harbour", 2),
        (datetime(2023, 3, 31, 23, 45), "Harbour", 2),
        (datetime(2023, 4, 1, 0, 0), "Harbour", 2),
        (datetime(2023, 4, 1, 0, 15), "Harbour", 1),
    ]


def test_route_reentering_top_n_retains_cumulative_trip_count(replayed):
    other_routes = [trip(dolocationid=zone, fare_amount=20.0) for zone in range(10, 20)]
    top_routes = replayed(LiveTopRoutes, [trip()], other_routes, [trip()])
    expected = [(1, 2, 2), *((rank, rank + 8, 1) for rank in range(2, 11))]
    assert (
        collect_sorted_rows(top_routes, "route_rank", "dolocationid", "trip_count")
        == expected
    )


def test_deduplicates_across_files_and_compactions(
    spark, replayed, tmp_path, monkeypatch
):
    monkeypatch.setattr(records, "BATCHES_PER_COMPACTION", 10)
    duplicate = trip(vendorid=None, tip_amount=nan)
    unique = [trip(fare_amount=float(fare)) for fare in range(1, 10)]
    batches = [
        [duplicate, duplicate],
        *([row, duplicate | {"source_file": "again"}] for row in unique),
    ]
    deduplicated = replayed(records.DistinctRecords, *batches)
    assert_same_rows(
        deduplicated, frame(spark, [duplicate, *unique], schema.METER_RECORD)
    )
    assert (
        len(data_files(tmp_path / "job" / "distinct_trips" / "pickup_date=2023-03-07"))
        == 2
    )


def test_refund_match_is_emitted_once_regardless_of_arrival_order(replayed):
    def charge(zone: int, fare: float) -> dict:
        return trip(vendorid=None, dolocationid=zone, fare_amount=fare)

    batch1 = [
        charge(1, 18.0),
        charge(2, -18.0),
        charge(3, 18.0),
        charge(4, 7.0),
        charge(4, -7.0),
    ]
    batch2 = [
        charge(1, -18.0),
        charge(2, 18.0),
        charge(2, 18.0),
        charge(3, -9.0),
        charge(4, -7.0),
    ]
    refunded = replayed(records.RefundMatches, batch1, batch2)
    assert collect_sorted_rows(refunded, "dolocationid", "fare_amount") == [
        (1, 18.0),
        (2, 18.0),
        (4, 7.0),
    ]


def test_late_row_merges_sessions_across_month_boundary(replayed):
    before = [trip("2023-03-31 23:55")] * 3
    after = [trip("2023-04-01 00:15:00.9")] * 3
    beyond_gap = [trip("2023-04-01 00:25:01")] * 2
    sessions = replayed(
        ZoneSessionJob, before + after + beyond_gap, [trip("2023-04-01 00:05")]
    )
    merged_session = (
        1,
        datetime(2023, 3, 31, 23, 55),
        datetime(2023, 4, 1, 0, 15),
        7,
        126.0,
    )
    assert collect_sorted_rows(sessions) == [merged_session]


def test_trips_are_routed_by_watermark_that_ignores_future_timestamps(spark, tmp_path):
    pickups = {
        9: ["2023-07-20", "2041-01-01"],
        5: ["2023-07-13", "2023-07-12 23:59:59.9"],
        6: ["2023-08-02"],
        7: ["2023-07-12"],
    }
    landed = [trip(ts, delivery_id=key) for key in pickups for ts in pickups[key]]
    landing = write_data_folder(
        tmp_path / "data", landed=[*landed, trip(seconds=0, delivery_id=7)]
    )
    delivery_batches = [
        [delivery(9, "a", "2023-08-01")],
        [delivery(5, "b", "2023-08-02")],
        [delivery(7, "d", "2023-08-04"), delivery(6, "c", "2023-08-03", "interrupted")],
    ]
    deliveries_dir = write_batch_files(
        tmp_path / "notices", delivery_batches, schema.DELIVERIES
    )
    router = run_with_batch_replay(
        partial(LatenessRouter, spark, str(tmp_path / "job"), landing),
        file_stream(spark, deliveries_dir, schema.DELIVERIES, files_per_batch=1),
    )
    assert collect_sorted_rows(router.read()) == [
        (5, datetime(2023, 7, 13), 1, 1, 0, 0),
        (7, datetime(2023, 7, 13), 0, 1, 0, 1),
        (9, None, 1, 0, 1, 0),
    ]
    dates_by_timing = {
        timing: [
            pickup.date()
            for (pickup,) in collect_sorted_rows(router.trips(timing), schema.PICKUP)
        ]
        for timing in ("on_time", "late", "future")
    }
    assert dates_by_timing == {
        "on_time": [date(2023, 7, 13), date(2023, 7, 20)],
        "late": [date(2023, 7, 12)] * 2,
        "future": [date(2041, 1, 1)],
    }


def test_batch_above_broadcast_threshold_shuffles_twice_without_shuffling_stored_records(
    spark, tmp_path, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "4k")
    rows = varied_trips(4000)
    job = records.DistinctRecords(spark, str(tmp_path / "job"))
    job.take(spark.read.parquet(write_file(tmp_path / "first", rows[:2003])), 0)
    with measured(spark) as metrics:
        job.take(spark.read.parquet(write_file(tmp_path / "second", rows[2000:])), 1)
    hash_count = 2003 + 2000
    full_record_count = 2 * 2000
    assert metrics.shuffled_rows < hash_count + full_record_count + 50
    assert_same_rows(job.read(), frame(spark, rows, schema.METER_RECORD))
