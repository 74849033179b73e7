from __future__ import annotations

import pytest

from cabstand.plans.ingest import RawTable, ingest
from cabstand.plans.queries import ingest_incremental
from cabstand.sinks.ledger import Ledger
from cabstand.sources.trip_files import read_trip_files
from tests.builders import (
    LANDED_STORAGE_SCHEMA,
    data_files,
    delivery,
    file_name,
    interleaved_trips,
    trip,
    write_data_folder,
    write_file,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.costs import measured
from tests.stops import stopping

JULY = file_name("2023-07")
AUGUST = file_name("2023-08")

DELIVERIES = [
    delivery(1, JULY, "2023-08-01", "interrupted"),
    delivery(2, JULY, "2023-08-02"),
    delivery(3, JULY, "2023-08-03"),
    delivery(4, AUGUST, "2023-09-01"),
    delivery(5, "meter_check.parquet", "2023-09-02"),
]
LANDED = [
    trip(delivery_id=delivery_id, fare_amount=float(delivery_id))
    for delivery_id in (1, 2, 2, 3, 4, 5, 99)
]
LOADED = [(JULY, 2.0), (JULY, 2.0), (AUGUST, 4.0)]


@pytest.fixture
def landing(tmp_path) -> str:
    return write_data_folder(tmp_path / "landing", deliveries=DELIVERIES, landed=LANDED)


@pytest.fixture
def raw(tmp_path) -> str:
    return str(tmp_path / "raw")


def stored_fares(spark, raw_path: str) -> list[tuple]:
    return collect_sorted_rows(
        RawTable(spark, raw_path).read(), "source_file", "fare_amount"
    )


def test_interrupted_delivery_is_skipped_and_does_not_block_retry(
    spark, landing, raw, tmp_path
):
    interrupted_dir = write_data_folder(
        tmp_path / "earlier", deliveries=DELIVERIES[:1], landed=LANDED
    )
    assert ingest(spark, interrupted_dir, raw) == []
    assert ingest(spark, landing, raw) == [(2, JULY), (4, AUGUST)]
    assert stored_fares(spark, raw) == LOADED


def test_files_with_unusual_names_load_once_without_blocking_later_files(
    spark, tmp_path
):
    initial_files = ["", "0123", "../a=b:*"]
    later_files = [file_name("é" * 40), file_name("x" * 300), JULY]
    data_dir = write_data_folder(
        tmp_path / "data",
        [trip(source_file=name) for name in initial_files] * 3,
        deliveries=[
            delivery(n, name, f"2023-08-0{n + 1}") for n, name in enumerate(later_files)
        ],
        landed=[trip(delivery_id=n) for n in range(3)] * 3,
    )
    for _ in range(2):
        files_df = ingest_incremental(spark, data_dir, str(tmp_path))
        assert collect_sorted_rows(files_df, "source_file", "row_count") == [
            (n, 3) for n in sorted(initial_files + later_files)
        ]


def test_rerun_writes_nothing(spark, landing, raw):
    ingest(spark, landing, raw)
    files_before = data_files(raw)
    assert ingest(spark, landing, raw) == []
    assert data_files(raw) == files_before


def test_ingest_interrupted_between_files_resumes_without_duplicates(
    spark, landing, raw
):
    with stopping(Ledger, "record", at_call=2):
        ingest(spark, landing, raw)
    assert ingest(spark, landing, raw) == [(4, AUGUST)]
    assert stored_fares(spark, raw) == LOADED


def test_load_files_is_idempotent_and_skips_truncated_file_until_complete(
    spark, raw, tmp_path
):
    write_file(tmp_path / JULY, [trip(fare_amount=2.0)] * 2)
    write_file(tmp_path / "meter_check.parquet", [trip()])
    # Simulate a partially downloaded Parquet file.
    (tmp_path / AUGUST).write_bytes(b"PAR1" + bytes(40))
    assert RawTable(spark, raw).load_files(str(tmp_path)) == [JULY]

    write_file(tmp_path / AUGUST, [trip(fare_amount=4.0)], LANDED_STORAGE_SCHEMA)
    assert RawTable(spark, raw).load_files(str(tmp_path)) == [AUGUST]
    assert RawTable(spark, raw).load_files(str(tmp_path)) == []
    assert (
        collect_sorted_rows(read_trip_files(spark, raw), "source_file", "fare_amount")
        == LOADED
    )


def test_ingest_does_not_buffer_rows_in_memory(spark, landing, raw):
    with measured(spark) as metrics:
        ingest(spark, landing, raw)
    assert (metrics.written_rows, metrics.writer_memory) == (len(LOADED), 0)


def test_adopt_writes_interleaved_source_files_without_sorting(
    spark, tmp_path, raw, setting
):
    # Disable AQE coalescing to mimic a large table, where each shuffle partition gets its own task.
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    trips_df = spark.read.parquet(
        write_file(tmp_path / "mixed.parquet", interleaved_trips(20, each=5))
    )
    with measured(spark) as metrics:
        RawTable(spark, raw).adopt(trips_df)
    assert (metrics.written_rows, metrics.writer_heap) == (100, 0)
    assert_same_rows(RawTable(spark, raw).read(), trips_df)
