from __future__ import annotations

from math import nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabstand import schema
from cabstand.errors import InputError
from cabstand.sources import deliveries
from cabstand.sources.trip_files import read_trip_files
from cabstand.sources.zone_csv import parse_zone_lines, read_zone_file, write_zone_file
from tests import odd_city
from tests.builders import (
    LANDED_STORAGE_SCHEMA,
    ZONE_HEADER,
    file_name,
    frame,
    table,
    trip,
    write_file,
    zones_frame,
)
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted_rows


def test_files_with_schema_drift_are_read_as_one_table(spark, tmp_path):
    write_file(tmp_path / file_name("a"), [trip()], schema.METER_RECORD)
    drifted = [
        trip(passenger_count=count, booking_fee=2.0) for count in (2.0, 1.5, nan)
    ]
    write_file(
        tmp_path / file_name("b c+d%20[e]") / "part.parquet",
        drifted,
        LANDED_STORAGE_SCHEMA,
    )
    required_only = table([trip(pulocationid=9)]).select(
        schema.REQUIRED_TRIP_COLUMNS[::-1]
    )
    uppercased = required_only.rename_columns(
        [name.upper() for name in required_only.column_names]
    )
    pq.write_table(uppercased, tmp_path / file_name("f"))
    write_file(tmp_path / "Yellow_tripdata_g.parquet", [trip()], schema.METER_RECORD)

    trips = read_trip_files(spark, f"{tmp_path}/{deliveries.TRIP_FILE_PATTERN}")
    assert trips.dtypes[: len(schema.TRIPS)] == frame(spark, []).dtypes
    columns = (
        "source_file",
        "vendorid",
        "pulocationid",
        "passenger_count",
        "booking_fee",
    )
    assert collect_sorted_rows(trips, *columns) == [
        (file_name("a"), 1, 1, 1, None),
        (file_name("b c+d%20[e]"), 1, 1, None, 2.0),
        (file_name("b c+d%20[e]"), 1, 1, None, 2.0),
        (file_name("b c+d%20[e]"), 1, 1, 2, 2.0),
        (file_name("f"), None, 9, 1, None),
    ]


def test_files_with_same_schema_are_read_once_in_single_scan(spark, tmp_path):
    for label in "abc":
        write_file(tmp_path / file_name(label), [trip()], schema.METER_RECORD)
    trips = read_trip_files(
        spark, f"{tmp_path}/*.parquet", f"{tmp_path}/{file_name('a')}"
    )
    assert "Union" not in get_physical_plan(trips)
    assert trips.count() == 3


def test_missing_required_column_raises_with_file_name(spark, tmp_path):
    write_file(tmp_path / file_name("whole"), [trip()])
    pq.write_table(
        table([trip()]).drop_columns("fare_amount"), tmp_path / file_name("short")
    )
    with pytest.raises(
        InputError, match="short.parquet lacks required columns: fare_amount"
    ):
        read_trip_files(spark, f"{tmp_path}/*.parquet")


def test_truncated_file_raises_with_file_name(spark, tmp_path):
    # Simulate a truncated Parquet file: magic bytes but no footer.
    (tmp_path / file_name("cut")).write_bytes(b"PAR1" + bytes(40))
    with pytest.raises(InputError, match="cut.parquet"):
        read_trip_files(spark, f"{tmp_path}/*.parquet")


def test_glob_with_no_matches_raises(spark, tmp_path):
    with pytest.raises(InputError, match="no trip file matches"):
        read_trip_files(spark, f"{tmp_path}/*.parquet")


def test_extra_columns_are_preserved_regardless_of_name(spark):
    zones = spark.createDataFrame(pa.table({"area.km": [2.5], "Zone": ["Docks"]}))
    conformed = schema.conform_to_schema(
        zones, schema.ZONES, "the lookup", required=["zone"]
    )
    assert conformed.columns == [*schema.ZONES.names, "area.km"]
    assert collect_sorted_rows(conformed) == [(None, None, "Docks", None, 2.5)]


def test_zone_names_round_trip_through_csv(spark, tmp_path):
    names = [
        '"',
        '""',
        "\\",
        '\\"',
        ",",
        " ",
        "\t",
        "a\r\nb",
        "a\rb",
        "\r",
        "\n",
        "#",
        "null",
    ]
    names += ["駅", "\ufeff", "\uffff", "a\0b"]
    rows = [*odd_city.ZONES, (None,) * 4, *((7, name, name, name) for name in names)]
    zones = zones_frame(spark, rows)
    write_zone_file(zones, f"{tmp_path}/zones")
    assert_same_rows(read_zone_file(spark, f"{tmp_path}/zones"), zones)


def test_zone_columns_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "zones.csv").write_text(
        "Zone,LocationID,Borough\r\nDocks,1,Harbour\r\n"
    )
    zones = read_zone_file(spark, f"{tmp_path}/zones.csv")
    assert collect_sorted_rows(zones) == [(1, "Harbour", "Docks", None)]
    (tmp_path / "short.csv").write_text("Zone,LocationID\nDocks,1\n")
    with pytest.raises(InputError, match="borough"):
        read_zone_file(spark, f"{tmp_path}/short.csv")


def test_malformed_lines_are_quarantined_with_raw_text(spark):
    # The malformed lines are synthetic test data.
    malformed = [
        '2,a"b,c,d',
        '3,"a"b,c,d',
        "4,a,b",
        "5,a,b,c,d",
        "x,a,b,c",
        '6,a,b,"cut',
        "",
    ]
    lines = [ZONE_HEADER, '"007","a, ""b""",\\,""\r', *malformed]
    parsed = parse_zone_lines(
        frame(spark, enumerate(lines, start=5), schema.TEXT_LINES)
    )
    assert collect_sorted_rows(parsed.records) == [(6, 7, 'a, "b"', "\\", None)]
    assert collect_sorted_rows(parsed.malformed) == list(enumerate(malformed, start=7))


def test_unexpected_header_raises(spark):
    swapped_header = frame(
        spark, [(1, "locationid,zone,borough,service_zone")], schema.TEXT_LINES
    )
    with pytest.raises(InputError, match="expected the header"):
        parse_zone_lines(swapped_header)


def test_deliveries_are_ordered_by_arrival_time_then_id(spark):
    log = frame(spark, odd_city.DELIVERIES, schema.DELIVERIES)
    assert [first.delivery_id for first in deliveries.list_first_deliveries(log)] == [
        9,
        2,
        4,
        7,
    ]
    assert [
        latest.delivery_id for latest in deliveries.list_latest_deliveries(log)
    ] == [3, 4, 6, 7]


def test_extra_lookup_columns_infer_first_type_matching_all_values(spark, tmp_path):
    column_values = {
        "int": ("1", '""'),
        "bigint": ("-1", "3000000000"),
        "double": ("1", "2.0"),
        "date": ("2023-01-31", ""),
        "timestamp_ntz": ("2023-01-31", "2023-02-01 10:30:00"),
        "boolean": ("true", "FALSE"),
        "string.mixed": ("2023-01-31", "2023"),
        "string.padded": ("1", " 2"),
        "string.no_date": ("2023-02-31", ""),
        "string.empty": ("", ""),
    }
    lines = [",".join(["LocationID,Borough,Zone", *column_values])]
    lines += [
        ",".join(["7,007,1.5", *values]) for values in zip(*column_values.values())
    ]
    (tmp_path / "zones.csv").write_text("\n".join(lines))
    zones = read_zone_file(spark, str(tmp_path / "zones.csv"))
    assert zones.dtypes[4:] == [(name, name.split(".")[0]) for name in column_values]
    assert zones.collect()[1][:7] == (7, "007", "1.5", None, None, 3_000_000_000, 2.0)
