"""Builders for small test inputs. All trips, locations and files are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from cabstand import schema
from cabstand.schema import DROPOFF, PICKUP
from cabstand.trips.fact import build_fact, valid_trips

TUESDAY_NOON = datetime(2023, 3, 7, 12)
ZONE_HEADER = '"LocationID","Borough","Zone","service_zone"'
ZONE_ROWS = [(1, "Harbour", "Docks", "Core"), (2, "Uplands", "Airfield", "Airports")]

_DRIFTED_TYPES = {"passenger_count": DoubleType(), "payment_type": IntegerType()}
LANDED_STORAGE_SCHEMA = StructType(
    [
        StructField(f.name, _DRIFTED_TYPES.get(f.name, f.dataType))
        for f in schema.LANDED_TRIPS
    ]
    + [StructField("booking_fee", DoubleType())]
)


def file_name(label: str) -> str:
    return f"yellow_tripdata_{label}.parquet"


def trip(at: datetime | str = TUESDAY_NOON, seconds: float = 720, **changes) -> dict:
    """Build a valid three-mile trip from zone 1 to zone 2, overriding fields with `changes`."""
    at = datetime.fromisoformat(at) if isinstance(at, str) else at
    record = {
        "vendorid": 1,
        PICKUP: at,
        DROPOFF: at + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 3.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 18.0,
        "extra": 0.0,
        "tip_amount": 4.5,
        "tolls_amount": 1.5,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        "total_amount": 24.0,
        "source_file": file_name("2023-03"),
    }
    return record | changes


def varied_trips(count: int, **changes) -> list[dict]:
    """Build distinct valid trips, cycling through the first three days of March."""
    return [
        trip(
            datetime(2023, 3, 1 + n % 3) + timedelta(seconds=n),
            600 + n % 997,
            trip_distance=1 + n % 701 / 100,
            fare_amount=5 + n % 1009 / 20,
            **changes,
        )
        for n in range(count)
    ]


def interleaved_trips(num_files: int, each: int) -> list[dict]:
    """Build `each` trips per source file, assigned round-robin across `num_files` files."""
    trips = enumerate(varied_trips(num_files * each))
    return [
        row | {"source_file": file_name(f"{n % num_files:02d}")} for n, row in trips
    ]


def delivery(
    delivery_id: int, source_file: str, arrived_at: str, status="complete"
) -> tuple:
    return delivery_id, source_file, datetime.fromisoformat(arrived_at), status


def table(rows, row_schema: StructType = schema.TRIPS) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(row_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(row_schema))


def frame(spark, rows, row_schema: StructType = schema.TRIPS):
    return spark.createDataFrame(table(rows, row_schema), row_schema)


def zones_frame(spark, rows=ZONE_ROWS):
    return frame(spark, rows, schema.ZONES)


def valid_frame(spark, rows):
    return valid_trips(frame(spark, rows))


def fact_frame(spark, rows, zones=ZONE_ROWS):
    return build_fact(frame(spark, rows), zones_frame(spark, zones))


def write_zone_csv(path: Path, rows=ZONE_ROWS) -> str:
    path.write_text(
        "\n".join([ZONE_HEADER, *(",".join(map(str, row)) for row in rows)])
    )
    return str(path)


def write_file(path: Path, rows, row_schema: StructType = schema.TRIPS) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    # Disable statistics so predicate pushdown cannot skip NaNs outside a column's min/max range.
    pq.write_table(table(rows, row_schema), path, write_statistics=False)
    return str(path)


def write_data_folder(
    folder: Path,
    trips=(),
    zones=ZONE_ROWS,
    zone_lines=(ZONE_HEADER,),
    deliveries=(),
    landed=(),
) -> str:
    write_file(folder / "trips.parquet", trips)
    write_file(folder / "zones.parquet", zones, schema.ZONES)
    write_file(
        folder / "zone_csv.parquet", enumerate(zone_lines, start=1), schema.TEXT_LINES
    )
    write_file(folder / "deliveries.parquet", deliveries, schema.DELIVERIES)
    write_file(folder / "landed_trips.parquet", landed, LANDED_STORAGE_SCHEMA)
    return str(folder)


def data_files(folder: Path | str) -> set[Path]:
    """List Parquet files under `folder` recursively. Spark names each write's files uniquely."""
    return {path for path in Path(folder).rglob("*.parquet") if path.is_file()}
