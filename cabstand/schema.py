"""Input schemas and helpers for conforming DataFrames to them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cabstand.errors import InputError
from cabstand.functions.numbers import to_exact_long

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

ROUTE = ("pulocationid", "dolocationid")
ROUTE_NAMES = ("pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")

# Trips have no primary key. These columns form the natural key of a ride.
RIDE_KEY = ("vendorid", PICKUP, DROPOFF, *ROUTE)

CHARGES = (
    "fare_amount",
    "extra",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "airport_fee",
)


def _struct(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


METER_RECORD = _struct(
    {
        "vendorid": LongType(),
        PICKUP: TimestampNTZType(),
        DROPOFF: TimestampNTZType(),
        "passenger_count": LongType(),
        "trip_distance": DoubleType(),
        "ratecodeid": LongType(),
        "store_and_fwd_flag": StringType(),
        "pulocationid": LongType(),
        "dolocationid": LongType(),
        "payment_type": LongType(),
        **{charge: DoubleType() for charge in CHARGES},
        "total_amount": DoubleType(),
    }
)
TRIPS = StructType([*METER_RECORD, StructField("source_file", StringType())])

# Required to build the fact table and the reports. All other columns are optional.
REQUIRED_TRIP_COLUMNS = (
    PICKUP,
    DROPOFF,
    "passenger_count",
    "trip_distance",
    *ROUTE,
    "payment_type",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
)

FACT = StructType(
    [
        *TRIPS,
        *_struct(
            {
                "pickup_date": DateType(),
                "pickup_hour": IntegerType(),
                "pickup_day_of_week": IntegerType(),
                "pickup_month": IntegerType(),
                "pickup_year": IntegerType(),
                "is_weekend": IntegerType(),
                "time_of_day": StringType(),
                "trip_duration_min": DoubleType(),
                "speed_mph": DoubleType(),
                "cost_per_mile": DoubleType(),
                "cost_per_minute": DoubleType(),
                "total_amount_with_tip": DoubleType(),
                "tip_percentage": DoubleType(),
                **{name: StringType() for name in ROUTE_NAMES},
            }
        ),
    ]
)

ZONES = _struct(
    {
        "locationid": LongType(),
        "borough": StringType(),
        "zone": StringType(),
        "service_zone": StringType(),
    }
)
REQUIRED_ZONE_COLUMNS = ("locationid", "borough", "zone")

TEXT_LINES = _struct({"line_no": LongType(), "line": StringType()})

DELIVERIES = _struct(
    {
        "delivery_id": LongType(),
        "source_file": StringType(),
        "arrived_at": TimestampNTZType(),
        "status": StringType(),
    }
)
LANDED_TRIPS = StructType([DELIVERIES["delivery_id"], *METER_RECORD])


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the query planner knows is empty."""
    return spark.read.schema(schema).parquet()


def quoted(name: str) -> str:
    """Backtick-quote a source column name so that dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    columns: Iterable[str], required: Iterable[str], label: str
) -> None:
    """Raise `InputError` naming `label` if any required column is missing (case-insensitive)."""
    available = {name.lower() for name in columns}
    missing = [name for name in required if name not in available]
    if missing:
        raise InputError(f"{label} lacks required columns: {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, schema: StructType, label: str, required: Iterable[str] | None = None
) -> DataFrame:
    """Rename, reorder and cast the columns of `df` to match `schema`.

    Columns are matched by name, case-insensitively. A missing column raises an error if it is
    `required` (all are by default) and is filled with nulls otherwise. Values that the target type
    cannot represent, such as 1.5 passengers, become null. Extra columns are appended unchanged.
    """
    require_columns(df.columns, schema.names if required is None else required, label)
    if df.schema == schema:
        return df
    unmatched = {field.name.lower(): field for field in df.schema}
    resolved = [
        _resolve_column(unmatched.pop(target.name, None), target) for target in schema
    ]
    return df.select(*resolved, *(quoted(field.name) for field in unmatched.values()))


def _resolve_column(source: StructField | None, target: StructField) -> Column | str:
    if source == target:
        return target.name
    if source is None:
        expr = lit(None).cast(target.dataType)
    elif isinstance(source.dataType, FractionalType) and target.dataType == LongType():
        expr = to_exact_long(source.name)
    else:
        expr = col(source.name).try_cast(target.dataType)
    return expr.alias(target.name)
