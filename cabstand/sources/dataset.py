"""Read a data directory containing the five input tables, each stored as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabstand import schema
from cabstand.errors import InputError
from cabstand.files import literal_pattern


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in a data directory. Only the tables a job reads need to exist."""

    spark: SparkSession
    folder: str

    def trips(self) -> DataFrame:
        """Read the raw meter records, each with its source file name."""
        return self._read("trips", schema.TRIPS, schema.REQUIRED_TRIP_COLUMNS)

    def zones(self) -> DataFrame:
        """Read the current zone lookup. Its IDs may be null or duplicated."""
        return self._read("zones", schema.ZONES, schema.REQUIRED_ZONE_COLUMNS)

    def zone_lines(self) -> DataFrame:
        """Read the numbered CSV lines of the next version of the zone lookup."""
        return self._read("zone_csv", schema.TEXT_LINES)

    def deliveries(self) -> DataFrame:
        """Read the delivery log, which has one row per file fetch attempt."""
        return self._read("deliveries", schema.DELIVERIES)

    def landed_trips(self) -> DataFrame:
        """Read the delivered meter records, each with its `delivery_id`."""
        required = ("delivery_id", *schema.REQUIRED_TRIP_COLUMNS)
        return self._read("landed_trips", schema.LANDED_TRIPS, required)

    def _read(
        self,
        table: str,
        declared_schema: StructType,
        required: Iterable[str] | None = None,
    ) -> DataFrame:
        path = f"{self.folder}/{table}.parquet"
        try:
            df = self.spark.read.parquet(literal_pattern(path))
        except AnalysisException as error:
            raise InputError(f"there is no Parquet table at {path}") from error
        return schema.conform_to_schema(df, declared_schema, path, required)
