"""Load each delivered trip file into the raw table exactly once.

Each file maps to one partition and is recorded in a ledger after its rows are written. If a run
fails between those steps, the next run overwrites the same partition, so retries are idempotent.
Partitions and ledger entries are keyed by a hash of the file name, because the name itself may
be empty or too long for a path.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2

from cabstand.files import HadoopFileSystem, literal_pattern
from cabstand.parallel import run_concurrently
from cabstand.schema import PICKUP, TRIPS
from cabstand.sinks.ledger import Ledger
from cabstand.sinks.open_files import repartition_for_write
from cabstand.sinks.table import Partitioning, StoredTable
from cabstand.sources.dataset import Dataset
from cabstand.sources.deliveries import (
    TRIP_FILE_PATTERN,
    Delivery,
    select_delivered_rows,
    list_source_files,
    list_first_deliveries,
)
from cabstand.sources.trip_files import FILE_KEY, fault_of, read_trip_files

log = logging.getLogger(__name__)


class RawTable:
    """Raw trip records, partitioned by `source_file`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        partitioning = Partitioning(
            FILE_KEY, sha2("source_file", 256), arrives_grouped=True
        )
        self._table = StoredTable(spark, path, TRIPS, partitioning)
        self._loaded = Ledger(spark, f"{path}/_loaded")

    def read(self) -> DataFrame:
        return self._table.read()

    def adopt(self, trips: DataFrame) -> None:
        """Backfill files that predate the delivery log, skipping any already loaded."""
        new_files = [
            name
            for name in list_source_files(trips)
            if _hash_file_name(name) not in self._loaded
        ]
        self._store(
            trips.filter(col("source_file").isin(new_files)), dict.fromkeys(new_files)
        )

    def load(self, deliveries: DataFrame, landed_trips: DataFrame) -> list[Delivery]:
        """Append the first complete delivery of each new trip file and return those deliveries.

        Failed or interrupted downloads are ignored, so they cannot block a later successful one.
        """
        loaded_keys = set(self._loaded.keys())
        new_deliveries = [
            d
            for d in list_first_deliveries(deliveries)
            if _hash_file_name(d.source_file) not in loaded_keys
        ]
        delivery_id_by_file = {
            delivery.source_file: delivery.delivery_id for delivery in new_deliveries
        }
        self._store(
            select_delivered_rows(landed_trips, new_deliveries), delivery_id_by_file
        )
        return new_deliveries

    def load_files(self, landing_dir: str) -> list[str]:
        """Append new trip files from a directory with no delivery log and return their names.

        Files that are truncated or missing a column are logged, skipped and retried on a later run.
        """
        loaded_keys = set(self._loaded.keys())
        landed_files = HadoopFileSystem(self._spark).matching(
            f"{literal_pattern(landing_dir)}/{TRIP_FILE_PATTERN}"
        )
        new_files = [
            entry
            for entry in landed_files
            if _hash_file_name(entry.name) not in loaded_keys
        ]
        checks = (partial(fault_of, self._spark, entry.path) for entry in new_files)
        valid_files = {}
        for entry, error in zip(new_files, run_concurrently(self._spark, checks)):
            if error:
                log.warning("not loaded: %s", error)
            else:
                valid_files[entry.name] = literal_pattern(entry.path)
        if valid_files:
            trips = read_trip_files(
                self._spark, *valid_files.values(), keep_stored_names=False
            )
            self._store(trips, dict.fromkeys(valid_files))
        return list(valid_files)

    def inventory(self) -> DataFrame:
        """Return the delivery ID, row count and pickup time range of each loaded file."""
        trips_by_file = self.read().groupBy("source_file")
        file_stats = trips_by_file.agg(
            count("*").alias("row_count"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
        loaded_files = self._loaded.to_frame("source_file string, delivery_id bigint")
        return loaded_files.join(file_stats, "source_file", "left").fillna(
            0, ["row_count"]
        )

    def _store(
        self, trips: DataFrame, delivery_id_by_file: Mapping[str, int | None]
    ) -> None:
        if delivery_id_by_file:
            self._table.overwrite_partitions(
                repartition_for_write(trips, "source_file", len(delivery_id_by_file))
            )
        for name, delivery_id in delivery_id_by_file.items():
            self._loaded.record(
                _hash_file_name(name), source_file=name, delivery_id=delivery_id
            )


def ingest(
    spark: SparkSession, landing_dir: str, raw_table_path: str
) -> list[Delivery]:
    """Load new files from the `deliveries` and `landed_trips` tables in `landing_dir`."""
    dataset = Dataset(spark, landing_dir)
    return RawTable(spark, raw_table_path).load(
        dataset.deliveries(), dataset.landed_trips()
    )


def _hash_file_name(name: str) -> str:
    return hashlib.sha256(name.encode()).hexdigest()
