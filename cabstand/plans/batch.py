"""Batch job that builds the fact table and four reports from trip files and the zone lookup.

The five tables cannot be replaced atomically, so each run records its inputs, each table written
and finally a completion marker. Until that marker exists, the tables may hold output from two
runs: `status` reports the run as unfinished, `summary` raises and `resume` completes the run.
"""

from __future__ import annotations

import hashlib
import json
import logging
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from cabstand.errors import CheckError, InputError
from cabstand.files import HadoopFileSystem, literal_pattern
from cabstand.plans.settings import BatchSettings
from cabstand.plans.warehouse import TABLES, Warehouse
from cabstand.quality.audit import count_rows_by_stage
from cabstand.sinks.ledger import Ledger
from cabstand.sinks.stores import TableStore
from cabstand.sources.trip_files import list_trip_files, read_trip_files
from cabstand.sources.zone_csv import read_zone_file
from cabstand.trips.fact import build_fact, build_fact_by_date

log = logging.getLogger(__name__)

_STARTED, _FINISHED = "started", "finished"


class RunStatus(NamedTuple):
    """Run progress. `number` is 0 before any run; `row_counts` is None until the run finishes."""

    number: int
    written: tuple[str, ...]
    row_counts: dict[str, int] | None

    @property
    def finished(self) -> bool:
        return self.row_counts is not None


class BatchJob:
    """Batch job configured by `settings`. If given, `store` overrides the configured store."""

    def __init__(
        self,
        spark: SparkSession,
        settings: BatchSettings,
        store: TableStore | None = None,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.warehouse = Warehouse(store or settings.open_store(spark), settings.tables)
        self._files = HadoopFileSystem(spark)

    def run(self) -> RunStatus:
        """Run a full refresh, overwriting all five tables."""
        return self._complete(self._last_number() + 1, self._fingerprint())

    def resume(self) -> RunStatus:
        """Write the last run's remaining tables, or start a new run if its inputs have changed."""
        last_run = self.status()
        fingerprint = self._fingerprint()
        ledger = self._notes(last_run.number)
        if _STARTED not in ledger or ledger.facts(_STARTED)["inputs"] != fingerprint:
            return self._complete(last_run.number + 1, fingerprint)
        return (
            last_run
            if last_run.finished
            else self._complete(last_run.number, fingerprint)
        )

    def status(self) -> RunStatus:
        """Return the status of the last run."""
        run_number = self._last_number()
        ledger = self._notes(run_number)
        written_tables = tuple(table for table in TABLES if table in ledger)
        return RunStatus(
            run_number,
            written_tables,
            ledger.facts(_FINISHED) if _FINISHED in ledger else None,
        )

    def summary(self) -> DataFrame:
        """Return row count, trip count and revenue per table. The last run must have finished."""
        if not self.status().finished:
            raise CheckError(
                "the last run has not finished, so the tables may be a mix of runs"
            )
        return self.warehouse.summary()

    def _complete(self, run_number: int, fingerprint: str) -> RunStatus:
        trips = read_trip_files(self.spark, *self.settings.trips)
        zones = read_zone_file(self.spark, self.settings.zones)
        ledger = self._notes(run_number)
        if _STARTED not in ledger:
            # Counting first also detects unreadable input before any table is overwritten.
            counts = (
                count_rows_by_stage(trips, zones, self.settings.limits).first().asDict()
            )
            log.info("run %d: %s", run_number, counts)
            ledger.record(_STARTED, inputs=fingerprint, row_counts=counts)

        def record_table_written(table: str) -> None:
            ledger.record(table)
            log.info("run %d: stored %s", run_number, table)

        by_date = self.warehouse.store.needs_grouped_rows
        build = build_fact_by_date if by_date else build_fact
        fact = build(trips, zones, self.settings.limits)
        self.warehouse.publish(
            fact, skip=ledger.keys(), on_stored=record_table_written, by_date=by_date
        )
        ledger.record(_FINISHED, **ledger.facts(_STARTED)["row_counts"])
        return self.status()

    def _fingerprint(self) -> str:
        """Hash the settings and the path, size and modification time of every input file."""
        zone_files = self._files.matching(self.settings.zones)
        if not zone_files:
            raise InputError(f"there is no zone lookup at {self.settings.zones}")
        entries = list_trip_files(self.spark, *self.settings.trips) + zone_files
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([literal_pattern(entry.path) for entry in entries])
        input_hash = files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
        payload = json.dumps([asdict(self.settings), input_hash], sort_keys=True)
        return hashlib.sha256(payload.encode()).hexdigest()

    def _last_number(self) -> int:
        names = (
            entry.name for entry in self._files.children(self.settings.run_log_folder)
        )
        return max((int(name) for name in names if name.isdigit()), default=0)

    def _notes(self, run_number: int) -> Ledger:
        return Ledger(self.spark, f"{self.settings.run_log_folder}/{run_number:06d}")
