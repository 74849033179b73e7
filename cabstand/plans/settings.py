"""Batch job settings, validated before the job starts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields
from typing import Any

from pyspark.sql import SparkSession

from cabstand.errors import SettingsError
from cabstand.plans.warehouse import TABLES
from cabstand.sinks.stores import (
    CatalogStore,
    ConnectorStore,
    FolderStore,
    TableStore,
    validate_table_name,
)
from cabstand.trips.rules import DEFAULT_LIMITS, Limits

STORES = {"folder": FolderStore, "catalog": CatalogStore, "connector": ConnectorStore}

_REQUIRED = ("trips", "zones", "output")


@dataclass(frozen=True)
class BatchSettings:
    """Input and output configuration for the batch job.

    trips: glob patterns for the Parquet trip files.
    zones: path to the zone lookup, a CSV file with a header.
    output: a directory, catalog namespace or warehouse dataset, depending on `store`.
    format, options: the Spark data source format and options shared by all output tables.
    table_options: per-table options, which override the shared ones.
    table_option, partition_option: the connector's option keys for the table name and, if
        required, the fact table's partition column.
    tables: name overrides for any of the five tables.
    run_log: directory where runs record progress; defaults to `<output>/_runs` for a folder store.
    """

    trips: tuple[str, ...]
    zones: str
    output: str
    store: str = "folder"
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    table_options: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    table_option: str = "table"
    partition_option: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)
    limits: Limits = DEFAULT_LIMITS
    run_log: str | None = None

    def __post_init__(self) -> None:
        required = _REQUIRED if self.store == "folder" else (*_REQUIRED, "run_log")
        _reject_unknown([self.store], STORES, "store")
        _reject_unknown([*self.tables, *self.table_options], TABLES, "table")
        for name in self.tables.values():
            validate_table_name(name)
        missing = [name for name in required if not getattr(self, name)]
        if missing:
            raise SettingsError(f"missing settings: {', '.join(missing)}")
        if len({self.tables.get(table, table) for table in TABLES}) < len(TABLES):
            raise SettingsError("each of the five tables needs a name of its own")

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> BatchSettings:
        """Build settings from values parsed from a config file or the command line."""
        _reject_unknown(values, [setting.name for setting in fields(cls)], "setting")
        limits = values.get("limits", {})
        _reject_unknown(limits, [limit.name for limit in fields(Limits)], "limit")
        trips = values.get("trips") or ()
        patterns = (trips,) if isinstance(trips, str) else tuple(trips)
        kwargs = {**dict.fromkeys(_REQUIRED), **values}
        return cls(**{**kwargs, "trips": patterns, "limits": Limits(**limits)})

    @property
    def run_log_folder(self) -> str:
        return self.run_log or f"{self.output}/_runs"

    def open_store(self, spark: SparkSession) -> TableStore:
        table_options = {
            self.tables.get(table, table): options
            for table, options in self.table_options.items()
        }
        connector_args = (
            (self.table_option, self.partition_option)
            if self.store == "connector"
            else ()
        )
        return STORES[self.store](
            spark,
            self.output,
            self.format,
            self.options,
            table_options,
            *connector_args,
        )


def _reject_unknown(names: Iterable[str], allowed: Iterable[str], kind: str) -> None:
    unknown = sorted(set(names).difference(allowed))
    if unknown:
        raise SettingsError(
            f"unknown {kind} {', '.join(unknown)}; expected {', '.join(allowed)}"
        )
