"""Fact table maintenance: appends, backfills, zone name updates and rollbacks."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Collection, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from cabstand.errors import InputError
from cabstand.files import HadoopFileSystem, literal_pattern
from cabstand.functions.logic import all_of
from cabstand.operators.copies import downsample_duplicates
from cabstand.operators.joins import can_broadcast
from cabstand.schema import (
    FACT,
    REQUIRED_ZONE_COLUMNS,
    ROUTE_NAMES,
    empty_frame,
    quoted,
)
from cabstand.scratch import materialize
from cabstand.sinks.ledger import Ledger
from cabstand.sinks.table import TARGET_FILE_BYTES, Partitioning, Revision, StoredTable
from cabstand.sources.deliveries import (
    Delivery,
    select_delivered_rows,
    list_latest_deliveries,
)
from cabstand.trips.fact import FACT_PARTITION, build_fact_by_date, rebalance_by_date
from cabstand.trips.zones import ROLES, join_pickup_and_dropoff, with_zone_names

_MAINTENANCE_PREFIX = "upkeep-"

# State carried forward in the change log by each backfill, relabel and rollback: the active zone
# lookup, the source files replaced by a later delivery, and the ID of every delivery ever applied.
_INITIAL_STATE = {"lookup": None, "replaced_files": [], "deliveries": []}


class Version(NamedTuple):
    """A table version, the operation that created it, and the deliveries it applied."""

    number: int
    made_by: str
    delivery_ids: list[int]


class FactTable:
    """A Parquet fact table partitioned by pickup date, written by the batch or streaming job.

    Each change rewrites only the affected partitions, creates a version, and is safe to retry.
    After a relabel, new rows use the stored zone lookup and ignore the `zones` argument.
    New trips are shuffled by date once. Existing rows are already grouped by date when read, so
    they are rewritten without repartitioning.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._table = self._with_layout(_read_stored_schema(spark, path))

    def create(self, trips: DataFrame, zones: DataFrame) -> None:
        """Build the table from scratch as version 0."""
        fact = build_fact_by_date(trips, zones)
        self._table = self._with_layout(fact.schema)
        self._table.overwrite(fact)

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        return self._table.read(dates)

    def read_version(self, version: int, until: int | None = None) -> DataFrame:
        """Read one version, or all versions from it through `until` with a `version` column."""
        return self._table.read_version(version, until=until)

    def dates(self) -> list[str]:
        return self._table.partitions()

    def file_counts(self) -> DataFrame:
        """Return the data file count (`files`) and total size (`bytes`) per `pickup_date`."""
        pickup_date = col("partition").cast("date").alias(FACT_PARTITION)
        return self._table.file_counts().select(pickup_date, "files", "bytes")

    def version(self) -> int:
        self._require_table()
        return self._table.version

    def history(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        self._require_table()
        versions = [Version(0, "build", [])]
        for entry in self._table.notes_after(0):
            if not entry["is_pending"]:
                operation = entry.get("made_by") or entry["change"].split("-")[0]
                versions.append(
                    Version(entry["version"], operation, entry.get("delivery_ids", []))
                )
        return versions

    def dates_changed_since(self, version: int) -> list[str]:
        entries = self._table.notes_after(version)
        return sorted({date for entry in entries for date in entry["partitions"]})

    def reader_notes(self, reader_id: str) -> Ledger:
        """Return a reader's checkpoint ledger. A rebuild clears it along with the versions."""
        reader_hash = hashlib.sha256(reader_id.encode()).hexdigest()
        return Ledger(self._spark, f"{self._path}/_changes/readers/{reader_hash}")

    def append(self, change_id: str, trips: DataFrame, zones: DataFrame) -> None:
        """Append raw trips once per `change_id`, skipping rows from replaced source files."""
        self._recover()
        new_trips = trips.filter(
            ~col("source_file").isin(self._state()["replaced_files"])
        )
        fact = build_fact_by_date(new_trips, self._lookup_or(zones))
        empty_df = empty_frame(self._spark, self._table.schema)
        self._table.append(
            change_id, empty_df.unionByName(fact, allowMissingColumns=True)
        )

    def backfill(
        self, deliveries: DataFrame, landed_trips: DataFrame, zones: DataFrame
    ) -> list[Delivery]:
        """Apply the latest delivery of each source file and return the deliveries applied.

        A delivery replaces all rows from its file, so older deliveries can be skipped and all
        files processed in one batch. Each affected partition is rewritten only once.
        """
        return self.replace_files(
            list_latest_deliveries(deliveries), landed_trips, zones
        )

    def replace_files(
        self, deliveries: Sequence[Delivery], landed_trips: DataFrame, zones: DataFrame
    ) -> list[Delivery]:
        """Commit the unapplied deliveries (one per file) as a single version and return them."""
        self._open_for_change()
        state = self._state()
        deliveries = [d for d in deliveries if d.delivery_id not in state["deliveries"]]
        if not deliveries:
            return []
        delivery_ids, source_files = map(list, zip(*deliveries))
        delivered_trips = select_delivered_rows(landed_trips, deliveries)
        incoming_df = build_fact_by_date(delivered_trips, self._lookup_or(zones))
        state["deliveries"] = state["deliveries"] + delivery_ids
        state["replaced_files"] = sorted({*state["replaced_files"], *source_files})
        self._table.replace_rows(
            self._next_change(),
            col("source_file").isin(source_files),
            incoming_df,
            made_by="backfill",
            state=state,
            delivery_ids=delivery_ids,
        )
        return deliveries

    def relabel(self, original_zones: DataFrame, zones: DataFrame) -> list[str]:
        """Update the table as if it had been built with `zones`, and return the dates rewritten.

        `original_zones` is the lookup the table was first built with. It is needed to distinguish
        duplicates caused by join fan-out from records the meter sent twice. Later lookups are
        stored with the table, so relabelling with the same lookup again is a no-op.
        """
        self._open_for_change()
        old_zones = self._lookup_or(original_zones)
        changed_ids = materialize(_find_changed_ids(old_zones, zones))
        if changed_ids.isEmpty():
            return []
        lookup_id = uuid.uuid4().hex
        zones.select(*REQUIRED_ZONE_COLUMNS).write.parquet(
            f"{self._path}/_lookups/{lookup_id}"
        )
        flagged_df = join_pickup_and_dropoff(self.read(), changed_ids)
        dates = self._table.partitions_of(
            flagged_df.filter("pickup_changed OR dropoff_changed")
        )
        self._change(
            dates,
            lambda df: _update_zone_names(df, old_zones, self._read_lookup(lookup_id)),
            made_by="relabel",
            state=self._state() | {"lookup": lookup_id},
        )
        return dates

    def roll_back(self, version: int) -> list[str]:
        """Restore a version's rows and lookup as a new version, and return the dates rewritten.

        Reverted deliveries remain marked as applied, so the next backfill skips them.
        """
        self._open_for_change()
        dates = self.dates_changed_since(version)
        snapshot = self._table.read_version(version, dates)
        state = self._state(version) | {"deliveries": self._state()["deliveries"]}
        self._change(
            dates, lambda _: snapshot, made_by="rollback", state=state, restored=version
        )
        return dates

    def compact(
        self, target_bytes: int = TARGET_FILE_BYTES, counts: DataFrame | None = None
    ) -> list[str]:
        """Compact each partition's files to the target size and return the dates rewritten.

        Pass the table's current `file_counts` as `counts` to avoid recomputing them.
        """
        self._require_table()
        if counts is not None:
            counts = counts.withColumn("partition", col(FACT_PARTITION).cast("string"))
        return self._table.compact(target_bytes, counts=counts)

    def _change(
        self, dates: Collection[str], transform: Revision, **metadata: Any
    ) -> None:
        self._table.update(self._next_change(), dates, transform, **metadata)

    def _next_change(self) -> str:
        return f"{_MAINTENANCE_PREFIX}{self._table.version + 1}"

    def _state(self, version: int | None = None) -> dict[str, Any]:
        """Return the maintenance state as of `version`, which defaults to the latest."""
        versions = [
            int(change_id.removeprefix(_MAINTENANCE_PREFIX))
            for change_id in self._table.changes.keys(_MAINTENANCE_PREFIX)
        ]
        latest = max(
            (v for v in versions if version is None or v <= version), default=0
        )
        return (
            self._table.changes.facts(f"{_MAINTENANCE_PREFIX}{latest}")["state"]
            if latest
            else {**_INITIAL_STATE}
        )

    def _require_table(self) -> None:
        if not HadoopFileSystem(self._spark).exists(self._path):
            raise InputError(f"there is no fact table at {self._path}")

    def _open_for_change(self) -> None:
        self._require_table()
        self._recover()

    def _recover(self) -> None:
        # Reload the schema: an interrupted swap may have left no partition to read it from.
        if self._table.recover():
            self._table = self._with_layout(
                _read_stored_schema(self._spark, self._path)
            )

    def _with_layout(self, schema: StructType) -> StoredTable:
        partitioning = Partitioning(
            FACT_PARTITION, col(FACT_PARTITION), arrives_grouped=True
        )
        return StoredTable(self._spark, self._path, schema, partitioning)

    def _lookup_or(self, default_zones: DataFrame) -> DataFrame:
        lookup_id = self._state()["lookup"]
        return self._read_lookup(lookup_id) if lookup_id else default_zones

    def _read_lookup(self, lookup_id: str) -> DataFrame:
        return self._spark.read.parquet(
            literal_pattern(f"{self._path}/_lookups/{lookup_id}")
        )


def _read_stored_schema(spark: SparkSession, path: str) -> StructType:
    """Return the declared schema plus any extra stored columns, which rewrites must preserve."""
    partition_dirs = HadoopFileSystem(spark).names(path, f"{FACT_PARTITION}=")
    if not partition_dirs:
        return FACT
    stored_schema = spark.read.parquet(
        literal_pattern(f"{path}/{partition_dirs[0]}")
    ).schema
    return StructType(
        [*FACT, *(field for field in stored_schema if field.name not in FACT.names)]
    )


def _find_changed_ids(old_zones: DataFrame, new_zones: DataFrame) -> DataFrame:
    """Return the location IDs whose names or row counts differ between the two lookups."""
    deltas = old_zones.select(*REQUIRED_ZONE_COLUMNS, lit(-1).alias("gain")).union(
        new_zones.select(*REQUIRED_ZONE_COLUMNS, lit(1))
    )
    return (
        deltas.filter(isnotnull("locationid"))
        .groupBy(*REQUIRED_ZONE_COLUMNS)
        .agg((F.sum("gain") != 0).alias("changed"))
        .filter("changed")
        .select("locationid", "changed")
        .distinct()
    )


def _update_zone_names(
    fact: DataFrame, old_zones: DataFrame, new_zones: DataFrame
) -> DataFrame:
    """Apply a new zone lookup to stored rows, keeping them grouped by date.

    The result only needs rebalancing when a lookup is too large to broadcast.
    """
    min_zone_entries = materialize(
        old_zones.groupBy("locationid", struct("borough", "zone").alias("listing"))
        .agg(count("*").alias("times"))
        .groupBy("locationid")
        .agg(F.min(struct("listing", "times")).alias("least"))
        .select("locationid", "least.*")
    )
    df = with_zone_names(_remove_zone_names(fact, min_zone_entries), new_zones)
    return (
        df
        if can_broadcast(min_zone_entries) and can_broadcast(new_zones)
        else rebalance_by_date(df)
    )


def _remove_zone_names(fact: DataFrame, min_zone_entries: DataFrame) -> DataFrame:
    """Reverse `with_zone_names` by dropping the name columns and the rows added by join fan-out.

    A filter keeps only the rows matching each ID's minimum (borough, zone) entry. Identical rows
    need to be counted and downsampled only when that entry is itself duplicated in the lookup.
    """
    matches_min_entry = all_of(
        isnull(f"{role}_listing")
        | equal_null(struct(f"{role}_borough", f"{role}_zone"), f"{role}_listing")
        for role in ROLES
    )
    fan_out = coalesce("pickup_times", lit(1)) * coalesce("dropoff_times", lit(1))
    columns = [quoted(name) for name in fact.columns if name not in ROUTE_NAMES]
    df = (
        join_pickup_and_dropoff(fact, min_zone_entries)
        .filter(matches_min_entry)
        .select(*columns, fan_out.alias("_repeats"))
    )
    if min_zone_entries.filter("times > 1").isEmpty():
        return df.drop("_repeats")
    is_duplicated = col("_repeats") > 1
    downsampled_df = rebalance_by_date(
        downsample_duplicates(df.filter(is_duplicated), "_repeats")
    )
    return df.filter(~is_duplicated).union(downsampled_df).drop("_repeats")
