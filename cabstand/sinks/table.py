"""A plain Parquet table with in-place partition updates and exactly-once commits.

Each change is written once, already partitioned, to a staging directory. It is then logged as
pending and committed using only renames, so a later run can complete an interrupted commit.
Replaced files move to `_changes/retired`, which keeps earlier versions readable. This module never
deletes them: expire that directory according to the table's retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    substring_index,
    to_date,
    when,
)
from pyspark.sql.types import StructType

from cabstand.errors import InputError
from cabstand.files import HadoopFileSystem, literal_pattern
from cabstand.functions.clock import month_start
from cabstand.functions.logic import null_as_false
from cabstand.schema import empty_frame, quoted
from cabstand.sinks.ledger import Ledger
from cabstand.sinks.open_files import unsorted_writes
from cabstand.sinks.stores import file_writer

Revision = Callable[[DataFrame], DataFrame]

TARGET_FILE_BYTES = 128 * 1024**2

# Replaced files are retained for time travel, so every byte written stays in storage.
_COMPRESSION = "zstd"


class Partitioning(NamedTuple):
    """A partition column's name and value expression, which yields a date, number or digest.

    Rows are shuffled by that value before a write, unless the input is already clustered by it.
    """

    name: str
    value: Column
    arrives_grouped: bool = False

    @classmethod
    def by_date(cls, time_col: str) -> Partitioning:
        return cls("pickup_date", to_date(time_col))

    @classmethod
    def by_month(cls, time_col: str) -> Partitioning:
        return cls("month_start", month_start(time_col))

    @classmethod
    def single(cls) -> Partitioning:
        """Use one multi-file partition, for cases where every change affects the whole table."""
        return cls("part", lit(0), arrives_grouped=True)


class StoredTable:
    """A partitioned, single-writer Parquet table with a known schema.

    Any Parquet reader can read the directory: metadata is stored in `_changes`, which readers skip.
    Partitions are identified by their string values, as returned by `partitions_of`. `changes` is
    the commit log: each entry holds a change's `version`, its `partitions` and caller-supplied
    metadata. Changes are idempotent by name, so reapplying one is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partitioning = partitioning
        self._columns = [quoted(name) for name in schema.names]
        self._files = HadoopFileSystem(spark)
        self._pending = Ledger(spark, f"{path}/_changes/pending")
        self.changes = Ledger(spark, f"{path}/_changes/applied")

    @property
    def version(self) -> int:
        """The number of changes committed since the table was last overwritten."""
        return len(self.changes)

    def partitions(self) -> list[str]:
        """List the table's partitions."""
        return self._partitions_in(self.path)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of `df` as sorted strings."""
        values = df.select(self._partitioning.value.alias("value")).distinct()
        return sorted(
            row.value for row in values.select(col("value").cast("string")).collect()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing files in the others.

        While a change is pending, this returns the last committed version.
        """
        if len(self._pending):
            return self.read_version(self.version, partitions)
        if partitions is None:
            paths = [self.path] if self._files.exists(self.path) else []
        else:
            paths = [
                self._folder_of(name)
                for name in self.partitions()
                if name in partitions
            ]
        return self._read_paths(paths)

    def read_version(
        self,
        version: int,
        partitions: Collection[str] | None = None,
        until: int | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table, or of the given partitions, as of `version`.

        With `until`, return every snapshot from `version` through `until`, with a `version` column.
        Each file is read once, even if several snapshots share it.
        """
        last = version if until is None else until
        commits = self.notes_after(version)
        if not 0 <= version <= last <= self.version:
            requested = version if until is None else f"{version} to {until}"
            raise InputError(
                f"{self.path} has the versions 0 to {self.version}, not {requested}"
            )
        dirs = {name: [self._folder_of(name)] for name in self.partitions()}
        for commit in reversed(commits):
            retired_dir = self._retired_by(commit["version"])
            undo = commit["version"] > last
            retired = [*commit["replaced"], *commit.get("withdrawn", {})]
            if undo:
                dirs = {name: dirs[name] for name in dirs if name not in commit["new"]}
            for name in (
                self._partitions_in(retired_dir) if commit["is_pending"] else retired
            ):
                retained = (
                    [] if undo and name in commit["replaced"] else dirs.get(name, [])
                )
                dirs[name] = [*retained, self._folder_of(name, retired_dir)]
        names = [name for name in dirs if partitions is None or name in partitions]
        paths = [path for name in names for path in dirs[name]]
        if not paths:
            df = empty_frame(self.spark, self.schema)
            return df if until is None else df.withColumn("version", lit(version))
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        df = reader.parquet(*map(literal_pattern, paths))
        df = df.filter(col("_metadata.file_name") < _appended_prefix(last + 1))
        name = self._partitioning.name
        if name in self.schema.names:
            df = df.withColumn(
                name, _partition_in_path().cast(self.schema[name].dataType)
            )
        if until is None:
            return df.select(*self._columns)
        return _explode_versions(df, version, until, commits).select(
            *self._columns, "version"
        )

    def notes_after(self, version: int) -> list[dict[str, Any]]:
        """Return the commit log entries after `version` in order, with any pending entry last."""
        commits = [
            {
                **ledger.facts(change),
                "change": change,
                "is_pending": ledger is self._pending,
            }
            for ledger in (self.changes, self._pending)
            for change in ledger.keys()
        ]
        return sorted(
            (c for c in commits if c["version"] > version), key=lambda c: c["version"]
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table and reset its commit log. `df` must not read from this table."""
        self._overwrite(df, "static")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df` without creating a version."""
        self._overwrite(df, "dynamic")

    def append(self, change: str, df: DataFrame, **metadata: Any) -> None:
        """Append rows as new files."""
        if self._is_new(change):
            self._commit(change, self._writer(df), None, metadata)

    def update(
        self,
        change: str,
        partitions: Collection[str],
        transform: Revision,
        **metadata: Any,
    ) -> None:
        """Rewrite the given partitions by applying `transform`, dropping any that become empty."""
        if self._is_new(change):
            writer = (
                self._writer(transform(self.read(partitions))) if partitions else None
            )
            self._commit(change, writer, partitions, metadata)

    def replace_rows(
        self, change: str, condition: Column, df: DataFrame, **metadata: Any
    ) -> None:
        """Replace rows matching `condition` with `df`, rewriting only files that have a match."""
        if self._is_new(change):
            files = self._files_with(condition)
            paths = [
                f"{self._folder_of(name)}/{file}"
                for name in files
                for file in files[name]
            ]
            retained_df = self._read_paths(paths).filter(~null_as_false(condition))
            writer = self._writer(retained_df.unionByName(df, allowMissingColumns=True))
            self._commit(change, writer, None, metadata, files)

    def file_counts(self) -> DataFrame:
        """Return each `partition`, as a string, with its count of data `files` and `bytes`."""
        if not self.partitions():
            return empty_frame(self.spark, "partition string, files long, bytes long")
        listing = self.spark.read.format("binaryFile").load(literal_pattern(self.path))
        partition = col(self._partitioning.name).cast("string").alias("partition")
        counts = count("*").alias("files"), F.sum("length").alias("bytes")
        return listing.groupBy(partition).agg(*counts)

    def compact(
        self,
        target_bytes: int = TARGET_FILE_BYTES,
        spare_files: int = 0,
        counts: DataFrame | None = None,
    ) -> list[str]:
        """Compact partitions that have too many files for their size, and return their names.

        Compaction shrinks the data, which can lower the target file count again, so it repeats
        until no partition exceeds its target by more than `spare_files`. Pass a fresh result of
        `file_counts` as `counts` to avoid listing the table again.
        """
        if self.recover() or counts is None:
            counts = self.file_counts()
        target_count = ceil(col("bytes") / target_bytes)
        compacted = set()
        while True:
            fragmented = counts.filter(col("files") > target_count + spare_files)
            target_counts = dict(fragmented.select("partition", target_count).collect())
            if target_counts:
                change = f"compaction-{uuid.uuid4().hex}"
                self._commit(
                    change, self._merging_writer(target_counts), target_counts, {}
                )
                compacted.update(target_counts)
            # Only a partition that was compacted into several files can still have too many.
            if all(num_files == 1 for num_files in target_counts.values()):
                return sorted(compacted)
            counts = self.file_counts()

    def recover(self) -> bool:
        """Complete any commit left pending by an earlier run, and return whether there was one."""
        pending = self._pending.keys()
        for change in pending:
            self._finish(change)
        return bool(pending)

    def _is_new(self, change: str) -> bool:
        self.recover()
        return change not in self.changes

    def _read_paths(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(literal_pattern, paths)).select(*self._columns)

    def _files_with(self, condition: Column) -> dict[str, list[str]]:
        """Return the sorted names of files with rows matching `condition`, keyed by partition."""
        partition = self._partitioning.value.cast("string").alias("partition")
        files = self.read().filter(condition).select(partition, "_metadata.file_name")
        by_partition = (
            files.distinct().groupBy("partition").agg(collect_list("file_name"))
        )
        return {name: sorted(file_names) for name, file_names in by_partition.collect()}

    def _commit(
        self,
        change: str,
        writer: DataFrameWriter | None,
        to_replace: Collection[str] | None,
        metadata: dict[str, Any],
        removed: Mapping[str, list[str]] | None = None,
    ) -> None:
        """Stage and commit rows, replacing the `to_replace` partitions or the `removed` files."""
        removed = removed or {}
        staging = self._files.make_folder(f"{self.path}/_changes", "rows")
        if writer:
            self._write(writer.mode("append"), staging)
        staged = self._partitions_in(staging)
        existing = self.partitions()
        partitions = set([*staged, *removed] if to_replace is None else to_replace)
        if unread := sorted(set(staged) - partitions):
            self._files.discard_folder(staging)
            raise ValueError(
                f"{change} would replace partitions that it has not read: {unread}"
            )
        emptied = {
            n for n in removed if removed[n] == self._files.names(self._folder_of(n))
        }
        self._pending.record(
            change,
            version=self.version + 1,
            rows=staging.rsplit("/", 1)[-1],
            partitions=sorted(partitions),
            new=sorted(partitions.difference(existing)),
            replaced=sorted(set(to_replace or emptied).intersection(existing)),
            withdrawn={
                name: files for name, files in removed.items() if name not in emptied
            },
            **metadata,
        )
        self._finish(change)
        self._files.discard_folder(staging)

    def _finish(self, change: str) -> None:
        """Complete a pending commit. Each step checks the directory state, so retries are safe."""
        entry = self._pending.facts(change)
        staging = f"{self.path}/_changes/{entry['rows']}"
        retired = self._retired_by(entry["version"])
        to_retire = set(entry["replaced"]).difference(self._partitions_in(retired))
        to_publish = set(self._partitions_in(staging))
        for name in entry["partitions"]:
            staged_dir = self._folder_of(name, staging)
            target_dir = self._folder_of(name)
            retired_dir = self._folder_of(name, retired)
            if name in to_retire:
                self._files.rename(target_dir, retired_dir)
            if files := entry.get("withdrawn", {}).get(name):
                for file in sorted(
                    set(files).intersection(self._files.names(target_dir))
                ):
                    self._files.rename(f"{target_dir}/{file}", f"{retired_dir}/{file}")
            if name not in entry["new"] and name not in entry["replaced"]:
                prefix = _appended_prefix(entry["version"])
                for file in self._files.names(staged_dir):
                    self._files.rename(
                        f"{staged_dir}/{file}", f"{target_dir}/{prefix}{file}"
                    )
            elif name in to_publish:
                self._files.rename(staged_dir, target_dir)
        self._pending.hand_over(change, self.changes)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        name, value, is_clustered = self._partitioning
        df = df.select(*self._columns).withColumn(name, value)
        return file_writer(df, [name], rebalance=not is_clustered)

    def _merging_writer(self, target_counts: dict[str, int]) -> DataFrameWriter:
        """Build a writer that distributes each partition's rows across one task per target file."""
        name, value, _ = self._partitioning
        *offsets, num_tasks = accumulate(target_counts.values(), initial=0)
        num_files, offset = (
            map_from_arrays(lit(list(target_counts)), lit(map_values))[
                value.cast("string")
            ]
            for map_values in (list(target_counts.values()), offsets)
        )
        salt = F.hash(*self._columns).cast("long") + spark_partition_id()
        task_id = (offset + pmod(salt, num_files)).cast("int")
        df = self.read(target_counts).withColumns({name: value, "_slot": task_id})
        repartitioned_df = df.repartitionById(num_tasks, "_slot").drop("_slot")
        return file_writer(repartitioned_df, [name], rebalance=False).option(
            "maxRecordsPerFile", 0
        )

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        writer = self._writer(df).mode("overwrite")
        self._write(writer.option("partitionOverwriteMode", mode), self.path)

    def _write(self, writer: DataFrameWriter, path: str) -> None:
        with unsorted_writes(self.spark):
            writer.parquet(path, compression=_COMPRESSION)

    def _partitions_in(self, path: str) -> list[str]:
        prefix = f"{self._partitioning.name}="
        return [name[len(prefix) :] for name in self._files.names(path, prefix)]

    def _folder_of(self, partition: str, parent: str | None = None) -> str:
        return f"{parent or self.path}/{self._partitioning.name}={partition}"

    def _retired_by(self, version: int) -> str:
        return f"{self.path}/_changes/retired/{version}"


def _appended_prefix(version: int) -> str:
    """Return the name prefix for files a version appends to a partition. It sorts after `part-`."""
    return f"v{version:010d}-"


def _folder_in_path(levels_up: int) -> Column:
    return substring_index(
        substring_index("_metadata.file_path", "/", -1 - levels_up), "/", 1
    )


def _partition_in_path() -> Column:
    return substring_index(_folder_in_path(1), "=", -1)


def _explode_versions(
    df: DataFrame, first: int, last: int, commits: list[dict[str, Any]]
) -> DataFrame:
    """Emit each row once for every `version` from `first` to `last` that includes its file.

    A file is valid from the version in its name or, if it has none, from the version that last
    created or replaced its partition. It remains valid until the version that retires it.
    """
    file = col("_metadata.file_name")
    is_retired = (_folder_in_path(3) == "retired") & (_folder_in_path(4) == "_changes")
    annotated_df = df.withColumns(
        {
            "_partition": _partition_in_path(),
            "_appended": when(file.startswith("v"), file.substr(2, 10).try_cast("int")),
            "_last": least(
                lit(last), when(is_retired, _folder_in_path(2).cast("int") - 1)
            ),
        }
    )
    created = {
        commit["version"]: commit["new"] + commit["replaced"] for commit in commits
    }
    creation_versions = (
        when(col("_partition").isin(names) & (col("_last") >= version), version)
        for version, names in created.items()
    )
    valid_from = greatest(lit(first), "_appended", *creation_versions)
    return annotated_df.withColumn("version", explode(sequence(valid_from, "_last")))
