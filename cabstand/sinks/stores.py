"""Table stores backed by a directory, the Spark catalog or a warehouse connector."""

from __future__ import annotations

import re
import secrets
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import takewhile

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from cabstand.errors import SettingsError
from cabstand.files import literal_pattern
from cabstand.schema import quoted
from cabstand.scratch import scratch_path
from cabstand.sinks.open_files import unsorted_writes

SAVE_MODES = ("overwrite", "append", "ignore", "error")


def validate_table_name(name: str) -> None:
    """Reject names such as '' or '../x' that could overwrite data outside a single table."""
    if not re.fullmatch(r"[^\W_][\w-]*", name):
        raise SettingsError(
            f"{name!r} is not a table name; use letters, digits, '_' and '-'"
        )


def file_writer(
    df: DataFrame, partition_by: Sequence[str] = (), rebalance: bool = True
) -> DataFrameWriter:
    """Return a retry-safe writer that produces a few well-sized files per partition.

    Rebalancing coalesces small partitions and splits a skewed one across tasks, whereas
    repartitioning would send it all to a single task.

    A killed write leaves committed task output under its attempt ID, and a later append with the
    same ID would publish those files too. Each write therefore uses a random attempt ID.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


@dataclass(frozen=True)
class TableStore(ABC):
    """Writes and reads tables by name, in any Spark data source format.

    `options` apply to every table. `table_options` override them for individual tables.
    """

    spark: SparkSession
    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    table_options: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    @property
    def needs_grouped_rows(self) -> bool:
        """Whether rows must be clustered by partition before they are written."""
        return True

    def write(
        self,
        df: DataFrame,
        name: str,
        mode: str = "overwrite",
        partition_by: Sequence[str] = (),
        arrives_grouped: bool = False,
    ) -> None:
        """Write `df` to a table, shuffling by `partition_by` unless `arrives_grouped` is set.

        If the table exists, 'overwrite' replaces all of it, 'append' adds to it, 'ignore' does
        nothing and 'error' raises Spark's `AnalysisException` and leaves it intact.
        """
        validate_table_name(name)
        if mode not in SAVE_MODES:
            raise SettingsError(
                f"the save mode is one of {', '.join(SAVE_MODES)}, not {mode!r}"
            )
        writer = self._writer(df, partition_by, not arrives_grouped).format(self.format)
        with unsorted_writes(self.spark):
            self._save(writer.options(**self._options_of(name)).mode(mode), name)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. Pass `schema` to restore column order and types and allow empty tables."""
        reader = self.spark.read.format(self.format).options(**self._options_of(name))
        df = self._load(reader, name, schema)
        return df if schema is None else df.select(*map(quoted, schema.names))

    def replace(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and read it back."""
        self.write(df, name, partition_by=partition_by)
        return self.read(name, df.schema)

    def partition_columns(
        self, name: str, schema: StructType | None = None
    ) -> list[str]:
        """Infer partition columns from file paths, or return [] if the source exposes no files."""
        df = self.read(name, schema)
        path_segments = next(iter(df.inputFiles()), "").split("/")[:-1]
        partition_dirs = takewhile(
            lambda segment: "=" in segment, reversed(path_segments)
        )
        return [segment.split("=")[0] for segment in partition_dirs][::-1]

    def _options_of(self, name: str) -> dict[str, str]:
        return {**self.options, **self.table_options.get(name, {})}

    def _writer(
        self, df: DataFrame, partition_by: Sequence[str], rebalance: bool
    ) -> DataFrameWriter:
        # If the session defaults to 'dynamic', an overwrite would leave stale partitions behind.
        return file_writer(df, partition_by, rebalance).option(
            "partitionOverwriteMode", "static"
        )

    @abstractmethod
    def _save(self, writer: DataFrameWriter, name: str) -> None: ...

    @abstractmethod
    def _load(
        self, reader: DataFrameReader, name: str, schema: StructType | None
    ) -> DataFrame: ...


class FolderStore(TableStore):
    """Stores each table in the directory `<location>/<name>`."""

    def _save(self, writer: DataFrameWriter, name: str) -> None:
        writer.save(f"{self.location}/{name}")

    def _load(
        self, reader: DataFrameReader, name: str, schema: StructType | None
    ) -> DataFrame:
        return reader.load(literal_pattern(f"{self.location}/{name}"), schema=schema)


class CatalogStore(TableStore):
    """Stores tables as `<location>.<name>` in the session catalog; `location` is a namespace."""

    def _save(self, writer: DataFrameWriter, name: str) -> None:
        writer.saveAsTable(f"{self.location}.{name}")

    def _load(
        self, reader: DataFrameReader, name: str, schema: StructType | None
    ) -> DataFrame:
        return self.spark.table(f"{self.location}.{name}")


@dataclass(frozen=True)
class ConnectorStore(TableStore):
    """Stores tables through a warehouse connector, passing `<location>.<name>` as `table_option`.

    Partition columns are passed with `partitionBy`, or through the connector-specific option
    named by `partition_option` if it is set.
    """

    table_option: str = "table"
    partition_option: str | None = None

    @property
    def needs_grouped_rows(self) -> bool:
        return not self.partition_option

    def _writer(
        self, df: DataFrame, partition_by: Sequence[str], rebalance: bool
    ) -> DataFrameWriter:
        if not partition_by:
            return df.write
        if self.partition_option:
            return df.write.option(self.partition_option, ",".join(partition_by))
        return super()._writer(df, partition_by, rebalance)

    def _save(self, writer: DataFrameWriter, name: str) -> None:
        writer.option(self.table_option, f"{self.location}.{name}").save()

    def _load(
        self, reader: DataFrameReader, name: str, schema: StructType | None
    ) -> DataFrame:
        # Only file sources need a schema. Warehouses have their own and often reject explicit ones.
        schema = schema if self.table_option == "path" else None
        return reader.option(self.table_option, f"{self.location}.{name}").load(
            schema=schema
        )


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a query's output directory: `output` if set, otherwise a new scratch path."""
    return output or scratch_path(spark, "output")


def output_store(spark: SparkSession, output: str | None) -> FolderStore:
    """Return a Parquet table store rooted at `output_folder`."""
    return FolderStore(spark, output_folder(spark, output))
