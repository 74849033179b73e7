"""Shared sources, checkpointing and trigger handling for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cabstand.schema import TRIPS
from cabstand.sources.trip_files import read_listed_files

# The fixed schema of Spark's `binaryFile` source.
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `folder` recursively, oldest first, with an explicit schema."""
    return _reader(spark, schema, files_per_batch).parquet(folder)


def trip_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `path` of each trip file anywhere under `folder`, for a `TripJob` to read.

    Streaming the rows directly would require all files to share one physical schema, and would
    read a missing column as nulls.
    """
    reader = _reader(spark, _BINARY_FILE_SCHEMA, files_per_batch).format("binaryFile")
    return reader.load(folder).select("path")


def _reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class StreamJob(ABC):
    """Base class for resumable jobs that store their tables and checkpoint in one directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. '1 minute') or with `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/_checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream).awaitTermination()

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink. Spark replays interrupted batches."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""


class TripJob(StreamJob):
    """Base class for jobs that consume a `trip_stream`, conforming each file to the trip schema.

    A missing `source_file` defaults to the file name. A file that is truncated or lacks a required
    column fails the job with an error naming the file, before any of its batch is written. Once
    the file is fixed or removed, a restart resumes from that batch.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._take_files)

    @abstractmethod
    def take(self, trips: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of raw trips. Implementations must be idempotent."""

    def _take_files(self, files: DataFrame, batch_id: int) -> None:
        if paths := sorted(file.path for file in files.collect()):
            self.take(
                read_listed_files(self.spark, paths).select(*TRIPS.names), batch_id
            )
