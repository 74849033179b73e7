"""Sink queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.sinks.modes import try_save_modes
from cabstand.sinks.stores import FolderStore, output_folder
from cabstand.sources.dataset import Dataset


def sink_table_modes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Write the latest file to a table of earlier files in each save mode and report results."""
    store = FolderStore(spark, output_folder(spark, output), format)
    return try_save_modes(Dataset(spark, data_dir).trips(), store)
