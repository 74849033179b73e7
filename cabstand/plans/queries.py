"""Ingestion and publishing queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.plans.ingest import RawTable, ingest
from cabstand.plans.warehouse import Warehouse
from cabstand.sinks.stores import ConnectorStore, output_folder
from cabstand.sources.dataset import Dataset
from cabstand.trips.fact import FACT_TABLE
from cabstand.trips.inputs import read_fact


def ingest_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed a raw table from existing trips, load each new file once and return the inventory."""
    path = f"{output_folder(spark, output)}/raw_trips"
    raw_table = RawTable(spark, path)
    raw_table.adopt(Dataset(spark, data_dir).trips())
    ingest(spark, data_dir, path)
    return raw_table.inventory()


def warehouse_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Publish the five tables through a file connector and return a summary per partition."""
    store = ConnectorStore(
        spark,
        f"{output_folder(spark, output)}/taxi",
        format,
        options={"compression": "snappy"},
        table_options={FACT_TABLE: {"compression": "zstd"}},
        table_option="path",
    )
    warehouse = Warehouse(store)
    warehouse.publish(read_fact(spark, data_dir))
    return warehouse.partitions()
