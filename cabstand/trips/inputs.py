"""Lazy readers for the two views of a data directory that most queries use as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.sources.dataset import Dataset
from cabstand.trips.fact import build_fact, valid_trips


def read_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid trip record with its features, without reading the zone lookup."""
    return valid_trips(Dataset(spark, data_dir).trips())


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fact table from the raw trips and the zone lookup."""
    dataset = Dataset(spark, data_dir)
    return build_fact(dataset.trips(), dataset.zones())
