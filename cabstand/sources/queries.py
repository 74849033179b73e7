"""Queries over raw inputs in a data directory that may contain malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.sinks.stores import output_store
from cabstand.sources.dataset import Dataset
from cabstand.sources.zone_csv import MALFORMED_LINES_TABLE, parse_zone_lines


def scan_csv_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the well-formed records of the zone lookup CSV and quarantine malformed lines."""
    parsed = parse_zone_lines(Dataset(spark, data_dir).zone_lines())
    output_store(spark, output).write(parsed.malformed, MALFORMED_LINES_TABLE)
    return parsed.records.drop("line_no")
