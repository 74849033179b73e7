"""Read published trip files as one table, handling schema drift across years."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from cabstand import schema
from cabstand.errors import InputError
from cabstand.files import FileEntry, HadoopFileSystem, literal_pattern
from cabstand.parallel import run_concurrently

# The partition column of a raw table: a digest of `source_file` that carries no trip data.
FILE_KEY = "file_key"


class _FileLayout(NamedTuple):
    """The physical schema of a matched path and the depth of its data files below that path."""

    columns: StructType
    nesting: int


def list_trip_files(spark: SparkSession, *patterns: str) -> list[FileEntry]:
    """List the distinct files matching any of the glob patterns. Every pattern must match."""
    fs = HadoopFileSystem(spark)
    entries: set[FileEntry] = set()
    for pattern in patterns:
        matches = fs.matching(pattern)
        if not matches:
            raise InputError(f"no trip file matches {pattern}")
        entries.update(matches)
    return sorted(entries)


def read_trip_files(
    spark: SparkSession, *patterns: str, keep_stored_names: bool = True
) -> DataFrame:
    """Read the Parquet files matching the patterns and conform them to the declared trip schema.

    A match is a single file or a directory of part files that share a schema. One scan cannot read
    a column that is an integer in one file and a double in another, so files are grouped by
    physical schema and each group is scanned and cast separately. The query plan therefore
    grows with the number of layouts rather than the number of files.

    `source_file` is the name of the matched path, but `keep_stored_names` preserves any existing
    values in that column. Undeclared columns pass through and are null for files that lack
    them. Files that are truncated or lack a required column are rejected before any row is read.
    """
    paths = [entry.path for entry in list_trip_files(spark, *patterns)]
    return read_listed_files(spark, paths, keep_stored_names)


def read_listed_files(
    spark: SparkSession, paths: Sequence[str], keep_stored_names: bool = True
) -> DataFrame:
    """Read one or more fully qualified paths like `read_trip_files`, without glob expansion."""
    layouts = run_concurrently(
        spark, (partial(_detect_layout, spark, path) for path in paths)
    )
    groups: dict[_FileLayout, list[str]] = defaultdict(list)
    for path, layout in zip(paths, layouts):
        groups[layout].append(path)
    scans = [
        _scan(spark, group, layout, keep_stored_names)
        for layout, group in groups.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)


def fault_of(spark: SparkSession, path: str) -> str | None:
    """Return the reason `read_trip_files` would reject a file, or None if it would be accepted."""
    try:
        _detect_layout(spark, path)
    except InputError as error:
        return str(error)
    return None


def name_in_path(levels_up: int = 0) -> Column:
    """Return the name of a row's input file, or of the directory `levels_up` above it."""
    tail = substring_index("_metadata.file_path", "/", -1 - levels_up)
    encoded = substring_index(tail, "/", 1)
    # A plus sign in a path is literal, but `url_decode` would decode it as a space.
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded)


def _detect_layout(spark: SparkSession, path: str) -> _FileLayout:
    try:
        df = spark.read.parquet(literal_pattern(path))
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(
            f"{path} cannot be read as Parquet; was its download cut off?"
        ) from error
    schema.require_columns(df.columns, schema.REQUIRED_TRIP_COLUMNS, path)
    return _FileLayout(df.schema, _path_depth(df.inputFiles()[0]) - _path_depth(path))


def _path_depth(path: str) -> int:
    return sum(1 for segment in path.split("/") if segment)


def _scan(
    spark: SparkSession, paths: list[str], layout: _FileLayout, keep_names: bool
) -> DataFrame:
    df = spark.read.schema(layout.columns).parquet(*map(literal_pattern, paths))
    source_file = name_in_path(layout.nesting)
    if keep_names and "source_file" in map(str.lower, layout.columns.names):
        source_file = coalesce("source_file", source_file)
    df = df.withColumn("source_file", source_file).drop(FILE_KEY)
    return schema.conform_to_schema(
        df, schema.TRIPS, paths[0], schema.REQUIRED_TRIP_COLUMNS
    )
