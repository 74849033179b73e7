"""Read and write the zone lookup as CSV.

Use `read_zone_file` for trusted files: it preserves names exactly and fails on the first malformed
record. Use `parse_zone_lines` for unvalidated downloads: it separates well-formed records from
malformed lines.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from cabstand import schema
from cabstand.errors import InputError
from cabstand.sources.inference import with_inferred_types

MALFORMED_LINES_TABLE = "malformed_zone_lines"

# RFC 4180: a quote is escaped by doubling it, and whitespace is part of the field.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An unquoted empty field is always read as null. Setting a null marker that never matches the data
# preserves quoted empty fields as empty strings.
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "nullValue": uuid.uuid4().hex,
    "mode": "FAILFAST",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_TEXT_FIELD = r'("(?:[^"]++|"")*+"|[^",]*+)'
_ID_FIELD = r'("[0-9]{1,18}"|[0-9]{1,18})'
_RECORD = rf"\A{_ID_FIELD},{_TEXT_FIELD},{_TEXT_FIELD},{_TEXT_FIELD}\z"


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone lookup CSV, matching header names regardless of order or case.

    Declared columns use their declared types. Types of other columns are inferred from the data.
    """
    header = spark.read.options(**_READ_OPTIONS).csv(path).columns
    declared = {field.name: field.dataType for field in schema.ZONES}
    read_schema = StructType(
        [StructField(name, declared.get(name.lower(), StringType())) for name in header]
    )
    schema.require_columns(header, schema.REQUIRED_ZONE_COLUMNS, path)
    zones = spark.read.options(**_READ_OPTIONS).schema(read_schema).csv(path)
    zones = with_inferred_types(
        zones, [name for name in header if name.lower() not in declared]
    )
    return schema.conform_to_schema(
        zones, schema.ZONES, path, schema.REQUIRED_ZONE_COLUMNS
    )


def write_zone_file(zones: DataFrame, path: str) -> None:
    """Write a zone lookup to a new directory as CSV that round-trips through `read_zone_file`."""
    zones.write.options(**_DIALECT).csv(path)


class ParsedZoneLines(NamedTuple):
    """The parsed records and malformed lines of a lookup file, excluding its header."""

    records: DataFrame
    malformed: DataFrame


def parse_zone_lines(lines: DataFrame) -> ParsedZoneLines:
    """Parse numbered CSV lines (`line_no`, `line`), treating the lowest-numbered as the header.

    A record has exactly four optionally quoted fields; the first is a number of at most 18 digits.
    Empty fields become null; other text is kept verbatim. Both DataFrames keep `line_no`. Spark's
    CSV parser silently repairs stray and unclosed quotes, so lines are validated with a regex.
    """
    header = lines.agg(F.min(struct("line_no", "line"))).first()[0]
    if header is not None:
        _check_header(header.line)
        lines = lines.filter(col("line_no") > header.line_no)
    text = regexp_replace("line", r"\r\z", "")
    is_well_formed = text.rlike(_RECORD)
    fields = [
        _unquote(regexp_extract(text, _RECORD, group))
        .cast(field.dataType)
        .alias(field.name)
        for group, field in enumerate(schema.ZONES, start=1)
    ]
    return ParsedZoneLines(
        records=lines.filter(is_well_formed).select("line_no", *fields),
        malformed=lines.filter(~is_well_formed).select("line_no", "line"),
    )


def _check_header(line: str) -> None:
    names = [name.strip('\ufeff\r "').lower() for name in line.split(",")]
    if names != schema.ZONES.names:
        raise InputError(
            f"expected the header {','.join(schema.ZONES.names)}, found {line!r}"
        )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, r'\A"|"\z', "")
    return nullif(replace(unquoted, lit('""'), lit('"')), lit(""))
