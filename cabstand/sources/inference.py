"""Infer data types for string columns from their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, lit, nullif, when

from cabstand.schema import quoted

_WHOLE, _DATE = r"[+-]?\d+", r"\d{4}-\d\d-\d\d"

# Candidate types in priority order, each with the pattern its values must match. Spark's built-in
# inference would also parse "2023" as a date and trim whitespace around numbers.
TYPE_PATTERNS = {
    "int": _WHOLE,
    "bigint": _WHOLE,
    "double": r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?",
    "date": _DATE,
    "timestamp_ntz": rf"{_DATE}([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?",
    "boolean": "(?i)true|false",
}


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each given column to the first type that matches all its non-empty values.

    Types are inferred in one pass. Empty strings become null. A column remains a string if no type
    matches or all its values are empty.
    """
    if not columns:
        return df
    fields = {name: nullif(col(quoted(name)), lit("")) for name in columns}
    dtypes = df.agg(*map(_infer_type, fields.values())).first()
    return df.withColumns(
        {name: fields[name].cast(dtype) for name, dtype in zip(columns, dtypes)}
    )


def _infer_type(field: Column) -> Column:
    def all_match(dtype: str, pattern: str) -> Column:
        is_valid = (
            field.rlike(rf"\A(?:{pattern})\z") & field.try_cast(dtype).isNotNull()
        )
        return bool_and(when(field.isNotNull(), is_valid))

    matches = (
        when(all_match(dtype, pattern), dtype)
        for dtype, pattern in TYPE_PATTERNS.items()
    )
    return coalesce(*matches, lit("string"))
