"""Compare Spark results with each other and with reference SQL run in DuckDB."""

from __future__ import annotations

import io
import math
from bisect import bisect_left, bisect_right
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from cabstand.definitions import load_definition

TABLES = ("trips", "zones", "zone_csv", "deliveries", "landed_trips")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL definitions in DuckDB."""
    return run_sql(load_definition(name), data_dir)


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that columns, types and rows match, with a floating-point tolerance of 1e-9."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _layout(actual) == _layout(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_rows(actual, ordered), _rows(expected, ordered)):
        assert got == wanted or all(map(_same_value, got, wanted)), f"{got} != {wanted}"


def _layout(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _rows(table: pa.Table, ordered: bool) -> list[tuple]:
    if not ordered:
        sort_fields = sorted(
            table.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = map(tuple, selected_df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def partition_sizes(df) -> list[int]:
    """Return the row count of each non-empty partition."""
    partition_ids = df.select(spark_partition_id().alias("partition"))
    return [size for _, size in partition_ids.groupBy("partition").count().collect()]


def assert_at_rank(value: float, values, quantile: float, slack: float) -> None:
    """Assert that `value` is in `values`, within `slack` ranks of `quantile`. NaN sorts last."""
    actual, *population = (math.inf if math.isnan(x) else x for x in (value, *values))
    sorted_values = sorted(population)
    min_rank = bisect_left(sorted_values, actual) + 1
    max_rank = bisect_right(sorted_values, actual)
    expected_rank = math.ceil(quantile * len(sorted_values))
    assert (
        min_rank <= max_rank and min_rank - slack <= expected_rank <= max_rank + slack
    )


def get_physical_plan(df) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
