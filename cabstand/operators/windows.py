"""Window operations that split the sort range into blocks to avoid one task per entire series."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    floor,
    lag,
    sequence,
    try_divide,
    unix_date,
    when,
)

from cabstand.functions import ColumnOrName, as_column

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]

_DAYS_PER_BLOCK = 128


def with_bounded_window(
    df: DataFrame,
    build_columns: WindowColumns,
    *,
    position: ColumnOrName,
    block_size: int,
    behind: int = 0,
    ahead: int = 0,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add window columns with lookback `behind` and lookahead `ahead` over an integer position.

    Each series is partitioned into blocks of `block_size` positions. Rows near a boundary are
    replicated to adjacent blocks and the copies dropped afterwards, so the result matches a
    single window over the series. `build_columns` receives the window spec, ordered by position,
    and defines its own window frames, which must stay within those bounds.
    """
    position = as_column(position)
    block_ids = sequence(
        floor((position - ahead) / block_size), floor((position + behind) / block_size)
    )
    window = Window.partitionBy(*keys, "_block").orderBy(position)
    return (
        df.withColumn("_block", explode(block_ids))
        .withColumns(dict(build_columns(window)))
        .filter(col("_block") == floor(position / block_size))
        .drop("_block")
    )


def with_rolling_aggregates(
    df: DataFrame, aggregates: Mapping[str, Column], date_col: str, days: int
) -> DataFrame:
    """Add rolling aggregates over the `days` calendar days ending on each row's date."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rangeBetween(1 - days, 0)
        return {
            name: aggregate.over(trailing_window)
            for name, aggregate in aggregates.items()
        }

    return with_bounded_window(
        df,
        build_columns,
        position=unix_date(date_col),
        block_size=_DAYS_PER_BLOCK,
        behind=days - 1,
    )


def with_running_totals(
    df: DataFrame, count_cols: Sequence[str], *, order: str, block: Column
) -> DataFrame:
    """Add `<name>_before`, the sum over all preceding rows, for each column in `count_cols`.

    `order` must be unique, and `block` must be non-decreasing in `order`. Rows are summed within
    their block. Block offsets are computed in a single task from one row per block, so `block`
    should have bounded cardinality. `df` is scanned twice.
    """
    blocked_df = df.withColumn("_block", block)
    offset_window = Window.orderBy("_block")
    offsets = (
        blocked_df.groupBy("_block")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            "_block",
            *(
                _sum_before(name, offset_window).alias(f"{name}_before")
                for name in count_cols
            ),
        )
    )
    block_window = Window.partitionBy("_block").orderBy(order)
    totals = {
        f"{name}_before": col(f"{name}_before") + _sum_before(name, block_window)
        for name in count_cols
    }
    return blocked_df.join(offsets, "_block").withColumns(totals).drop("_block")


def _sum_before(name: str, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(name).over(cumulative_window) - col(name)


def share_of_total(value_col: str, *keys: str) -> Column:
    """Return each row's share of its group total (null if the total is 0). For aggregated rows."""
    return try_divide(value_col, F.sum(value_col).over(Window.partitionBy(*keys)))


def previous_month_value(value_col: str, month_col: str, *keys: str) -> Column:
    """Return the group's `value_col` for the previous calendar month, or null if it has no row."""
    window = Window.partitionBy(*keys).orderBy(month_col)
    is_consecutive = lag(month_col).over(window) == add_months(month_col, -1)
    return when(is_consecutive, lag(value_col).over(window))
