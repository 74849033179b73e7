"""Discrete quantiles: results are always observed values, never interpolated."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    floor,
    isnan,
    lit,
    nanvl,
    percentile_approx,
    when,
)

_SEARCH_BUCKETS = 2**15


def histogram(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return one row per group and distinct `value`, with its `frequency`."""
    return df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("frequency"))


def exact_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int],
    count_as: str,
) -> DataFrame:
    """Return each `histogram` group's count n and its values at ranks ceil(percentile * n / 100).

    Tasks process a group's distinct values rather than its rows. With a bounded domain, such as
    capped durations in seconds or fares in cents, a skewed group costs no more than any other.
    """
    return (
        _with_cumulative_counts(histogram_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias(count_as),
            *(
                _value_at_percentile(percentile).alias(name)
                for name, percentile in percentiles.items()
            ),
        )
    )


def median_and_mad(
    histogram_df: DataFrame, keys: Sequence[str], count_as: str
) -> DataFrame:
    """Return each group's count, lower `median` and median absolute deviation (`spread`)."""
    median = _value_at_percentile(50).over(Window.partitionBy(*keys))
    deviations_df = (
        _with_cumulative_counts(histogram_df, keys)
        .withColumn("median", median)
        .withColumn("value", F.abs(col("value") - col("median")))
    )
    return exact_quantiles(deviations_df, [*keys, "median"], {"spread": 50}, count_as)


def compress_histogram(
    histogram_df: DataFrame, keys: Sequence[str], max_bins: int
) -> DataFrame:
    """Compress a `histogram` into a mergeable sketch with at most `max_bins` values per group.

    Adjacent low-frequency values are merged into the smallest of them, so the rank error in a
    group of n rows is at most n / `max_bins`. Groups with fewer than `max_bins` rows are unchanged.
    """
    bin_size = floor(col("_size") / max_bins) + 1
    return (
        _with_cumulative_counts(histogram_df, keys)
        .groupBy(*keys, ceil(col("_position") / bin_size).alias("_point"))
        .agg(F.min("value").alias("value"), F.sum("frequency").alias("frequency"))
        .drop("_point")
    )


def _with_cumulative_counts(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("value")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram_df.withColumns(
        {
            "_position": F.sum("frequency").over(cumulative_window),
            "_size": F.sum("frequency").over(full_window),
        }
    )


def _value_at_percentile(percentile: int) -> Column:
    reaches_percentile = col("_position") * 100 >= col("_size") * percentile
    return F.min(when(reaches_percentile, col("value")))


def cut_points(histogram_df: DataFrame, num_bins: int) -> list[float]:
    """Return an ungrouped `histogram`'s values at ranks ceil(k * n / `num_bins`), 0 < k < `num_bins`.

    Values must be finite but may have any cardinality. To avoid a global sort, they are counted
    in a fixed number of buckets, recursing only into buckets that contain a cut point.
    """
    total_count, low, high = histogram_df.agg(
        F.sum("frequency"), F.min("value"), F.max("value")
    ).first()
    if total_count is None:
        return []
    ranks = [(k * total_count + num_bins - 1) // num_bins for k in range(1, num_bins)]
    return _values_at_ranks(histogram_df, ranks, low, high)


def _values_at_ranks(
    histogram_df: DataFrame, ranks: list[int], low: float, high: float
) -> list[float]:
    """Return the values at the ascending, 1-based `ranks` within the range [`low`, `high`]."""
    if low == high:
        return [low] * len(ranks)
    value = col("value")
    buckets_df = (
        histogram_df.filter(value.between(low, high))
        .groupBy(floor((value - low) / (high - low) * _SEARCH_BUCKETS))
        .agg(F.sum("frequency"), F.min(value), F.max(value))
    )
    results, offset = [], 0
    for _, count, bucket_min, bucket_max in sorted(buckets_df.collect()):
        if bucket_ranks := [
            rank - offset for rank in ranks if offset < rank <= offset + count
        ]:
            results += _values_at_ranks(
                histogram_df, bucket_ranks, bucket_min, bucket_max
            )
        offset += count
    return results


def approx_median(col_name: str, accuracy: int = 10_000) -> Column:
    """Return a median aggregate with rank error at most n / `accuracy`, ignoring nulls.

    NaN sorts last. Spark's sketch compares with `<`, which cannot order NaN, so NaN is mapped to
    infinity on input and distinguished from a true infinity afterwards.
    """
    value = col(col_name)
    median = percentile_approx(nanvl(value, lit(math.inf)), 0.5, accuracy)
    is_mostly_nan = count_if(isnan(value)) * 2 > F.count(value)
    is_nan_sentinel = is_mostly_nan | (count_if(value == math.inf) == 0)
    return when((median == math.inf) & is_nan_sentinel, math.nan).otherwise(median)
