from __future__ import annotations

import math
import random
from itertools import accumulate
from statistics import median_low

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, floor, spark_partition_id

from cabstand.errors import ConvergenceError
from cabstand.operators import joins, kmeans, quantiles, windows
from cabstand.operators.copies import downsample_duplicates
from tests.comparison import (
    assert_same_rows,
    partition_sizes,
    get_physical_plan,
    collect_sorted_rows,
)


def columns(spark, **values):
    return spark.createDataFrame(pa.table(values))


@pytest.fixture
def skewed(spark):
    """Return 12,000 rows: one third are duplicates with key 1 and one sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 6 != 1 THEN id % 500 END AS key"
    return spark.range(12_000, numPartitions=24).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS detail"
    )


@pytest.fixture
def lookup(spark):
    keys = [None, 1, *range(400)]
    return columns(
        spark, key=keys, name=[f"name {index}" for index in range(len(keys))]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    salted = joins.salted_join(skewed, lookup, ["key"], how, ["detail"])
    assert_same_rows(salted, skewed.join(lookup, "key", how))


def test_salted_join_distributes_duplicate_rows_across_partitions(
    skewed, lookup, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined = joins.salted_join(skewed, lookup, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    row_counts = [
        row["count"]
        for row in joined.filter("key = 1").groupBy("task").count().collect()
    ]
    assert len(row_counts) >= 4 and max(row_counts) < sum(row_counts) / 2


def test_only_hot_keys_are_salted(skewed):
    assert collect_sorted_rows(joins.find_skewed_keys(skewed, ["key"]), "key") == [
        (None,),
        (1,),
    ]


def test_lookup_is_broadcast_only_within_threshold(spark, skewed, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup_join(skewed, lookup, ["key"])
    )
    large_lookup = spark.range(10**10).toDF("key")
    assert not joins.can_broadcast(large_lookup)
    assert "SortMergeJoin" in get_physical_plan(
        joins.lookup_join(skewed, large_lookup, ["key"])
    )


def test_salted_join_rejects_full_outer_join(skewed, lookup):
    with pytest.raises(ValueError, match="'inner' or 'left'"):
        joins.salted_join(skewed, lookup, ["key"], "full")


@pytest.mark.parametrize("block_size", [2, 16])
def test_bounded_window_spans_block_boundaries(spark, block_size):
    positions = random.Random(1).sample(range(-60, 60), 70)
    window_counts = windows.with_bounded_window(
        columns(spark, at=positions),
        lambda window: {"near": count("*").over(window.rangeBetween(-5, 3))},
        position="at",
        block_size=block_size,
        behind=5,
        ahead=3,
    )
    expected = [
        (pos, sum(-5 <= other - pos <= 3 for other in positions))
        for pos in sorted(positions)
    ]
    assert collect_sorted_rows(window_counts) == expected


def test_blockwise_running_totals_match_global_cumulative_sum(spark):
    amounts = random.Random(2).choices(range(9), k=50)
    df = columns(spark, at=range(50), n=amounts)
    totals = windows.with_running_totals(
        df, ["n"], order="at", block=floor(col("at") / 7)
    )
    assert collect_sorted_rows(totals, "at", "n_before") == list(
        enumerate([0, *accumulate(amounts[:-1])])
    )


def test_quantiles_and_mad_match_sorted_list_reference(spark):
    rng = random.Random(3)
    groups = {
        size: sorted(rng.choices(range(-5, 30), k=size)) for size in (1, 2, 10, 101)
    }
    keys, values = zip(
        *((size, value) for size, group in groups.items() for value in group)
    )
    histogram = quantiles.histogram(
        columns(spark, key=keys, x=values), ["key"], col("x")
    )

    actual = quantiles.exact_quantiles(
        histogram, ["key"], {"p50": 50, "p90": 90}, count_as="n"
    )
    assert collect_sorted_rows(actual) == [
        (size, size, median_low(group), group[math.ceil(size * 9 / 10) - 1])
        for size, group in groups.items()
    ]
    assert collect_sorted_rows(
        quantiles.median_and_mad(histogram, ["key"], "n"), "key", "spread"
    ) == [
        (size, median_low(abs(value - median_low(group)) for value in group))
        for size, group in groups.items()
    ]


def test_cut_points_are_exact_for_values_closer_than_bucket_width(spark):
    close_values = [1 + step * 1e-13 for step in range(40)]
    values = sorted([5e-324, 1e-323, *close_values, 1.00001, *[2.0] * 30, 7.0, 199.0])
    histogram = quantiles.histogram(columns(spark, x=values), [], col("x"))
    expected = [values[math.ceil(k * len(values) / 4) - 1] for k in (1, 2, 3)]
    assert quantiles.cut_points(histogram, 4) == expected


def test_approx_median_sorts_nan_last(spark):
    groups = [
        [4.0, 1.0, 3.0, 2.0],
        [math.nan, 3.0, math.nan, 1.0, 2.0],
        [math.nan, math.inf, 1.0],
        [math.nan, 1.0, math.nan],
        [None],
    ]
    keys, values = zip(
        *((key, value) for key, group in enumerate(groups) for value in group)
    )
    medians = (
        columns(spark, key=keys, x=values)
        .groupBy("key")
        .agg(quantiles.approx_median("x"))
    )
    assert [str(median) for _, median in collect_sorted_rows(medians)] == [
        "2.0",
        "3.0",
        "inf",
        "nan",
        "None",
    ]


def test_downsample_duplicates_distributes_large_group_across_partitions(
    spark, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates = columns(
        spark, name=["hot"] * 3000 + [None] * 4, times=[3] * 3000 + [2] * 4
    )
    downsampled = downsample_duplicates(duplicates, "times", rows_per_chunk=30)
    assert collect_sorted_rows(downsampled.groupBy("name").count()) == [
        (None, 2),
        ("hot", 1000),
    ]
    assert max(partition_sizes(downsampled)) < 400


def test_kmeans_splits_clusters_until_there_are_k_or_one_per_point(spark):
    points = columns(spark, x=[0.0, 0.0, 1.0, 10.0], y=[0.0, 0.0, 0.0, -5.0])
    clusters = kmeans.refine_clusters(
        points, ["x", "y"], [(0.0, 0.0), (99.0, 99.0)], k=5, tolerance=1e-9
    )
    assert clusters == [((0, 0), 2), ((1, 0), 1), ((10, -5), 1)]


def test_kmeans_init_is_robust_to_low_weight_outliers(spark):
    outliers = [float(value) for value in range(100, 300)]
    points = columns(
        spark, x=[0.0, 5.0, 10.0, *outliers], trips=[10**9] * 3 + [1] * len(outliers)
    )
    centroids = sorted(
        x for (x,) in kmeans.init_weighted_centres(points, ["x"], 3, "trips")
    )
    assert centroids == pytest.approx([0, 5, 10], abs=0.1)


def test_kmeans_init_can_select_lowest_weight_point(spark):
    points = columns(spark, x=[0.0, 1.0], trips=[10**12, 1])
    assert kmeans.init_weighted_centres(points, ["x"], 3, "trips") == [(0.0,), (1.0,)]


def test_compress_histogram_has_bounded_rank_error(spark):
    frequencies = [1 + 300 * (value % 97 == 0) for value in range(1000)]
    histogram = columns(
        spark, key=[0] * 1000, value=list(range(1000)), frequency=frequencies
    )
    compressed = collect_sorted_rows(
        quantiles.compress_histogram(histogram, ["key"], 50), "value", "frequency"
    )
    assert len(compressed) <= 50 and sum(
        frequency for _, frequency in compressed
    ) == sum(frequencies)
    assert all(
        0 <= bin_count - frequencies[value] <= sum(frequencies) / 50
        for value, bin_count in compressed
    )


def test_kmeans_raises_when_not_converged(spark):
    with pytest.raises(ConvergenceError):
        kmeans.refine_clusters(
            columns(spark, x=[0.0, 1.0]), ["x"], [(9.0,)], 1, tolerance=0.1, max_steps=1
        )
