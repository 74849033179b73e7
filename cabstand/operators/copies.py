"""Operators for duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, explode, least, lit, sequence

from cabstand.schema import quoted


def downsample_duplicates(
    df: DataFrame, factor_col: str, rows_per_chunk: int = 10_000
) -> DataFrame:
    """Keep ceil(n / factor) of each group of n identical rows, with the factor from `factor_col`.

    Duplicates are counted rather than collected, then regenerated in chunks that are
    repartitioned across the cluster, so one very large group does not end up in a single task.
    """
    columns = [quoted(name) for name in df.columns]
    target_count = col("_kept")
    chunk_starts = sequence(lit(0), target_count - 1, lit(rows_per_chunk))
    chunk_size = least(target_count - col("_start"), lit(rows_per_chunk))
    return (
        df.groupBy(*columns)
        .agg(ceil(count("*") / col(factor_col)).alias("_kept"))
        .withColumn("_start", explode(chunk_starts))
        .repartition(*columns, "_start")
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .select(*columns)
    )
