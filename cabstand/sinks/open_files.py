"""Partitioned writes that use concurrent output writers, one per partition, instead of sorting.

By default, Spark first sorts each task's rows by the partition columns. With compressed input,
the sort needs over ten times the input size in memory, or it spills to disk.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Each open file needs buffers, so at this many partitions a task sorts its remaining rows instead.
MAX_OPEN_FILES = 16

_ACTIVE_CONTEXTS_SETTING = "cabstand.unsortedWrites.openBlocks"
_lock = threading.Lock()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers until the session's last context exits, across all threads.

    If the session already configures its own writer limit, it is left unchanged.
    """
    _update_context_count(spark, 1)
    try:
        yield
    finally:
        _update_context_count(spark, -1)


def repartition_for_write(
    df: DataFrame, partition_col: str, num_partitions: int
) -> DataFrame:
    """Rebalance `df` by `partition_col` if any write task would reach the open file limit.

    `num_partitions` is the number of output partitions, one per value of `partition_col`. A task
    that reaches the limit would sort its whole input split. Rebalancing bounds each writer's input
    to the advisory shuffle partition size. If no task reaches the limit, `df` is returned as is.
    """
    if num_partitions < MAX_OPEN_FILES:
        return df
    task_values_df = df.select(
        spark_partition_id().alias("_task"), partition_col
    ).distinct()
    at_limit_df = (
        task_values_df.groupBy("_task").count().filter(col("count") >= MAX_OPEN_FILES)
    )
    return df if at_limit_df.isEmpty() else df.hint("rebalance", partition_col)


def _update_context_count(spark: SparkSession, delta: int) -> None:
    with _lock:
        active_contexts = int(spark.conf.get(_ACTIVE_CONTEXTS_SETTING, "0"))
        if not active_contexts and int(spark.conf.get(OPEN_FILES_SETTING)):
            return
        if active_contexts + delta > 0:
            spark.conf.set(_ACTIVE_CONTEXTS_SETTING, active_contexts + delta)
            spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
        else:
            spark.conf.unset(_ACTIVE_CONTEXTS_SETTING)
            spark.conf.unset(OPEN_FILES_SETTING)
