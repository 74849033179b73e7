"""Join a large table to a lookup table, using a broadcast join if it fits and salting otherwise."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from cabstand.functions.logic import all_of
from cabstand.scratch import cached, materialize

# A stream's keys cannot be counted in advance, so every key gets this many salt buckets.
STREAM_SALT_BUCKETS = 16


def can_broadcast(df: DataFrame) -> bool:
    """Whether the frame's size is known to be within `spark.sql.autoBroadcastJoinThreshold`."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return size_bytes <= threshold


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left equi-join, appending the non-key columns of `lookup` to `rows`.

    A lookup within the broadcast threshold is broadcast to avoid shuffling `rows`. Otherwise this
    falls back to `salted_join`, which documents `spread_by` and `key_counts`.
    """
    if can_broadcast(lookup):
        return _join(rows, broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how, spread_by, key_counts)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join like `lookup_join`, but salt skewed keys instead of broadcasting the lookup.

    Each skewed key gets salt buckets in proportion to its share of the rows, and only lookup rows
    for skewed keys are replicated. The salt is derived from the input partition ID, which spreads
    even identical rows, and from the `spread_by` columns. Both are stable across task retries.

    Detecting skew evaluates `rows` one extra time. Pass `key_counts` if there is a cheaper source
    for the `count` of each key, such as the scan upstream of a chain of joins.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    if rows.isStreaming:
        rows, lookup = (
            df.withColumn("_salts", lit(STREAM_SALT_BUCKETS)) for df in (rows, lookup)
        )
    else:
        skewed_keys_df = broadcast(find_skewed_keys(rows, keys, key_counts))
        rows, lookup = (
            null_safe_join(df, skewed_keys_df, keys, "left") for df in (rows, lookup)
        )
    num_salts = coalesce("_salts", lit(1))
    salt_hash = F.hash(*keys, *spread_by).cast("long") + spark_partition_id()
    rows = rows.withColumn("_salt", pmod(salt_hash, num_salts))
    lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    joined_df = _join(
        rows.drop("_salts"), lookup.drop("_salts").hint("merge"), [*keys, "_salt"], how
    )
    return joined_df.drop("_salt")


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], key_counts: DataFrame | None = None
) -> DataFrame:
    """Return keys larger than a quarter of a shuffle partition, with their salt count in `_salts`.

    Regardless of data volume, there are fewer than four such keys per shuffle partition.
    """
    num_buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        rows.groupBy(*keys).count()
        if key_counts is None
        else key_counts.select(*keys, "count")
    )
    with cached(key_counts):
        total_rows = key_counts.agg(F.sum("count")).first()[0] or 1
        num_salts = ceil(col("count") / total_rows * num_buckets).cast("int")
        return materialize(
            key_counts.select(*keys, num_salts.alias("_salts")).filter(
                col("_salts") > 1
            )
        )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe inner, left, semi or anti join, keeping the join keys from `left`."""
    return _join(left, right, keys, how, null_safe=True)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    key_mapping = {key: f"_right_{key}" for key in keys}
    joined_df = left.join(
        right.withColumnsRenamed(key_mapping),
        _join_condition(key_mapping, null_safe),
        how,
    )
    return joined_df.drop(*key_mapping.values())


def _join_condition(key_mapping: Mapping[str, str], null_safe: bool) -> Column:
    return all_of(
        (
            equal_null(left_key, right_key)
            if null_safe
            else col(left_key) == col(right_key)
        )
        for left_key, right_key in key_mapping.items()
    )
