"""DataFrame utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from cabstand.files import literal_pattern
from cabstand.llm.text import lists_as_rows, or_empty, rows_as_lists
from cabstand.operators.joins import null_safe_join
from cabstand.scratch import materialize, scratch_path, scratch_space

# Ids may be null or duplicated, so the join key combines the id with a hash of the text.
DOCUMENT_KEY = ("doc_id", "text_key")

# Maximum Bloom filter size in 64-bit cells, regardless of the number of keys.
_MAX_SCREEN_CELLS = 1 << 21
_KEYS_PER_CELL = _BITS_PER_KEY = 4


def document_key(id_column: str, text_column: str) -> list[Column]:
    return [
        col(id_column).alias("doc_id"),
        xxhash64(or_empty(text_column)).alias("text_key"),
    ]


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique `row` id and materialize the result so ids stay stable across task retries."""
    return materialize(df.withColumn("row", monotonically_increasing_id()))


def materialize_with_cleanup(
    spark: SparkSession, work: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `work` and clean up the intermediate tables it created."""
    path = scratch_path(spark, "result")
    with scratch_space():
        result = work()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(literal_pattern(path))


def bloom_join(
    rows: DataFrame,
    lookup: DataFrame,
    how: str = "inner",
    keys: Sequence[str] = DOCUMENT_KEY,
) -> DataFrame:
    """Join `rows` to a materialized table, prefiltering with a Bloom filter to reduce shuffle."""
    return null_safe_join(
        apply_bloom_filter(rows, lookup, True, keys), lookup, keys, how
    )


def apply_bloom_filter(
    rows: DataFrame,
    lookup: DataFrame,
    passing: bool,
    keys: Sequence[str] = DOCUMENT_KEY,
) -> DataFrame:
    """Return rows that pass a Bloom filter of the `lookup` keys, or fail it if `passing` is false.

    There are no false negatives. Beyond tens of millions of keys the filter saturates and the
    false positive rate rises, which increases the shuffle size but does not affect correctness.
    """
    n_cells = min(lookup.count() // _KEYS_PER_CELL + 1, _MAX_SCREEN_CELLS)
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    positions = (
        pmod(shiftright(key_hash, 6 * n), 64).cast("int") for n in range(_BITS_PER_KEY)
    )
    bits = (call_function("shiftleft", one, position) for position in positions)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    cell = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), n_cells).alias("cell")
    bloom_filter = lookup.groupBy(cell).agg(bit_or(mask).alias("bits"))
    probed = rows.select("*", cell).join(broadcast(bloom_filter), "cell", "left")
    may_match = col("bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match if passing else ~may_match).select(*rows.columns)


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Filter `docs` using `decisions`, which has the document key and a `kept` flag for each row.

    Rows with the same id and text are duplicates of one document. If that document is kept, a
    single row is retained, chosen by a hash of all columns.
    """
    keyed = docs.select(
        *document_key(id_column, text_column), struct("*").alias("document")
    )
    dropped = materialize(
        decisions.filter(~col("kept")).select(*DOCUMENT_KEY).distinct()
    )
    kept = apply_bloom_filter(keyed, dropped, passing=False).union(
        bloom_join(keyed, dropped, "anti")
    )
    duplicate_keys = null_safe_join(
        decisions.filter("kept"), dropped, DOCUMENT_KEY, "semi"
    )
    duplicate_keys = materialize(duplicate_keys.select(*DOCUMENT_KEY))
    if not duplicate_keys.isEmpty():
        survivor = min_by("document", xxhash64(to_json("document"))).alias("document")
        kept = kept.union(
            bloom_join(keyed, duplicate_keys, "semi")
            .groupBy(*DOCUMENT_KEY)
            .agg(survivor)
        )
    return kept.select("document.*")


def sum_over_partitions(
    df: DataFrame,
    compute_matrix: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, int],
    strips: int = 64,
) -> np.ndarray:
    """Sum the matrices that `compute_matrix` returns for each partition's record batches.

    Each matrix is split into `strips` chunks that are summed on the executors, so the driver
    collects only one matrix regardless of the number of partitions.
    """
    n_cells = shape[0] * shape[1]
    width = -(-n_cells // strips)

    def to_batches(matrix):
        nonzero = np.flatnonzero(matrix.any(axis=1))
        if len(nonzero):
            yield pa.record_batch(
                {"strip": nonzero, "cells": rows_as_lists(matrix[nonzero])}
            )

    def sum_batches(batches):
        total = np.zeros((strips, width))
        for batch in filter(len, batches):
            for strip, values in zip(
                batch["strip"].to_numpy(), lists_as_rows(batch["cells"])
            ):
                total[strip] += values
        return total

    def compute_partial(batches):
        flat = compute_matrix(batches).astype(np.float64).ravel()
        return to_batches(
            np.pad(flat, (0, strips * width - n_cells)).reshape(strips, width)
        )

    schema = "strip long, cells array<double>"
    partials = df.mapInArrow(compute_partial, schema).repartition("strip")
    sums = partials.mapInArrow(lambda batches: to_batches(sum_batches(batches)), schema)
    return sum_batches(sums.toArrow().to_batches()).ravel()[:n_cells].reshape(shape)
