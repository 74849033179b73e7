"""Mix sources to target weights using deterministic hash-based sampling.

Each source's target is met by zero or more full passes, plus the documents whose hash is below a
per-source threshold. The threshold comes from a histogram of word counts by hash bucket, refining
only the bucket that contains the budget cutoff, so documents are never sorted. Hashes are stable,
so reruns are reproducible and the mix for a smaller budget is a subset of that for a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cabstand.errors import SettingsError
from cabstand.llm.frames import with_row_id
from cabstand.llm.text import or_empty
from cabstand.operators.joins import lookup_join, null_safe_join
from cabstand.scratch import materialize

_HASH_BITS, _BUCKET_BITS = 60, 12


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], column: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in sorted order with nulls last."""
    sources = docs.select(col(column).alias("source")).distinct()
    sorted_df = sources.orderBy(col("source").asc_nulls_last())
    sorted_df = with_row_id(sorted_df.withColumn("part", spark_partition_id()))
    stats = sorted(sorted_df.groupBy("part").agg(F.min("row"), count("*")).collect())
    shifts = [0] * (stats[-1][0] + 1 if stats else 1)
    for (part_id, first_row, _), offset in zip(
        stats, accumulate((s[2] for s in stats), initial=0)
    ):
        shifts[part_id] = (offset - first_row) % len(cycle)
    cycle_idx = (col("row") + lit(shifts)[col("part")]) % len(cycle)
    weights = lit([float(weight) for weight in cycle])
    return sorted_df.select("source", weights[cycle_idx.cast("int")].alias("weight"))


class Mixer:
    """Builds weighted mixes of a corpus for the given `budgets`, each a multiple of its size.

    Document size is the whitespace-delimited word count, or 0 for null text. `weights` has `source`
    and `weight` columns. Null is a valid source, weights of duplicate sources are summed, and
    sources without a positive weight are excluded. Each budget is allocated by weight. Targets are
    capped at `max_passes` times the source size, and the excess is redistributed by weight.

    Each source's sampled size is within half a document of its target. Rows with the same id and
    text share a hash and count as one document for this bound. Empty input returns empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float] = (1.0,),
        max_passes: int = 1,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ) -> None:
        if not budgets or min(budgets) < 0 or max_passes < 1:
            raise SettingsError(
                "a mix needs budgets of at least 0, and at least one pass"
            )
        text = or_empty(text_column)
        doc_hash = shiftrightunsigned(
            xxhash64(lit(seed), id_column, text), 64 - _HASH_BITS
        )
        word_count = regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long")
        self._docs = docs
        self._budgets = sorted({float(budget) for budget in budgets})
        self._placing = col(source_column).alias("source"), doc_hash.alias("draw")
        self._sized = materialize(
            docs.select(
                col(id_column).alias("doc_id"), word_count.alias("size"), *self._placing
            )
        )
        sources = _aggregate_weighted_sources(self._sized, weights)
        targets = [
            _allocate_budget(sources, budget, max_passes) for budget in self._budgets
        ]
        self.plan = _with_thresholds(
            self._sized, reduce(DataFrame.unionByName, targets)
        )

    def decisions(self, budget: float) -> DataFrame:
        """Return the sampling decision for each input row: `doc_id`, `size`, its source's
        `source_size` and `target`, `taken` (words sampled), `source` and the number of `copies`.
        """
        sampled_words = (col("size") * col("copies")).alias("taken")
        return self._with_copies(self._sized, budget).select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def documents(self, budget: float) -> DataFrame:
        """Return one row per sampled copy, adding or overwriting a zero-based `epoch` column."""
        packed = self._docs.select(struct("*").alias("document"), *self._placing)
        sampled_df = self._with_copies(packed, budget).filter(col("copies") > 0)
        epochs = explode(sequence(lit(0), col("copies") - 1))
        with_epoch = col("document").withField("epoch", col("epoch")).alias("document")
        return (
            sampled_df.withColumn("epoch", epochs)
            .select(with_epoch)
            .select("document.*")
        )

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self._budgets:
            raise SettingsError(
                f"the mix was planned for {self._budgets}, not for {budget}"
            )
        joined_df = _join_sources(df, self.plan.filter(col("budget") == budget))
        extra_copy = (col("draw") < col("threshold")).cast("long")
        return joined_df.withColumn("copies", col("passes") + extra_copy)


def _aggregate_weighted_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    totals = valid_weights.groupBy("source").agg(F.sum(weight).alias("weight"))
    return materialize(
        null_safe_join(sizes, totals, ["source"], "left").fillna({"weight": 0.0})
    )


def _allocate_budget(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Allocate by water-filling: raise words per unit weight until uncapped sources meet budget."""
    cap = col("source_size") * float(max_passes)
    weight = col("weight")
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * level > cap
        total, num_capped, capped, free_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not free_weight:
            break
        level = max(level, (budget * total - capped) / free_weight)
        prev_num_capped = num_capped
    target = least(cap, weight * level)
    passes = coalesce(floor(try_divide(target, "source_size")), lit(0))
    return sources.select(
        lit(budget).alias("budget"),
        "source",
        "source_size",
        target.alias("target"),
        passes.alias("passes"),
    )


def _with_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the hash `threshold` that samples each target's remainder after its full passes."""
    keys = ["budget", "source"]
    gap = (col("target") - col("passes") * col("source_size")).alias("rest")
    pending = targets.select(*keys, gap, lit(0).cast("long").alias("bucket")).filter(
        "rest > 0"
    )
    bucket_window = Window.partitionBy(*keys).orderBy("bucket")
    resolved = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucketed_df = doc_sizes.withColumn(
            "bucket", shiftright("draw", shift + _BUCKET_BITS)
        )
        histogram = (
            _join_sources(bucketed_df, pending, "bucket")
            .groupBy(*keys, "rest", shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("lo"),
                F.max("draw").alias("hi"),
            )
        )
        offset = F.sum("words").over(bucket_window) - col("words")
        boundary = materialize(
            histogram.withColumn("rest", col("rest") - offset).filter(
                "rest > 0 AND rest <= words"
            )
        )
        include_boundary = (2 * col("rest") >= col("words")).cast("long")
        threshold = (col("lo") + include_boundary).alias("threshold")
        resolved.append(boundary.filter("lo = hi").select(*keys, threshold))
        pending = boundary.filter("lo < hi").select(*keys, "rest", "bucket")
        if pending.isEmpty():
            break
    thresholds = reduce(DataFrame.unionByName, resolved)
    return materialize(
        null_safe_join(targets, thresholds, keys, "left").fillna({"threshold": 0})
    )


def _join_sources(df: DataFrame, source_df: DataFrame, *keys: str) -> DataFrame:
    """Inner join on `source` (null-safe) and `keys`, salting skewed sources if it must shuffle."""
    source_key = struct("source")
    df = df.withColumn("source_key", source_key)
    source_df = source_df.withColumn("source_key", source_key).drop("source")
    return lookup_join(df, source_df, ["source_key", *keys], spread_by=["draw"])
