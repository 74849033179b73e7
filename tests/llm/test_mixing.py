from __future__ import annotations

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit, when

from cabstand.errors import SettingsError
from cabstand.llm import queries
from cabstand.llm.mixing import Mixer, assign_cyclic_weights
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_frequencies,
    documents,
    split_on_whitespace,
    stored_rows,
    write_documents,
)


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, capping sources at twice their size and redistributing the excess."""
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_each_source_is_within_half_a_document_of_target(spark, library, tmp_path):
    rows = stored_rows(library, "documents", "doc_id", "text", "source")
    rows += [row for row in EDGE_CASE_ROWS if row[0] != 8] + [(99, None, "wordless")]
    sizes = defaultdict(list)
    for _, text, source in rows:
        sizes[source].append(len(split_on_whitespace(text)))
    totals = {source: sum(word_counts) for source, word_counts in sizes.items()}
    weights = dict(zip([*sorted(sizes.keys() - {None}), None], cycle([3, 1, 2])))
    targets = reference_targets(totals, weights, 1.5)

    decisions = queries.source_mix(spark, write_documents(tmp_path, rows))
    assert "Sort" not in get_physical_plan(
        decisions
    ) and "Python" not in get_physical_plan(decisions)
    decision_rows = decisions.collect()
    sampled_words = Counter()
    assert Counter(row[:2] for row in decision_rows) == Counter(
        (doc_id, len(split_on_whitespace(text))) for doc_id, text, _ in rows
    )
    for row in decision_rows:
        assert row.source_size == totals[row.source] and 0 <= row.copies <= 2
        assert row.target == pytest.approx(targets[row.source])
        sampled_words[row.source] += row.taken
    for source, target in targets.items():
        assert abs(sampled_words[source] - target) <= max(sizes[source]) / 2 + 1e-6


def test_boundary_bucket_refinement_is_exact_and_samples_nest_across_budgets(
    spark, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    source = when(col("id") % 4 == 0, "small").alias("source")
    docs = spark.range(40_000).select(
        col("id").alias("doc_id"), lit("w").alias("text"), source
    )
    weights = spark.createDataFrame(
        [("small", 1.0), (None, 1.0)], "source string, weight double"
    )
    mixer = Mixer(docs, weights, budgets=[0.1, 1.25], max_passes=2)
    small_mix, large_mix = (
        mixer.decisions(budget).toPandas().set_index("doc_id") for budget in (0.1, 1.25)
    )
    assert small_mix.groupby("source", dropna=False).taken.sum().tolist() == [
        2000,
        2000,
    ]
    assert large_mix.groupby("source", dropna=False).taken.sum().tolist() == [
        20_000,
        30_000,
    ]
    assert (large_mix.copies - small_mix.copies).min() >= 0
    with pytest.raises(SettingsError, match="planned for"):
        mixer.documents(0.5)


def test_upsamples_complete_rows_and_excludes_sources_without_positive_weight(
    spark, odd_docs
):
    weight_rows = [
        ("a", 1.0),
        ("a", 1.0),
        (None, 1.0),
        ("b", -1.0),
        ("É", None),
        ("", float("nan")),
    ]
    weights = spark.createDataFrame(weight_rows, "source string, weight double")
    docs = odd_docs.withColumn("epoch", lit("extra"))
    mixed_df = Mixer(docs, weights, budgets=[9], max_passes=2).documents(9)
    assert mixed_df.columns == docs.columns
    expected = Counter(
        (*row, n) for row in EDGE_CASE_ROWS if row[2] in ("a", None) for n in (0, 1)
    )
    assert row_frequencies(mixed_df, "doc_id", "text", "source", "epoch") == expected


def test_assigns_cyclic_weights_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sources = sorted(f"s{n}" for n in range(100))
    weights = assign_cyclic_weights(
        documents(spark, [(1, "", source) for source in sources]), [3, 1, 2]
    )
    assert collect_sorted_rows(weights) == list(zip(sources, cycle([3, 1, 2])))


def test_empty_input_returns_no_rows(no_docs):
    mixer = Mixer(no_docs, assign_cyclic_weights(no_docs, [1]))
    assert mixer.decisions(1).collect() == mixer.documents(1).collect() == []
