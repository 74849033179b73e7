from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cabstand.llm import shingles
from cabstand.llm.components import connected_components
from cabstand.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from cabstand.llm.shingles import (
    SparseVectors,
    fit_idf_weights,
    compute_weighted_minhash,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    row_frequencies,
    documents,
    replace_words,
    ascii_lower,
    generate_text,
    split_on_whitespace,
)


def tf_idf(texts: list[str], floor_share: float) -> list[dict]:
    doc_shingles = (
        [tuple(w[n : n + 5]) for n in range(max(len(w) - 4, 1))]
        for w in map(words_of, texts)
    )
    term_freqs = list(map(Counter, doc_shingles))
    doc_freqs = Counter(shingle for counts in term_freqs for shingle in counts)
    freq_floor = max(1, floor_share * len(texts) + doc_freqs.total() / 1e6)
    idf = {
        shingle: 1 + math.log(len(texts) / max(freq, freq_floor))
        for shingle, freq in doc_freqs.items()
    }
    return [
        {shingle: tf * idf[shingle] for shingle, tf in counts.items()}
        for counts in term_freqs
    ]


def words_of(text: str) -> list[str]:
    return split_on_whitespace(ascii_lower(text))


def jaccard(left: dict, right: dict) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)


def reference_components(nodes, edges, label_fn=min) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: label_fn(component) for node, component in components.items()}


@pytest.mark.parametrize("choices", [[1], [1, 1, 0.3, 2], [0.05, 0.9, 1, 1.1, 40]])
def test_minhash_collision_rate_approximates_weighted_jaccard(choices):
    rng = np.random.default_rng(5)
    keys = rng.integers(2**64, size=60, dtype=np.uint64)
    left, right = (
        dict(zip(subset, rng.choice(choices, 50))) for subset in (keys[:50], keys[10:])
    )
    weights = np.array([*left.values(), *right.values()], float)
    vectors = SparseVectors(np.repeat([0, 1], 50), np.array([*left, *right]), weights)
    signatures = compute_weighted_minhash(vectors, 6000)
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        jaccard(left, right), abs=0.025
    )


def test_frequent_shingle_counts_are_exact_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_COUNTED_AT_ONCE", 1)
    rng = random.Random(6)
    texts = [
        f"{generate_text(int(rng.paretovariate(0.6)), 12)} {generate_text(-n, 9)}"
        for n in range(400)
    ]
    idf_weights = fit_idf_weights(
        documents(spark, enumerate(texts), partitions=5), 5, 0.05
    )
    vectors = idf_weights.vectors(pa.array(texts))
    expected = [sum(vector.values()) for vector in tf_idf(texts, 0.05)]
    ratios = np.bincount(vectors.owners, vectors.weights) / expected
    assert 8 <= len(idf_weights.idf) <= 80 and np.allclose(ratios, ratios[0])


def test_connected_components_of_chain_and_star_graphs(spark):
    nodes = random.Random(7).sample(range(1000), 200)
    edges = [
        *zip(nodes[:59], nodes[1:60]),
        *((max(nodes[60:]), node) for node in nodes[60:]),
    ]
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = reference_components(nodes, edges)
    assert collect_sorted_rows(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_clusters_spanning_multiple_blocks_match_brute_force(spark):
    variants = [replace_words(generate_text(0), 1 + n % 5, seed=n) for n in range(120)]
    chain = [generate_text(1)]
    for n in range(15):
        chain.append(replace_words(chain[-1], 2, seed=1000 + n))
    edited_variants = [
        replace_words(text, 1, seed=2000 + n) for n, text in enumerate(variants[4::10])
    ]
    same_footer = [
        f"{generate_text(100 + n, 40)} {generate_text(2)}" for n in range(40)
    ]
    texts = [
        *variants,
        *chain,
        *edited_variants,
        *same_footer,
        *[generate_text(3)] * 90,
        generate_text(3).upper(),
    ]
    vectors = tf_idf(texts, 0.2)
    pairs = combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if jaccard(vectors[a], vectors[b]) >= 0.8]
    cluster_ids = reference_components(range(len(texts)), edges, max)
    sizes = Counter(cluster_ids.values())
    assert {1, 2, 16, 91} < set(sizes.values())

    config = SimilarityConfig(floor_share=0.2, block_bytes=15_000)
    actual = group_near_duplicates(documents(spark, enumerate(texts)), config)
    assert collect_sorted_rows(actual, "doc_id", "class_id", "class_size", "kept") == [
        (doc_id, cluster_id, sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in cluster_ids.items()
    ]


def test_keeps_one_complete_row_per_edge_case_cluster(spark, odd_docs):
    long_near_duplicate = documents(
        spark, [(10, replace_words(generate_text(8, 220_000), 1000, seed=0))]
    )
    deduped_df = drop_near_duplicates(odd_docs.union(long_near_duplicate))
    assert deduped_df.columns == odd_docs.columns
    expected = [3, None, 4, 5, 5, 6, 7, 9, 10, -(2**63), 2**63 - 1]
    assert row_frequencies(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id in expected
    )


def test_empty_input_returns_no_rows(no_docs):
    assert group_near_duplicates(no_docs).collect() == []
