from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm import queries
from cabstand.llm.decontamination import (
    find_closest_passage,
    count_leaks,
    drop_contaminated,
    find_leaks,
)
from cabstand.llm.recipe import read_table
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_frequencies,
    documents,
    replace_words,
    generate_text,
    stored_rows,
)


def items_frame(spark, rows):
    return documents(spark, rows).drop("item_id").withColumnRenamed("doc_id", "item_id")


def reference_best_match(pattern, text) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = len(pattern), 0
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_symbol != symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        best = min(best, (column[-1], end))
    return best


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_closest_passage(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize(
    ("error_rate", "shard_bytes"), [(0, 10**6), (0.2, 300), (0.5, 10**6)]
)
def test_indexed_search_matches_brute_force(spark, error_rate, shard_bytes):
    rng = random.Random(4)
    items = [rng.choices("abc", k=rng.randint(3, 22)) for _ in range(20)]
    texts = [rng.choices("abc", k=rng.randint(0, 60)) for _ in range(80)]
    matches = (
        (doc_id, item_id, len(item), *reference_best_match(item, text))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    )
    expected = Counter(match for match in matches if match[3] <= error_rate * match[2])
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = items_frame(spark, enumerate(map(" ".join, items)))
    assert (
        expected
        and row_frequencies(find_leaks(docs, benchmark, error_rate, shard_bytes))
        == expected
    )


def test_drops_reformatted_and_edited_leaks_and_keeps_edge_case_rows(spark, no_docs):
    item = generate_text(1, 40) + " été"
    leaks = [
        (10, f"{generate_text(2, 100_000)} {item}", "a"),
        (None, item.upper().replace(" ", " |\n"), None),
        (4, replace_words(item, 8, seed=0), "a"),
    ]
    clean_rows = [*EDGE_CASE_ROWS, (11, replace_words(item, 9, seed=0), "a")]
    docs = documents(spark, leaks + clean_rows)
    items = items_frame(
        spark, [(None, item), (None, item), (1, None), (2, ""), (3, "?!")]
    )
    clean_df = drop_contaminated(docs, items, shard_bytes=400)
    assert clean_df.columns == docs.columns and row_frequencies(
        clean_df, "doc_id", "text", "source"
    ) == Counter(clean_rows)
    matches = row_frequencies(find_leaks(docs, items), "doc_id", "item_id", "distance")
    assert matches == Counter([(10, None, 0), (None, None, 0), (4, None, 8)])
    expected_counts = Counter(
        [(row[0], 1) for row in leaks] + [(row[0], 0) for row in clean_rows]
    )
    assert (
        row_frequencies(count_leaks(docs, items, shard_bytes=400), "doc_id", "n_leaks")
        == expected_counts
    )
    assert (
        find_leaks(no_docs, items).isEmpty()
        and find_leaks(docs, items.limit(0)).isEmpty()
    )


def test_shared_item_prefix_causes_no_false_positives(spark):
    prefix = "which of the following is"
    items = items_frame(
        spark, [(n, f"{prefix} {generate_text(n, 24)}") for n in range(300)]
    )
    text = f"{prefix} " * 400 + generate_text(7, 24)
    assert row_frequencies(find_leaks(documents(spark, [(1, text)]), items)) == {
        (1, 7, 29, 0, 2024): 1
    }


def test_flags_documents_containing_benchmark_items(spark, library):
    items = [text for (text,) in stored_rows(library, "benchmark", "text")]
    docs = stored_rows(library, "documents", "doc_id", "text")
    expected = Counter(
        (doc_id, any(item in text for item in items)) for doc_id, text in docs
    )
    assert (
        row_frequencies(
            queries.benchmark_leaks(spark, library), "doc_id", "contaminated"
        )
        == expected
    )

    tables = (read_table(spark, library, name) for name in ("documents", "benchmark"))
    assert "Exchange" not in get_physical_plan(drop_contaminated(*tables))
