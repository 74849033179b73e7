from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit

from cabstand.llm import queries, recipe
from cabstand.llm.tokens import (
    PrefixCounter,
    count_tokens,
    fit_budget,
    prefix_token_deltas,
    tokens_in_prefix,
)
from tests.comparison import get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, row_frequencies, documents, stored_rows

PARTS = [
    " ",
    " " * 7,
    "▁",
    "\n",
    "\r",
    "\t",
    "a",
    "aaa",
    "in",
    "ter",
    "The",
    "-",
    "=",
    "*",
    ");",
]
PARTS += ["<s>", "</s>", "<unk>", "<0x41>", "12"]
PARTS += ["é", "ст", "漢", "😀", "\U000f0000", "\x00", "\ufffd"]
TEXTS = st.one_of(
    st.text(max_size=30), st.lists(st.sampled_from(PARTS), max_size=25).map("".join)
)


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def length(model):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model)
    return lambda text: len(tokenizer.encode(text or ""))


@pytest.fixture(scope="module")
def counter(model) -> PrefixCounter:
    return PrefixCounter(Path(model).read_bytes())


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_prefix_token_counts_match_encoding_each_prefix(counter, length, texts):
    for text, deltas in zip(
        texts, counter.steps(pa.array(texts)).to_pylist(), strict=True
    ):
        counts = np.cumsum(np.frombuffer(deltas, np.int8)).tolist()
        assert counts == [length(text[: n + 1]) for n in range(len(text))]


def test_persisted_index_supports_prefix_queries_without_text(
    spark, model, length, tmp_path
):
    text = "Internationalisation of the 😀 understanding"
    counts = [length(text[:n]) for n in range(len(text) + 1)]
    assert counts != sorted(counts)
    index = documents(spark, [(1, text)]).select(
        prefix_token_deltas("text", model).alias("steps")
    )
    index.write.parquet(str(tmp_path / "index"))

    limits = explode(lit([None, *range(-1, len(text) + 3)]))
    loaded_index = spark.read.parquet(str(tmp_path / "index")).withColumn("n", limits)
    results = loaded_index.select(
        "n", tokens_in_prefix("steps", "n"), fit_budget("steps", "n")
    )
    for n, num_tokens, budget_fit in results.collect():
        n = 999 if n is None else max(n, 0)
        max_chars = max(
            num_chars for num_chars, count in enumerate(counts) if count <= n
        )
        assert num_tokens == length(text[:n]) and budget_fit == (
            counts[-1],
            max_chars,
            counts[max_chars],
        )


def test_counts_tokens_and_truncates_to_limit(spark, library, length):
    texts = dict(stored_rows(library, "documents", "doc_id", "text"))
    results = queries.token_counts(spark, library).collect()
    assert len(results) == len(texts) and any(row.over_limit for row in results)
    for row in results:
        text = texts[row.doc_id]
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), length(text))
        assert row.over_limit == (row.n_tokens > 4096) == (row.fit_chars < len(text))
        assert (
            not row.over_limit
            or length(text[: row.fit_chars]) == row.fit_tokens <= 4096
        )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, model, length):
    expected = Counter(
        (doc_id, len((text or "").encode()), length(text))
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert (
        row_frequencies(
            count_tokens(odd_docs, model, 5), "doc_id", "n_bytes", "n_tokens"
        )
        == expected
    )
    assert count_tokens(no_docs, model, 5).collect() == []


def test_constant_budget_uses_fewer_python_eval_nodes(spark, library, model):
    docs = recipe.read_table(spark, library, "documents")
    deltas = prefix_token_deltas("text", model)
    constant_df, per_row_df = (
        docs.select("doc_id", fit_budget(deltas, budget)) for budget in (100, lit(100))
    )
    assert get_physical_plan(constant_df).count("ArrowEvalPython") < get_physical_plan(
        per_row_df
    ).count("ArrowEvalPython")
    assert row_frequencies(constant_df) == row_frequencies(per_row_df)
