from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from cabstand.llm import queries
from cabstand.llm.language import LanguageModel, TrainingConfig
from cabstand.llm.log_bilinear import LogBilinear
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    split_on_whitespace,
    stored_rows,
)


def tokenize(text: str | None) -> list[str | None]:
    return [*split_on_whitespace(ascii_lower(text)), None]


def reference_scores(rows, training_texts) -> list[tuple]:
    counts = Counter(token for text in training_texts for token in tokenize(text))
    total, expected = counts.total(), []
    for doc_id, text, *_ in rows:
        frequencies = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        expected.append(
            (
                doc_id or 0,
                len(frequencies),
                sum(map(bool, frequencies)),
                total,
                base_score,
            )
        )
    return sorted(expected)


def extract_count_fields(scores) -> list[tuple]:
    return sorted(
        (row.doc_id or 0, row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in scores
    )


def test_next_token_probabilities_sum_to_one():
    rng = np.random.default_rng(10)
    network = LogBilinear.untrained(
        rng.dirichlet(np.ones(30)), context=2, width=8, seed=0
    )
    network.table[:] = rng.normal(size=network.table.shape)
    for context in ([30, 30], [3, 29]):
        log_probs = network.log_probabilities(np.tile(context, (30, 1)), np.arange(30))
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_contexts_do_not_cross_document_boundaries():
    network = LogBilinear.untrained(np.full(9, 1 / 9), context=2, width=4, seed=0)
    contexts = network.contexts(np.array([1, 2, 3, 4]), np.array([3, 1]))
    assert contexts.tolist() == [[9, 9], [1, 9], [2, 1], [9, 9]]


def test_network_outperforms_unigram_baseline_on_held_out_texts(spark, library):
    rows = stored_rows(library, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    scores = queries.language_scores(spark, library).collect()
    training_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    assert np.allclose(
        extract_count_fields(scores), reference_scores(rows, training_texts), rtol=1e-10
    )
    assert {row.doc_id for row in scores if row.held_out} == held_out_ids
    gain = sum(row.score - row.base_score for row in scores if row.held_out)
    assert gain > 0.1 * sum(row.n_tokens for row in scores if row.held_out)


def test_learns_word_order_and_splits_rare_word_probability_by_frequency(spark):
    words = "one two three four five six seven eight".split()
    rows = [(n, " ".join(words[n % 8 :] + words * 40)) for n in range(600)]
    rows.append((600, "rare rare rare rarer rarest"))
    config = TrainingConfig(symbols=10, head_words=10, phases=2)
    model = LanguageModel.fit(documents(spark, rows), config)
    eval_texts = [" ".join(words), " ".join(reversed(words)), "rare", "rarer", "unseen"]
    scores = model.score(documents(spark, enumerate(eval_texts))).collect()
    forward, backward, rare, rarer, unseen = (row.score for row in sorted(scores))
    assert forward > backward + 8
    assert (10 ** (rare - unseen), 10 ** (rarer - unseen)) == pytest.approx(
        (4, 2), rel=1e-3
    )


def test_edge_case_counts_are_exact_with_small_head_vocabulary(odd_docs):
    model = LanguageModel.fit(
        odd_docs, TrainingConfig(symbols=20, head_words=50, phases=1)
    )
    scores = model.score(odd_docs).collect()
    expected = reference_scores(EDGE_CASE_ROWS, [text for _, text, _ in EDGE_CASE_ROWS])
    assert len(model.head.words) <= 50
    assert np.allclose(extract_count_fields(scores), expected, rtol=1e-10)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_model_fit_on_empty_input_has_no_known_tokens(spark, no_docs):
    model = LanguageModel.fit(no_docs, TrainingConfig(phases=1))
    assert model.score(no_docs).collect() == []
    assert model.score(documents(spark, [(1, "two words")])).first() == (
        1,
        3,
        0,
        0,
        0.0,
        0.0,
    )
