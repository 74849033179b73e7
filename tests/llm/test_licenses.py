from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cabstand.errors import SettingsError
from cabstand.llm import queries
from cabstand.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_frequencies,
    documents,
    ascii_lower,
    stored_rows,
    write_documents,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def phrase_summary(doc_id, text) -> tuple:
    words = split_words(text)
    matches = [
        (offset, label)
        for label, phrase in PHRASES
        for offset, word in enumerate(words)
        if phrase.startswith(word)
        and words[offset : offset + phrase.count(" ") + 1] == phrase.split()
    ]
    offsets = [offset for offset, _ in matches]
    labels = sorted({label for _, label in matches})
    offset_bounds = min(offsets, default=None), max(offsets, default=None)
    return doc_id, len(words), len(matches), *offset_bounds, ",".join(labels)


def test_matches_phrases_on_consecutive_words(spark, library, tmp_path):
    phrase_edge_cases = [
        (-1, "CC-BY, cc\n\nby; MIT_License"),
        (-2, "a permit license cc"),
        (-3, "by é"),
    ]
    rows = (
        stored_rows(library, "documents", "doc_id", "text")
        + phrase_edge_cases
        + EDGE_CASE_ROWS
    )
    results = queries.license_scan(spark, write_documents(tmp_path, rows)).collect()
    assert Counter(row[:6] for row in results) == Counter(
        phrase_summary(*row[:2]) for row in rows
    )
    for row in results:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score >= 0.8 if row.n_notices else row.score == 0
    assert {"proprietary", "cc-by,cc-by-nc"} <= {row.labels for row in results}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_filtered_template_search_matches_brute_force(spark, threshold):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(25)]

    def sample_words(max_words: int) -> list[str]:
        return rng.choices(vocabulary, range(25, 0, -1), k=rng.randint(1, max_words))

    templates = [set(sample_words(12)) for _ in range(15)]
    texts = [[sample_words(30) for _ in range(4)] for _ in range(60)]
    expected = {
        (
            doc_id,
            sum(map(len, blocks[:block_index])),
            template_id,
            len(template & set(block)) / len(template),
        )
        for doc_id, blocks in enumerate(texts)
        for block_index, block in enumerate(blocks)
        for template_id, template in enumerate(templates)
        if len(template & set(block)) / len(template) >= threshold
    }
    docs = documents(
        spark, enumerate(".\n".join(map(" ".join, blocks)) for blocks in texts)
    )
    results = scan_licenses(
        docs, [("t", " ".join(words)) for words in templates], (), threshold
    )
    assert expected and expected == {
        (row.doc_id, notice.first_word, notice.template, notice.containment)
        for row in results.collect()
        for notice in row.notices
    }


def test_matches_line_wrapped_notice_but_not_words_in_separate_blocks(spark):
    notice = (
        dict(TEMPLATES)["bsd"]
        .replace("binary ", "object\r\n* ")
        .replace("that ", "that\n* ")
    )
    scattered_text = "All is well.\r\nRights vary\r\n\r\nSeats are reserved"
    results = scan_licenses(
        documents(spark, [(1, f"Intro.\n{notice}:\n\nMore"), (2, scattered_text)])
    )
    actual = {row.doc_id: [n[:3] for n in row.notices] for row in results.collect()}
    assert actual == {1: [(1, 22, "bsd")], 2: []}


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    expected = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert row_frequencies(scan_licenses(odd_docs), "doc_id", "n_words") == expected
    assert scan_licenses(no_docs).collect() == []


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"templates": [("none", " -- ")]}]
)
def test_rejects_settings_that_match_everything(no_docs, settings):
    with pytest.raises(SettingsError):
        scan_licenses(no_docs, **settings)
