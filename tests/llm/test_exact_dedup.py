from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, unhex

from cabstand.definitions import load_definition
from cabstand.llm import exact_dedup, queries
from cabstand.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    find_duplicates,
    group_duplicates,
)
from cabstand.llm.fuse import FuseFilter
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_frequencies,
    documents,
    ascii_lower,
    stored_rows,
    write_documents,
)


def brute_force_dedup(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[ascii_lower(text)].append(doc_id)
    expected = []
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        ]
    return expected


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 30, 1000, 11_500, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(
        2**64, size=size + 300_000, dtype=np.uint64
    )
    fuse_filter = FuseFilter.build(np.tile(keys[:size], 2))
    assert fuse_filter.may_contain(keys[:size]).all()
    assert fuse_filter.may_contain(keys[size:]).sum() < 20
    assert fuse_filter.cells.nbytes <= 2.4 * size + 5000


def test_groups_duplicates_ignoring_ascii_case(
    spark, library, tmp_path, setting, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_BUCKET", 100)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    hot_key_rows = [(5000 + n, "Same old" if n % 2 else "SAME OLD") for n in range(500)]
    rows = (
        stored_rows(library, "documents", "doc_id", "text")
        + hot_key_rows
        + EDGE_CASE_ROWS
    )
    actual = queries.exact_copies(spark, write_documents(tmp_path, rows))
    assert row_frequencies(actual) == Counter(brute_force_dedup(rows))
    with duckdb.connect() as connection:
        connection.read_parquet(str(tmp_path / "documents.parquet")).create_view(
            "documents"
        )
        assert_same_rows(
            actual, connection.sql(load_definition("llm/exact_copies")).to_arrow_table()
        )


def test_hash_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "text_digest", lambda text: lit(b"collision"))
    rows = [(1, "one"), (2, "ONE"), (3, "two"), (3, "three"), (4, "two ")]
    actual = row_frequencies(
        group_duplicates(documents(spark, rows), 3),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    assert actual == Counter(row[:4] for row in brute_force_dedup(rows))


def test_hash_collision_does_not_affect_other_groups(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "text_digest", lambda text: unhex(F.hex(length(text)))
    )
    rows = [
        (1, "one"),
        (2, "ONE"),
        (3, "two"),
        (3, "two"),
        (4, "three"),
        (5, "Three"),
        (6, "four"),
    ]
    rows += [(5, "Three"), (None, "two"), (None, None), (7, "")]
    actual = row_frequencies(
        group_duplicates(documents(spark, rows)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    assert actual == Counter(row[:4] for row in brute_force_dedup(rows))


def test_deduplicates_batch_against_existing_snapshots(
    spark, no_docs, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_BUCKET", 100)
    existing_docs = documents(spark, [(n, f"text {n}") for n in range(300)])
    Snapshot.seal(existing_docs, str(tmp_path / "old"), keys_per_bucket=50)
    snapshot = Snapshot.open(existing_docs, str(tmp_path / "old"))
    assert snapshot.filters.count() == 6

    batch = documents(
        spark, [(901, "TEXT 7"), (902, "text 7"), (8, "text 8"), (1, "x"), (2, "X")]
    )
    actual = find_duplicates(
        batch, [snapshot, Snapshot.seal(no_docs, str(tmp_path / "empty"))]
    )
    assert collect_sorted_rows(actual, "doc_id", "keep_id", "group_size", "kept") == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (8, 8, 2, False),
        (901, 7, 3, False),
        (902, 7, 3, False),
    ]
    unseen_digests = spark.range(3000).select(
        col("id").cast("string").cast("binary").alias("digest")
    )
    assert (
        300
        <= snapshot.screen(
            unseen_digests.union(snapshot.entries.select("digest"))
        ).count()
        < 303
    )


def test_keeps_one_complete_row_per_edge_case_text(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    texts = [
        (row.doc_id, ascii_lower(row.text).encode()) for row in deduped_df.collect()
    ]
    actual = Counter((doc_id, sha256(text).hexdigest()) for doc_id, text in texts)
    assert actual == Counter(
        (row[0], row[4]) for row in brute_force_dedup(EDGE_CASE_ROWS) if row[3]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_exact_duplicates(no_docs).collect() == []
