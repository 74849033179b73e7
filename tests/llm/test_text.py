from __future__ import annotations

import re
import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import lit

from cabstand.llm import (
    decontamination,
    frames,
    language,
    licenses,
    near_dedup,
    quality,
    tokens,
)
from cabstand.llm.text import (
    ALPHANUMERIC,
    HashLookup,
    Words,
    map_text_slices,
    iter_text_slices,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import row_frequencies, split_on_whitespace

TEXTS = st.lists(st.text("ab \n\x00é😀.", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex_and_respects_document_boundaries(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    assert words.strings().to_pylist() == [
        word for text in texts for word in split_on_whitespace(text)
    ]
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    alphanumeric_words = Words.of(pa.array(texts), ALPHANUMERIC).strings().to_pylist()
    assert alphanumeric_words == re.findall("[abé😀]+", " ".join(texts))


@settings(deadline=None)
@given(TEXTS)
def test_hashes_match_if_and_only_if_words_are_equal(texts):
    words = Words.of(pa.array(texts + texts))
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


def test_slicing_does_not_split_texts():
    texts = ["", "x" * 500, "y", *["z" * 30] * 20]
    chunks = [
        chunk.to_pylist() for chunk in iter_text_slices(pa.array(texts), max_bytes=200)
    ]
    assert sum(chunks, []) == texts and len(chunks) > 5
    assert all(len("".join(chunk[:-1])) <= 200 for chunk in chunks)


def test_hash_lookup_finds_exactly_its_members():
    hashes = np.random.default_rng(0).integers(2**64, size=5000, dtype=np.uint64)
    members = np.sort(hashes[::50])
    query_indices, member_indices = HashLookup(members).find(hashes)
    assert (
        query_indices.tolist() == list(range(0, 5000, 50))
        and (members[member_indices] == hashes[query_indices]).all()
    )
    assert not len(HashLookup(members[:0]).find(hashes)[0])


def test_udf_receives_invalid_utf8_as_replacement_character(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    invalid_utf8 = lit(b"a\xffb").cast("string")
    result_col = map_text_slices(lambda texts: texts, "string", invalid_utf8)
    assert spark.range(1).select(result_col).first()[0] == "a\ufffdb"


def test_matrices_are_summed_over_all_partitions(spark):
    def compute_partition_matrix(batches):
        return np.arange(6).reshape(2, 3) * sum(map(len, batches))

    total = frames.sum_over_partitions(
        spark.range(0, 5, 1, 7), compute_partition_matrix, (2, 3), strips=4
    )
    assert total.tolist() == [[0, 5, 10], [15, 20, 25]]


def test_bloom_filter_prunes_rows_and_join_is_exact_when_saturated(spark, monkeypatch):
    df = spark.range(4000).selectExpr("nullif(id, 0) AS doc_id", "1 AS text_key")
    keys_df = df.filter("doc_id IS NULL OR doc_id % 10 = 0")
    assert 400 <= frames.apply_bloom_filter(df, keys_df, passing=True).count() < 450
    monkeypatch.setattr(frames, "_MAX_SCREEN_CELLS", 1)
    assert row_frequencies(frames.bloom_join(df, keys_df)) == row_frequencies(keys_df)
    assert (
        collect_sorted_rows(frames.apply_bloom_filter(df, keys_df, passing=False)) == []
    )


def test_executor_code_unpickles_without_package_installed():
    executor_objects = [
        decontamination._PieceIndex,
        language._train_partition,
        language._read,
        language.HeadVocabulary,
        language.LogBilinear,
        licenses._read,
        near_dedup._Verifier,
        near_dedup.band_keys,
        near_dedup.SimilarityConfig,
        near_dedup.IdfWeights,
        quality._compute_statistics,
        quality.QualityModel,
        tokens.PrefixCounter,
    ]
    script = "import pickle, sys; sys.modules['cabstand'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_objects),
        check=True,
    )
