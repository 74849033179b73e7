"""TF-IDF vectors over word shingles, and their weighted MinHash signatures.

A shingle that occurs in `df` of `N` documents has IDF `1 + ln(N / max(df, floor))`, where the floor
is a small fraction of the corpus. Without it, a typo would increasingly outweigh the words it
replaces as the corpus grows. With it, only shingles above the floor need a lookup table, whose size
is bounded regardless of corpus size. Their frequencies are counted exactly, over all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cabstand.llm.text import (
    GOLDEN_GAMMA,
    HashLookup,
    Words,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    sanitize_utf8,
    find_run_starts,
    mix64,
    iter_text_slices,
)
from cabstand.scratch import cached

_COUNTED_AT_ONCE = 6_000_000


class SparseVectors(NamedTuple):
    """Sparse vectors with at least one entry per text, sorted by text index (`owners`)."""

    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray


def compute_term_frequencies(texts: pa.Array, width: int) -> SparseVectors:
    """Count the shingles of `width` words in each text, keyed by a 48-bit hash.

    Texts are ASCII-lowercased and split on whitespace. A shorter text forms a single shingle.
    """
    results, row_offset = [], 0
    for text_slice in iter_text_slices(texts):
        words = Words.of(pc.ascii_lower(text_slice))
        padded_lengths = np.maximum(words.counts, width)
        offsets = lengths_to_offsets(padded_lengths)
        shingle_counts = padded_lengths - width + 1
        word_hashes = np.zeros(offsets[-1], np.uint64)
        word_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        hashes = word_hashes
        for i in range(1, width):
            hashes = hashes[:-1] * GOLDEN_GAMMA + word_hashes[i:]
        hashes = mix64(hashes[concat_ranges(offsets[:-1], shingle_counts)])
        keys = np.sort(
            lengths_to_parent_indices(shingle_counts).view(np.uint64) << 48
            | hashes >> 16
        )
        run_starts = find_run_starts(keys)
        counts = np.diff(run_starts, append=len(keys))
        keys = keys[run_starts]
        results.append(
            (
                (keys >> 48).view(np.int64) + row_offset,
                keys << 16,
                counts.astype(np.float64),
            )
        )
        row_offset += len(text_slice)
    return SparseVectors(*map(np.concatenate, zip(*results)))


@dataclass(frozen=True)
class IdfWeights:
    """IDF weights of shingles above the floor, normalised so that all others have weight 1."""

    width: int
    common: HashLookup
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseVectors:
        vectors = compute_term_frequencies(texts, self.width)
        positions, idf_indices = self.common.find(vectors.shingles)
        vectors.weights[positions] *= self.idf[idf_indices]
        return vectors


def fit_idf_weights(
    docs: DataFrame, width: int, floor_share: float, max_common: int = 1_000_000
) -> IdfWeights:
    """Fit IDF weights on the `text` of all rows. The floor is `floor_share` of the document count,
    plus a margin so that at most `max_common` shingles exceed it, and is never below 1.
    """
    num_docs = docs.count()
    # A task can only prune shingles if its share of the floor is at least a few documents.
    num_partitions = max(1, int(num_docs * floor_share / 4))
    texts = docs.select(sanitize_utf8("text").alias("text")).coalesce(num_partitions)
    floor, candidates = _find_frequent_candidates(texts, width, floor_share, max_common)
    frequencies = _count_document_frequencies(texts, width, HashLookup(candidates))
    is_common = frequencies > floor
    max_idf = 1 + np.log(max(num_docs / floor, 1))
    idf = (1 + np.log(num_docs / frequencies[is_common])) / max_idf
    return IdfWeights(width, HashLookup(candidates[is_common]), idf)


def compute_weighted_minhash(
    vectors: SparseVectors, num_samples: int, seed: int = 0
) -> np.ndarray:
    """Return one signature per text. Samples collide at the rate of weighted Jaccard similarity.

    Most shingles have weight 1, and among those the minimum hash is selected. A lower-weight
    shingle can only replace it with a smaller hash, so few shingles need the full `_sample_icws`.
    """
    rng = np.random.default_rng(seed)
    multipliers, increments = (
        rng.integers(1 << 32, size=(2, num_samples), dtype=np.uint32) | 1
    )
    keys = (vectors.shingles >> 32).astype(np.uint32)
    num_texts = vectors.owners[-1] + 1
    is_unit = vectors.weights == 1
    unit_keys = keys[is_unit]
    run_starts = find_run_starts(vectors.owners[is_unit])
    unit_rows = vectors.owners[is_unit][run_starts]
    weighted_keys = keys[~is_unit]
    weighted_rows = vectors.owners[~is_unit]
    log_weights = np.log(vectors.weights[~is_unit]).astype(np.float32)
    is_above_unit = log_weights > 0
    unit_log_weights = np.zeros(len(unit_rows), np.float32)

    signatures = np.full((num_samples, num_texts), np.iinfo(np.uint64).max, np.uint64)
    min_hashes = np.full(num_texts, np.iinfo(np.uint32).max, np.uint32)
    for sample, multiplier, increment in zip(signatures, multipliers, increments):
        min_hashes[unit_rows] = np.minimum.reduceat(
            unit_keys * multiplier + increment, run_starts
        )
        hashes = weighted_keys * multiplier + increment
        candidates = np.flatnonzero(
            is_above_unit | (hashes <= min_hashes[weighted_rows])
        )
        draws = _sample_icws(
            np.concatenate([min_hashes[unit_rows], hashes[candidates]]),
            np.concatenate([unit_log_weights, log_weights[candidates]]),
        )
        np.minimum.at(
            sample, np.concatenate([unit_rows, weighted_rows[candidates]]), draws
        )
    return signatures.T.astype(np.uint32)


def _sample_icws(hashes: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Apply improved consistent weighted sampling (Ioffe, 2010), packing `a` into the high 32 bits
    and an id for the shingle and its quantised log weight `t` into the low 32 bits.

    The method draws `r` and `c` from Gamma(2, 1) and a uniform `beta`. Here `c` is the sum of two
    exponentials, and their ratio, which is independent of `c`, gives `r * (1 - beta)`. The value
    `a = c / exp(r * (t - beta + 1))` reduces to `first_exp * exp(-r * t)`, and `t` is 0 at weight 1.
    """

    def to_exponential(bits):
        return -np.log(
            ((bits & 0x7FFFFF).astype(np.float32) + 0.5) * np.float32(2**-23)
        )

    bits = mix64(hashes.astype(np.uint64) + GOLDEN_GAMMA)
    first_exp = -np.log1p(
        (hashes.astype(np.float32) + 0.5) * np.float32(-(2**-32) * (1 - 2**-23))
    )
    r_beta = to_exponential(bits)
    r = r_beta + np.log1p(to_exponential(bits >> 32) / first_exp)
    t = np.floor((log_weights + r_beta) / r)
    a = first_exp * np.exp(-r * t)
    sample_ids = hashes + t.astype(np.int32).view(np.uint32) * np.uint32(
        GOLDEN_GAMMA >> 32
    )
    return a.view(np.uint32).astype(np.uint64) << 32 | sample_ids


def _iter_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the text count and each text's distinct shingles for every slice of the batches."""
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            yield len(text_slice), compute_term_frequencies(text_slice, width).shingles


def _find_frequent_candidates(
    texts: DataFrame, width: int, floor_share: float, max_common: int
) -> tuple[float, np.ndarray]:
    """Return the floor and up to `2 * max_common` candidates that include all shingles above it.

    Each chunk of texts emits only the counts in excess of its slack, which is half its share of the
    floor. A shingle's frequency is therefore at most its emitted total plus the slack of all chunks.
    """

    def flush_buffer(
        buffer: list[np.ndarray], num_docs: int
    ) -> Iterator[pa.RecordBatch]:
        shingles = np.concatenate(buffer)
        buffer.clear()
        shingles.sort()
        local_floor = floor_share * num_docs + len(shingles) / max_common
        slack = int(local_floor / 2)
        shifted = shingles[slack:]
        frequent, excess = np.unique(
            shifted[shifted == shingles[: len(shifted)]], return_counts=True
        )
        nulls = pa.nulls(len(frequent), pa.float64())
        yield pa.record_batch(
            {"shingle": frequent.view(np.int64), "count": excess, "floor": nulls}
        )
        yield pa.record_batch(
            {"shingle": pa.nulls(1, "int64"), "count": [slack], "floor": [local_floor]}
        )

    def count_partition(batches):
        buffer, num_docs = [], 0
        for count, shingles in _iter_shingle_sets(batches, width):
            buffer.append(shingles)
            num_docs += count
            if sum(map(len, buffer)) >= _COUNTED_AT_ONCE:
                yield from flush_buffer(buffer, num_docs)
                num_docs = 0
        if buffer:
            yield from flush_buffer(buffer, num_docs)

    partial_counts = texts.mapInArrow(
        count_partition, "shingle long, count long, floor double"
    )
    totals = partial_counts.groupBy("shingle").agg(
        *(F.sum(c).alias(c) for c in ("count", "floor"))
    )
    with cached(totals):
        _, total_slack, floor = totals.filter("shingle IS NULL").first() or (
            None,
            0,
            0.0,
        )
        floor = max(floor, 1.0)
        candidates = totals.filter(
            col("shingle").isNotNull() & (col("count") + total_slack > floor)
        )
        shingles = candidates.select("shingle").toArrow()["shingle"]
    return floor, np.sort(shingles.to_numpy().view(np.uint64))


def _count_document_frequencies(
    texts: DataFrame, width: int, candidates: HashLookup
) -> np.ndarray:
    def count_partition(batches):
        counts = np.zeros(len(candidates.members), np.int64)
        for _, shingles in _iter_shingle_sets(batches, width):
            np.add.at(counts, candidates.find(shingles)[1], 1)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"member": seen, "count": counts[seen]})

    partial_counts = texts.mapInArrow(count_partition, "member long, count long")
    member_indices, totals = (
        partial_counts.groupBy("member").agg(F.sum("count")).toArrow().columns
    )
    frequencies = np.zeros(len(candidates.members), np.int64)
    frequencies[member_indices.to_numpy()] = totals.to_numpy()
    return frequencies
