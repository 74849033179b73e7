"""Flat array representations of texts and words for operators that process Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Batches are processed in slices of roughly this many bytes to bound worker memory.
SLICE_BYTES = 1 << 20


def byte_class(pattern: bytes) -> np.ndarray:
    """Return a boolean lookup table of the byte values that match `pattern`."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


# Byte classes that define a word. Both include every byte of a non-ASCII character.
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Prepare text for Arrow: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(or_empty(text))


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of whole texts, each within `max_bytes` when its last text is excluded.

    Each text counts for 32 extra bytes, which also bounds the number of texts per slice.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 32
    starts = find_run_starts((np.cumsum(sizes) - sizes) // max_bytes)
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def map_text_slices(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to the sanitized text column in an Arrow UDF, one slice at a time."""

    def process_batch(texts):
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts, max_bytes)]
        )

    return arrow_udf(process_batch, return_type)(sanitize_utf8(text))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts. Word `i` is `data[starts[i]:ends[i]]`, and text `t`
    contains the words from `offsets[t]` to `offsets[t + 1]` (exclusive)."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
        data, byte_offsets = text_bytes(texts)
        in_word = np.frombuffer(data.tobytes().translate(word_bytes.tobytes()), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, in_word, starts, ends, np.searchsorted(starts, byte_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        offsets = pa.py_buffer(
            lengths_to_offsets(self.ends - self.starts).astype(np.int32)
        )
        data = pa.py_buffer(self.data[self.in_word])
        return pa.StringArray.from_buffers(len(self.starts), offsets, data)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(positions, bytes_left):
            excess_bits = (8 * np.maximum(8 - bytes_left, 0)).view(np.uint64)
            return mix64(
                (uint64_view[positions] << excess_bits)
                + bytes_left.view(np.uint64) * GOLDEN_GAMMA
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            ),
        )
        return hashes


# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


class HashLookup:
    """A sorted set of hashes with a bitmap prefilter, for lookups where most hashes miss."""

    def __init__(self, members: np.ndarray) -> None:
        self.members = members
        bits = len(members).bit_length() + 4
        self._shift = 64 - bits
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[members >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matches in `hashes` and their indices in `members`."""
        positions = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        member_indices = np.searchsorted(self.members[:-1], hashes[positions])
        is_match = self.members[member_indices] == hashes[positions]
        return positions[is_match], member_indices[is_match]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def build_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group `values` into `num_lists` lists by `parent_indices`, which must be sorted ascending."""
    offsets = lengths_to_offsets(
        np.bincount(parent_indices, minlength=num_lists)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def rows_as_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def lists_as_rows(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
