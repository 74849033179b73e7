"""Detect benchmark items that leaked into documents, verbatim or with a few words changed.

An item of `m` words matches a passage within `k = floor(error_rate * m)` word edits. The item is
split into `k + 1` pieces, so at least one must match exactly after `k` edits. Myers' bit-parallel
edit distance is then computed only in windows around exact piece matches, with no false negatives.

Words are lowercased runs of digits, letters and non-ASCII characters, compared by 64-bit hash.
Documents are never shuffled; the items are sent to the executors in shards of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from cabstand.errors import SettingsError
from cabstand.llm.frames import DOCUMENT_KEY, document_key
from cabstand.llm.text import (
    ALPHANUMERIC,
    GOLDEN_GAMMA,
    HashLookup,
    Words,
    build_list_array,
    lengths_to_parent_indices,
    map_text_slices,
    concat_ranges,
    sanitize_utf8,
    find_run_starts,
    build_struct_array,
)
from cabstand.operators.joins import null_safe_join
from cabstand.scratch import materialize

ERROR_RATE = 0.2
SHARD_BYTES = 16 << 20


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per match between a row of `docs` and one of the `items` (`item_id`, `text`).

    The columns are `doc_id`, `item_id`, `item_words`, the minimum edit `distance`, and `end_word`,
    the exclusive end offset in words of the first passage at that distance. Null texts and texts
    without words never match, on either side. Items are deduplicated, duplicate documents are each
    reported, and null ids are preserved. If either input is empty, so is the result.
    """
    shard_results = _scan_shards(
        docs, items, error_rate, shard_bytes, id_column, text_column
    )
    return reduce(DataFrame.union, shard_results).select("doc_id", inline("leaks"))


def count_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """For each input row, return `doc_id`, the number of `find_leaks` matches in its text
    (`n_leaks`), and their minimum `distance`, which is null if there are none."""
    shard_results = _scan_shards(
        docs, items, error_rate, shard_bytes, id_column, text_column
    )
    leaks = (
        reduce(DataFrame.union, shard_results)
        .select(*DOCUMENT_KEY, inline("leaks"))
        .distinct()
    )
    leak_counts = leaks.groupBy(*DOCUMENT_KEY).agg(
        count("*").alias("n_leaks"), F.min("distance").alias("distance")
    )
    return null_safe_join(shard_results[0], leak_counts, DOCUMENT_KEY, "left").select(
        "doc_id", coalesce("n_leaks", lit(0)).alias("n_leaks"), "distance"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    shard_bytes: int = SHARD_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `docs` with no `find_leaks` match, based only on each row's text."""
    for shard, leaks in enumerate(
        _iter_shard_leak_columns(items, error_rate, shard_bytes, text_column)
    ):
        docs = (materialize(docs) if shard else docs).filter(size(leaks) == 0)
    return docs


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match for `pattern` in `text`.

    Bit `i` of `v_pos` and `v_neg` encodes the vertical delta (+1 or -1) at row `i` of the distance
    matrix's current column (Myers, 1999). Python's arbitrary-precision integers allow patterns of
    any length.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_bit) - bool(h_neg & last_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _scan_shards(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float,
    shard_bytes: int,
    id_column: str,
    text_column: str,
) -> list[DataFrame]:
    """Materialize one DataFrame per item shard, with every row's document key and `leaks`."""
    return [
        materialize(
            docs.select(*document_key(id_column, text_column), leaks.alias("leaks"))
        )
        for leaks in _iter_shard_leak_columns(
            items, error_rate, shard_bytes, text_column
        )
    ]


def _iter_shard_leak_columns(
    items: DataFrame, error_rate: float, shard_bytes: int, text_column: str
) -> Iterator[Column]:
    """Yield an array column of matching items for each item shard of about `shard_bytes`."""
    if not 0 <= error_rate < 1:
        raise SettingsError("the error rate must be at least 0 and below 1")
    items = items.select("item_id", sanitize_utf8("text").alias("text"))
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    n_shards = math.ceil(total_bytes / shard_bytes)
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"array<struct<item_id: {id_type}, item_words: long, distance: long, end_word: long>>"
    for shard in range(n_shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        index = _PieceIndex(shard_items.distinct().toArrow(), error_rate)
        yield map_text_slices(index.leaks_in, schema, text_column)


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), ALPHANUMERIC)


def _iter_ngram_hashes(
    symbols: np.ndarray, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each requested length with the hashes of all n-grams of that length, by position."""
    hashes = symbols
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield length, hashes
        hashes = hashes[:-1] * GOLDEN_GAMMA + symbols[length:]


class _PieceIndex:
    """Hash index of item pieces. Long pieces are keyed on their first `KEY_WORDS` words."""

    KEY_WORDS = 8
    HITS_AT_ONCE = 100_000

    def __init__(self, items: pa.Table, error_rate: float) -> None:
        words = _tokenize(items["text"].combine_chunks())
        self.ids = items["item_id"].combine_chunks()
        self.symbols = words.hashes()
        self.offsets = words.offsets
        self.sizes = words.counts
        self.budgets = np.floor(np.round(error_rate * self.sizes, 9)).astype(np.int64)

        n_pieces = np.minimum(self.budgets + 1, self.sizes)
        item = lengths_to_parent_indices(n_pieces)
        piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        start, end = (
            bound * self.sizes[item] // n_pieces[item] for bound in (piece, piece + 1)
        )
        lengths = np.minimum(end - start, self.KEY_WORDS)
        self.lengths = set(lengths.tolist())
        keys = np.zeros(len(item), np.uint64)
        for length, hashes in _iter_ngram_hashes(self.symbols, self.lengths):
            keys[lengths == length] = hashes[
                (self.offsets[item] + start)[lengths == length]
            ]

        order = np.argsort(keys)
        run_starts = find_run_starts(keys[order])
        self.keys = HashLookup(keys[order][run_starts])
        self.key_offsets = np.append(run_starts, len(keys))
        self.piece_item = item[order]
        self.piece_start = start[order]

    def leaks_in(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        symbols = words.hashes()
        best_matches: dict[tuple[int, int], tuple[int, int]] = {}
        for doc, item, start, end in self._windows(symbols, words.offsets):
            pattern = self.symbols[self.offsets[item] : self.offsets[item + 1]]
            distance, match_end = find_closest_passage(
                pattern.tolist(), symbols[start:end].tolist()
            )
            if distance <= self.budgets[item]:
                match = distance, start + match_end - words.offsets[doc]
                best_matches[doc, item] = min(
                    match, best_matches.get((doc, item), match)
                )
        rows = [(*pair, *match) for pair, match in sorted(best_matches.items())]
        doc, item, distance, end_word = np.array(rows, np.int64).reshape(-1, 4).T
        leaks = build_struct_array(
            item_id=self.ids.take(item),
            item_words=self.sizes[item],
            distance=distance,
            end_word=end_word,
        )
        return build_list_array(leaks, doc, len(texts))

    def _windows(self, symbols: np.ndarray, offsets: np.ndarray) -> Iterator[list[int]]:
        """Yield the document index, item index, start and end of each window around piece matches.

        Many items may share a piece, so hits are expanded in batches of bounded size.
        """
        hits = [
            self.keys.find(hashes)
            for _, hashes in _iter_ngram_hashes(symbols, self.lengths)
        ]
        if not any(len(positions) for positions, _ in hits):
            return
        positions, keys = map(np.concatenate, zip(*hits))
        run_starts = self.key_offsets[keys]
        n_pieces = self.key_offsets[keys + 1] - run_starts
        split_points = find_run_starts(np.cumsum(n_pieces) // self.HITS_AT_ONCE)[1:]
        for batch in np.split(np.arange(len(keys)), split_points):
            pieces = concat_ranges(run_starts[batch], n_pieces[batch])
            yield from self._merged(
                np.repeat(positions[batch], n_pieces[batch]), pieces, offsets
            )

    def _merged(
        self, positions: np.ndarray, pieces: np.ndarray, offsets: np.ndarray
    ) -> list:
        """Return the candidate windows for the given hits, merging any that overlap."""
        item = self.piece_item[pieces]
        doc = np.searchsorted(offsets, positions, "right") - 1
        item_start = positions - self.piece_start[pieces]
        start = np.maximum(item_start - self.budgets[item], offsets[doc])
        end = np.minimum(
            item_start + self.sizes[item] + self.budgets[item], offsets[doc + 1]
        )

        order = np.lexsort((item_start, doc, item))
        doc = doc[order]
        item = item[order]
        start = start[order]
        end = end[order]
        boundaries = np.flatnonzero((item[1:] != item[:-1]) | (start[1:] >= end[:-1]))
        first = np.append(0, boundaries + 1)
        last = np.append(boundaries, len(item) - 1)
        return np.column_stack(
            [doc[first], item[first], start[first], end[last]]
        ).tolist()
