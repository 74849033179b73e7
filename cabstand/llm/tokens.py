"""Exact token counts for every prefix of a text under a SentencePiece BPE model.

A prefix need not encode to a prefix of the text's tokens, and a longer one may even have fewer
tokens. However, a sequence of pieces is a valid encoding if and only if each adjacent pair is the
encoding of its own concatenation. So exactly one piece ending at a given character can follow the
last piece of the preceding prefix, and the token count there is that prefix's count plus one.

`prefix_token_deltas` evaluates this recurrence and stores the count deltas as one signed byte per
character. `tokens_in_prefix` and `fit_budget` need only those deltas, not the text or tokenizer.
"""

from __future__ import annotations

import os
import sys
from array import array
from collections.abc import Iterable
from functools import cached_property
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, octet_length

from cabstand.errors import SettingsError
from cabstand.llm.text import lengths_to_offsets, or_empty, map_text_slices, text_bytes

_SPACE_MARK = "▁"
_FIT_FIELDS = "n_tokens", "fit_chars", "fit_tokens"
_REMEMBERED, _LONGEST_REMEMBERED = 500_000, 64
_PROBE_TEXT = (
    " Unreasonably  ﬁne\tcafés, Ａ\u00a0\U000f0000\U000f0000 internationalisation\n"
)


def count_tokens(
    docs: DataFrame,
    model_path: str,
    budget: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and the `fit_budget` fields for each input row.

    BOS and EOS tokens are not counted, and special token strings are treated as plain text. Null
    and empty texts have zero tokens, and invalid UTF-8 counts as U+FFFD. Rows with null or
    duplicate ids are counted normally, and empty input produces an empty result.
    """
    return docs.select(
        col(id_column).alias("doc_id"),
        octet_length(or_empty(text_column)).cast("long").alias("n_bytes"),
        fit_budget(prefix_token_deltas(text_column, model_path), budget).alias("fit"),
    ).select("doc_id", "n_bytes", "fit.*")


def prefix_token_deltas(text: Column | str, model_path: str) -> Column:
    """Return one signed byte per code point; the first `n` sum to that prefix's token count.

    The model must be BPE with byte fallback and no input normalisation. The model file is read on
    the driver and shipped to the tasks.
    """
    model_proto = Path(model_path).read_bytes()
    if not PrefixCounter(model_proto).is_exact():
        raise SettingsError(
            f"{model_path} is not BPE with byte fallback over unchanged text"
        )
    return map_text_slices(
        PrefixCounter(model_proto).steps, "binary", text, max_bytes=2 << 20
    )


def tokens_in_prefix(deltas: Column | str, num_chars: Column | str) -> Column:
    """Count the tokens in the first `num_chars` code points, or in the whole text if it is null."""

    def lookup_counts(delta_batch, lengths):
        pairs = zip(
            map(_decode_prefix_counts, delta_batch),
            lengths.fill_null(sys.maxsize).to_pylist(),
        )
        return pa.array(
            [counts[min(max(n, 0), len(counts) - 1)] for counts, n in pairs], "int64"
        )

    return arrow_udf(lookup_counts, "long")(deltas, coalesce(num_chars).cast("long"))


def fit_budget(deltas: Column | str, budget: Column | str | int) -> Column:
    """Return the text's `n_tokens`, and the `fit_chars` and `fit_tokens` of its longest prefix
    within `budget` tokens. A null budget means no limit, and a negative one is treated as 0.
    """

    def fit_per_row_budget(delta_batch, budgets):
        return _compute_budget_fits(
            delta_batch, budgets.fill_null(sys.maxsize).to_pylist()
        )

    def fit_constant_budget(delta_batch):
        return _compute_budget_fits(delta_batch, repeat(budget))

    schema = ", ".join(f"{name} long" for name in _FIT_FIELDS)
    if isinstance(budget, int):
        # Spark chains a single-argument UDF in the same worker that computes its argument.
        return arrow_udf(fit_constant_budget, schema)(deltas)
    return arrow_udf(fit_per_row_budget, schema)(deltas, coalesce(budget).cast("long"))


def _compute_budget_fits(delta_batch: pa.Array, budgets: Iterable[int]) -> pa.Array:
    results = []
    for counts, budget in zip(map(_decode_prefix_counts, delta_batch), budgets):
        fit_chars = len(counts) - 1 - np.argmax(counts[::-1] <= max(budget, 0))
        results.append((counts[-1], fit_chars, counts[fit_chars]))
    return pa.array(results, pa.struct(dict.fromkeys(_FIT_FIELDS, pa.int64())))


def _decode_prefix_counts(index: pa.BinaryScalar) -> np.ndarray:
    return lengths_to_offsets(np.frombuffer(index.as_py() or b"", np.int8))


def _build_binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class _Vocabulary:
    """A model's non-special pieces, with space markers decoded, and their character bigrams."""

    def __init__(self, model_proto: bytes) -> None:
        self.encoder = encoder = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        special_checks = (
            encoder.is_byte,
            encoder.is_control,
            encoder.is_unknown,
            encoder.is_unused,
        )
        is_special = np.any(
            [check(list(range(len(encoder)))) for check in special_checks], axis=0
        )
        ids = np.flatnonzero(~is_special).tolist()
        pieces = (piece.replace(_SPACE_MARK, " ") for piece in encoder.id_to_piece(ids))
        self.pieces = dict(zip(ids, pieces))
        self.ids = {piece: piece_id for piece_id, piece in self.pieces.items()}
        self.beginnings = {
            piece[: n + 1] for piece in self.ids for n in range(len(piece))
        }
        bigrams = {prefix[-2:] for prefix in self.beginnings if len(prefix) > 1}
        code_points = np.array([list(map(ord, bigram)) for bigram in bigrams])
        alphabet = np.unique(code_points)
        self.letters = np.zeros(sys.maxunicode + 1, np.int32)
        self.letters[alphabet] = np.arange(1, len(alphabet) + 1)
        self.adjacent = np.zeros((len(alphabet) + 1,) * 2, bool)
        self.adjacent[tuple(self.letters[code_points].T)] = True
        self._pairs: dict[int, bool] = {}

    def follows(self, left: int, right: int) -> bool:
        """Return whether two pieces encode their own concatenation. `left` is -1 at the start."""
        is_valid = self._pairs.get(left << 24 | right)
        if is_valid is None:
            if len(self._pairs) >= _REMEMBERED:
                self._pairs.clear()
            pair = [right] if left < 0 else [left, right]
            # No piece contains a newline, so it isolates the pair from the encoder's leading space.
            text = "\n" + "".join(map(self.pieces.get, pair))
            is_valid = self._pairs[left << 24 | right] = (
                self.encoder.encode(text)[2:] == pair
            )
        return is_valid


class _PrefixTable:
    """A dynamic programming table that reuses rows for the common prefix of consecutive segments.

    For each prefix it stores the last piece, the token count, the count delta as a byte, and the
    match length: the length of its longest suffix that is a prefix of some piece.
    """

    def __init__(self, vocabulary: _Vocabulary) -> None:
        self._vocabulary, self._segment = vocabulary, ""
        self._columns = [-1], array("q", [0]), bytearray(1), bytearray(1)

    def steps(self, segment: str) -> bytes:
        """Return the segment's token count deltas.

        An out-of-vocabulary character forms its own segment and falls back to one token per byte.
        """
        vocabulary = self._vocabulary
        get_piece_id = vocabulary.ids.get
        piece_prefixes = vocabulary.beginnings
        can_follow = vocabulary.follows
        if segment[0] not in piece_prefixes:
            return bytes([len(segment.encode())])
        common_len, self._segment = (
            len(os.path.commonprefix((self._segment, segment))),
            segment,
        )
        last_ids, counts, deltas, match_lengths = self._columns
        del (
            last_ids[common_len + 1 :],
            counts[common_len + 1 :],
            deltas[common_len + 1 :],
            match_lengths[common_len + 1 :],
        )
        min_start = common_len - match_lengths[-1]
        for end in range(common_len + 1, len(segment) + 1):
            while segment[min_start:end] not in piece_prefixes:
                min_start += 1
            for start in range(min_start, end):
                piece_id = get_piece_id(segment[start:end])
                if piece_id is not None and can_follow(last_ids[start], piece_id):
                    break
            last_ids.append(piece_id)
            deltas.append((counts[start] + 1 - counts[-1]) & 0xFF)
            counts.append(counts[start] + 1)
            match_lengths.append(end - min_start)
        return bytes(deltas[1:])


class PrefixCounter:
    """Counts prefix tokens once per distinct segment, a span whose boundaries no piece can cross."""

    def __init__(self, model_proto: bytes) -> None:
        self._model = model_proto
        self._solved: dict[bytes, bytes] = {}

    @cached_property
    def _vocabulary(self) -> _Vocabulary:
        return _Vocabulary(self._model)

    def is_exact(self) -> bool:
        """Return whether the model is of a type for which the counts match the encoder's."""
        vocabulary = self._vocabulary
        characters = set("".join(vocabulary.ids))
        if "\n" in characters or not characters <= vocabulary.ids.keys():
            return False
        encoded = vocabulary.encoder.encode(
            [_PROBE_TEXT[:n] for n in range(len(_PROBE_TEXT) + 1)]
        )
        return _decode_prefix_counts(
            self.steps(pa.array([_PROBE_TEXT]))[0]
        ).tolist() == list(map(len, encoded))

    def steps(self, texts: pa.Array) -> pa.Array:
        """Return the delta-encoded prefix token counts of each text."""
        strings = texts.to_pylist()
        vocabulary = self._vocabulary
        # The encoder prepends a space to each text.
        utf32_data = (
            (" " + " ".join(strings)).replace(_SPACE_MARK, " ").encode("utf-32-le")
        )
        lengths = np.array(list(map(len, strings)))
        offsets = lengths_to_offsets(lengths + 1)
        char_ids = vocabulary.letters.take(np.frombuffer(utf32_data, np.int32))
        continues_segment = np.zeros(len(char_ids) + 1, bool)
        continues_segment[1:-1] = vocabulary.adjacent[char_ids[:-1], char_ids[1:]]
        continues_segment[offsets] = False
        segments = _build_binary_array(
            4 * np.flatnonzero(~continues_segment), utf32_data
        ).dictionary_encode()

        segment_deltas = pa.array(
            self._solve(segments.dictionary.to_pylist()), pa.binary()
        )
        deltas = text_bytes(segment_deltas.take(segments.indices))[0].copy()
        leading_spaces = offsets[:-1][lengths > 0]
        deltas[leading_spaces + 1] += deltas[leading_spaces]
        return _build_binary_array(
            lengths_to_offsets(lengths), np.delete(deltas, offsets[:-1])
        )

    def _solve(self, segments: list[bytes]) -> list[bytes]:
        """Return each segment's deltas, computing cache misses in sorted order to reuse prefixes."""
        if len(self._solved) >= _REMEMBERED:
            self._solved.clear()
        results = list(map(self._solved.get, segments))
        prefix_table = _PrefixTable(self._vocabulary)
        for segment, position in sorted(
            (segments[i], i) for i, cached in enumerate(results) if cached is None
        ):
            results[position] = prefix_table.steps(segment.decode("utf-32-le"))
            if len(results[position]) <= _LONGEST_REMEMBERED:
                self._solved[segment] = results[position]
        return results
