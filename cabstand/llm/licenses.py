"""Detect license notices with an exact set-similarity join between text blocks and templates.

A block matches a template if it contains at least a threshold fraction of the template's distinct
words. Words are ranked by ascending corpus frequency. A matching block must then contain a word
from the template's prefix (prefix filter), have enough words in total (length filter), and have
enough remaining after that word (positional filter). The few candidate pairs left are verified by
computing their exact overlap.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from cabstand.errors import SettingsError
from cabstand.llm.frames import with_row_id
from cabstand.llm.text import (
    ALPHANUMERIC,
    Words,
    byte_class,
    build_list_array,
    lengths_to_parent_indices,
    map_text_slices,
    find_run_starts,
    build_struct_array,
)
from cabstand.operators.joins import lookup_join
from cabstand.scratch import materialize

# (label, phrase) pairs for explicit mentions of a license.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

# (label, template) pairs, each a distinctive excerpt from the license's standard notices.
TEMPLATES = (
    ("agpl", "GNU Affero General Public"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "licensed under the GNU General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    ("proprietary", "All rights reserved"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_BLOCK_DELIMITERS = byte_class(rb"[.!?\n]")
_SCAN_SCHEMA = (
    "n_words long, mentions array<struct<word: long, label: string>>, "
    "blocks array<struct<first_word: long, end_word: long, tokens: array<int>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_words`, license `mentions` and `notices` for each input row.

    Words are runs of digits, letters and non-ASCII characters, ASCII-lowercased and indexed from
    0. A block ends at a blank line or a line ending in sentence punctuation, so line-wrapped
    notices are not split. `mentions` lists the `word` index and `label` of each phrase occurrence.
    `notices` lists `first_word`, `end_word`, `label`, `template` and `containment` for each
    matching (block, template) pair. Null and empty texts have zero words and empty lists. Rows with
    null or duplicate ids are scanned normally. Empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise SettingsError("the containment threshold must be above 0 and at most 1")
    vocabulary: dict[str, int] = {}
    template_tokens = [
        (label, _encode_words(text, vocabulary)) for label, text in templates
    ]
    phrase_tokens = [
        (label, _encode_words(text, vocabulary)) for label, text in phrases
    ]
    scan_col = map_text_slices(
        partial(_read, list(vocabulary), phrase_tokens), _SCAN_SCHEMA, text_column
    )
    scanned_df = docs.select(col(id_column).alias("doc_id"), scan_col.alias("reading"))
    scanned_df = with_row_id(scanned_df.select("doc_id", "reading.*"))

    blocks = scanned_df.select("row", inline("blocks"))
    matches = _containment_join(blocks, template_tokens, len(vocabulary), threshold)
    notice = struct("first_word", "end_word", "label", "template", "containment")
    notices = matches.groupBy("row").agg(
        array_sort(collect_set(notice)).alias("notices")
    )
    return scanned_df.join(notices, "row", "left").select(
        "doc_id", "n_words", "mentions", coalesce("notices", array()).alias("notices")
    )


def _containment_join(
    blocks: DataFrame,
    templates: Sequence[tuple[str, list[int]]],
    vocab_size: int,
    threshold: float,
) -> DataFrame:
    """Return matching (block, template) pairs, one row per prefix token that yields the pair."""
    token_counts = (
        blocks.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    frequency = dict(token_counts.collect())
    rarest_first = sorted(range(vocab_size), key=lambda token: frequency.get(token, 0))
    ranks = np.argsort(rarest_first).tolist()

    prefixes = []
    for template_id, (label, token_ids) in enumerate(templates):
        template_ranks = sorted({ranks[token] for token in token_ids})
        min_overlap = max(1, math.ceil(round(threshold * len(template_ranks), 9)))
        prefix = template_ranks[: len(template_ranks) - min_overlap + 1]
        prefixes += [
            (rank, template_id, label, template_ranks, min_overlap) for rank in prefix
        ]
    schema = "rank int, template int, label string, wanted array<int>, needed int"
    prefix_index = materialize(
        blocks.sparkSession.createDataFrame(prefixes, schema).coalesce(1)
    )

    rank_lookup = lit(ranks).cast("array<int>")
    min_block_size = min((min_overlap for *_, min_overlap in prefixes), default=0)
    probes = (
        blocks.filter(size("tokens") >= min_block_size)
        .withColumn(
            "tokens", sort_array(transform("tokens", lambda token: rank_lookup[token]))
        )
        .select("*", posexplode("tokens").alias("position", "rank"))
    )
    return (
        lookup_join(probes, prefix_index, ["rank"])
        .filter(size("tokens") - col("position") >= col("needed"))
        .withColumn("overlap", size(array_intersect("tokens", "wanted")))
        .filter(col("overlap") >= col("needed"))
        .withColumn("containment", col("overlap") / size("wanted"))
    )


def _encode_words(text: str, vocabulary: dict[str, int]) -> list[int]:
    """Encode `text` as token ids, adding new words to `vocabulary` in place."""
    words = (
        Words.of(pc.ascii_lower(pa.array([text])), ALPHANUMERIC).strings().to_pylist()
    )
    if not words:
        raise SettingsError(f"the template or phrase {text!r} has no words")
    return [vocabulary.setdefault(word, len(vocabulary)) for word in words]


def _read(
    vocabulary: list[str], phrases: Sequence[tuple[str, list[int]]], texts: pa.Array
) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts), ALPHANUMERIC)
    vocab_idx = pc.index_in(words.strings(), pa.array(vocabulary, pa.string()))
    tokens = vocab_idx.fill_null(-1).to_numpy()
    text_idx = lengths_to_parent_indices(words.counts)
    return build_struct_array(
        n_words=words.counts,
        mentions=_find_mentions(words, tokens, text_idx, phrases),
        blocks=_extract_blocks(words, tokens, text_idx),
    )


def _find_mentions(
    words: Words,
    tokens: np.ndarray,
    text_idx: np.ndarray,
    phrases: Sequence[tuple[str, list[int]]],
) -> pa.Array:
    matches = []
    for label, phrase in phrases:
        positions = np.flatnonzero(tokens == phrase[0])
        positions = positions[
            positions + len(phrase) <= words.offsets[text_idx[positions] + 1]
        ]
        for offset, token in enumerate(phrase):
            positions = positions[tokens[positions + offset] == token]
        matches += [(position, label) for position in positions.tolist()]
    matches.sort()
    positions = np.array([position for position, _ in matches], np.int64)
    labels = pa.array([label for _, label in matches], pa.string())
    mentions = build_struct_array(
        word=positions - words.offsets[text_idx[positions]], label=labels
    )
    return build_list_array(mentions, text_idx[positions], len(words.counts))


def _extract_blocks(words: Words, tokens: np.ndarray, text_idx: np.ndarray) -> pa.Array:
    """Return each block's distinct in-vocabulary tokens; other words cannot overlap a template."""
    line_ends = np.flatnonzero(words.data[1:] == ord("\n"))
    line_ends -= words.data[line_ends] == ord("\r")
    breaks = np.searchsorted(
        words.starts, line_ends[_BLOCK_DELIMITERS[words.data[line_ends]]]
    )
    bounds = np.union1d(breaks, words.offsets)

    known_idx = np.flatnonzero(tokens >= 0)
    pairs = np.sort(
        lengths_to_parent_indices(np.diff(bounds))[known_idx] << 32 | tokens[known_idx]
    )
    pairs = pairs[find_run_starts(pairs)]
    nonempty_blocks, pair_block_idx = np.unique(pairs >> 32, return_inverse=True)
    block_text_idx = text_idx[bounds[nonempty_blocks]]
    blocks = build_struct_array(
        first_word=bounds[nonempty_blocks] - words.offsets[block_text_idx],
        end_word=bounds[nonempty_blocks + 1] - words.offsets[block_text_idx],
        tokens=build_list_array(
            pairs.astype(np.int32), pair_block_idx, len(nonempty_blocks)
        ),
    )
    return build_list_array(blocks, block_text_idx, len(words.counts))
