"""Score texts with a neural language model and a unigram baseline, both fitted on the corpus.

Texts are ASCII-lowercased, split on whitespace and terminated with an end-of-text token. The
network has one symbol for each of the most frequent tokens and a single unknown symbol for the
rest, whose probability is distributed in proportion to add-one smoothed counts. Every token, seen
or unseen, therefore has a normalised probability.

Token counts cover the full vocabulary and stay distributed. Only a bounded head vocabulary is sent
to the tasks; counts for tail tokens are looked up with a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    pmod,
    xxhash64,
)

from cabstand.llm.frames import with_row_id, sum_over_partitions
from cabstand.llm.log_bilinear import LogBilinear
from cabstand.llm.text import (
    Words,
    build_list_array,
    lengths_to_parent_indices,
    map_text_slices,
    sanitize_utf8,
    build_struct_array,
    iter_text_slices,
)
from cabstand.scratch import materialize

_SLICE_BYTES = 4 << 20
_MIN_TOKENS_PER_TASK = 1_000_000
_SCORE_SCHEMA = (
    "n_tokens long, n_head long, head_log double, model_log double, tail array<string>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions (`symbols`, `context`, embedding `width`) and training hyperparameters.

    A single epoch is split into `phases`. In each phase, every task trains a model replica on its
    partition and the replicas are averaged. `head_words` caps the number of token counts sent to
    tasks; it does not affect scores as long as it is well above `symbols`.
    """

    symbols: int = 8192
    context: int = 2
    width: int = 16
    phases: int = 3
    rate: float = 0.2
    head_words: int = 200_000
    seed: int = 0


@dataclass(frozen=True)
class HeadVocabulary:
    """The most frequent tokens and their counts in descending order, plus corpus-wide totals."""

    words: pa.Array
    counts: np.ndarray
    tokens: int
    distinct: int

    @property
    def mass(self) -> int:
        """The sum of add-one smoothed counts, including one pseudocount for unseen tokens."""
        return self.tokens + self.distinct + 1

    def prior(self, num_symbols: int) -> np.ndarray:
        """Return symbol priors. Rank `r` maps to symbol `r + 1`; symbol 0 covers other tokens."""
        smoothed_counts = self.counts[: num_symbols - 1] + 1
        return (
            np.concatenate([[self.mass - smoothed_counts.sum()], smoothed_counts])
            / self.mass
        )

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Tokenize `texts` and return ranks (-1 outside the head), per-text lengths and tokens."""
        tokens, lengths = _tokenize(texts)
        return pc.index_in(tokens, self.words).fill_null(-1).to_numpy(), lengths, tokens


@dataclass(frozen=True)
class LanguageModel:
    head: HeadVocabulary
    tail: DataFrame
    network: LogBilinear

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        config: TrainingConfig = TrainingConfig(),
        text_column: str = "text",
    ) -> LanguageModel:
        """Fit token counts and the network on `docs`. Null texts are treated as empty and duplicate
        rows all count. With empty input, all tokens are unseen and share a probability of 1.
        """
        texts = docs.select(sanitize_utf8(text_column).alias("text"))
        partial_counts = texts.mapInArrow(_count_tokens, "word string, count long")
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        head, tail = _split_head_and_tail(counts, config.head_words)
        network = LogBilinear.untrained(
            head.prior(config.symbols), config.context, config.width, config.seed
        )
        # Limit the task count: averaging many undertrained replicas gives an undertrained model.
        texts = texts.coalesce(max(1, head.tokens // _MIN_TOKENS_PER_TASK))
        for phase in range(config.phases):
            phase_df = texts.filter(pmod(xxhash64("text"), config.phases) == phase)
            train_fn = partial(
                _train_partition, head, network, config.rate, (config.seed, phase)
            )
            sums = sum_over_partitions(
                phase_df, train_fn, (len(network.table) + 1, config.width)
            )
            if sums[-1, 0]:
                network = replace(
                    network, table=(sums[:-1] / sums[-1, 0]).astype(np.float32)
                )
        return cls(head, tail, network)

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` per row.

        Both scores are log10 probabilities of the text: `score` under the network and `base_score`
        under the add-one smoothed unigram model. A null or empty text has only the end token. Rows
        with null or duplicate ids are scored independently. Empty input returns an empty result.
        """
        score_col = map_text_slices(
            partial(_read, self.head, self.network),
            _SCORE_SCHEMA,
            text_column,
            _SLICE_BYTES,
        )
        scored_df = docs.select(
            col(id_column).alias("doc_id"), score_col.alias("reading")
        )
        scored_df = with_row_id(scored_df.select("doc_id", "reading.*"))
        # The corpus's hot keys are already in the head; AQE handles any remaining join skew.
        tail_scores = (
            scored_df.select("row", explode("tail").alias("word"))
            .join(self.tail, "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_tail"),
                F.sum(log10(col("count") + 1)).alias("tail_log"),
            )
        )
        tail_log = coalesce("tail_log", lit(0.0))
        base_score = (
            col("head_log") + tail_log - col("n_tokens") * math.log10(self.head.mass)
        )
        return scored_df.join(tail_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_head") + coalesce("n_tail", lit(0))).alias("n_known"),
            lit(self.head.tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            (col("model_log") + tail_log).alias("score"),
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return flattened tokens and per-text lengths. Only the end token is an empty string."""
    words = Words.of(pc.ascii_lower(texts))
    starts, ends = (
        np.insert(pos, words.offsets[1:], 0) for pos in (words.starts, words.ends)
    )
    return replace(words, starts=starts, ends=ends).strings(), words.counts + 1


def _count_tokens(batches):
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"], 2 * _SLICE_BYTES):
            words, counts = pc.value_counts(_tokenize(text_slice)[0]).flatten()
            yield pa.record_batch({"word": words, "count": counts})


def _split_head_and_tail(
    counts: DataFrame, head_words: int
) -> tuple[HeadVocabulary, DataFrame]:
    """Split the vocabulary at a cutoff taken from the count histogram, avoiding a global sort."""
    histogram = materialize(counts.groupBy("count").agg(count("*").alias("words")))
    total, distinct = histogram.agg(
        F.sum(col("count") * col("words")), F.sum("words")
    ).first()
    top_bins = histogram.orderBy(desc("count")).limit(head_words + 1).toArrow()
    tail_counts = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["words"].to_numpy()) > head_words
    ]
    in_head = col("count") > int(tail_counts.max(initial=0))
    head = (
        counts.filter(in_head)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    words = head["word"].combine_chunks()
    frequencies = head["count"].to_numpy()
    return HeadVocabulary(words, frequencies, total or 0, distinct or 0), counts.filter(
        ~in_head
    )


def _ranks_to_symbols(ranks: np.ndarray, network: LogBilinear) -> np.ndarray:
    return np.where(ranks + 1 < len(network.prior), ranks + 1, 0)


def _train_partition(
    head: HeadVocabulary,
    start: LogBilinear,
    rate: float,
    seed: tuple[int, int],
    batches,
):
    """Train a replica and return its table plus a final row of ones, weighted by token count."""
    network = replace(start, table=start.table.copy())
    rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
    grad_sq_sum = np.ones_like(network.table)
    num_tokens = 0
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
            ranks, lengths, _ = head.read(text_slice)
            symbols = _ranks_to_symbols(ranks, network)
            network.learn(
                network.contexts(symbols, lengths), symbols, grad_sq_sum, rate, rng
            )
            num_tokens += len(symbols)
    return np.vstack([network.table, np.ones(network.table.shape[1])]) * num_tokens


def _read(head: HeadVocabulary, network: LogBilinear, texts: pa.Array) -> pa.Array:
    """Compute partial unigram and network scores per text, excluding `tail` token counts."""
    ranks, lengths, tokens = head.read(texts)
    symbols = _ranks_to_symbols(ranks, network)
    text_idx = lengths_to_parent_indices(lengths)
    logprobs = network.log_probabilities(
        network.contexts(symbols, lengths), symbols
    ) / math.log(10)
    log_counts = np.append(np.log10(head.counts + 1), 0)[ranks]
    logprobs += (symbols == 0) * (log_counts - math.log10(network.prior[0] * head.mass))
    tail_idx = np.flatnonzero(ranks < 0)
    return build_struct_array(
        n_tokens=lengths,
        n_head=lengths - np.bincount(text_idx[tail_idx], minlength=len(texts)),
        head_log=np.bincount(text_idx, log_counts),
        model_log=np.bincount(text_idx, logprobs),
        tail=build_list_array(tokens.take(tail_idx), text_idx[tail_idx], len(texts)),
    )
