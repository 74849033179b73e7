"""A calibrated kernel ridge regression quality classifier over text statistics.

Random Fourier features approximate a Gaussian kernel, so fitting only requires the normal
equations, summed across the partitions of all labelled rows. Scores are then calibrated to
probabilities by isotonic regression of the labels on leave-one-out scores.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, count, floor, stddev_pop

from cabstand.llm.frames import apply_bloom_filter, sum_over_partitions
from cabstand.llm.text import (
    GOLDEN_GAMMA,
    Words,
    byte_class,
    lists_as_rows,
    lengths_to_offsets,
    lengths_to_parent_indices,
    map_text_slices,
    rows_as_lists,
    text_bytes,
)
from cabstand.operators.joins import lookup_join
from cabstand.scratch import materialize

# Byte classes: lowercase, uppercase, digits, spaces and tabs, newlines, periods and commas, other
# symbols, and bytes of non-ASCII characters.
_BYTE_CLASSES = np.column_stack(
    [
        byte_class(pattern)
        for pattern in (
            rb"[a-z]",
            rb"[A-Z]",
            rb"[0-9]",
            rb"[ \t]",
            rb"\n",
            rb"[.,]",
            rb"[^a-zA-Z0-9\s.,\x80-\xFF]",
            rb"[\x80-\xFF]",
        )
    ]
).astype(np.float64)
NUM_STATISTICS = _BYTE_CLASSES.shape[1] + 7
_CALIBRATION_STEPS = 1000

# Repetition is measured in windows of this many words, and the length feature saturates around it.
# This keeps book-length texts close to the labelled pages, as the kernel cannot extrapolate.
_WINDOW_WORDS = 1000


def text_statistics(text: Column | str) -> Column:
    """Compute `NUM_STATISTICS` features over the full text: byte class frequencies, byte entropy,
    text length, word lengths, and the repetition rates of words and word trigrams."""
    return map_text_slices(_compute_statistics, "array<double>", text)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel, plus an intercept term."""

    centre: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = ((statistics - self.centre) @ self.frequencies).astype(np.float32)
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])

    def in_blocks(
        self, vectors: pa.Array, block_size: int = 2048
    ) -> Iterable[tuple[slice, np.ndarray]]:
        """Yield (row slice, features) for a batch of statistics, `block_size` rows at a time."""
        statistics = lists_as_rows(vectors)
        for start in range(0, len(statistics), block_size):
            yield slice(start, start + block_size), self(
                statistics[start : start + block_size]
            )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the isotonic calibration curve that maps `scores` to `probabilities`."""

    features: FourierFeatures
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: Column | str) -> Column:
        """Return the probability that a text with these `text_statistics` has label 1."""

        def predict_proba(vectors):
            scores = [
                block @ self.weights for _, block in self.features.in_blocks(vectors)
            ]
            return pa.array(
                np.interp(np.concatenate(scores), self.scores, self.probabilities)
            )

        return arrow_udf(predict_proba, "double")(statistics)


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    num_frequencies: int = 192,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the rows of `features_df` (`doc_id`, `statistics`) that have a label.

    `labels` has `doc_id` and a `label` in [0, 1]. Other labels and null ids are ignored, and
    multiple labels per id are averaged. `bandwidth` is in standard deviations of the statistics.
    If there are no labelled rows, the model always predicts 0.5.
    """
    valid_labels = labels.filter(col("label").between(0, 1))
    mean_labels = materialize(
        valid_labels.groupBy("doc_id").agg(avg("label").cast("double").alias("label"))
    )
    train_df = materialize(
        lookup_join(features_df, mean_labels, ["doc_id"]).select("statistics", "label")
    )

    columns = [col("statistics")[i] for i in range(NUM_STATISTICS)]
    moments = (
        train_df.agg(*map(avg, columns), *map(stddev_pop, columns)).fillna(0.0).first()
    )
    mean, stddev = np.reshape(moments, (2, NUM_STATISTICS))
    directions = np.random.default_rng(seed).standard_normal(
        (NUM_STATISTICS, num_frequencies)
    )
    scales = bandwidth * np.where(stddev > 1e-9, stddev, np.inf)
    features = FourierFeatures(mean, directions / scales[:, None])

    num_features = 2 * num_frequencies + 1

    def accumulate_normal_equations(batches):
        sums = np.zeros((num_features, num_features + 1))
        for batch in batches:
            for rows, block in features.in_blocks(batch["statistics"]):
                sums += block.T @ np.column_stack(
                    [block, batch["label"].to_numpy()[rows]]
                )
        return sums

    sums = sum_over_partitions(
        train_df, accumulate_normal_equations, (num_features, num_features + 1)
    )
    gram_inverse = np.linalg.inv(sums[:, :-1] + ridge * np.eye(num_features))
    weights = gram_inverse @ sums[:, -1]
    return QualityModel(
        features, weights, *_fit_calibration(train_df, features, weights, gram_inverse)
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Fit a model to `labels` and return `doc_id` and `score` for each input row.

    Scores depend only on the text. Null and empty texts get the same score, rows with null or
    duplicate ids are scored normally, and empty input produces an empty result.
    """
    features_df = _extract_features(_select_texts(docs, id_column, text_column))
    score = fit_quality_model(features_df, labels).probability("statistics")
    return features_df.select("doc_id", score.alias("score"))


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows whose `score_quality` score is at least `threshold`, without shuffling `docs`.

    For training, statistics are computed only for documents that pass a Bloom filter of label ids.
    """
    texts = _select_texts(docs, id_column, text_column)
    labelled_ids = labels.select(
        col("doc_id").try_cast(texts.schema["doc_id"].dataType)
    )
    candidates = apply_bloom_filter(texts, labelled_ids, passing=True, keys=["doc_id"])
    model = fit_quality_model(_extract_features(candidates), labels)
    return docs.filter(model.probability(text_statistics(text_column)) >= threshold)


def fit_isotonic_curve(
    points: Iterable[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on (weight, x, y) points sorted by ascending x.

    Returns the x values and the non-decreasing weighted least-squares fit to the y values.
    """
    xs, pools = [], []
    for weight, x, y in points:
        xs.append(x)
        pool = np.array([weight * y, weight, 1])
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.array(xs), np.concatenate(
        [np.full(int(n), y / weight) for y, weight, n in pools]
    )


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))


def _extract_features(texts: DataFrame) -> DataFrame:
    return materialize(
        texts.select("doc_id", text_statistics("text").alias("statistics"))
    )


def _fit_calibration(
    train_df: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the isotonic calibration curve on the binned leave-one-out scores of the training set."""

    def score_leave_one_out(vectors, labels):
        scores = np.empty(len(labels))
        for rows, block in features.in_blocks(vectors):
            leverage = np.einsum("ij,ij->i", block @ gram_inverse, block)
            scores[rows] = (block @ weights - leverage * labels.to_numpy()[rows]) / (
                1 - leverage
            )
        return pa.array(np.clip(scores, 0, 1))

    score = arrow_udf(score_leave_one_out, "double")("statistics", "label").alias(
        "score"
    )
    bins_df = (
        train_df.select(score, "label")
        .groupBy(floor(col("score") * _CALIBRATION_STEPS))
        .agg(count("*"), avg("score"), avg("label"))
    )
    return fit_isotonic_curve(
        [row[1:] for row in sorted(bins_df.collect())] or [(1, 0.0, 0.5)]
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, byte_offsets = text_bytes(texts)
    sizes = np.diff(byte_offsets)
    words = Words.of(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, sizes) + data
    histogram = np.bincount(bin_indices, minlength=len(texts) * 256).reshape(-1, 256)
    byte_freqs = histogram / np.maximum(sizes, 1)[:, None]
    text_indices = lengths_to_parent_indices(words.counts)
    lengths = words.ends - words.starts
    hashes = words.hashes()

    def average_per_word(indices, weights=None):
        return np.bincount(indices, weights, len(texts)) / np.maximum(words.counts, 1)

    window_counts = -(-words.counts // _WINDOW_WORDS)
    word_positions = np.arange(len(text_indices)) - words.offsets[text_indices]
    window_ids = (
        lengths_to_offsets(window_counts)[text_indices]
        + word_positions // _WINDOW_WORDS
    )

    def compute_repetition_rate(windows, keys):
        pairs = np.sort(windows << 36 | (keys >> 28).view(np.int64))
        return average_per_word(
            lengths_to_parent_indices(window_counts)[
                pairs[1:][pairs[1:] == pairs[:-1]] >> 36
            ]
        )

    in_same_text = text_indices[2:] == text_indices[:-2]
    trigrams = (hashes[:-2] * GOLDEN_GAMMA + hashes[1:-1]) * GOLDEN_GAMMA + hashes[2:]
    columns = [
        np.sqrt(byte_freqs @ _BYTE_CLASSES),
        -(byte_freqs * np.log(np.maximum(byte_freqs, 1e-12))).sum(axis=1),
        np.log((words.counts + 1) / (words.counts + _WINDOW_WORDS)),
        np.log1p(average_per_word(text_indices, lengths)),
        average_per_word(text_indices[lengths == 1]),
        average_per_word(text_indices[(lengths > 1) & (lengths <= 3)]),
        compute_repetition_rate(window_ids, hashes),
        compute_repetition_rate(window_ids[2:][in_same_text], trigrams[in_same_text]),
    ]
    return rows_as_lists(np.column_stack(columns))
