from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cabstand.llm import queries, recipe
from cabstand.llm.quality import (
    NUM_STATISTICS,
    FourierFeatures,
    drop_low_quality,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_frequencies,
    documents,
    generate_text,
    stored_rows,
)


def labels_frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(8)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(np.zeros(3), rng.normal(size=(3, 20_000)))(points)[
        :, :-1
    ]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    xs, ys = fit_isotonic_curve(
        [(1, 0, 0.1), (1, 1, 0.6), (2, 2, 0.9), (5, 3, 0.0), (1, 4, 1.0)]
    )
    assert xs.tolist() == [0, 1, 2, 3, 4] and np.allclose(ys, [0.1, 0.3, 0.3, 0.3, 1.0])


def test_distributed_fit_matches_ridge_solution_and_learns_circular_boundary(spark):
    points = np.zeros((900, NUM_STATISTICS))
    points[:, :2] = np.random.default_rng(9).normal(size=(900, 2))
    targets = (np.linalg.norm(points, axis=1) < 1.2).astype(int)
    stats_df = spark.createDataFrame(
        pa.table({"doc_id": range(900), "statistics": list(points)})
    )
    labels = labels_frame(spark, enumerate(targets[:600].tolist()))
    model = fit_quality_model(stats_df.repartition(5), labels, bandwidth=1.0, ridge=0.5)

    x_train = model.features(points[:600])
    expected_weights = np.linalg.solve(
        x_train.T @ x_train + 0.5 * np.eye(x_train.shape[1]), x_train.T @ targets[:600]
    )
    assert np.allclose(model.weights, expected_weights, atol=1e-5)
    predictions = sorted(
        stats_df.select("doc_id", model.probability("statistics")).collect()
    )
    assert np.mean((np.array(predictions)[600:, 1] - targets[600:]) ** 2) < 0.04


def test_held_out_labels_are_predicted_and_excluded_from_training(spark, library):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, library).collect()
    }
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = stored_rows(library, "labels", "doc_id", "quality")
    is_correct = [
        scores[key].predicted == label for key, label in labels if scores[key].held_out
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.95
    training_labels = recipe.load_training_labels(spark, library).collect()
    assert not any(scores[row.doc_id].held_out for row in training_labels)


def test_concatenated_high_quality_documents_score_high(spark, library):
    rows = stored_rows(library, "documents", "doc_id", "text")
    high_quality_ids = {
        key
        for key, label in stored_rows(library, "labels", "doc_id", "quality")
        if label
    }
    long_text = "\n".join(
        [text for doc_id, text in rows if doc_id in high_quality_ids] * 8
    )
    docs = documents(spark, [*rows, (-1, long_text)])
    labels = recipe.load_training_labels(spark, library)
    assert score_quality(docs, labels).filter("doc_id = -1").first().score > 0.9


def test_edge_case_scores_depend_only_on_text(spark):
    high_quality = [(100 + n, generate_text(n), "a") for n in range(40)]
    low_quality = [
        (200 + n, generate_text(n).replace(" ", "$$$ "), "a") for n in range(40)
    ]
    rows = [
        *high_quality,
        *low_quality,
        *EDGE_CASE_ROWS,
        (300, high_quality[0][1], "b"),
    ]
    label_rows = [
        (doc_id, int(doc_id < 200))
        for doc_id, *_ in high_quality[:30] + low_quality[:30]
    ]
    labels = labels_frame(
        spark, label_rows * 2 + [(None, 0), (130, None), (131, -4), (999, 0)]
    )
    docs = documents(spark, rows)
    scored_rows = score_quality(docs, labels).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert scores[1] == scores[2] and scores[100] == pytest.approx(scores[300])

    filtered_df = drop_low_quality(docs, labels, 0.3).filter(
        "doc_id BETWEEN 100 AND 299"
    )
    assert filtered_df.columns == docs.columns and row_frequencies(
        filtered_df, "doc_id", "text", "source"
    ) == Counter(high_quality)


def test_filter_applies_score_threshold_with_int32_label_ids(spark, library):
    docs = recipe.read_table(spark, library, "documents")
    labels = recipe.load_training_labels(spark, library).selectExpr(
        "int(doc_id) AS doc_id", "label"
    )
    expected = row_frequencies(
        score_quality(docs, labels).filter("score >= 0.3"), "doc_id"
    )
    assert 0 < len(expected) < docs.count()
    assert row_frequencies(drop_low_quality(docs, labels, 0.3), "doc_id") == expected


def test_scores_default_to_half_without_labels(spark, odd_docs, no_docs):
    empty_labels = labels_frame(spark, [])
    assert row_frequencies(score_quality(odd_docs, empty_labels), "score") == {
        (0.5,): len(EDGE_CASE_ROWS)
    }
    assert score_quality(no_docs, empty_labels).collect() == []
