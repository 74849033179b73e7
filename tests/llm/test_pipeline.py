from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_on_whitespace,
)

BENCHMARK_ITEM = generate_text(999, 30)
CLEAN_DOCS = [(100 + n, generate_text(n), f"source {n % 3}") for n in range(90)]
LOW_QUALITY_DOCS = [
    (200 + n, generate_text(500 + n).replace(" ", "%%% "), "source 0")
    for n in range(40)
]
DUPLICATE_DOC = (20, CLEAN_DOCS[0][1], "source 1")
NEAR_DUPLICATE_DOC = (21, CLEAN_DOCS[1][1] + " bace", "source 1")
CONTAMINATED_DOC = (
    22,
    f"{generate_text(600, 45)} {BENCHMARK_ITEM} {generate_text(601, 45)}",
    "source 2",
)


def write_folder(spark, data_dir, rows) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labelled_ids = [doc_id for doc_id, *_ in CLEAN_DOCS[::2] + LOW_QUALITY_DOCS[::2]]
    labels = [int(doc_id < 200) for doc_id in labelled_ids]
    pq.write_table(
        pa.table({"doc_id": labelled_ids, "quality": labels}),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path, monkeypatch):
    data_dir = write_folder(
        spark,
        tmp_path,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            DUPLICATE_DOC,
            NEAR_DUPLICATE_DOC,
            CONTAMINATED_DOC,
            *EDGE_CASE_ROWS[:12],
        ],
    )
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, data_dir):
            stage_inputs.append(docs.collect())
            return stage(spark, docs, data_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    mixed_df = corpus_pipeline.run(spark, data_dir)

    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == str(8 << 20)
    ids_by_stage = [
        {row.doc_id for row in rows if (row.doc_id or 0) >= 20} for rows in stage_inputs
    ]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [
        {doc_id for doc_id, *_ in LOW_QUALITY_DOCS},
        {20},
        {21},
        {22},
    ]
    assert all(
        [*rows[0].asDict(), "epoch"] == mixed_df.columns for rows in stage_inputs
    )
    word_counts = [
        sum(len(split_on_whitespace(r.text)) for r in rows)
        for rows in (stage_inputs[-1], mixed_df.collect())
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).collect() == []
