"""Build a training mix: quality filtering, exact and near deduplication, decontamination, mixing.

Each stage takes a session, the previous stage's output and the data directory, which contains the
`labels` and `benchmark` tables. All stages but the last preserve the input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cabstand.llm import recipe
from cabstand.llm.decontamination import drop_contaminated
from cabstand.llm.exact_dedup import drop_exact_duplicates
from cabstand.llm.frames import materialize_with_cleanup
from cabstand.llm.near_dedup import drop_near_duplicates
from cabstand.llm.quality import drop_low_quality


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents."""
    recipe.use_small_batches(spark)
    return drop_low_quality(
        docs, recipe.load_training_labels(spark, sf_dir), recipe.QUALITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text."""
    recipe.use_small_batches(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    recipe.use_small_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    recipe.use_small_batches(spark)
    return drop_contaminated(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target. Repeats of a document differ in `epoch`."""
    return recipe.create_mixer(docs).documents(recipe.MIX_BUDGET)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    arguments = recipe.add_folder_arguments(
        ArgumentParser(description=__doc__)
    ).parse_args()
    recipe.store(run, arguments.data, arguments.output)
