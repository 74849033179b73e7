"""Production settings shared by the corpus queries and the corpus pipeline."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cabstand.files import literal_pattern
from cabstand.llm.mixing import Mixer, assign_cyclic_weights
from cabstand.scratch import scratch_space
from cabstand.session import build_session

QUALITY_THRESHOLD = 0.3
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_PASSES = 2
TOKENIZER_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_pattern(f"{data_dir}/{name}.parquet"))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    Each batch occupies JVM heap, off-heap and Python worker memory at the same time.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def is_quality_holdout() -> Column:
    """Return whether a document is in the quality classifier's holdout set (one fold of five)."""
    return _in_fold(0, of=5)


def is_language_holdout() -> Column:
    """Return whether a document is in the language model's holdout set (one fold of seven)."""
    return _in_fold(2, of=7)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~is_quality_holdout())
    return labels.select("doc_id", col("quality").alias("label"))


def create_mixer(docs: DataFrame) -> Mixer:
    return Mixer(
        docs, assign_cyclic_weights(docs, MIX_WEIGHTS), [MIX_BUDGET], MIX_PASSES
    )


def add_folder_arguments(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("data", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the result")
    return parser


def store(
    query: Callable[[SparkSession, str], DataFrame], data_dir: str, output_dir: str
) -> None:
    """Run a query as a standalone job, write the result to Parquet and clean up scratch data."""
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_space():
        query(spark, data_dir).write.parquet(output_dir)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, given `of` folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
