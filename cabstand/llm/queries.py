"""Queries that run the corpus operators on a data folder with production settings.

The folder contains `documents` (doc_id, text, source), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `conversations` (conv_id, turn, role, text), each as `<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    transform,
)

from cabstand.llm import recipe
from cabstand.llm.chat import build_prefix_examples
from cabstand.llm.credentials import GENERAL_DETECTORS, scan_secrets
from cabstand.llm.decontamination import count_leaks
from cabstand.llm.exact_dedup import group_duplicates
from cabstand.llm.language import LanguageModel
from cabstand.llm.licenses import scan_licenses
from cabstand.llm.near_dedup import group_near_duplicates
from cabstand.llm.quality import score_quality
from cabstand.llm.recipe import read_table
from cabstand.llm.tokens import count_tokens


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report license mentions and notices per document; `score` is the max notice containment."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    mention_labels = col("mentions.label")
    notice_labels = col("notices.label")
    return scanned.select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        _join_distinct_labels(mention_labels).alias("base_labels"),
        _join_distinct_labels(concat(mention_labels, notice_labels)).alias("labels"),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
        size("notices").cast("long").alias("n_notices"),
    )


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Build one formatted example per assistant reply, with the reply's span as the loss mask."""
    return build_prefix_examples(read_table(spark, folder, "conversations"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner.

    `spans` lists all general detector findings, plus known-format ones that may be real credentials.
    """
    scanned = scan_secrets(read_table(spark, folder, "documents"), "doc_id", "source")
    general_kinds = [detector.kind for detector in GENERAL_DETECTORS]

    def count_findings(field: str, value: str) -> Column:
        matches = F.filter("findings", lambda f: f[field] == value)
        return size(matches).cast("long").alias(f"n_{value}")

    def format_spans(*verdicts: str) -> Column:
        matches = F.filter(
            "findings", lambda f: f.kind.isin(general_kinds) | f.verdict.isin(*verdicts)
        )
        formatted = transform(matches, lambda f: concat_ws(":", f.kind, f.start, f.end))
        return array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(count_findings("kind", kind) for kind in general_kinds),
        sha2(format_spans(), 256).alias("base_sha256"),
        format_spans("live", "shared").alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "shared", "example", "placeholder")
        ),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination per document, with the leak count and minimum edit distance."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    contaminated = (col("n_leaks") > 0).alias("contaminated")
    return count_leaks(docs, items).select(
        "doc_id", contaminated, "n_leaks", "distance"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to the training mix."""
    return recipe.create_mixer(read_table(spark, folder, "documents")).decisions(
        recipe.MIX_BUDGET
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the retained document of its exact-duplicate group."""
    groups = group_duplicates(read_table(spark, folder, "documents"))
    digest = lower(F.hex("digest")).alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to its near-duplicate cluster, identified by the retained document's id."""
    clusters = group_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.select("doc_id", "class_id", "class_size", "kept")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on non-holdout labels."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, recipe.load_training_labels(spark, folder)).select(
        "doc_id",
        recipe.is_quality_holdout().alias("held_out"),
        "score",
        (col("score") >= recipe.QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a language model trained on the non-holdout documents."""
    docs = read_table(spark, folder, "documents")
    is_holdout = recipe.is_language_holdout()
    scores = LanguageModel.fit(docs.filter(~is_holdout)).score(docs)
    perplexity = F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity")
    return scores.select(
        "doc_id", is_holdout.alias("held_out"), *scores.columns[1:], perplexity
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and where to truncate it to fit the context window.

    `tokenizers` is the model file's directory and defaults to `$TOKENIZER_DIR`.
    """
    recipe.use_small_batches(spark)
    model_path = os.path.join(
        tokenizers or os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE
    )
    counts = count_tokens(
        read_table(spark, folder, "documents"), model_path, recipe.TOKEN_LIMIT
    )
    over_limit = (col("n_tokens") > recipe.TOKEN_LIMIT).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "fit_chars", "fit_tokens"
    )


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
