"""Exact deduplication within a batch of documents and against immutable snapshots of earlier ones.

Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty. A
snapshot stores its digests in buckets, with one binary fuse filter per bucket. A batch's digests
are prefiltered, and only those that pass are joined with the buckets. Duplicate digests within the
batch are grouped separately. Texts are fetched only for these two kinds of candidates and compared
byte for byte, so a digest collision never merges distinct texts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    translate,
    xxhash64,
)

from cabstand.files import literal_pattern
from cabstand.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    bloom_join,
    filter_kept_documents,
    with_row_id,
    materialize_with_cleanup,
)
from cabstand.llm.fuse import FuseFilter
from cabstand.llm.text import or_empty
from cabstand.operators.joins import lookup_join, null_safe_join
from cabstand.scratch import materialize, scratch_space
from cabstand.sinks.stores import file_writer

KEYS_PER_BUCKET = 1_000_000

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of documents with its persisted digest entries and fuse filters."""

    texts: DataFrame
    entries: DataFrame
    filters: DataFrame

    @classmethod
    def seal(
        cls,
        docs: DataFrame,
        folder: str,
        keys_per_bucket: int = KEYS_PER_BUCKET,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> Snapshot:
        """Write an index of `docs` to `folder`, which must not already contain one."""
        with scratch_space():
            entries = materialize(
                _build_digest_entries(_select_texts(docs, id_column, text_column))
            )
            entries, filters = _build_index(entries, keys_per_bucket)
            file_writer(entries, ["bucket"]).parquet(f"{folder}/entries")
            filters.write.parquet(f"{folder}/filters")
        return cls.open(docs, folder, id_column, text_column)

    @classmethod
    def open(
        cls,
        docs: DataFrame,
        folder: str,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> Snapshot:
        """Load a snapshot written by `seal`. `docs` must be the same documents that it indexed."""
        spark = docs.sparkSession
        texts = _select_texts(docs, id_column, text_column)
        schema = (
            _build_digest_entries(texts).withColumn("bucket", _assign_bucket(1)).schema
        )
        entries = spark.read.schema(schema).parquet(
            literal_pattern(f"{folder}/entries")
        )
        return cls(
            texts, entries, spark.read.parquet(literal_pattern(f"{folder}/filters"))
        )

    def screen(self, digests: DataFrame) -> DataFrame:
        """Return the digests that pass the filter for their `bucket`. Input must be distinct."""
        buckets = self.filters.agg(F.max("buckets")).first()[0] or 1

        def probe_filter(probes, filters):
            if not len(probes) or not len(filters):
                return pa.schema(
                    {"bucket": pa.int64(), "digest": pa.binary()}
                ).empty_table()
            (filter_row,) = filters.to_pylist()
            cells = np.frombuffer(filter_row["cells"], np.uint16)
            fuse = FuseFilter(filter_row["seed"], filter_row["segment_bits"], cells)
            return probes.filter(fuse.may_contain(_extract_keys(probes))).select(
                ["bucket", "digest"]
            )

        # Salt the buckets to split up the probes when the batch is much larger than the snapshot.
        n_salts = math.ceil(digests.count() / (buckets * KEYS_PER_BUCKET)) or 1
        salt = pmod(F.hash("digest"), n_salts).alias("share")
        probes = digests.select("digest", _hash_digest(), _assign_bucket(buckets), salt)
        filters = self.filters.withColumn("share", explode(lit(list(range(n_salts)))))
        cogrouped = probes.groupBy("bucket", "share").cogroup(
            filters.groupBy("bucket", "share")
        )
        return cogrouped.applyInArrow(probe_filter, "bucket long, digest binary")

    def entries_with(self, digests: DataFrame) -> DataFrame:
        """Return entries matching the distinct `digests`, reading only buckets with filter hits."""
        positives = materialize(self.screen(digests))
        buckets = [
            row.bucket for row in positives.select("bucket").distinct().collect()
        ]
        entries = self.entries.filter(col("bucket").isin(buckets)).drop("bucket")
        return bloom_join(entries, positives, "semi", ["digest"])


def find_duplicates(
    batch: DataFrame,
    snapshots: Sequence[Snapshot] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find duplicates for a new batch, with the same output as `group_duplicates`. Matching
    snapshot rows count towards `group_size` and are kept in preference to any batch row.
    """

    def compute_groups() -> DataFrame:
        texts = _select_texts(batch, id_column, text_column)
        entries = with_row_id(_build_digest_entries(texts))
        counts = materialize(entries.groupBy("digest").count())
        candidates = counts.filter("count > 1").select("digest")
        all_entries = entries
        for snapshot in snapshots:
            snapshot_matches = materialize(snapshot.entries_with(counts))
            candidates = candidates.union(snapshot_matches.select("digest"))
            all_entries = all_entries.unionByName(
                snapshot_matches, allowMissingColumns=True
            )
            texts = texts.unionByName(snapshot.texts)
        return _resolve_duplicates(all_entries, candidates, texts)

    return materialize_with_cleanup(batch.sparkSession, compute_groups)


def group_duplicates(
    docs: DataFrame,
    n_batches: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document key, `keep_id`, `group_size`, `kept` and `digest` for each input row.

    The corpus is processed in `n_batches` batches, each checked against snapshots of the earlier
    ones; the batch count does not affect the result. Each duplicate group keeps exactly one row,
    the one with the largest id (null sorts lowest), even if that row is itself duplicated. Null
    and empty texts form one group. Empty input returns an empty result.
    """

    def compute_groups() -> DataFrame:
        texts = _select_texts(docs, id_column, text_column)
        entries = with_row_id(_build_digest_entries(texts))
        batch_id = pmod(xxhash64(*DOCUMENT_KEY), n_batches).alias("batch")
        counts = materialize(entries.groupBy(batch_id, "digest").count())
        candidates, snapshots = [counts.filter("count > 1")], []
        for batch in range(n_batches):
            digests = counts.filter(col("batch") == batch).select("digest")
            candidates += [snapshot.entries_with(digests) for snapshot in snapshots]
            if batch < n_batches - 1:
                bucketed, filters = _build_index(digests, KEYS_PER_BUCKET)
                snapshots.append(Snapshot(texts, bucketed, materialize(filters)))
        digests = reduce(DataFrame.union, (df.select("digest") for df in candidates))
        return _resolve_duplicates(entries, digests, texts)

    return materialize_with_cleanup(docs.sparkSession, compute_groups)


def drop_exact_duplicates(
    docs: DataFrame,
    snapshots: Sequence[Snapshot] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate `docs` by text, keeping the largest id and dropping texts found in a snapshot."""
    columns = {"id_column": id_column, "text_column": text_column}
    decisions = (
        find_duplicates(docs, snapshots, **columns)
        if snapshots
        else group_duplicates(docs, **columns)
    )
    return filter_kept_documents(docs, decisions, **columns)


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the text with A-Z lowercased.

    Uses an Arrow UDF because Spark's `translate` is many times more expensive than the hash.
    """

    def hash_texts(texts):
        hashes = [hashlib.sha256(text.as_py().lower()).digest() for text in texts]
        return pa.array(hashes, pa.binary())

    return arrow_udf(hash_texts, "binary")(text.cast("binary"))


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        *document_key(id_column, text_column), or_empty(text_column).alias("text")
    )


def _build_digest_entries(texts: DataFrame) -> DataFrame:
    return texts.select(*DOCUMENT_KEY, text_digest(col("text")).alias("digest"))


def _hash_digest() -> Column:
    return xxhash64("digest").alias("key")


def _assign_bucket(buckets: int) -> Column:
    return pmod(_hash_digest(), buckets).alias("bucket")


def _extract_keys(rows: pa.Table) -> np.ndarray:
    return rows["key"].to_numpy().view(np.uint64)


def _build_index(
    entries: DataFrame, keys_per_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return the entries with a `bucket` column, and a filter over each bucket's distinct keys."""
    buckets = math.ceil(entries.count() / keys_per_bucket) or 1

    def build_filter(keys):
        fuse = FuseFilter.build(_extract_keys(keys))
        filter_fields = {
            "seed": fuse.seed,
            "segment_bits": fuse.segment_bits,
            "cells": bytes(fuse.cells),
        }
        bucket_fields = {"bucket": keys["bucket"][0].as_py(), "buckets": buckets}
        return pa.Table.from_pylist([bucket_fields | filter_fields])

    keys = entries.select(_assign_bucket(buckets), _hash_digest()).distinct()
    schema = "bucket long, buckets long, seed long, segment_bits long, cells binary"
    return entries.select("*", _assign_bucket(buckets)), keys.groupBy(
        "bucket"
    ).applyInArrow(build_filter, schema)


def _resolve_duplicates(
    entries: DataFrame, candidates: DataFrame, texts: DataFrame
) -> DataFrame:
    """Group entries with candidate digests by text bytes. All other entries are singleton groups.

    Entries with a null `row` come from a snapshot. They take precedence within their groups and
    are excluded from the result.
    """
    rank = struct(col("row").isNull().alias("is_published"), "doc_id", "row")
    documents = materialize(
        lookup_join(
            entries, materialize(candidates.distinct()), ["digest"], spread_by=["row"]
        )
        .groupBy(*DOCUMENT_KEY, "digest")
        .agg(F.max(rank).alias("rank"))
    )
    members = _with_duplicate_groups(documents, texts).select(
        *DOCUMENT_KEY, "keeper", "group_size"
    )
    survivor = coalesce("keeper", rank)
    return null_safe_join(
        entries.filter("row IS NOT NULL"), members, DOCUMENT_KEY, "left"
    ).select(
        *DOCUMENT_KEY,
        survivor["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        survivor["row"].eqNullSafe(col("row")).alias("kept"),
        "digest",
    )


def _with_duplicate_groups(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """Add `keeper` and `group_size` to each document, grouping by normalized text bytes.

    A digest that maps to a single text is used as the join key. Only documents with colliding
    digests have their text fetched again and are joined to their groups on the text bytes.
    """
    groups = materialize(
        _aggregate_duplicate_groups(_with_normalized_text(documents, texts)).drop(
            "text"
        )
    )
    collisions = materialize(
        groups.groupBy("digest").count().filter("count > 1").drop("count")
    )
    if collisions.isEmpty():
        return lookup_join(documents, groups, ["digest"], spread_by=DOCUMENT_KEY)
    collision_free_groups = materialize(groups.join(collisions, "digest", "anti"))
    colliding_docs = materialize(
        lookup_join(documents, collisions, ["digest"], spread_by=DOCUMENT_KEY)
    )
    colliding_docs = materialize(_with_normalized_text(colliding_docs, texts))
    by_digest = lookup_join(
        documents, collision_free_groups, ["digest"], spread_by=DOCUMENT_KEY
    )
    by_bytes = lookup_join(
        colliding_docs,
        materialize(_aggregate_duplicate_groups(colliding_docs)),
        ["digest", "text"],
        spread_by=DOCUMENT_KEY,
    )
    return by_digest.unionByName(by_bytes.drop("text").distinct())


def _with_normalized_text(documents: DataFrame, texts: DataFrame) -> DataFrame:
    normalized = translate("text", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).cast(
        "binary"
    )
    return bloom_join(texts, documents).withColumn("text", normalized)


def _aggregate_duplicate_groups(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest", "text").agg(
        F.max("rank").alias("keeper"), count("*").alias("group_size")
    )
