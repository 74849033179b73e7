"""Find near duplicates with weighted MinHash LSH over TF-IDF shingles and exact weighted Jaccard.

Two texts are joined by an edge if they share an LSH band and meet the similarity threshold. Each
connected component is a duplicate class. Candidate pairs within a bucket are never materialized,
yet no edge that would merge two components is missed:

1. Exact duplicates are collapsed into one node.
2. Each node is assigned a hub, the most connected node in its buckets. A hub's nodes are verified
   together with the hub in bounded-size blocks, which merges a large cluster in linear time.
3. Buckets that still span multiple components are verified in tiles (pairs of blocks). A tile only
   receives nodes that share a bucket with a different component in that tile.

Within a task, a pair is skipped if it is already in the same component, or if too little of its
shingle weight occurs in other texts for it to meet the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from cabstand.errors import SettingsError
from cabstand.llm.components import connected_components, relabel
from cabstand.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    bloom_join,
    filter_kept_documents,
    with_row_id,
    materialize_with_cleanup,
    apply_bloom_filter,
)
from cabstand.llm.shingles import IdfWeights, fit_idf_weights, compute_weighted_minhash
from cabstand.llm.text import (
    GOLDEN_GAMMA,
    lists_as_rows,
    lengths_to_offsets,
    lengths_to_parent_indices,
    map_text_slices,
    concat_ranges,
    sanitize_utf8,
    rows_as_lists,
    mix64,
)
from cabstand.operators.joins import lookup_join
from cabstand.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair at the threshold shares a band with probability 0.998, and a pair at
    0.9 almost certainly does. `floor_share` sets the IDF floor. `block_bytes` is the average text
    size of a block; it bounds task memory and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 21
    band_samples: int = 6
    floor_share: float = 0.001
    block_bytes: int = 2 << 20
    seed: int = 0


def group_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document key, `class_id`, `class_size` and `kept` flag for each input row.

    Exactly one row per class is kept: the one with the largest id (nulls sort first), which becomes
    the `class_id`. A text shorter than a shingle matches only texts with the same words, so null
    and blank texts form one class. Empty input returns an empty result.
    """
    fractions = likeness.threshold, likeness.floor_share
    sizes = (
        likeness.shingle_words,
        likeness.bands,
        likeness.band_samples,
        likeness.block_bytes,
    )
    if min(*fractions, *sizes) <= 0 or max(fractions) > 1:
        raise SettingsError(
            f"sizes and shares must be positive, and shares at most 1: {likeness}"
        )

    def compute_classes() -> DataFrame:
        text = col(text_column).alias("text")
        texts = docs.select(*document_key(id_column, text_column), text)
        weighting = fit_idf_weights(texts, likeness.shingle_words, likeness.floor_share)
        bands = map_text_slices(
            partial(band_keys, weighting, likeness), "array<long>", "text"
        )
        size = octet_length("text").alias("bytes")
        signatures = texts.select(*DOCUMENT_KEY, size, bands.alias("bands"))
        signatures = with_row_id(signatures.withColumn("band_key", xxhash64("bands")))
        nodes = signatures.groupBy("text_key", "band_key", "bytes", "bands").agg(
            F.max(struct("doc_id", col("row").alias("node"))).alias("last"),
            count("*").alias("count"),
        )
        nodes = materialize(nodes.select("*", "last.*"))
        verifier = _Verifier(weighting, likeness.threshold)
        labels = _find_components(nodes, texts, verifier, likeness.block_bytes)
        return _assign_duplicate_classes(signatures, nodes, labels)

    return materialize_with_cleanup(docs.sparkSession, compute_classes)


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping the row that `group_near_duplicates` selects for each class."""
    classes = group_near_duplicates(docs, likeness, id_column, text_column)
    return filter_kept_documents(docs, classes, id_column, text_column)


def band_keys(
    weighting: IdfWeights, likeness: SimilarityConfig, texts: pa.Array
) -> pa.Array:
    """Return each text's LSH bucket key for every band."""
    shape = len(texts), likeness.bands, likeness.band_samples
    samples = compute_weighted_minhash(
        weighting.vectors(texts), shape[1] * shape[2], likeness.seed
    )
    keys = np.arange(likeness.bands, dtype=np.uint64)
    for sample in np.moveaxis(samples.reshape(shape), 2, 0):
        keys = mix64(keys * GOLDEN_GAMMA + sample)
    return rows_as_lists(keys.view(np.int64))


def _find_components(
    nodes: DataFrame, texts: DataFrame, verifier: _Verifier, block_bytes: int
) -> DataFrame:
    members = _find_bucket_members(nodes)
    candidates = _with_texts(nodes.join(members, "node", "semi"), texts)
    blocked = _assign_blocks(_with_hubs(members), ["hub"], block_bytes)
    tile_nodes = blocked.select(
        explode(array("node", "hub")).alias("node"), "block"
    ).distinct()
    tile_nodes = tile_nodes.withColumns(
        {"component": col("node"), "other_block": col("block")}
    )
    labels = connected_components(verifier.links(tile_nodes, candidates))

    unresolved = _find_unresolved_nodes(blocked, labels)
    if unresolved.isEmpty():
        return labels
    # Put nodes outside their hub's component in separate blocks, so that blocks from the same
    # cluster need not be compared with each other.
    unresolved = unresolved.withColumn("is_stray", col("component") != col("hub"))
    tile_nodes = _assign_tiles(
        _assign_blocks(unresolved, ["hub", "is_stray"], block_bytes)
    )
    merged = connected_components(verifier.links(tile_nodes, candidates))
    return materialize(relabel(labels, "component", merged).union(merged))


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with their shared `buckets` and summed bucket sizes."""
    exploded = nodes.select("node", "bytes", explode("bands").alias("bucket"))
    sizes = materialize(exploded.groupBy("bucket").count().filter("count > 1"))
    exploded = apply_bloom_filter(exploded, sizes, passing=True, keys=["bucket"])
    collisions = lookup_join(
        exploded, sizes, ["bucket"], spread_by=["node"], key_counts=sizes
    )
    return materialize(
        collisions.groupBy("node", "bytes").agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("connections")
        )
    )


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    node_keys = materialize(nodes.select(*DOCUMENT_KEY, "node", "bands"))
    df = bloom_join(texts, node_keys).select(
        "node", "bands", sanitize_utf8("text").alias("text")
    )
    df = materialize(df)
    # Only duplicate input rows match twice, so avoid shuffling the texts when there are none.
    return df if df.count() == node_keys.count() else materialize(df.distinct())


def _explode_buckets(members: DataFrame) -> DataFrame:
    return members.withColumn("bucket", explode("buckets")).drop("buckets")


def _with_hubs(members: DataFrame) -> DataFrame:
    exploded = _explode_buckets(members)
    hub = F.max(struct("connections", "node")).alias("hub")
    hubs = materialize(exploded.groupBy("bucket").agg(hub, count("*").alias("count")))
    return materialize(
        lookup_join(exploded, hubs, ["bucket"], spread_by=["node"], key_counts=hubs)
        .groupBy("node", "bytes")
        .agg(collect_list("bucket").alias("buckets"), F.max("hub")["node"].alias("hub"))
    )


def _assign_blocks(
    members: DataFrame, keys: Sequence[str], block_bytes: int
) -> DataFrame:
    """Add a `block` id by hash-partitioning each `keys` group into about `block_bytes` each."""
    num_splits = ceil(F.sum(col("bytes") + 256) / block_bytes).alias("splits")
    groups = materialize(
        members.groupBy(*keys).agg(num_splits, count("*").alias("count"))
    )
    joined_df = lookup_join(
        members, groups, keys, spread_by=["node"], key_counts=groups
    )
    block = xxhash64(*keys, pmod(xxhash64("node"), col("splits")))
    return materialize(joined_df.select(*members.columns, block.alias("block")))


def _find_unresolved_nodes(blocked: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the nodes in buckets that span both multiple components and multiple blocks."""
    labelled = relabel(
        blocked.withColumn("component", col("node")), "component", labels
    )
    exploded = _explode_buckets(materialize(relabel(labelled, "hub", labels)))
    pending = (F.min("component") < F.max("component")) & (
        F.min("block") < F.max("block")
    )
    buckets = exploded.groupBy("bucket").agg(
        pending.alias("is_open"), count("*").alias("count")
    )
    buckets = materialize(buckets.filter("is_open"))
    return materialize(
        lookup_join(
            exploded, buckets, ["bucket"], spread_by=["node"], key_counts=buckets
        )
        .groupBy("node", "bytes", "component", "hub")
        .agg(collect_list("bucket").alias("buckets"))
    )


def _assign_tiles(blocked: DataFrame) -> DataFrame:
    """Pair each node with every `other_block` where it shares a bucket with another component."""
    exploded = _explode_buckets(blocked)
    blocks = exploded.groupBy("bucket", col("block").alias("other_block")).agg(
        F.min("component").alias("least"), F.max("component").alias("greatest")
    )
    return (
        lookup_join(exploded, materialize(blocks), ["bucket"], spread_by=["node"])
        .filter("least != component OR greatest != component")
        .select("node", "component", "block", "other_block")
        .distinct()
    )


def _assign_duplicate_classes(
    df: DataFrame, nodes: DataFrame, labels: DataFrame
) -> DataFrame:
    content_keys = ["text_key", "band_key"]
    nodes = nodes.select(*content_keys, "last", "count", col("node").alias("component"))
    nodes = materialize(relabel(nodes, "component", labels))
    classes = nodes.groupBy("component").agg(
        F.max("last").alias("keeper"),
        F.sum("count").alias("class_size"),
        count("*").alias("count"),
    )
    classes = materialize(classes.filter("class_size > 1"))
    grouped = lookup_join(
        nodes,
        classes.drop("count"),
        ["component"],
        spread_by=content_keys,
        key_counts=classes,
    )
    grouped = materialize(
        grouped.select(*content_keys, "keeper", "class_size", "count")
    )
    df = df.select("doc_id", "row", *content_keys)
    representative = coalesce("keeper", struct("doc_id", col("row").alias("node")))
    return lookup_join(
        df, grouped, content_keys, "left", ["row"], key_counts=grouped
    ).select(
        *DOCUMENT_KEY,
        representative["doc_id"].alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (representative["node"] == col("row")).alias("kept"),
    )


@dataclass(frozen=True)
class _Verifier:
    weighting: IdfWeights
    threshold: float

    def links(self, tile_nodes: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return enough edges between components to connect every verified pair in each tile."""
        blocks = "block", "other_block"
        tile_nodes = tile_nodes.withColumns(
            {"low": least(*blocks), "high": greatest(*blocks)}
        )
        tiles = tile_nodes.join(candidates, "node").groupBy("low", "high")
        return tiles.applyInArrow(lambda tile: self._tile_links(tile), "a long, b long")

    def _tile_links(self, tile: pa.Table) -> pa.Table:
        text_idx, shingles, weights = self.weighting.vectors(
            tile["text"].combine_chunks()
        )
        totals = np.bincount(text_idx, weights)
        unique_shingles, shingles = np.unique(shingles, return_inverse=True)
        is_high = tile["block"].to_numpy() != tile["low"].to_numpy()
        is_single_block = tile["low"][0] == tile["high"][0]
        doc_freq = np.bincount(shingles)
        high_freq = np.bincount(shingles, is_high[text_idx])
        is_shared = (
            doc_freq > 1
            if is_single_block
            else (high_freq > 0) & (high_freq < doc_freq)
        )
        mask = is_shared[shingles]
        text_idx, shingles, weights = text_idx[mask], shingles[mask], weights[mask]
        shared, sizes = (np.bincount(text_idx, w, len(tile)) for w in (weights, None))
        offsets = lengths_to_offsets(sizes)
        bands = lists_as_rows(tile["bands"])

        def meets_threshold(overlap, node, others):
            return overlap >= (self.threshold - 1e-9) * (
                totals[node] + totals[others] - overlap
            )

        initial = tile["component"].to_numpy()
        labels = initial.copy()
        dense = np.zeros(len(unique_shingles))
        visit_order = np.argsort(-shared / totals, kind="stable")
        for i, node in enumerate(visit_order):
            others = visit_order[i + 1 :]
            others = others[labels[others] != labels[node]]
            if not len(others):
                break
            others = others[is_single_block | (is_high[others] != is_high[node])]
            others = others[
                meets_threshold(np.minimum(shared[node], shared[others]), node, others)
            ]
            others = others[(bands[others] == bands[node]).any(axis=1)]
            node_entries = slice(offsets[node], offsets[node + 1])
            other_entries = concat_ranges(offsets[others], sizes[others])
            dense[shingles[node_entries]] = weights[node_entries]
            minima = np.minimum(dense[shingles[other_entries]], weights[other_entries])
            dense[shingles[node_entries]] = 0
            overlaps = np.bincount(
                lengths_to_parent_indices(sizes[others]), minima, len(others)
            )
            merged = np.append(
                labels[others[meets_threshold(overlaps, node, others)]], labels[node]
            )
            labels[np.isin(labels, merged)] = merged.min()
        return pa.table(
            {"a": initial[initial != labels], "b": labels[initial != labels]}
        )
