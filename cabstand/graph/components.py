"""Strongly connected components of the main routes: sets of zones within which cabs circulate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from cabstand.graph.flows import EDGE_COLUMNS, aggregate_zone_totals
from cabstand.scratch import materialize

_HOPS_PER_CHECK = 4


def find_zone_components(flows: DataFrame, share_denominator: int = 20) -> DataFrame:
    """Return each zone's component, its size, and whether it `is_closed` (no outgoing main route).

    A main route leads to another zone and carries at least `1 / share_denominator` of its origin's
    trips. A component's ID is its smallest zone ID.
    """
    zones = materialize(aggregate_zone_totals(flows))
    main_routes = materialize(
        flows.join(zones, col("source") == col("locationid"))
        .filter(col("source") != col("target"))
        .filter(col("trips") * share_denominator >= col("pickups"))
        .select(*EDGE_COLUMNS)
    )
    members = find_strongly_connected_components(
        zones.select(col("locationid").alias("node")), main_routes
    )
    outgoing_edges = _join_endpoint_labels(main_routes, members).filter(
        col("source_label") != col("target_label")
    )
    open_components = outgoing_edges.select(
        col("source_label").alias("label"), lit(False).alias("is_closed")
    )
    components = (
        members.groupBy("label")
        .agg(F.min("node").alias("component_id"), count("*").alias("component_size"))
        .join(open_components.distinct(), "label", "left")
        .fillna(True, ["is_closed"])
    )
    return (
        members.join(components, "label")
        .drop("label")
        .withColumnRenamed("node", "locationid")
    )


def find_strongly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each integer `node` a `label`, the representative node of its component.

    Each node finds its minimum-hash ancestor and descendant. If they are the same node, that is
    its label. Nodes in a component share the same pair, so the search repeats on unresolved nodes
    after dropping edges between different pairs. The state is two integers per node; the
    transitive closure is never built.
    """
    upstream = col("label.upstream")
    downstream = col("label.downstream")
    assignments = nodes.select("node", lit(None).alias("label"))
    while not (edges := materialize(_trim_dangling_edges(edges))).isEmpty():
        labels = _propagate_min_labels(edges)
        assignments = assignments.union(
            labels.filter(upstream == downstream).select("node", upstream)
        )
        unresolved = _join_endpoint_labels(edges, labels.filter(upstream != downstream))
        edges = unresolved.filter(col("source_label") == col("target_label")).select(
            *EDGE_COLUMNS
        )
    label = coalesce(F.min("label"), "node").alias("label")
    return materialize(assignments.groupBy("node").agg(label))


def _trim_dangling_edges(edges: DataFrame) -> DataFrame:
    """Drop edges from nodes with in-degree 0 or to nodes with out-degree 0; they are in no cycle."""
    nodes_with_incoming = edges.select(col("target").alias("source")).distinct()
    nodes_with_outgoing = edges.select(col("source").alias("target")).distinct()
    trimmed = edges.join(nodes_with_incoming, "source", "left_semi").join(
        nodes_with_outgoing, "target", "left_semi"
    )
    return trimmed.select(*EDGE_COLUMNS)


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Label each node with its minimum-hash ancestor (`upstream`) and descendant (`downstream`).

    A node's current label also defines a shortcut edge from that label to the node. Labels
    propagate along these shortcuts too, so a long chain needs far fewer iterations than it has
    nodes. IDs that increase along the chain would defeat this, so nodes are ranked by a hash that
    is collision-free for integers.
    """
    forward, min_label, source, target = map(col, ("forward", "first", *EDGE_COLUMNS))
    bidirectional_edges = edges.select(
        lit(True).alias("forward"), source, target
    ).union(edges.select(lit(False), target, source))
    nodes = bidirectional_edges.select(
        forward, explode(array(*EDGE_COLUMNS)).alias("source")
    ).distinct()
    augmented_edges = base_edges = materialize(
        bidirectional_edges.union(nodes.select(forward, source, source))
    )

    group_keys = (forward, target.alias("source"))
    new_label = min_by(min_label, xxhash64(min_label)).alias("first")
    previous_label = F.min(when(source == target, min_label)).alias("knew")
    labels = base_edges.withColumn("first", source).groupBy(*group_keys).agg(new_label)
    while True:
        for _ in range(_HOPS_PER_CHECK):
            messages = augmented_edges.join(
                labels.hint("shuffle_hash"), ["forward", "source"]
            )
            labels = messages.groupBy(*group_keys).agg(new_label, previous_label)
        labels = materialize(labels)
        if labels.filter(min_label != col("knew")).isEmpty():
            break
        augmented_edges = base_edges.union(labels.select(forward, min_label, source))
    label = struct(
        F.min(when(forward, min_label)).alias("upstream"),
        F.min(when(~forward, min_label)).alias("downstream"),
    )
    return labels.groupBy(source.alias("node")).agg(label.alias("label"))


def _join_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in EDGE_COLUMNS:
        edges = edges.join(labels.toDF(endpoint, f"{endpoint}_label"), endpoint)
    return edges
