"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from cabstand.operators.joins import lookup_join
from cabstand.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its `component`, the smallest reachable node.

    The smallest node of each component is omitted from the result. Each iteration attaches every
    node to its smallest neighbour and contracts the resulting trees, so the number of iterations
    is logarithmic in the component size.
    """
    labels = edges.select(col("a").alias("node"), col("b").alias("component")).limit(0)
    while True:
        endpoints = greatest("a", "b").alias("a"), least("a", "b").alias("b")
        edges = materialize(edges.filter("a != b").select(*endpoints).distinct())
        if edges.isEmpty():
            return labels
        parents = edges.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("component")
        )
        roots = _resolve_roots(materialize(parents))
        labels = materialize(relabel(labels, "component", roots).union(roots))
        edges = relabel(relabel(edges, "a", roots), "b", roots)


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component. Unlabelled nodes are left unchanged."""
    lookup = labels.select(
        col("node").alias(column), col("component").alias("new_label")
    )
    joined = lookup_join(df, lookup, [column], "left", spread_by=df.columns[:2])
    return joined.withColumn(column, coalesce("new_label", column)).drop("new_label")


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Map each node of a forest to its root by pointer jumping, doubling the hops per iteration."""
    while True:
        updated = relabel(
            parents.withColumn("parent", col("component")), "component", parents
        )
        updated = materialize(updated)
        parents = updated.drop("parent")
        if updated.filter("parent != component").isEmpty():
            return parents
