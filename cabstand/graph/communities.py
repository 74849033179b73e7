"""Detect largely self-contained service areas by modularity optimization (Newman, 2004)."""

from __future__ import annotations

import itertools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    getbit,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from cabstand.errors import ConvergenceError
from cabstand.operators.joins import null_safe_join
from cabstand.scratch import materialize

# Gains below this are floating-point noise.
_EPSILON = 1e-12

# Minimum fraction of its expected gain that a batch of moves must achieve, to keep convergence fast.
_MIN_YIELD = 0.25
_RANDOM_BITS = 64


class _CommunityAssignment(NamedTuple):
    """An assignment of zones to communities.

    `ties` has one row per `node` and candidate community (`other`): its current community (`home`)
    and any it shares trips with. `affinity` is the node's modularity contribution if in `other`.
    """

    ties: DataFrame
    modularity: float

    @property
    def members(self) -> DataFrame:
        return self.ties.filter(col("home") == col("other")).select(
            "node", "degree", "home"
        )


def detect_communities(
    flows: DataFrame, zones: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Return each zone's `trip_ends` and `community_id`, with the overall `modularity`.

    Communities are initialized by borough and only improving steps are accepted, so modularity
    never falls below that baseline. The search stops when no zone move gains more than `min_gain`
    and no merge of two communities increases modularity.
    """
    edges = _build_undirected_edges(flows)
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    nodes = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    optimizer = _ModularityOptimizer(edges, total_weight, min_gain)

    assignment = optimizer.evaluate(_init_communities_by_borough(nodes, zones))
    if assignment.modularity <= _EPSILON:
        assignment = optimizer.evaluate(nodes.withColumn("home", col("node")))
    assignment = optimizer.improve(assignment)

    community_ids = assignment.members.groupBy("home").agg(
        F.min("node").alias("community_id")
    )
    return assignment.members.join(community_ids, "home").select(
        col("node").alias("locationid"),
        col("degree").alias("trip_ends"),
        "community_id",
        lit(assignment.modularity).alias("modularity"),
    )


def _build_undirected_edges(flows: DataFrame) -> DataFrame:
    """Build symmetric edges, plus a zero-weight self-loop linking each node to its own community."""
    inter_zone_flows = flows.filter(col("source") != col("target"))
    symmetric_edges = inter_zone_flows.select("source", "target", "trips").union(
        inter_zone_flows.select("target", "source", "trips")
    )
    edges = symmetric_edges.union(symmetric_edges.select("source", "source", lit(0)))
    edge_weights = edges.groupBy("source", "target").agg(F.sum("trips"))
    return materialize(edge_weights.toDF("node", "neighbour", "weight"))


def _init_communities_by_borough(nodes: DataFrame, zones: DataFrame) -> DataFrame:
    boroughs = zones.groupBy("locationid").agg(F.min("borough")).toDF("node", "borough")
    nodes_with_borough = nodes.join(boroughs, "node", "left")
    community_ids = nodes_with_borough.groupBy("borough").agg(
        F.min("node").alias("home")
    )
    return null_safe_join(nodes_with_borough, community_ids, ["borough"])


class _ModularityOptimizer(NamedTuple):
    links: DataFrame
    total_weight: int
    min_gain: float

    def evaluate(self, members: DataFrame) -> _CommunityAssignment:
        members = materialize(members.select("node", "degree", "home"))
        neighbours = members.select("node", "home").toDF("neighbour", "other")
        volumes = members.groupBy("home").agg(F.sum("degree")).toDF("other", "volume")
        weight, degree, volume = (
            col(name) / self.total_weight for name in ("weight", "degree", "volume")
        )
        is_own_community = col("home") == col("other")
        volume_without_node = when(is_own_community, volume - degree).otherwise(volume)
        affinities = materialize(
            self.links.join(neighbours, "neighbour")
            .groupBy("node", "other")
            .agg(F.sum("weight").alias("weight"))
            .join(members, "node")
            .join(volumes, "other")
            .withColumn("affinity", 2 * (weight - degree * volume_without_node))
        )
        modularity = (
            affinities.filter(is_own_community)
            .agg(F.sum(weight - degree * volume))
            .first()[0]
        )
        return _CommunityAssignment(affinities, modularity or 0.0)

    def improve(self, assignment: _CommunityAssignment) -> _CommunityAssignment:
        """Alternate move and merge phases, running each to convergence, until neither improves."""
        phases = itertools.cycle([self.move_zones, self.merge_communities])
        converged_phases = 0
        while converged_phases < 2:
            phase = next(phases)
            while improved := phase(assignment):
                assignment, converged_phases = improved, 0
            converged_phases += 1
        return assignment

    def move_zones(
        self, assignment: _CommunityAssignment
    ) -> _CommunityAssignment | None:
        """Move zones to their best community, or return None if no gain exceeds `min_gain`.

        Simultaneous moves can interfere with each other. If a batch achieves too little of its
        expected gain, it is repeatedly downsampled by about half and retried. The best move is
        always retained, and is guaranteed to succeed on its own.
        """
        current_affinity = when(col("home") == col("other"), col("affinity"))
        gain = col("best.affinity") - col("home_affinity")
        candidate_moves = (
            assignment.ties.groupBy("node", "home")
            .agg(
                _argmax_community("affinity").alias("best"),
                F.max(current_affinity).alias("home_affinity"),
            )
            .select(
                "node", "home", col("best.other").alias("new_home"), gain.alias("gain")
            )
            .filter(col("gain") > self.min_gain)
            .withColumn("lot", xxhash64("node", lit(assignment.modularity)))
        )
        moves = materialize(self._without_clashes(candidate_moves))
        best_move_hash, expected_gain = moves.agg(
            max_by("lot", "gain"), F.sum("gain")
        ).first()
        if expected_gain is None:
            return None
        for bit in range(_RANDOM_BITS):
            candidate = self.evaluate(
                _reassign_communities(assignment.members, moves, "node")
            )
            if (
                candidate.modularity - assignment.modularity
                >= _MIN_YIELD * expected_gain
            ):
                return candidate
            moves = moves.filter(getbit("lot", lit(bit)) == (best_move_hash >> bit) % 2)
            expected_gain = moves.agg(F.sum("gain")).first()[0]
        raise ConvergenceError(
            f"a gain of {self.min_gain} is too small to tell from rounding"
        )

    def _without_clashes(self, moves: DataFrame) -> DataFrame:
        """Drop the lower-hash (`lot`) move when a zone joins a community its neighbour is leaving."""
        neighbour_moves = moves.select("node", "home", "new_home", "lot").toDF(
            "neighbour", "rival_home", "rival_new_home", "rival_lot"
        )
        joins_neighbour = col("new_home") == col("rival_home")
        joined_by_neighbour = col("rival_new_home") == col("home")
        rejected_moves = (
            self.links.join(moves, "node")
            .join(neighbour_moves, "neighbour")
            .filter(
                (joins_neighbour | joined_by_neighbour)
                & (col("rival_lot") > col("lot"))
            )
        )
        return moves.join(rejected_moves.select("node"), "node", "left_anti")

    def merge_communities(
        self, assignment: _CommunityAssignment
    ) -> _CommunityAssignment | None:
        """Merge communities that are mutual best matches, or return None if no merge has a gain.

        These pairs are disjoint, so their gains are additive, and they include the best pair overall.
        """
        volumes = assignment.members.groupBy("home").agg(
            F.sum("degree").alias("home_volume")
        )
        weight, volume, own_volume = (
            col(name) / self.total_weight
            for name in ("weight", "volume", "home_volume")
        )
        best_matches = (
            assignment.ties.filter(col("home") != col("other"))
            .groupBy("home", "other", "volume")
            .agg(F.sum("weight").alias("weight"))
            .join(volumes, "home")
            .withColumn("gain", 2 * (weight - volume * own_volume))
            .filter(col("gain") > _EPSILON)
            .groupBy("home")
            .agg(_argmax_community("gain")["other"].alias("other"))
        )
        pair_cols = ("home", "other")
        pair_keys = [
            greatest(*pair_cols).alias("home"),
            least(*pair_cols).alias("new_home"),
        ]
        merges = materialize(
            best_matches.groupBy(*pair_keys).count().filter(col("count") == 2)
        )
        if merges.isEmpty():
            return None
        return self.evaluate(_reassign_communities(assignment.members, merges, "home"))


def _argmax_community(metric_col: str) -> Column:
    """Build an aggregate returning the maximum `metric_col` and its community (`other`).

    Ties are broken by hash. With IDs, each zone in a chain would pick the next and none would pair up.
    """
    return F.max(struct(metric_col, xxhash64("other"), "other"))


def _reassign_communities(
    members: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    joined = members.join(changes.select(key, "new_home"), key, "left")
    return joined.withColumn("home", coalesce("new_home", "home"))
