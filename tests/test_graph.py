"""Test the graph algorithms against dense, single-machine reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from statistics import median_low
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from cabstand.errors import ConvergenceError
from cabstand.graph import (
    balancing,
    communities,
    components,
    pagerank,
    paths,
    queries,
    rebalancing,
)
from cabstand.operators.transport import solve_min_cost_flow
from tests import odd_city
from tests.builders import trip, valid_frame, zones_frame
from tests.comparison import run_reference_query, partition_sizes, collect_sorted_rows

Weights = dict[tuple[int, int], int]


def edge_frame(spark, weights: Weights, columns=("source", "target", "trips")):
    rows = [dict(zip(columns, (*edge, weight))) for edge, weight in weights.items()]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.fixture(scope="module")
def odd_durations(odd) -> dict[tuple[int, int], list[int]]:
    durations = defaultdict(list)
    for row in run_reference_query("trips/valid_trips", odd).to_pylist():
        route = row["pulocationid"], row["dolocationid"]
        durations[route].append(round(row["trip_duration_min"] * 60))
    return durations


@pytest.fixture(scope="module")
def odd_flows(odd_durations) -> Weights:
    return {route: len(durations) for route, durations in odd_durations.items()}


def exact_pagerank(flows: Weights) -> dict[int, float]:
    nodes = sorted({node for edge in flows for node in edge})
    size = len(nodes)
    adjacency = np.array(
        [[flows.get((source, target), 0) for target in nodes] for source in nodes]
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix.T, np.full(size, 0.15 / size)
    )
    return dict(zip(nodes, scores))


def test_pagerank_matches_exact_solution_on_edge_case_data(spark, odd, odd_flows):
    rows = queries.zone_pagerank(spark, odd).collect()
    scores = {row.locationid: row.score for row in rows}
    assert scores == pytest.approx(exact_pagerank(odd_flows), rel=1e-7)
    trip_count = sum(odd_flows.values())
    assert (
        sum(row.pickups for row in rows)
        == sum(row.dropoffs for row in rows)
        == trip_count
    )


def test_pagerank_with_dangling_nodes_source_node_and_two_node_cycle(spark):
    flows = {(0, 1): 1, (1, 2): 9, (2, 1): 1, **{(0, sink): 1 for sink in range(3, 12)}}
    scores = collect_sorted_rows(
        pagerank.pagerank(edge_frame(spark, flows)), "locationid", "score"
    )
    assert dict(scores) == pytest.approx(exact_pagerank(flows), rel=1e-7)
    with pytest.raises(ConvergenceError):
        pagerank.pagerank(edge_frame(spark, flows), max_steps=1)


def floyd_warshall(edges: Weights) -> list[tuple]:
    shortest = {pair: (seconds, 1) for pair, seconds in edges.items()}
    nodes = {node for pair in edges for node in pair}
    for via, start, end in product(nodes, repeat=3):
        if start != end and (start, via) in shortest and (via, end) in shortest:
            candidate = tuple(map(sum, zip(shortest[start, via], shortest[via, end])))
            shortest[start, end] = min(candidate, shortest.get((start, end), candidate))
    return sorted(
        (*pair, *length, edges.get(pair)) for pair, length in shortest.items()
    )


def test_fastest_paths_match_floyd_warshall_on_edge_case_data(
    spark, odd, odd_durations
):
    edges = {
        (start, end): median_low(durations)
        for (start, end), durations in odd_durations.items()
        if start != end and len(durations) >= 5
    }
    assert collect_sorted_rows(
        queries.zone_fastest_paths(spark, odd)
    ) == floyd_warshall(edges)


def test_fastest_paths_on_cycle_with_slower_and_equal_cost_shortcuts(spark):
    edges = dict.fromkeys(pairwise([*range(40), 0]), 60) | {
        (0, 3): 180,
        (1, 7): 999,
        (-1, 0): 5,
    }
    paths_df = paths.find_fastest_paths(
        edge_frame(spark, edges, ("from_id", "to_id", "seconds"))
    )
    assert collect_sorted_rows(paths_df) == floyd_warshall(edges)


def test_join_paths_spreads_skewed_hub_across_partitions(spark, setting, monkeypatch):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 16)
    hub_edges = {edge: 1 for zone in range(1, 60) for edge in ((0, zone), (zone, 0))}
    edges_df = edge_frame(spark, hub_edges, ("from_id", "to_id", "cost"))
    row_counts = partition_sizes(paths.join_paths(edges_df, edges_df))
    assert sum(row_counts) == 59 * 58 and len(row_counts) >= 3


def test_balancing_matches_both_marginals_and_preserves_historical_odds_ratio(spark):
    history = {(1, 1): 1, (1, 2): 1, (2, 1): 1, (2, 2): 1, (9, 1): 5}
    trips = [
        trip(pulocationid=a, dolocationid=b)
        for (a, b), n in history.items()
        for _ in range(n)
    ]
    trips += [
        trip(pulocationid=zone, dolocationid=zone, source_file="z") for zone in (1, 2)
    ] * 3
    valid_df = valid_frame(spark, trips)
    balanced = collect_sorted_rows(
        balancing.balance_routes(valid_df, valid_df.source_file == "z")
    )
    assert np.allclose(
        balanced, [(1, 1, 4, 2.4), (1, 2, 1, 0.6), (2, 1, 1, 0.6), (2, 2, 4, 2.4)]
    )


def test_min_cost_max_flow_matches_brute_force():
    rng = np.random.default_rng(3)
    candidates = np.array(list(product(range(3), repeat=9))).reshape(-1, 3, 3)
    for _ in range(200):
        costs, has_edge = rng.integers(1, 6, (3, 3)), rng.random((3, 3)) < 0.7
        supply, demand = rng.integers(1, 3, (2, 3))
        within_capacity = (candidates.sum(axis=2) <= supply) & (
            candidates.sum(axis=1) <= demand
        )
        feasible = candidates[
            within_capacity.all(axis=1) & ~candidates[:, ~has_edge].any(axis=1)
        ]
        flow = solve_min_cost_flow(np.where(has_edge, costs, np.inf), supply, demand)
        assert (feasible == flow).all(axis=(1, 2)).any()
        optimum = min(
            (-candidate.sum(), (candidate * costs).sum()) for candidate in feasible
        )
        assert (-flow.sum(), (flow * costs).sum()) == optimum


def test_rebalancing_maximizes_cabs_moved_before_minimizing_travel_time(spark):
    routes = [(3, 1), (4, 2), (5, 6)]
    valid_df = valid_frame(
        spark, [trip(pulocationid=a, dolocationid=b) for a, b in routes]
    )
    travel_times = {(1, 3): 60, (1, 4): 500, (2, 3): 70, (3, 1): 5}
    travel_times = edge_frame(
        spark, travel_times, ("from_id", "to_id", "total_seconds")
    )
    moves_df = rebalancing.rebalance_cabs(valid_df, travel_times).drop("pickup_date")
    assert collect_sorted_rows(moves_df) == [(1, 4, 1, 500, 1), (2, 3, 1, 70, 1)]


def test_strongly_connected_components_of_long_cycles_with_one_way_bridge(spark):
    nodes = random.Random(5).sample(range(-50, 50), 63)
    first_cycle = nodes[:40]
    bridge = nodes[40:43]
    second_cycle = nodes[43:]
    walk = [*first_cycle, first_cycle[0], *bridge, *second_cycle, second_cycle[0]]
    components_df = components.find_zone_components(
        edge_frame(spark, dict.fromkeys(pairwise(walk), 1))
    )
    sccs = [first_cycle, *([node] for node in bridge), second_cycle]
    expected = [
        (node, min(scc), len(scc), scc is second_cycle) for scc in sccs for node in scc
    ]
    assert collect_sorted_rows(components_df) == sorted(expected)


def test_components_converge_in_few_iterations_on_cycle_of_ascending_ids(
    spark, monkeypatch
):
    materialize_spy = Mock(wraps=components.materialize)
    monkeypatch.setattr(components, "materialize", materialize_spy)
    cycle_df = edge_frame(spark, dict.fromkeys(pairwise([*range(200), 0]), 1))
    assert collect_sorted_rows(components.find_zone_components(cycle_df)) == [
        (n, 0, 200, True) for n in range(200)
    ]
    assert materialize_spy.call_count < 20


def modularity(flows: Weights, membership: dict) -> float:
    edges = {edge: weight for edge, weight in flows.items() if edge[0] != edge[1]}
    total_weight = sum(edges.values())
    volumes = Counter()
    for edge, weight in edges.items():
        for node in edge:
            volumes[membership[node]] += weight
    internal_weight = sum(
        weight for (a, b), weight in edges.items() if membership[a] == membership[b]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight / 2) ** 2 for volume in volumes.values()
    )


def assert_local_optimum(flows: Weights, community_rows: list) -> dict[int, int]:
    membership = {row.locationid: row.community_id for row in community_rows}
    labels = set(membership.values())
    score = modularity(flows, membership)
    assert all(
        row.modularity == pytest.approx(score, abs=1e-9) for row in community_rows
    )
    assert all(
        label == min(node for node in membership if membership[node] == label)
        for label in labels
    )
    moves = [
        membership | {node: label}
        for node in membership
        for label in (*labels, "alone")
    ]
    merges = [
        {node: a if label == b else label for node, label in membership.items()}
        for a, b in combinations(labels, 2)
    ]
    assert (
        max(modularity(flows, candidate) for candidate in moves + merges)
        <= score + 1e-3
    )
    return membership


def test_community_modularity_is_at_least_borough_modularity(spark, odd, odd_flows):
    membership = assert_local_optimum(
        odd_flows, queries.zone_communities(spark, odd).collect()
    )
    lookup = [
        (node, borough) for node, borough, *_ in odd_city.ZONES if borough is not None
    ]
    boroughs = {
        node: min((b for n, b in lookup if n == node), default=None)
        for node in membership
    }
    assert modularity(odd_flows, membership) >= modularity(odd_flows, boroughs)


def test_detects_planted_communities_with_empty_zone_lookup(spark):
    groups = [range(start, start + 4) for start in (0, 4, 8)]
    flows = {edge: 5 for group in groups for edge in combinations(group, 2)}
    flows |= {(3, 4): 1, (7, 8): 1, (0, 0): 900, (99, 99): 1}
    rows = communities.detect_communities(
        edge_frame(spark, flows), zones_frame(spark, [])
    ).collect()
    assert assert_local_optimum(flows, rows) == {
        node: g[0] for g in groups for node in g
    }
    assert {row.trip_ends for row in rows} == {15, 16}


def test_communities_converge_in_few_iterations_on_path_of_increasing_weights(
    spark, monkeypatch
):
    materialize_spy = Mock(wraps=communities.materialize)
    monkeypatch.setattr(communities, "materialize", materialize_spy)
    flows = {(node, node + 1): 100 + node for node in range(80)}
    rows = communities.detect_communities(
        edge_frame(spark, flows), zones_frame(spark, [])
    ).collect()
    assert_local_optimum(flows, rows)
    assert materialize_spy.call_count < len(flows)
