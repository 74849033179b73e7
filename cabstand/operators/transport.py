"""Solve the transportation problem as a min-cost max-flow problem."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_transport_problems(edges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Solve one problem per `keys` group and return the edges with a positive flow `amount`.

    Each edge has a `source` with its `supply`, a `target` with its `demand`, and an integer `cost`
    per unit. Each group's edges must fit in a single task; the amounts may be of any size.
    """

    def solve_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["source", "target"])
        (rows, sources), (columns, targets) = (
            pdf[name].factorize() for name in ("source", "target")
        )
        costs = np.full((len(sources), len(targets)), np.inf)
        supply, demand = (np.zeros(size, np.int64) for size in costs.shape)
        costs[rows, columns] = pdf["cost"]
        supply[rows], demand[columns] = pdf["supply"], pdf["demand"]
        amounts = solve_min_cost_flow(costs, supply, demand)[rows, columns]
        return pdf.assign(amount=amounts)[amounts > 0]

    # The solver is CPU-bound, so the partition count must not be derived from the input size.
    num_partitions = edges_df.sparkSession.sparkContext.defaultParallelism
    grouped_edges = edges_df.repartition(num_partitions, *keys).groupBy(*keys)
    return grouped_edges.applyInPandas(
        solve_group, f"{edges_df.schema.toDDL()}, amount long"
    )


def solve_min_cost_flow(
    costs: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Compute the row-to-column flow by successive shortest paths. Infinite cost means no edge.

    Each augmenting path runs from remaining supply to unmet demand and may cancel earlier flow.
    """
    flow = np.zeros(costs.shape, np.int64)
    supply = supply.copy()
    demand = demand.copy()
    while True:
        distances, prev_row, prev_column = _shortest_paths(costs, flow, supply)
        distances[demand == 0] = np.inf
        columns = [distances.argmin()]
        if np.isinf(distances[columns[0]]):
            return flow
        while prev_column[prev_row[columns[-1]]] >= 0:
            columns.append(prev_column[prev_row[columns[-1]]])
        rows = prev_row[columns]
        bottleneck = min(
            demand[columns[0]], supply[rows[-1]], *flow[rows[:-1], columns[1:]]
        )
        flow[rows, columns] += bottleneck
        flow[rows[:-1], columns[1:]] -= bottleneck
        demand[columns[0]] -= bottleneck
        supply[rows[-1]] -= bottleneck


def _shortest_paths(
    costs: np.ndarray, flow: np.ndarray, supply: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Bellman-Ford from all rows with supply left; return column distances and predecessors."""
    row_dist = np.where(supply > 0, 0, np.inf)
    column_dist = np.full(costs.shape[1], np.inf)
    prev_column, prev_row = (np.full(size, -1) for size in costs.shape)
    flow_rows, flow_columns = np.nonzero(flow)
    frontier = np.flatnonzero(supply)
    while len(frontier):
        forward_dist = row_dist[frontier, None] + costs[frontier]
        relaxed = np.flatnonzero(forward_dist.min(axis=0) < column_dist)
        best_idx = forward_dist[:, relaxed].argmin(axis=0)
        column_dist[relaxed], prev_row[relaxed] = (
            forward_dist[best_idx, relaxed],
            frontier[best_idx],
        )

        reverse_dist = column_dist[flow_columns] - costs[flow_rows, flow_columns]
        is_shorter = reverse_dist < row_dist[flow_rows]
        np.minimum.at(row_dist, flow_rows, reverse_dist)
        is_shortest = is_shorter & (reverse_dist == row_dist[flow_rows])
        frontier = flow_rows[is_shortest]
        prev_column[frontier] = flow_columns[is_shortest]
    return column_dist, prev_row, prev_column
