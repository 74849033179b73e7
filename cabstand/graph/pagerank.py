"""PageRank centrality of zones in the trip graph (Page, Brin, Motwani and Winograd, 1999)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from cabstand.errors import ConvergenceError
from cabstand.graph.flows import aggregate_zone_totals
from cabstand.scratch import materialize

_ITERATIONS_PER_CHECK = 8


def pagerank(
    flows: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_steps: int = 400,
) -> DataFrame:
    """Return each zone's pickups, dropoffs and PageRank `score`, weighting routes by trip count.

    The teleport term is the same for every zone, so it only affects the scale of the result. It
    can stay fixed between convergence checks, avoiding a global aggregation per iteration.
    Iteration stops when no score's relative change between two checks exceeds `tolerance`.
    """
    zones = materialize(aggregate_zone_totals(flows))
    num_zones, total_trips = zones.agg(count("*"), F.sum("dropoffs")).first()
    if num_zones == 0:
        return zones.withColumn("score", lit(0.0))
    transitions = materialize(_build_transitions(flows, zones, damping))

    score = col("score")
    teleport_mass = when(col("pickups") > 0, 1 - damping).otherwise(1.0) * score
    relative_change = F.abs(col("before") / score - 1)
    teleport = (1 - damping) / num_zones
    ranks = zones.withColumn(
        "score", teleport + damping * col("dropoffs") / total_trips
    )
    for _ in range(0, max_steps, _ITERATIONS_PER_CHECK):
        previous_ranks = ranks.select(*zones.columns, score.alias("before"))
        ranks = materialize(
            _run_power_iterations(ranks, transitions, teleport).join(
                previous_ranks, "locationid"
            )
        )
        max_change, total, teleport = ranks.agg(
            F.max(relative_change), F.sum(score), avg(teleport_mass)
        ).first()
        if max_change <= tolerance:
            return ranks.select(*zones.columns, (score / total).alias("score"))
    raise ConvergenceError(f"PageRank has not settled after {max_steps} steps")


def _build_transitions(flows: DataFrame, zones: DataFrame, damping: float) -> DataFrame:
    """Compute the damped transition probability (`chance`) from `locationid` to `target`.

    Each zone also gets a zero-probability self-loop, so zones without dropoffs stay in the result.
    """
    transitions = flows.join(zones, col("source") == col("locationid")).select(
        "locationid",
        "target",
        (damping * col("trips") / col("pickups")).alias("chance"),
    )
    return transitions.union(zones.select("locationid", "locationid", lit(0.0)))


def _run_power_iterations(
    ranks: DataFrame, transitions: DataFrame, teleport: float
) -> DataFrame:
    """Return the scores after `_ITERATIONS_PER_CHECK` power iterations.

    Each aggregation leaves the scores partitioned by the next join key, and all joins reuse one
    shuffle of the transitions, so each iteration costs a single shuffle.
    """
    scores = ranks.select("locationid", "score")
    new_score = (teleport + F.sum(col("score") * col("chance"))).alias("score")
    target = col("target").alias("locationid")
    for _ in range(_ITERATIONS_PER_CHECK):
        scores = (
            transitions.join(scores.hint("shuffle_hash"), "locationid")
            .groupBy(target)
            .agg(new_score)
        )
    return scores
