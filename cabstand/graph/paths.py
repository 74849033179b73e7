"""All-pairs shortest travel times between zones, including pairs with few or no direct trips."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from cabstand.operators.quantiles import exact_quantiles, histogram
from cabstand.schema import ROUTE
from cabstand.scratch import materialize
from cabstand.trips.features import duration_seconds

_PAIR_KEYS = ("from_id", "to_id")

# A path's `cost` packs its seconds into the high bits and its leg count into these low bits. Costs
# then add and compare as integers, allowing hash aggregation; a struct would force a sort aggregate.
_LEG_BITS = 24


def build_reliable_legs(valid_trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Return the median duration (`seconds`) of each inter-zone route with at least `min_trips`."""
    inter_zone_trips = valid_trips.filter(col("pulocationid") != col("dolocationid"))
    durations = histogram(inter_zone_trips, ROUTE, duration_seconds())
    medians = exact_quantiles(durations, ROUTE, {"seconds": 50}, count_as="trips")
    return (
        medians.filter(col("trips") >= min_trips)
        .drop("trips")
        .toDF(*_PAIR_KEYS, "seconds")
    )


def find_fastest_paths(legs: DataFrame) -> DataFrame:
    """Return each connected pair's minimum `total_seconds` and the fewest `legs` that achieve it.

    A shortest path with more than n legs starts with a shortest path of exactly n legs. Each
    iteration extends only that frontier by every known path, doubling n, until the frontier is
    empty. Only the pairs improved in an iteration are materialized.
    """
    seconds = col("seconds").cast("long")
    cost = col("cost")
    num_legs = (cost % 2**_LEG_BITS).cast("int")
    paths = materialize(
        legs.select(*_PAIR_KEYS, (shiftleft(seconds, _LEG_BITS) + 1).alias("cost"))
    )
    frontier, max_legs = paths, 1
    while not frontier.isEmpty():
        candidates = join_paths(frontier, paths).withColumn("was", lit(None))
        improved = materialize(
            candidates.union(paths.withColumn("was", cost))
            .groupBy(*_PAIR_KEYS)
            .agg(F.min(cost).alias("cost"), F.min("was").alias("was"))
            .filter(~cost.eqNullSafe(col("was")))
            .drop("was")
        )
        max_legs *= 2
        paths = paths.union(improved)
        frontier = improved.filter(num_legs == max_legs)
    total_seconds = shiftright(cost, _LEG_BITS)
    direct_seconds = F.min(when(num_legs == 1, total_seconds)).alias("direct_seconds")
    shortest_paths = paths.groupBy(*_PAIR_KEYS).agg(
        F.min(cost).alias("cost"), direct_seconds
    )
    return shortest_paths.select(
        *_PAIR_KEYS,
        total_seconds.alias("total_seconds"),
        num_legs.alias("legs"),
        "direct_seconds",
    )


def join_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Extend each path in `prefixes` with every connecting path in `suffixes`, summing their costs.

    The join key is salted by origin to spread skewed hub zones across tasks. The join outputs far
    more rows than it reads, so its partition count must not be based on input size.
    """
    num_partitions = prefixes.sparkSession.sparkContext.defaultParallelism
    num_salts = math.isqrt(num_partitions) + 1
    salted_prefixes = prefixes.select(
        "from_id",
        col("to_id").alias("via"),
        "cost",
        pmod(xxhash64("from_id"), num_salts),
    ).toDF("from_id", "via", "cost", "block")
    all_salts = explode(sequence(lit(0).cast("long"), lit(num_salts - 1)))
    salted_suffixes = suffixes.select(*_PAIR_KEYS, "cost", all_salts).toDF(
        "via", "to_id", "onward_cost", "block"
    )
    join_keys = ["via", "block"]
    return (
        salted_prefixes.repartition(num_partitions, *join_keys)
        .join(salted_suffixes.repartition(num_partitions, *join_keys), join_keys)
        .filter(col("from_id") != col("to_id"))
        .select(*_PAIR_KEYS, (col("cost") + col("onward_cost")).alias("cost"))
    )
