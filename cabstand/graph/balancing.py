"""Smooth a period's route matrix using iterative proportional fitting (Deming and Stephan).

A single month has too few trips to estimate most routes reliably. The full history provides the
seed matrix, and the month's pickups and dropoffs per zone provide the target marginals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least

from cabstand.operators.windows import share_of_total
from cabstand.schema import ROUTE
from cabstand.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def balance_routes(
    valid_trips: DataFrame, in_period: Column, num_iterations: int = 20
) -> DataFrame:
    """Return each route's `history_trips`, and `balanced_trips` fitted to the trips `in_period`.

    Each iteration scales routes to match origin pickup totals, then destination dropoff totals.
    Routes are dropped if their origin has no pickups or their destination no dropoffs in the period.
    """
    marginals = {
        f"{zone_col}_target": F.sum("recent").over(Window.partitionBy(zone_col))
        for zone_col in ROUTE
    }
    matrix = (
        valid_trips.groupBy(*ROUTE)
        .agg(count("*").alias("history_trips"), count_if(in_period).alias("recent"))
        .withColumns(marginals)
        .filter(least(*marginals) > 0)
        .withColumn("balanced_trips", col("history_trips").cast("double"))
    )
    for iteration in range(1, num_iterations + 1):
        for zone_col in ROUTE:
            scaled = share_of_total("balanced_trips", zone_col) * col(
                f"{zone_col}_target"
            )
            matrix = matrix.withColumn("balanced_trips", scaled)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            matrix = materialize(matrix)
    return matrix.select(*ROUTE, "history_trips", "balanced_trips")
