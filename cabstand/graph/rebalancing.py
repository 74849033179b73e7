"""Rebalance each day's empty cabs from surplus zones to shortfall zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from cabstand.operators.transport import solve_transport_problems
from cabstand.schema import ROUTE
from cabstand.scratch import materialize


def rebalance_cabs(valid_trips: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the `cabs` to move and their `move_seconds` per date and zone pair, with the day's
    `unmet_cabs`.

    A zone's balance is its dropoffs minus its pickups. As many cabs as possible move from surplus
    to shortfall zones along the paths from `find_fastest_paths`, minimizing total time. Each
    date's transportation problem scales with the number of zones, not the number of trips.
    """
    balance = col("balance")
    date_window = Window.partitionBy("pickup_date")
    balances = materialize(
        valid_trips.unpivot("pickup_date", list(ROUTE), "end", "zone")
        .groupBy("pickup_date", "zone")
        .agg(
            F.sum(when(col("end") == "dolocationid", 1).otherwise(-1)).alias("balance")
        )
        .withColumn("shortfall", F.sum(greatest(-balance, lit(0))).over(date_window))
    )
    surpluses = balances.filter(balance > 0).select(
        "pickup_date", col("zone").alias("source"), balance.alias("supply")
    )
    shortfalls = balances.filter(balance < 0).select(
        "pickup_date",
        col("zone").alias("target"),
        (-balance).alias("demand"),
        "shortfall",
    )
    travel_costs = paths.select("from_id", "to_id", "total_seconds").toDF(
        "source", "target", "cost"
    )
    edges = surpluses.join(travel_costs, "source").join(
        shortfalls, ["pickup_date", "target"]
    )
    return solve_transport_problems(edges, ["pickup_date"]).select(
        "pickup_date",
        col("source").alias("from_id"),
        col("target").alias("to_id"),
        col("amount").alias("cabs"),
        col("cost").alias("move_seconds"),
        (col("shortfall") - F.sum("amount").over(date_window)).alias("unmet_cabs"),
    )
