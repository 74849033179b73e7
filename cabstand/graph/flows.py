"""Aggregate trips into graph edges and nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cabstand.schema import ROUTE
from cabstand.scratch import materialize

EDGE_COLUMNS = ("source", "target")


def aggregate_route_flows(valid_trips: DataFrame) -> DataFrame:
    """Materialize one row per route with its `source`, `target` and number of `trips`."""
    return materialize(valid_trips.groupBy(*ROUTE).count().toDF(*EDGE_COLUMNS, "trips"))


def aggregate_zone_totals(flows: DataFrame) -> DataFrame:
    """Return total `pickups` and `dropoffs` for each `locationid` that appears in `flows`."""
    trips, endpoint = col("trips"), col("end")
    return (
        flows.unpivot("trips", list(EDGE_COLUMNS), "end", "locationid")
        .groupBy("locationid")
        .agg(
            F.sum(when(endpoint == "source", trips).otherwise(0)).alias("pickups"),
            F.sum(when(endpoint == "target", trips).otherwise(0)).alias("dropoffs"),
        )
    )
