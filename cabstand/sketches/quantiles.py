"""Approximate quantiles of the main trip measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, percentile_approx, struct

from cabstand.functions.clock import month_start

MEASURES = {
    "fare": "fare_amount",
    "distance": "trip_distance",
    "minutes": "trip_duration_min",
    "mph": "speed_mph",
}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_quantiles(valid_trips: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute the count, min, max and three quantiles of each measure, by month and overall.

    Overall rows have a null month. Counts, minimums and maximums are exact. For n values, a
    quantile's rank error is at most n / `accuracy`.
    """

    def summarise(measure: str, column: str) -> Column:
        estimates = percentile_approx(column, list(QUANTILES.values()), accuracy)
        return struct(
            lit(measure).alias("measure"),
            count("*").alias("trip_count"),
            F.min(column).alias("min_value"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max(column).alias("max_value"),
        )

    return (
        valid_trips.withColumn("month_start", month_start("pickup_date"))
        .rollup("month_start")
        .agg(
            array(*(summarise(*measure) for measure in MEASURES.items())).alias(
                "summaries"
            )
        )
        .select("month_start", inline("summaries"))
    )
