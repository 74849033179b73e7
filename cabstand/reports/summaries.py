"""Lightweight fact table summaries for spot-checking a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from cabstand.errors import SettingsError
from cabstand.schema import PICKUP

MONTHS = 12


def repartition_by_month(fact_df: DataFrame, num_partitions: int = MONTHS) -> DataFrame:
    """Range-partition by pickup month and time into `num_partitions` similarly sized partitions.

    Hash partitioning would send a skewed month to one task. Range partitioning can split it.
    """
    return fact_df.repartitionByRange(num_partitions, "pickup_month", PICKUP)


def trips_by_hour(fact_df: DataFrame, month: int, regroup: bool = False) -> DataFrame:
    """Count trips by hour of day for one calendar month, across all years.

    `regroup` repartitions the input, which adds a shuffle and does not change the result. It helps
    only when the input has too few partitions or is heavily skewed.
    """
    if not 1 <= month <= MONTHS:
        raise SettingsError(f"the month is a number from 1 to {MONTHS}, not {month}")
    df = repartition_by_month(fact_df) if regroup else fact_df
    month_df = df.filter(col("pickup_month") == month)
    return month_df.groupBy("pickup_hour").agg(count("*").alias("trip_count"))


def mean_fare_by_borough(fact_df: DataFrame) -> DataFrame:
    return fact_df.groupBy("pickup_borough").agg(avg("fare_amount").alias("avg_fare"))
