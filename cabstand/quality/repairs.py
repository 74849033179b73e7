"""Impute invalid distances and passenger counts to recover paid trips dropped by cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from cabstand.functions.numbers import cents
from cabstand.operators.joins import lookup_join
from cabstand.operators.quantiles import exact_quantiles, histogram
from cabstand.schema import PICKUP, ROUTE, quoted
from cabstand.scratch import materialize
from cabstand.trips import rules

# Grouping levels for median imputation, from most to least specific.
_IMPUTATION_LEVELS = {"route": ROUTE, "zone": ROUTE[:1], "city": ()}


def repair_trips(df: DataFrame, min_trips: int = 5) -> DataFrame:
    """Return trips that become valid after median imputation of distance or passenger count.

    Uses the 'route' median if the route has at least `min_trips` valid trips, falling back to the
    pickup 'zone' (same threshold) and then the 'city'. `repaired_from` records the level used and
    `repaired_rules` lists the rules that originally failed. Repaired records must pass every rule,
    including the speed cap.
    """
    failure_flags = rules.rule_failure_flags()
    bad_distance = failure_flags["distance"]
    bad_passengers = failure_flags["passengers"]
    median_distance = col("usual.hundredths") / 100
    imputations = {
        "trip_distance": when(bad_distance, median_distance).otherwise(
            col("trip_distance")
        ),
        "passenger_count": when(bad_passengers, col("usual.party")).otherwise(
            col("passenger_count")
        ),
        "repaired_rules": concat_ws(
            ",", when(bad_distance, "distance"), when(bad_passengers, "passengers")
        ),
        "repaired_from": col("usual.group"),
    }
    histogram_df = materialize(_route_histograms(rules.filter_valid(df)))
    candidates_df = invalid_df = df.filter(bad_distance | bad_passengers).withColumn(
        "_city", lit(0)
    )
    for level, columns in _IMPUTATION_LEVELS.items():
        keys = ["_city", *columns]
        medians_df = materialize(
            _medians(histogram_df, keys, level, min_trips if columns else 1)
        )
        counts_df = invalid_df.groupBy(*keys).count()
        candidates_df = lookup_join(
            candidates_df, medians_df, keys, "left", [PICKUP], counts_df
        )
    candidates_df = candidates_df.withColumn(
        "usual", coalesce(*(f"_by_{level}" for level in _IMPUTATION_LEVELS))
    )
    columns = [*map(quoted, df.columns), "repaired_rules", "repaired_from"]
    return rules.filter_valid(candidates_df.withColumns(imputations).select(*columns))


def _route_histograms(df: DataFrame) -> DataFrame:
    """Build per-route histograms of distance (in hundredths of a mile) and passenger count."""
    measures = {"hundredths": cents("trip_distance"), "party": col("passenger_count")}
    long_df = df.withColumns(measures).unpivot(
        list(ROUTE), list(measures), "measure", "amount"
    )
    return histogram(long_df, [*ROUTE, "measure"], col("amount")).withColumn(
        "_city", lit(0)
    )


def _medians(df: DataFrame, keys: list[str], level: str, min_trips: int) -> DataFrame:
    merged_df = df.groupBy(*keys, "measure", "value").agg(
        F.sum("frequency").alias("frequency")
    )
    median_exprs = (
        F.min(when(col("measure") == name, col("median"))).alias(name)
        for name in ("hundredths", "party")
    )
    return (
        exact_quantiles(merged_df, [*keys, "measure"], {"median": 50}, count_as="trips")
        .filter(col("trips") >= min_trips)
        .groupBy(*keys)
        .agg(struct(*median_exprs, lit(level).alias("group")).alias(f"_by_{level}"))
    )
