"""Compute an anomaly score for each trip relative to its peer groups.

A trip can pass every validation rule and still be wrong, such as nine miles on a two-mile route or
an airport fare for a two-block ride. Each feature is therefore compared against trips that share
the attributes expected to determine it. Route and hour are scored by rarity.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    floor,
    get,
    greatest,
    hypot,
    inline,
    isnull,
    lit,
    log,
    rint,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cabstand.functions.numbers import is_finite, or_zero
from cabstand.operators.joins import lookup_join
from cabstand.operators.quantiles import histogram, median_and_mad
from cabstand.schema import PICKUP, RIDE_KEY, ROUTE
from cabstand.scratch import materialize
from cabstand.trips.zones import join_pickup_and_dropoff

MIN_PEERS = 20

# Features are quantized to steps of 0.01. When computing baselines only, values are clipped to
# +/- _MAX_UNITS to bound the size of each histogram.
_STEPS_PER_UNIT = 100
_MAX_UNITS = 20
_MIN_SPREAD_STEPS = 5
_BASELINE_STATS = ("median", "spread")

_DISTANCE_BANDS_PER_LOG = 8
_FEE_COLUMNS = ("extra", "tolls_amount", "congestion_surcharge", "airport_fee")
_FEE_STEPS_PER_UNIT = 20
_BOROUGH_COLUMNS = ("pickup_borough", "dropoff_borough")


class PeerGroup(NamedTuple):
    """Features with their grouping keys (`close`) and fallback keys for small groups (`wide`)."""

    aspects: tuple[str, ...]
    close: tuple[str, ...]
    wide: tuple[str, ...] = ()


PEER_GROUPS = {
    "route_peers": PeerGroup(("distance", "fees", "route"), ROUTE, _BOROUGH_COLUMNS),
    "traffic_peers": PeerGroup(
        ("speed",), ("distance_band", "is_weekend", "pickup_hour")
    ),
    "tariff_peers": PeerGroup(("fare",), ("distance_band", "ratecodeid")),
    "payment_peers": PeerGroup(("tip", "total"), ("payment_type", "vendorid")),
    "hour_peers": PeerGroup(("hour",), ("is_weekend", "pickup_hour")),
}
FEATURES = tuple(aspect for group in PEER_GROUPS.values() for aspect in group.aspects)

# These features have no numeric value to compare, so they are scored by peer group size.
_RARITY_FEATURES = ("route", "hour")


def score_trips(valid_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each valid trip with its `anomaly_score`, `main_reason` and per-feature deviations.

    A deviation is the distance from the peer group median, in median absolute deviations (MAD).
    Small groups fall back to a coarser group, then to the citywide baseline. Missing values get a
    deviation of 0 and non-finite values get the maximum float. For route and hour, the deviation
    is how far the log of their share of trips falls below its mean over all trips.

    The score sums ln(1 + deviation^2), so several unusual features outweigh a single extreme one.
    Trips are scanned twice: once to build the peer group histograms and once for scoring.
    """
    trips = features_df = _with_features(valid_trips)
    baselines = materialize(_compute_peer_baselines(features_df, zones))
    for key, group in PEER_GROUPS.items():
        stat_columns = [
            f"{aspect}_{stat}"
            for aspect in group.aspects
            for stat in _get_stat_names(aspect)
        ]
        group_baselines = baselines.select(
            col("peers").alias(key), *stat_columns
        ).dropna("all", subset=stat_columns)
        trips = lookup_join(
            trips,
            group_baselines,
            [key],
            "left",
            [PICKUP],
            features_df.groupBy(key).count(),
        )

    # Higher-order functions keep these expressions out of the joins' whole-stage codegen method,
    # which would otherwise exceed the JVM's size limit for compilation.
    deviations = transform(array(*map(_deviation, FEATURES)), _sanitize_deviation)
    score = aggregate("sizes", lit(0.0), lambda acc, x: acc + 2 * log(hypot(x, 1)))
    max_deviation = array_max("sizes")
    reason = lit(list(FEATURES))[array_position("sizes", max_deviation) - 1]
    return (
        trips.withColumn("deviations", deviations)
        .withColumn(
            "sizes", transform("deviations", lambda deviation: F.abs(deviation))
        )
        .select(
            *RIDE_KEY,
            "trip_distance",
            "fare_amount",
            "total_amount",
            score.alias("anomaly_score"),
            when(max_deviation > 0, reason).alias("main_reason"),
            *(
                get("deviations", i).alias(f"{name}_deviation")
                for i, name in enumerate(FEATURES)
            ),
        )
    )


def _with_features(valid_trips: DataFrame) -> DataFrame:
    """Add each quantized feature as `<aspect>_steps` and a join key for each of `PEER_GROUPS`."""
    fare = col("fare_amount")
    tip = col("tip_amount")
    fees = sum(map(or_zero, _FEE_COLUMNS))
    feature_exprs = {
        "distance": log("trip_distance"),
        "speed": log("speed_mph"),
        # Treat the base fare as one extra mile so short and long trips are roughly comparable.
        "fare": log(try_divide(fare, col("trip_distance") + 1)),
        "tip": try_divide(tip, fare),
        "fees": fees / _FEE_STEPS_PER_UNIT,
        "total": try_divide(col("total_amount") - fare - or_zero(tip) - fees, fare),
        **dict.fromkeys(_RARITY_FEATURES, lit(0.0)),
    }
    return (
        valid_trips.withColumns(feature_exprs)
        .withColumn("distance_band", floor(col("distance") * _DISTANCE_BANDS_PER_LOG))
        .withColumns(
            {f"{name}_steps": rint(col(name) * _STEPS_PER_UNIT) for name in FEATURES}
        )
        .withColumns(
            {key: _hash_peer_key(group.close) for key, group in PEER_GROUPS.items()}
        )
    )


def _clip_steps(steps: Column) -> Column:
    """Clip to the histogram range, preserving nulls. NaN sorts highest, so it clips to the max."""
    limit = _MAX_UNITS * _STEPS_PER_UNIT
    return (
        when(steps > limit, limit)
        .when(steps < -limit, -limit)
        .otherwise(steps)
        .cast("int")
    )


def _get_stat_names(aspect: str) -> tuple[str, ...]:
    return ("rarity",) if aspect in _RARITY_FEATURES else _BASELINE_STATS


def _hash_peer_key(columns: tuple[str, ...]) -> Column:
    # xxhash64 skips nulls, so include null flags to distinguish (null, x) from (x, null).
    return xxhash64(lit(0), *columns, *map(isnull, columns))


def _compute_peer_baselines(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each feature's baseline statistics, with one row per peer group key (`peers`)."""
    boroughs = zones.groupBy("locationid").agg(
        xxhash64(F.min("borough")).alias("borough")
    )
    feature_structs = [
        struct(
            lit(FEATURES.index(aspect)).alias("aspect"),
            _hash_peer_key(group.wide).alias("wide"),
            col(key).alias("peers"),
            _clip_steps(col(f"{aspect}_steps")).alias("steps"),
        )
        for key, group in PEER_GROUPS.items()
        for aspect in group.aspects
    ]
    unpivoted_df = join_pickup_and_dropoff(trips, materialize(boroughs)).select(
        inline(array(*feature_structs))
    )
    coarse_keys = ["aspect", "wide"]
    peer_keys = [*coarse_keys, "peers"]
    histograms = materialize(
        histogram(unpivoted_df.dropna(subset=["steps"]), peer_keys, col("steps"))
    )
    city_baselines = _compute_baseline(histograms, ["aspect"]).select(
        "aspect", struct(*_BASELINE_STATS).alias("city_norm")
    )
    reliable_stats = when(col("trips") >= MIN_PEERS, struct(*_BASELINE_STATS))
    coarse_baselines = _compute_baseline(histograms, coarse_keys).select(
        *coarse_keys, reliable_stats.alias("wide_norm")
    )
    peer_stats = materialize(median_and_mad(histograms, peer_keys, "trips"))
    group_size = col("trips")
    mean_log_sizes = peer_stats.groupBy("aspect").agg(
        (F.sum(group_size * log(group_size)) / F.sum(group_size)).alias("usual")
    )
    rarity = greatest(F.round(col("usual") - log(group_size), 9), lit(0.0))
    baseline = coalesce(reliable_stats, "wide_norm", "city_norm").withField(
        "rarity", rarity
    )
    pivot_exprs = [
        F.max(when(col("aspect") == i, baseline[stat])).alias(f"{aspect}_{stat}")
        for i, aspect in enumerate(FEATURES)
        for stat in _get_stat_names(aspect)
    ]
    fallback_baselines = coarse_baselines.join(city_baselines, "aspect").join(
        mean_log_sizes, "aspect"
    )
    return (
        peer_stats.join(fallback_baselines, coarse_keys)
        .groupBy("peers")
        .agg(*pivot_exprs)
    )


def _compute_baseline(histograms: DataFrame, keys: list[str]) -> DataFrame:
    merged = histograms.groupBy(*keys, "value").agg(
        F.sum("frequency").alias("frequency")
    )
    return median_and_mad(merged, keys, "trips")


def _deviation(aspect: str) -> Column:
    if aspect in _RARITY_FEATURES:
        return col(f"{aspect}_rarity")
    spread = greatest(f"{aspect}_spread", lit(_MIN_SPREAD_STEPS))
    return (col(f"{aspect}_steps") - col(f"{aspect}_median")) / spread


def _sanitize_deviation(deviation: Column) -> Column:
    return when(~is_finite(deviation), sys.float_info.max).otherwise(or_zero(deviation))
