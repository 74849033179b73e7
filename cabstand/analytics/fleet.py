"""Fleet utilization: net flow per zone, concurrent trips and wait times.

These analyses compare trips that are close in time. To avoid self-joins, events are counted per
second and window functions run over time blocks of those counts. A block holds at most one row
per second, which bounds its size even for a skewed zone or route.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    try_divide,
    try_element_at,
    when,
)

from cabstand.functions import clock
from cabstand.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from cabstand.functions.numbers import or_zero
from cabstand.operators.windows import with_bounded_window
from cabstand.schema import DROPOFF, PICKUP, ROUTE

CAB_SEATS = 6


def _explode_trip_events(valid_df: DataFrame) -> DataFrame:
    """Explode each trip into pickup and dropoff rows with `locationid`, `time` and `is_pickup`."""

    def build_event(location_col: str, time_col: str, is_pickup: bool) -> Column:
        return struct(
            col(location_col).alias("locationid"),
            col(time_col).alias("time"),
            lit(is_pickup).alias("is_pickup"),
        )

    events = array(
        build_event("pulocationid", PICKUP, True),
        build_event("dolocationid", DROPOFF, False),
    )
    return valid_df.select(inline(events))


def _build_event_count_columns() -> list[Column]:
    is_pickup = col("is_pickup")
    return [
        count_if(is_pickup).alias("pickups"),
        count_if(~is_pickup).alias("dropoffs"),
    ]


def _count_events_per_second(valid_df: DataFrame) -> DataFrame:
    second = clock.epoch_second("time").alias("second")
    return (
        _explode_trip_events(valid_df)
        .groupBy("locationid", second)
        .agg(*_build_event_count_columns())
    )


def compute_net_flow(valid_df: DataFrame) -> DataFrame:
    """Compute hourly net inflow (dropoffs minus pickups) and its running total per zone.

    Weekdays and weekends are reported separately, each zero-filled to cover all 24 hours.
    """
    keys = ("locationid", "is_weekend")
    hourly_df = (
        _explode_trip_events(valid_df)
        .groupBy(
            "locationid",
            clock.weekend_flag("time").alias("is_weekend"),
            F.hour("time").alias("hour_of_day"),
        )
        .agg(*_build_event_count_columns())
    )
    hour_entries = collect_list(struct("hour_of_day", struct("pickups", "dropoffs")))
    hour_counts = try_element_at("hours", "hour_of_day")
    running_window = Window.partitionBy(*keys).orderBy("hour_of_day")
    return (
        hourly_df.groupBy(*keys)
        .agg(map_from_entries(hour_entries).alias("hours"))
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
        .withColumns(
            {name: or_zero(hour_counts[name]) for name in ("pickups", "dropoffs")}
        )
        .drop("hours")
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
        .withColumn("running_inflow", F.sum("net_inflow").over(running_window))
    )


def compute_cab_shortfall(valid_df: DataFrame) -> DataFrame:
    """Compute the minimum `empty_arrivals` needed to serve every pickup, per zone and date.

    Assumes each zone starts the day with no cabs and a cab can drop off and pick up in the same
    second. Net flow understates the shortfall because a morning deficit and an evening surplus
    cancel out. `cabs_left` is the number of cabs remaining in the zone at midnight.
    """
    keys = ("locationid", "service_date")
    service_date = date_from_unix_date(
        floor(col("second") / SECONDS_PER_DAY).cast("int")
    )
    running_window = Window.partitionBy(*keys).orderBy("second")
    return (
        _count_events_per_second(valid_df)
        .withColumn("service_date", service_date)
        .withColumn(
            "deficit", F.sum(col("pickups") - col("dropoffs")).over(running_window)
        )
        .groupBy(*keys)
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("dropoffs").alias("dropoffs"),
            greatest(F.max("deficit"), lit(0)).alias("empty_arrivals"),
        )
        .withColumn(
            "cabs_left", col("empty_arrivals") + col("dropoffs") - col("pickups")
        )
    )


def compute_trip_concurrency(valid_df: DataFrame) -> DataFrame:
    """Compute active trips, occupied seconds, peak concurrency and peak time per clock hour.

    Uses a sweep line: each trip emits +1 at pickup, +1 at every hour boundary it crosses, and -1
    at dropoff. Each hour's running count starts at zero, so hours can be processed independently.
    """
    start = col("start")
    stop = col("stop")
    hour = col("hour")
    hours = sequence(
        floor(start / SECONDS_PER_HOUR), floor((stop - 1) / SECONDS_PER_HOUR)
    )
    hour_end = (hour + 1) * SECONDS_PER_HOUR
    start_event = struct(
        greatest(start, hour * SECONDS_PER_HOUR).alias("second"), lit(1).alias("step")
    )
    end_event = struct(stop.alias("second"), lit(-1).alias("step"))
    second, delta = col("second"), col("step")
    peak_concurrency = F.max("under_way").over(Window.partitionBy("hour"))
    return (
        valid_df.select(
            clock.epoch_second(PICKUP).alias("start"),
            clock.epoch_second(DROPOFF).alias("stop"),
        )
        .withColumn("hour", explode(hours))
        .select("hour", inline(array(start_event, end_event)))
        .filter(second < hour_end)
        .groupBy("hour", "second")
        .agg(count_if(delta > 0).alias("entered"), F.sum(delta).alias("step"))
        .withColumn(
            "under_way", F.sum(delta).over(Window.partitionBy("hour").orderBy("second"))
        )
        .withColumn("at_peak", col("under_way") == peak_concurrency)
        .groupBy("hour")
        .agg(
            clock.from_epoch_hour(hour).alias("hour_start"),
            F.sum("entered").alias("active_trips"),
            F.sum(delta * (hour_end - second)).alias("occupied_seconds"),
            F.max("under_way").alias("peak_trips"),
            clock.from_epoch_second(F.min(when(col("at_peak"), second))).alias(
                "peak_at"
            ),
        )
        .drop("hour")
    )


def compute_next_pickup_wait(
    valid_df: DataFrame, max_wait_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Summarize the wait from a dropoff to the zone's next pickup, per dropoff zone and hour."""
    second = col("second")
    dropoffs = col("dropoffs")
    wait = col("wait")

    def compute_wait(descending_window: WindowSpec) -> dict[str, Column]:
        lookahead = descending_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            "wait": F.min(when(col("pickups") > 0, second)).over(lookahead) - second
        }

    # Order by descending time: an expanding window frame is O(n), while a shrinking one is O(n^2).
    waits_df = with_bounded_window(
        _count_events_per_second(valid_df),
        compute_wait,
        keys=["locationid"],
        position=-second,
        behind=max_wait_seconds,
        block_size=SECONDS_PER_DAY,
    )
    hour_of_day = (pmod(second, lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")
    matched_count = F.sum(when(wait.isNotNull(), dropoffs).otherwise(0))
    return (
        waits_df.filter(dropoffs > 0)
        .withColumn("wait", when(wait <= max_wait_seconds, wait))
        .groupBy(
            col("locationid").alias("dolocationid"), hour_of_day.alias("dropoff_hour")
        )
        .agg(
            F.sum(dropoffs).alias("dropoffs"),
            matched_count.alias("matched"),
            try_divide(F.sum(wait * dropoffs), matched_count).alias("avg_wait_seconds"),
            F.max(wait).alias("max_wait_seconds"),
        )
    )


def compute_pooling_potential(
    valid_df: DataFrame, within_seconds: int = 300
) -> DataFrame:
    """Count the trips that could share a cab, and the compatible trip pairs, per route.

    Two trips are compatible if they start at most `within_seconds` apart and their passengers fit
    in one cab. Compatible trips are counted per party size as a difference of running totals.
    """
    party_size = col("passenger_count")
    trips = col("trips")

    def count_compatible_trips(time_window: WindowSpec) -> dict[str, Column]:
        through_end = time_window.rangeBetween(
            Window.unboundedPreceding, within_seconds
        )
        before_start = time_window.rangeBetween(
            Window.unboundedPreceding, -within_seconds - 1
        )
        compatible_count = lit(0)
        for size in range(1, CAB_SEATS):
            eligible_count = F.sum(
                when(party_size <= CAB_SEATS - size, trips).otherwise(0)
            )
            range_count = eligible_count.over(through_end) - or_zero(
                eligible_count.over(before_start)
            )
            compatible_count = when(party_size == size, range_count).otherwise(
                compatible_count
            )
        return {"fitting": compatible_count}

    grouped_pickups = valid_df.groupBy(
        *ROUTE, clock.epoch_second(PICKUP).alias("second"), party_size
    )
    compatible_counts_df = with_bounded_window(
        grouped_pickups.agg(count("*").alias("trips")),
        count_compatible_trips,
        keys=ROUTE,
        position="second",
        behind=within_seconds,
        ahead=within_seconds,
        block_size=SECONDS_PER_DAY,
    )
    self_match = (party_size * 2 <= CAB_SEATS).cast("int")
    match_count = col("fitting") - self_match
    return (
        compatible_counts_df.groupBy(*ROUTE)
        .agg(
            F.sum(trips).alias("trip_count"),
            F.sum(when(match_count > 0, trips).otherwise(0)).alias("poolable_count"),
            shiftright(F.sum(trips * match_count), 1).alias("pair_count"),
        )
        .withColumn("poolable_share", col("poolable_count") / col("trip_count"))
    )
