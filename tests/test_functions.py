from __future__ import annotations

from datetime import datetime, timedelta
from math import inf, nan

import pytest
from pyspark.sql.functions import lit

from cabstand.functions import clock, numbers
from cabstand.schema import PICKUP
from tests.builders import frame, trip

TIMES = [
    datetime(1, 1, 1, 0, 0, 0, 1),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(1970, 1, 1, 0, 0, 0, 999_999),
    # DST transitions in the session time zone: the first time is nonexistent, the second ambiguous.
    datetime(2023, 3, 12, 2, 30, 0, 250_000),
    datetime(2023, 11, 5, 1, 30),
]


def evaluate_on_times(spark, expression) -> list:
    return [
        row[0] for row in frame(spark, map(trip, TIMES)).select(expression).collect()
    ]


def evaluate_on_amounts(spark, expression, amounts) -> list:
    df = frame(spark, [trip(extra=amount) for amount in amounts])
    return [row[0] for row in df.select(expression).collect()]


def test_epoch_second_floors_before_and_after_unix_epoch(spark):
    expected = [(time - datetime(1970, 1, 1)) // timedelta(seconds=1) for time in TIMES]
    assert evaluate_on_times(spark, clock.epoch_second(PICKUP)) == expected


def test_epoch_second_and_hour_round_trips_preserve_wall_clock_time(spark):
    seconds = evaluate_on_times(
        spark, clock.from_epoch_second(clock.epoch_second(PICKUP))
    )
    hours = evaluate_on_times(spark, clock.from_epoch_hour(clock.epoch_hour(PICKUP)))
    assert seconds == [time.replace(microsecond=0) for time in TIMES]
    assert hours == [time.replace(minute=0, second=0, microsecond=0) for time in TIMES]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_exact_long_returns_null_unless_cast_is_lossless(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    amounts = [2.0, -0.0, -(2.0**63), 1.5, nan, inf, 2.0**63, None]
    converted = evaluate_on_amounts(spark, numbers.to_exact_long("extra"), amounts)
    assert converted == [2, 0, -(2**63), None, None, None, None, None]


def test_ratio_is_zero_without_a_positive_divisor(spark):
    ratio = numbers.ratio_or_zero(lit(6.0), "extra")
    assert evaluate_on_amounts(spark, ratio, [3.0, 0.0, -1.0, None]) == [
        2.0,
        0.0,
        0.0,
        0.0,
    ]


def test_cents_rounds_half_away_from_zero(spark):
    amounts = [19.99, 0.29, 0.125, -0.125, 0.004, None]
    assert evaluate_on_amounts(spark, numbers.cents("extra"), amounts) == [
        1999,
        29,
        13,
        -13,
        0,
        None,
    ]


def test_non_finite_and_null_amounts_default_to_zero(spark):
    amounts = [-2.5, nan, inf, -inf, None]
    assert evaluate_on_amounts(spark, numbers.finite_or_zero("extra"), amounts) == [
        -2.5,
        0,
        0,
        0,
        0,
    ]
